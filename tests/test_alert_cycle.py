import datetime as dt
import random

import pytest

from estela.operators.alerts import RULES_BY_NAME, sent_firings
from estela.plans.alerts import run_alert_cycle

START = dt.datetime(2026, 1, 1)


def plain_fold(rows, grace):
    sent, last = set(), {}
    for name, i, at in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        if name not in last or (at - last[name]).total_seconds() >= grace:
            sent.add(i)
            last[name] = at
    return sent


@pytest.mark.parametrize("grace", [0, 1, 60, 3600])
def test_sent_firings_equal_a_fold_in_time_order(spark, tmp_path, grace):
    rng = random.Random(grace)
    rows = [(f"alert {i % 3}", f"e{i:04d}", START + dt.timedelta(seconds=rng.choice([rng.randrange(300), rng.randrange(90_000)]))) for i in range(600)]
    rows.append(("once", "single", START))
    firings = spark.createDataFrame(rows, "alert_name string, evaluation_id string, evaluated_at timestamp")
    got = [r.evaluation_id for r in sent_firings(firings, grace, str(tmp_path / "turns")).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_fold(rows, grace)


def test_decisions_taken_before_stay(spark, tmp_path):
    hours = [(0, True), (2, False), (3, None), (4.5, None), (5, True), (8, None), (9, None)]
    rows = [("a", f"e{h}", START + dt.timedelta(hours=h), notified) for h, notified in hours]
    firings = spark.createDataFrame(rows, "alert_name string, evaluation_id string, evaluated_at timestamp, notified boolean")
    sent = {r.evaluation_id for r in sent_firings(firings, 4 * 3600, str(tmp_path / "turns")).collect()}
    assert sent == {"e0", "e4.5", "e5", "e9"}


def test_a_cycle_keeps_one_log(spark, odd, tmp_path):
    root = str(tmp_path / "alerts")
    first = run_alert_cycle(spark, odd, root=root).collect()
    log = {r.evaluation_id: r for r in first}
    assert len(log) == len(first)
    source = {r.evaluation_id: r for r in spark.read.parquet(f"{odd}/alert_evaluations.parquet").collect()}
    limit = dt.datetime(2026, 2, 27, 18) - dt.timedelta(days=90)
    kept = {i for i, r in source.items() if r.evaluated_at is None or r.evaluated_at.replace(tzinfo=None) >= limit}
    active = {name for name, rule in RULES_BY_NAME.items() if rule.active}
    assert set(log) == kept | {f"{name}@2026-02-27T18:00:00Z" for name in active}

    def fires(r):
        low = r.alert_name == "low_sales" and r.value is not None and r.value < 5
        return r.state == "ok" and r.value is not None and (low or (r.alert_name in RULES_BY_NAME and r.alert_name != "low_sales" and r.value > 0))

    rows = {**source, **{i: r for i, r in log.items() if i not in source}}
    sent = plain_fold([(r.alert_name, i, r.evaluated_at.replace(tzinfo=None)) for i, r in rows.items() if r.evaluated_at and fires(r)], 14_400)
    assert {i for i, r in log.items() if r.fired} == {i for i in log if fires(rows[i])}
    assert {i for i, r in log.items() if r.notified} == sent & set(log)
    notifications = spark.read.parquet(f"{root}/notifications").count()
    assert notifications == len(sent)

    assert sorted(run_alert_cycle(spark, odd, root=root).collect(), key=str) == sorted(first, key=str)
    later = {r.evaluation_id: r for r in run_alert_cycle(spark, odd, as_of="2026-02-27 19:00:00", root=root).collect()}
    assert all(later[i] == r for i, r in log.items() if i in later) and len(set(later) - set(log)) == len(active)
    assert spark.read.parquet(f"{root}/notifications").count() - notifications == sum(r.notified for i, r in later.items() if i not in log)
