"""Semantics checked on small frames built in the test (all rows are made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from estela.functions.scalar import hour_boundaries_between, round2_half_even
from estela.operators import alerts, current_state as cs, quality, reports, security
from estela.specs import SALES

T0 = dt.datetime(2026, 2, 1, 12, 0, 0)
LOG_DDL = "id string, v string, deleted tinyint, log_partition int, log_offset bigint"


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG_DDL)


def test_delete_hides_a_key_for_good_but_arrival_order_revives_it(spark):
    log = _log(spark, [("a", "x", 0, 0, 1), ("a", "x", 1, 0, 2), ("a", "y", 0, 0, 3), ("b", "z", 0, 0, 4)])
    assert [r.id for r in cs.current_view(log).collect()] == ["b"]
    revived = {r.id: r.v for r in cs.latest_by_arrival(log).collect()}
    assert revived == {"a": "y", "b": "z"}


def test_redelivery_and_odd_flags_change_nothing(spark):
    rows = [("a", "x", 0, 0, 1), ("a", "y", 0, 0, 2), ("c", "q", 2, 1, 5)]
    once = sorted(tuple(r) for r in cs.current_view(_log(spark, rows)).collect())
    twice = sorted(tuple(r) for r in cs.current_view(_log(spark, rows + rows)).collect())
    assert once == twice == [("a", "y"), ("c", "q")]


def test_compaction_is_idempotent_and_keeps_the_view(spark):
    log = _log(spark, [("a", "x", 0, 0, 1), ("a", "x", 1, 0, 2), ("b", "z", 0, 0, 3), ("b", "w", 0, 0, 4)])
    once = cs.compact(log)
    assert sorted(map(tuple, cs.compact(once).collect())) == sorted(map(tuple, once.collect()))
    assert sorted(map(tuple, cs.current_view(once).collect())) == sorted(map(tuple, cs.current_view(log).collect()))
    later = _log(spark, [("a", "x", 0, 0, 1)])
    replayed = cs.current_view(cs.compact(once.unionByName(later)))
    assert [r.id for r in replayed.collect()] == ["b"]


def test_version_column_with_null_lowest(spark):
    df = spark.createDataFrame(
        [("g", None, 0, 0, 9), ("g", T0, 0, 0, 1), ("h", T0, 1, 0, 2), ("h", T0 + dt.timedelta(1), 0, 0, 3)],
        "id string, updated_at timestamp, deleted tinyint, log_partition int, log_offset bigint",
    )
    live = cs.latest_by_version(df, "updated_at")
    assert sorted(r.id for r in live.collect()) == ["g", "h"]


def test_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(1, 32), (19, 20), (2, 3)], "v long, t long")
    out = df.select(round2_half_even(F.col("v") * 100.0 / F.col("t")).alias("p")).collect()
    assert [r.p for r in out] == [3.12, 95.0, 66.67]


def test_scorecard_flags_at_95(spark):
    rows = [("s%d" % i, "c", "p", "e", 1, Decimal("10.00"), Decimal("0.00"), "Pagada", T0, T0, "NORTE") for i in range(19)]
    rows.append(("bad", None, "p", "e", 1, Decimal("10.00"), None, "Pagada", T0, T0, "NORTE"))
    sales = spark.createDataFrame(rows, SALES.row_schema)
    card = quality.scorecard(sales, "ventas").collect()
    assert len(card) == 1
    row = card[0]
    assert (row.filas_totales, row.filas_validas, row.filas_invalidas) == (20, 19, 1)
    assert row.porcentaje_calidad == 95.0 and row.estado == "OK"


def test_null_discount_is_valid_and_null_link_invalid(spark):
    rows = [
        ("a", "c", "p", "e", 1, Decimal("10.00"), None, "Pagada", None, T0, "SUR"),
        ("b", None, "p", "e", 1, Decimal("10.00"), Decimal("1.00"), "Pagada", None, T0, "SUR"),
    ]
    card = quality.scorecard(spark.createDataFrame(rows, SALES.row_schema), "ventas").collect()[0]
    assert card.fecha == dt.date(1970, 1, 1)
    assert (card.filas_validas, card.filas_invalidas) == (1, 1)


def test_hour_boundaries(spark):
    opened = dt.datetime(2026, 1, 1, 10, 59)
    df = spark.createDataFrame(
        [(opened, dt.datetime(2026, 1, 2, 10, 59)), (opened, dt.datetime(2026, 1, 2, 11, 0))], "a timestamp, b timestamp"
    )
    assert [r.h for r in df.select(hour_boundaries_between("a", "b").alias("h")).collect()] == [24, 25]


def test_grace_period_follows_last_sent(spark):
    base = dt.datetime(2026, 1, 1)
    rows = [(f"e{h}", "stale_high_tickets", base, base + dt.timedelta(hours=h), 3.0, "ok") for h in (0, 3, 5, 8, 10)]
    rows.append(("e1", "stale_high_tickets", base, base + dt.timedelta(hours=1), 0.0, "ok"))
    rows.append(("e0", "stale_high_tickets", base, base, 3.0, "ok"))
    ev = spark.createDataFrame(
        rows, "evaluation_id string, alert_name string, scheduled_for timestamp, evaluated_at timestamp, value double, state string"
    )
    sent = sorted(r.evaluation_id for r in alerts.grace_notifications(ev).collect())
    assert sent == ["e0", "e10", "e5"]


@pytest.mark.parametrize("count,fired", [(0, True), (4, True), (5, False)])
def test_low_sales_alert(spark, count, fired):
    as_of = F.lit(dt.datetime(2026, 2, 27, 18, 0))
    rows = [("s%d" % i, T0.replace(month=2, day=27, hour=1)) for i in range(count)] + [("old", T0)]
    sales = spark.createDataFrame(rows, "id string, fecha_venta timestamp")
    out = alerts.single_alert(alerts.sales_today(sales, as_of), alerts.RULES_BY_NAME["low_sales"]).collect()[0]
    assert (out.value, out.fired) == (count, fired)


def test_budget_zero_allocation_and_bad_month(spark):
    rows = [("Ventas", 13, 2026, Decimal("0.00"), Decimal("5.00"), None, "Normal")]
    df = spark.createDataFrame(
        rows, "area string, mes int, anio int, asignado decimal(14,2), ejercido decimal(14,2), comprometido decimal(14,2), estatus string"
    )
    out = reports.budget_status(df, F.lit(2026)).collect()[0]
    assert out.pct_ejercido is None and out.comprometido == Decimal("0.00")
    day = df.select(quality.first_of_month(F.col("anio"), F.col("mes")).alias("d")).collect()[0].d
    assert day is None


def test_user_policies_fail_closed(spark):
    sales = spark.createDataFrame([("a", "NORTE"), ("b", "norte"), ("c", None), ("d", "SUR")], "id string, region string")
    assert [r.id for r in security.user_policy(sales, "analista_norte").collect()] == ["a"]
    assert security.user_policy(sales, "intruso").count() == 0
    assert security.user_policy(sales, "gerente_ventas").count() == 4
    with pytest.raises(security.PolicyError):
        security.user_policy(sales.drop("region"), "gerente_ventas")


def test_roles_and(spark):
    customers = spark.createDataFrame([("a", "Norte"), ("b", " Sur"), ("c", "Sur")], "id string, region string")
    assert [r.id for r in security.role_filter(customers, ["Analista_Sur"]).collect()] == ["c"]
    assert security.role_filter(customers, ["Analista_Sur", "Analista_Norte"]).count() == 0
    assert security.role_filter(customers, ["Otro"]).count() == 0


def test_mapping_grants(spark):
    sales = spark.createDataFrame([("a", "NORTE"), ("b", "SUR"), ("c", None)], "id string, region string")
    grants = spark.createDataFrame(
        [("x@example.com", "NORTE"), ("all@example.com", "TODAS"), ("X@example.com", "SUR")], "email string, region string"
    )
    assert [r.id for r in security.mapping_filter(sales, grants, "x@example.com").collect()] == ["a"]
    assert security.mapping_filter(sales, grants, "all@example.com").count() == 3
    assert security.mapping_filter(sales, grants, "nobody@example.com").count() == 0
    with pytest.raises(security.PolicyError):
        security.mapping_filter(sales.drop("region"), grants, "all@example.com")


def test_orphans_skip_null_links(spark):
    sales = spark.createDataFrame([("s1", "c1"), ("s2", "zz"), ("s3", None)], "id string, id_cliente string")
    dims = spark.createDataFrame([("c1",)], "id string")
    out = reports.orphan_links(sales, {"id_cliente": dims}).collect()
    assert [(r.id, r.columna, r.valor) for r in out] == [("s2", "id_cliente", "zz")]
