import datetime as dt
import random

from estela.operators.history import value_periods, values_as_of


def test_periods_end_at_the_first_delete_and_ignore_redelivery(spark):
    at = lambda hour: dt.datetime(2026, 1, 1, hour)
    rows = [
        ("a", 1, "open", 0), ("a", 2, "open", 0), ("a", 3, None, 0), ("a", 4, None, 0), ("a", 5, "open", 0), ("a", 6, "x", 1), ("a", 7, "open", 0),
        ("b", 1, "open", 1), ("b", 2, "open", 0), ("c", 9, None, 0),
    ]
    rows = [(key, offset, value, deleted, at(offset)) for key, offset, value, deleted in rows]
    late = [(key, offset, value, deleted, time + dt.timedelta(hours=5)) for key, offset, value, deleted, time in rows[:5]]
    want = {("a", 1, "open", at(1), at(3)), ("a", 2, None, at(3), at(5)), ("a", 3, "open", at(5), at(6)), ("c", 1, None, at(9), None)}
    for feed in (rows, rows + late + rows[2:4]):
        random.Random(1).shuffle(feed)
        changes = spark.createDataFrame(feed, "id string, log_offset long, estatus string, deleted int, at timestamp")
        got = value_periods(changes, "id", "estatus", "at", ["log_offset", "at"]).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_values_in_force_equal_a_search_through_all_versions(spark):
    rng = random.Random(3)
    at = lambda: dt.datetime(2026, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 6))
    key = lambda: rng.choice(["hot", "hot", "hot", "a", "b", None])
    versions = [(key(), at(), offset, rng.choice(["x", "y", None])) for offset in range(40)]
    facts = [(i, key(), rng.choice([at(), at(), at(), None])) for i in range(300)]
    facts += [(300, "new", at()), (301, "a", dt.datetime(2025, 1, 1))]

    def in_force(key, time):
        known = [v for v in versions if None not in (key, time) and v[0] == key and v[1] <= time]
        return max(known, key=lambda v: v[1:3])[3] if known else None

    got = values_as_of(
        spark.createDataFrame(facts, "id int, key string, at timestamp"),
        spark.createDataFrame(versions + versions[:9], "key string, at timestamp, log_offset int, sector string"),
        "key", "at", ["sector"], "log_offset",
    )
    assert got.columns == ["id", "key", "at", "sector"]
    found = {r.id: r.sector for r in got.collect()}
    assert got.count() == len(facts) and found == {i: in_force(k, t) for i, k, t in facts}
