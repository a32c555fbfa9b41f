"""Laws of log resolution on random small logs (made-up rows)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from estela.operators import current_state as cs

LOG_DDL = "id string, v int, deleted tinyint, log_partition int, log_offset bigint"

entries = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 9), st.sampled_from([0, 0, 0, 1, 2])),
    min_size=0,
    max_size=14,
)


def _log(rows):
    # offsets rise in arrival order; each id keeps to one partition
    return [(i, v, d, ord(i) % 2, n) for n, (i, v, d) in enumerate(rows)]


def _brute_force(log):
    best = {}
    for row in log:
        flag = 1 if row[2] == 1 else 0
        rank = (flag, row[4])
        if row[0] not in best or rank > best[row[0]][0]:
            best[row[0]] = (rank, row)
    return sorted((r[0], r[1]) for (flag, _), r in best.values() if flag == 0)


def _view(spark, rows):
    df = spark.createDataFrame(rows, LOG_DDL)
    return sorted((r.id, r.v) for r in cs.current_view(df).collect())


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=entries, cut=st.integers(0, 14), copies=st.lists(st.integers(0, 13), max_size=4))
def test_view_laws(spark, rows, cut, copies):
    log = _log(rows)
    want = _brute_force(log)
    assert _view(spark, log) == want
    redelivered = log + [log[i] for i in copies if i < len(log)]
    assert _view(spark, redelivered) == want
    first, second = log[:cut], log[cut:]
    df = spark.createDataFrame(first, LOG_DDL)
    compacted = cs.compact(df).unionByName(spark.createDataFrame(second, LOG_DDL))
    assert sorted((r.id, r.v) for r in cs.current_view(cs.compact(compacted)).collect()) == want
