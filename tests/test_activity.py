"""Active customers over rolling periods: close to exact counts, and the same when built up run by run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from estela.plans import metrics
from estela.sources import versioned
from estela.sources.tables import read_log
from estela.specs import SALES
from tests.oracle import spark_rows, sql_rows


def rows(df):
    return {r.fecha: (r.clientes_7d, r.clientes_30d) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_estimates_are_within_five_percent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    days = lambda found: {day: [value for _, value in counts] for day, *counts in found}
    got = days(spark_rows(metrics.rolling_active_customers(spark, tables)))
    exact = days(sql_rows(tables, metrics.ROLLING_ACTIVE_CUSTOMERS_SQL))
    assert got.keys() == exact.keys() and len(got) > 10
    assert all(abs(g - e) <= 0.05 * e for day in exact for g, e in zip(got[day], exact[day], strict=True))


def test_stored_days_are_reused_and_changed_days_renewed(spark, odd, tmp_path):
    log = read_log(spark, odd, SALES)
    keep, tables = str(tmp_path / "keep"), [str(tmp_path / name) for name in ("early", "all")]
    log.where("log_offset % 10 < 8 AND log_offset < 200").write.parquet(f"{tables[0]}/fact_ventas_log.parquet")
    early = log.where("log_offset % 10 < 8 AND log_offset < 200")
    early.unionByName(log.where("log_offset >= 200")).unionByName(early).write.parquet(f"{tables[1]}/fact_ventas_log.parquet")
    for folder in tables:
        assert rows(metrics.rolling_active_customers(spark, folder, keep)) == rows(metrics.rolling_active_customers(spark, folder))
    assert log.where("log_offset >= 200").count() > 0
    assert sorted(versioned.committed_versions(spark, f"{keep}/resumenes")) == [0, 1]
    metrics.rolling_active_customers(spark, tables[1], keep)
    assert sorted(versioned.committed_versions(spark, f"{keep}/resumenes")) == [0, 1]


def test_moved_and_deleted_sales_leave_their_days(spark, odd, tmp_path):
    log = read_log(spark, odd, SALES).limit(0)
    at = lambda day: dt.datetime(2026, 1, day, 12)

    def version(offset, id, customer, day, deleted=0):
        known = {"id": id, "id_cliente": customer, "fecha_venta": day and at(day), "deleted": deleted, "log_partition": 0, "log_offset": offset}
        return tuple(known.get(name) for name in log.columns)

    first = [version(1, "a", "x", 1), version(2, "b", "y", 1), version(3, "c", "", 9), version(4, "d", None, 20)]
    later = [version(5, "a", "x", 12), version(6, "b", "y", 1, 1), version(7, "e", "z", 9)]
    path, keep = f"{tmp_path}/fact_ventas_log.parquet", str(tmp_path / "keep")
    write = lambda values: spark.createDataFrame(values, log.schema).write.mode("append").parquet(path)
    write(first)
    got = rows(metrics.rolling_active_customers(spark, str(tmp_path), keep))
    day = lambda n: dt.date(2026, 1, n)
    assert got == {day(1): (2, 2), day(9): (1, 3), day(20): (0, 3)}
    write(later)
    got = rows(metrics.rolling_active_customers(spark, str(tmp_path), keep))
    assert got == {day(9): (2, 2), day(12): (3, 3), day(20): (0, 3)}
    assert metrics.rolling_active_customers(spark, str(tmp_path)).where(F.col("fecha").isNull()).count() == 0
