"""Relational databases over JDBC.

Reads split a table into parallel ranges of a numeric or date column (or an
explicit list of predicates), so each executor reads its own slice. Writes
from a stream replace a micro-batch's own rows before appending them, so a
replayed batch never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str] | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 8,
    predicates: Sequence[str] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole table in parallel ranges.

    With ``partition_column`` the range ``[lower_bound, upper_bound]`` is cut
    into ``num_partitions`` strides; rows outside it still land in the first
    or last stride, so none is lost. ``predicates`` instead gives one
    ``WHERE`` clause per partition; they must cover every row exactly once
    (e.g. ``mod(hash, n) = i`` plus an ``IS NULL`` clause).
    """
    props = dict(properties or {})
    query = table if not columns else f"(SELECT {', '.join(columns)} FROM {table}) src"
    if predicates:
        return spark.read.jdbc(url, query, predicates=list(predicates), properties=props)
    if partition_column:
        return spark.read.jdbc(
            url,
            query,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, query, properties=props)


def batch_writer(url: str, table: str, properties: dict[str, str] | None = None, key_columns=("log_partition", "log_offset")):
    """A ``foreachBatch`` function appending each micro-batch to ``table``.

    Rows carry their (partition, offset) identity; rows of the batch already
    in the table (a replay after a failure) are skipped by an anti join with
    the table's keys in the batch's offset range, read in parallel.
    """
    props = dict(properties or {})

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(list(key_columns))
        low = rows.agg(F.min(key_columns[-1])).first()[0]
        if low is None:
            return
        existing = spark.read.jdbc(
            url, f"(SELECT {', '.join(key_columns)} FROM {table} WHERE {key_columns[-1]} >= {int(low)}) k", properties=props
        )
        fresh = rows.join(existing, list(key_columns), "left_anti")
        fresh.write.jdbc(url, table, mode="append", properties=props)

    return write
