"""Resolve change logs into current state.

A replica log holds many versions per key: the after-image of each insert or
update (``deleted = 0``) and the before-image of each delete (``deleted = 1``),
each with the ``(log_partition, log_offset)`` it arrived at. One key always
lies in one partition, so offsets of one key compare.

Resolution is a top-1 per key under a version order. It is written as
``row_number() = 1`` over a window partitioned by the key: Spark plans this as
a ``WindowGroupLimit`` that keeps one row per key *before* the shuffle (a
map-side combine, so a hot key ships at most one row per input task) and
again after it. Column pruning passes through the window, so a report that
needs three columns reads only those plus the version columns.

Filters on non-key columns must stay above the resolution: filtering a log by
a mutable column first would resurrect older versions. Callers therefore
filter the *result*; Catalyst pushes only key predicates below the window.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estela.specs import LOG_META

_RANK = "__version_rank"


def delete_flag(col: str = "deleted") -> Column:
    """1 for a delete marker, 0 otherwise (any value but 1 counts as live)."""
    return F.when(F.col(col) == 1, F.lit(1)).otherwise(F.lit(0))


def latest_by(log: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order`` (descending expressions).

    Exact duplicates tie and either copy may win, which is harmless since
    they are identical.
    """
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*keys).orderBy(*order)
    return log.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def delete_wins_order() -> list[Column]:
    """Replica order: a delete marker beats every live version, then the last arrival."""
    return [delete_flag().desc(), F.col("log_offset").desc()]


def arrival_order() -> list[Column]:
    """Last arrival wins, so a re-insert after a delete is live again."""
    return [F.col("log_offset").desc(), delete_flag().desc()]


def version_column_order(version: str) -> list[Column]:
    """Largest version value wins (null lowest), arrival order breaking ties."""
    return [F.col(version).desc_nulls_last(), F.col("log_offset").desc(), delete_flag().desc()]


def resolve(log: DataFrame, key: str = "id", order: Sequence[Column] | None = None) -> DataFrame:
    """Winning log row per key, delete markers included (the compacted log)."""
    return latest_by(log, key, order or delete_wins_order())


def live_rows(winners: DataFrame, drop_meta: bool = True) -> DataFrame:
    """Keep winners that are live and, by default, drop the log bookkeeping."""
    live = winners.where(delete_flag() == 0)
    if drop_meta:
        live = live.drop(*[c for c in LOG_META if c in winners.columns])
    return live


def current_view(log: DataFrame, key: str = "id", columns: Iterable[str] | None = None) -> DataFrame:
    """Live rows of a log under the replica order (a delete hides a key for good).

    ``columns`` optionally narrows the output; the version columns are read
    regardless, and the projection is pushed into the Parquet scan.
    """
    if columns is not None:
        wanted = list(dict.fromkeys([key, *columns]))
        log = log.select(*wanted, *[c for c in LOG_META if c not in wanted])
    return live_rows(resolve(log, key))


def latest_by_arrival(log: DataFrame, key: str = "id") -> DataFrame:
    """Live rows when the last-arrived version wins (keys may be reused)."""
    return live_rows(latest_by(log, key, arrival_order()))


def latest_by_version(log: DataFrame, version: str, key: str = "id") -> DataFrame:
    """Live rows when a version column of the row itself decides."""
    return live_rows(latest_by(log, key, version_column_order(version)))


def log_prefix(log: DataFrame, bounds: DataFrame) -> DataFrame:
    """Rows of ``log`` at or below a read position.

    ``bounds`` holds ``(log_partition, bound)``: one upper offset per topic
    partition. Partitions without a bound contribute nothing. The bounds
    table has one row per partition, so the join is planned as a broadcast.
    """
    b = bounds.select("log_partition", F.col("bound").cast("long").alias("__bound"))
    return (
        log.join(F.broadcast(b), "log_partition", "inner")
        .where(F.col("log_offset") <= F.col("__bound"))
        .drop("__bound")
    )


def current_view_at(log: DataFrame, bounds: DataFrame, key: str = "id") -> DataFrame:
    """Current view as it stood when the log was read up to ``bounds``."""
    return current_view(log_prefix(log, bounds), key)


def compact(log: DataFrame, key: str = "id") -> DataFrame:
    """One row per key: the replica-order winner with its bookkeeping columns.

    Delete markers stay so that a replay of older versions cannot revive a
    deleted key; exact duplicates disappear. The current view of the output
    equals that of the input, and compacting is idempotent.
    """
    return resolve(log, key)

