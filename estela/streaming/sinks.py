"""Exactly-once micro-batch sinks on plain Parquet.

``foreachBatch`` is at-least-once: after a failure the last batch is run
again. Each batch therefore writes into a folder named after its batch id,
``<table>/b=<batch>-<attempt>``, and a batch whose folder has already
committed (``_SUCCESS``) is skipped on replay. Uncommitted attempts hold only
Spark's ``_temporary`` staging files, and readers list only committed batch
folders, so a table is every committed batch folder under its root.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estela.sources.versioned import committed_folders


def _batch_prefix(batch_id: int) -> str:
    return f"b={batch_id:012d}-"


def committed_batch(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """Folder of ``batch_id``'s committed write under ``root``, if any."""
    return committed_batches(spark, root, lambda number, _: number == batch_id).get(batch_id)


def write_batch(df: DataFrame, root: str, batch_id: int, top_offset: int | None = None) -> str:
    """Write one micro-batch's rows to ``root`` exactly once.

    ``top_offset``, the largest offset among the rows, is kept in the folder
    name (``b=<batch>-o<offset>-<attempt>``), so readers looking for offsets
    from some point on can skip whole folders without opening them.
    """
    done = committed_batch(df.sparkSession, root, batch_id)
    if done:
        return done
    tag = f"o{top_offset}-" if top_offset is not None else ""
    path = f"{root.rstrip('/')}/{_batch_prefix(batch_id)}{tag}{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All committed batches of a table (empty when nothing was written yet).

    Only folders whose write committed are read, so files of an attempt that
    died mid-write never show.
    """
    return read_paths(spark, [path for _, path in sorted(committed_batches(spark, root).items())], schema)


def top_offset_of(path: str) -> int | None:
    """The largest offset recorded in a batch folder's name, if any."""
    parts = path.rstrip("/").rsplit("/", 1)[-1].split("-")
    for part in parts[1:]:
        if part.startswith("o") and part[1:].lstrip("-").isdigit():
            return int(part[1:])
    return None


def read_batches_reaching(spark: SparkSession, root: str, schema: T.StructType, low: int) -> DataFrame:
    """Committed batches that may hold offsets at or above ``low``.

    Folders whose recorded top offset is below ``low`` are skipped unread;
    folders without a recorded offset are always read.
    """

    def reaches(_: int, path: str) -> bool:
        top = top_offset_of(path)
        return top is None or top >= low

    return read_paths(spark, [path for _, path in sorted(committed_batches(spark, root, reaches).items())], schema)


def not_yet_logged(rows: DataFrame, logged: DataFrame, low: int | None = None) -> DataFrame:
    """Drop rows whose (log_partition, log_offset) the log already holds.

    Redelivered messages carry an offset at or below ones already logged, so
    only logged rows from the batch's smallest offset ``low`` on are
    compared; the literal bound prunes older Parquet files and row groups by
    statistics.
    """
    if low is None:
        low = rows.agg(F.min("log_offset")).first()[0]
    if low is None:
        return rows
    recent = logged.where(F.col("log_offset") >= F.lit(low)).select("log_partition", "log_offset")
    return rows.join(recent, ["log_partition", "log_offset"], "left_anti")


def committed_batches(
    spark: SparkSession, root: str, wanted: Callable[[int, str], bool] = lambda number, path: True
) -> dict[int, str]:
    """Committed batch folders under ``root`` that are ``wanted``: batch id -> folder."""
    return dict(committed_folders(spark, root, "b=", wanted))


def read_paths(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """The rows of some batch folders; with no folders, a frame known to be empty when it is planned.

    The limit is what tells the planner: joins and resolutions of a table that
    holds nothing yet then drop out of the plan.
    """
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)
