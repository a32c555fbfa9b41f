"""Versioned Parquet tables: write a new version, then switch readers to it.

Plain Parquet has no row-level update, so every rewrite (compaction,
backfill, upsert, pruning) writes a complete new version into a folder of its
own, ``<root>/v=<n>-<attempt>``, and never touches a folder that readers may
be reading. A version is visible once Spark's job commit has written its
``_SUCCESS`` marker; readers take the highest committed version. Writing a
version that is already committed is a no-op, which makes replays
idempotent. Nothing is ever deleted: an abandoned attempt is simply never
committed, and old versions stay readable until an operator retires them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

_WIDTH = 10


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def committed_folders(
    spark: SparkSession, root: str, mark: str, wanted: Callable[[int, str], bool] = lambda number, path: True
) -> Iterator[tuple[int, str]]:
    """Committed folders ``<root>/<mark><n>-...``, newest number first, once per number.

    The file system is asked about a folder's commit only when the caller gets
    to it, and only if ``wanted(number, path)``, so a look at the newest few
    costs one listing, however many older ones there are.
    """
    fs, p = _fs_and_path(spark, root)
    if not fs.exists(p):
        return
    folders = [status.getPath() for status in fs.listStatus(p) if status.isDirectory() and status.getPath().getName().startswith(mark)]
    numbered = [(int(folder.getName()[len(mark) :].split("-", 1)[0]), folder.toString(), folder) for folder in folders]
    last = None
    for number, path, folder in sorted(numbered, key=lambda item: (-item[0], item[1])):
        if number != last and wanted(number, path) and fs.exists(folder.suffix("/_SUCCESS")):
            last = number
            yield number, path


def committed_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed versions under ``root``: version number -> folder."""
    return dict(committed_folders(spark, root, "v="))


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> tuple[int, str] | None:
    """Number and folder of the highest committed version (lower than ``below``), if any."""
    return next(committed_folders(spark, root, "v=", lambda number, _: below is None or number < below), None)


def write_version(df: DataFrame, root: str, version: int | None = None) -> str:
    """Write ``df`` as version ``version`` (default: next) of the table at ``root``.

    Returns the version's folder. An already committed version is kept as is.
    """
    spark = df.sparkSession
    if version is None:
        last = latest_version(spark, root)
        version = last[0] + 1 if last else 0
    for _, done in committed_folders(spark, root, "v=", lambda number, _: number == version):
        return done
    path = f"{root.rstrip('/')}/v={version:0{_WIDTH}d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The highest committed version, or None (or an empty frame of ``schema``)."""
    last = latest_version(spark, root)
    if last is None:
        if schema is None:
            return None
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(last[1])


def read_before(spark: SparkSession, root: str, version: int, schema=None) -> DataFrame | None:
    """The highest committed version below ``version`` (the input of ``version``)."""
    last = latest_version(spark, root, below=version)
    if last is None:
        return None if schema is None else spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(last[1])
