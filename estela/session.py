"""Session settings, the reporting clock and the shared work folder."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Clock the star snapshot was cut at; reports read "now" from here unless the
# caller passes as_of or sets estela.as_of in the session.
DEFAULT_AS_OF = "2026-02-27 18:00:00"

AS_OF_CONF = "estela.as_of"

T = TypeVar("T")

# Settings every job expects: UTC wall clock, adaptive execution for runtime
# re-planning (partition coalescing, skew splits, broadcast conversion), and
# partition sizes that keep a task's input and shuffle blocks well inside an
# executor's memory. On a large cluster also raise spark.sql.shuffle.partitions
# (adaptive execution coalesces small ones back to the advisory size).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def build_session(master: str | None = None, app_name: str = "estela", **conf: str) -> SparkSession:
    """Create or fetch a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Run the session in UTC: days, hours and clock readings are UTC throughout."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def utc_job(job: Callable[..., T]) -> Callable[..., T]:
    """Decorate a ``(spark, ...)`` job so it always plans and runs in UTC."""

    @functools.wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        use_utc(spark)
        return job(spark, *args, **kwargs)

    return run


def as_of_literal(spark: SparkSession, as_of: str | None = None) -> Column:
    """The reporting clock as a timestamp literal (UTC)."""
    value = as_of or spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    return F.to_timestamp(F.lit(value))


def as_of_text(spark: SparkSession, as_of: str | None = None) -> str:
    return as_of or spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF


def shared_root(spark: SparkSession) -> str:
    """Cluster-wide folder for job outputs, streaming progress and snapshots.

    Uses the folder named by ``spark.checkpoint.dir``; falls back to the
    session's warehouse folder when the cluster names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/estela/{job}/{uuid.uuid4().hex}"

