"""Intermediate results of multi-step text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from estela.sources import tables


def stage(df: DataFrame, folder: str) -> DataFrame:
    """Write a step's result below the shared work folder and read it back.

    Texts make large shuffles; Spark is told to drop a step's shuffle files
    once its result is written, so a job never needs more disk than its largest step.
    """
    df.sparkSession.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return tables.stage(df, folder)
