"""Reading stored tables.

A *table folder* holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a directory of part files). Replica logs are
named ``<table>_log``. Reads declare nothing beyond the path: Parquet carries
the schema, Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estela.specs import TableSpec


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_log(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """The replica log of ``spec`` with its declared column order."""
    df = read_table(spark, folder, f"{spec.name}_log")
    return df.select(*spec.log_columns)


def stage(df: DataFrame, folder: str) -> DataFrame:
    """Write a (small, reused) intermediate result to ``folder`` and read it back.

    Cuts the lineage so later branches that read it do not recompute it;
    the folder should be under the cluster's shared work folder.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)
