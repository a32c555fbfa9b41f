"""Bulk copies of payroll tables and message exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.session import new_run_folder, utc_job
from estela.sources import files
from estela.sources.tables import read_table
from estela.specs import PAYROLL

PAYROLL_TABLES = ["ct_procesotimbrados", "ct_facturas"]


def _source(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name).select(*PAYROLL[name].fieldNames())


@utc_job
def export_view_to_topic(
    spark: SparkSession, tables: str, view: str = "ct_procesotimbrados", topic_folder: str | None = None
) -> DataFrame:
    """Publish every row of a view as one keyless JSON message; return what was sent."""
    target = topic_folder or f"{new_run_folder(spark, 'topics')}/{view}"
    files.publish(files.json_messages(read_table(spark, tables, view)), target)
    return spark.read.parquet(target).select("value")


def export_csv(df: DataFrame, folder: str, files_per_table: int | None = None) -> str:
    """Write ``df`` as several CSV files in the exchange format; only rows of a single partition are moved for it."""
    if files_per_table is None and df.rdd.getNumPartitions() == 1:
        files_per_table = 2
    return files.write_csv(df, folder, files=files_per_table)


@utc_job
def export_invoices_csv(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Export ``ct_facturas`` to CSV and return the rows loaded back by header name."""
    out = folder or f"{new_run_folder(spark, 'csv_export')}/ct_facturas"
    export_csv(_source(spark, tables, "ct_facturas"), out)
    return files.read_csv(spark, out, PAYROLL["ct_facturas"])


@utc_job
def copy_table(spark: SparkSession, source: DataFrame, name: str, staging: str, target_root: str) -> str:
    """Export one table to CSV, load it by header name, append it to its sorted target."""
    csv_folder = export_csv(source, f"{staging}/{name}")
    loaded = files.read_csv(spark, csv_folder, PAYROLL[name])
    return files.append_sorted(loaded, f"{target_root}/{name}")


@utc_job
def bulk_copy(
    spark: SparkSession, sources: dict[str, DataFrame], staging: str, target_root: str
) -> DataFrame:
    """Copy tables one at a time through CSV, then count each target's rows."""
    for name, df in sources.items():
        copy_table(spark, df, name, staging, target_root)
    return row_counts({name: spark.read.parquet(f"{target_root}/{name}") for name in sources})


@utc_job
def bulk_copy_payroll(
    spark: SparkSession, tables: str, names: Sequence[str] = PAYROLL_TABLES, work: str | None = None
) -> DataFrame:
    root = work or new_run_folder(spark, "bulk_copy")
    sources = {n: _source(spark, tables, n) for n in names}
    return bulk_copy(spark, sources, f"{root}/staging", f"{root}/tables")


def row_counts(tables_by_name: dict[str, DataFrame]) -> DataFrame:
    """Physical row count per table (``tabla, count``), duplicates included."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("count")).select(F.lit(name).alias("tabla"), "count")
        for name, df in tables_by_name.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@utc_job
def load_row_counts(spark: SparkSession, tables: str, names: Sequence[str] = PAYROLL_TABLES) -> DataFrame:
    return row_counts({n: read_table(spark, tables, n) for n in names})


# Reference SQL (DuckDB dialect, tables registered as views by name).
INVOICES_SQL = f"SELECT {', '.join(PAYROLL['ct_facturas'].fieldNames())} FROM ct_facturas"
LOAD_ROW_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{n}' AS tabla, COUNT(*) AS count FROM {n}" for n in PAYROLL_TABLES)
