"""Current-state tables of the replicated star, and log maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.operators import current_state as cs
from estela.session import new_run_folder, utc_job
from estela.sources import versioned
from estela.sources.tables import read_log
from estela.specs import BUDGET, CUSTOMERS, EMPLOYEES, GRANTS, PRODUCTS, SALES, TICKETS, TableSpec


@utc_job
def current(spark: SparkSession, tables: str, spec: TableSpec) -> DataFrame:
    """Live rows of ``spec``'s log: one per id, delete markers winning."""
    return cs.current_view(read_log(spark, tables, spec)).select(*spec.column_names)


@utc_job
def current_sales(spark: SparkSession, tables: str) -> DataFrame:
    return current(spark, tables, SALES)


@utc_job
def current_tickets(spark: SparkSession, tables: str) -> DataFrame:
    return current(spark, tables, TICKETS)


@utc_job
def current_budget(spark: SparkSession, tables: str) -> DataFrame:
    return current(spark, tables, BUDGET)


@utc_job
def current_customers(spark: SparkSession, tables: str) -> DataFrame:
    return current(spark, tables, CUSTOMERS)


@utc_job
def current_products(spark: SparkSession, tables: str) -> DataFrame:
    return current(spark, tables, PRODUCTS)


@utc_job
def current_employees(spark: SparkSession, tables: str) -> DataFrame:
    return current(spark, tables, EMPLOYEES)


@utc_job
def current_grants(spark: SparkSession, tables: str) -> DataFrame:
    return current(spark, tables, GRANTS)


def sales_at_read_position(log: DataFrame, bounds: DataFrame) -> DataFrame:
    """Live sales as they stood when each partition was read up to its bound."""
    return cs.current_view_at(log, bounds).select(*SALES.column_names)


@utc_job
def latest_sales_by_arrival(spark: SparkSession, tables: str) -> DataFrame:
    """Sales when the last-arrived version wins, so re-inserts come back."""
    return cs.latest_by_arrival(read_log(spark, tables, SALES)).select(*SALES.column_names)


@utc_job
def latest_grants_by_update_time(spark: SparkSession, tables: str) -> DataFrame:
    """Grants resolved by their own ``updated_at``, arrival order breaking ties."""
    return cs.latest_by_version(read_log(spark, tables, GRANTS), "updated_at").select(*GRANTS.column_names)


def compact_log(log: DataFrame, target_root: str) -> DataFrame:
    """Compact a log into a new version under ``target_root`` and read it back.

    The source is only read; the compacted log becomes the latest version at
    the target, so readers switch to it atomically when the write commits.
    Sorting within files by key keeps Parquet min/max statistics selective
    for key lookups.
    """
    spark = log.sparkSession
    compacted = cs.compact(log).sortWithinPartitions("id")
    path = versioned.write_version(compacted, target_root)
    return spark.read.parquet(path)


@utc_job
def compact_sales_log(spark: SparkSession, tables: str, target_root: str | None = None) -> DataFrame:
    target = target_root or new_run_folder(spark, "fact_ventas_log_compacted")
    return compact_log(read_log(spark, tables, SALES), target).select(*SALES.log_columns)


@utc_job
def star_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Live ids per star table (``tabla, registros``), zero for an empty table.

    The six logs' version columns are stacked and resolved per (tabla, id)
    in one window, then counted in one aggregate.
    """
    specs = (CUSTOMERS, PRODUCTS, EMPLOYEES, SALES, TICKETS, BUDGET)
    parts = [read_log(spark, tables, s).select(F.lit(s.name).alias("tabla"), "id", "deleted", "log_offset") for s in specs]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    live = cs.live_rows(cs.latest_by(stacked, ["tabla", "id"], cs.delete_wins_order()))
    counts = live.groupBy("tabla").agg(F.count(F.lit(1)).alias("registros"))
    names = spark.createDataFrame([(s.name,) for s in specs], "tabla string")
    return names.join(counts, "tabla", "left").select(
        "tabla", F.coalesce(F.col("registros"), F.lit(0)).cast("long").alias("registros")
    )


# Reference SQL (DuckDB dialect, tables registered as views by name) stating
# what the current-state queries return; tests compare the jobs with it.
def current_view_sql(log_table: str, columns: list[str], order: str = "flag DESC, log_offset DESC") -> str:
    cols = ", ".join(columns)
    return (
        f"SELECT {cols} FROM (SELECT *, CASE WHEN deleted = 1 THEN 1 ELSE 0 END AS flag, "
        f"row_number() OVER (PARTITION BY id ORDER BY {order}) AS rn FROM {log_table}) v "
        f"WHERE rn = 1 AND flag = 0"
    )


CURRENT_SALES_SQL = current_view_sql("fact_ventas_log", SALES.column_names)
CURRENT_TICKETS_SQL = current_view_sql("fact_operaciones_log", TICKETS.column_names)
CURRENT_BUDGET_SQL = current_view_sql("fact_presupuesto_log", BUDGET.column_names)
CURRENT_CUSTOMERS_SQL = current_view_sql("dim_clientes_log", CUSTOMERS.column_names)
CURRENT_PRODUCTS_SQL = current_view_sql("dim_productos_log", PRODUCTS.column_names)
CURRENT_EMPLOYEES_SQL = current_view_sql("dim_empleados_log", EMPLOYEES.column_names)
CURRENT_GRANTS_SQL = current_view_sql("user_region_mapping_log", GRANTS.column_names)
LATEST_SALES_BY_ARRIVAL_SQL = current_view_sql("fact_ventas_log", SALES.column_names, "log_offset DESC, flag DESC")
LATEST_GRANTS_BY_UPDATE_TIME_SQL = current_view_sql(
    "user_region_mapping_log", GRANTS.column_names, "updated_at DESC NULLS LAST, log_offset DESC, flag DESC"
)
COMPACT_SALES_LOG_SQL = (
    f"SELECT {', '.join(SALES.log_columns)} FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "
    "CASE WHEN deleted = 1 THEN 1 ELSE 0 END DESC, log_offset DESC) AS rn FROM fact_ventas_log) v WHERE rn = 1"
)
