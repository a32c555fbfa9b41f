"""Shared sales metrics for dashboards: every subtotal, and active customers over rolling periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.operators import activity
from estela.operators import current_state as cs
from estela.plans.replica import CURRENT_CUSTOMERS_SQL, CURRENT_PRODUCTS_SQL, CURRENT_SALES_SQL
from estela.session import new_run_folder, utc_job
from estela.sources import versioned
from estela.sources.tables import read_log
from estela.specs import CUSTOMERS, PRODUCTS, SALES

DIMENSIONS = ("mes", "sector", "categoria")


def sales_cube(sales: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """``num_ventas``, ``total_ventas`` and distinct ``clientes`` for every subset of the dimensions.

    ``sales`` may be summed beforehand: it has the dimensions, ``id_cliente``,
    ``num_ventas`` and ``total_ventas``. ``nivel`` names the dimensions of a
    row's subset, which tells a group of nulls from a subtotal. Rows are first
    reduced to one per customer and finest group, so that the copies made for
    the subsets grow with customers, not with sales.
    """
    reduced = sales.groupBy(*dimensions, "id_cliente").agg(
        F.sum("num_ventas").alias("num_ventas"), F.sum("total_ventas").alias("total_ventas")
    )
    cube = reduced.cube(*dimensions).agg(
        F.grouping_id().alias("__level"),
        F.sum("num_ventas").alias("num_ventas"),
        F.sum("total_ventas").cast("decimal(24,2)").alias("total_ventas"),
        F.count_distinct("id_cliente").alias("clientes"),
    )
    bits = {name: 1 << (len(dimensions) - 1 - i) for i, name in enumerate(dimensions)}
    named = [F.when(F.col("__level").bitwiseAND(bit) == 0, F.lit(name)) for name, bit in bits.items()]
    return cube.select(F.concat_ws(",", *named).alias("nivel"), *dimensions, "num_ventas", "total_ventas", "clientes")


@utc_job
def monthly_sales_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Sales, amount and distinct customers by month, customer sector and product category.

    Sales are summed by customer, product and month before any join, so a
    customer with a tenth of all sales joins with a few rows only. Sales
    without a live customer or product are left out.
    """
    sales = cs.current_view(read_log(spark, tables, SALES), columns=["id_cliente", "id_producto", "fecha_venta", "monto"])
    customers = cs.current_view(read_log(spark, tables, CUSTOMERS), columns=["sector"])
    products = cs.current_view(read_log(spark, tables, PRODUCTS), columns=["categoria"])
    summed = sales.groupBy("id_cliente", "id_producto", F.trunc("fecha_venta", "month").alias("mes")).agg(
        F.count(F.lit(1)).alias("num_ventas"), F.coalesce(F.sum("monto"), F.lit(0)).cast("decimal(24,2)").alias("total_ventas")
    )
    joined = summed.join(products.withColumnRenamed("id", "id_producto"), "id_producto")
    joined = joined.join(customers.withColumnRenamed("id", "id_cliente"), "id_cliente")
    return sales_cube(joined, DIMENSIONS)


def refresh_daily_customers(spark: SparkSession, log: DataFrame, folder: str) -> DataFrame:
    """Bring the customer sketches stored in ``folder`` up to date with the sales log, and return them.

    Only log rows beyond the stored offsets count as new, so redelivered rows
    change nothing. A sketch cannot forget a customer. So the days that any
    version of a newly logged sale names are summarised again from the live
    sales of those days; all other sketches are kept. The offsets are written
    before the sketches, under the same version: after a crash between the two,
    the next run repeats the work.
    """
    sketches, offsets = f"{folder}/resumenes", f"{folder}/posiciones"
    last = versioned.latest_version(spark, sketches)
    version = last[0] + 1 if last else 0
    read = {}
    if last:
        read = {r.log_partition: r.hasta for r in versioned.read_before(spark, offsets, version).collect()}
    beyond = ~F.col("log_partition").isin(*read) if read else F.lit(True)
    for partition, offset in read.items():
        beyond = beyond | ((F.col("log_partition") == partition) & (F.col("log_offset") > offset))
    new = log.where(beyond)
    reached = {r.log_partition: r.hasta for r in new.groupBy("log_partition").agg(F.max("log_offset").alias("hasta")).collect()}
    if last and not reached:
        return spark.read.schema(activity.DAILY_SCHEMA).parquet(last[1])

    if last:
        day = F.to_date("fecha_venta").alias("fecha")
        days = log.join(new.select("id"), "id", "left_semi").select(day).where("fecha IS NOT NULL").distinct()
        touched = log.select("id", day).join(days, "fecha", "left_semi").select("id")
        sales = cs.current_view(log.join(touched, "id", "left_semi"), columns=["id_cliente", "fecha_venta"])
        kept = spark.read.schema(activity.DAILY_SCHEMA).parquet(last[1]).join(days, "fecha", "left_anti")
        again = activity.daily_customers(sales).join(days, "fecha", "left_semi")
        daily = kept.unionByName(again)
    else:
        daily = activity.daily_customers(cs.current_view(log, columns=["id_cliente", "fecha_venta"]))
    schema = f"log_partition {log.schema['log_partition'].dataType.simpleString()}, hasta long"
    versioned.write_version(spark.createDataFrame(list((read | reached).items()), schema), offsets, version)
    return spark.read.schema(activity.DAILY_SCHEMA).parquet(versioned.write_version(daily, sketches, version))


@utc_job
def rolling_active_customers(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Distinct customers who bought in the last 7 and 30 days, estimated for every day with sales.

    ``folder`` keeps the daily sketches between runs, so that a run reads the
    customers of changed days only; without it, a new folder is taken.
    """
    folder = folder or new_run_folder(spark, "rolling_active_customers")
    return activity.rolling_customers(refresh_daily_customers(spark, read_log(spark, tables, SALES), folder))


# Reference SQL (DuckDB dialect, tables registered as views by name).
MONTHLY_SALES_CUBE_SQL = f"""
SELECT concat_ws(',', CASE WHEN GROUPING(mes) = 0 THEN 'mes' END, CASE WHEN GROUPING(sector) = 0 THEN 'sector' END,
        CASE WHEN GROUPING(categoria) = 0 THEN 'categoria' END) AS nivel,
    mes, sector, categoria, COUNT(*) AS num_ventas, CAST(COALESCE(SUM(monto), 0) AS DECIMAL(24,2)) AS total_ventas,
    COUNT(DISTINCT id_cliente) AS clientes
FROM (SELECT CAST(date_trunc('month', fecha_venta) AS DATE) AS mes, c.sector, p.categoria, s.monto, s.id_cliente
      FROM ({CURRENT_SALES_SQL}) s JOIN ({CURRENT_CUSTOMERS_SQL}) c ON s.id_cliente = c.id
      JOIN ({CURRENT_PRODUCTS_SQL}) p ON s.id_producto = p.id) j
GROUP BY CUBE (mes, sector, categoria)"""

ROLLING_ACTIVE_CUSTOMERS_SQL = f"""
WITH s AS (SELECT CAST(fecha_venta AS DATE) AS fecha, id_cliente FROM ({CURRENT_SALES_SQL}) v WHERE fecha_venta IS NOT NULL)
SELECT d.fecha, CAST(COUNT(DISTINCT s.id_cliente) FILTER (WHERE s.fecha > d.fecha - 7) AS DOUBLE) AS clientes_7d,
    CAST(COUNT(DISTINCT s.id_cliente) AS DOUBLE) AS clientes_30d
FROM (SELECT DISTINCT fecha FROM s) d JOIN s ON s.fecha <= d.fecha AND s.fecha > d.fecha - 30
GROUP BY d.fecha"""
