"""Customers across sales and support, now and at the time of each sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.operators import current_state as cs
from estela.operators.history import values_as_of
from estela.plans.replica import CURRENT_CUSTOMERS_SQL, CURRENT_SALES_SQL, CURRENT_TICKETS_SQL
from estela.plans.streams import FEED, INGEST_CUSTOMERS_SQL, STREAM_CURRENT_SALES_SQL
from estela.session import new_run_folder, utc_job
from estela.sources import topics
from estela.sources.tables import read_log, read_table, stage
from estela.specs import CUSTOMERS, SALES, TICKETS

PENDING = ("Abierto", "En proceso")


def customer_profiles(customers: DataFrame, sales: DataFrame, tickets: DataFrame) -> DataFrame:
    """One row per customer with totals of its sales and tickets; idle customers have zeros.

    Sales are summed per customer and product first. That gives each
    customer's main product (the largest amount, ties to the smallest id), and
    a customer with a large share of all sales reaches the second step as one
    row per product.
    """
    known = F.col("id_cliente").isNotNull()
    by_product = sales.where(known).groupBy("id_cliente", "id_producto").agg(
        F.count(F.lit(1)).alias("num_ventas"),
        F.coalesce(F.sum("monto"), F.lit(0)).alias("total_ventas"),
        F.max("fecha_venta").alias("ultima_venta"),
    )
    ranked = F.struct((-F.col("total_ventas")).alias("rank"), "id_producto")
    bought = by_product.groupBy(F.col("id_cliente").alias("id")).agg(
        F.sum("num_ventas").alias("num_ventas"),
        F.sum("total_ventas").alias("total_ventas"),
        F.max("ultima_venta").alias("ultima_venta"),
        F.min(F.when(F.col("id_producto").isNotNull(), ranked))["id_producto"].alias("producto_principal"),
    )
    hours = F.col("tiempo_resolucion_hrs")
    asked = tickets.where(known).groupBy(F.col("id_cliente").alias("id")).agg(
        F.count(F.lit(1)).alias("num_tickets"),
        F.count_if(F.col("estatus").isin(*PENDING)).alias("tickets_abiertos"),
        (F.sum(hours).cast("double") / F.nullif(F.count(hours), F.lit(0))).alias("horas_promedio"),
    )
    zero = lambda name, dtype="long": F.coalesce(F.col(name), F.lit(0)).cast(dtype).alias(name)
    return customers.join(bought, "id", "left").join(asked, "id", "left").select(
        "id",
        "nombre",
        "sector",
        "region",
        zero("num_ventas"),
        zero("total_ventas", "decimal(24,2)"),
        "ultima_venta",
        "producto_principal",
        zero("num_tickets"),
        zero("tickets_abiertos"),
        "horas_promedio",
    )


@utc_job
def customer_360(spark: SparkSession, tables: str) -> DataFrame:
    """Every live customer with its sales, main product and support tickets."""
    customers = cs.current_view(read_log(spark, tables, CUSTOMERS), columns=["nombre", "sector", "region"])
    sales = cs.current_view(read_log(spark, tables, SALES), columns=["id_cliente", "id_producto", "monto", "fecha_venta"])
    tickets = cs.current_view(read_log(spark, tables, TICKETS), columns=["id_cliente", "estatus", "tiempo_resolucion_hrs"])
    return customer_profiles(customers, sales, tickets)


@utc_job
def sales_as_sold(spark: SparkSession, tables: str) -> DataFrame:
    """Live sales with the sector and region their customer had when they were sold.

    A customer's versions are its changes in the topic, by broker time. Deletes
    are left out, so a deleted customer keeps its last version. Later
    reclassifications never change a sale's row.
    """
    feed = read_table(spark, tables, FEED)

    def changes(spec, *transport: str) -> DataFrame:
        return topics.log_rows(topics.decode_feed(feed.where(F.col("topic") == spec.topic), [spec]), spec, *transport)

    sales = cs.current_view(changes(SALES), columns=["id_cliente", "fecha_venta", "monto"])
    versions = changes(CUSTOMERS, "timestamp").where(cs.delete_flag() == 0).select(
        F.col("id").alias("id_cliente"),
        F.col("timestamp").alias("fecha_venta"),
        "log_offset",
        "sector",
        F.col("region").alias("region_cliente"),
    )
    stored = stage(sales, new_run_folder(spark, "sales_as_sold"))
    return values_as_of(stored, versions, "id_cliente", "fecha_venta", ["sector", "region_cliente"], "log_offset").select(
        "id", "id_cliente", "fecha_venta", "monto", "sector", "region_cliente"
    )


# Reference SQL (DuckDB dialect, tables registered as views by name).
CUSTOMER_360_SQL = f"""
WITH sales AS ({CURRENT_SALES_SQL}), tickets AS ({CURRENT_TICKETS_SQL}),
main AS (
    SELECT id_cliente, id_producto FROM sales WHERE id_producto IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY COALESCE(SUM(monto), 0) DESC, id_producto) = 1),
bought AS (SELECT id_cliente, COUNT(*) AS n, SUM(monto) AS total, MAX(fecha_venta) AS last FROM sales GROUP BY 1),
asked AS (
    SELECT id_cliente, COUNT(*) AS n, COUNT(*) FILTER (WHERE estatus IN ('Abierto', 'En proceso')) AS pending,
        AVG(CAST(tiempo_resolucion_hrs AS DOUBLE)) AS hours FROM tickets GROUP BY 1)
SELECT c.id, c.nombre, c.sector, c.region, COALESCE(b.n, 0) AS num_ventas,
    CAST(COALESCE(b.total, 0) AS DECIMAL(24,2)) AS total_ventas, b.last AS ultima_venta, m.id_producto AS producto_principal,
    COALESCE(a.n, 0) AS num_tickets, COALESCE(a.pending, 0) AS tickets_abiertos, a.hours AS horas_promedio
FROM ({CURRENT_CUSTOMERS_SQL}) c LEFT JOIN bought b ON b.id_cliente = c.id
LEFT JOIN main m ON m.id_cliente = c.id LEFT JOIN asked a ON a.id_cliente = c.id"""

SALES_AS_SOLD_SQL = f"""
WITH sent AS (
    SELECT "partition" AS log_partition, "offset" AS log_offset, MIN("timestamp") AS sent_at
    FROM change_messages WHERE topic = '{CUSTOMERS.topic}' GROUP BY 1, 2),
versions AS (
    SELECT id, sector, region, log_offset, sent_at
    FROM ({INGEST_CUSTOMERS_SQL}) c JOIN sent USING (log_partition, log_offset) WHERE deleted = 0)
SELECT s.id, s.id_cliente, s.fecha_venta, s.monto, v.sector, v.region AS region_cliente
FROM ({STREAM_CURRENT_SALES_SQL}) s LEFT JOIN versions v ON v.id = s.id_cliente AND v.sent_at <= s.fecha_venta
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY v.sent_at DESC NULLS LAST, v.log_offset DESC) = 1"""
