"""Row-level security over current state."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.operators import current_state as cs
from estela.operators import reports, security
from estela.plans.replica import current_view_sql
from estela.session import utc_job
from estela.sources.tables import read_log
from estela.specs import CUSTOMERS, GRANTS, PRODUCTS, SALES

DEFAULT_USER = "analista_norte"
DEFAULT_ROLES = ("Analista_Norte",)
DEFAULT_EMAIL = "mata_27@ventas.example.net"


@utc_job
def sales_for_user(spark: SparkSession, tables: str, user: str = DEFAULT_USER) -> DataFrame:
    """Live sales visible to a database user (regional analysts, the manager)."""
    sales = cs.current_view(read_log(spark, tables, SALES)).select(*SALES.column_names)
    return security.user_policy(sales, user)


@utc_job
def customers_for_roles(spark: SparkSession, tables: str, roles: Iterable[str] = DEFAULT_ROLES) -> DataFrame:
    """Live customers visible to a set of dashboard roles (filters ANDed)."""
    customers = cs.current_view(read_log(spark, tables, CUSTOMERS)).select(*CUSTOMERS.column_names)
    return security.role_filter(customers, roles)


@utc_job
def sales_for_email(spark: SparkSession, tables: str, email: str = DEFAULT_EMAIL) -> DataFrame:
    """Live sales visible to ``email`` under the live region grants."""
    sales = cs.current_view(read_log(spark, tables, SALES)).select(*SALES.column_names)
    grants = cs.current_view(read_log(spark, tables, GRANTS), columns=["email", "region"])
    return security.mapping_filter(sales, grants, email)


@utc_job
def sales_by_product_for_user(spark: SparkSession, tables: str, user: str = DEFAULT_USER) -> DataFrame:
    """The product ranking over only the sales ``user`` may see."""
    sales = cs.current_view(read_log(spark, tables, SALES), columns=["id_producto", "monto", "region"])
    visible = security.user_policy(sales, user)
    products = cs.current_view(read_log(spark, tables, PRODUCTS), columns=["nombre"])
    return reports.sales_ranking(visible, products, "id_producto", "nombre_producto")


def metrics_by_email(sales: DataFrame, grants: DataFrame) -> DataFrame:
    """Monthly sales, amount and distinct customers for every email, over the regions granted to it.

    Emails with the same regions share one calculation. Sales are first summed
    by region, month and customer. Each such row then counts for its own region
    and once more for those who see everything.
    """
    scopes = security.granted_scopes(grants)
    summed = sales.groupBy("region", F.trunc("fecha_venta", "month").alias("mes"), "id_cliente").agg(
        F.count(F.lit(1)).alias("num_ventas"), F.coalesce(F.sum("monto"), F.lit(0)).alias("total_ventas")
    )
    seen_as = F.explode(F.array_distinct(F.array("region", F.lit(security.GRANT_ALL)))).alias("region")
    visible = summed.select(seen_as, "mes", "id_cliente", "num_ventas", "total_ventas")
    regions = scopes.select("scope").distinct().select("scope", F.explode("scope").alias("region"))
    metrics = visible.join(regions, "region").groupBy("scope", "mes").agg(
        F.sum("num_ventas").alias("num_ventas"),
        F.sum("total_ventas").cast("decimal(24,2)").alias("total_ventas"),
        F.count_distinct("id_cliente").alias("clientes"),
    )
    return scopes.join(metrics, "scope").select("email", "mes", "num_ventas", "total_ventas", "clientes")


@utc_job
def sales_metrics_per_user(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly sales metrics for all dashboard users at once, each under their own live grants."""
    sales = cs.current_view(read_log(spark, tables, SALES), columns=["region", "fecha_venta", "monto", "id_cliente"])
    return metrics_by_email(sales, cs.current_view(read_log(spark, tables, GRANTS), columns=["email", "region"]))


# Reference SQL (DuckDB dialect, tables registered as views by name) stating
# what the policies return for the default principals.
_LIVE_SALES = current_view_sql("fact_ventas_log", SALES.column_names)
RLS_SALES_FOR_USER_SQL = f"SELECT * FROM ({_LIVE_SALES}) s WHERE region = 'NORTE'"
RLS_CUSTOMERS_FOR_ROLES_SQL = (
    f"SELECT * FROM ({current_view_sql('dim_clientes_log', CUSTOMERS.column_names)}) c WHERE region = 'Norte'"
)
RLS_ROWS_BY_MAPPING_SQL = (
    f"SELECT * FROM ({_LIVE_SALES}) s WHERE EXISTS (SELECT 1 FROM "
    f"({current_view_sql('user_region_mapping_log', GRANTS.column_names)}) g "
    f"WHERE g.email = '{DEFAULT_EMAIL}' AND (g.region = 'TODAS' OR g.region = s.region))"
)
RLS_SALES_BY_PRODUCT_FOR_USER_SQL = (
    "SELECT p.nombre AS nombre_producto, CAST(COALESCE(SUM(s.monto), 0) AS DECIMAL(24,2)) AS total_ventas, "
    f"COUNT(*) AS num_transacciones FROM ({RLS_SALES_FOR_USER_SQL}) s "
    f"JOIN ({current_view_sql('dim_productos_log', PRODUCTS.column_names)}) p ON s.id_producto = p.id "
    "GROUP BY p.nombre ORDER BY total_ventas DESC"
)
SALES_METRICS_PER_USER_SQL = f"""
WITH g AS ({current_view_sql('user_region_mapping_log', GRANTS.column_names)})
SELECT e.email, CAST(date_trunc('month', s.fecha_venta) AS DATE) AS mes, COUNT(*) AS num_ventas,
    CAST(COALESCE(SUM(s.monto), 0) AS DECIMAL(24,2)) AS total_ventas, COUNT(DISTINCT s.id_cliente) AS clientes
FROM (SELECT DISTINCT email FROM g) e JOIN ({_LIVE_SALES}) s
    ON EXISTS (SELECT 1 FROM g WHERE g.email = e.email AND (g.region = 'TODAS' OR g.region = s.region))
GROUP BY 1, 2"""
