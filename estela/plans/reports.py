"""Sales rankings, monitoring datasets, quality scorecards and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.operators import current_state as cs
from estela.operators import quality, reports
from estela.plans.replica import current_view_sql, star_row_counts
from estela.session import as_of_literal, utc_job
from estela.sources.tables import read_log
from estela.specs import BUDGET, CUSTOMERS, EMPLOYEES, PRODUCTS, SALES, TICKETS

DOMAIN_SPECS = {
    "ventas": SALES,
    "operaciones": TICKETS,
    "presupuesto": BUDGET,
    "clientes": CUSTOMERS,
    "productos": PRODUCTS,
    "empleados": EMPLOYEES,
}


def _live(spark: SparkSession, tables: str, spec, columns=None) -> DataFrame:
    return cs.current_view(read_log(spark, tables, spec), columns=columns)


@utc_job
def sales_by_product(spark: SparkSession, tables: str) -> DataFrame:
    sales = _live(spark, tables, SALES, ["id_producto", "monto"])
    products = _live(spark, tables, PRODUCTS, ["nombre"])
    return reports.sales_ranking(sales, products, "id_producto", "nombre_producto")


@utc_job
def sales_by_employee(spark: SparkSession, tables: str) -> DataFrame:
    sales = _live(spark, tables, SALES, ["id_empleado", "monto"])
    employees = _live(spark, tables, EMPLOYEES, ["nombre"])
    return reports.sales_ranking(sales, employees, "id_empleado", "nombre_empleado")


def _rated_log(spark: SparkSession, tables: str, domain: str) -> DataFrame:
    """A domain's log rows narrowed to (dominio, id, version, day, rule result).

    Rules and days are functions of one row, so they can be evaluated on
    every logged version and the winner's values picked afterwards.
    """
    rule = quality.RULES[domain]
    log = read_log(spark, tables, DOMAIN_SPECS[domain])
    return log.select(
        F.lit(domain).alias("dominio"),
        "id",
        "deleted",
        "log_offset",
        rule.day().alias("fecha"),
        rule.rule().alias("ok"),
    )


def rated_scorecard(spark: SparkSession, tables: str, domains: list[str]) -> DataFrame:
    """Scorecard rows of several domains from one resolution and one aggregate.

    The domains' narrowed logs are stacked, resolved per (dominio, id) in a
    single window (one shuffle), and counted per (dominio, fecha) in a single
    partial aggregate, instead of one resolution and one aggregate per domain.
    """
    stacked = quality.stack([_rated_log(spark, tables, d) for d in domains])
    winners = cs.latest_by(stacked, ["dominio", "id"], cs.delete_wins_order())
    counts = (
        cs.live_rows(winners)
        .groupBy("dominio", "fecha")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("ok")).alias("valid"))
    )
    return quality.score_by_domain(counts)


@utc_job
def domain_scorecard(spark: SparkSession, tables: str, domain: str) -> DataFrame:
    return rated_scorecard(spark, tables, [domain])


@utc_job
def quality_sales(spark: SparkSession, tables: str) -> DataFrame:
    return domain_scorecard(spark, tables, "ventas")


@utc_job
def quality_tickets(spark: SparkSession, tables: str) -> DataFrame:
    return domain_scorecard(spark, tables, "operaciones")


@utc_job
def quality_budget(spark: SparkSession, tables: str) -> DataFrame:
    return domain_scorecard(spark, tables, "presupuesto")


@utc_job
def quality_customers(spark: SparkSession, tables: str) -> DataFrame:
    return domain_scorecard(spark, tables, "clientes")


@utc_job
def quality_products(spark: SparkSession, tables: str) -> DataFrame:
    return domain_scorecard(spark, tables, "productos")


@utc_job
def quality_employees(spark: SparkSession, tables: str) -> DataFrame:
    return domain_scorecard(spark, tables, "empleados")


@utc_job
def scorecard_all(spark: SparkSession, tables: str) -> DataFrame:
    """All six domain scorecards (row order open)."""
    return rated_scorecard(spark, tables, quality.DOMAINS)


@utc_job
def quality_scorecard(spark: SparkSession, tables: str, view_name: str = "vw_calidad_datos") -> DataFrame:
    """The six-domain scorecard, also published as a temp view for SQL."""
    card = scorecard_all(spark, tables)
    card.createOrReplaceTempView(view_name)
    return card


@utc_job
def monitor_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The scorecard, newest days first (null day last), then by domain."""
    return scorecard_all(spark, tables).orderBy(F.col("fecha").desc_nulls_last(), F.col("dominio").asc())


@utc_job
def monitor_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    return star_row_counts(spark, tables)


@utc_job
def monitor_hourly_sales(spark: SparkSession, tables: str, as_of: str | None = None) -> DataFrame:
    """Sales per clock hour over the trailing seven days, no upper bound."""
    since = as_of_literal(spark, as_of) - F.expr("INTERVAL 7 DAYS")
    return reports.hourly_sales(_live(spark, tables, SALES, ["fecha_venta", "monto"]), since)


@utc_job
def monitor_tickets(spark: SparkSession, tables: str, as_of: str | None = None) -> DataFrame:
    """Tickets opened in the trailing 30 days per priority and status."""
    since = as_of_literal(spark, as_of) - F.expr("INTERVAL 30 DAYS")
    cols = ["prioridad", "estatus", "tiempo_resolucion_hrs", "fecha_apertura"]
    return reports.ticket_summary(_live(spark, tables, TICKETS, cols), since)


@utc_job
def monitor_budget(spark: SparkSession, tables: str, as_of: str | None = None) -> DataFrame:
    """This year's budget rows with the share of allocation spent."""
    year = F.year(as_of_literal(spark, as_of))
    return reports.budget_status(_live(spark, tables, BUDGET), year)


@utc_job
def orphan_sales_report(spark: SparkSession, tables: str) -> DataFrame:
    """Live sales whose customer, product or employee link has no live target."""
    sales = _live(spark, tables, SALES, ["id_cliente", "id_producto", "id_empleado"])
    links = {
        "id_cliente": _live(spark, tables, CUSTOMERS, []),
        "id_producto": _live(spark, tables, PRODUCTS, []),
        "id_empleado": _live(spark, tables, EMPLOYEES, []),
    }
    return reports.orphan_links(sales, links)


@utc_job
def approx_daily_active_customers(spark: SparkSession, tables: str) -> DataFrame:
    sales = _live(spark, tables, SALES, ["id_cliente", "fecha_venta"])
    return reports.approx_daily_customers(sales)


# Reference SQL (DuckDB dialect, tables registered as views by name) stating
# what the reports return; tests compare the jobs with it.

AS_OF_SQL = "TIMESTAMPTZ '2026-02-27 18:00:00+00'"
_LIVE_SALES = current_view_sql("fact_ventas_log", SALES.column_names)
_LIVE_PRODUCTS = current_view_sql("dim_productos_log", PRODUCTS.column_names)
_LIVE_EMPLOYEES = current_view_sql("dim_empleados_log", EMPLOYEES.column_names)
_LIVE_CUSTOMERS = current_view_sql("dim_clientes_log", CUSTOMERS.column_names)
_LIVE_TICKETS = current_view_sql("fact_operaciones_log", TICKETS.column_names)
_LIVE_BUDGET = current_view_sql("fact_presupuesto_log", BUDGET.column_names)


def _ranking_sql(dim: str, link: str, label: str, sales: str = _LIVE_SALES) -> str:
    return (
        f"SELECT d.nombre AS {label}, CAST(COALESCE(SUM(s.monto), 0) AS DECIMAL(24,2)) AS total_ventas, "
        f"COUNT(*) AS num_transacciones FROM ({sales}) s JOIN ({dim}) d ON s.{link} = d.id "
        f"GROUP BY d.nombre ORDER BY total_ventas DESC"
    )


SALES_BY_PRODUCT_SQL = _ranking_sql(_LIVE_PRODUCTS, "id_producto", "nombre_producto")
SALES_BY_EMPLOYEE_SQL = _ranking_sql(_LIVE_EMPLOYEES, "id_empleado", "nombre_empleado")


def _pct_sql(num: str, den: str) -> str:
    return f"round_even(CAST({num} AS DOUBLE) * 100.0 / CAST({den} AS DOUBLE) * 100.0, 0) / 100.0"


def _scorecard_sql(domain: str, live: str, day: str, rule: str) -> str:
    pct = _pct_sql("v", "t")
    return (
        f"SELECT '{domain}' AS dominio, fecha, t AS filas_totales, v AS filas_validas, t - v AS filas_invalidas, "
        f"{pct} AS porcentaje_calidad, CASE WHEN {pct} >= 95 THEN 'OK' ELSE 'Alerta' END AS estado, "
        f"'Validación de {domain}' AS observacion FROM (SELECT {day} AS fecha, COUNT(*) AS t, "
        f"COUNT(*) FILTER (WHERE {rule}) AS v FROM ({live}) x GROUP BY 1) g"
    )


def _day(ts: str) -> str:
    return f"CAST(COALESCE({ts}, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS DATE)"


def _present(*cols: str) -> str:
    return " AND ".join(f"COALESCE({c}, '') <> ''" for c in cols)


# Day and rule of each domain, in SQL.
QUALITY_SQL_PARTS = {
    "ventas": (
        _day("fecha_venta"),
        "id_cliente IS NOT NULL AND id_producto IS NOT NULL AND id_empleado IS NOT NULL AND COALESCE(cantidad, 0) > 0 "
        "AND COALESCE(monto, 0) > 0 AND COALESCE(descuento, 0) >= 0 "
        "AND COALESCE(estatus, '') IN ('Pendiente', 'Pagada', 'Cancelada', 'En proceso')",
    ),
    "operaciones": (
        _day("fecha_apertura"),
        "COALESCE(tiempo_resolucion_hrs, 0) >= 0 AND COALESCE(prioridad, '') IN ('Alta', 'Media', 'Baja') "
        "AND COALESCE(estatus, '') IN ('Abierto', 'En proceso', 'Resuelto', 'Cancelado')",
    ),
    "presupuesto": (
        "CASE WHEN mes BETWEEN 1 AND 12 AND anio BETWEEN 1 AND 9999 THEN make_date(anio, mes, 1) END",
        "COALESCE(asignado, 0) >= 0 AND COALESCE(ejercido, 0) >= 0 AND COALESCE(comprometido, 0) >= 0",
    ),
    "clientes": (_day("created_at"), _present("nombre", "region", "sector", "tipo")),
    "productos": (_day("created_at"), _present("nombre", "categoria", "unidad") + " AND COALESCE(precio, 0) > 0"),
    "empleados": (_day("created_at"), _present("nombre", "area", "puesto", "nivel")),
}


def scorecard_sql(live_by_domain: dict[str, str]) -> str:
    """The stacked scorecard over the given live-row queries, one per domain."""
    return " UNION ALL ".join(
        f"({_scorecard_sql(d, live_by_domain[d], *QUALITY_SQL_PARTS[d])})" for d in quality.DOMAINS
    )


_LIVE_BY_DOMAIN = {
    "ventas": _LIVE_SALES,
    "operaciones": _LIVE_TICKETS,
    "presupuesto": _LIVE_BUDGET,
    "clientes": _LIVE_CUSTOMERS,
    "productos": _LIVE_PRODUCTS,
    "empleados": _LIVE_EMPLOYEES,
}
QUALITY_SALES_SQL = _scorecard_sql("ventas", _LIVE_SALES, *QUALITY_SQL_PARTS["ventas"])
QUALITY_TICKETS_SQL = _scorecard_sql("operaciones", _LIVE_TICKETS, *QUALITY_SQL_PARTS["operaciones"])
QUALITY_BUDGET_SQL = _scorecard_sql("presupuesto", _LIVE_BUDGET, *QUALITY_SQL_PARTS["presupuesto"])
QUALITY_CUSTOMERS_SQL = _scorecard_sql("clientes", _LIVE_CUSTOMERS, *QUALITY_SQL_PARTS["clientes"])
QUALITY_PRODUCTS_SQL = _scorecard_sql("productos", _LIVE_PRODUCTS, *QUALITY_SQL_PARTS["productos"])
QUALITY_EMPLOYEES_SQL = _scorecard_sql("empleados", _LIVE_EMPLOYEES, *QUALITY_SQL_PARTS["empleados"])
QUALITY_SCORECARD_SQL = scorecard_sql(_LIVE_BY_DOMAIN)
MONITOR_QUALITY_SQL = f"SELECT * FROM ({QUALITY_SCORECARD_SQL}) q ORDER BY fecha DESC NULLS LAST, dominio"
MONITOR_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS tabla, COUNT(*) AS registros FROM ({live}) x"
    for name, live in (
        ("dim_clientes", _LIVE_CUSTOMERS),
        ("dim_productos", _LIVE_PRODUCTS),
        ("dim_empleados", _LIVE_EMPLOYEES),
        ("fact_ventas", _LIVE_SALES),
        ("fact_operaciones", _LIVE_TICKETS),
        ("fact_presupuesto", _LIVE_BUDGET),
    )
)
MONITOR_HOURLY_SALES_SQL = (
    f"SELECT date_trunc('hour', fecha_venta) AS hora, COUNT(*) AS num_ventas, "
    f"CAST(COALESCE(SUM(monto), 0) AS DECIMAL(24,2)) AS monto_total FROM ({_LIVE_SALES}) s "
    f"WHERE fecha_venta >= {AS_OF_SQL} - INTERVAL 7 DAY GROUP BY 1 ORDER BY 1"
)
MONITOR_TICKETS_SQL = (
    "SELECT prioridad, estatus, COUNT(*) AS total, "
    "round_even(CAST(SUM(COALESCE(tiempo_resolucion_hrs, 0)) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) * 100.0, 0) / 100.0 "
    "AS avg_hrs_resolucion "
    f"FROM ({_LIVE_TICKETS}) t WHERE fecha_apertura >= {AS_OF_SQL} - INTERVAL 30 DAY "
    "GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"
)
MONITOR_BUDGET_SQL = (
    "SELECT area, mes, anio, COALESCE(asignado, 0) AS asignado, COALESCE(ejercido, 0) AS ejercido, "
    "COALESCE(comprometido, 0) AS comprometido, estatus, CASE WHEN COALESCE(asignado, 0) <> 0 THEN "
    f"{_pct_sql('COALESCE(ejercido, 0)', 'COALESCE(asignado, 0)')} END AS pct_ejercido "
    f"FROM ({_LIVE_BUDGET}) b WHERE anio = year({AS_OF_SQL}) ORDER BY anio NULLS FIRST, mes NULLS FIRST, area NULLS FIRST"
)
ORPHAN_SALES_REPORT_SQL = " UNION ALL ".join(
    f"SELECT s.id, '{col}' AS columna, s.{col} AS valor FROM ({_LIVE_SALES}) s "
    f"WHERE s.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ({dim}) d WHERE d.id = s.{col})"
    for col, dim in (("id_cliente", _LIVE_CUSTOMERS), ("id_producto", _LIVE_PRODUCTS), ("id_empleado", _LIVE_EMPLOYEES))
)
