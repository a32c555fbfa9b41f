"""Sales, ticket and budget reports over current-state rows.

Joins of facts to dimensions are plain equi-joins; Spark chooses a broadcast
join only when the dimension's estimated size (plan statistics, then runtime
statistics under adaptive execution) is below
``spark.sql.autoBroadcastJoinThreshold``, and a shuffle join otherwise, where
adaptive skew handling splits hot keys. Aggregations are hash aggregates with
map-side partial sums, so a key holding a third of all rows costs one partial
row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estela.functions.scalar import round2_half_even

RANKING_SUM = "total_ventas"
RANKING_COUNT = "num_transacciones"


def amount_sum(col: str = "monto") -> Column:
    """Exact decimal sum; nulls add nothing and an all-null group gives 0."""
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(24,2)")).cast("decimal(24,2)")


def sales_ranking(sales: DataFrame, dim: DataFrame, link: str, label: str) -> DataFrame:
    """Rank dimension names by summed sale amount and number of sales.

    ``sales`` are live sales (``link``, ``monto``); ``dim`` live dimension rows
    (``id``, ``nombre``). Unmatched or null links drop out; namesakes of
    different ids merge, since the grouping is by name.

    Sales are first summed per link id (a partial aggregate, so a hot
    product costs one row per task), and only those per-id totals are
    joined to the dimension and regrouped by name.
    """
    per_id = (
        sales.select(F.col(link).alias("__link"), "monto")
        .where(F.col("__link").isNotNull())
        .groupBy("__link")
        .agg(F.sum("monto").alias("__sum"), F.count(F.lit(1)).alias("__n"))
    )
    d = dim.select(F.col("id").alias("__link"), F.col("nombre").alias(label))
    return (
        per_id.join(d, "__link", "inner")
        .groupBy(label)
        .agg(amount_sum("__sum").alias(RANKING_SUM), F.sum("__n").cast("long").alias(RANKING_COUNT))
        .orderBy(F.col(RANKING_SUM).desc(), F.col(label).asc_nulls_last())
    )


def hourly_sales(sales: DataFrame, since: Column | None = None) -> DataFrame:
    """Sales per clock hour of ``fecha_venta`` (``hora, num_ventas, monto_total``).

    ``since`` keeps sales at or after that instant, with no upper bound.
    Hours without sales are absent; null timestamps are left out.
    """
    s = sales.select("fecha_venta", "monto").where(F.col("fecha_venta").isNotNull())
    if since is not None:
        s = s.where(F.col("fecha_venta") >= since)
    return (
        s.groupBy(F.date_trunc("hour", F.col("fecha_venta")).alias("hora"))
        .agg(F.count(F.lit(1)).alias("num_ventas"), amount_sum().alias("monto_total"))
        .orderBy("hora")
    )


def ticket_summary(tickets: DataFrame, since: Column) -> DataFrame:
    """Tickets opened since ``since``, counted and averaged per (prioridad, estatus)."""
    t = tickets.select("prioridad", "estatus", "tiempo_resolucion_hrs", "fecha_apertura").where(
        F.col("fecha_apertura") >= since
    )
    hours = F.coalesce(F.col("tiempo_resolucion_hrs"), F.lit(0).cast("decimal(6,2)"))
    return (
        t.groupBy("prioridad", "estatus")
        .agg(F.count(F.lit(1)).alias("total"), F.sum(hours).alias("__hours"))
        .select(
            "prioridad",
            "estatus",
            "total",
            round2_half_even(F.col("__hours").cast("double") / F.col("total").cast("double")).alias(
                "avg_hrs_resolucion"
            ),
        )
        .orderBy(F.col("prioridad").asc_nulls_first(), F.col("estatus").asc_nulls_first())
    )


def budget_status(budget: DataFrame, year: Column) -> DataFrame:
    """Budget rows of ``year`` with the share of allocation spent."""
    zero = F.lit(0).cast("decimal(14,2)")
    asignado = F.coalesce(F.col("asignado"), zero)
    ejercido = F.coalesce(F.col("ejercido"), zero)
    ratio = F.try_divide(ejercido * F.lit(100), asignado)
    return (
        budget.where(F.col("anio") == year)
        .select(
            "area",
            "mes",
            "anio",
            asignado.alias("asignado"),
            ejercido.alias("ejercido"),
            F.coalesce(F.col("comprometido"), zero).alias("comprometido"),
            "estatus",
            F.when(asignado != 0, round2_half_even(ratio.cast("double"))).alias("pct_ejercido"),
        )
        .orderBy(
            F.col("anio").asc_nulls_first(), F.col("mes").asc_nulls_first(), F.col("area").asc_nulls_first()
        )
    )


def orphan_links(sales: DataFrame, links: dict[str, DataFrame]) -> DataFrame:
    """Live sales whose non-null link matches no live dimension id.

    The sales are read once and unpivoted into (id, columna, valor) rows; the
    dimensions' live ids are stacked as (columna, valor); one anti join on
    (columna, valor) keeps the orphans. Only ids and link values travel.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).alias("valor")) for c in links])
    facts = (
        sales.select("id", F.explode(pairs).alias("p"))
        .select("id", "p.columna", "p.valor")
        .where(F.col("valor").isNotNull())
    )
    known = None
    for column, dim in links.items():
        ids = dim.select(F.lit(column).alias("columna"), F.col("id").alias("valor"))
        known = ids if known is None else known.unionByName(ids)
    return facts.join(known, ["columna", "valor"], "left_anti").select("id", "columna", "valor")


def approx_daily_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct buying customers per UTC day, estimated with HyperLogLog++.

    Each task keeps one fixed-size sketch per day, so memory and shuffle do
    not grow with the number of customers. ``rsd`` 0.01 keeps estimates well
    inside a 5% relative error.
    """
    return (
        sales.where(F.col("fecha_venta").isNotNull())
        .groupBy(F.to_date("fecha_venta").alias("fecha"))
        .agg(F.approx_count_distinct("id_cliente", rsd).cast("long").alias("clientes"))
    )
