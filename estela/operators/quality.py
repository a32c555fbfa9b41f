"""Data-quality scorecards.

A scorecard rates one domain per day: how many live rows pass the domain's
validation rule. Rules read nulls as the column type's zero ('' for text, 0
for numbers), the way the analytical replica stores them, except where a rule
says a null fails. Each rule is evaluated once per row; the day grouping is a
single hash aggregate with map-side partial counts, so the shuffle carries
one small row per (task, day) whatever the input size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estela.functions.scalar import epoch_day, first_of_month, present_text, round2_half_even, zero_filled
from estela.specs import BUDGET, CUSTOMERS, EMPLOYEES, PRODUCTS, SALES, TICKETS, TableSpec

THRESHOLD = 95.0

@dataclass(frozen=True)
class QualityRule:
    """What a domain's rows must satisfy, and which day they belong to."""

    domain: str
    spec: TableSpec
    day: Callable[[], Column]
    rule: Callable[[], Column]

    @property
    def needed_columns(self) -> list[str]:
        return self.spec.column_names


def _num(spec: TableSpec, name: str) -> Column:
    return zero_filled(name, spec.column(name).dtype)


def _in(name: str, values: list[str]) -> Column:
    return F.coalesce(F.col(name), F.lit("")).isin(values)


# Valid vocabularies of the source system, as stored (exact text).
SALE_STATUSES = ["Pendiente", "Pagada", "Cancelada", "En proceso"]
TICKET_PRIORITIES = ["Alta", "Media", "Baja"]
TICKET_STATUSES = ["Abierto", "En proceso", "Resuelto", "Cancelado"]


def _sales_rule() -> Column:
    return (
        F.col("id_cliente").isNotNull()
        & F.col("id_producto").isNotNull()
        & F.col("id_empleado").isNotNull()
        & (_num(SALES, "cantidad") > 0)
        & (_num(SALES, "monto") > 0)
        & (_num(SALES, "descuento") >= 0)
        & _in("estatus", SALE_STATUSES)
    )


def _tickets_rule() -> Column:
    return (
        (_num(TICKETS, "tiempo_resolucion_hrs") >= 0)
        & _in("prioridad", TICKET_PRIORITIES)
        & _in("estatus", TICKET_STATUSES)
    )


def _budget_rule() -> Column:
    return (
        (_num(BUDGET, "asignado") >= 0)
        & (_num(BUDGET, "ejercido") >= 0)
        & (_num(BUDGET, "comprometido") >= 0)
    )


def _all_present(*names: str) -> Callable[[], Column]:
    def rule() -> Column:
        out = F.lit(True)
        for n in names:
            out = out & present_text(n)
        return out

    return rule


def _products_rule() -> Column:
    return _all_present("nombre", "categoria", "unidad")() & (_num(PRODUCTS, "precio") > 0)


RULES: dict[str, QualityRule] = {
    "ventas": QualityRule("ventas", SALES, lambda: epoch_day(F.col("fecha_venta")), _sales_rule),
    "operaciones": QualityRule("operaciones", TICKETS, lambda: epoch_day(F.col("fecha_apertura")), _tickets_rule),
    "presupuesto": QualityRule(
        "presupuesto", BUDGET, lambda: first_of_month(F.col("anio"), F.col("mes")), _budget_rule
    ),
    "clientes": QualityRule(
        "clientes", CUSTOMERS, lambda: epoch_day(F.col("created_at")), _all_present("nombre", "region", "sector", "tipo")
    ),
    "productos": QualityRule("productos", PRODUCTS, lambda: epoch_day(F.col("created_at")), _products_rule),
    "empleados": QualityRule(
        "empleados", EMPLOYEES, lambda: epoch_day(F.col("created_at")), _all_present("nombre", "area", "puesto", "nivel")
    ),
}

# Stacking order of the six-domain scorecard.
DOMAINS = ["ventas", "operaciones", "presupuesto", "clientes", "productos", "empleados"]


def day_counts(rows: DataFrame, rule: QualityRule) -> DataFrame:
    """Per day: all rows and rows passing the rule (``fecha, total, valid``)."""
    return (
        rows.select(rule.day().alias("fecha"), rule.rule().alias("__ok"))
        .groupBy("fecha")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("__ok")).alias("valid"))
    )


def score(counts: DataFrame, domain: str, threshold: float = THRESHOLD) -> DataFrame:
    """Turn ``(fecha, total, valid)`` counts of one domain into scorecard rows."""
    return score_by_domain(counts.withColumn("dominio", F.lit(domain)), threshold)


def score_by_domain(counts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Scorecard rows from ``(dominio, fecha, total, valid)`` counts of several domains."""
    pct = round2_half_even(F.col("valid").cast("double") * F.lit(100.0) / F.col("total").cast("double"))
    return counts.select(
        F.col("dominio"),
        F.col("fecha"),
        F.col("total").cast("long").alias("filas_totales"),
        F.col("valid").cast("long").alias("filas_validas"),
        (F.col("total") - F.col("valid")).cast("long").alias("filas_invalidas"),
        pct.alias("porcentaje_calidad"),
        F.when(pct >= F.lit(threshold), F.lit("OK")).otherwise(F.lit("Alerta")).alias("estado"),
        F.concat(F.lit("Validación de "), F.col("dominio")).alias("observacion"),
    )


def row_counts(rows: DataFrame, domain: str) -> DataFrame:
    """Per-row contribution to the counts: ``dominio, fecha, total = 1, valid = 0/1``."""
    rule = RULES[domain]
    return rows.select(
        F.lit(domain).alias("dominio"),
        rule.day().alias("fecha"),
        F.lit(1).cast("long").alias("total"),
        F.when(rule.rule(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("valid"),
    )


def scorecard(rows: DataFrame, domain: str, threshold: float = THRESHOLD) -> DataFrame:
    """Daily scorecard of one domain over its current-state rows."""
    return score(day_counts(rows, RULES[domain]), domain, threshold)


def stack(cards: list[DataFrame]) -> DataFrame:
    out = cards[0]
    for c in cards[1:]:
        out = out.unionByName(c)
    return out
