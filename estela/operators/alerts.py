"""Threshold alerts over current state.

An alert is a scalar query (a one-row count), a comparator and a threshold.
Evaluation is a union of one-row global aggregates, so it costs one partial
count per task and a single-row final merge whatever the input size.
Schedules are metadata: the caller passes the clock reading ``as_of``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estela.functions.scalar import hour_boundaries_between
from estela.session import new_run_folder
from estela.sources.tables import stage

OPERATORS: dict[str, Callable[[Column, Column], Column]] = {
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
    "=": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
}


@dataclass(frozen=True)
class AlertRule:
    name: str
    operator: str
    threshold: int
    active: bool = True
    schedule: str = ""

    def fires(self, value: Column) -> Column:
        return OPERATORS[self.operator](value, F.lit(self.threshold))


def count_where(df: DataFrame, predicate: Column) -> DataFrame:
    """One row holding the number of rows passing ``predicate`` (0 when none)."""
    return df.agg(F.count_if(predicate).cast("long").alias("value"))


def single_alert(value_row: DataFrame, rule: AlertRule) -> DataFrame:
    """``(value, fired)`` for one rule from a one-row ``value`` frame."""
    return value_row.select(F.col("value"), rule.fires(F.col("value")).alias("fired"))


def sales_today(sales: DataFrame, as_of: Column) -> DataFrame:
    """Live sales dated on the UTC day of ``as_of``."""
    return count_where(sales, F.to_date("fecha_venta") == F.to_date(as_of))


def overspent_this_month(budget: DataFrame, as_of: Column) -> DataFrame:
    """Budget rows of the current month whose stored status says overspent."""
    return count_where(
        budget,
        (F.col("estatus") == "Sobreejercido") & (F.col("anio") == F.year(as_of)) & (F.col("mes") == F.month(as_of)),
    )


def stale_high_priority(tickets: DataFrame, as_of: Column, hours: int = 24) -> DataFrame:
    """High-priority tickets still open more than ``hours`` hour boundaries after opening."""
    opened = F.col("fecha_apertura")
    return count_where(
        tickets,
        (F.col("prioridad") == "Alta")
        & F.col("estatus").isin("Abierto", "En proceso")
        & (opened <= as_of)
        & (hour_boundaries_between(opened, as_of) > hours),
    )


def low_quality_today(scorecard: DataFrame, as_of: Column, threshold: float = 95.0) -> DataFrame:
    """Scorecard rows of the UTC day of ``as_of`` rated below ``threshold``."""
    return count_where(
        scorecard, (F.col("fecha") == F.to_date(as_of)) & (F.col("porcentaje_calidad") < F.lit(threshold))
    )


def active_count(employees: DataFrame) -> DataFrame:
    return count_where(employees, F.coalesce(F.col("activo"), F.lit(False)))


# The rule set, with the source system's schedules kept as metadata.
RULES = [
    AlertRule("low_sales", "<", 5, True, "0 18 * * *"),
    AlertRule("overspent_budget", ">", 0, True, "0 9 1 * *"),
    AlertRule("stale_high_tickets", ">", 0, True, "0 */4 * * *"),
    AlertRule("quality_below_95", ">", 0, True, "0 7 * * *"),
    AlertRule("active_employees", ">", 0, False, "0 8 * * 1"),
]
RULES_BY_NAME = {r.name: r for r in RULES}


def evaluate(values: dict[str, DataFrame], as_of: Column, rules: list[AlertRule] = RULES) -> DataFrame:
    """One row per active rule: ``alert_name, evaluated_at, value, operator, threshold, fired``."""
    parts = []
    for rule in rules:
        if not rule.active:
            continue
        v = values[rule.name]
        parts.append(
            v.select(
                F.lit(rule.name).alias("alert_name"),
                as_of.alias("evaluated_at"),
                F.col("value").cast("long").alias("value"),
                F.lit(rule.operator).alias("operator"),
                F.lit(rule.threshold).cast("long").alias("threshold"),
                rule.fires(F.col("value")).alias("fired"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def firing(evaluations: DataFrame, rules: list[AlertRule] = RULES) -> Column:
    """Whether a logged evaluation fired under its rule's comparator."""
    cond = F.lit(False)
    for rule in rules:
        cond = F.when(F.col("alert_name") == rule.name, rule.fires(F.col("value"))).otherwise(cond)
    return (F.col("state") == "ok") & F.col("value").isNotNull() & cond


def next_allowed(firings: DataFrame, grace_seconds: int) -> DataFrame:
    """``(alert_name, evaluation_id, next)``: the first firing that is at least the grace period later.

    Time is cut into slots of one grace period, so the next firing lies in the
    following slot or is the first one of a later slot. Only the firings of a
    slot are sorted together; of all other slots a single row is looked at.
    """
    grace = F.lit(grace_seconds * 1_000_000)
    micros = F.unix_micros("evaluated_at")
    slot = F.floor(micros / grace)
    point = F.struct(micros.alias("t"), F.col("evaluation_id").alias("id"))
    found = firings.select("alert_name", slot.alias("slot"), micros.alias("t"), "evaluation_id", point.alias("firing"))
    asked = firings.select(
        "alert_name", (slot + 1).alias("slot"), (micros + grace).alias("t"), "evaluation_id", F.lit(None).cast(found.schema["firing"].dataType).alias("firing")
    )
    both = found.union(asked)
    # Backwards in time, a question comes after the firings of its own moment.
    backwards = Window.partitionBy("alert_name", "slot").orderBy(F.desc("t"), F.col("firing").isNull(), F.desc("evaluation_id"))
    within = both.withColumn("near", F.last("firing", ignorenulls=True).over(backwards)).where("firing is null")
    slots = both.groupBy("alert_name", "slot").agg(F.min("firing").alias("first"))
    later = Window.partitionBy("alert_name").orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select("alert_name", "slot", F.last("first", ignorenulls=True).over(later).alias("far"))
    return within.join(slots, ["alert_name", "slot"]).select(
        "alert_name", "evaluation_id", F.coalesce("near", "far")["id"].alias("next")
    )


def sent_firings(firings: DataFrame, grace_seconds: int, folder: str) -> DataFrame:
    """``evaluation_id`` of the firings that send a notification.

    An alert's first firing is sent, and each later one that is at least
    ``grace_seconds`` after the last *sent* one, ties going to the smaller id.
    Firings may carry ``notified``, a decision taken before: true stays sent,
    false stays silent, null is decided now.

    Which firing is sent depends on all before it, yet nothing is folded in
    order: every firing points to the next one it would allow, and the sent
    ones are those reached from the first. Each turn marks what is reached and
    doubles the length of all pointers, so a chain of n notifications takes
    about log2(n) turns, each written below ``folder``.
    """
    if "notified" not in firings.columns:
        firings = firings.withColumn("notified", F.lit(None).cast("boolean"))
    firings = firings.where(F.col("evaluated_at").isNotNull() & F.coalesce("notified", F.lit(True)))
    if grace_seconds <= 0:
        return firings.select("evaluation_id")
    first = firings.groupBy("alert_name").agg(F.min_by("evaluation_id", F.struct("evaluated_at", "evaluation_id")).alias("first"))
    decided = firings.join(first, "alert_name").select(
        "alert_name", "evaluation_id", ((F.col("evaluation_id") == F.col("first")) | F.coalesce("notified", F.lit(False))).alias("sent")
    )
    state = stage(decided.join(next_allowed(firings, grace_seconds), ["alert_name", "evaluation_id"]).drop("alert_name"), f"{folder}/turn-0")
    turn = 0
    while not state.where("sent and next is not null").isEmpty():
        turn += 1
        reached = state.where("sent and next is not null").select(F.col("next").alias("evaluation_id"), F.lit(True).alias("reached")).distinct()
        pointers = state.select(F.col("evaluation_id").alias("next"), F.col("next").alias("after"))
        moved = state.join(reached, "evaluation_id", "left").join(pointers, "next", "left")
        state = stage(
            moved.select("evaluation_id", (F.col("sent") | F.coalesce("reached", F.lit(False))).alias("sent"), F.col("after").alias("next")),
            f"{folder}/turn-{turn}",
        )
    return state.where("sent").select("evaluation_id")


def grace_notifications(evaluations: DataFrame, grace_seconds: int = 14_400) -> DataFrame:
    """Notifications sent for a log of evaluations, by the rules of :func:`sent_firings`."""
    ev = evaluations.dropDuplicates(["evaluation_id"])
    fired = ev.where(firing(ev)).select("alert_name", "evaluation_id", "evaluated_at", "value")
    sent = sent_firings(fired, grace_seconds, new_run_folder(evaluations.sparkSession, "grace_notifications"))
    return fired.join(sent, "evaluation_id", "left_semi").select("alert_name", "evaluation_id", "evaluated_at", "value")


def is_recent(as_of: Column, retention_seconds: int) -> Column:
    """Whether a row was evaluated at or after ``as_of`` minus the retention period."""
    return F.col("evaluated_at") >= as_of - F.make_dt_interval(secs=F.lit(retention_seconds))


def retain_recent(log: DataFrame, as_of: Column, retention_seconds: int = 7_776_000) -> DataFrame:
    """The recent rows of a log."""
    return log.where(is_recent(as_of, retention_seconds))
