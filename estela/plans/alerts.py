"""Alert jobs: evaluate rules at a clock reading, notify with a grace period,
and prune the evaluation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.operators import alerts
from estela.operators import current_state as cs
from estela.plans.replica import CURRENT_BUDGET_SQL, CURRENT_EMPLOYEES_SQL, CURRENT_SALES_SQL, CURRENT_TICKETS_SQL
from estela.plans.reports import QUALITY_SCORECARD_SQL, scorecard_all
from estela.session import as_of_literal, new_run_folder, utc_job
from estela.sources import versioned
from estela.sources.tables import read_log, read_table, stage
from estela.specs import BUDGET, EMPLOYEES, SALES, TICKETS


def _live(spark, tables, spec, columns):
    return cs.current_view(read_log(spark, tables, spec), columns=columns)


@utc_job
def low_sales_value(spark: SparkSession, tables: str, as_of: str | None = None) -> DataFrame:
    return alerts.sales_today(_live(spark, tables, SALES, ["fecha_venta"]), as_of_literal(spark, as_of))


@utc_job
def overspent_value(spark: SparkSession, tables: str, as_of: str | None = None) -> DataFrame:
    budget = _live(spark, tables, BUDGET, ["estatus", "anio", "mes"])
    return alerts.overspent_this_month(budget, as_of_literal(spark, as_of))


@utc_job
def stale_tickets_value(spark: SparkSession, tables: str, as_of: str | None = None) -> DataFrame:
    tickets = _live(spark, tables, TICKETS, ["prioridad", "estatus", "fecha_apertura"])
    return alerts.stale_high_priority(tickets, as_of_literal(spark, as_of))


@utc_job
def quality_value(spark: SparkSession, tables: str, as_of: str | None = None) -> DataFrame:
    return alerts.low_quality_today(scorecard_all(spark, tables), as_of_literal(spark, as_of))


@utc_job
def active_employees_value(spark: SparkSession, tables: str, as_of: str | None = None) -> DataFrame:
    return alerts.active_count(_live(spark, tables, EMPLOYEES, ["activo"]))


VALUE_QUERIES = {
    "low_sales": low_sales_value,
    "overspent_budget": overspent_value,
    "stale_high_tickets": stale_tickets_value,
    "quality_below_95": quality_value,
    "active_employees": active_employees_value,
}


def _single(name: str):
    def run(spark: SparkSession, tables: str, as_of: str | None = None) -> DataFrame:
        return alerts.single_alert(VALUE_QUERIES[name](spark, tables, as_of), alerts.RULES_BY_NAME[name])

    run.__name__ = f"alert_{name}"
    run.__doc__ = f"``(value, fired)`` of the {name} rule."
    return run


alert_low_sales = _single("low_sales")
alert_overspent = _single("overspent_budget")
alert_stale_tickets = _single("stale_high_tickets")
alert_quality = _single("quality_below_95")
alert_active_employees = _single("active_employees")


def _not_in(rows: DataFrame, folder: str, key: list[str]) -> DataFrame:
    """The rows whose key the stored table does not hold yet."""
    spark = rows.sparkSession
    return rows.join(spark.read.parquet(folder).select(*key), key, "left_anti") if versioned.exists(spark, folder) else rows


@utc_job
def alert_evaluate_rules(
    spark: SparkSession, tables: str, as_of: str | None = None, log_root: str | None = None
) -> DataFrame:
    """Evaluate every active rule and append the results to an evaluation log.

    Returns the rows of this evaluation. A rule is logged once per clock
    reading, however often the job runs. The log is a Parquet table appended
    to once per evaluation, partitioned by evaluation day so retention can
    drop whole days.
    """
    clock = as_of_literal(spark, as_of)
    values = {r.name: VALUE_QUERIES[r.name](spark, tables, as_of) for r in alerts.RULES if r.active}
    result = alerts.evaluate(values, clock)
    root = log_root or new_run_folder(spark, "alert_evaluation_log")
    (
        _not_in(result, root, ["alert_name", "evaluated_at"]).withColumn("evaluation_day", F.to_date("evaluated_at"))
        .write.mode("append")
        .partitionBy("evaluation_day")
        .parquet(root)
    )
    return spark.read.parquet(root).where(F.col("evaluated_at") == clock).drop("evaluation_day")


@utc_job
def alert_grace_notifications(
    spark: SparkSession, tables: str, grace_seconds: int = 14_400, notification_root: str | None = None
) -> DataFrame:
    """Notifications sent from the evaluation log; those not yet in the notification table are appended."""
    sent = alerts.grace_notifications(read_table(spark, tables, "alert_evaluations"), grace_seconds)
    root = notification_root or new_run_folder(spark, "alert_notifications")
    _not_in(sent, root, ["evaluation_id"]).write.mode("append").parquet(root)
    return spark.read.parquet(root)


def prune_evaluation_log(log: DataFrame, log_root: str, as_of: str | None = None, retention_seconds: int = 7_776_000) -> DataFrame:
    """Replace the stored log with its last ``retention_seconds``, as a new version."""
    spark = log.sparkSession
    kept = alerts.retain_recent(log, as_of_literal(spark, as_of), retention_seconds)
    path = versioned.write_version(kept, log_root)
    return spark.read.parquet(path)


@utc_job
def alert_log_retention(spark: SparkSession, tables: str, as_of: str | None = None, log_root: str | None = None) -> DataFrame:
    """Prune ``alert_evaluations`` to the last 90 days as the log's next version."""
    log = read_table(spark, tables, "alert_evaluations").select(
        "evaluation_id", "alert_name", "scheduled_for", "evaluated_at", "value", "state"
    )
    root = log_root or new_run_folder(spark, "alert_evaluations")
    return prune_evaluation_log(log, root, as_of)


LOG_COLUMNS = ["evaluation_id", "alert_name", "scheduled_for", "evaluated_at", "value", "state"]


def due_evaluations(spark: SparkSession, tables: str, as_of: str | None = None) -> DataFrame:
    """Every active rule evaluated at the clock reading, as rows of the evaluation log."""
    clock = as_of_literal(spark, as_of)
    values = {r.name: VALUE_QUERIES[r.name](spark, tables, as_of) for r in alerts.RULES if r.active}
    moment = F.date_format(clock, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return alerts.evaluate(values, clock).select(
        F.concat("alert_name", F.lit("@"), moment).alias("evaluation_id"),
        "alert_name",
        clock.alias("scheduled_for"),
        "evaluated_at",
        F.col("value").cast("double").alias("value"),
        F.lit("ok").alias("state"),
    )


@utc_job
def run_alert_cycle(
    spark: SparkSession,
    tables: str,
    as_of: str | None = None,
    root: str | None = None,
    grace_seconds: int = 14_400,
    retention_seconds: int = 7_776_000,
) -> DataFrame:
    """One scheduler run on one stored log: evaluate the rules, notify, prune; return the log.

    ``root`` keeps the log (a new version each run, read by the next) and the
    notification table; the first run starts from ``alert_evaluations``. What
    was once decided about a notification never changes. A run that stops
    half-way is simply repeated: evaluations and notifications are only added
    where their id is missing.
    """
    home, work = root or new_run_folder(spark, "alert_cycle"), new_run_folder(spark, "alert_cycle_steps")
    log = versioned.read_current(spark, f"{home}/log")
    if log is None:
        first = read_table(spark, tables, "alert_evaluations").select(*LOG_COLUMNS).dropDuplicates(["evaluation_id"])
        log = first.withColumn("notified", F.lit(None).cast("boolean"))
    due = due_evaluations(spark, tables, as_of).join(log.select("evaluation_id"), "evaluation_id", "left_anti")
    log = log.select(*LOG_COLUMNS, "notified").unionByName(due, allowMissingColumns=True)
    log = stage(log.withColumn("fired", F.coalesce(alerts.firing(log), F.lit(False))), f"{work}/log")

    sent = alerts.sent_firings(log.where("fired"), grace_seconds, work).withColumn("sent", F.lit(True))
    notified = F.coalesce("notified", "sent", F.lit(False))
    decided = stage(log.join(sent, "evaluation_id", "left").select(*LOG_COLUMNS, "fired", notified.alias("notified")), f"{work}/decided")
    notifications = decided.where("notified").select("alert_name", "evaluation_id", "evaluated_at", "value")
    _not_in(notifications, f"{home}/notifications", ["evaluation_id"]).write.mode("append").parquet(f"{home}/notifications")
    outdated = F.coalesce(~alerts.is_recent(as_of_literal(spark, as_of), retention_seconds), F.lit(False))
    return spark.read.parquet(versioned.write_version(decided.where(~outdated), f"{home}/log"))


# Reference SQL (DuckDB dialect, tables registered as views by name) stating
# what the single-alert queries return at the default clock.
_AS_OF = "TIMESTAMPTZ '2026-02-27 18:00:00+00'"


def _alert_sql(value_sql: str, test: str) -> str:
    return f"SELECT value, value {test} AS fired FROM (SELECT CAST(({value_sql}) AS BIGINT) AS value) v"


ALERT_LOW_SALES_SQL = _alert_sql(
    f"SELECT COUNT(*) FROM ({CURRENT_SALES_SQL}) s WHERE CAST(fecha_venta AS DATE) = CAST({_AS_OF} AS DATE)", "< 5"
)
ALERT_OVERSPENT_SQL = _alert_sql(
    f"SELECT COUNT(*) FROM ({CURRENT_BUDGET_SQL}) b WHERE estatus = 'Sobreejercido' "
    f"AND anio = year({_AS_OF}) AND mes = month({_AS_OF})",
    "> 0",
)
ALERT_STALE_TICKETS_SQL = _alert_sql(
    f"SELECT COUNT(*) FROM ({CURRENT_TICKETS_SQL}) t WHERE prioridad = 'Alta' AND estatus IN ('Abierto', 'En proceso') "
    f"AND fecha_apertura <= {_AS_OF} AND date_diff('hour', date_trunc('hour', fecha_apertura), date_trunc('hour', {_AS_OF})) > 24",
    "> 0",
)
ALERT_QUALITY_SQL = _alert_sql(
    f"SELECT COUNT(*) FROM ({QUALITY_SCORECARD_SQL}) q WHERE fecha = CAST({_AS_OF} AS DATE) AND porcentaje_calidad < 95",
    "> 0",
)
ALERT_ACTIVE_EMPLOYEES_SQL = _alert_sql(f"SELECT COUNT(*) FROM ({CURRENT_EMPLOYEES_SQL}) e WHERE activo", "> 0")
ALERT_LOG_RETENTION_SQL = (
    "SELECT evaluation_id, alert_name, scheduled_for, evaluated_at, value, state FROM alert_evaluations "
    f"WHERE evaluated_at >= {_AS_OF} - INTERVAL 90 DAY"
)
