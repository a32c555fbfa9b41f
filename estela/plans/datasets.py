"""Published datasets: scheduled refresh, cached snapshots and a resolution-time model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.operators import current_state as cs
from estela.plans import reports
from estela.session import as_of_literal, as_of_text, new_run_folder, utc_job
from estela.sources import versioned
from estela.sources.tables import read_log, stage
from estela.specs import TICKETS

# Published names of the monitoring datasets.
MONITORING = {
    "monitor_conteo_registros": reports.monitor_row_counts,
    "monitor_calidad_datos": reports.monitor_quality,
    "monitor_ventas_por_hora": reports.monitor_hourly_sales,
    "monitor_tickets_criticos": reports.monitor_tickets,
    "monitor_presupuesto_estado": reports.monitor_budget,
}
_CLOCKED = {"monitor_ventas_por_hora", "monitor_tickets_criticos", "monitor_presupuesto_estado"}


def register_dataset(spark: SparkSession, name: str, sql: str, replace: bool = True) -> DataFrame:
    """Register the result of ``sql`` as the named view ``name``.

    With ``replace`` false an existing view of that name is kept (create if
    absent). Views are evaluated on read and may be built on other views,
    so datasets stack and stay open to ad hoc SQL.
    """
    if not replace and spark.catalog.tableExists(name):
        return spark.table(name)
    df = spark.sql(sql)
    df.createOrReplaceTempView(name)
    return df


def publish(df: DataFrame, name: str, root: str) -> DataFrame:
    """Write ``df`` as the next version of dataset ``name`` and register it for SQL."""
    spark = df.sparkSession
    path = versioned.write_version(df, f"{root}/{name}")
    published = spark.read.parquet(path)
    published.createOrReplaceTempView(name)
    return published


@utc_job
def refresh_monitoring_datasets(
    spark: SparkSession, tables: str, as_of: str | None = None, publish_root: str | None = None
) -> DataFrame:
    """Recompute and publish the five monitoring datasets; report rows per dataset."""
    root = publish_root or new_run_folder(spark, "datasets")
    counts = []
    for name, build in MONITORING.items():
        df = build(spark, tables, as_of) if name in _CLOCKED else build(spark, tables)
        published = publish(df, name, root)
        counts.append(published.agg(F.count(F.lit(1)).cast("long").alias("filas")).select(F.lit(name).alias("dataset"), "filas"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


@utc_job
def materialize(
    spark: SparkSession,
    dataset: str,
    principal: str,
    compute: Callable[[], DataFrame],
    store_root: str,
    as_of: str | None = None,
    ttl_seconds: int = 600,
) -> DataFrame:
    """Serve ``dataset`` for ``principal`` from its stored snapshot while fresh.

    Snapshots live under ``<store_root>/<dataset>/<principal>`` as versions
    carrying their ``refreshed_at``. A snapshot younger than ``ttl_seconds``
    at ``as_of`` is returned as is; otherwise ``compute()`` runs and its
    result, stamped ``refreshed_at = as_of``, becomes the new snapshot. The
    time is also stored beside the rows, as an empty snapshot has none.
    Snapshots of other principals are never consulted.
    """
    clock = as_of_literal(spark, as_of)
    root = f"{store_root}/{dataset}/{principal}"
    current = versioned.read_current(spark, root)
    if current is not None:
        times = current.select("refreshed_at")
        stored = versioned.read_current(spark, f"{root}/refreshes")
        if stored is not None:
            times = times.union(stored)
        age = F.unix_micros(clock) - F.unix_micros(F.max("refreshed_at"))
        if times.select((age < F.lit(ttl_seconds * 1_000_000)).alias("ok")).first()["ok"]:
            return current
    stamped = compute().withColumn("refreshed_at", clock)
    path = versioned.write_version(stamped, root)
    versioned.write_version(spark.range(1).select(clock.alias("refreshed_at")), f"{root}/refreshes")
    return spark.read.parquet(path)


@utc_job
def materialize_dataset_snapshot(
    spark: SparkSession, tables: str, principal: str = "dashboard", as_of: str | None = None, store_root: str | None = None
) -> DataFrame:
    """``monitor_hourly_sales`` served through the snapshot store."""
    root = store_root or new_run_folder(spark, "snapshots")
    text = as_of_text(spark, as_of)
    return materialize(
        spark, "monitor_hourly_sales", principal, lambda: reports.monitor_hourly_sales(spark, tables, text), root, text
    )


@utc_job
def predict_ticket_resolution_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Predict resolution hours of open tickets from closed ones.

    The model is a hierarchy of group means learned from closed tickets
    (close date present, non-negative hours): by (prioridad, tipo), falling
    back to prioridad, then to the overall mean. Learning is one grouped
    aggregate; prediction is a join to the (small) table of group means.
    Output: one row per open live ticket with ``horas_estimadas``.
    """
    tickets = cs.current_view(read_log(spark, tables, TICKETS)).select(*TICKETS.column_names)
    closed = tickets.where(
        F.col("fecha_cierre").isNotNull() & (F.col("tiempo_resolucion_hrs") >= 0)
    ).select("prioridad", "tipo", F.col("tiempo_resolucion_hrs").cast("double").alias("h"))
    model = fit_group_means(closed, stage_folder=new_run_folder(spark, "resolution_model"))
    open_ = tickets.where(F.col("fecha_cierre").isNull())
    return predict_group_means(open_, model).select(
        "id", "prioridad", "tipo", "estatus", "fecha_apertura", "horas_estimadas"
    )


def fit_group_means(closed: DataFrame, stage_folder: str | None = None) -> dict[str, DataFrame]:
    """Means of ``h`` by (prioridad, tipo), by prioridad and overall.

    One pass over the closed tickets gives sums and counts per (prioridad,
    tipo); the coarser means are rolled up from those few rows. With
    ``stage_folder`` the per-pair sums are written there once, so the three
    mean tables read them instead of recomputing them from the log.
    """
    pairs = closed.groupBy("prioridad", "tipo").agg(F.sum("h").alias("s"), F.count("h").alias("n"))
    if stage_folder:
        pairs = stage(pairs, stage_folder)
    prio = pairs.groupBy("prioridad").agg((F.sum("s") / F.sum("n")).alias("m_prio"))
    overall = pairs.agg((F.sum("s") / F.sum("n")).alias("m_all"))
    return {
        "pair": pairs.select("prioridad", "tipo", (F.col("s") / F.col("n")).alias("m_pair")),
        "prio": prio,
        "all": overall,
    }


def predict_group_means(rows: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    pair = model["pair"]
    prio = model["prio"]
    overall = F.broadcast(model["all"])  # a single row
    out = (
        rows.join(pair, ["prioridad", "tipo"], "left")
        .join(prio, ["prioridad"], "left")
        .join(overall, how="left", on=F.lit(True))
    )
    est = F.coalesce(F.col("m_pair"), F.col("m_prio"), F.col("m_all"))
    return out.withColumn("horas_estimadas", F.round(est, 2)).drop("m_pair", "m_prio", "m_all")
