"""Replication jobs over the stored topic feed ``change_messages``.

Each job starts a Structured Streaming query over the feed with
``availableNow`` (consume what is there, then stop), writes into a layout
folder (by default a fresh one under the shared work folder) and returns the
resulting table. Restarting a job on the same layout continues from its
saved progress.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.operators import current_state as cs
from estela.operators import quality, reports
from estela.plans.replica import current_view_sql
from estela.plans.reports import DOMAIN_SPECS, scorecard_sql
from estela.session import as_of_literal, new_run_folder, utc_job
from estela.sources import topics
from estela.specs import (
    BUDGET,
    CUSTOMERS,
    EMPLOYEES,
    GRANTS,
    PRODUCTS,
    REPLICATED,
    SALES,
    STAR,
    TICKETS,
    WIRE_BOOL,
    WIRE_DAYS,
    WIRE_DECIMAL,
    WIRE_INT,
    WIRE_MICROS,
    TableSpec,
)
from estela.streaming import replication as rep
from estela.streaming.flat_tables import FlatTable, Link, read_flat

FEED = "change_messages"

HOURLY_SCHEMA = "hora timestamp, num_ventas bigint, monto_total decimal(24,2)"
QUALITY_COUNTS_SCHEMA = "dominio string, fecha date, total bigint, valid bigint"


def _feed_path(tables: str) -> str:
    return f"{tables.rstrip('/')}/{FEED}.parquet"


def _layout(spark: SparkSession, job: str, layout_root: str | None) -> rep.ReplicaLayout:
    return rep.ReplicaLayout(layout_root or new_run_folder(spark, job))


@utc_job
def replicate(
    spark: SparkSession,
    tables: str,
    specs,
    job: str,
    layout_root: str | None = None,
    keep_state: bool = False,
    aggregates=(),
    max_files_per_trigger: int | None = None,
    fold_every: int = 8,
    keep_ledger: bool = False,
    flat_tables=(),
) -> rep.ReplicaLayout:
    layout = _layout(spark, job, layout_root)
    feed = rep.feed_stream(spark, _feed_path(tables), max_files_per_trigger)
    rep.run_replication(
        feed,
        layout,
        specs,
        keep_state=keep_state,
        aggregates=aggregates,
        fold_every=fold_every,
        keep_ledger=keep_ledger,
        flat_tables=flat_tables,
    )
    if keep_state:
        # the feed is consumed: store each table's current state as a compacted
        # base; the tables are independent, so their fold jobs run side by side
        with ThreadPoolExecutor(max_workers=min(8, len(specs))) as pool:
            list(pool.map(lambda spec: rep.fold_state(spark, layout, spec), specs))
    return layout


@utc_job
def ingest_topic(spark: SparkSession, tables: str, spec: TableSpec, layout_root: str | None = None) -> DataFrame:
    """Consume one table's topic into its replica log; return the log."""
    layout = replicate(spark, tables, [spec], f"ingest_{spec.name}", layout_root)
    return rep.read_log_table(spark, layout, spec)


@utc_job
def ingest_sales_topic(spark: SparkSession, tables: str, layout_root: str | None = None) -> DataFrame:
    return ingest_topic(spark, tables, SALES, layout_root)


@utc_job
def ingest_tickets_topic(spark: SparkSession, tables: str, layout_root: str | None = None) -> DataFrame:
    return ingest_topic(spark, tables, TICKETS, layout_root)


@utc_job
def ingest_budget_topic(spark: SparkSession, tables: str, layout_root: str | None = None) -> DataFrame:
    return ingest_topic(spark, tables, BUDGET, layout_root)


@utc_job
def ingest_customers_topic(spark: SparkSession, tables: str, layout_root: str | None = None) -> DataFrame:
    return ingest_topic(spark, tables, CUSTOMERS, layout_root)


@utc_job
def ingest_products_topic(spark: SparkSession, tables: str, layout_root: str | None = None) -> DataFrame:
    return ingest_topic(spark, tables, PRODUCTS, layout_root)


@utc_job
def ingest_employees_topic(spark: SparkSession, tables: str, layout_root: str | None = None) -> DataFrame:
    return ingest_topic(spark, tables, EMPLOYEES, layout_root)


@utc_job
def ingest_grants_topic(spark: SparkSession, tables: str, layout_root: str | None = None) -> DataFrame:
    return ingest_topic(spark, tables, GRANTS, layout_root)


@utc_job
def quarantine_bad_messages(spark: SparkSession, tables: str, layout_root: str | None = None) -> DataFrame:
    """Consume all seven topics; return the quarantined messages with reasons."""
    layout = replicate(spark, tables, REPLICATED, "quarantine", layout_root)
    return rep.read_quarantine(spark, layout)


@utc_job
def replication_summary(spark: SparkSession, layout: rep.ReplicaLayout, specs) -> DataFrame:
    """Per table: rows logged, live ids in its current state, messages quarantined.

    Each metric is one job over all tables at once: the tables' state rows are
    stacked and resolved per (table, id) in a single window, logs and
    quarantine are counted with one grouped aggregate each, and the counts
    are joined to the list of tables so a table without messages shows zeros.
    """
    names = spark.createDataFrame([(s.name, s.topic) for s in specs], "tabla string, topic string")
    logged = _stack(
        [rep.read_log_table(spark, layout, s).select(F.lit(s.name).alias("tabla")) for s in specs]
    ).groupBy("tabla").agg(F.count(F.lit(1)).alias("filas_log"))
    state = _stack(
        [
            rep.state_before(spark, layout, s).select(F.lit(s.name).alias("tabla"), "id", "deleted", "log_offset")
            for s in specs
        ]
    )
    live = (
        cs.live_rows(cs.latest_by(state, ["tabla", "id"], cs.delete_wins_order()), drop_meta=False)
        .groupBy("tabla")
        .agg(F.count(F.lit(1)).alias("filas_vivas"))
    )
    bad = rep.read_quarantine(spark, layout).groupBy("topic").agg(F.count(F.lit(1)).alias("filas_rechazadas"))
    out = names.join(logged, "tabla", "left").join(live, "tabla", "left").join(bad, "topic", "left")
    return out.select(
        "tabla",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("filas_log", "filas_vivas", "filas_rechazadas")],
    )


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@utc_job
def replicate_all_tables(spark: SparkSession, tables: str, layout_root: str | None = None) -> DataFrame:
    """Consume all seven topics into logs and current-state tables; summarize."""
    layout = replicate(spark, tables, REPLICATED, "replicate_all", layout_root, keep_state=True)
    return replication_summary(spark, layout, REPLICATED)


@utc_job
def resume_replication(spark: SparkSession, tables: str, layout_root: str | None = None) -> DataFrame:
    """Consume what arrived since the last run on the same folder, and bring every replica up to date.

    Returns ``(tabla, mensajes_nuevos, filas_vivas)``: the distinct messages
    that this run was the first to consume, tombstones and rejected ones
    included, and the live ids afterwards. Logs, quarantine, progress and the
    ledger of consumed offsets stay in ``layout_root``, so the next run can be
    another process. Messages delivered again change nothing.
    """
    layout = _layout(spark, "resume_replication", layout_root)
    before = rep.last_ledger_batch(spark, layout)
    replicate(spark, tables, REPLICATED, "resume_replication", layout.root, keep_state=True, keep_ledger=True)
    fresh = rep.messages_since(spark, layout, before)
    names = spark.createDataFrame([(s.name, s.topic) for s in REPLICATED], "tabla string, topic string")
    live = replication_summary(spark, layout, REPLICATED).select("tabla", "filas_vivas")
    counted = names.join(fresh, "topic", "left").join(live, "tabla")
    return counted.select("tabla", F.coalesce("messages", F.lit(0)).cast("long").alias("mensajes_nuevos"), "filas_vivas")


@utc_job
def stream_current_sales(
    spark: SparkSession, tables: str, layout_root: str | None = None, fold_every: int = 8
) -> DataFrame:
    """Keep the current-state sales table from the sales topic; return its live rows.

    Each micro-batch appends to the table's log tail; every ``fold_every``
    batches (1: every batch) the tail is folded into the stored base.
    """
    layout = replicate(spark, tables, [SALES], "current_sales", layout_root, keep_state=True, fold_every=fold_every)
    return cs.live_rows(rep.read_state(spark, layout, SALES)).select(*SALES.column_names)


def _hourly_rows(table: str, winners: DataFrame) -> DataFrame:
    return winners.where(F.col("fecha_venta").isNotNull()).select(
        F.date_trunc("hour", F.col("fecha_venta")).alias("hora"),
        F.lit(1).cast("long").alias("num_ventas"),
        F.coalesce(F.col("monto"), F.lit(0)).cast("decimal(24,2)").alias("monto_total"),
    )


HOURLY_SALES = rep.Aggregate(
    "hourly_sales", (SALES.name,), ("hora",), ("num_ventas", "monto_total"), "num_ventas", _hourly_rows
)

_DOMAIN_OF = {spec.name: domain for domain, spec in DOMAIN_SPECS.items()}


def _quality_rows(table: str, winners: DataFrame) -> DataFrame:
    return quality.row_counts(winners, _DOMAIN_OF[table])


QUALITY_COUNTS = rep.Aggregate(
    "quality_counts", tuple(_DOMAIN_OF), ("dominio", "fecha"), ("total", "valid"), "total", _quality_rows
)


@utc_job
def stream_hourly_sales(spark: SparkSession, tables: str, layout_root: str | None = None) -> DataFrame:
    """Hourly sales totals kept from the sales topic, revised by late rows and deletes."""
    layout = replicate(spark, tables, [SALES], "hourly_sales", layout_root, keep_state=True, aggregates=[HOURLY_SALES])
    return rep.read_aggregate(spark, layout, HOURLY_SALES.name, HOURLY_SCHEMA).orderBy("hora")


@utc_job
def stream_quality_scorecard(spark: SparkSession, tables: str, layout_root: str | None = None) -> DataFrame:
    """The six-domain scorecard kept over the live change feed."""
    layout = replicate(
        spark, tables, STAR, "quality_scorecard", layout_root, keep_state=True, aggregates=[QUALITY_COUNTS]
    )
    counts = rep.read_aggregate(spark, layout, QUALITY_COUNTS.name, QUALITY_COUNTS_SCHEMA)
    return quality.score_by_domain(counts)


ENRICHED_SALES = FlatTable(
    "enriched_sales",
    SALES,
    (
        Link(CUSTOMERS, "id_cliente", {"nombre": "cliente", "sector": "sector", "region": "region_cliente"}),
        Link(PRODUCTS, "id_producto", {"nombre": "producto", "categoria": "categoria"}),
        Link(EMPLOYEES, "id_empleado", {"nombre": "empleado", "area": "area"}),
    ),
)


@utc_job
def stream_enriched_sales(
    spark: SparkSession, tables: str, layout_root: str | None = None, max_files_per_trigger: int | None = None, fold_every: int = 8
) -> DataFrame:
    """One flat sales table for dashboards, kept from four topics; returns its live rows.

    A change of a customer, product or employee revises all its sales.
    """
    specs = [ENRICHED_SALES.facts, *[link.spec for link in ENRICHED_SALES.links]]
    layout = replicate(
        spark,
        tables,
        specs,
        ENRICHED_SALES.name,
        layout_root,
        keep_state=True,
        max_files_per_trigger=max_files_per_trigger,
        fold_every=fold_every,
        flat_tables=[ENRICHED_SALES],
    )
    stored = read_flat(spark, ENRICHED_SALES, layout.derived(ENRICHED_SALES.name))
    return cs.live_rows(stored).select(*ENRICHED_SALES.column_names)


@utc_job
def sales_by_product_from_changes(spark: SparkSession, tables: str, layout_root: str | None = None) -> DataFrame:
    """Decode the sales and product topics into replica logs, resolve current
    state and rank products by sales amount (a batch run of the pipeline).

    The feed is read and decoded once for both topics; the decoded frame is
    cached while the two logs and the quarantine are written from it.
    """
    root = layout_root or new_run_folder(spark, "sales_by_product_from_changes")
    specs = (SALES, PRODUCTS)
    feed = topics.read_feed(spark, _feed_path(tables)).where(F.col("topic").isin([s.topic for s in specs]))
    decoded = topics.decode_feed(topics.distinct_messages(feed), specs).persist()
    try:
        topics.quarantined(decoded).write.mode("errorifexists").parquet(f"{root}/quarantine")
        for spec in specs:
            topics.log_rows(decoded, spec).write.mode("errorifexists").parquet(f"{root}/logs/{spec.name}")
    finally:
        decoded.unpersist()
    live = {
        spec.name: cs.current_view(spark.read.schema(spec.log_schema).parquet(f"{root}/logs/{spec.name}"))
        for spec in specs
    }
    return reports.sales_ranking(live[SALES.name], live[PRODUCTS.name], "id_producto", "nombre_producto")


# Reference SQL (DuckDB dialect, tables registered as views by name) stating
# what each ingest job loads: one row per distinct (partition, offset) whose
# value is a JSON object with a non-null id and fields of the right wire type.
def _field_ok(name: str, wire: str, dtype) -> str:
    path = f"'$.\"{name}\"'"
    kind = f"json_type(value, {path})"
    text = f"json_extract_string(value, {path})"
    absent = f"({kind} IS NULL OR {kind} = 'NULL')"
    if wire == WIRE_BOOL:
        return f"({absent} OR {kind} = 'BOOLEAN')"
    if wire in (WIRE_INT, WIRE_DAYS):
        return f"({absent} OR ({kind} IN ('BIGINT', 'UBIGINT') AND TRY_CAST({text} AS INTEGER) IS NOT NULL))"
    if wire == WIRE_MICROS:
        return f"({absent} OR ({kind} IN ('BIGINT', 'UBIGINT') AND TRY_CAST({text} AS BIGINT) IS NOT NULL))"
    if wire == WIRE_DECIMAL:
        narrow = f"TRY_CAST({text} AS DECIMAL({dtype.precision},{dtype.scale}))"
        return f"({absent} OR ({kind} NOT IN ('OBJECT', 'ARRAY') AND {narrow} = TRY_CAST({text} AS DECIMAL(38,18))))"
    return "TRUE"


def _field_value(name: str, wire: str, dtype) -> str:
    path = f"'$.\"{name}\"'"
    text = f"json_extract_string(value, {path})"
    if wire == WIRE_BOOL:
        return f"CAST({text} AS BOOLEAN)"
    if wire == WIRE_INT:
        return f"CAST({text} AS INTEGER)"
    if wire == WIRE_DAYS:
        return f"CAST(DATE '1970-01-01' + CAST({text} AS INTEGER) AS DATE)"
    if wire == WIRE_MICROS:
        return f"make_timestamp(CAST({text} AS BIGINT))"
    if wire == WIRE_DECIMAL:
        return f"CAST({text} AS DECIMAL({dtype.precision},{dtype.scale}))"
    return text


def ingest_sql(spec: TableSpec) -> str:
    checks = " AND ".join(_field_ok(c.name, c.wire, c.dtype) for c in spec.columns)
    values = ", ".join(f"{_field_value(c.name, c.wire, c.dtype)} AS {c.name}" for c in spec.columns)
    return (
        f"SELECT {values}, CAST(CASE WHEN json_extract_string(value, '$.\"__deleted\"') = 'true' "
        "OR (json_type(value, '$.\"deleted\"') IN ('BIGINT', 'UBIGINT') "
        "AND json_extract_string(value, '$.\"deleted\"') = '1') THEN 1 ELSE 0 END AS TINYINT) AS deleted, "
        '"partition" AS log_partition, "offset" AS log_offset FROM ('
        f"SELECT * FROM change_messages WHERE topic = '{spec.topic}' AND value IS NOT NULL "
        'QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp") = 1) m '
        "WHERE json_valid(value) AND json_type(value) = 'OBJECT' "
        "AND json_extract_string(value, '$.\"id\"') IS NOT NULL "
        "AND (json_type(value, '$.\"deleted\"') IS NULL OR json_type(value, '$.\"deleted\"') IN ('NULL', 'BIGINT', 'UBIGINT')) "
        f"AND {checks}"
    )


INGEST_SALES_SQL = ingest_sql(SALES)
INGEST_TICKETS_SQL = ingest_sql(TICKETS)
INGEST_BUDGET_SQL = ingest_sql(BUDGET)
INGEST_CUSTOMERS_SQL = ingest_sql(CUSTOMERS)
INGEST_PRODUCTS_SQL = ingest_sql(PRODUCTS)
INGEST_EMPLOYEES_SQL = ingest_sql(EMPLOYEES)
INGEST_GRANTS_SQL = ingest_sql(GRANTS)


def _live_decoded(spec: TableSpec) -> str:
    return current_view_sql(f"({ingest_sql(spec)})", spec.column_names)


STREAM_CURRENT_SALES_SQL = _live_decoded(SALES)
STREAM_HOURLY_SALES_SQL = (
    "SELECT date_trunc('hour', fecha_venta) AS hora, COUNT(*) AS num_ventas, "
    f"CAST(COALESCE(SUM(monto), 0) AS DECIMAL(24,2)) AS monto_total FROM ({_live_decoded(SALES)}) s "
    "WHERE fecha_venta IS NOT NULL GROUP BY 1 ORDER BY 1"
)
SALES_BY_PRODUCT_FROM_CHANGES_SQL = (
    "SELECT d.nombre AS nombre_producto, CAST(COALESCE(SUM(s.monto), 0) AS DECIMAL(24,2)) AS total_ventas, "
    f"COUNT(*) AS num_transacciones FROM ({_live_decoded(SALES)}) s JOIN ({_live_decoded(PRODUCTS)}) d "
    "ON s.id_producto = d.id GROUP BY d.nombre ORDER BY total_ventas DESC"
)
STREAM_ENRICHED_SALES_SQL = (
    f"SELECT {', '.join('s.' + name for name in SALES.column_names)}, c.nombre AS cliente, c.sector, c.region AS region_cliente, "
    f"p.nombre AS producto, p.categoria, e.nombre AS empleado, e.area FROM ({_live_decoded(SALES)}) s "
    f"LEFT JOIN ({_live_decoded(CUSTOMERS)}) c ON s.id_cliente = c.id LEFT JOIN ({_live_decoded(PRODUCTS)}) p "
    f"ON s.id_producto = p.id LEFT JOIN ({_live_decoded(EMPLOYEES)}) e ON s.id_empleado = e.id"
)
STREAM_QUALITY_SCORECARD_SQL = scorecard_sql({d: _live_decoded(spec) for d, spec in DOMAIN_SPECS.items()})
REPLICATE_ALL_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS tabla, (SELECT COUNT(*) FROM ({ingest_sql(spec)}) a) AS filas_log, "
    f"(SELECT COUNT(*) FROM ({_live_decoded(spec)}) b) AS filas_vivas, "
    "(SELECT COUNT(*) FROM (SELECT DISTINCT \"partition\", \"offset\" FROM change_messages "
    f"WHERE topic = '{spec.topic}' AND value IS NOT NULL) c) - (SELECT COUNT(*) FROM ({ingest_sql(spec)}) d) "
    "AS filas_rechazadas"
    for spec in REPLICATED
)


@utc_job
def replication_lag(spark: SparkSession, tables: str, as_of: str | None = None) -> DataFrame:
    """Per topic partition: messages, last offset, last broker time and lag.

    ``lag_segundos`` is how far the newest message of the partition is
    behind the clock (``as_of``), a measure of how fresh the replicas can
    be (negative when broker time runs ahead of the clock). One partial
    aggregate over the feed's transport columns only.
    """
    feed = topics.read_feed(spark, _feed_path(tables)).select("topic", "partition", "offset", "timestamp")
    clock = as_of_literal(spark, as_of)
    return (
        feed.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("mensajes"),
            F.max("offset").alias("ultimo_offset"),
            F.max("timestamp").alias("ultimo_mensaje"),
        )
        .select(
            "topic",
            "partition",
            "mensajes",
            "ultimo_offset",
            "ultimo_mensaje",
            ((F.unix_micros(clock) - F.unix_micros("ultimo_mensaje")) / F.lit(1_000_000)).cast("long").alias("lag_segundos"),
        )
        .orderBy("topic", "partition")
    )


REPLICATION_LAG_SQL = (
    'SELECT topic, "partition", COUNT(*) AS mensajes, MAX("offset") AS ultimo_offset, '
    'MAX("timestamp") AS ultimo_mensaje, CAST(trunc((epoch_us(TIMESTAMPTZ \'2026-02-27 18:00:00+00\') '
    '- epoch_us(MAX("timestamp"))) / 1000000) AS BIGINT) AS lag_segundos '
    'FROM change_messages GROUP BY 1, 2 ORDER BY 1, 2'
)
