"""Capture-side jobs: snapshot envelopes, topic routing and unwrapping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.operators import cdc
from estela.operators import current_state as cs
from estela.operators.ranking import dense_rank_within
from estela.session import as_of_literal, new_run_folder, utc_job
from estela.sources import topics, versioned
from estela.sources.tables import read_log, read_table, stage
from estela.specs import BY_NAME, PRODUCTS, TICKETS, TableSpec

FEED = "change_messages"


def append_envelopes(
    envelopes: DataFrame, feed: DataFrame, spec: TableSpec, target: str, later: DataFrame | None = None
) -> str:
    """Append envelopes to the topic of ``spec`` as messages with offsets above all existing ones.

    Existing messages are those of ``feed`` and those that earlier runs left in
    ``target``. A key that the topic has seen stays in its partition, so that its
    offsets compare; new keys hash to one. ``later`` holds messages that will
    follow and may know further keys. Nulls are written out.
    """
    topic = spec.topic
    spark = envelopes.sparkSession
    columns = ["partition", "offset", "key"]
    messages = feed.where(F.col("topic") == topic).select(*columns)
    if versioned.exists(spark, target):
        messages = messages.union(spark.read.parquet(target).select(*columns))
    existing = messages.groupBy("partition").agg(F.max("offset").alias("__top"))
    if later is not None:
        messages = messages.union(later.select(*columns))
    parts = messages.agg(F.max("partition")).first()[0]
    count = 1 if parts is None else parts + 1
    homes = messages.groupBy(F.get_json_object("key", "$.id").alias("id")).agg(F.max_by("partition", "offset").alias("__home"))
    images = {name: topics.wire_image(F.col(name), spec) for name in ("before", "after")}
    keyed = envelopes.withColumns(images).select(
        F.to_json(F.struct(F.col("id").alias("id"))).alias("key"),
        F.to_json(F.struct("before", "after", "source", "op", "ts_ms"), {"ignoreNullFields": "false"}).alias("value"),
        "id",
    ).join(homes, "id", "left")
    hashed = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    placed = keyed.withColumn("partition", F.coalesce("__home", hashed)).drop("__home")
    numbered = dense_rank_within(placed, ["id"], ["partition"], name="__n")
    # one row per topic partition
    out = numbered.join(F.broadcast(existing), "partition", "left").select(
        F.lit(topic).alias("topic"),
        "partition",
        (F.coalesce(F.col("__top"), F.lit(-1)) + 1 + F.col("__n")).cast("long").alias("offset"),
        "key",
        "value",
        F.current_timestamp().alias("timestamp"),
    )
    out.write.mode("append").parquet(target)
    return target


@utc_job
def cdc_snapshot_envelopes(
    spark: SparkSession, tables: str, as_of: str | None = None, topic_folder: str | None = None
) -> DataFrame:
    """Snapshot the live products as ``op = 'r'`` envelopes and append them to the topic."""
    rows = cs.current_view(read_log(spark, tables, PRODUCTS)).select(*PRODUCTS.column_names)
    env = cdc.snapshot_envelopes(rows, "analytics", PRODUCTS.name, as_of_literal(spark, as_of))
    target = topic_folder or f"{new_run_folder(spark, 'snapshots')}/{PRODUCTS.topic}"
    append_envelopes(env, read_table(spark, tables, FEED), PRODUCTS, target)
    return env


@utc_job
def replay_snapshot(
    spark: SparkSession, source: DataFrame, changes: DataFrame, spec: TableSpec, as_of: str | None = None, root: str | None = None
) -> DataFrame:
    """Start a replica from a snapshot of its source table and the messages that came after it.

    The snapshot goes to a new topic as envelopes, ``changes`` follow with
    offsets moved above it, and the replica log is decoded from both. Returns
    the current view with ``origen``: ``snapshot`` or ``cambio``, after the
    message that a row came from.
    """
    home = root or new_run_folder(spark, f"replay_{spec.name}")
    topic, changes = f"{home}/topic", changes.where(F.col("topic") == spec.topic)
    envelopes = cdc.snapshot_envelopes(source.select(*spec.column_names), "analytics", spec.name, as_of_literal(spark, as_of))
    append_envelopes(envelopes, changes.limit(0), spec, topic, later=changes)
    first = spark.read.parquet(topic).agg(F.coalesce(F.max("offset"), F.lit(-1)) + 1).first()[0]
    columns = topics.FEED_SCHEMA.fieldNames()
    moved = changes.withColumn("offset", F.col("offset") + F.lit(first))
    moved.select(*columns).write.mode("append").parquet(topic)
    rows, _ = topics.decode_table(topics.read_feed(spark, topic), spec)
    log = stage(rows, f"{home}/log")
    winners = cs.live_rows(cs.resolve(log), drop_meta=False)
    return winners.select(*spec.column_names, F.when(F.col("log_offset") < first, "snapshot").otherwise("cambio").alias("origen"))


@utc_job
def route_changes(
    spark: SparkSession,
    tables: str,
    names: Sequence[str] = ("fact_ventas", "dim_productos", "dim_clientes"),
    include: Sequence[str] = ("fact_ventas", "dim_productos"),
    prefix: str = "analytics",
    schema: str = "analytics",
    target: str | None = None,
) -> DataFrame:
    """Route change rows of included tables to per-table topics; write each topic apart."""
    changes = {n: read_log(spark, tables, BY_NAME[n]) for n in names}
    routed = cdc.route(changes, include, prefix, schema)
    out = target or new_run_folder(spark, "routed_changes")
    routed.write.mode("errorifexists").partitionBy("topic").parquet(out)
    return spark.read.parquet(out).select("topic", "id", "log_partition", "log_offset")


def unwrap_envelopes(envelopes: DataFrame) -> DataFrame:
    """Flatten ticket envelopes into replica rows with a ``__deleted`` marker."""
    return cdc.unwrap(envelopes, TICKETS.column_names)


# Reference SQL (DuckDB dialect, tables registered as views by name).
ROUTE_CHANGES_SQL = " UNION ALL ".join(
    f"SELECT 'analytics.analytics.{n}' AS topic, id, log_partition, log_offset FROM {n}_log"
    for n in ("fact_ventas", "dim_productos")
)
