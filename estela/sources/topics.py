"""Change topics: decode flat JSON change messages into typed replica rows.

A topic feed has the transport columns of a message broker: ``topic``,
``partition``, ``offset``, ``key``, ``value`` (null for a tombstone) and
``timestamp``. Each value is one flat JSON object: the row image plus a
delete marker, either ``"__deleted": "true"|"false"`` or an integer
``"deleted": 0|1``. A value may also be a change envelope with ``op``, ``before``
and ``after``, as snapshots are published; its image is decoded the same way.

Decoding is strict and never guesses: a value that is not a JSON object,
lacks a non-null ``id``, or holds a field that does not convert exactly to
its column type is quarantined with a reason instead of being loaded.
Unknown fields are ignored and omitted fields read as null.

Parsing uses ``from_json`` with a declared wire schema in permissive mode, so
malformed records are flagged by Spark's own parser in the JVM, in batches,
with no Python on the row path. Each row is parsed once, by the schema of its
own topic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estela.specs import (
    WIRE_BOOL,
    WIRE_DAYS,
    WIRE_DECIMAL,
    WIRE_INT,
    WIRE_MICROS,
    WIRE_TEXT,
    TableSpec,
)

CORRUPT = "_corrupt_record"

FEED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

QUARANTINE_COLUMNS = ["topic", "partition", "offset", "key", "value", "reason"]

_WIRE_TYPES = {
    WIRE_TEXT: T.StringType(),
    WIRE_BOOL: T.BooleanType(),
    WIRE_DECIMAL: T.StringType(),
    WIRE_MICROS: T.LongType(),
    WIRE_DAYS: T.IntegerType(),
}


def wire_schema(spec: TableSpec) -> T.StructType:
    """JSON schema of a topic's values, with the corrupt-record column."""
    fields = []
    for c in spec.columns:
        wtype = c.dtype if c.wire == WIRE_INT else _WIRE_TYPES[c.wire]
        fields.append(T.StructField(c.name, wtype, True))
    fields += [
        T.StructField("__deleted", T.StringType(), True),
        T.StructField("deleted", T.LongType(), True),
        T.StructField(CORRUPT, T.StringType(), True),
    ]
    return T.StructType(fields)


def _typed(field: Column, spec_col) -> Column:
    wire = spec_col.wire
    if wire == WIRE_DECIMAL:
        return field.try_cast(spec_col.dtype)
    if wire == WIRE_MICROS:
        return F.timestamp_micros(field)
    if wire == WIRE_DAYS:
        return F.date_from_unix_date(field)
    return field.cast(spec_col.dtype)


def _exact_decimal(field: Column, dtype: T.DecimalType) -> Column:
    """True when the decimal text converts to ``dtype`` without rounding or overflow.

    The text itself is checked: digits past the scale must be zeros. Only
    texts with an exponent are compared by value.
    """
    narrow = field.try_cast(dtype)
    plain = field.rlike(rf"^\s*[+-]?[0-9]*(\.[0-9]{{0,{dtype.scale}}}0*)?\s*$")
    by_value = field.rlike("[eE]") & (narrow == field.try_cast("double"))
    return field.isNull() | (narrow.isNotNull() & (plain | F.coalesce(by_value, F.lit(False))))


def _one_value(value: Column) -> Column:
    """Whether the text is exactly one JSON value with nothing after it."""
    return F.coalesce(F.size(F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>")) == 1, F.lit(False))


def _not_text(value: Column, name: str) -> Column:
    """Whether a field that must be text holds an object, a list, a number or a boolean."""
    kind = F.schema_of_variant(F.variant_get(F.try_parse_json(value), f"$.{name}", "variant"))
    return F.coalesce(~kind.isin("STRING", "VOID"), F.lit(False))


_TYPE_WORDS = {WIRE_BOOL: "boolean", WIRE_INT: "integer", WIRE_MICROS: "timestamp", WIRE_DAYS: "date"}


def _text_schema(spec: TableSpec) -> T.StructType:
    fields = [T.StructField(c.name, T.StringType(), True) for c in spec.columns]
    return T.StructType(fields + [T.StructField("deleted", T.StringType(), True)])


def _mistyped_fields(value: Column, spec: TableSpec) -> Column:
    """Names of the fields whose JSON value has the wrong shape for their column.

    The value is read again with every field as text (any JSON scalar reads
    as its text) and each typed field's text is checked against its wire
    form. Only evaluated for values the typed parse rejected.
    """
    as_text = F.from_json(value, _text_schema(spec))
    problems = []
    for c in spec.columns:
        if c.wire not in _TYPE_WORDS:
            continue
        text = as_text[c.name]
        if c.wire == WIRE_BOOL:
            bad = ~text.isin("true", "false")
        else:
            target = T.IntegerType() if c.wire in (WIRE_INT, WIRE_DAYS) and not isinstance(c.dtype, T.LongType) else T.LongType()
            bad = ~text.rlike("^-?[0-9]+$") | text.try_cast(target).isNull()
        problems.append(F.when(text.isNotNull() & bad, F.lit(f"{c.name} is not a {_TYPE_WORDS[c.wire]}")))
    deleted = as_text["deleted"]
    problems.append(
        F.when(deleted.isNotNull() & ~deleted.rlike("^-?[0-9]+$"), F.lit("deleted is not an integer"))
    )
    return F.concat_ws("; ", F.array_compact(F.array(*problems)))


def _reason(parsed: Column, value: Column, spec: TableSpec) -> Column:
    """Why a value cannot be loaded, or null when it decodes."""
    named = _mistyped_fields(value, spec)
    reason = F.when(
        parsed[CORRUPT].isNotNull(),
        F.when(F.json_object_keys(value).isNull(), F.lit("not a JSON object"))
        .when(named != F.lit(""), named)
        .otherwise(F.lit("field does not convert to its column type")),
    ).when(~_one_value(value), F.lit("not a JSON object")).when(parsed["id"].isNull(), F.lit("missing id"))
    for c in spec.columns:
        if isinstance(c.dtype, T.StringType):
            reason = reason.when(_not_text(value, c.name), F.lit(f"{c.name} is not text"))
        if c.wire == WIRE_DECIMAL:
            reason = reason.when(
                ~_exact_decimal(parsed[c.name], c.dtype), F.lit(f"{c.name} is not a {c.dtype.simpleString()}")
            )
    return reason


def _row_struct(parsed: Column, value: Column, spec: TableSpec) -> Column:
    fields = [_typed(parsed[c.name], c).alias(c.name) for c in spec.columns]
    deleted = (
        # The text "true" deletes, the boolean does not; both read as the same string.
        F.when((parsed["__deleted"] == "true") & ~_not_text(value, "__deleted"), F.lit(1))
        .when(parsed["deleted"] == F.lit(1), F.lit(1))
        .otherwise(F.lit(0))
        .cast("tinyint")
    )
    return F.struct(*fields, deleted.alias("deleted"))


def wire_image(image: Column, spec: TableSpec) -> Column:
    """A row image in wire form: decimals as text, times and dates as numbers."""

    def wire(c) -> Column:
        value = image[c.name]
        if c.wire == WIRE_DECIMAL:
            return value.cast("string")
        if c.wire == WIRE_MICROS:
            return F.unix_micros(value)
        return F.unix_date(value) if c.wire == WIRE_DAYS else value

    return F.when(image.isNotNull(), F.struct(*[wire(c).alias(c.name) for c in spec.columns]))


def flat_value(value: Column) -> Column:
    """The value as one flat object: an envelope's image with its delete marker, anything else as it is."""
    field = lambda name: F.get_json_object(value, f"$.{name}")
    deleted = field("op") == "d"
    image = F.when(deleted, field("before")).otherwise(field("after"))
    marker = F.when(deleted, '{"__deleted":"true",').otherwise('{"__deleted":"false",')
    is_envelope = value.contains('"op"') & field("op").isin("r", "c", "u", "d") & field("id").isNull() & image.startswith('{"')
    return F.when(is_envelope, F.concat(marker, F.substring(image, 2, 2**31 - 1))).otherwise(value)


def decode_feed(messages: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Decode a feed of change messages for the given tables.

    Output: the transport columns that ``messages`` has, ``reason`` (null when the value decodes)
    and one struct column per table, ``row_<table>``, holding the typed row
    and its ``deleted`` flag on that table's messages. Tombstones and topics
    of other tables are dropped. Every value is parsed by its own topic's
    schema only: the per-topic ``from_json`` calls sit in exclusive
    ``CASE WHEN topic = ...`` branches.
    """
    topics = [s.topic for s in specs]
    feed = messages.where(F.col("value").isNotNull() & F.col("topic").isin(topics))
    feed = feed.withColumn("__flat", flat_value(F.col("value")))
    parsed_cols = {}
    for s in specs:
        parsed_cols[s.name] = F.when(
            F.col("topic") == F.lit(s.topic),
            F.from_json(F.col("__flat"), wire_schema(s), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}),
        )
    transport = [c for c in FEED_SCHEMA.fieldNames() if c in messages.columns]
    stage = feed.select(*transport, "__flat", *[c.alias(f"__p_{n}") for n, c in parsed_cols.items()])
    reason = None
    for s in specs:
        branch = _reason(F.col(f"__p_{s.name}"), F.col("__flat"), s)
        cond = F.col("topic") == F.lit(s.topic)
        reason = F.when(cond, branch) if reason is None else reason.when(cond, branch)
    rows = [
        F.when(F.col("topic") == F.lit(s.topic), _row_struct(F.col(f"__p_{s.name}"), F.col("__flat"), s)).alias(f"row_{s.name}")
        for s in specs
    ]
    return stage.select(*transport, reason.alias("reason"), *rows)


def log_rows(decoded: DataFrame, spec: TableSpec, *transport: str) -> DataFrame:
    """The replica-log rows of ``spec`` from a decoded feed (no dedup), with further transport columns if named."""
    return decoded.where((F.col("topic") == F.lit(spec.topic)) & F.col("reason").isNull()).select(
        *[F.col(f"row_{spec.name}.{c}").alias(c) for c in spec.column_names],
        F.col(f"row_{spec.name}.deleted").alias("deleted"),
        F.col("partition").cast("int").alias("log_partition"),
        F.col("offset").cast("long").alias("log_offset"),
        *transport,
    )


def quarantined(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One copy of each (topic, partition, offset): redeliveries are exact copies."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def decode_table(messages: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """(log rows, quarantine) of one table from a (batch) feed, redeliveries once."""
    decoded = decode_feed(distinct_messages(messages.where(F.col("topic") == F.lit(spec.topic))), [spec])
    return log_rows(decoded, spec), quarantined(decoded)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A stored topic feed (Parquet with the transport columns) as a batch."""
    return spark.read.parquet(path).select(*FEED_SCHEMA.fieldNames())


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A folder of feed files (Parquet with the transport columns) as a stream.

    For a live broker use ``kafka_feed_stream`` instead; both give the same
    columns, so every downstream job runs unchanged on either.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_feed_stream(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], **options: str) -> DataFrame:
    """The same feed read from Kafka (needs the Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )
