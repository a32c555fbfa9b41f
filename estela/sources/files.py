"""CSV exchange files, sorted analytical tables and JSON message exports.

CSV format (the source database's export format):

- a header line of column names; columns bind by *name* when loading;
- fields holding a comma, quote, CR or LF are quoted, inner quotes doubled;
- null is an empty unquoted field, the empty string is ``""``;
- booleans are ``t`` / ``f``;
- timestamps are ``YYYY-MM-DD HH:MM:SS.ffffff`` in UTC;
- doubles use the shortest text that parses back to the same value.

Quoted fields may span lines, so a CSV file cannot be split for reading:
exports are written as several files (one per task) so loads stay parallel.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Null marker for reading that no exported field holds: an empty unquoted
# field then reads as null and a quoted "" as the empty string.
_NULL_MARK = "\u0000null\u0000"


class LoadError(ValueError):
    """A CSV header does not match the declared table."""


def _to_text(field: T.StructField) -> Column:
    c = F.col(field.name)
    t = field.dataType
    if isinstance(t, T.BooleanType):
        return F.when(c, F.lit("t")).when(~c, F.lit("f")).alias(field.name)
    if isinstance(t, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(field.name)
    return c.cast("string").alias(field.name)


def write_csv(
    df: DataFrame, path: str, files: int | None = None, columns: list[str] | None = None, rows_per_file: int = 1_000_000
) -> str:
    """Export ``df`` as CSV files under ``path`` (a new folder).

    Each input partition is written where it is read, in files of at most
    ``rows_per_file`` rows, without a shuffle; ``files`` asks for one that spreads
    the rows over that many. ``columns`` picks and orders the columns written.
    """
    cols = columns or df.columns
    schema = {f.name: f for f in df.schema.fields}
    out = df.select(*[_to_text(schema[c]) for c in cols])
    if files:
        out = out.repartition(files)
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("maxRecordsPerFile", rows_per_file)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def _from_text(name: str, t: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(t, T.BooleanType):
        return F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False)).alias(name)
    if isinstance(t, T.StringType):
        return c.alias(name)
    return c.cast(t).alias(name)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load CSV files into typed rows of ``schema``, binding columns by each file's own header.

    Files are grouped by header and every group is read as text (an explicit
    schema would bind by position), then cast per declared column. A file whose
    header names an unknown column, or misses a declared one, fails the load.
    """
    options = {
        "multiLine": True,
        "quote": '"',
        "escape": '"',
        "nullValue": _NULL_MARK,
        "emptyValue": "",
        "inferSchema": False,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "mode": "FAILFAST",
    }
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value",
        F.monotonically_increasing_id().alias("line"),
    )
    # A file's first block lies in one task, which reads it in order.
    first = F.min_by("value", "line").alias("header")
    groups = lines.where("start = 0").groupBy("file").agg(first).groupBy("header").agg(F.collect_list("file").alias("files"))
    declared, loaded = schema.fieldNames(), None
    for group in groups.orderBy("header").collect():
        raw = spark.read.options(header=True, **options).csv([unquote(file) for file in group.files])
        unknown, missing = sorted(set(raw.columns) - set(declared)), sorted(set(declared) - set(raw.columns))
        if unknown or missing:
            raise LoadError(f"header mismatch: unknown {unknown}, missing {missing}")
        rows = raw.select(*[_from_text(f.name, f.dataType) for f in schema.fields])
        loaded = rows if loaded is None else loaded.union(rows)
    return spark.createDataFrame([], schema) if loaded is None else loaded


def append_sorted(df: DataFrame, target: str, key: str = "id") -> str:
    """Create the table at ``target`` if absent and append ``df``, each file sorted by ``key``.

    Nothing is deduplicated: loading the same rows twice keeps both copies.
    """
    df.sortWithinPartitions(key).write.mode("append").parquet(target)
    return target


def _json_text(field: T.StructField) -> Column:
    c = F.col(field.name)
    t = field.dataType
    if isinstance(t, T.TimestampType):
        micros = F.pmod(F.unix_micros(c), F.lit(1_000_000))
        frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
        return F.when(c.isNotNull(), F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), frac)).alias(field.name)
    if isinstance(t, (T.DecimalType, T.DateType)):
        return c.cast("string").alias(field.name)
    return c.alias(field.name)


def json_messages(df: DataFrame) -> DataFrame:
    """One keyless JSON object per row (``value``); nulls are kept as ``null``.

    Timestamps become ``YYYY-MM-DD HH:MM:SS`` text (UTC, with ``.ffffff``
    only when there are microseconds); decimals and dates their plain text.
    """
    cols = [_json_text(f) for f in df.schema.fields]
    return df.select(
        F.lit(None).cast("string").alias("key"),
        F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("value"),
    )


def publish(messages: DataFrame, topic_folder: str, kafka_servers: str | None = None, topic: str | None = None) -> str:
    """Send messages (``key``, ``value``) to a topic.

    Without ``kafka_servers`` the topic is file-backed: messages are appended
    as Parquet under ``topic_folder``. With them, the same frame is written
    to the broker topic ``topic`` (needs the Kafka connector on the
    classpath).
    """
    if kafka_servers:
        (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", topic)
            .save()
        )
        return topic
    messages.write.mode("append").parquet(topic_folder)
    return topic_folder
