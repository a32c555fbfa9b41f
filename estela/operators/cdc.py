"""Change envelopes: snapshot, routing and unwrapping.

An envelope is what a log-based capture connector emits per change:
``before`` and ``after`` row images, ``op`` (``r`` snapshot read, ``c``
create, ``u`` update, ``d`` delete), ``source`` (schema, table) and
``ts_ms``. A delete is followed by a tombstone: a message with the same key
and a null value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def snapshot_envelopes(rows: DataFrame, schema: str, table: str, as_of: Column, key: str = "id") -> DataFrame:
    """One ``op = 'r'`` envelope per source row, as emitted at connector start."""
    after = F.struct(*[F.col(c) for c in rows.columns])
    before = F.lit(None).cast(after_type(rows))
    return rows.select(
        F.col(key).alias("id"),
        F.lit("r").alias("op"),
        before.alias("before"),
        after.alias("after"),
        F.struct(F.lit(schema).alias("schema"), F.lit(table).alias("table")).alias("source"),
        (F.unix_micros(as_of) / 1000).cast("long").alias("ts_ms"),
    )


def after_type(rows: DataFrame) -> str:
    return rows.select(F.struct(*[F.col(c) for c in rows.columns]).alias("s")).schema["s"].dataType.simpleString()


def topic_name(prefix: str, schema: str, table: str) -> str:
    return f"{prefix}.{schema}.{table}"


def route(changes: Mapping[str, DataFrame], include: Sequence[str], prefix: str, schema: str) -> DataFrame:
    """Change rows of included tables tagged with their topic; others dropped.

    ``changes`` maps a table name to its change rows (``id``,
    ``log_partition``, ``log_offset``). Table names match the list exactly.
    """
    parts = [
        df.select(F.lit(topic_name(prefix, schema, name)).alias("topic"), "id", "log_partition", "log_offset")
        for name, df in changes.items()
        if name in set(include)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unwrap(envelopes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Flatten envelopes into rows with a ``__deleted`` marker.

    ``envelopes`` carry transport columns ``log_partition``, ``log_offset``
    and an ``envelope`` struct (null for a tombstone). Creates, updates and
    snapshot reads give the after-image with ``__deleted = 'false'``; deletes
    give the before-image with ``__deleted = 'true'``; tombstones give nothing.
    """
    env = F.col("envelope")
    is_delete = env["op"] == F.lit("d")
    image = F.when(is_delete, env["before"]).otherwise(env["after"])
    return envelopes.where(env.isNotNull() & env["op"].isin("c", "u", "r", "d")).select(
        *[image[c].alias(c) for c in columns],
        F.when(is_delete, F.lit("true")).otherwise(F.lit("false")).alias("__deleted"),
        "log_partition",
        "log_offset",
    )
