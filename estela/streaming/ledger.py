"""Which messages a replication job has consumed, kept as ranges of offsets.

Late and repeated messages make the consumed offsets of a partition a set with
gaps, not a prefix. The ledger holds that set as ranges, cut at fixed blocks of
offsets, so that every comparison works on one block at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_OFFSETS = 1 << 20

LEDGER_SCHEMA = (
    T.StructType().add("topic", T.StringType()).add("partition", T.IntegerType()).add("first", T.LongType()).add("last", T.LongType())
)


def offset_ranges(messages: DataFrame) -> DataFrame:
    """The distinct offsets of ``messages`` as ``(topic, partition, first, last)``."""
    keys = ["topic", "partition", "block"]
    block = F.floor(F.col("offset") / BLOCK_OFFSETS).alias("block")
    offsets = messages.select("topic", "partition", block, "offset").distinct()
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("offset"))
    runs = offsets.withColumn("run", F.col("offset") - place).groupBy(*keys, "run")
    return runs.agg(F.min("offset").alias("first"), F.max("offset").alias("last")).select("topic", "partition", "first", "last")


def not_consumed(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """``(topic, partition, offset)`` of the messages that no range of the ledger covers."""
    ranges = ledger.select("topic", "partition", F.col("first").alias("offset"), "last")
    asked = messages.select("topic", "partition", "offset").distinct().withColumn("last", F.lit(None).cast("long"))
    both = ranges.unionByName(asked).withColumn("block", F.floor(F.col("offset") / BLOCK_OFFSETS))
    # Ranges come before messages of the same offset; those of one ledger never overlap.
    in_order = Window.partitionBy("topic", "partition", "block").orderBy("offset", F.col("last").isNull())
    reach = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fresh = both.withColumn("reach", reach).where("last is null and (reach is null or reach < offset)")
    return fresh.select("topic", "partition", "offset")
