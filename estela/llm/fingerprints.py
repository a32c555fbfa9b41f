"""Document fingerprints from closed syncmers.

A text is cut into short pieces of words, in scripts without spaces into
characters. A stretch of ``STRETCH`` pieces is an anchor when the smallest hash
among its inner pairs of pieces is the first or the last one. That depends on the stretch alone, so an edit only changes
the anchors that touch it, wherever else the text is cut or moved. A fingerprint
has every anchor with its position, so it also shows where two texts agree.
Everything is a column expression; no Python runs on the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estela.llm.ranges import range_number, range_starts
from estela.sources.tables import read_table

STRETCH = 6

# Letters and digits of scripts with spaces between words, by ranges of code points. Left out are
# Thai to Myanmar, Khmer, and Japanese and Chinese: no word start there could tell how to count off
# pieces, so each character is one.
_SPACED = r"a-zA-Z0-9\x{C0}-\x{DFF}\x{10A0}-\x{177F}\x{1800}-\x{2FFF}\x{A4D0}-\x{D7FF}"
_PIECE = rf"[{_SPACED}&&[\p{{L}}\p{{M}}\p{{N}}]]{{1,3}}|[\p{{L}}\p{{M}}\p{{N}}]|[^\p{{L}}\p{{M}}\p{{N}}\s]{{1,3}}"


def with_anchors(rows: DataFrame, text_col: str, name: str) -> DataFrame:
    """``rows`` with the hashes of all anchors in text order as ``name``, and their positions as ``name_at``.

    A position is the number of pieces before the anchor. A text without an
    anchor, such as one too short for a stretch, has a single one at 0, the hash
    of the text; null counts as empty.
    """
    pieces, pairs, found = f"{name}_pieces", f"{name}_pairs", f"{name}_found"
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashed = F.transform(F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0)), lambda piece: F.xxhash64(piece))
    rows = rows.withColumn(pieces, hashed)
    neighbours = F.slice(F.col(pieces), F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0)))
    paired = F.zip_with(pieces, neighbours, lambda a, b: F.xxhash64(a, b))
    rows = rows.withColumn(pairs, paired)
    last = STRETCH - 2

    def pair(i: Column, offset: int) -> Column:
        return F.get(F.col(pairs), i + offset)

    def anchor(i: Column) -> Column:
        inner = F.least(*[pair(i, offset) for offset in range(1, last)])
        closed = F.least(pair(i, 0), pair(i, last)) <= inner
        hashed = F.xxhash64(*[pair(i, offset) for offset in range(0, last + 1, 2)])
        return F.when(closed, F.struct(hashed.alias("hash"), i.alias("at")))

    places = F.sequence(F.lit(0), F.size(pieces) - STRETCH)
    anchors = F.array_compact(F.transform(places, anchor))
    rows = rows.withColumn(found, F.when(F.size(pieces) >= STRETCH, anchors))
    some = F.size(found) > 0
    hashes = F.when(some, F.col(found)["hash"]).otherwise(F.array(F.xxhash64(text)))
    positions = F.when(some, F.col(found)["at"]).otherwise(F.array(F.lit(0)))
    return rows.withColumns({name: hashes, f"{name}_at": positions}).drop(pieces, pairs, found)


def fingerprint_text(anchors: Column) -> Column:
    """The fingerprint as text: 16 hex digits for each anchor."""
    return F.lower(F.array_join(F.transform(anchors, lambda a: F.lpad(F.hex(a), 16, "0")), ""))


def likeness(one: Column, other: Column) -> Column:
    """Share of distinct anchors that two texts have in common, 0 to 1; equal texts give 1."""
    return F.size(F.array_intersect(one, other)) / F.size(F.array_union(one, other))


def with_next_text(docs: DataFrame, ranges: int) -> tuple[DataFrame, Window]:
    """Rows ``(id, text, stand_in)`` in ranges, and the window that visits each range by falling id.

    The document after a range's last one is the first of the next lower range
    (after the lowest, of the highest); it is added to the range as a stand-in,
    so ``lead`` finds it without a sort of the whole table in one task.
    """
    lowest = F.lit(-(1 << 63)).cast("long")
    rows = docs.withColumn("key", F.coalesce(F.col("id").cast("long"), lowest))
    starts = range_starts(rows, "key", ranges)
    placed = rows.withColumn("range", range_number(F.col("key"), starts))
    first = {r["range"]: r["key"] for r in placed.groupBy("range").agg(F.max("key").alias("key")).collect()}
    heads = placed.where(F.col("key").isin(*first.values())) if first else placed.limit(0)
    follows = F.when(F.col("range") == len(first) - 1, F.lit(0)).otherwise(F.col("range") + 1)
    stand_ins = heads.withColumn("range", follows)
    together = placed.withColumn("stand_in", F.lit(False)).unionByName(stand_ins.withColumn("stand_in", F.lit(True)))
    return together, Window.partitionBy("range").orderBy("stand_in", F.desc("key"), F.desc("text"))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` and the ``positions`` of its anchors for every row; null texts count as empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return with_anchors(rows, "text", "anchors").select(
        F.col("id").alias(id_col),
        fingerprint_text(F.col("anchors")).alias("fingerprint"),
        F.col("anchors_at").alias("positions"),
    )


def edit_sensitivity(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How far fingerprints move when the last third of each text is replaced.

    The replacement comes from the start of the next document by falling id
    (integers; nulls last; equal ids by falling text). Each row has the
    fingerprints of both versions with the positions of their anchors, their
    likeness, and the likeness to the next document as a measure of chance
    agreement. Null texts count as empty.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows, order = with_next_text(rows, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    length = F.char_length("text")
    third = F.floor(length / 3).cast("int")
    kept = F.substring(F.col("text"), F.lit(1), length - third)
    rows = rows.withColumn("edited", F.concat(kept, F.substring(F.lead("text", 1, "").over(order), F.lit(1), third)))
    rows = with_anchors(with_anchors(rows, "text", "anchors"), "edited", "edited_anchors")
    rows = rows.withColumn("next_anchors", F.lead("anchors").over(order)).where(~F.col("stand_in"))
    return rows.select(
        F.col("id").alias(id_col),
        length.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint_text(F.col("anchors")).alias("fingerprint"),
        F.col("anchors_at").alias("positions"),
        fingerprint_text(F.col("edited_anchors")).alias("edited_fingerprint"),
        F.col("edited_anchors_at").alias("edited_positions"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and how they respond to an edit."""
    return edit_sensitivity(read_table(spark, tables, "documents"))
