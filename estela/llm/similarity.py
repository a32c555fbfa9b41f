"""Groups of documents whose word n-grams overlap, by an exact Jaccard join.

Documents are sets of word n-grams (shingles), and two sets that are similar
enough must share some of their rarest members. Each document therefore
publishes only a prefix of its shingles in rarest-first order, lengthened where
that pays: with ``k - 1`` more shingles published, partners must share ``k``
instead of one, which spares comparisons where shingles are common. Candidates
are then compared exactly.

Within a dense group, documents are first compared with the group's hub. Those
that match are one component already, so only pairs across components remain,
and no list of all pairs in a group is ever made.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estela.llm.components import connected_components
from estela.llm.hashing import hashed_words, mixed, run_hashes
from estela.llm.staging import stage
from estela.session import new_run_folder
from estela.sources.tables import read_table

# Shingle frequencies are estimated in this many counters (4 bytes each while
# adding up, 1 byte when collected and broadcast), whatever the size of the
# corpus. They only decide the order of shingles, never the result.
COUNTER_BITS = 22
COUNTERS_PER_ROW = 1 << 14

# Comparing two documents costs about this many times reading one posting.
COMPARISON_COST = 20
# Beyond a few required shingles, the longer prefixes of a dense group cost more than they spare.
MOST_SHARED = 4

# Shingles that a task works on at once.
PIECE_SHINGLES = 500_000

SPACES = b" \t\n\x0b\x0c\r"


def shingle_sets(texts: Sequence[str], words: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(text, sorted distinct shingle hashes)`` for each text that has words.

    A text with fewer than ``words`` words is one shingle. Case is ignored
    for A to Z only.
    """
    encoded = [text.encode("utf-8", "replace").lower() for text in texts]
    for first, bounds, numbers in hashed_words(encoded, SPACES):
        for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            if end > start:
                yield first + i, np.unique(run_hashes(numbers[start:end], min(words, end - start)))


def in_pieces(sets: Iterator[tuple[int, np.ndarray]]) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Neighbouring sets together, about ``PIECE_SHINGLES`` shingles at a time."""
    piece, size = [], 0
    for number, shingles in sets:
        piece.append((number, shingles))
        size += len(shingles)
        if size >= PIECE_SHINGLES:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def set_number(shingles: np.ndarray) -> int:
    """One 64-bit number for a set; the same for equal sets."""
    return int(mixed(shingles * np.uint64(0xD6E8FEB86659FD93)).sum(dtype=np.uint64).astype(np.int64))


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of this size shares with any similar set, at least."""
    return -(-percent * size // 100)


def published(shingles: np.ndarray, frequency: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The prefix a document publishes, rarest first, and how many of it a partner must share.

    ``frequency`` holds each shingle's estimated count, in steps of a quarter
    power of two. Every extra shingle costs its postings and cuts the
    comparisons that chance matches cause.
    """
    order = np.lexsort((shingles, frequency))
    need = least_overlap(len(shingles), percent)
    shortest = len(shingles) - need + 1
    postings = np.cumsum(np.exp2(frequency[order] / 4.0) - 1)
    shared = np.arange(1, min(need, MOST_SHARED) + 1)
    cost = postings[shortest - 1 : shortest - 1 + len(shared)] * (1 + COMPARISON_COST / shared)
    share = int(np.argmin(cost)) + 1
    return shingles[order[: shortest + share - 1]], share


def in_steps(totals: np.ndarray) -> np.ndarray:
    """Counts above their median, which chance alone explains, in steps of a quarter power of two."""
    return np.minimum(np.log2(np.maximum(totals - np.median(totals), 0.0) + 1) * 4, 255).astype(np.uint8)


def _frequencies(rows: DataFrame, words: int) -> np.ndarray:
    """Estimated frequency of shingles by the top bits of their hash, above chance level.

    In steps of a quarter power of two, one byte each. Tasks add up and round,
    so that only these bytes pass through the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            for sets in in_pieces(shingle_sets(batch["text"].tolist(), words)):
                slots = np.concatenate([shingles for _, shingles in sets]) >> np.uint64(64 - COUNTER_BITS)
                found, times = np.unique(slots, return_counts=True)
                counts[found] += times.astype(np.uint32)
        if counts.any():
            parts = counts.reshape(-1, COUNTERS_PER_ROW)
            yield pd.DataFrame({"part": range(len(parts)), "counts": [zlib.compress(p.tobytes(), 1) for p in parts]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"], strict=True):
                found = np.frombuffer(zlib.decompress(counts), np.uint32)
                totals[part] = totals.get(part, 0) + found.astype(np.uint64)
        yield pd.DataFrame({"part": list(totals), "counts": [in_steps(t).tobytes() for t in totals.values()]})

    schema = "part int, counts binary"
    frequencies = np.zeros(1 << COUNTER_BITS, np.uint8)
    for row in rows.mapInPandas(count, schema).repartition("part").mapInPandas(add, schema).collect():
        frequencies[row.part * COUNTERS_PER_ROW :][:COUNTERS_PER_ROW] = np.frombuffer(row.counts, np.uint8)
    return frequencies


def _may_match(x: str, y: str, percent: int) -> Column:
    """Whether two postings of one shingle can belong to similar sets, judged by sizes and places.

    The sets have in common at most the shared shingles before this one
    (``before``) and whatever comes from here on.
    """
    size = lambda side: F.col(f"{side}.size")
    rest = lambda side: size(side) - F.col(f"{side}.place")
    overlap = F.ceil(F.lit(percent) * (size(x) + size(y)) / F.lit(100.0 + percent) - F.lit(1e-9))
    earlier = F.least(f"{x}.before", f"{y}.before", F.col(f"{x}.share") - 1, F.col(f"{y}.share") - 1)
    return F.least(rest(x), rest(y)) + earlier >= overlap


def _candidates(postings: DataFrame) -> DataFrame:
    """Pairs with enough shared shingles, from one row ``(a, b, share)`` for each shared shingle."""
    counted = postings.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.min("share").alias("share"))
    return counted.where("n >= share")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets really are similar."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]

    # A set that came with several ids is compared several times; components do not mind.
    one = sets.select(F.col("set").alias("a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("set").alias("b"), F.col("shingles").alias("y"))
    return pairs.select("a", "b").join(one, "a").join(other, "b").mapInPandas(compare, "a long, b long")


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per input row: ``id_col``, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest id that links lead to. Null texts and texts without words have no
    shingles and stay alone. Repeated rows share a group, and other columns are
    ignored. Shingles and sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "similar_groups")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, numbers = [0] * len(batch), [None] * len(batch)
            for i, shingles in shingle_sets(batch["text"].tolist(), words):
                sizes[i], numbers[i] = len(shingles), set_number(shingles)
            yield pd.DataFrame({"id": batch["id"], "size": sizes, "set": pd.array(numbers, "Int64")})

    members = stage(rows.mapInPandas(describe, f"id {id_type}, size long, set long"), f"{folder}/members")
    frequencies = spark.sparkContext.broadcast(_frequencies(rows, words))

    def publish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for sets in in_pieces(shingle_sets(batch["text"].tolist(), words)):
                tokens, heads = [], []
                for _, shingles in sets:
                    frequency = frequencies.value[(shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                    prefix, share = published(shingles, frequency, percent)
                    tokens.append(prefix)
                    heads.append((set_number(shingles), len(shingles), share, len(prefix)))
                head = np.array(heads, np.int64)
                lengths = head[:, 3]
                place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                number, size, share = (np.repeat(head[:, i], lengths) for i in range(3))
                yield pd.DataFrame(
                    {
                        "token": np.concatenate(tokens).view(np.int64),
                        "set": number,
                        "size": size.astype(np.int32),
                        "place": place.astype(np.int32),
                        "share": share.astype(np.int32),
                    }
                )

    all_postings = rows.mapInPandas(publish, "token long, set long, size int, place int, share int")
    shared = all_postings.groupBy("token").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low < high")
    met = all_postings.join(shared.select("token"), "token").dropDuplicates(["token", "set"])
    before = F.row_number().over(Window.partitionBy("set").orderBy("place")) - 1
    # Past the point where too many shingles are a set's own, nothing can match any more.
    possible = F.col("size") - F.col("place") + F.col("before") >= F.ceil(F.col("size") * percent / 100.0 - 1e-9)
    postings = stage(met.withColumn("before", before).where(possible), f"{folder}/postings")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for sets in in_pieces(shingle_sets(batch["text"].tolist(), words)):
                yield pd.DataFrame([(set_number(s), s.tobytes()) for _, s in sets], columns=["set", "shingles"])

    wanted = members.groupBy("set").agg(F.min("id").alias("id")).join(postings.select("set").distinct(), "set")
    ids = wanted.select(F.col("id").alias("wanted"))
    texts = rows.join(ids, F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
    sets = stage(texts.mapInPandas(pack, "set long, shingles binary"), f"{folder}/sets")

    hubs = postings.groupBy("token").agg(F.min(F.struct("place", "set", "size", "share", "before")).alias("h"))
    near_hub = (
        postings.alias("x")
        .join(hubs.select("token", "h.*").alias("y"), "token")
        .where(F.col("x.set") != F.col("y.set"))
        .where(_may_match("x", "y", percent))
        .select(F.col("x.set").alias("a"), F.col("y.set").alias("b"), F.least("x.share", "y.share").alias("share"))
    )
    best = _candidates(near_hub).groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b"))
    starred = stage(_similar(best, sets, percent), f"{folder}/near_hub")
    first = stage(connected_components(starred, f"{folder}/first"), f"{folder}/first_components")

    placed = postings.join(first.withColumnRenamed("node", "set"), "set", "left")
    placed = placed.withColumn("home", F.coalesce("component", "set")).drop("component")
    homes = placed.groupBy("token", "home").count()
    usual = homes.groupBy("token").agg(F.max_by("home", F.struct("count", "home")).alias("usual"))
    placed = stage(placed.join(usual, "token"), f"{folder}/placed")
    across = (
        placed.where("home <> usual")
        .alias("x")
        .join(placed.alias("y"), "token")
        .where("x.home <> y.home and (y.home = y.usual or x.set < y.set)")
        .where(_may_match("x", "y", percent))
        .select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b"), F.least("x.share", "y.share").alias("share"))
    )
    bridges = _similar(_candidates(across), sets, percent)
    edges = first.select(F.col("node").alias("a"), F.col("component").alias("b")).union(bridges)
    groups = connected_components(edges, f"{folder}/last").withColumnRenamed("node", "set")

    grouped = members.join(groups, "set", "left").withColumn("group", F.coalesce("component", "set"))
    lowest = grouped.where("set is not null").groupBy("group").agg(F.min("id").alias("component_id"))
    return grouped.join(lowest, "group", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, 85 percent alike."""
    return similar_groups(read_table(spark, tables, "documents"), words=4, percent=85)
