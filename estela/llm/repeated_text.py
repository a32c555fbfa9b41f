"""Removal of passages that repeat across documents, by hashing text units.

A text is cut into lines and sentences. Short runs of them are normalised and
hashed, and one global grouping finds the earliest place of every digest. Later
places are removed; offsets always refer to the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.sources.tables import read_table

ROWS_AT_ONCE = 1000

_UNIT_END = re.compile(r"[.!?](?=\s)|\n")


def text_units(text: str) -> list[tuple[int, int, list[str]]]:
    """Lines, and sentences of lines, as ``(start, end, words)`` in code points, in order.

    Blank lines belong to the unit before them. Words are in lower case.
    """
    units: list[tuple[int, int, list[str]]] = []
    start, ends = 0, [match.end() for match in _UNIT_END.finditer(text)]
    for end in [*ends, len(text)]:
        words = text[start:end].lower().split()
        if words:
            units.append((start, end, words))
        elif units:
            units[-1] = (units[-1][0], end, units[-1][2])
        start = end
    return units


def unit_runs(units: list[tuple[int, int, list[str]]], min_words: int = 8) -> list[tuple[int, int, bytes]]:
    """Shortest runs of at least ``min_words`` words from and up to each unit, as ``(first, stop, digest)``.

    A long unit is a run of its own; a short one is told from chance repeats by
    its neighbours. Together the runs cover every passage of whole units with
    ``min_words`` words, whatever stands around it.
    """
    runs, first, total = set(), 0, 0
    for stop, (*_, words) in enumerate(units, 1):
        total += len(words)
        while total - len(units[first][2]) >= min_words:
            total -= len(units[first][2])
            first += 1
        if total >= min_words:
            runs.add((first, stop))
    stop, total = 0, 0
    for first, (*_, words) in enumerate(units):
        while stop < len(units) and total < min_words:
            total += len(units[stop][2])
            stop += 1
        if total >= min_words:
            runs.add((first, stop))
        total -= len(words)
    return [
        (first, stop, hashlib.blake2b(" ".join([w for u in units[first:stop] for w in u[2]]).encode(), digest_size=16).digest())
        for first, stop in sorted(runs)
    ]


def repeated_spans(units: list[tuple[int, int, list[str]]], repeated: set[int]) -> list[tuple[int, int, int]]:
    """Spans of adjacent repeated units, as ``(start, end, number of words)``."""
    spans: list[tuple[int, int, int]] = []
    for i, (start, end, words) in enumerate(units):
        if i in repeated and i - 1 in repeated:
            spans[-1] = (spans[-1][0], end, spans[-1][2] + len(words))
        elif i in repeated:
            spans.append((start, end, len(words)))
    return spans


def in_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, at most ``ROWS_AT_ONCE`` together, so that few units are held at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.iloc[start : start + ROWS_AT_ONCE]


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_span_words: int = 20
) -> DataFrame:
    """One row per input row: id, kept ``text``, ``n_removed`` code points, ``n_spans``, ``spans``, ``short_spans``.

    ``spans`` lists the removed ranges of the original text as
    ``(start, end)``, end exclusive. The occurrence with the smallest id
    stays, within a document the first. Runs of repeated units under
    ``min_span_words`` words, such as a shared heading or licence line, stay
    in the text; ``short_spans`` lists their ranges. Null texts count as empty and lose nothing; identical rows count as
    one document and are all returned; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            runs = [
                (digest, row.id, row.version, first, stop)
                for row in batch.itertuples(index=False)
                for first, stop, digest in unit_runs(text_units(row.text))
            ]
            yield pd.DataFrame(runs, columns=["digest", "id", "version", "first", "stop"])

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            texts, spans, short = [], [], []
            for row in batch.itertuples(index=False):
                repeated = {i for first, stop in row.runs for i in range(first, stop)} if row.runs is not None else set()
                found = repeated_spans(text_units(row.text), repeated) if repeated else []
                edges = [0, *[edge for a, b, words in found if words >= min_span_words for edge in (a, b)], len(row.text)]
                texts.append("".join(row.text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                spans.append([{"start": a, "end": b} for a, b, words in found if words >= min_span_words])
                short.append([{"start": a, "end": b} for a, b, words in found if words < min_span_words])
            yield pd.DataFrame({"id": batch["id"], "text": texts, "spans": spans, "short_spans": short})

    runs = rows.mapInPandas(cut, f"digest binary, id {id_type}, version long, first int, stop int")
    place = F.struct("id", "version", "first", "stop")
    earliest = runs.groupBy("digest").agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = runs.join(earliest, "digest").where(~place.eqNullSafe(F.col("kept")))
    # In a text that repeats itself a later run can overlap the kept one, which stays whole.
    own = F.col("id").eqNullSafe(F.col("kept.id")) & (F.col("version") == F.col("kept.version"))
    later = later.withColumn("first", F.when(own, F.greatest("first", "kept.stop")).otherwise(F.col("first")))
    later = later.where("first < stop")
    marked = later.groupBy("id", "version").agg(F.collect_set(F.array("first", "stop")).alias("runs"))
    same = rows["id"].eqNullSafe(marked["id"]) & (rows["version"] == marked["version"])
    joined = rows.join(marked, same, "left").select(rows["id"], rows["text"], marked["runs"])
    ranges = "array<struct<start: int, end: int>>"
    cleaned = joined.mapInPandas(remove, f"id {id_type}, text string, spans {ranges}, short_spans {ranges}")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cleaned.select(
        F.col("id").alias(id_col),
        "text",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        "spans",
        "short_spans",
    )


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that an earlier document already has."""
    return drop_repeated_passages(read_table(spark, tables, "documents"))
