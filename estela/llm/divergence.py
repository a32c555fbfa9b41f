"""How the word use of each source differs from other sources of its language.

Every task folds whole documents into a table of stripes: for each language
and term, in how many documents of which source it stands and how often. The
table is emitted whenever it grows too large, and the stripes of a term are
added up after a single shuffle by language and term. What is shuffled grows
with the vocabulary of a task, not with its words, and the stripe of a common
term has one entry for each source however large the corpus is. Divergences
come from the merged stripes alone.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estela.llm.staging import stage
from estela.session import new_run_folder
from estela.sources.tables import read_table

# Terms are runs of ASCII letters and characters beyond ASCII; only A-Z are lower-cased.
_LETTERS = bytes(b if b >= 128 or bytes([b]).isalpha() else 32 for b in range(256)).lower()

MAX_TERMS = 300_000
SEGMENT_BYTES = 1 << 20
PASS_BYTES = 1 << 24
BLOCK_TERMS = 4096

SCALE = 1_000_000_000
SMOOTHING = 5

_ENTRY = pa.struct([("source", pa.string()), ("docs", pa.int64()), ("count", pa.int64())])
_STRIPE = pa.schema([("lang", pa.string()), ("term", pa.string()), ("entries", pa.list_(_ENTRY))])


def term_lists(text: bytes, passes: int = 1, turn: int = 0) -> Iterator[list[bytes]]:
    """The terms of a text piece by piece; with several passes, those whose turn it is."""
    letters, start = text.translate(_LETTERS), 0
    while start < len(letters):
        end = letters.find(b" ", start + SEGMENT_BYTES)
        end = len(letters) if end < 0 else end
        terms = letters[start:end].split()
        yield terms if passes == 1 else [term for term in terms if hash(term) % passes == turn]
        start = end


class Stripes:
    """Term -> (documents, occurrences) by source, for each language."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, dict[bytes, int]] = defaultdict(dict)
        self.entries: dict[str, list] = defaultdict(list)

    def full(self) -> bool:
        return sum(len(numbers) for numbers in self.numbers.values()) >= MAX_TERMS

    def add(self, lang: str, source: str, docs: Counter, counts: Counter) -> None:
        numbers, size = self.numbers[lang], len(counts)
        terms = np.fromiter((numbers.setdefault(term, len(numbers)) for term in counts), np.int64, size)
        found = np.fromiter(map(docs.__getitem__, counts), np.int64, size)
        self.entries[lang].append((terms, source, found, np.fromiter(counts.values(), np.int64, size)))

    def emit(self) -> Iterator[pa.RecordBatch]:
        """All stripes, one row for each term, leaving the table empty."""
        for lang, numbers in self.numbers.items():
            terms, sources, docs, counts = zip(*self.entries[lang], strict=True)
            lengths = [len(t) for t in terms]
            terms = np.concatenate(terms)
            order = np.argsort(terms, kind="stable")
            source = pa.array(sources, pa.string()).take(pa.array(np.repeat(np.arange(len(sources)), lengths)[order]))
            values = [source, pa.array(np.concatenate(docs)[order]), pa.array(np.concatenate(counts)[order])]
            ends = np.cumsum(np.bincount(terms, minlength=len(numbers)))
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            entries = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(values, fields=list(_ENTRY)))
            names = pa.array(list(numbers), pa.binary()).cast(pa.string())
            columns = [pa.array([lang] * len(names), pa.string()), names, entries]
            yield pa.RecordBatch.from_arrays(columns, schema=_STRIPE)
        self.clear()


def _fold(batches: Iterator[pd.DataFrame] | Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stripes = Stripes()
    for batch in batches:
        # One source at a time, so that the counters in use stay small.
        for (lang, source), texts in batch.to_pandas().groupby(["lang", "source"])["text"]:
            docs, counts = Counter(), Counter()
            for text in texts:
                text = text.encode("utf-8", "replace")
                passes = 1 + len(text) // PASS_BYTES
                for turn in range(passes):
                    seen: set[bytes] = set()
                    for terms in term_lists(text, passes, turn):
                        counts.update(terms)
                        seen.update(terms)
                    docs.update(seen)
                    if len(counts) >= MAX_TERMS:
                        stripes.add(lang, source, docs, counts)
                        yield from stripes.emit()
                        docs, counts = Counter(), Counter()
            if counts:
                stripes.add(lang, source, docs, counts)
            if stripes.full():
                yield from stripes.emit()
    yield from stripes.emit()


def term_stripes(docs: DataFrame, min_docs: int = 30) -> DataFrame:
    """``(lang, term, total, counts)`` of every term in at least ``min_docs`` documents of its language.

    ``docs`` has the columns ``lang``, ``source`` and ``text``, without nulls.
    ``counts`` lists ``(source, count)`` for each source that has the term.
    """
    stripes = docs.mapInArrow(_fold, "lang string, term string, entries array<struct<source string, docs long, count long>>")
    merged = (
        stripes.repartition("lang", "term")
        .select("lang", "term", F.inline("entries"))
        .groupBy("lang", "term", "source")
        .agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))
    )
    by_term = merged.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"),
        F.sum("count").alias("total"),
        F.collect_list(F.struct("source", "count")).alias("counts"),
    )
    return by_term.where(F.col("docs") >= min_docs).drop("docs")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, in exact whole numbers."""
    over = F.lit(SCALE).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(19,0)")
    under = (total + SMOOTHING * terms).cast("decimal(19,0)")
    return 1 + F.call_function("div", over, under)


def _distances(key: tuple, shares: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Sums of absolute differences between all sources of a language over one block of terms."""
    sources = groups["source"].to_numpy()
    column = {source: i for i, source in enumerate(sources)}
    rows, terms = pd.factorize(shares["term"])
    table = np.tile(groups["absent"].to_numpy(np.int64), (len(terms), 1))
    table[rows, shares["source"].map(column).to_numpy(np.int64)] = shares["share"].to_numpy(np.int64)
    parts = []
    for i, source in enumerate(sources):
        value = np.abs(table - table[:, i : i + 1]).sum(axis=0, dtype=np.int64)
        others = np.arange(len(sources)) != i
        parts.append(pd.DataFrame({"lang": key[0], "source": source, "item": sources[others], "value": value[others]}))
    return pd.concat(parts)


def source_divergence(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_docs: int = 30,
    top_terms: int = 50,
) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how sources of a language differ, and by which terms.

    A term's share in a source is smoothed and given in billionths. Rows of
    part ``pair`` hold the sum of differences to each other source; rows of
    part ``term`` the ``top_terms`` terms that a source uses more than its
    language does. Ranks go by falling value, then by item.

    Null texts, languages and sources count as empty strings. Repeated rows
    count each; sources without any term are compared like all others; other
    columns are ignored, and an empty table gives no rows.
    """
    folder = new_run_folder(docs.sparkSession, "source_divergence")
    columns = {"lang": lang_col, "source": source_col, "text": text_col}
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in columns.items()])
    kept = stage(term_stripes(rows, min_docs), f"{folder}/stripes")

    entries = kept.select("lang", "term", "total", F.inline("counts"))
    used = entries.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_n"))
    groups = rows.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = stage(groups.na.fill(0, ["n", "terms", "lang_n"]), f"{folder}/groups")

    shares = entries.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        _share(F.col("count"), F.col("n"), F.col("terms")).alias("share"),
        _share(F.col("total"), F.col("lang_n"), F.col("terms")).alias("usual"),
        F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / BLOCK_TERMS)).alias("block"),
    )
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = (
        shares.where("share > usual")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= top_terms)
    )

    # Without any term the share of an absent one is never asked for.
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("n"), F.greatest("terms", F.lit(1)))).otherwise(0)
    blocks = F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS) - 1, F.lit(0)))
    by_block = groups.select("lang", "source", absent.alias("absent"), F.explode(blocks).alias("block"))
    distances = (
        shares.select("lang", "block", "term", "source", "share")
        .groupBy("lang", "block")
        .cogroup(by_block.groupBy("lang", "block"))
        .applyInPandas(_distances, "lang string, source string, item string, value long")
    )
    pairs = distances.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(ranked))
    return pairs.unionByName(typical)


def document_source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """The audit over all documents: terms in at least 30 documents, 50 typical terms a source."""
    return source_divergence(read_table(spark, tables, "documents"))
