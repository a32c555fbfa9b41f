"""Documents that contain benchmark items, even with their parts reordered.

Greedy string tiling: shared runs of words seed the comparison of a document
with an item, then the longest common run of unmarked words is marked again
and again. The share of the item's words under such tiles does not depend on
their order in the document.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.llm.hashing import hashed_words, mixed, run_hashes
from estela.sources.tables import read_table

# Benchmark text that one pass over the documents handles; larger benchmarks
# take several passes, so what is broadcast never exceeds this.
BLOCK_CHARS = 16_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_numbers(texts: Sequence[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Numbers for the words of many texts, ignoring case and ASCII punctuation (see ``hashed_words``)."""
    encoded = [text.lower().encode("utf-8", "replace") for text in texts]
    return hashed_words(encoded, string.whitespace.encode(), string.punctuation.encode())


def _doubling_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of all runs of 1, 2, 4, ... words, up to ``longest``."""
    levels = [mixed(words)]
    while 2 << (len(levels) - 1) <= min(longest, len(words)):
        half, width = levels[-1], 1 << (len(levels) - 1)
        levels.append(mixed(half[:-width] * _FACTOR + half[width:]))
    return levels


class _Runs:
    """All runs of words of one side of a comparison, at any length, without those that touch a mark."""

    def __init__(self, words: np.ndarray, places: np.ndarray, longest: int):
        self.levels, self.places = _doubling_hashes(words, longest), places
        self.marked = np.zeros(len(words), np.int64)

    def hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """``(starts, hashes)`` of the usable runs of ``length`` words; two overlapping hashes cover a run."""
        level = length.bit_length() - 1
        number = len(self.marked) - length + 1
        marks = np.concatenate([[0], np.cumsum(self.marked)])
        joined = self.places[length - 1 :] - self.places[:number] == length - 1
        starts = np.flatnonzero(joined & (marks[length:] == marks[:number]))
        cover = self.levels[level]
        return starts, mixed(cover[starts] * _FACTOR + cover[starts + length - (1 << level)])


def tile(item: np.ndarray, doc: np.ndarray, places: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Tiles ``(item start, document start, length)``, longest first, each at least ``min_match`` long.

    ``places`` are the document's positions, ascending, from which ``min_match``
    words stand in the item too. The greatest length at which both sides share
    an unmarked run is found by halving, since every part of a shared run is
    shared. No word of either side lies in two tiles.
    """
    inside = np.unique((places[:, None] + np.arange(min_match)).ravel())
    one = _Runs(item, np.arange(len(item)), len(item))
    other = _Runs(doc[inside], inside, len(item))
    tiles, longest = [], min(len(item), len(inside))
    while True:
        least, best = min_match - 1, None
        while least < longest:
            length = (least + longest + 1) // 2
            (starts, hashes), (doc_starts, doc_hashes) = one.hashes(length), other.hashes(length)
            shared = np.flatnonzero(np.isin(hashes, doc_hashes))
            if len(shared):
                least, best = length, (starts[shared[0]], doc_starts[np.argmax(doc_hashes == hashes[shared[0]])])
            else:
                longest = length - 1
        if best is None:
            return tiles
        i, j = best
        tiles.append((int(i), int(inside[j]), longest))
        one.marked[i : i + longest] = other.marked[j : j + longest] = 1


class BenchmarkIndex:
    """Seeds and words of one block of a benchmark.

    A seed is a run of ``min_match`` words, or a whole item that is shorter.
    ``seeds`` holds, for each length of seeds, their running hashes in order
    and the number of the item that each belongs to.
    """

    def __init__(self, items: list[tuple[object, str]], min_match: int):
        self.min_match, self.ids, self.words = min_match, [item for item, _ in items], []
        found: dict[int, tuple[list, list]] = {}
        for _, bounds, numbers in word_numbers([text for _, text in items]):
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                if end > start:
                    length = min(min_match, int(end - start))
                    hashes, owners = found.setdefault(length, ([], []))
                    hashes.append(np.unique(run_hashes(numbers[start:end], length)))
                    owners.append(np.full(len(hashes[-1]), len(self.words), np.int32))
                self.words.append(numbers[start:end].copy())
        self.seeds = {}
        for length, (hashes, owners) in found.items():
            hashes, owners = np.concatenate(hashes), np.concatenate(owners)
            order = np.argsort(hashes, kind="stable")
            self.seeds[length] = hashes[order], owners[order]

    def _shared(self, length: int, bounds: np.ndarray, numbers: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """``(text, item, places)`` for all texts and items that share seeds of one length."""
        seeds, items = self.seeds[length]
        hashes = run_hashes(numbers, length)
        low = np.searchsorted(seeds, hashes)
        hits = np.flatnonzero(seeds[np.minimum(low, len(seeds) - 1)] == hashes)
        owners = np.searchsorted(bounds, hits, "right") - 1
        whole = hits + length <= bounds[owners + 1]
        hits, owners = hits[whole], owners[whole]
        times = np.searchsorted(seeds, hashes[hits], "right") - low[hits]
        first = np.repeat(low[hits] - np.cumsum(times) + times, times)
        item = items[first + np.arange(times.sum())].astype(np.int64)
        owner, place = np.repeat(owners, times), np.repeat(hits - bounds[owners], times)
        order = np.lexsort((place, item, owner))
        owner, item, place = owner[order], item[order], place[order]
        edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1) | np.diff(item, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield int(owner[a]), int(item[a]), place[a:b]

    def matches(self, texts: Sequence[str]) -> Iterator[tuple[int, object, float, int, int]]:
        """``(text, item id, covered share, tiles, words in tiles)`` wherever a text shares a seed with an item."""
        if not self.seeds:
            return
        for first, bounds, numbers in word_numbers(texts):
            for length in self.seeds:
                for owner, item, places in self._shared(length, bounds, numbers):
                    words = self.words[item]
                    tiles = tile(words, numbers[bounds[owner] : bounds[owner + 1]], places, length)
                    covered = sum(n for *_, n in tiles)
                    yield first + owner, self.ids[item], covered / len(words), len(tiles), covered


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_match: int = 5,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Pairs ``(id_col, item_col, coverage, n_tiles, n_words)`` of documents and the items they contain.

    A pair is reported when tiles of at least ``min_match`` words cover
    ``min_coverage`` of the item's words; ``n_words`` is the number covered. An
    item under ``min_match`` words is reported where it stands whole, which for
    a word or two may well be chance. Case and punctuation do not matter. Null
    and empty texts contain nothing, a repeated document row is reported for
    each copy and a repeated item once. Other columns are ignored.
    """
    items = (
        benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
        .where(F.col("text").isNotNull())
        .distinct()
    )
    size = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}"
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        texts = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in part.collect()])

        def match(batches: Iterator[pd.DataFrame], texts=texts) -> Iterator[pd.DataFrame]:
            index = BenchmarkIndex(texts.value, min_match)
            for batch in batches:
                hits = [hit for hit in index.matches(batch["text"].tolist()) if hit[2] >= min_coverage]
                found = pd.DataFrame(hits, columns=["row", "item", "coverage", "n_tiles", "n_words"])
                yield found.assign(id=batch["id"].to_numpy()[found["row"].to_numpy(dtype=int)])[
                    ["id", "item", "coverage", "n_tiles", "n_words"]
                ]

        pairs = rows.mapInPandas(match, f"{schema}, coverage double, n_tiles int, n_words int")
        found = pairs if found is None else found.unionByName(pairs)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain a benchmark item, and how much of it they cover."""
    return contaminated(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
