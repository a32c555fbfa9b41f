"""Removal of byte strings that an earlier document already holds.

Matches of at least ``length`` bytes are found with sparse suffix arrays. The
suffixes kept are those where the rarest-looking few bytes of a window start,
so any two equal windows lead to the same kept suffix; neighbouring windows with
the same one form a span. A batch of texts gives a sorted array of spans, by
a digest of their bytes since only equality matters. Each array is scanned
against the arrays of a logarithmic family of levels and joins it; levels of like
size merge, so a span is rewritten only about log(batches) times.

The work is split by kept suffix. Spans found in an earlier document are
removed whole. Others may still share windows, as at the edges of a copied
passage. A window reaches far to the left or to the right of its kept suffix, so
two equal ones also have the bytes on that side in common. Only windows for which
another document has them are taken apart and go through the same kind of
index once more: a few common bytes, which more text makes ever more frequent, don't
suffice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.llm.hashing import (
    hashes_between,
    mixed,
    prefix_sums,
    sliding_minimum,
    slices,
    stretch_hashes,
    window_hashes,
)
from estela.llm.staging import stage
from estela.session import new_run_folder
from estela.sources.tables import read_table

SEED_BYTES = 18
# Windows looked at together: their hashes fit a processor's cache, their positions the low bits of a hash.
BLOCK_WINDOWS = 1 << 17
POSITION_BITS = np.uint64(20)
# In repetitive text a suffix occurs again and again; a span ends after so many.
SPAN_REPEATS = 16
# Entries that leave a task together. Each such batch has a piece for every part.
BATCH_ENTRIES = 1 << 19

# An entry: digest of the span, document (id and text version), first window and windows. Split is how many of them reach
# far to the left of the kept suffix (-1: it occurs more than once); left and right are hashes of it with the bytes there.
ENTRY = np.dtype(
    [
        ("digest", "u8"),
        ("doc", "i8"),
        ("split", "i8"),
        ("suffix", "u4"),
        ("left", "u4"),
        ("right", "u4"),
        ("version", "i4"),
        ("start", "i4"),
        ("windows", "i4"),
    ]
)
PACKED = "part int, entries binary"
SPANS = "doc long, version int, start int, windows int, whole boolean"


def text_spans(texts: list[bytes], docs: np.ndarray, versions: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Entries for all windows of ``length`` bytes, a block of windows at a time."""
    for first, last in slices(texts):
        data = np.frombuffer(b"".join(texts[first:last]), np.uint8)
        ends = np.cumsum([len(text) for text in texts[first:last]])
        begins = np.concatenate([[0], ends])
        for low in range(0, len(data) - length + 1, BLOCK_WINDOWS):
            entries = _block_spans(data[low : low + BLOCK_WINDOWS + length - 1], ends - low, length)
            text = np.searchsorted(ends - low, entries["start"], "right")
            entries["doc"], entries["version"] = docs[first + text], versions[first + text]
            entries["start"] += (low - begins[text]).astype(np.int32)
            yield entries


def _block_spans(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Entries of joined texts that end at ``ends``, without their documents."""
    count, width = len(data) - length + 1, length - SEED_BYTES + 1
    sums = prefix_sums(data)
    seeds = window_hashes(sums, SEED_BYTES)
    placed = seeds >> POSITION_BITS
    placed <<= POSITION_BITS
    placed |= np.arange(len(seeds), dtype=np.uint64)
    least = sliding_minimum(placed, width)

    # No span has windows of two texts, or windows that cross from one text to the next.
    edges = np.concatenate([[0], ends - length + 1, ends])
    edges = edges[(edges >= 0) & (edges < count)]
    new = np.ones(count, bool)
    new[1:] = least[1:] != least[:-1]
    new[edges] = True
    starts = np.flatnonzero(new)
    suffix = seeds[_position(least[starts])]
    opens = np.ones(len(starts), bool)
    opens[1:] = suffix[1:] != suffix[:-1]
    opens[np.searchsorted(starts, edges)] = True
    runs = np.flatnonzero(opens)
    repeats = np.arange(len(starts)) - np.repeat(runs, np.diff(np.append(runs, len(starts))))
    starts = starts[repeats % SPAN_REPEATS == 0]
    stops = np.append(starts[1:], count)
    text = np.searchsorted(ends, starts, "right")
    inside = starts + length <= ends[np.minimum(text, len(ends) - 1)]
    starts, stops = starts[inside], stops[inside]

    at = _position(least[starts])
    reach = width // 2
    entries = np.zeros(len(starts), ENTRY)
    entries["digest"] = hashes_between(sums, starts, stops + length - 1)
    entries["suffix"] = mixed(seeds[at]) & np.uint64(0xFFFFFFFF)
    entries["left"] = hashes_between(sums, np.maximum(at - reach, 0), at + SEED_BYTES) >> np.uint64(32)
    entries["right"] = hashes_between(sums, at, np.minimum(at + length + 1 - reach, len(data))) >> np.uint64(32)
    entries["start"], entries["windows"] = starts, stops - starts
    once = at == _position(least[stops - 1])
    entries["split"] = np.where(once, np.clip(at - reach + 1 - starts, 0, stops - starts), -1)
    return entries


def _position(placed: np.ndarray) -> np.ndarray:
    return (placed & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))).astype(np.int64)


def requested_windows(
    texts: list[bytes], docs: np.ndarray, versions: np.ndarray, starts: list, windows: list, length: int
) -> Iterator[np.ndarray]:
    """An entry for each single window of the spans that ``starts`` and ``windows`` list for each text."""
    for first, last in slices(texts):
        data = np.frombuffer(b"".join(texts[first:last]), np.uint8)
        begins = np.cumsum([0, *[len(text) for text in texts[first : last - 1]]])
        text = np.repeat(np.arange(last - first), [len(found) for found in starts[first:last]])
        start = np.concatenate(starts[first:last]).astype(np.int64) + begins[text]
        order = np.argsort(start)
        start, sizes = start[order], np.concatenate(windows[first:last]).astype(np.int64)[order]
        blocks = np.cumsum(sizes) // BLOCK_WINDOWS
        for some in np.split(np.arange(len(start)), np.flatnonzero(np.diff(blocks)) + 1):
            size = sizes[some]
            places = np.arange(size.sum()) + np.repeat(start[some] - np.cumsum(size) + size, size)
            places.sort()  # equal rows ask for the same windows
            low, owner = places[0], np.searchsorted(begins, places, "right") - 1
            entries = np.zeros(len(places), ENTRY)
            entries["digest"] = stretch_hashes(data[low : places[-1] + length], places - low, places - low + length)
            entries["doc"], entries["version"] = docs[first + owner], versions[first + owner]
            entries["start"], entries["windows"] = places - begins[owner], 1
            yield entries


def _gathered(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """The same entries in batches of at least ``BATCH_ENTRIES``, save the last."""
    held, size = [], 0
    for entries in batches:
        held.append(entries)
        size += len(entries)
        if size >= BATCH_ENTRIES:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal keys together, where each group starts in it, and the groups' sizes."""
    order = np.argsort(keys)
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), ordered[1:] != ordered[:-1]]))
    return order, starts, np.diff(np.append(starts, len(keys)))


def earliest(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by digest, and which entries in that order are of their digest's smallest document."""
    order, starts, sizes = _groups(entries["digest"])
    docs = entries["doc"][order]
    return order, docs == np.repeat(np.minimum.reduceat(docs, starts), sizes) if len(docs) else np.zeros(0, bool)


def _shared(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which keys also occur with another document."""
    shared = np.zeros(len(keys), bool)
    if len(keys):
        order, starts, sizes = _groups(keys)
        docs = docs[order]
        shared[order] = np.repeat(np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts), sizes)
    return shared


class SuffixLevels:
    """A logarithmic family of sorted arrays; each digest is current for one document only.

    ``levels`` holds entries, their digests and a mask of those still current.
    """

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, batch: np.ndarray) -> np.ndarray:
        """Scan a batch against all levels and take it in; return what an earlier document holds."""
        order, first = earliest(batch)
        found, batch = [batch.take(order[~first])], batch.take(order[first])
        digests = batch["digest"].copy()
        for level, known, current in self.levels:
            at = np.minimum(np.searchsorted(known, digests), len(known) - 1)
            met = np.flatnonzero(known[at] == digests)
            if not len(met):
                continue
            docs = level["doc"][at[met]]
            held = met[docs < batch["doc"][met]]
            later = np.unique(digests[met[docs > batch["doc"][met]]])
            low, high = (np.searchsorted(known, later, side) for side in ("left", "right"))
            sizes = high - low
            replaced = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
            replaced = replaced[current[replaced]]
            found += [level.take(replaced), batch.take(held)]
            current[replaced] = False
            left = np.ones(len(batch), bool)
            left[held] = False
            batch, digests = batch[left], digests[left]
        if len(batch):
            self.levels.append((batch, digests, np.ones(len(batch), bool)))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            merged = np.concatenate([level[current] for level, _, current in (self.levels.pop(), self.levels.pop())])
            if len(merged):
                merged = merged.take(np.argsort(merged["digest"]))
                self.levels.append((merged, merged["digest"].copy(), np.ones(len(merged), bool)))
        return np.concatenate(found)

    def unsettled(self) -> np.ndarray:
        """Entries cut to the windows that another document may have in a different span."""
        entries = np.concatenate([np.empty(0, ENTRY), *[level[current] for level, _, current in self.levels]])
        entries = entries[_shared(entries["suffix"], entries["doc"])]
        docs, suffix, split = entries["doc"], entries["suffix"].astype(np.uint64) << np.uint64(32), entries["split"]
        open_ends = []
        # A suffix that occurs more than once in a span has no fixed place there, so its bytes at the sides say nothing.
        anywhere = np.isin(suffix, suffix[split < 0])
        for side, reaching in (("left", split > 0), ("right", (split >= 0) & (split < entries["windows"]))):
            places = np.flatnonzero(reaching)
            open_end = anywhere.copy()
            open_end[places] |= _shared(suffix[places] | entries[side][places], docs[places])
            open_ends.append(open_end)
        left, right = open_ends
        first, last = np.where(left, 0, split), np.where(right, entries["windows"], split)
        entries["start"] += first
        entries["windows"] = last - first
        return entries[last > first]


def _to_bytes(entries: np.ndarray) -> bytes:
    """Entries as bytes, first bytes first: small numbers leave long runs of zeros, which shuffles compress."""
    return np.ascontiguousarray(entries.view(np.uint8).reshape(-1, ENTRY.itemsize).T).tobytes()


def _from_bytes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(ENTRY.itemsize, -1).T).view(ENTRY).ravel()


def _packed(entries: np.ndarray, parts: int, key: str) -> tuple[pd.DataFrame, np.ndarray]:
    """One batch by part of the key space, and the entries that need no search because the batch has an earlier one."""
    order, first = earliest(entries)
    kept = np.zeros(len(entries), bool)
    kept[order[first]] = True
    entries, repeated = entries[kept], entries[~kept]
    part = (entries[key] % entries[key].dtype.type(parts)).astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    numbers, starts = np.unique(part[order], return_index=True)
    blocks = [_to_bytes(block) for block in np.split(entries.take(order), starts[1:])] if len(numbers) else []
    return pd.DataFrame({"part": numbers.astype(np.int32), "entries": blocks}), repeated


def _joined(frames: Iterator[pd.DataFrame], least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part's entries in turn, its pieces joined to batches of at least ``least`` bytes.

    Every batch of texts leaves a piece in every part, so with more text the pieces
    grow in number, not in size; a scan of the levels for each would not pay.
    """
    part, held, size = None, [], 0
    for frame in frames:
        for number, packed in zip(frame["part"], frame["entries"], strict=True):
            if held and (number != part or size >= least):
                yield part, np.concatenate([_from_bytes(piece) for piece in held])
                held, size = [], 0
            part = number
            held.append(packed)
            size += len(packed)
    if held:
        yield part, np.concatenate([_from_bytes(piece) for piece in held])


def _span_frame(entries: np.ndarray, whole: bool) -> pd.DataFrame:
    columns = {name: entries[name] for name in ("doc", "version", "start", "windows")}
    return pd.DataFrame(columns).assign(whole=whole)


def _search(batches: DataFrame, parts: int, refine: bool, batch_bytes: int) -> DataFrame:
    """Run every part's batches through its index; spans to remove are ``whole``, the rest need refining."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, index = None, SuffixLevels()
        for number, entries in _joined(frames, batch_bytes):
            if number < 0:
                yield _span_frame(entries, True)
                continue
            if number != part:
                if refine:
                    yield _span_frame(index.unsettled(), False)
                part, index = number, SuffixLevels()
            yield _span_frame(index.add(entries), True)
        if refine:
            yield _span_frame(index.unsettled(), False)

    return batches.repartitionById(parts, "part").sortWithinPartitions("part").mapInPandas(search, SPANS)


def drop_earlier_strings(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", batch_bytes: int = 1 << 22
) -> DataFrame:
    """One row per input row: ``id_col``, ``n_bytes``, ``kept`` (UTF-8 bytes) and ``spans``.

    ``spans`` are the removed byte ranges ``(start, end)``: every byte covered by
    ``length`` bytes that also start somewhere in a document with a smaller id,
    in the texts as given. Cuts may fall inside a character, hence bytes. Ids
    are integers; a null id counts as larger than all others. Rows with the same
    id never remove anything from each other. Null texts count as empty; other
    columns are ignored. Strings are told apart by 64-bit digests. The index
    takes in entries by batches of about ``batch_bytes``.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "suffix_index")
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        F.coalesce(F.col("id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
        F.shiftrightunsigned(F.xxhash64("text"), 33).cast("int").alias("version"),
        "text",
        "id",
    )

    def emit(batches: Iterator[np.ndarray], key: str) -> Iterator[pd.DataFrame]:
        for entries in _gathered(batches):
            packed, repeated = _packed(entries, parts, key)
            yield packed
            if len(repeated):  # settled already: any part can pass them on
                yield pd.DataFrame({"part": [-1 - int(repeated["digest"][0] % np.uint64(parts))], "entries": [_to_bytes(repeated)]})

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ((b["text"].tolist(), b["doc"].to_numpy(), b["version"].to_numpy()) for b in batches)
        yield from emit((entries for c in columns for entries in text_spans(*c, length)), "suffix")

    def refine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = (
            (b["text"].tolist(), b["doc"].to_numpy(), b["version"].to_numpy(), b["start"].tolist(), b["windows"].tolist())
            for b in batches
        )
        yield from emit((entries for c in columns for entries in requested_windows(*c, length)), "digest")

    spans = stage(_search(rows.drop("id").mapInPandas(index, PACKED), parts, True, batch_bytes), f"{folder}/spans")
    unsettled = rows.drop("id").dropDuplicates(["doc", "version"]).join(_by_text(spans.where("not whole")), ["doc", "version"])
    windows = stage(_search(unsettled.mapInPandas(refine, PACKED), parts, False, batch_bytes), f"{folder}/windows")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept, removed = [], []
            for data, start, windows in zip(batch["text"], batch["start"], batch["windows"], strict=True):
                if start is None:
                    kept.append(data)
                    removed.append([])
                    continue
                order = np.argsort(start)
                start, end = start[order], np.maximum.accumulate((start + windows)[order]) + length - 1
                gaps = np.flatnonzero(start[1:] > end[:-1])
                firsts, lasts = start[np.append(0, gaps + 1)].tolist(), end[np.append(gaps, len(end) - 1)].tolist()
                kept.append(b"".join(data[a:b] for a, b in zip([0, *lasts], [*firsts, len(data)], strict=True)))
                removed.append([{"start": a, "end": b} for a, b in zip(firsts, lasts, strict=True)])
            yield pd.DataFrame({"id": batch["id"], "n_bytes": batch["text"].map(len), "kept": kept, "spans": removed})

    found = _by_text(spans.where("whole").union(windows))
    id_type = rows.schema["id"].dataType.simpleString()
    cleaned = rows.join(found, ["doc", "version"], "left").mapInPandas(
        cut, f"id {id_type}, n_bytes long, kept binary, spans array<struct<start: int, end: int>>"
    )
    return cleaned.withColumnRenamed("id", id_col)


def _by_text(spans: DataFrame) -> DataFrame:
    """First windows and numbers of windows of all spans of a text, as two arrays."""
    listed = spans.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    return listed.select("doc", "version", "spans.start", "spans.windows")


def documents_without_copied_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of every document without strings of 50 bytes that an earlier one has."""
    cleaned = drop_earlier_strings(read_table(spark, tables, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )
