"""Quality rules on how well texts compress.

Prose compresses to a narrow band of its size. Text far below that band
repeats itself; text far above it is random or encoded data. Short texts
compress less, so every limit belongs to a range of lengths. Ratios are taken
over the whole text, which shows repetition at any distance, and over fixed
chunks, which show a bad part inside a good text.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.llm.hashing import hashed_words, mixed, run_hashes
from estela.sources.tables import read_table

# From this many bytes on: the least and the greatest compressed share of the size.
BANDS = (
    (0, 0.0, float("inf")),
    (200, 0.25, 0.95),
    (400, 0.25, 0.75),
    (1600, 0.22, 0.70),
    (6400, 0.20, 0.65),
)

CHUNK_BYTES = 4096
# A text is rejected when chunks outside their band hold this share of its bytes.
MOST_BAD_SHARE = 0.25

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
REPEATED_WINDOW = 3


def outside_band(size: int, compressed: int, bands: Sequence[tuple[int, float, float]] = BANDS) -> bool:
    """Whether ``size`` bytes that compress to ``compressed`` bytes leave the band for their length."""
    _, least, most = bands[bisect_right(bands, (size, float("inf"), 0.0)) - 1]
    return compressed < least * size or compressed > most * size


def chunk_bounds(size: int, chunk: int = CHUNK_BYTES) -> list[tuple[int, int]]:
    """Fixed chunks of a text; a rest of less than half a chunk belongs to the last one."""
    chunks = max(1, (size + chunk // 2) // chunk)
    return [(i * chunk, size if i == chunks - 1 else (i + 1) * chunk) for i in range(chunks)]


def repeated_words(bounds: np.ndarray, hashes: np.ndarray, window: int = REPEATED_WINDOW) -> np.ndarray:
    """Per text, the words inside windows that the same text holds at least twice.

    ``bounds`` and ``hashes`` are those of :func:`estela.llm.hashing.hashed_words`.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    runs = run_hashes(hashes, window)
    inside = np.flatnonzero(text[: len(runs)] == text[window - 1 :])
    keys = mixed(runs[inside] + text[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(inside), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(hashes), bool)
    for step in range(window):
        covered[inside[repeated] + step] = True
    total = np.concatenate([[0], np.cumsum(covered)])
    return np.diff(total[bounds])


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def compression_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col`` and the statistics the rules are about.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` describe the words; ``n_bytes``, ``compressed_bytes``
    (of the whole text), ``bad_chunk_bytes`` (in chunks that leave their band)
    and ``outside`` (whether the whole text does) the compression. Null texts
    count as empty, repeated rows are judged each, other columns are ignored.
    Words are told apart by 64-bit hashes.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            rows = []
            texts = [text.encode("utf-8", "replace") for text in batch["text"]]
            for first, bounds, hashes in hashed_words(texts, SPACES):
                words, repeats = np.diff(bounds).tolist(), repeated_words(bounds, hashes).tolist()
                for i, (n_words, n_repeats) in enumerate(zip(words, repeats, strict=True), first):
                    text, size = texts[i], len(texts[i])
                    shrunk = len(compress(text))
                    chunks = chunk_bounds(size)
                    parts = [shrunk] if len(chunks) == 1 else [len(compress(text[a:b])) for a, b in chunks]
                    bad = sum(b - a for (a, b), part in zip(chunks, parts, strict=True) if outside_band(b - a, part))
                    spaces = size - len(text.translate(None, SPACES))
                    rows.append(
                        (
                            n_words,
                            len(batch["text"].iat[i]) - spaces,
                            size - len(text.translate(None, SYMBOLS)),
                            repeated_lines(text),
                            n_repeats,
                            size,
                            shrunk,
                            bad,
                            outside_band(size, shrunk),
                        )
                    )
            yield pd.DataFrame(rows, columns=names).assign(id=batch["id"])

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    names += ["n_bytes", "compressed_bytes", "bad_chunk_bytes", "outside"]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = ", ".join([f"id {id_type}", *[f"{name} long" for name in names[:-1]], "outside boolean"])
    return rows.mapInPandas(measure, schema).withColumnRenamed("id", id_col)


def document_compression_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents to keep: long enough, not repetitive by words, and compressing like prose."""
    found = compression_statistics(read_table(spark, tables, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    in_bands = ~F.col("outside") & (F.col("bad_chunk_bytes") < F.lit(MOST_BAD_SHARE) * F.col("n_bytes"))
    return found.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & in_bands).alias("kept"),
        "n_bytes",
        "compressed_bytes",
        "bad_chunk_bytes",
    )
