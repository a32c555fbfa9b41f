"""BPE encoding and decoding through a table of distinct words.

Encoding splits texts into words, encodes each distinct word once and puts
its ids wherever the word stands. Decoding looks every id up in the table of
pieces. Both run inside the scan's tasks: shuffling one row per word
occurrence would move several times the size of the texts.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.llm.words import read_tokenizer, word_table
from estela.sources.tables import read_table


# Texts that are encoded before their ids are handed over.
ROWS_AT_ONCE = 500


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    as_array: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """One row per input row: ``id_col``, ``n_tokens`` and ``ids``.

    ``ids`` packs the token ids as little-endian unsigned 32-bit integers
    (``unpack_ids`` makes them an array), or is an array of int where
    ``as_array`` is set. With ``decoded`` a column of that name holds the text
    that ``decode`` makes of the ids. Both spare a second Python process per
    task. Ids equal the tokenizer's own without added special tokens,
    truncation or padding. A null text encodes as empty; repeated rows are
    encoded each; other columns are ignored.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = word_table(source.value, "ids", _packed)
        text_of = _decoder(table.tokenizer) if decoded else None

        def ids(text: str) -> bytes:
            found = []
            for words, special in table.parts(text):
                found.append(b"".join([table[word] for word in words]) if special is None else _packed([special]))
            return b"".join(found)

        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[start : start + ROWS_AT_ONCE]
                packed = [ids(text) for text in rows["text"]]
                result = {"id": rows["id"], "n_tokens": [len(x) // 4 for x in packed], "ids": packed}
                if as_array:
                    result["ids"] = [np.frombuffer(x, "<i4") for x in packed]
                if text_of:
                    result["decoded"] = [text_of(x) for x in packed]
                yield pd.DataFrame(result)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, ids {'array<int>' if as_array else 'binary'}"
    return rows.mapInPandas(run, schema + ", decoded string" * decoded).withColumnRenamed("id", id_col)


def _decoder(tokenizer) -> Callable[[bytes], str]:
    """What turns packed ids into the text that the tokenizer's own decoder gives, special tokens kept."""
    if tokenizer.decoder is not None:
        return lambda packed: tokenizer.decode(np.frombuffer(packed, "<u4").tolist(), skip_special_tokens=False)
    pieces = _pieces(tokenizer)
    return lambda packed: " ".join([pieces[i] for i in np.frombuffer(packed, "<u4").tolist()])


def _pieces(tokenizer) -> list[str]:
    """The piece of every id, in id order."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    pieces = [""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = piece
    return pieces


def decode(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a ``decoded`` text for each row's packed ids; null ids decode to null.

    The text is what the tokenizer's own decoder gives with special tokens kept.
    """
    source = encoded.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        text_of = _decoder(word_table(source.value, "ids", _packed).tokenizer)
        for packed in batches:
            yield packed.map(text_of, na_action="ignore")

    return encoded.withColumn("decoded", texts(F.col(ids_col)))


def unpack_ids(encoded: DataFrame, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with its packed ids as ``array<int>``; a null stays null."""

    @F.pandas_udf("array<int>")
    def unpack(packed: pd.Series) -> pd.Series:
        return packed.map(lambda x: np.frombuffer(x, "<u4").astype("int32"), na_action="ignore")

    return encoded.withColumn(ids_col, unpack(F.col(ids_col)))


def document_encodings(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of both sides show any change between runs."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode(read_table(spark, tables, "documents"), path, decoded=True)
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.col("ids"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
