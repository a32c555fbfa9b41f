"""Token counts per document, without making the ids.

Each executor task splits its texts into pre-tokens, counts how often each
occurs in a document, and joins those frequencies to a table that holds the
number of pieces of every distinct pre-token. No text or token is shuffled.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.llm.words import read_tokenizer, word_table
from estela.sources.tables import read_table


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Counts equal those of the tokenizer itself without added special tokens;
    special strings inside a text count as their one token. A null text
    counts as empty (0 tokens). Repeated rows are counted each; other columns
    of ``docs`` are ignored, and an empty table gives an empty result.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = word_table(source.value, "count", len)

        def tokens(text: str) -> int:
            total = 0
            for words, special in pieces.parts(text):
                total += special is not None
                total += sum(pieces[word] * n for word, n in Counter(words).items())
            return total

        for batch in batches:
            yield pd.DataFrame(
                {"id": batch["id"], "n_bytes": batch["n_bytes"], "n_tokens": [tokens(text) for text in batch["text"]]}
            )

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInPandas(count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)


def document_token_counts(
    spark: SparkSession, tables: str, tokenizer_file: str | None = None, limit: int = 1024
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read_table(spark, tables, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
