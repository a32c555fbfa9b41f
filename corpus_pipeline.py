"""Prepare a text corpus for training: score, deduplicate, decontaminate, redact, tokenise.

Each stage takes ``(spark, docs, tables)`` and returns the documents it keeps;
``run`` applies them in order to the ``documents`` table, with every result
written to the shared folder before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.llm import bpe, contamination, quality, secret_scan, similarity
from estela.llm.staging import stage
from estela.session import new_run_folder
from estela.sources.tables import read_table

LEAST_QUALITY = 0.3
LEAST_LEAKED_WORDS = 5

ROW_KEY = "__row_key"


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = read_table(spark, tables, "labels").where(~quality.in_held_out_fold())
    model = quality.learn_quality(docs, labels)
    statistics = quality.text_statistics(F.col("text"))
    # The row is kept aside so that its columns cannot clash with statistics.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "text")
    rows = rows.select("_row", *[column.alias(name) for name, column in statistics.items()])
    return rows.where(model.score() >= LEAST_QUALITY).select("_row.*")


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row's id and text, so that null and repeated ids are told apart."""
    return docs.withColumn(ROW_KEY, F.xxhash64("doc_id", "text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates, once.

    Rows are judged one by one: an id that comes with several texts may keep
    some of them. A null id counts as smaller than all others, and documents
    without words are only merged when both id and text are equal.
    """
    keyed = with_row_key(docs)
    groups = similarity.similar_groups(keyed, id_col=ROW_KEY).join(keyed.select(ROW_KEY, "doc_id").distinct(), ROW_KEY)
    first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", ROW_KEY)).alias("first"))
    kept = keyed.join(first.select(F.col(f"first.{ROW_KEY}")), ROW_KEY, "left_semi")
    return kept.dropDuplicates([ROW_KEY]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the rows whose text contains a benchmark item.

    Items that share under ``LEAST_LEAKED_WORDS`` words with a text are too short to prove anything.
    """
    keyed = with_row_key(docs)
    found = contamination.contaminated(keyed, read_table(spark, tables, "benchmark"), id_col=ROW_KEY)
    leaks = found.where(F.col("n_words") >= LEAST_LEAKED_WORDS).select(ROW_KEY).distinct()
    return keyed.join(leaks, ROW_KEY, "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets in the texts and bring their lengths up to date."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def tokenise(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode(docs, path, as_array=True)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The tokenised corpus made from the ``documents`` table."""
    folder = new_run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, tables, "documents")
    for number, (_, step) in enumerate(STAGES):
        docs = stage(step(spark, docs, tables), f"{folder}/{number}")
    return docs
