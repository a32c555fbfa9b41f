"""Document quality scores from a sparse ensemble of readable rules.

Shallow trees are grown on text statistics of labelled documents, every path
in them becomes a rule (a conjunction of bounds on statistics), and a lasso
logistic regression keeps the few rules that matter. The kept rules compile
into one Spark column expression, so scoring a corpus is a plain scan.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.llm.staging import stage
from estela.session import new_run_folder
from estela.sources.tables import read_table

# Labelled documents used for training at most; the ones with the lowest hash
# of their id are taken, so the choice is random but repeatable.
MAX_TRAINING_ROWS = 20_000


def text_statistics(text: Column) -> dict[str, Column]:
    """The statistics that rules are about, over the whole text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    lines = F.split(text, "\n")

    def kept(dropped: str) -> Column:
        return F.char_length(F.regexp_replace(text, dropped, "")).cast("double")

    n_chars = F.greatest(F.char_length(text), F.lit(1))
    n_words = F.greatest(F.size(words), F.lit(1))
    return {
        "chars": F.char_length(text).cast("double"),
        "words": F.size(words).cast("double"),
        "chars_per_word": n_chars / n_words,
        "symbols_per_word": kept(r"[\p{L}\p{M}\p{N}\s]+") / n_words,
        "capital_share": kept(r"[^\p{Lu}]+") / n_chars,
        "digit_share": kept(r"[^\p{N}]+") / n_chars,
        "distinct_word_share": F.size(F.array_distinct(words)) / n_words,
        "distinct_line_share": F.size(F.array_distinct(lines)) / F.size(lines),
    }


@dataclass(frozen=True)
class Rule:
    """Bounds on statistics, each ``(name, above, up to)``; holds when all are met."""

    bounds: tuple[tuple[str, float | None, float | None], ...]

    def column(self) -> Column:
        met = F.lit(True)
        for name, above, up_to in self.bounds:
            if above is not None:
                met = met & (F.col(name) > above)
            if up_to is not None:
                met = met & (F.col(name) <= up_to)
        return met


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``score`` is the logistic of the intercept and the weights of met rules."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """The score, from 0 to 1, over columns named as ``text_statistics`` names them."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + F.when(rule.column(), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def tree_rules(tree_text: str, names: list[str]) -> list[Rule]:
    """A rule for each node below the root of a tree in Spark's printed form."""
    rules, path = [], []
    for line in tree_text.splitlines():
        test = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not test:
            continue
        depth, feature, side, value = len(test[1]), names[int(test[2])], test[3], float(test[4])
        path = [step for step in path if step[0] < depth] + [(depth, feature, side, value)]
        bounds = {}
        for _, name, op, bound in path:
            above, up_to = bounds.get(name, (None, None))
            if op == ">":
                above = bound if above is None else max(above, bound)
            else:
                up_to = bound if up_to is None else min(up_to, bound)
            bounds[name] = (above, up_to)
        rules.append(Rule(tuple((name, *bounds[name]) for name in sorted(bounds))))
    return rules


def fit_rules(
    labelled: DataFrame, label_col: str = "label", trees: int = 12, depth: int = 3, penalty: float = 0.002
) -> RuleModel:
    """Learn a rule model from rows of statistics with a 0/1 label.

    Without rows the score is 0.5 everywhere; with one class only, it is
    a constant near that class.
    """
    names = list(text_statistics(F.lit("")))
    counts = {r[label_col]: r["count"] for r in labelled.groupBy(label_col).count().collect()}
    if len(counts) < 2:
        return RuleModel({None: 0.0, 0: -4.0, 1: 4.0}[next(iter(counts), None)], ())
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(
        labelCol=label_col, numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", minInstancesPerNode=2, seed=7
    ).fit(vectors)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree.toDebugString, names)))
    if not rules:
        return RuleModel(0.0, ())
    met = labelled.select(label_col, *[rule.column().cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    assembled = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(met)
    lasso = LogisticRegression(labelCol=label_col, elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(assembled)
    weights = zip(rules, lasso.coefficients.toArray().tolist(), strict=True)
    return RuleModel(float(lasso.intercept), tuple((rule, weight) for rule, weight in weights if weight))


def with_statistics(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of ``docs`` and the statistics of each text."""
    statistics = text_statistics(F.col(text_col))
    return docs.select(*keep, *[column.alias(name) for name, column in statistics.items()])


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> RuleModel:
    """A rule model fitted to labelled documents.

    At most ``max_rows`` labelled documents are used. Rows with a null id or
    label are ignored; an id labelled more than once counts once, with its
    highest label.
    """
    spark = docs.sparkSession
    usable = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    chosen = (
        usable.groupBy(F.col(id_col).alias("_id"))
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_rows)
    )
    # Two numbers for each of at most max_rows rows: small enough to broadcast.
    texts = docs.select(F.col(id_col).alias("_id"), F.col("text")).join(F.broadcast(chosen), "_id")
    measured = with_statistics(texts, keep=("label",))
    # The same rows in the same tasks whatever the layout of the documents, as the forest samples by task.
    few = measured.repartition(8, *measured.columns).sortWithinPartitions(*measured.columns)
    sample = stage(few, f"{new_run_folder(spark, 'quality')}/sample")
    return fit_rules(sample)


def score_quality(docs: DataFrame, model: RuleModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` of every row; null and empty texts are scored as empty."""
    scored = with_statistics(docs.withColumn("_id", F.col(id_col)), text_col, keep=("_id",))
    return scored.select(F.col("_id").alias(id_col), model.score().alias("score"))


def in_held_out_fold(id_col: str = "doc_id") -> Column:
    """True for the fifth of all ids that training never sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, tables: str, threshold: float = 0.3) -> DataFrame:
    """Score every document for quality; labels of the held-out fold are not learned from."""
    docs = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels").where(~in_held_out_fold())
    scored = score_quality(docs, learn_quality(docs, labels))
    return scored.select(
        "doc_id",
        F.coalesce(in_held_out_fold(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
