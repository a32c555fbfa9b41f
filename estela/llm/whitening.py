"""Whitening of embeddings by a covariance over distinct vectors.

Vectors are rounded to a grid, so equal and nearly equal ones fall together.
Each distinct vector is kept once with its number of rows, which serves as its
weight: sums, covariance and projection then cost one step for each distinct
vector, and the result is joined back to the rows. Only matrices the size of a
vector squared reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.llm.staging import stage
from estela.session import new_run_folder
from estela.sources.tables import read_table

# Steps of the grid in a unit, and the farthest step from zero.
GRID = 64
FARTHEST = 2**31 - 1

# A vector that holds at least this share of all rows is joined by a broadcast:
# there can be no more than 1000 of them.
COMMON_SHARE = 0.001

_WIDTHS = {1: np.int8, 2: np.int16, 4: np.int32}


def _grid_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, size, x)``: the usable vectors as packed whole numbers of grid steps, as narrow as they fit."""
    for batch in batches:
        vectors = batch.column(1)
        values = vectors.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
        starts = vectors.offsets.to_numpy()[:-1]
        sizes = np.where(vectors.is_valid().to_numpy(zero_copy_only=False), np.diff(vectors.offsets.to_numpy()), 0)
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == size)
            table = values[starts[rows][:, None] + np.arange(size)]
            usable = np.isfinite(table).all(axis=1)
            with np.errstate(over="ignore"):
                steps = np.clip(np.floor(table[usable] * GRID), -FARTHEST, FARTHEST).astype(np.int64)
            widths = np.digitize(np.abs(steps).max(axis=1), [128, 32768])
            packed = [row.astype(list(_WIDTHS.values())[width]).tobytes() for row, width in zip(steps, widths, strict=True)]
            ids = batch.column(0).take(pa.array(rows[usable]))
            columns = [ids, pa.array(np.full(len(packed), size, np.int32)), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "size", "x"])


def _table(packed: pd.Series, size: int) -> np.ndarray:
    return np.stack([np.frombuffer(x, _WIDTHS[len(x) // size]) for x in packed]).astype(np.int64)


@dataclass(frozen=True)
class Whitening:
    """A fitted projection onto directions of equal variance.

    ``n`` vectors with the grid sums ``sums`` were fitted. ``directions``
    holds one column for each component, unusable (NaN) where the vectors do
    not vary; ``explained`` is the share of the total variance.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def project(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.sums / self.n) @ self.directions

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Exact squared distances from the mean, times ``n`` squared; None beyond a long."""
        exact = ((self.n * steps - self.sums) ** 2).sum(axis=1)
        rough = ((self.n * steps.astype(float) - self.sums) ** 2).sum(axis=1)
        return [value if about < 2.0**63 else None for value, about in zip(exact.tolist(), rough.tolist(), strict=True)]


def _products(distinct: DataFrame, size: int, centre: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The weighted sum of outer products of the centred, projected vectors."""

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((directions.shape[1],) * 2)
        for batch in batches:
            if len(batch):
                table = (_table(batch["x"], size) - centre) @ directions
                total += (table * batch["weight"].to_numpy(float)[:, None]).T @ table
        yield pd.DataFrame({"row": range(len(total)), "total": [row.tobytes() for row in total]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, part in zip(batch["row"], batch["total"], strict=True):
                totals[row] = totals.get(row, 0.0) + np.frombuffer(part)
        yield pd.DataFrame({"row": list(totals), "total": [t.tobytes() for t in totals.values()]})

    schema = "row int, total binary"
    rows = distinct.select("x", "weight").mapInPandas(multiply, schema).repartition("row").mapInPandas(add, schema)
    result = np.zeros((directions.shape[1],) * 2)
    for row in rows.collect():
        result[row["row"]] = np.frombuffer(row["total"])
    return result


def fit_whitening(distinct: DataFrame, size: int, components: int) -> Whitening | None:
    """A whitening fitted to packed vectors ``x`` of ``size`` entries, each counted ``weight`` times."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                weight = batch["weight"].to_numpy(np.int64)
                sums = [*(weight @ _table(batch["x"], size)).tolist(), int(weight.sum())]
                yield pd.DataFrame({"entry": range(size + 1), "total": sums})

    parts = distinct.select("x", "weight").mapInPandas(add, "entry int, total long")
    totals = {r["entry"]: int(r["total"]) for r in parts.groupBy("entry").agg(F.sum("total").alias("total")).collect()}
    if not totals:
        return None
    n, sums = totals[size], np.array([totals[i] for i in range(size)], np.int64)
    covariance = _products(distinct, size, sums / n, np.eye(size)) / n
    variances, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, vectors = variances[::-1][:components], vectors[:, ::-1][:, :components]
    varies = variances > size * np.finfo(float).eps * max(variances[0], 0.0)
    scale = np.where(varies, np.sqrt(np.where(varies, variances, 1.0)), np.nan)
    explained = np.where(varies, variances, 0.0) / (np.trace(covariance) or 1.0)
    return Whitening(n, sums, vectors / scale, explained)


def identity_error(distinct: DataFrame, size: int, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    used = model.directions[:, np.isfinite(model.directions).all(axis=0)]
    if not used.shape[1]:
        return 0.0
    covariance = _products(distinct, size, model.sums / model.n, used) / model.n
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    components: int = 32,
    weighted: bool = True,
) -> DataFrame:
    """One row per usable vector: ``id_col``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    Entries are rounded down to steps of 1/64. ``whitened`` holds up to
    ``components`` values in order of falling variance, null in directions in
    which the vectors do not vary, and ``explained`` their shares of the total
    variance. With ``weighted`` the fit counts every row, else every distinct
    vector once; ``n`` is that count. ``deviation`` is ``n`` squared times the
    squared distance from the mean in grid steps, exact, and null beyond a long.

    Rows whose vector is null, empty or holds null or non-finite entries are
    left out, as are those of another length than most. Entries beyond 2**31
    steps count as that. Repeated ids and rows are each returned; other columns
    are ignored, and without usable rows the result is empty.
    """
    spark = embeddings.sparkSession
    folder = new_run_folder(spark, "whitening")
    id_type = embeddings.select(id_col).schema[0].dataType.simpleString()
    chosen = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col))
    rows = stage(chosen.mapInArrow(_grid_vectors, f"id {id_type}, size int, x binary"), f"{folder}/rows")
    counted = rows.groupBy("size", "x").agg(F.count(F.lit(1)).alias("weight"))
    counted = stage(counted.withColumn("key", F.unhex(F.md5("x"))), f"{folder}/distinct")
    result = f"{id_col} {id_type}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    usual = counted.groupBy("size").agg(F.sum("weight").alias("rows")).orderBy(F.desc("rows"), F.desc("size")).first()
    if usual is None:
        return spark.createDataFrame([], result)
    size, distinct = usual["size"], counted.where(F.col("size") == usual["size"])
    fitted = distinct if weighted else distinct.withColumn("weight", F.lit(1).cast("long"))
    model = fit_whitening(fitted, size, components)
    error = identity_error(fitted, size, model)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                steps = _table(batch["x"], size)
                whitened = [[None if np.isnan(v) else v for v in row] for row in model.project(steps).tolist()]
                deviations = pd.array(model.deviations(steps), "Int64")
                yield pd.DataFrame({"key": batch["key"], "deviation": deviations, "whitened": whitened})

    projected = "key binary, deviation long, whitened array<double>"
    is_common = F.col("weight") >= F.lit(COMMON_SHARE * usual["rows"])
    common = distinct.where(is_common).select("x", "key").mapInPandas(project, projected)
    others = distinct.where(~is_common).select("x", "key").mapInPandas(project, projected)
    members = rows.where(F.col("size") == size).select("id", F.unhex(F.md5("x")).alias("key"))
    marked = members.join(F.broadcast(common), "key", "left")
    rest = marked.where("whitened is null").select("key", "id").join(others, "key")
    return marked.where("whitened is not null").unionByName(rest).select(
        F.col("id").alias(id_col),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*[F.lit(float(share)) for share in model.explained]).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_components(spark: SparkSession, tables: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one row each."""
    whitened = whiten(read_table(spark, tables, "embeddings"))
    values = F.posexplode("whitened").alias("place", "whitened")
    return whitened.select("vec_id", "n", "deviation", "explained", "identity_error", values).select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        "n",
        "deviation",
        "whitened",
        F.get("explained", F.col("place")).alias("explained"),
        "identity_error",
    )
