"""Distinct customers over rolling periods, from one stored sketch per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAILY_SCHEMA = "fecha date, resumen binary"


def daily_customers(sales: DataFrame, precision: int = 14) -> DataFrame:
    """A sketch ``resumen`` of the customers of each day ``fecha`` of dated sales.

    A sketch takes up to ``2 ** precision`` bytes however many customers it has
    seen; at 14, estimates are off by 0.8 % on average. Customers enter as hashes,
    since an empty text would not be counted. Null customers do not count.
    """
    customer = F.when(F.col("id_cliente").isNotNull(), F.xxhash64("id_cliente"))
    dated = sales.where(F.col("fecha_venta").isNotNull())
    return dated.groupBy(F.to_date("fecha_venta").alias("fecha")).agg(
        F.hll_sketch_agg(customer, F.lit(precision)).alias("resumen")
    )


def rolling_customers(daily: DataFrame, periods: Sequence[int] = (7, 30)) -> DataFrame:
    """``clientes_<n>d`` for each day: distinct customers of the ``n`` calendar days that end with it.

    Each day's sketch is passed on to the days whose periods hold it, and merged there.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("ahead")
    passed = daily.select("fecha", "resumen", ahead).withColumn("fecha", F.date_add("fecha", F.col("ahead")))
    merged = passed.groupBy("fecha").agg(
        *[
            F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ahead") < n, F.col("resumen")))).cast("double").alias(f"clientes_{n}d")
            for n in periods
        ],
        F.min("ahead").alias("nearest"),
    )
    return merged.where(F.col("nearest") == 0).drop("nearest")
