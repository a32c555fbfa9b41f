"""Row-level security as DataFrame filters.

Policies are applied to current-state rows (after resolution), before any
join or aggregate, and always fail closed: a principal without a policy sees
no rows, and a dataset lacking the policy column is refused. These are
filters, not a security boundary: anyone holding the session or the files
can read around them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


ALL_ROWS = "1 = 1"

# Database users and the sales rows each may read (several policies of one
# user combine with OR).
SALES_USER_POLICIES: dict[str, list[str]] = {
    "analista_norte": ["region = 'NORTE'"],
    "analista_sur": ["region = 'SUR'"],
    "analista_este": ["region = 'ESTE'"],
    "analista_oeste": ["region = 'OESTE'"],
    "gerente_ventas": [ALL_ROWS],
}

# Dashboard roles and the customer filter each adds (filters combine with AND).
CUSTOMER_ROLE_FILTERS: dict[str, str] = {
    "Analista_Norte": "region = 'Norte'",
    "Analista_Sur": "region = 'Sur'",
    "Analista_Centro": "region = 'Centro'",
    "Analista_Oeste": "region = 'Oeste'",
    "Analista_Este": "region = 'Este'",
}

GRANT_ALL = "TODAS"


class PolicyError(ValueError):
    """A policy cannot be applied to a dataset."""


def _require(df: DataFrame, column: str) -> None:
    if column not in df.columns:
        raise PolicyError(f"dataset has no '{column}' column; refusing to return it unfiltered")


def user_policy(
    df: DataFrame, user: str, policies: Mapping[str, list[str]] = SALES_USER_POLICIES, column: str = "region"
) -> DataFrame:
    """Rows visible to ``user``: the OR of the user's policy predicates."""
    _require(df, column)
    clauses = policies.get(user)
    if not clauses:
        return df.where(F.lit(False))
    cond: Column = F.lit(False)
    for clause in clauses:
        cond = cond | F.expr(clause)
    return df.where(F.coalesce(cond, F.lit(False)))


def role_filter(
    df: DataFrame, roles: Iterable[str], filters: Mapping[str, str] = CUSTOMER_ROLE_FILTERS, column: str = "region"
) -> DataFrame:
    """Rows passing the filter of every held role (AND); no known role sees nothing."""
    _require(df, column)
    held = [filters[r] for r in dict.fromkeys(roles) if r in filters]
    if not held:
        return df.where(F.lit(False))
    cond: Column = F.lit(True)
    for clause in held:
        cond = cond & F.expr(clause)
    return df.where(F.coalesce(cond, F.lit(False)))


def mapping_filter(df: DataFrame, grants: DataFrame, email: str, column: str = "region") -> DataFrame:
    """Rows visible to ``email`` under a user-to-region grant table.

    ``grants`` are live grant rows (``email``, ``region``). A ``TODAS`` grant
    opens every row; otherwise rows whose ``column`` equals a granted region.
    One pass over the fact side: a one-row ``TODAS`` probe is attached to
    every row, and the user's distinct granted regions are joined on the
    region (an equi join, at most one match per row, so nothing multiplies
    and nothing runs as a nested loop against a condition).
    """
    _require(df, column)
    mine = grants.where(F.col("email") == F.lit(email))
    opens_all = mine.where(F.col("region") == F.lit(GRANT_ALL)).select(F.lit(1).alias("__all")).limit(1)
    regions = mine.where(F.col("region") != F.lit(GRANT_ALL)).select(F.col("region").alias("__granted")).distinct()
    tagged = df.join(F.broadcast(opens_all), F.lit(True), "left")
    matched = tagged.join(regions, F.col(column) == F.col("__granted"), "left")
    visible = F.col("__all").isNotNull() | F.col("__granted").isNotNull()
    return matched.where(visible).drop("__all", "__granted")


def granted_scopes(grants: DataFrame) -> DataFrame:
    """``(email, scope)``: the sorted distinct regions each email may see, only ``TODAS`` if that is among them."""
    held = grants.groupBy("email").agg(F.sort_array(F.collect_set("region")).alias("scope"))
    opens_all = F.array_contains("scope", GRANT_ALL)
    return held.withColumn("scope", F.when(opens_all, F.array(F.lit(GRANT_ALL))).otherwise(F.col("scope")))
