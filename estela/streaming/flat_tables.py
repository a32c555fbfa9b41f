"""Fact tables stored with the columns of the dimension rows they link to.

A flat table is kept by the replication stream. Each micro-batch writes anew
only the facts it touched: those it changed, and those that link to a
dimension row it changed, however old they are. Rows carry the batch that
wrote them, and the latest one of an id counts. Like current state, the table is
a folded base plus the batches after it, so few batches rewrite it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estela.operators import current_state as cs
from estela.sources import versioned
from estela.specs import TableSpec
from estela.streaming.sinks import committed_batches, read_paths, write_batch

REVISION = "revision"


@dataclass(frozen=True)
class Link:
    """Columns taken from the dimension row whose id equals the fact's ``by``: source name -> name in the flat table."""

    spec: TableSpec
    by: str
    columns: Mapping[str, str]


@dataclass(frozen=True)
class FlatTable:
    name: str
    facts: TableSpec
    links: tuple[Link, ...]

    @property
    def column_names(self) -> list[str]:
        return [*self.facts.column_names, *[name for link in self.links for name in link.columns.values()]]

    @property
    def schema(self) -> T.StructType:
        linked = [
            T.StructField(name, link.spec.log_schema[source].dataType)
            for link in self.links
            for source, name in link.columns.items()
        ]
        return T.StructType([*self.facts.log_schema.fields, *linked, T.StructField(REVISION, T.LongType())])


def touched_facts(flat: FlatTable, facts: DataFrame, changes: Mapping[str, DataFrame]) -> DataFrame:
    """Ids of the facts whose flat row may differ after ``changes``, the new log rows of at least one of its tables."""
    touched = [changes[flat.facts.name].select("id")] if flat.facts.name in changes else []
    for link in flat.links:
        if link.spec.name in changes:
            changed = changes[link.spec.name].select(F.col("id").alias(link.by))
            touched.append(facts.join(changed, link.by, "left_semi").select("id"))
    return reduce(DataFrame.unionByName, touched).distinct()


def enrich(flat: FlatTable, facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """``facts`` with the linked columns of live dimension rows; a link to none gives nulls and keeps the fact."""
    for link in flat.links:
        named = [F.col(source).alias(name) for source, name in link.columns.items()]
        facts = facts.join(dimensions[link.spec.name].select(F.col("id").alias(link.by), *named), link.by, "left")
    return facts


def revise(
    flat: FlatTable, root: str, batch_id: int, changes: Mapping[str, DataFrame], states: Mapping[str, DataFrame], fold: bool
) -> None:
    """Write the flat rows that a micro-batch touched, exactly once; with ``fold``, a new base too.

    ``states`` holds each table's log rows that decide its current state, this
    batch's included. Deleted facts are written as delete markers.
    """
    facts = states[flat.facts.name]
    winners = cs.resolve(facts.join(touched_facts(flat, facts, changes), "id", "left_semi"))
    live = {link.spec.name: cs.current_view(states[link.spec.name], columns=link.columns) for link in flat.links}
    rows = enrich(flat, winners, live).withColumn(REVISION, F.lit(batch_id).cast("long"))
    write_batch(rows.select(*flat.schema.fieldNames()), root, batch_id)
    if fold:
        versioned.write_version(read_flat(facts.sparkSession, flat, root), root, version=batch_id)


def read_flat(spark: SparkSession, flat: FlatTable, root: str) -> DataFrame:
    """The latest row of every id, delete markers included."""
    base = versioned.latest_version(spark, root)
    tail = committed_batches(spark, root, lambda number, _: base is None or number > base[0])
    rows = read_paths(spark, [path for _, path in ([base] if base else []) + sorted(tail.items())], flat.schema)
    return cs.latest_by(rows, "id", [F.col(REVISION).desc()])
