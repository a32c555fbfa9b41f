"""Replicate change topics into replica logs and current-state tables.

One streaming query consumes the topic feed. Each micro-batch is handled by
``foreachBatch``:

1. keep one copy of each (topic, partition, offset) in the batch;
2. decode every value with its topic's wire schema (``estela.sources.topics``);
3. append undecodable messages, with a reason, to the quarantine table;
4. append decoded rows to the table's replica log, skipping offsets the log
   already holds (redeliveries across batches);
5. optionally keep each table's current state: a compacted base (one winner
   per id, delete markers kept) plus the log batches written after it,
   resolved on read. Every ``fold_every`` batches the tail is folded into a
   new base, so most micro-batches never rewrite the state;
6. optionally maintain aggregates (hourly sales, quality counts)
   incrementally: for the ids a batch touched, the contributions of their
   previous winners are subtracted and those of their new winners added.
   Looking up previous winners is a semi join of the state with the batch's
   ids, so it reads only the id and the needed columns;
7. optionally keep flat tables: facts with columns of the dimension rows they
   link to (``estela.streaming.flat_tables``).

Every write is keyed by the batch id and skipped when already committed, and
each base or aggregate version is computed from the versions before it plus
the batch's decoded rows, so a batch replayed after a failure reproduces
exactly what it wrote. Progress (source offsets) lives in the query's
checkpoint folder, so a restarted query continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estela.operators import current_state as cs
from estela.sources import topics, versioned
from estela.sources.versioned import _fs_and_path
from estela.specs import TableSpec
from estela.streaming.flat_tables import FlatTable, revise
from estela.streaming.ledger import LEDGER_SCHEMA, not_consumed, offset_ranges
from estela.streaming.sinks import (
    committed_batches,
    not_yet_logged,
    read_batches,
    read_batches_reaching,
    read_paths,
    write_batch,
)

QUARANTINE_SCHEMA = T.StructType(
    [f for f in topics.FEED_SCHEMA.fields if f.name != "timestamp"] + [T.StructField("reason", T.StringType())]
)


@dataclass(frozen=True)
class ReplicaLayout:
    """Where one replication job keeps its tables and progress."""

    root: str

    def log(self, spec: TableSpec) -> str:
        return f"{self.root}/logs/{spec.name}"

    def state(self, spec: TableSpec) -> str:
        return f"{self.root}/state/{spec.name}"

    def derived(self, name: str) -> str:
        return f"{self.root}/derived/{name}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/progress"


@dataclass(frozen=True)
class Aggregate:
    """A table kept up to date from changes, by signed partial aggregates.

    ``contributions(table, winners)`` maps live winning rows of one source
    table to rows of ``keys`` plus additive ``measures`` (one row per source
    row). Each micro-batch adds the contributions of the new winners of the
    ids it touched and subtracts those of their previous winners; groups
    whose ``count`` measure reaches zero disappear.
    """

    name: str
    tables: tuple[str, ...]
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    count: str
    contributions: Callable[[str, DataFrame], DataFrame]


@dataclass
class Replicator:
    """The ``foreachBatch`` body of a replication stream.

    With ``keep_state`` each table's current state is a compacted base
    (one winner per id, delete markers kept) plus the log batches written
    after it, resolved on read; the base is refolded every ``fold_every``
    batches, so a micro-batch normally costs work in proportion to its own
    size. ``aggregates`` are maintained incrementally from the same batches.
    With ``keep_ledger`` the offsets each batch consumed first are kept too.
    ``flat_tables`` are revised after the logs, from all rows logged so far.
    """

    layout: ReplicaLayout
    specs: Sequence[TableSpec]
    keep_state: bool = False
    aggregates: Sequence[Aggregate] = field(default_factory=tuple)
    fold_every: int = 8
    keep_ledger: bool = False
    flat_tables: Sequence[FlatTable] = ()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.keep_ledger:
            self._record(spark, batch, batch_id)
        decoded = topics.decode_feed(topics.distinct_messages(batch), self.specs).persist()
        try:
            # One small job finds which topics hold rows or rejects in this batch,
            # with their lowest offsets (used to bound the redelivery checks).
            stats = {
                (r["topic"], r["ok"]): (r["low"], r["top"])
                for r in decoded.groupBy("topic", F.col("reason").isNull().alias("ok"))
                .agg(F.min("offset").alias("low"), F.max("offset").alias("top"))
                .collect()
            }
            rejected = [span for (_, ok), span in stats.items() if not ok]
            if rejected:
                self._quarantine(spark, decoded, batch_id, min(s[0] for s in rejected), max(s[1] for s in rejected))
            present = [(spec, stats[(spec.topic, True)]) for spec in self.specs if (spec.topic, True) in stats]
            rows = {spec.name: topics.log_rows(decoded, spec) for spec, _ in present}
            # Tables are independent: their log appends (and folds) run as concurrent jobs.
            with ThreadPoolExecutor(max_workers=max(1, min(8, len(present)))) as pool:
                list(pool.map(lambda p: self._append_log(spark, rows[p[0].name], p[0], batch_id, p[1]), present))
            deltas: dict[str, list[DataFrame]] = {a.name: [] for a in self.aggregates}
            if self.keep_state:
                before = {spec.name: state_before(spark, self.layout, spec, batch_id) for spec, _ in present}
                for spec, _ in present:
                    self._changes(rows[spec.name], before[spec.name], spec, deltas)
                if (batch_id + 1) % self.fold_every == 0:
                    with ThreadPoolExecutor(max_workers=max(1, min(8, len(present)))) as pool:
                        list(pool.map(lambda p: self._fold(before[p[0].name], rows[p[0].name], p[0], batch_id), present))
            for agg in self.aggregates:
                if deltas[agg.name] or batch_id == 0:
                    self._apply(spark, agg, deltas[agg.name], batch_id)
            for flat in self.flat_tables:
                self._revise(spark, flat, rows, batch_id)
        finally:
            decoded.unpersist()

    def _record(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        low, top = batch.agg(F.min("offset"), F.max("offset")).first()
        if low is not None:
            ledger = read_batches_reaching(spark, self.layout.ledger, LEDGER_SCHEMA, low)
            write_batch(offset_ranges(not_consumed(batch, ledger)), self.layout.ledger, batch_id, top)

    def _revise(self, spark: SparkSession, flat: FlatTable, rows: dict[str, DataFrame], batch_id: int) -> None:
        specs = [flat.facts, *[link.spec for link in flat.links]]
        changes = {spec.name: rows[spec.name] for spec in specs if spec.name in rows}
        if changes:
            states = {spec.name: state_before(spark, self.layout, spec, batch_id + 1) for spec in specs}
            fold = (batch_id + 1) % self.fold_every == 0
            revise(flat, self.layout.derived(flat.name), batch_id, changes, states, fold)

    def _fold(self, before: DataFrame, rows: DataFrame, spec: TableSpec, batch_id: int) -> None:
        folded = cs.compact(before.unionByName(rows)).sortWithinPartitions("id")
        versioned.write_version(folded, self.layout.state(spec), version=batch_id)

    def _changes(self, rows: DataFrame, before: DataFrame, spec: TableSpec, deltas) -> None:
        readers = [a for a in self.aggregates if spec.name in a.tables]
        if not readers:
            return
        touched = rows.select("id").distinct()
        previous = before.join(touched, "id", "left_semi")
        old = cs.live_rows(cs.resolve(previous))
        new = cs.live_rows(cs.resolve(previous.unionByName(rows)))
        for agg in readers:
            plus = agg.contributions(spec.name, new)
            minus = agg.contributions(spec.name, old)
            minus = minus.select(*agg.keys, *[(-F.col(m)).alias(m) for m in agg.measures])
            deltas[agg.name] += [plus, minus]

    def _apply(self, spark: SparkSession, agg: Aggregate, parts: list[DataFrame], batch_id: int) -> None:
        root = self.layout.derived(agg.name)
        prev = versioned.read_before(spark, root, batch_id)
        frames = ([prev] if prev is not None else []) + parts
        if not frames:
            return
        stacked = frames[0]
        for f in frames[1:]:
            stacked = stacked.unionByName(f)
        types = {f.name: f.dataType for f in frames[0].schema.fields}
        totals = stacked.groupBy(*agg.keys).agg(*[F.sum(m).cast(types[m]).alias(m) for m in agg.measures])
        versioned.write_version(totals.where(F.col(agg.count) != 0), root, version=batch_id)

    def _quarantine(self, spark: SparkSession, decoded: DataFrame, batch_id: int, low: int, top: int) -> None:
        bad = topics.quarantined(decoded)
        if versioned.exists(spark, self.layout.quarantine):
            known = read_batches_reaching(spark, self.layout.quarantine, QUARANTINE_SCHEMA, low)
            seen = known.where(F.col("offset") >= F.lit(low)).select("topic", "partition", "offset")
            bad = bad.join(seen, ["topic", "partition", "offset"], "left_anti")
        write_batch(bad, self.layout.quarantine, batch_id, top)

    def _append_log(self, spark: SparkSession, rows: DataFrame, spec: TableSpec, batch_id: int, span) -> None:
        low, top = span
        root = self.layout.log(spec)
        if versioned.exists(spark, root):
            logged = read_batches_reaching(spark, root, spec.log_schema, low)
            rows = not_yet_logged(rows, logged, low)
        write_batch(rows, root, batch_id, top)


def state_before(spark: SparkSession, layout: ReplicaLayout, spec: TableSpec, batch_id: int | None = None) -> DataFrame:
    """Log rows that decide the current state before ``batch_id`` (all, if None).

    The latest compacted base below ``batch_id`` plus every log batch written
    after that base and before ``batch_id``; resolving them gives the state.
    """
    base = versioned.latest_version(spark, layout.state(spec), below=batch_id)
    base_id = base[0] if base else -1
    after = lambda number, _: number > base_id and (batch_id is None or number < batch_id)
    tail = sorted(committed_batches(spark, layout.log(spec), after).items())
    return read_paths(spark, [path for _, path in ([base] if base else []) + tail], spec.log_schema)


def fold_state(spark: SparkSession, layout: ReplicaLayout, spec: TableSpec) -> str | None:
    """Fold the log tail into a new compacted base (the stored current-state table).

    The base is versioned by the last log batch it covers, so stream batches
    after it keep working on top of it; folding an already folded tail is a
    no-op. Returns the base's folder, or None when nothing was logged.
    """
    newest = next(versioned.committed_folders(spark, layout.log(spec), "b="), None)
    if newest is None:
        return None
    last, base = newest[0], versioned.latest_version(spark, layout.state(spec))
    if base and base[0] >= last:
        return base[1]
    folded = cs.compact(state_before(spark, layout, spec)).sortWithinPartitions("id")
    return versioned.write_version(folded, layout.state(spec), version=last)


def feed_stream(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored feed: a folder of Parquet files, or a single Parquet file."""
    fs, p = _fs_and_path(spark, feed_path)
    if fs.getFileStatus(p).isDirectory():
        return topics.read_feed_stream(spark, feed_path, max_files_per_trigger=max_files_per_trigger)
    parent = p.getParent().toString()
    return topics.read_feed_stream(spark, parent, p.getName(), max_files_per_trigger)


def run_replication(
    feed: DataFrame,
    layout: ReplicaLayout,
    specs: Sequence[TableSpec],
    keep_state: bool = False,
    aggregates: Sequence[Aggregate] = (),
    available_now: bool = True,
    processing_time: str | None = None,
    fold_every: int = 8,
    keep_ledger: bool = False,
    flat_tables: Sequence[FlatTable] = (),
):
    """Start the replication stream; with ``available_now`` wait until the
    feed is consumed. Returns the streaming query."""
    wanted = [s.topic for s in specs]
    source = feed.where(F.col("topic").isin(wanted))
    replicator = Replicator(layout, specs, keep_state, aggregates, fold_every, keep_ledger, flat_tables)
    writer = source.writeStream.foreachBatch(replicator).option("checkpointLocation", layout.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_log_table(spark: SparkSession, layout: ReplicaLayout, spec: TableSpec) -> DataFrame:
    return read_batches(spark, layout.log(spec), spec.log_schema)


def read_quarantine(spark: SparkSession, layout: ReplicaLayout) -> DataFrame:
    return read_batches(spark, layout.quarantine, QUARANTINE_SCHEMA)


def read_state(spark: SparkSession, layout: ReplicaLayout, spec: TableSpec) -> DataFrame:
    """The current state: one winning log row per id, delete markers included."""
    return cs.resolve(state_before(spark, layout, spec))


def read_aggregate(spark: SparkSession, layout: ReplicaLayout, name: str, schema) -> DataFrame:
    return versioned.read_current(spark, layout.derived(name), schema)


def last_ledger_batch(spark: SparkSession, layout: ReplicaLayout) -> int:
    """The number of the newest batch in the ledger, -1 before the first."""
    return next(versioned.committed_folders(spark, layout.ledger, "b="), (-1, ""))[0]


def messages_since(spark: SparkSession, layout: ReplicaLayout, batch: int) -> DataFrame:
    """``(topic, messages)``: distinct messages first consumed after a batch of the ledger."""
    newer = committed_batches(spark, layout.ledger, lambda number, _: number > batch)
    ranges = read_paths(spark, list(newer.values()), LEDGER_SCHEMA)
    return ranges.groupBy("topic").agg(F.sum(F.col("last") - F.col("first") + 1).alias("messages"))
