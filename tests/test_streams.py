"""Replication streams: decoding rules, restarts and batch independence.

Feed rows here are made up for the tests; the real feed is read from the
test tables.
"""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from estela.operators import current_state as cs
from estela.plans import streams
from estela.sources import topics
from estela.specs import BUDGET, PRODUCTS, REPLICATED, SALES
from estela.streaming import replication as rep
from tests.oracle import same_bag, spark_rows, sql_rows

NOW = dt.datetime(2026, 1, 1)


def _feed(spark, rows):
    return spark.createDataFrame(rows, topics.FEED_SCHEMA)


def test_decoding_rules(spark):
    t = PRODUCTS.topic
    rows = [
        (t, 0, 1, "k", '{"id": "p1", "nombre": "A", "precio": "12.50", "activo": true, "created_at": 1704067200123456, "__deleted": "false"}', NOW),
        (t, 0, 2, "k", '{"id": "p2", "nombre": "B", "precio": "1.5", "extra": 7}', NOW),
        (t, 0, 3, "k", '{"id": "p3", "nombre": "C", "created_at": "sin dato"}', NOW),
        (t, 0, 4, "k", '{"id": "p4", "nombre": "D", "prec', NOW),
        (t, 0, 5, "k", '{"nombre": "E"}', NOW),
        (t, 0, 6, "k", '{"id": "p6", "precio": "12345678901.00"}', NOW),
        (t, 0, 7, "k", '{"id": "p7", "precio": "1.234"}', NOW),
        (t, 0, 8, "k", None, NOW),
        (t, 0, 9, "k", '{"id": "p9", "deleted": 1}', NOW),
        (t, 0, 10, "k", '[1, 2]', NOW),
    ]
    rows_df, bad = topics.decode_table(_feed(spark, rows), PRODUCTS)
    got = {r.id: r for r in rows_df.collect()}
    assert set(got) == {"p1", "p2", "p9"}
    assert got["p1"].created_at == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    assert str(got["p1"].precio) == "12.50" and got["p1"].deleted == 0
    assert got["p2"].activo is None and got["p9"].deleted == 1
    reasons = {r.offset: r.reason for r in bad.collect()}
    assert set(reasons) == {3, 4, 5, 6, 7, 10}
    assert reasons[4] == "not a JSON object" and reasons[10] == "not a JSON object"
    assert reasons[5] == "missing id"
    assert reasons[3] == "created_at is not a timestamp"
    assert reasons[6] == "precio is not a decimal(12,2)"


def _split_feed(spark, folder, parts):
    """Write the sf feed into several files under ``folder`` (one per slice of offsets)."""
    feed = topics.read_feed(spark, os.path.join(folder, "change_messages.parquet"))
    out = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    sliced = feed.withColumn("__s", F.pmod(F.col("offset"), F.lit(parts)))
    paths = []
    for i in range(parts):
        p = os.path.join(out, f"part-{i}")
        sliced.where(F.col("__s") == i).drop("__s").write.parquet(p)
        paths.append(p)
    return paths


def test_restart_and_batches_equal_batch_result(spark, odd):
    pieces = _split_feed(spark, odd, 3)
    src = tempfile.mkdtemp(prefix="feed-src-", dir="/tmp")
    layout = rep.ReplicaLayout(tempfile.mkdtemp(prefix="layout-", dir="/tmp"))

    def stage(i):
        for f in os.listdir(pieces[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(pieces[i], f), os.path.join(src, f"{i}-{f}"))

    stage(0)
    rep.run_replication(topics.read_feed_stream(spark, src, max_files_per_trigger=1), layout, REPLICATED, keep_state=True)
    stage(1)
    stage(2)
    rep.run_replication(topics.read_feed_stream(spark, src, max_files_per_trigger=1), layout, REPLICATED, keep_state=True)

    feed = topics.read_feed(spark, os.path.join(odd, "change_messages.parquet"))
    for spec in (SALES, BUDGET):
        want_log, want_bad = topics.decode_table(feed, spec)
        got_log = rep.read_log_table(spark, layout, spec)
        assert same_bag(spark_rows(got_log), spark_rows(want_log))
        live = cs.live_rows(rep.read_state(spark, layout, spec)).select(*spec.column_names)
        assert same_bag(spark_rows(live), spark_rows(cs.current_view(want_log).select(*spec.column_names)))
    got_bad = rep.read_quarantine(spark, layout)
    want_bad = topics.quarantined(topics.decode_feed(topics.distinct_messages(feed), REPLICATED))
    assert same_bag(spark_rows(got_bad), spark_rows(want_bad))


def test_stream_jobs_agree_with_batch_reports(spark, sf001):
    from estela.operators import reports

    hourly = streams.stream_hourly_sales(spark, sf001)
    feed = topics.read_feed(spark, os.path.join(sf001, "change_messages.parquet"))
    log, _ = topics.decode_table(feed, SALES)
    assert same_bag(spark_rows(hourly), spark_rows(reports.hourly_sales(cs.current_view(log))))
    summary = {r.tabla: r for r in streams.replicate_all_tables(spark, sf001).collect()}
    assert len(summary) == 7
    assert summary["fact_ventas"].filas_log == log.count()
    assert summary["fact_ventas"].filas_vivas == cs.current_view(log).count()


def test_replayed_batch_writes_nothing_twice(spark, odd):
    feed = topics.read_feed(spark, os.path.join(odd, "change_messages.parquet"))
    layout = rep.ReplicaLayout(tempfile.mkdtemp(prefix="layout-", dir="/tmp"))
    body = rep.Replicator(layout, [SALES], keep_state=True)
    body(feed, 0)
    body(feed, 0)
    body(feed, 1)
    log = rep.read_log_table(spark, layout, SALES)
    assert log.count() == log.select("log_partition", "log_offset").distinct().count()
    want, _ = topics.decode_table(feed, SALES)
    assert log.count() == want.count()
    live = cs.live_rows(rep.read_state(spark, layout, SALES)).select(*SALES.column_names)
    assert same_bag(spark_rows(live), spark_rows(cs.current_view(want).select(*SALES.column_names)))


def test_stream_scorecard_equals_batch_scorecard_of_decoded_logs(spark, odd):
    from estela.operators import quality
    from estela.plans.reports import DOMAIN_SPECS

    got = streams.stream_quality_scorecard(spark, odd)
    feed = topics.read_feed(spark, os.path.join(odd, "change_messages.parquet"))
    cards = []
    for domain in quality.DOMAINS:
        log, _ = topics.decode_table(feed, DOMAIN_SPECS[domain])
        cards.append(quality.scorecard(cs.current_view(log), domain))
    assert same_bag(spark_rows(got), spark_rows(quality.stack(cards)))


def test_incremental_aggregates_across_many_small_batches(spark, odd):
    """Fold the state every other batch and keep hourly totals over nine batches."""
    pieces = _split_feed(spark, odd, 9)
    src = tempfile.mkdtemp(prefix="feed-src-", dir="/tmp")
    for i, piece in enumerate(pieces):
        for f in os.listdir(piece):
            if f.endswith(".parquet"):
                os.link(os.path.join(piece, f), os.path.join(src, f"{i}-{f}"))
    layout = rep.ReplicaLayout(tempfile.mkdtemp(prefix="layout-", dir="/tmp"))
    rep.run_replication(
        topics.read_feed_stream(spark, src, max_files_per_trigger=1),
        layout,
        [SALES],
        keep_state=True,
        aggregates=[streams.HOURLY_SALES],
        fold_every=2,
    )
    from estela.operators import reports

    feed = topics.read_feed(spark, os.path.join(odd, "change_messages.parquet"))
    log, _ = topics.decode_table(feed, SALES)
    got = rep.read_aggregate(spark, layout, "hourly_sales", streams.HOURLY_SCHEMA)
    assert same_bag(spark_rows(got), spark_rows(reports.hourly_sales(cs.current_view(log))))
    live = cs.live_rows(rep.read_state(spark, layout, SALES)).select(*SALES.column_names)
    assert same_bag(spark_rows(live), spark_rows(cs.current_view(log).select(*SALES.column_names)))


def test_folded_state_continues_after_restart(spark, odd):
    pieces = _split_feed(spark, odd, 3)
    tables = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    feed_dir = os.path.join(tables, "change_messages.parquet")
    os.mkdir(feed_dir)
    layout_root = tempfile.mkdtemp(prefix="layout-", dir="/tmp")

    def stage(i):
        for f in os.listdir(pieces[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(pieces[i], f), os.path.join(feed_dir, f"{i}-{f}"))

    stage(0)
    first = streams.replicate(spark, tables, [SALES], "restart", layout_root, keep_state=True)
    assert rep.versioned.committed_versions(spark, first.state(SALES))
    stage(1)
    stage(2)
    layout = streams.replicate(spark, tables, [SALES], "restart", layout_root, keep_state=True)
    feed = topics.read_feed(spark, os.path.join(odd, "change_messages.parquet"))
    log, _ = topics.decode_table(feed, SALES)
    live = cs.live_rows(rep.read_state(spark, layout, SALES)).select(*SALES.column_names)
    assert same_bag(spark_rows(live), spark_rows(cs.current_view(log).select(*SALES.column_names)))
    assert rep.read_log_table(spark, layout, SALES).count() == log.count()


def test_uncommitted_attempts_are_invisible(spark, tmp_path):
    from estela.streaming import sinks

    root = str(tmp_path / "log")
    schema = "id string, n int"
    sinks.write_batch(spark.createDataFrame([("a", 1)], schema), root, 0)
    sinks.write_batch(spark.createDataFrame([("a", 9)], schema), root, 0)
    # a write that died before its commit: data files but no _SUCCESS marker
    spark.createDataFrame([("zz", 2)], schema).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{root}/b=000000000001-dead"
    )
    rows = sinks.read_batches(spark, root, spark.createDataFrame([], schema).schema).collect()
    assert [(r.id, r.n) for r in rows] == [("a", 1)]


def test_batches_below_an_offset_are_skipped_unread(spark, tmp_path):
    from estela.streaming import sinks

    root = str(tmp_path / "log")
    schema = "log_partition int, log_offset bigint"
    sinks.write_batch(spark.createDataFrame([(0, 1), (0, 5)], schema), root, 0, 5)
    sinks.write_batch(spark.createDataFrame([(0, 9)], schema), root, 1, 9)
    struct = spark.createDataFrame([], schema).schema
    assert sorted(r.log_offset for r in sinks.read_batches_reaching(spark, root, struct, 6).collect()) == [9]
    assert sorted(r.log_offset for r in sinks.read_batches_reaching(spark, root, struct, 5).collect()) == [1, 5, 9]
    assert sinks.read_batches(spark, root, struct).count() == 3


def test_a_table_without_batches_drops_out_of_the_plan(spark, tmp_path):
    from estela.streaming import sinks

    rows = spark.createDataFrame([(None, 1), ("a", 2), ("a", 2)], "id string, n int")
    nothing = sinks.read_batches(spark, str(tmp_path / "none"), rows.schema)
    assert nothing.schema == rows.schema and nothing.count() == 0
    kept = rows.join(nothing, "id", "left_anti").unionByName(nothing.join(rows, "id", "left_semi"))
    assert "Join" not in kept._jdf.queryExecution().optimizedPlan().toString()
    assert same_bag(spark_rows(kept), spark_rows(rows))


def test_fold_every_batch_gives_the_same_state(spark, odd):
    pieces = _split_feed(spark, odd, 2)
    src = tempfile.mkdtemp(prefix="feed-src-", dir="/tmp")
    for i, piece in enumerate(pieces):
        for f in os.listdir(piece):
            if f.endswith(".parquet"):
                os.link(os.path.join(piece, f), os.path.join(src, f"{i}-{f}"))
    layout = rep.ReplicaLayout(tempfile.mkdtemp(prefix="layout-", dir="/tmp"))
    rep.run_replication(
        topics.read_feed_stream(spark, src, max_files_per_trigger=1), layout, [SALES], keep_state=True, fold_every=1
    )
    assert sorted(rep.versioned.committed_versions(spark, layout.state(SALES))) == [0, 1]
    feed = topics.read_feed(spark, os.path.join(odd, "change_messages.parquet"))
    log, _ = topics.decode_table(feed, SALES)
    live = cs.live_rows(rep.read_state(spark, layout, SALES)).select(*SALES.column_names)
    assert same_bag(spark_rows(live), spark_rows(cs.current_view(log).select(*SALES.column_names)))


def test_flat_sales_follow_their_dimensions_across_batches_and_restarts(spark, odd):
    """Dimension changes arrive before, with and after the sales they touch."""
    pieces = _split_feed(spark, odd, 5)
    tables = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    feed_dir = os.path.join(tables, "change_messages.parquet")
    os.mkdir(feed_dir)
    layout_root = tempfile.mkdtemp(prefix="layout-", dir="/tmp")
    for arrived in (pieces[:2], pieces[2:]):
        for piece in arrived:
            for f in os.listdir(piece):
                if f.endswith(".parquet"):
                    os.link(os.path.join(piece, f), os.path.join(feed_dir, f"{os.path.basename(piece)}-{f}"))
        got = streams.stream_enriched_sales(spark, tables, layout_root, max_files_per_trigger=1, fold_every=2)
    assert same_bag(spark_rows(got), sql_rows(odd, streams.STREAM_ENRICHED_SALES_SQL))
