import datetime as dt
import os
import pathlib
import random
import subprocess
import sys

from pyspark.sql import functions as F

import estela
from estela.operators import compare
from estela.operators import current_state as cs
from estela.plans.repair import corrections, repair_replica, replica_differences
from estela.plans.streams import resume_replication
from estela.sources.tables import read_log
from estela.specs import REPLICATED, SALES
from estela.streaming.ledger import not_consumed, offset_ranges


def test_only_differing_ranges_are_found(spark):
    rows = [(f"k{i}", None if i % 3 else "x", "x" if i % 3 else None, i) for i in range(500)]
    schema = "id string, a string, b string, n int"
    one, other = spark.createDataFrame(rows, schema), spark.createDataFrame(rows[::-1], schema).repartition(5)
    columns = ["a", "b", "n"]
    assert compare.differing_ranges(one, other, "id", columns, 100).count() == 0
    # A value moves to the neighbouring column, a row goes, a row comes.
    changed = [("k0", None, "x", 0), *rows[1:499], ("new", "y", "y", 1)]
    other = spark.createDataFrame(changed, schema)
    ranges = compare.differing_ranges(one, other, "id", columns, 100)
    assert 1 <= ranges.count() <= 3
    found = compare.row_differences(compare.in_ranges(one, "id", ranges, 100), compare.in_ranges(other, "id", ranges, 100), "id", columns)
    assert {(r.id, r.change, tuple(r["columns"])) for r in found.collect()} == {
        ("k0", "update", ("a", "b")), ("k499", "insert", ()), ("new", "delete", ())
    }


def test_a_repaired_replica_equals_its_source(spark, odd, tmp_path):
    log, folder = read_log(spark, odd, SALES), str(tmp_path / "log")
    log.where("log_offset % 10 <> 7").write.parquet(folder)
    before = {r[0]: r[1] for r in spark.read.parquet(folder).groupBy("log_partition").agg(F.max("log_offset")).collect()}
    view = lambda df: sorted(map(str, cs.current_view(df).select(*SALES.column_names).collect()))
    source = cs.current_view(log)
    wrong = set(view(spark.read.parquet(folder))) ^ set(view(log))
    found = repair_replica(spark, source, folder, SALES).collect()
    repaired = spark.read.parquet(folder)
    assert wrong and len(found) == len({r.id for r in found}) and view(repaired) == view(log)
    assert repaired.count() == log.where("log_offset % 10 <> 7").count() + len(found)
    added = repaired.join(log, ["log_partition", "log_offset"], "left_anti")
    assert all(r.log_offset > before[r.log_partition] for r in added.collect())
    assert repaired.groupBy("id").agg(F.count_distinct("log_partition").alias("n")).where("n > 1").count() == 0
    assert repair_replica(spark, source, folder, SALES).count() == 0


def test_offsets_of_corrections_come_from_one_reading_of_the_log(spark, tmp_path):
    folder, empty = str(tmp_path / "log"), {c: None for c in SALES.log_columns}
    rows = lambda *some: spark.createDataFrame(
        [tuple({**empty, "id": i, "region": r, "deleted": 0, "log_partition": p, "log_offset": o}.values()) for i, r, p, o in some], SALES.log_schema
    )
    rows(("a", None, 0, 4), ("b", "SUR", 1, 7), ("b", "SUR", 1, 7)).write.parquet(folder)
    log, source = spark.read.parquet(folder), rows(("a", "SUR", 0, 0), ("b", None, 1, 0))
    changes = corrections(replica_differences(source, log, SALES), log, SALES)
    assert not [f for f in changes.inputFiles() if folder in f]
    assert {(r.id, r.region, r.log_partition, r.log_offset) for r in changes.collect()} == {("a", "SUR", 0, 5), ("b", None, 1, 8)}


def test_ranges_hold_exactly_the_consumed_offsets(spark, monkeypatch):
    from estela.streaming import ledger

    monkeypatch.setattr(ledger, "BLOCK_OFFSETS", 16)
    rng = random.Random(4)
    schema, consumed, ranges = "topic string, partition int, offset long", set(), spark.createDataFrame([], ledger.LEDGER_SCHEMA)
    for _ in range(3):
        batch = [(rng.choice("ab"), rng.randrange(2), rng.randrange(60)) for _ in range(50)]
        fresh = not_consumed(spark.createDataFrame(batch, schema), ranges)
        rows = [tuple(r) for r in fresh.collect()]
        assert sorted(rows) == sorted(set(batch) - consumed)
        consumed |= set(batch)
        new = [tuple(r) for r in offset_ranges(fresh).collect()]
        assert sorted((t, p, o) for t, p, a, b in new for o in range(a, b + 1)) == sorted(rows)
        ranges = spark.createDataFrame([tuple(r) for r in ranges.collect()] + new, ledger.LEDGER_SCHEMA)


def test_separate_processes_continue_from_one_folder(spark, odd, tmp_path):
    messages = spark.read.parquet(f"{odd}/change_messages.parquet")
    early = F.col("timestamp") < F.lit(dt.datetime(2026, 1, 1))
    late = messages.where(~early).unionByName(messages.where(early).limit(50))
    options = f"--conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=4 --conf spark.sql.warehouse.dir={tmp_path}/warehouse pyspark-shell"
    library = str(pathlib.Path(estela.__file__).parents[1])
    seen, distinct = {}, ["topic", "partition", "offset"]
    for run, arrived in enumerate((messages.where(early), late)):
        arrived.write.mode("append").parquet(f"{tmp_path}/tables/change_messages.parquet")
        command = [sys.executable, "-m", "estela", "streams.resume_replication", f"{tmp_path}/tables", f"{tmp_path}/run{run}", "--keep", f"{tmp_path}/replica"]
        subprocess.run(command, check=True, timeout=600, env={**os.environ, "PYSPARK_SUBMIT_ARGS": options}, cwd=library)
        seen[run] = {r.tabla: (r.mensajes_nuevos, r.filas_vivas) for r in spark.read.parquet(f"{tmp_path}/run{run}").collect()}
    third = resume_replication(spark, f"{tmp_path}/tables", f"{tmp_path}/replica").collect()
    counts = lambda df: {r.topic: r["count"] for r in df.select(*distinct).distinct().groupBy("topic").count().collect()}
    first, total = counts(messages.where(early)), counts(messages)
    for spec in REPLICATED:
        assert seen[0][spec.name][0] == first.get(spec.topic, 0)
        assert seen[1][spec.name][0] == total.get(spec.topic, 0) - first.get(spec.topic, 0)
    assert {r.tabla: (r.mensajes_nuevos, r.filas_vivas) for r in third} == {table: (0, live) for table, (_, live) in seen[1].items()}
