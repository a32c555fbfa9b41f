"""Inputs that look almost right, and jobs that run twice. All rows are made up for the test."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estela.operators.cdc import snapshot_envelopes
from estela.plans import alerts, cdc, datasets, streams
from estela.sources import files, topics
from estela.specs import BY_NAME


@pytest.mark.parametrize(
    ("value", "deleted"),
    [
        ('{"id":"a","nombre":"x","precio":"1.50","__deleted":"false"}', 0),
        ('{"id":"a","nombre":"x","precio":"1.5000","__deleted":"true"}', 1),
        ('{"id":"a","nombre":"x","__deleted":true}', 0),
        ('{"id":"a","x":{"__deleted":"true"},"__deleted":true}', 0),
        ('{"id":"a","op":"d","before":{"id":"b"}}', 0),
        ('{"op":"r","before":null,"after":{"id":"a","nombre":null,"precio":"1.50"},"source":{}}', 0),
        ('{"op":"d","before":{"id":"a","nombre":"x"},"after":null}', 1),
        ('{"op":"u","before":{"id":"a"},"after":{}}', None),
        ('{"id":"a","nombre":"x"} basura', None),
        ('{"id":"a","nombre":"x"}{"id":"b"}', None),
        ('{"id":"a","nombre":{"es":"x"}}', None),
        ('{"id":"a","nombre":12}', None),
        ('{"id":"a","nombre":"x","precio":"1.0000000000000000000001"}', None),
    ],
)
def test_values_are_decoded_strictly(spark, value, deleted):
    spec = BY_NAME["dim_productos"]
    feed = spark.createDataFrame([(spec.topic, 0, 1, '{"id":"a"}', value, None)], topics.FEED_SCHEMA)
    rows, bad = topics.decode_table(feed, spec)
    assert [r.deleted for r in rows.collect()] == ([] if deleted is None else [deleted])
    assert bad.count() == (deleted is None)


def test_each_csv_file_binds_by_its_own_header(spark, tmp_path):
    schema = T.StructType([T.StructField("x", T.StringType()), T.StructField("y", T.IntegerType())])
    (tmp_path / "a.csv").write_text('x,y\n"one\nline",1\n')
    (tmp_path / "b c.csv").write_text("y,x\n2,two\n")
    assert sorted(tuple(r) for r in files.read_csv(spark, str(tmp_path), schema).collect()) == [("one\nline", 1), ("two", 2)]
    (tmp_path / "d.csv").write_text("x,y,z\n3,3,3\n")
    with pytest.raises(files.LoadError):
        files.read_csv(spark, str(tmp_path), schema)


def test_second_runs_add_nothing(spark, sf001, tmp_path):
    for _ in range(2):
        assert alerts.alert_evaluate_rules(spark, sf001, log_root=str(tmp_path / "log")).count() == 4
    sent = [alerts.alert_grace_notifications(spark, sf001, notification_root=str(tmp_path / "sent")).count() for _ in range(2)]
    assert sent[0] == sent[1] > 0


def test_snapshots_never_share_a_position(spark, sf001, tmp_path):
    for _ in range(2):
        cdc.cdc_snapshot_envelopes(spark, sf001, topic_folder=str(tmp_path / "topic"))
    sent = spark.read.parquet(str(tmp_path / "topic"))
    assert sent.select("partition", "offset").distinct().count() == sent.count()
    assert sent.where(~F.col("value").contains('"before":null')).count() == 0


def test_a_snapshot_on_the_topic_decodes_to_its_rows(spark, odd, tmp_path):
    spec = BY_NAME["dim_productos"]
    envelopes = cdc.cdc_snapshot_envelopes(spark, odd, topic_folder=str(tmp_path / "topic"))
    rows, bad = topics.decode_table(topics.read_feed(spark, str(tmp_path / "topic")), spec)
    key = lambda r: str(tuple(r))
    assert bad.count() == 0 and rows.where("deleted = 1").count() == 0
    assert sorted(map(key, rows.select(*spec.column_names).collect())) == sorted(map(key, envelopes.select("after.*").collect()))


def test_snapshot_keys_stay_in_their_partition(spark, tmp_path):
    ids = [f"k{i}" for i in range(12)]
    spec = BY_NAME["dim_productos"]
    feed = spark.createDataFrame([(spec.topic, 2, 100 + i, f'{{"id": "{k}"}}') for i, k in enumerate(ids)], "topic string, partition int, offset long, key string")
    rows = spark.createDataFrame([(k,) for k in [*ids, "new"]], "id string")
    rows = rows.select(*[F.col("id") if c.name == "id" else F.lit(None).cast(c.dtype).alias(c.name) for c in spec.columns])
    envelopes = snapshot_envelopes(rows, "analytics", spec.name, F.current_timestamp())
    sent = spark.read.parquet(cdc.append_envelopes(envelopes, feed, spec, str(tmp_path / "topic")))
    known = sent.where("key not like '%new%'")
    assert [r.partition for r in known.select("partition").distinct().collect()] == [2]
    assert known.agg(F.min("offset")).first()[0] > 111 and sent.count() == 13


def test_empty_snapshots_are_reused_while_fresh(spark, tmp_path):
    computed = []

    def compute():
        computed.append(1)
        return spark.createDataFrame([], "n int")

    for clock in ("2026-01-01 00:00:00", "2026-01-01 00:09:59", "2026-01-01 00:10:00"):
        assert datasets.materialize(spark, "none", "someone", compute, str(tmp_path), clock).count() == 0
    assert len(computed) == 2


def test_topic_job_resumes_in_its_folder(spark, sf001, tmp_path):
    runs = [streams.ingest_products_topic(spark, sf001, str(tmp_path / "replica")).count() for _ in range(2)]
    assert runs[0] == runs[1] > 0
    assert len(list((tmp_path / "replica").rglob("commits/[0-9]*"))) == 1
