"""Upserts, generators, exports and estimates (inputs built here are made up)."""

import datetime as dt
import json
import math
import os

from pyspark.sql import functions as F

from estela.operators import current_state as cs
from estela.operators import reports
from estela.plans import payroll
from estela.sources import files
from estela.sources.tables import read_log
from estela.specs import GRANTS, SALES
from tests.oracle import same_bag, spark_rows

AS_OF = dt.datetime(2026, 2, 27, 18, 0)
GRANT_DDL = "id string, email string, username string, region string, is_admin boolean, created_at timestamp, updated_at timestamp"
REQ_DDL = "request_id string, email string, username string, region string, is_admin boolean, requested_at timestamp"


def _frequencies(df, column):
    n = df.count()
    return {r[column]: r["count"] / n for r in df.groupBy(column).count().collect()}, n


def test_csv_round_trip_of_invoices(spark, odd):
    back = payroll.export_invoices_csv(spark, odd)
    src = spark.read.parquet(os.path.join(odd, "ct_facturas.parquet"))
    assert same_bag(spark_rows(back), spark_rows(src.select(*back.columns)))


def test_csv_header_mismatch_fails(spark, tmp_path):
    df = spark.createDataFrame([("1", "x")], "id string, other string")
    files.write_csv(df, str(tmp_path / "x"))
    from estela.specs import PAYROLL_PROCESSES

    try:
        files.read_csv(spark, str(tmp_path / "x"), PAYROLL_PROCESSES)
        raise AssertionError("load should fail")
    except files.LoadError:
        pass


def test_json_messages_keep_nulls_and_format_timestamps(spark):
    df = spark.createDataFrame(
        [("a", None, dt.datetime(2026, 1, 2, 3, 4, 5), True), ("b", "x", dt.datetime(2026, 1, 2, 3, 4, 5, 120), None)],
        "id string, s string, ts timestamp, flag boolean",
    )
    values = sorted(json.loads(r.value)["id"] + "|" + json.dumps(json.loads(r.value), sort_keys=True) for r in files.json_messages(df).collect())
    first = json.loads(values[0].split("|", 1)[1])
    second = json.loads(values[1].split("|", 1)[1])
    assert first == {"id": "a", "s": None, "ts": "2026-01-02 03:04:05", "flag": True}
    assert second["ts"] == "2026-01-02 03:04:05.000120" and second["flag"] is None


def test_approx_customers_within_five_percent(spark, sf001):
    live = cs.current_view(read_log(spark, sf001, SALES))
    approx = {r.fecha: r.clientes for r in reports.approx_daily_customers(live).collect()}
    exact = {
        r.fecha: r.n
        for r in live.where(F.col("fecha_venta").isNotNull())
        .groupBy(F.to_date("fecha_venta").alias("fecha"))
        .agg(F.countDistinct("id_cliente").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_latest_grant_versions_can_share_email(spark, sf001):
    live = cs.latest_by_version(read_log(spark, sf001, GRANTS), "updated_at")
    assert live.count() == live.select("id").distinct().count()


def test_resolution_model_holds_up_on_held_out_tickets(spark, sf001):
    from estela.plans import datasets
    from estela.specs import TICKETS

    tickets = cs.current_view(read_log(spark, sf001, TICKETS))
    closed = tickets.where(F.col("fecha_cierre").isNotNull() & (F.col("tiempo_resolucion_hrs") >= 0)).select(
        "id", "prioridad", "tipo", F.col("tiempo_resolucion_hrs").cast("double").alias("h")
    )
    fold = F.pmod(F.xxhash64("id"), F.lit(5))
    train, test = closed.where(fold != 0), closed.where(fold == 0)
    model = datasets.fit_group_means(train)
    scored = datasets.predict_group_means(test, model)
    overall = train.agg(F.avg("h")).first()[0]
    err = scored.agg(
        F.avg(F.abs(F.col("h") - F.col("horas_estimadas"))).alias("model"),
        F.avg(F.abs(F.col("h") - F.lit(overall))).alias("baseline"),
        F.count(F.col("horas_estimadas")).alias("scored"),
        F.count("*").alias("n"),
    ).first()
    assert err.scored == err.n > 0
    assert err.model <= 1.1 * err.baseline


def _grace_brute_force(rows, grace=14_400):
    def fires(r):
        if r.state != "ok" or r.value is None:
            return False
        if r.alert_name == "low_sales":
            return r.value < 5
        return r.alert_name in {"overspent_budget", "stale_high_tickets", "quality_below_95", "active_employees"} and r.value > 0

    by_alert = {}
    for r in {r.evaluation_id: r for r in rows}.values():
        if fires(r):
            by_alert.setdefault(r.alert_name, []).append(r)
    sent = []
    for firings in by_alert.values():
        last = None
        for r in sorted(firings, key=lambda r: (r.evaluated_at, r.evaluation_id)):
            if last is None or (r.evaluated_at - last).total_seconds() >= grace:
                sent.append(r.evaluation_id)
                last = r.evaluated_at
    return sorted(sent)


def test_grace_notifications_match_a_sequential_fold(spark, odd):
    from estela.operators import alerts

    ev = spark.read.parquet(os.path.join(odd, "alert_evaluations.parquet"))
    got = sorted(r.evaluation_id for r in alerts.grace_notifications(ev).collect())
    assert got == _grace_brute_force(ev.collect())


def test_snapshot_envelopes_get_offsets_above_existing(spark, sf001, tmp_path):
    from estela.plans import cdc as cdc_plan
    from estela.specs import PRODUCTS

    target = str(tmp_path / "topic")
    envelopes = cdc_plan.cdc_snapshot_envelopes(spark, sf001, topic_folder=target)
    assert envelopes.where("op = 'r' AND before IS NULL").count() == envelopes.count() > 0
    sent = spark.read.parquet(target)
    feed = spark.read.parquet(os.path.join(sf001, "change_messages.parquet")).where(F.col("topic") == PRODUCTS.topic)
    top = {r["partition"]: r["m"] for r in feed.groupBy("partition").agg(F.max("offset").alias("m")).collect()}
    for part, rows in sent.groupBy("partition").agg(F.collect_list("offset").alias("o")).collect():
        offsets = sorted(rows)
        start = top.get(part, -1) + 1
        assert offsets == list(range(start, start + len(offsets)))


def test_command_line_runs_a_job(spark, sf001, tmp_path):
    from estela.__main__ import main, resolve_job

    out = str(tmp_path / "ranking")
    main(["reports.sales_by_product", sf001, out])
    assert spark.read.parquet(out).count() == reports_rows(spark, sf001)
    try:
        resolve_job("reports._live")
        raise AssertionError("private helpers are not jobs")
    except SystemExit:
        pass


def reports_rows(spark, folder):
    from estela.plans import reports as report_jobs

    return report_jobs.sales_by_product(spark, folder).count()


def test_regional_views_are_disjoint_and_within_the_managers(spark, odd):
    from estela.plans import security as rls

    manager = {r.id for r in rls.sales_for_user(spark, odd, "gerente_ventas").select("id").collect()}
    seen = set()
    for user in ("analista_norte", "analista_sur", "analista_este", "analista_oeste"):
        ids = {r.id for r in rls.sales_for_user(spark, odd, user).select("id").collect()}
        assert not ids & seen and ids <= manager
        seen |= ids
    assert rls.sales_for_user(spark, odd, "otro_usuario").count() == 0


def test_scorecard_laws(spark, odd):
    from estela.plans import reports as report_jobs
    from estela.plans import replica

    card = report_jobs.quality_scorecard(spark, odd).collect()
    assert all(r.filas_validas + r.filas_invalidas == r.filas_totales for r in card)
    assert all((r.estado == "OK") == (r.porcentaje_calidad >= 95) for r in card)
    totals = {}
    for r in card:
        totals[r.dominio] = totals.get(r.dominio, 0) + r.filas_totales
    assert totals["ventas"] == replica.current_sales(spark, odd).count()
    assert totals["clientes"] == replica.current_customers(spark, odd).count()


def test_datasets_stack_and_register_once(spark, odd):
    from estela.plans import datasets
    from estela.plans import replica

    replica.current_sales(spark, odd).createOrReplaceTempView("ventas_vivas")
    first = datasets.register_dataset(spark, "ventas_por_region", "SELECT region, COUNT(*) AS n FROM ventas_vivas GROUP BY region")
    datasets.register_dataset(spark, "ventas_por_region", "SELECT 'x' AS region, 0 AS n", replace=False)
    top = datasets.register_dataset(spark, "region_mayor", "SELECT region FROM ventas_por_region ORDER BY n DESC LIMIT 1")
    assert spark.table("ventas_por_region").count() == first.count()
    assert top.count() == 1
