import datetime as dt
from decimal import Decimal

from estela.plans.customers import customer_profiles
from estela.plans.security import metrics_by_email
from estela.plans.tickets import daily_backlog


def test_profiles_keep_idle_customers_and_break_ties(spark):
    at = dt.datetime(2026, 1, 5)
    customers = spark.createDataFrame([("a", "Ana", None, "Sur"), ("idle", "Iris", "s", None)], "id string, nombre string, sector string, region string")
    sales = [("a", "q", 5, at), ("a", "p", 2, None), ("a", "p", 3, at), ("a", None, 90, None), ("a", "r", None, None), ("gone", "p", 1, at), (None, "p", 1, at)]
    sales = [(c, p, None if m is None else Decimal(m), t) for c, p, m, t in sales]
    tickets = [("a", "Abierto", Decimal("1.50")), ("a", "abierto", Decimal("2.00")), ("a", None, None), (None, "Abierto", None)]
    got = customer_profiles(
        customers,
        spark.createDataFrame(sales, "id_cliente string, id_producto string, monto decimal(14,2), fecha_venta timestamp"),
        spark.createDataFrame(tickets, "id_cliente string, estatus string, tiempo_resolucion_hrs decimal(6,2)"),
    )
    assert {tuple(r) for r in got.collect()} == {
        ("a", "Ana", None, "Sur", 5, Decimal(100), at, "p", 3, 1, 1.75),
        ("idle", "Iris", "s", None, 0, Decimal(0), None, None, 0, 0, None),
    }


def test_backlog_adds_up_and_is_never_negative(spark):
    day = lambda n: dt.datetime(2026, 1, n, 12)
    rows = [("Alta", day(1), day(3)), ("Alta", day(2), day(1)), ("Alta", day(3), None), (None, day(1), None), ("Alta", None, day(1))]
    got = daily_backlog(spark.createDataFrame(rows, "prioridad string, fecha_apertura timestamp, fecha_cierre timestamp"))
    assert {(r.prioridad, r.fecha.day, r.abiertos, r.cerrados, r.pendientes) for r in got.collect()} == {
        ("Alta", 1, 1, 0, 1), ("Alta", 2, 1, 1, 1), ("Alta", 3, 1, 1, 1), (None, 1, 1, 0, 1),
    }


def test_a_sale_counts_once_for_each_email_that_may_see_it(spark):
    month = dt.datetime(2026, 1, 9)
    sales = [("SUR", month, Decimal(1), "a"), ("NORTE", month, None, "a"), ("TODAS", month, Decimal(4), None), (None, None, Decimal(8), "b")]
    grants = [("all", "TODAS"), ("all", "SUR"), ("two", "SUR"), ("two", "SUR"), ("two", "NORTE"), ("same", "NORTE"), ("same", "SUR"), ("none", "sur")]
    got = metrics_by_email(
        spark.createDataFrame(sales, "region string, fecha_venta timestamp, monto decimal(14,2), id_cliente string"),
        spark.createDataFrame(grants, "email string, region string"),
    )
    first = dt.date(2026, 1, 1)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [("all", first, 3, Decimal(5), 1), ("all", None, 1, Decimal(8), 1), ("two", first, 2, Decimal(1), 1), ("same", first, 2, Decimal(1), 1)], key=str
    )
