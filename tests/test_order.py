"""Reports that promise an order return their rows in it."""

import datetime as dt

import pytest

from estela.plans import reports


def by(*columns):
    """A sort key over columns; ``-name`` sorts downwards with nulls last, ``name`` upwards with nulls first."""

    def key(row):
        parts = []
        for column in columns:
            value = row[column.lstrip("-")]
            if column.startswith("-"):
                value = value.toordinal() if isinstance(value, dt.date) else value
                parts.append((value is None, 0 if value is None else -value))
            else:
                parts.append((value is not None, 0 if value is None else value))
        return parts

    return key


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job,order",
    [
        (reports.monitor_quality, by("-fecha", "dominio")),
        (reports.monitor_hourly_sales, by("hora")),
        (reports.monitor_tickets, by("prioridad", "estatus")),
        (reports.monitor_budget, by("anio", "mes", "area")),
        (reports.sales_by_product, by("-total_ventas")),
        (reports.sales_by_employee, by("-total_ventas")),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_rows_come_in_order(spark, request, folder, job, order):
    rows = job(spark, request.getfixturevalue(folder)).collect()
    assert len(rows) > 1 and rows == sorted(rows, key=order)
