"""Physical plans: current state costs one shuffle, scans are pruned, no Python on the row path."""

from estela.plans import replica, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_view_has_one_shuffle_and_no_python(spark, sf001):
    plan = _plan(replica.current_sales(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_ranking_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.sales_by_product(spark, sf001))
    assert "ReadSchema: struct<id:string,id_producto:string,monto:decimal(14,2),deleted:tinyint,log_offset:bigint>" in plan
    assert "Python" not in plan
