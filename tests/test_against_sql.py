"""Each batch job equals its reference SQL run by DuckDB on the same tables."""

import pytest

from estela.plans import  streams
from tests.oracle import same_bag, spark_rows, sql_rows


STREAM_CASES = [
    (streams.ingest_sales_topic, streams.INGEST_SALES_SQL),
    (streams.ingest_tickets_topic, streams.INGEST_TICKETS_SQL),
    (streams.ingest_budget_topic, streams.INGEST_BUDGET_SQL),
    (streams.ingest_customers_topic, streams.INGEST_CUSTOMERS_SQL),
    (streams.ingest_products_topic, streams.INGEST_PRODUCTS_SQL),
    (streams.ingest_employees_topic, streams.INGEST_EMPLOYEES_SQL),
    (streams.ingest_grants_topic, streams.INGEST_GRANTS_SQL),
    (streams.stream_current_sales, streams.STREAM_CURRENT_SALES_SQL),
    (streams.stream_hourly_sales, streams.STREAM_HOURLY_SALES_SQL),
    (streams.stream_quality_scorecard, streams.STREAM_QUALITY_SCORECARD_SQL),
    (streams.stream_enriched_sales, streams.STREAM_ENRICHED_SALES_SQL),
    (streams.sales_by_product_from_changes, streams.SALES_BY_PRODUCT_FROM_CHANGES_SQL),
    (streams.replicate_all_tables, streams.REPLICATE_ALL_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_job_matches_sql(spark, odd, job, sql):
    assert same_bag(spark_rows(job(spark, odd)), sql_rows(odd, sql))
