"""Jobs over the test tables agree with their reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from martwright.plans import queries, reference_sql
from tests.compare import assert_same

CASES = [
    ("customer_report", reference_sql.CUSTOMER_REPORT_SQL),
    ("customer_report_monthly_favourites", reference_sql.CUSTOMER_REPORT_MONTHLY_FAVOURITES_SQL),
    ("craftsman_report", reference_sql.CRAFTSMAN_REPORT_SQL),
    ("warehouse_facts", reference_sql.WAREHOUSE_FACTS_SQL),
    ("order_lines", reference_sql.ORDER_LINES_SQL),
    ("monthly_metrics", reference_sql.MONTHLY_METRICS_SQL),
    ("category_frequency", reference_sql.CATEGORY_FREQUENCY_SQL),
    ("craftsman_frequency", reference_sql.CRAFTSMAN_FREQUENCY_SQL),
    ("tied_top_categories", reference_sql.TIED_TOP_CATEGORIES_SQL),
    ("favourite_category", reference_sql.FAVOURITE_CATEGORY_SQL),
    ("favourite_craftsman", reference_sql.FAVOURITE_CRAFTSMAN_SQL),
    ("resolve_keys", reference_sql.RESOLVE_KEYS_SQL),
    ("assign_surrogate_keys", reference_sql.ASSIGN_SURROGATE_KEYS_SQL),
    ("conform_wide_source", reference_sql.CONFORM_WIDE_SOURCE_SQL),
    ("assemble_catalog_source", reference_sql.ASSEMBLE_CATALOG_SOURCE_SQL),
    ("assemble_normalized_source", reference_sql.ASSEMBLE_NORMALIZED_SOURCE_SQL),
    ("assemble_external_source", reference_sql.ASSEMBLE_EXTERNAL_SOURCE_SQL),
    ("union_sources_query", reference_sql.UNION_SOURCES_SQL),
    ("reject_invalid_records", reference_sql.REJECT_INVALID_RECORDS_SQL),
    ("orphan_source_orders", reference_sql.ORPHAN_SOURCE_ORDERS_SQL),
    ("cross_source_duplicates", reference_sql.CROSS_SOURCE_DUPLICATES_SQL),
    ("source_contribution", reference_sql.SOURCE_CONTRIBUTION_SQL),
    ("distinct_party_versions", reference_sql.DISTINCT_PARTY_VERSIONS_SQL),
    ("natural_key_conflicts", reference_sql.NATURAL_KEY_CONFLICTS_SQL),
    ("product_price_versions", reference_sql.PRODUCT_PRICE_VERSIONS_SQL),
    ("status_anomalies", reference_sql.STATUS_ANOMALIES_SQL),
    ("top_customers_by_month", reference_sql.TOP_CUSTOMERS_BY_MONTH_SQL),
    ("platform_revenue_by_month", reference_sql.PLATFORM_REVENUE_BY_MONTH_SQL),
    ("status_counts_by_month", reference_sql.STATUS_COUNTS_BY_MONTH_SQL),
    ("customer_lifetime_summary", reference_sql.CUSTOMER_LIFETIME_SUMMARY_SQL),
    ("category_sales_by_month", reference_sql.CATEGORY_SALES_BY_MONTH_SQL),
    ("craftsman_sales_by_month", reference_sql.CRAFTSMAN_SALES_BY_MONTH_SQL),
    ("open_order_backlog", reference_sql.OPEN_ORDER_BACKLOG_SQL),
    ("completion_time_by_category", reference_sql.COMPLETION_TIME_BY_CATEGORY_SQL),
    ("repeat_purchase_rate", reference_sql.REPEAT_PURCHASE_RATE_SQL),
    ("customer_cohort_retention", reference_sql.CUSTOMER_COHORT_RETENTION_SQL),
    ("category_pair_affinity", reference_sql.CATEGORY_PAIR_AFFINITY_SQL),
    ("age_band_spend", reference_sql.AGE_BAND_SPEND_SQL),
    ("craftsman_customer_reach", reference_sql.CRAFTSMAN_CUSTOMER_REACH_SQL),
    ("check_mart_constraints", reference_sql.CHECK_MART_CONSTRAINTS_SQL),
    ("source_quality_profile", reference_sql.SOURCE_QUALITY_PROFILE_SQL),
    ("integrate_external_source", reference_sql.INTEGRATE_EXTERNAL_SOURCE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(queries, name)(spark, sf001), sql, sf001)


def test_rebuilt_mart_matches_reference_sql(spark, sf001):
    assert_same(queries.rebuild_mart(spark, sf001), reference_sql.REBUILD_MART_SQL, sf001)


ODD_CASES = [
    c
    for c in CASES
    if c[0]
    in {
        "customer_report",
        "warehouse_facts",
        "union_sources_query",
        "reject_invalid_records",
        "orphan_source_orders",
        "cross_source_duplicates",
        "natural_key_conflicts",
        "status_anomalies",
        "source_quality_profile",
        "category_pair_affinity",
        "age_band_spend",
        "check_mart_constraints",
    }
]


@pytest.mark.parametrize("name,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_odd_tables_match_reference_sql(spark, data_dir, name, sql):
    """The same comparison over tables full of nulls, repeated rows and repeated keys."""
    import os

    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    assert_same(getattr(queries, name)(spark, odd), sql, odd)
