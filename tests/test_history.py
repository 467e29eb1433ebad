"""Past states, origins, addresses, merged customers and survival, on tables and on small invented cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martwright.plans import history, history_sql, identities, queries, reorder, warehouse
from martwright.sources.tables import empty_sources, scan_sources
from tests.compare import assert_same

CASES = {
    "report_restatements": history_sql.REPORT_RESTATEMENTS_SQL,
    "trace_source_orders": history_sql.TRACE_SOURCE_ORDERS_SQL,
    "customer_address_history": history_sql.CUSTOMER_ADDRESS_HISTORY_SQL,
    "merge_customer_identities": history_sql.MERGE_CUSTOMER_IDENTITIES_SQL,
    "completion_survival": history_sql.COMPLETION_SURVIVAL_SQL,
}


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(queries, name)(spark, sf001), CASES[name], sf001)


def test_last_restatement_is_the_report(spark, sf0001):
    last = queries.report_restatements(spark, sf0001).where("load_date = '2024-04-01'")
    totals = queries.customer_report(spark, sf0001).groupBy("report_period").agg(F.sum("count_order"), F.sum("customer_money"), F.sum("count_order_done"))
    assert {tuple(r)[1:] for r in last.collect()} == {tuple(r) for r in totals.collect()}


def test_every_row_and_every_fact_is_traced(spark, sf0001):
    traced = queries.trace_source_orders(spark, sf0001).persist()
    sources = scan_sources(spark, sf0001)
    copies = {r[0]: r[1] for r in traced.groupBy("source_table").agg(F.sum("n_copies")).collect()}
    assert copies == {t: getattr(sources, t).count() for t in copies} and len(copies) == 4
    reached = traced.where("outcome = 'loaded'").select(*warehouse.FACT_NATURAL_KEY).distinct()
    assert reached.count() == queries.star_of(spark, sf0001).f_order.count()
    traced.unpersist()


def test_no_sources_have_no_history(spark):
    sources = empty_sources(spark)
    for job in (history.report_restatements, history.trace_source_orders, history.customer_address_history):
        assert job(sources).count() == 0


def test_case_and_outer_white_space_change_no_totals(spark, sf0001):
    star = queries.star_of(spark, sf0001)
    spaced = F.concat(F.lit(" \t"), F.lower("customer_name"), F.lit(" \n"))
    other = star.d_customer.withColumn("customer_name", F.when(F.col("customer_id") % 2 == 0, spaced).otherwise(F.col("customer_name")))
    changed = warehouse.Star(**(star.as_dict() | {"d_customer": other}))

    def totals(s: warehouse.Star) -> list:
        return sorted(tuple(r) for r in identities.merge_customer_identities(s).select("n_identities", "merged_orders", "merged_money").collect())

    assert totals(star) == totals(changed)


def test_reorder_scores_rank_customers_and_ignore_the_future(spark, sf001):
    star = queries.star_of(spark, sf001)
    date = reorder.SCORE_DATES[0]
    scores = reorder.score_customers(star)
    quality = reorder.reorder_quality(star, scores, date).first()
    assert quality.customers >= 500 and quality.ranked_right >= 0.65
    assert abs(quality.mean_probability - quality.share_again) <= 0.1
    past = warehouse.Star(**(star.as_dict() | {"f_order": star.f_order.where(F.col("order_created_date") < date)}))
    found, without_future = ({r.customer_id: round(r.reorder_probability, 6) for r in reorder.reorder_likelihood(s, date).collect()} for s in (star, past))
    assert found == without_future and len(found) == quality.customers
    assert {r[1] for r in reorder.reorder_likelihood(star, dt.date(2021, 1, 20)).collect()} == {0.5}
