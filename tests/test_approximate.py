"""Approximate analyses stay within their stated error bounds of the exact answers."""

from __future__ import annotations

from collections import defaultdict

from martwright.plans import queries, reference_sql
from tests.compare import run_sql


def test_approx_median_within_rank_bounds(spark, sf001):
    _, rows = run_sql(
        reference_sql.WAREHOUSE_CTES
        + "select customer_name, customer_email, report_period, list(duration_days) from lines group by 1, 2, 3",
        sf001,
    )
    exact = {(a, b, c): [d for d in ds if d is not None] for a, b, c, ds in rows}
    got = {(r[0], r[1], r[2]): r[3] for r in queries.approx_median_completion(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, values in exact.items():
        value = got[key]
        if not values:
            assert value is None
            continue
        n = len(values)
        assert value in values
        assert sum(v < value for v in values) <= 0.51 * n
        assert sum(v > value for v in values) <= 0.51 * n


def test_approx_active_customers_within_five_percent(spark, sf001):
    _, rows = run_sql(
        reference_sql.WAREHOUSE_CTES
        + "select report_period, count(distinct (customer_name, customer_email)) from lines group by 1",
        sf001,
    )
    exact = dict(rows)
    got = {r.report_period: r.est_customers for r in queries.approx_active_customers_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


def test_approx_top_craftsmen_thresholds(spark, sf001):
    _, rows = run_sql(
        reference_sql.WAREHOUSE_CTES + "select craftsman_name, craftsman_email, count(*) from lines group by 1, 2",
        sf001,
    )
    counts = {(a, b): n for a, b, n in rows}
    total = sum(counts.values())
    got = {(r.craftsman_name, r.craftsman_email): r.est_orders for r in queries.approx_top_craftsmen(spark, sf001).collect()}
    for key, n in counts.items():
        if n >= 0.01 * total:
            assert key in got
        if n < 0.005 * total:
            assert key not in got
    assert all(abs(got[k] - counts[k]) <= 0.001 * total for k in got)


def test_approx_spend_deciles_rank_error(spark, sf001):
    report = queries.customer_report(spark, sf001)
    spend = defaultdict(list)
    for r in report.select("report_period", "customer_money").collect():
        spend[r.report_period].append(r.customer_money)
    got = queries.approx_spend_deciles(spark, sf001).collect()
    assert {(r.report_period, r.decile) for r in got} == {(p, q) for p in spend for q in range(1, 10)}
    for r in got:
        values = spend[r.report_period]
        n = len(values)
        assert r.spend_at in values
        target = r.decile * n / 10
        error = abs(sum(v <= r.spend_at for v in values) - target)
        # A run of tied values can jump over the allowed window; then no value meets the bound
        # and the closest-ranked value is the best answer.
        best = min(abs(sum(v <= x for v in values) - target) for x in set(values))
        assert error <= max(0.01 * n + 1, best) + 1e-9
