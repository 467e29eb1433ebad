"""Forecast, recommendations and segments against brute-force versions on built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martwright.plans import marketing, warehouse
from martwright.plans.store import Store
from tests import golden


def test_forecast_equals_brute_force_weighted_mean(spark):
    rows = [
        (1, "a", "a@x", Decimal("100.00"), "2022-01"),
        (1, "a", "a@x", Decimal("50.00"), "2022-03"),
        (2, "b", "b@x", Decimal("10.00"), "2022-03"),
    ]
    report = spark.createDataFrame(
        rows, "customer_id long, customer_name string, customer_email string, customer_money decimal(15,2), report_period string"
    )
    got = {r.customer_id: r for r in marketing.next_month_spend_forecast(report, decay=0.5).collect()}
    # customer 1: months Jan, Feb (empty), Mar with weights 0.25, 0.5, 1
    expected_1 = (100 * 0.25 + 0 * 0.5 + 50 * 1) / (0.25 + 0.5 + 1)
    assert got[1].forecast_spend == Decimal(str(round(expected_1, 2)))
    assert got[1].forecast_period == "2022-04" and got[1].months_observed == 3 and got[1].active_months == 2
    assert got[2].forecast_spend == Decimal("10.00") and got[2].last_month_spend == Decimal("10.00")


def _star(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    sources = golden.build_sources(spark, golden.SECOND_ORDERS, moved=True, stamp=golden.SECOND_LOAD)
    return warehouse.load_warehouse(store, sources, dt.datetime(2022, 4, 1)).star


def test_recommendations_equal_brute_force(spark, tmp_path):
    star = _star(spark, tmp_path)
    facts = star.f_order.join(star.d_product, "product_id").select("customer_id", "craftsman_id", "product_type").collect()
    buyers: dict[tuple, set] = {}
    per_customer: dict[int, list] = {}
    for f in facts:
        buyers.setdefault((f.product_type, f.craftsman_id), set()).add(f.customer_id)
        per_customer.setdefault(f.customer_id, []).append(f)
    expected = {}
    for cid, fs in per_customer.items():
        counts: dict[str, int] = {}
        for f in fs:
            counts[f.product_type] = counts.get(f.product_type, 0) + 1
        fav = min(counts, key=lambda c: (-counts[c], c))
        used = {f.craftsman_id for f in fs}
        ranked = sorted(((-len(b), k) for (c, k), b in buyers.items() if c == fav))
        expected[cid] = [k for _, k in ranked if k not in used][:5]
    got: dict[int, list] = {}
    for r in marketing.craftsman_recommendations(star).orderBy("customer_id", "rec_rank").collect():
        got.setdefault(r.customer_id, []).append(r.craftsman_id)
    assert got == {c: ks for c, ks in expected.items() if ks}


def test_segments_assign_nearest_centre(spark, tmp_path):
    import numpy as np
    from pyspark.ml.functions import vector_to_array

    star = _star(spark, tmp_path)
    seg = {r.customer_id: r for r in marketing.customer_segments(star, k=2, seed=3).collect()}
    assert set(seg) == {1, 2, 3}
    model, features = marketing.segment_model(star, k=2, seed=3)
    centres = np.array(model.stages[-1].clusterCenters())
    vectors = model.transform(features).select("customer_id", vector_to_array("features").alias("f")).collect()
    for row in vectors:
        distances = np.sqrt(((centres - np.array(row.f)) ** 2).sum(axis=1))
        assert seg[row.customer_id].segment == int(distances.argmin())
        assert abs(seg[row.customer_id].distance_to_centre - distances.min()) < 1e-9
    again = {r.customer_id: r.segment for r in marketing.customer_segments(star, k=2, seed=3).collect()}
    assert again == {c: r.segment for c, r in seg.items()}
