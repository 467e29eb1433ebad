"""The stored craftsman report follows two loads, with a log of its own."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martwright.functions.columns import timestamp_literal
from martwright.plans import refresh, report
from martwright.plans.store import Store
from martwright.plans.warehouse import load_warehouse
from martwright.session import new_work_dir
from martwright.sources.tables import scan_sources

CUT = dt.datetime(2023, 7, 1)


def test_follows_loads_and_keeps_ids(spark, sf0001):
    store = Store(spark, new_work_dir(spark, "craftsmen"))
    sources = scan_sources(spark, sf0001)
    load_warehouse(store, sources.map_orders(lambda df: df.where(F.col("updated_at") < timestamp_literal(CUT))), CUT)
    before = refresh.refresh_mart(store, report=refresh.CRAFTSMEN).mart.collect()
    star = load_warehouse(store, sources, dt.datetime(2024, 4, 1)).star
    result = refresh.refresh_mart(store, report=refresh.CRAFTSMEN)
    assert refresh.refresh_mart(store, report=refresh.CRAFTSMEN).mark is None
    refresh.refresh_mart(store)

    mart = refresh.read_mart(store, refresh.CRAFTSMEN)
    ids = {(r.craftsman_id, r.report_period): r.id for r in mart.collect()}
    assert len(set(ids.values())) == len(ids) == mart.count()
    assert all(ids[r.craftsman_id, r.report_period] == r.id for r in before)
    full = sorted(map(repr, report.craftsman_report(star).collect()))
    assert sorted(map(repr, mart.drop("id").collect())) == full
    assert refresh.read_log(store, refresh.CRAFTSMEN).count() == 2
    assert refresh.read_log(store).count() == 1
    broken = refresh.read_violations(store, refresh.CRAFTSMEN)
    assert broken.select(F.sum(F.size("broken_rules"))).first()[0] == (sum(v[2] for v in result.violations) or None)
