"""Two loads and refreshes of the hand-worked case, value by value."""

from __future__ import annotations

from pyspark.sql import functions as F

from martwright.plans import refresh, report, warehouse
from martwright.plans.store import Store
from martwright.schemas import REPORT_COLUMNS
from tests import golden


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_two_loads_and_refreshes(spark, work_root):
    store = Store(spark, work_root)
    first = warehouse.load_warehouse(store, golden.build_sources(spark, golden.FIRST_ORDERS), golden.FIRST_LOAD)
    assert first.star.f_order.count() == 7
    assert first.star.d_customer.count() == 2
    assert first.star.d_product.count() == 3
    assert _rows(first.star.d_customer, ["customer_id", "customer_name"]) == [(1, "Ann"), (2, "Bob")]

    r1 = refresh.refresh_mart(store)
    assert golden.mart_tuples(r1.mart) == golden.FIRST_MART
    assert r1.touched == 2

    sources2 = golden.build_sources(spark, golden.SECOND_ORDERS, moved=True, stamp=golden.SECOND_LOAD)
    second = warehouse.load_warehouse(store, sources2, golden.SECOND_LOAD)
    assert second.star.f_order.count() == 10
    r2 = refresh.refresh_mart(store)
    assert r2.touched == 2  # Ann and Cy; Bob's rows are carried over
    assert golden.mart_tuples(r2.mart) == golden.SECOND_MART
    addresses = {r.customer_id: r.customer_address for r in r2.mart.collect()}
    assert addresses[1] == "9 Pine St"

    log = refresh.read_log(store)
    assert sorted(r.load_dttm for r in log.collect()) == [golden.FIRST_LOAD, golden.SECOND_LOAD]
    assert sorted(r.id for r in log.collect()) == [1, 2]

    # A third refresh with no new load changes nothing and logs nothing.
    r3 = refresh.refresh_mart(store)
    assert r3.mark is None
    assert refresh.read_log(store).count() == 2
    assert golden.mart_tuples(refresh.read_mart(store)) == golden.SECOND_MART

    # The incremental mart equals the report computed from scratch on the same warehouse.
    full = report.customer_report(warehouse.read_star(store))
    assert _rows(refresh.read_mart(store), REPORT_COLUMNS) == _rows(full, REPORT_COLUMNS)


def test_repeated_load_changes_nothing(spark, work_root):
    store = Store(spark, work_root)
    sources = golden.build_sources(spark, golden.FIRST_ORDERS)
    first = warehouse.load_warehouse(store, sources, golden.FIRST_LOAD)
    before = {n: _rows(t, t.columns) for n, t in first.star.as_dict().items()}
    second = warehouse.load_warehouse(store, sources, golden.SECOND_LOAD)
    after = {n: _rows(t, t.columns) for n, t in second.star.as_dict().items()}
    assert before == after
    stamps = second.star.f_order.agg(F.max("load_dttm")).first()[0]
    assert stamps == golden.FIRST_LOAD


def test_interrupted_refresh_recovers(spark, work_root):
    store = Store(spark, work_root)
    warehouse.load_warehouse(store, golden.build_sources(spark, golden.FIRST_ORDERS), golden.FIRST_LOAD)
    refresh.refresh_mart(store)
    sources2 = golden.build_sources(spark, golden.SECOND_ORDERS, moved=True, stamp=golden.SECOND_LOAD)
    warehouse.load_warehouse(store, sources2, golden.SECOND_LOAD)
    stopped = refresh.refresh_mart_snapshot(store)  # the mart is published, the log row is not
    assert stopped.mark == golden.SECOND_LOAD
    assert refresh.read_log(store).count() == 1
    refresh.refresh_mart(store)
    assert golden.mart_tuples(refresh.read_mart(store)) == golden.SECOND_MART
    assert refresh.read_log(store).count() == 2


def test_load_time_must_advance(spark, work_root):
    import pytest

    store = Store(spark, work_root)
    sources = golden.build_sources(spark, golden.FIRST_ORDERS)
    warehouse.load_warehouse(store, sources, golden.FIRST_LOAD)
    with pytest.raises(ValueError):
        warehouse.load_warehouse(store, sources, golden.FIRST_LOAD)
