"""Edge cases of the load and the refresh on small built rows.

All names, addresses and emails are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martwright.plans import refresh, report, warehouse
from martwright.plans.store import Store
from martwright.schemas import SOURCE_SCHEMAS
from martwright.sources.tables import SourceTables

D = dt.date
T1 = dt.datetime(2022, 3, 1)
T2 = dt.datetime(2022, 4, 1)
KIM = (1, "Kim", "4 Kiln Rd", D(1970, 3, 3), "kim@example.com")
BOWL = (1, "Bowl", "clay bowl", "ceramics", Decimal("60.00"))
MUG = (2, "Mug", "clay mug", "ceramics", Decimal("100.00"))
ANN = (1, "Ann", "1 Oak St", D(1990, 1, 1), "ann@example.com")
BOB = (2, "Bob", "2 Elm St", D(1985, 5, 5), "bob@example.com")


def wide(order_id, created, completed, status, customer=ANN, product=BOWL, craftsman=KIM):
    return (order_id, created, completed, status, *craftsman, *product, *customer, dt.datetime(2022, 2, 1))


def sources(spark, wide_rows=(), shop_orders=(), shop_customers=()) -> SourceTables:
    tables = {name: [] for name in SOURCE_SCHEMAS}
    tables["wide_orders"] = list(wide_rows)
    tables["shop_orders"] = list(shop_orders)
    tables["shop_customers"] = list(shop_customers)
    tables["shop_craftsmen"] = [KIM]
    return SourceTables(**{n: spark.createDataFrame(r, SOURCE_SCHEMAS[n]) for n, r in tables.items()})


def load(spark, root, rows, ts=T1, **kw):
    store = Store(spark, root)
    return store, warehouse.load_warehouse(store, sources(spark, rows, **kw), ts)


def test_null_email_is_rejected_and_yields_no_fact(spark, work_root):
    nameless = (3, "Cy", "3 Ash St", D(2000, 2, 29), None)
    _, res = load(spark, work_root, [wide(1, D(2022, 1, 5), None, "created"), wide(2, D(2022, 1, 6), None, "created", customer=nameless)])
    assert res.star.f_order.count() == 1
    rejects = res.rejects.collect()
    assert len(rejects) == 1 and rejects[0].missing == ["customer_email"]


def test_null_and_unknown_statuses(spark, work_root):
    rows = [
        wide(1, D(2022, 1, 5), None, None),
        wide(2, D(2022, 1, 6), D(2022, 1, 9), "delivery"),  # completion set but not done: in the median
        wide(3, D(2022, 1, 7), None, "cancelled"),
        wide(4, D(2022, 1, 8), D(2022, 1, 10), "done"),
    ]
    _, res = load(spark, work_root, rows)
    r = report.customer_report(res.star).first()
    assert r.count_order == 4
    assert (r.count_order_created, r.count_order_in_progress, r.count_order_delivery, r.count_order_done) == (0, 0, 1, 1)
    assert r.count_order_not_done == 2  # delivery and cancelled; the null status counts in neither
    assert r.median_time_order_completed == Decimal("2.5")


def test_same_order_under_two_ids_is_one_fact(spark, work_root):
    _, res = load(spark, work_root, [wide(1, D(2022, 1, 5), None, "created"), wide(99, D(2022, 1, 5), None, "created")])
    assert res.star.f_order.count() == 1


def test_conflicting_fact_versions_pick_latest_completion(spark, work_root):
    rows = [
        wide(1, D(2022, 1, 5), None, "delivery"),
        wide(2, D(2022, 1, 5), D(2022, 1, 9), "done"),
        wide(3, D(2022, 1, 5), D(2022, 1, 7), "done"),
    ]
    _, res = load(spark, work_root, rows)
    fact = res.star.f_order.first()
    assert (fact.order_completion_date, fact.order_status) == (D(2022, 1, 9), "done")


def test_orphan_order_is_dropped_by_its_source_join(spark, work_root):
    shop = [(7, D(2022, 1, 5), None, "created", *BOWL, 1, 42, dt.datetime(2022, 2, 1))]
    _, res = load(spark, work_root, [], shop_orders=shop, shop_customers=[ANN])
    assert res.star.f_order.count() == 0


def test_two_addresses_in_one_load_pick_deterministically(spark, work_root):
    moved = (1, "Ann", "0 Bay St", D(1990, 1, 1), "ann@example.com")
    _, res = load(spark, work_root, [wide(1, D(2022, 1, 5), None, "created"), wide(2, D(2022, 1, 6), None, "created", customer=moved)])
    assert [r.customer_address for r in res.star.d_customer.collect()] == ["0 Bay St"]


def test_new_price_makes_a_new_product_and_fact(spark, work_root):
    repriced = (1, "Bowl", "clay bowl", "ceramics", Decimal("65.00"))
    _, res = load(spark, work_root, [wide(1, D(2022, 1, 5), None, "created"), wide(1, D(2022, 1, 5), None, "created", product=repriced)])
    assert res.star.d_product.count() == 2 and res.star.f_order.count() == 2


def test_tables_without_changes_keep_their_folder(spark, work_root):
    store, _ = load(spark, work_root, [wide(1, D(2022, 1, 5), None, "created")])
    first = store.latest(warehouse.WAREHOUSE)
    later = warehouse.load_warehouse(store, sources(spark, [wide(1, D(2022, 1, 5), D(2022, 1, 9), "done")]), T2)
    reopened = Store(spark, work_root)
    same = {t: store.location(first, t) == store.location(reopened.latest(warehouse.WAREHOUSE), t) for t in later.star.as_dict()}
    assert same == {"d_customer": True, "d_craftsman": True, "d_product": True, "f_order": False}
    assert [(r.order_status, r.load_dttm) for r in warehouse.read_star(reopened).f_order.collect()] == [("done", T2)]
    assert warehouse.last_change(reopened) == T2


def test_removed_order_stays_and_late_order_keeps_month_id(spark, work_root):
    store, _ = load(spark, work_root, [wide(1, D(2022, 1, 5), None, "created"), wide(2, D(2022, 2, 5), None, "created", customer=BOB)])
    first = {(r.customer_id, r.report_period): r.id for r in refresh.refresh_mart(store).mart.collect()}
    # Second load: order 1 is gone from the source; a late order for January arrives.
    warehouse.load_warehouse(store, sources(spark, [wide(2, D(2022, 2, 5), None, "created", customer=BOB), wide(3, D(2022, 1, 20), None, "created", product=MUG)]), T2)
    result = refresh.refresh_mart(store)
    mart = {(r.customer_id, r.report_period): r for r in result.mart.collect()}
    assert warehouse.read_star(store).f_order.count() == 3
    assert mart[(1, "2022-01")].id == first[(1, "2022-01")]
    assert mart[(1, "2022-01")].count_order == 2
    assert result.touched == 1  # only Ann: Bob's order was resent unchanged


def test_category_change_recomputes_every_buyer(spark, work_root):
    rows = [wide(1, D(2022, 1, 5), None, "created"), wide(2, D(2022, 1, 6), None, "created", customer=BOB)]
    store, _ = load(spark, work_root, rows)
    refresh.refresh_mart(store)
    recoloured = (1, "Bowl", "clay bowl", "pottery", Decimal("60.00"))
    rows2 = [wide(1, D(2022, 1, 5), None, "created", product=recoloured), wide(2, D(2022, 1, 6), None, "created", customer=BOB, product=recoloured)]
    warehouse.load_warehouse(store, sources(spark, rows2), T2)
    result = refresh.refresh_mart(store)
    assert result.touched == 2
    assert {r.top_product_category for r in result.mart.collect()} == {"pottery"}


def test_empty_sources_give_empty_mart_and_no_log(spark, work_root):
    store, _ = load(spark, work_root, [])
    result = refresh.refresh_mart(store)
    assert result.mark is None and result.mart.count() == 0
    assert refresh.read_log(store).count() == 0


def test_report_does_not_depend_on_partitioning(spark, work_root):
    rows = [wide(i, D(2022, 1 + i % 3, 1 + i % 27), D(2022, 4, 1) if i % 2 else None, "done" if i % 2 else "created",
                 customer=ANN if i % 3 else BOB, product=BOWL if i % 5 else MUG) for i in range(1, 60)]
    _, res = load(spark, work_root, rows)
    a = sorted(tuple(r) for r in report.customer_report(res.star).collect())
    shuffled = warehouse.Star(
        d_customer=res.star.d_customer.repartition(5),
        d_craftsman=res.star.d_craftsman,
        d_product=res.star.d_product.repartition(3),
        f_order=res.star.f_order.repartition(7, F.rand(1)),
    )
    b = sorted(tuple(r) for r in report.customer_report(shuffled).collect())
    assert a == b
