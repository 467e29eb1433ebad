"""A hand-worked case: ten orders over two loads, spread across the four source shapes.

All people, addresses and emails are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from martwright.schemas import SOURCE_SCHEMAS
from martwright.sources.tables import SourceTables

D = dt.date
CUSTOMERS = {
    1: ("Ann", "1 Oak St", D(1990, 1, 1), "ann@example.com"),
    2: ("Bob", "2 Elm St", D(1985, 5, 5), "bob@example.com"),
    3: ("Cy", "3 Ash St", D(2000, 2, 29), "cy@example.com"),
}
CRAFTSMEN = {
    1: ("Kim", "4 Kiln Rd", D(1970, 3, 3), "kim@example.com"),
    2: ("Lee", "5 Loom Rd", D(1975, 4, 4), "lee@example.com"),
}
PRODUCTS = {
    1: ("Bowl", "clay bowl", "ceramics", Decimal("60.00")),
    2: ("Mug", "clay mug", "ceramics", Decimal("100.00")),
    3: ("Scarf", "wool scarf", "clothes", Decimal("45.00")),
}
# (order id, sources, customer, craftsman, product, created, completed, status)
FIRST_ORDERS = [
    (1, ("wide", "external"), 1, 1, 2, D(2022, 1, 5), D(2022, 1, 8), "done"),
    (2, ("catalog",), 1, 2, 3, D(2022, 1, 10), D(2022, 1, 14), "done"),
    (3, ("normalized",), 1, 1, 1, D(2022, 1, 20), None, "delivery"),
    (4, ("external",), 1, 2, 3, D(2022, 2, 2), None, "in progress"),
    (5, ("external",), 2, 2, 3, D(2022, 1, 31), D(2022, 2, 2), "done"),
    (6, ("wide",), 2, 1, 2, D(2022, 1, 15), None, "created"),
    (7, ("normalized",), 1, 1, 2, D(2022, 2, 10), None, "created"),
]
SECOND_ORDERS = [
    (o if o[0] != 3 else (3, ("normalized",), 1, 1, 1, D(2022, 1, 20), D(2022, 1, 30), "done")) for o in FIRST_ORDERS
] + [
    (8, ("catalog",), 1, 2, 3, D(2022, 3, 3), None, "created"),
    (9, ("wide",), 1, 2, 3, D(2022, 3, 4), D(2022, 3, 5), "done"),
    (10, ("external",), 3, 1, 1, D(2022, 3, 7), None, "cancelled"),
]
FIRST_LOAD = dt.datetime(2022, 3, 1)
SECOND_LOAD = dt.datetime(2022, 4, 1)


def _customer(cid: int, moved: bool):
    name, address, birthday, email = CUSTOMERS[cid]
    if moved and cid == 1:
        address = "9 Pine St"
    return (cid, name, address, birthday, email)


def build_sources(spark: SparkSession, orders, moved: bool = False, stamp: dt.datetime = FIRST_LOAD) -> SourceTables:
    """Place each order in the shapes of its source systems."""
    rows = {name: [] for name in SOURCE_SCHEMAS}
    updated = stamp - dt.timedelta(days=1)
    for oid, sources, cu, cr, pr, created, completed, status in orders:
        order = (oid, created, completed, status)
        craft = (cr, *CRAFTSMEN[cr])
        pname, pdesc, ptype, price = PRODUCTS[pr]
        prod = (pr, pname, pdesc, ptype, price)
        cust = _customer(cu, moved)
        for source in sources:
            if source == "wide":
                rows["wide_orders"].append((*order, *craft, *prod, *cust, updated))
            elif source == "catalog":
                rows["master_orders"].append((*order, cr, pr, *cust, updated))
                if (*craft, *prod) not in rows["master_products"]:
                    rows["master_products"].append((*craft, *prod))
            elif source == "normalized":
                rows["shop_orders"].append((*order, *prod, cr, cu, updated))
            else:
                rows["ext_orders"].append((*order, *craft, *prod, cu, updated))
    rows["shop_craftsmen"] = [(cid, *CRAFTSMEN[cid]) for cid in CRAFTSMEN]
    rows["shop_customers"] = [_customer(cid, moved) for cid in (1, 2)]
    rows["ext_customers"] = [_customer(cid, moved) for cid in CUSTOMERS]
    return SourceTables(**{name: spark.createDataFrame(r, SOURCE_SCHEMAS[name]) for name, r in rows.items()})


# Expected mart rows: id, customer, period, money, platform, orders, average, median, category,
# craftsman, created / in progress / delivery / done / not done.
FIRST_MART = [
    (1, 1, "2022-01", "205.00", 21, 3, "68.33", "3.5", "ceramics", 1, (0, 0, 1, 2, 1)),
    (2, 2, "2022-01", "145.00", 15, 2, "72.50", "2.0", "ceramics", 1, (1, 0, 0, 1, 1)),
    (3, 1, "2022-02", "145.00", 15, 2, "72.50", None, "ceramics", 1, (1, 1, 0, 0, 2)),
]
SECOND_MART = [
    (1, 1, "2022-01", "205.00", 21, 3, "68.33", "4.0", "clothes", 2, (0, 0, 0, 3, 0)),
    (2, 2, "2022-01", "145.00", 15, 2, "72.50", "2.0", "ceramics", 1, (1, 0, 0, 1, 1)),
    (3, 1, "2022-02", "145.00", 15, 2, "72.50", None, "clothes", 2, (1, 1, 0, 0, 2)),
    (4, 1, "2022-03", "90.00", 9, 2, "45.00", "1.0", "clothes", 2, (1, 0, 0, 1, 1)),
    (5, 3, "2022-03", "60.00", 6, 1, "60.00", None, "ceramics", 1, (0, 0, 0, 0, 1)),
]


def mart_tuples(mart) -> list[tuple]:
    out = []
    for r in mart.orderBy("id").collect():
        median = None if r.median_time_order_completed is None else str(r.median_time_order_completed)
        out.append(
            (
                r.id,
                r.customer_id,
                r.report_period,
                str(r.customer_money),
                r.platform_money,
                r.count_order,
                str(r.avg_price_order),
                median,
                r.top_product_category,
                r.top_craftsman,
                (
                    r.count_order_created,
                    r.count_order_in_progress,
                    r.count_order_delivery,
                    r.count_order_done,
                    r.count_order_not_done,
                ),
            )
        )
    return out
