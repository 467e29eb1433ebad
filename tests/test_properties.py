"""Property: after any sequence of loads and refreshes, the stored mart equals the report
computed from scratch on the same warehouse, and customer-month ids never change."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martwright.plans import refresh, report, warehouse
from martwright.plans.store import Store
from martwright.schemas import REPORT_COLUMNS
from tests.test_edge_cases import KIM, sources, wide

# Made-up people and products for the test.
CUSTOMERS = [
    (1, "Ann", "1 Oak St", dt.date(1990, 1, 1), "ann@example.com"),
    (2, "Bob", None, None, "bob@example.com"),
    (3, "Cy", "3 Ash St", dt.date(2000, 2, 29), "cy@example.com"),
]
LEE = (2, "Lee", "5 Loom Rd", dt.date(1975, 4, 4), "lee@example.com")
PRODUCTS = [
    (1, "Bowl", "clay bowl", "ceramics", Decimal("60.00")),
    (2, "Scarf", "wool scarf", None, Decimal("45.50")),
    (3, "Mug", "clay mug", "Ceramics", Decimal("100.00")),
]
STATUSES = ["created", "in progress", "delivery", "done", None, "cancelled", "done "]

order = st.tuples(
    st.integers(0, 2),  # customer
    st.integers(0, 1),  # craftsman
    st.integers(0, 2),  # product
    st.integers(0, 80),  # created, days after 2022-01-01
    st.one_of(st.none(), st.integers(-3, 20)),  # completion offset
    st.sampled_from(STATUSES),
    st.integers(0, 2),  # load in which the order first appears
)


def _rows(orders, upto):
    out = []
    for i, (cu, cr, pr, created, done, status, first) in enumerate(orders):
        if first > upto:
            continue
        day = dt.date(2022, 1, 1) + dt.timedelta(days=created)
        completed = None if done is None else day + dt.timedelta(days=done)
        # Later loads may carry a newer status for an order.
        status_now = "done" if upto > first and status != "done" and i % 2 else status
        out.append(wide(i, day, completed, status_now, customer=CUSTOMERS[cu], product=PRODUCTS[pr], craftsman=[KIM, LEE][cr]))
    return out


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(order, min_size=1, max_size=25))
def test_incremental_mart_equals_full_report(spark, tmp_path, orders):
    store = Store(spark, str(tmp_path / uuid.uuid4().hex))
    ids: dict = {}
    for load in range(3):
        warehouse.load_warehouse(store, sources(spark, _rows(orders, load)), dt.datetime(2022, 6, 1 + load))
        refresh.refresh_mart(store)
        mart = refresh.read_mart(store)
        full = report.customer_report(warehouse.read_star(store))
        assert sorted(map(tuple, mart.select(*REPORT_COLUMNS).collect()), key=repr) == sorted(
            map(tuple, full.collect()), key=repr
        )
        now = {(r.customer_id, r.report_period): r.id for r in mart.collect()}
        assert len(set(now.values())) == len(now)
        assert all(now[k] == v for k, v in ids.items())
        ids = now
