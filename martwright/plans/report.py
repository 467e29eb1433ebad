"""The monthly report per customer (or per craftsman) over the warehouse.

Plan shape: facts are joined to products only (price and category are all the metrics need), then
aggregated per party and month with partial aggregation on the map side. The party's own
attributes are joined after aggregation, to one row per party and month, so the heavily skewed
party keys (one wholesale customer holds a tenth of all orders) never drive a join of raw facts.
Favourites are counted per party and item and reduced with an aggregate, not a window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import (
    duration_days,
    mean_half_up,
    month_label,
    platform_revenue,
    status_count,
)
from martwright.operators.ranking import tied_top, top_per_group
from martwright.plans.warehouse import Star
from martwright.schemas import (
    CRAFTSMAN_KEY,
    CRAFTSMAN_REPORT,
    CUSTOMER_KEY,
    MEDIAN_DAYS,
    MONEY,
    PRODUCT_KEY,
    REPORT,
    TOTAL_MONEY,
    cast_to_schema,
)

STATUS_COLUMNS = {
    "created": "count_order_created",
    "in progress": "count_order_in_progress",
    "delivery": "count_order_delivery",
    "done": "count_order_done",
}
METRIC_COLUMNS = [
    "platform_money",
    "count_order",
    "avg_price_order",
    "median_time_order_completed",
    *STATUS_COLUMNS.values(),
    "count_order_not_done",
]


def derive_line_columns(df: DataFrame) -> DataFrame:
    """Completion days (null while open, negative allowed) and the creation month label."""
    return df.withColumns(
        {
            "duration_days": duration_days("order_completion_date", "order_created_date"),
            "report_period": month_label("order_created_date"),
        }
    )


def priced_facts(star: Star, facts: DataFrame | None = None) -> DataFrame:
    """Facts with the price and category of their product, plus days and month: all the metrics read."""
    products = star.d_product.select("product_id", "product_type", "product_price")
    return derive_line_columns((star.f_order if facts is None else facts).join(products, "product_id"))


def order_lines(star: Star) -> DataFrame:
    """Each fact joined to its customer, craftsman and product, with days and month derived."""
    lines = (
        star.f_order.join(star.d_customer.drop("load_dttm"), "customer_id")
        .join(star.d_craftsman.drop("load_dttm"), "craftsman_id")
        .join(star.d_product.drop("load_dttm"), "product_id")
    )
    return derive_line_columns(lines)


def monthly_aggregates(lines: DataFrame, group: list[str], money_col: str = "customer_money") -> DataFrame:
    """Spend, revenue, counts, mean price, median days and status counts per ``group``."""
    status = F.col("order_status")
    aggregated = lines.groupBy(*group).agg(
        F.sum("product_price").alias("_money"),
        F.count("order_id").alias("count_order"),
        F.median("duration_days").alias("_median"),
        *[status_count(status, s).alias(name) for s, name in STATUS_COLUMNS.items()],
        F.count_if(status != F.lit("done")).alias("count_order_not_done"),
    )
    money = F.col("_money")
    return aggregated.select(
        *group,
        money.cast(MONEY).alias(money_col),
        platform_revenue(money).alias("platform_money"),
        "count_order",
        mean_half_up(money, F.col("count_order")).alias("avg_price_order"),
        F.col("_median").cast(MEDIAN_DAYS).alias("median_time_order_completed"),
        *STATUS_COLUMNS.values(),
        "count_order_not_done",
    )


def item_frequency(lines: DataFrame, group: list[str], item: list[str]) -> DataFrame:
    """Orders per group and item over all months; rows with a null item give no count."""
    present = lines
    for c in item:
        present = present.where(F.col(c).isNotNull())
    return present.groupBy(*group, *item).agg(F.count(F.lit(1)).alias("n_orders"))


def favourites(lines: DataFrame, group: list[str], item: str, alias: str) -> DataFrame:
    """The most frequent non-null ``item`` per group, ties to the smallest value."""
    return top_per_group(item_frequency(lines, group, [item]), group, [item], "n_orders").select(
        *group, F.col(item).alias(alias)
    )


@dataclass(frozen=True)
class PartyRole:
    """Which side of an order a report is about, and which side is its favourite partner."""

    party_id: str
    dimension: str
    attributes: list[str]
    money_col: str
    partner_id: str
    partner_alias: str


CUSTOMER_ROLE = PartyRole(
    "customer_id",
    "d_customer",
    ["customer_name", "customer_address", "customer_birthday", "customer_email"],
    "customer_money",
    "craftsman_id",
    "top_craftsman",
)
CRAFTSMAN_ROLE = PartyRole(
    "craftsman_id",
    "d_craftsman",
    ["craftsman_name", "craftsman_address", "craftsman_birthday", "craftsman_email"],
    "craftsman_money",
    "customer_id",
    "top_customer",
)


def party_report(star: Star, role: PartyRole, top_scope: str = "party", facts: DataFrame | None = None) -> DataFrame:
    """The monthly report for one side of the orders.

    ``top_scope="party"`` picks favourites over the party's whole history, ``"month"`` within
    each report month. ``facts`` may restrict the fact rows (for instance to changed customers);
    it defaults to all facts. The favourite partner is counted from the facts alone, without the
    product join that spend and categories need.
    """
    if top_scope not in ("party", "month"):
        raise ValueError("top_scope must be 'party' or 'month'")
    facts = star.f_order if facts is None else facts
    lines = priced_facts(star, facts)
    key = [role.party_id, "report_period"]
    fav_key = [role.party_id] if top_scope == "party" else key
    metrics = monthly_aggregates(lines, key, role.money_col)
    category = favourites(lines, fav_key, "product_type", "top_product_category")
    partner_lines = facts if top_scope == "party" else derive_line_columns(facts)
    partner = favourites(partner_lines, fav_key, role.partner_id, role.partner_alias)
    attributes = getattr(star, role.dimension).select(role.party_id, *role.attributes)
    # Attributes come last, so that they aren't moved along with every month. They are merged, never collected on the
    # driver: compressed files make the planner take all parties for a small table.
    return (
        metrics.join(category, fav_key, "left")
        .join(partner, fav_key, "left")
        .join(attributes.hint("merge"), role.party_id)
    )


def customer_report(star: Star, top_scope: str = "customer", facts: DataFrame | None = None) -> DataFrame:
    """One row per customer and month, in the mart's 18 columns (no ``id``)."""
    scope = "party" if top_scope == "customer" else top_scope
    return cast_to_schema(party_report(star, CUSTOMER_ROLE, scope, facts), REPORT)


def craftsman_report(star: Star, top_scope: str = "craftsman", facts: DataFrame | None = None) -> DataFrame:
    """The same report keyed by craftsman: earnings, favourite category and favourite customer."""
    scope = "party" if top_scope == "craftsman" else top_scope
    return cast_to_schema(party_report(star, CRAFTSMAN_ROLE, scope, facts), CRAFTSMAN_REPORT)


def monthly_metrics(star: Star) -> DataFrame:
    """Per customer natural key and month: the report's metrics without favourites."""
    metrics = monthly_aggregates(priced_facts(star), ["customer_id", "report_period"])
    names = star.d_customer.select("customer_id", *CUSTOMER_KEY)
    return metrics.join(names, "customer_id").select(*CUSTOMER_KEY, "report_period", "customer_money", *METRIC_COLUMNS)


def category_frequency(star: Star) -> DataFrame:
    """Orders per customer and non-null category over the whole history."""
    counts = item_frequency(priced_facts(star), ["customer_id"], ["product_type"])
    names = star.d_customer.select("customer_id", *CUSTOMER_KEY)
    return counts.join(names, "customer_id").select(*CUSTOMER_KEY, "product_type", "n_orders")


def craftsman_frequency(star: Star) -> DataFrame:
    """Orders per customer and craftsman over the whole history."""
    counts = item_frequency(star.f_order, ["customer_id"], ["craftsman_id"])
    return (
        counts.join(star.d_customer.select("customer_id", *CUSTOMER_KEY), "customer_id")
        .join(star.d_craftsman.select("craftsman_id", *CRAFTSMAN_KEY), "craftsman_id")
        .select(*CUSTOMER_KEY, *CRAFTSMAN_KEY, "n_orders")
    )


def tied_top_categories(star: Star) -> DataFrame:
    """Every category tied for a customer's highest order count."""
    return tied_top(category_frequency(star), CUSTOMER_KEY, "n_orders")


def favourite_category(star: Star) -> DataFrame:
    """One category per customer: most orders, ties to the smallest name."""
    return top_per_group(category_frequency(star), CUSTOMER_KEY, ["product_type"], "n_orders")


def favourite_craftsman(star: Star) -> DataFrame:
    """One craftsman per customer with the most of the customer's orders, ties to the smallest key."""
    counts = item_frequency(star.f_order, ["customer_id"], ["craftsman_id"])
    best = top_per_group(counts, ["customer_id"], ["craftsman_id"], "n_orders")
    return (
        best.join(star.d_customer.select("customer_id", *CUSTOMER_KEY), "customer_id")
        .join(star.d_craftsman.select("craftsman_id", *CRAFTSMAN_KEY), "craftsman_id")
        .select(*CUSTOMER_KEY, *CRAFTSMAN_KEY, "n_orders")
    )


def order_lines_by_natural_key(star: Star) -> DataFrame:
    """Order lines with the fact's natural key columns, as published to consumers."""
    return order_lines(star).select(
        *CUSTOMER_KEY,
        *CRAFTSMAN_KEY,
        *PRODUCT_KEY,
        "order_created_date",
        "product_type",
        "order_completion_date",
        "order_status",
        "duration_days",
        "report_period",
    )


def sum_money(col: str | Column) -> Column:
    """A sum of prices that cannot overflow the report's money type."""
    return F.sum(col).cast(TOTAL_MONEY)



def sort_by_period(report: DataFrame) -> DataFrame:
    """Report rows in month order, then by customer: the order in which new mart rows are numbered."""
    return report.orderBy("report_period", "customer_id")
