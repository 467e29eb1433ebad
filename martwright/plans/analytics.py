"""Marketing and operations analyses over the warehouse and the customer report.

Every aggregate is first computed on surrogate keys, where one heavy customer or craftsman is
reduced on the map side, and natural keys or attributes are attached to the (much smaller)
aggregated result. Distinct counts are two-level group-bys rather than ``countDistinct`` over
raw facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.columns import age_band, months_between_periods, platform_revenue
from martwright.plans.report import priced_facts
from martwright.plans.warehouse import Star
from martwright.schemas import CRAFTSMAN_KEY, CUSTOMER_KEY, MEDIAN_DAYS, MONEY, TOTAL_MONEY
from martwright.session import checkpoint_root


def _customer_names(star: Star) -> DataFrame:
    return star.d_customer.select("customer_id", *CUSTOMER_KEY)


def _craftsman_names(star: Star) -> DataFrame:
    return star.d_craftsman.select("craftsman_id", *CRAFTSMAN_KEY)


def top_customers_by_month(report: DataFrame, top: int = 10) -> DataFrame:
    """Customers ranked by spend within each month, keeping ranks up to ``top`` with ties.

    The rank filter lets Spark keep only each month's leaders per partition before the shuffle.
    """
    w = Window.partitionBy("report_period").orderBy(F.col("customer_money").desc())
    return (
        report.select("report_period", *CUSTOMER_KEY, "customer_money")
        .withColumn("spend_rank", F.rank().over(w))
        .where(F.col("spend_rank") <= top)
        .select("report_period", *CUSTOMER_KEY, "customer_money", F.col("spend_rank").cast("int"))
    )


def platform_revenue_by_month(report: DataFrame) -> DataFrame:
    """Marketplace totals per month, rolled up from the customer report rows."""
    return report.groupBy("report_period").agg(
        F.sum("customer_money").cast(TOTAL_MONEY).alias("customer_money"),
        F.sum("platform_money").cast("long").alias("platform_money"),
        F.sum("count_order").cast("long").alias("count_order"),
        F.count(F.lit(1)).alias("active_customers"),
    )


def status_counts_by_month(star: Star) -> DataFrame:
    """Orders and their value per month and exact status; a null status is its own group."""
    return priced_facts(star).groupBy("report_period", "order_status").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("product_price").cast(TOTAL_MONEY).alias("value")
    )


def customer_lifetime_summary(star: Star) -> DataFrame:
    """Each customer's whole history: spend, orders, finished orders, first and last month, active months."""
    monthly = priced_facts(star).groupBy("customer_id", "report_period").agg(
        F.sum("product_price").alias("money"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("order_status") == "done").alias("done"),
    )
    life = monthly.groupBy("customer_id").agg(
        F.sum("money").cast(TOTAL_MONEY).alias("total_money"),
        F.sum("n").cast("long").alias("n_orders"),
        F.sum("done").cast("long").alias("n_done"),
        F.min("report_period").alias("first_period"),
        F.max("report_period").alias("last_period"),
        F.count(F.lit(1)).alias("active_months"),
    )
    return life.join(_customer_names(star), "customer_id").select(
        *CUSTOMER_KEY, "total_money", "n_orders", "n_done", "first_period", "last_period", "active_months"
    )


def category_sales_by_month(star: Star) -> DataFrame:
    """Orders, revenue and distinct buyers per month and category (null category its own group)."""
    per_buyer = priced_facts(star).groupBy("report_period", "product_type", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("product_price").alias("money")
    )
    return per_buyer.groupBy("report_period", "product_type").agg(
        F.sum("n").cast("long").alias("n_orders"),
        F.sum("money").cast(TOTAL_MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("n_customers"),
    )


def craftsman_sales_by_month(star: Star) -> DataFrame:
    """Orders, revenue, platform revenue and distinct buyers per craftsman and month."""
    per_buyer = priced_facts(star).groupBy("craftsman_id", "report_period", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("product_price").alias("money")
    )
    monthly = per_buyer.groupBy("craftsman_id", "report_period").agg(
        F.sum("n").cast("long").alias("n_orders"),
        F.sum("money").alias("_revenue"),
        F.count(F.lit(1)).alias("n_customers"),
    )
    return monthly.join(_craftsman_names(star), "craftsman_id").select(
        *CRAFTSMAN_KEY,
        "report_period",
        "n_orders",
        F.col("_revenue").cast(TOTAL_MONEY).alias("revenue"),
        platform_revenue(F.col("_revenue")).alias("platform_money"),
        "n_customers",
    )


def backlog_age_band(age_days) -> F.Column:
    return (
        F.when(age_days <= 30, F.lit("0-30"))
        .when(age_days <= 90, F.lit("31-90"))
        .when(age_days <= 365, F.lit("91-365"))
        .otherwise(F.lit(">365"))
    )


def open_order_backlog(star: Star, as_of: dt.date) -> DataFrame:
    """Unfinished orders (status not exactly ``done``, null included) by status and age on ``as_of``."""
    open_orders = priced_facts(star).where(~F.coalesce(F.col("order_status") == "done", F.lit(False)))
    age = F.datediff(F.lit(as_of), F.col("order_created_date"))
    return (
        open_orders.withColumn("age_band", backlog_age_band(age))
        .groupBy("order_status", "age_band")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sum("product_price").cast(TOTAL_MONEY).alias("value"),
            F.min("order_created_date").alias("oldest_created"),
        )
    )


def completion_time_by_category(star: Star) -> DataFrame:
    """Median completion days per category and month over completed, categorised orders."""
    done = priced_facts(star).where(F.col("duration_days").isNotNull() & F.col("product_type").isNotNull())
    return done.groupBy("product_type", "report_period").agg(
        F.count(F.lit(1)).alias("n_completed"), F.median("duration_days").cast(MEDIAN_DAYS).alias("median_days")
    )


def _active_months(star: Star) -> DataFrame:
    """Distinct (customer, month) pairs with a fact, and each customer's first month."""
    months = star.f_order.select("customer_id", F.date_format("order_created_date", "yyyy-MM").alias("report_period"))
    active = months.distinct()
    first = active.groupBy("customer_id").agg(F.min("report_period").alias("first_period"))
    return active.join(first, "customer_id")


def repeat_purchase_rate(star: Star) -> DataFrame:
    """Per month: buyers, buyers who had bought in an earlier month, and their share."""
    active = _active_months(star)
    return (
        active.groupBy("report_period")
        .agg(
            F.count(F.lit(1)).alias("active"),
            F.count_if(F.col("report_period") > F.col("first_period")).alias("returning"),
        )
        .withColumn("rate", F.col("returning") / F.col("active"))
    )


def customer_cohort_retention(star: Star) -> DataFrame:
    """Customers grouped by first month; how many buy in each later month."""
    active = _active_months(star).withColumn(
        "months_since", months_between_periods(F.col("report_period"), F.col("first_period")).cast("int")
    )
    retained = active.groupBy(F.col("first_period").alias("cohort_period"), "months_since").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = retained.where(F.col("months_since") == 0).select(
        "cohort_period", F.col("active_customers").alias("cohort_size")
    )
    return retained.join(sizes, "cohort_period").select("cohort_period", "months_since", "active_customers", "cohort_size")


def age_band_spend(star: Star) -> DataFrame:
    """Spend, orders and buyers per month and the customer's age band on the order date."""
    # One row per customer and day before the join, so a customer with very many orders stays small in it.
    per_day = priced_facts(star).groupBy("report_period", "order_created_date", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("product_price").alias("money")
    )
    lines = per_day.join(star.d_customer.select("customer_id", "customer_birthday"), "customer_id")
    banded = lines.withColumn("age_band", age_band(F.col("customer_birthday"), F.col("order_created_date")))
    per_buyer = banded.groupBy("report_period", "age_band", "customer_id").agg(F.sum("n").alias("n"), F.sum("money").alias("money"))
    return per_buyer.groupBy("report_period", "age_band").agg(
        F.sum("n").cast("long").alias("n_orders"),
        F.sum("money").cast(TOTAL_MONEY).alias("spend"),
        F.count(F.lit(1)).alias("n_customers"),
    )


def craftsman_customer_reach(star: Star) -> DataFrame:
    """Per craftsman: distinct and repeat customers, and the share of revenue from the biggest one."""
    pairs = priced_facts(star).groupBy("craftsman_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("product_price").alias("money")
    )
    reach = pairs.groupBy("craftsman_id").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(F.col("n") >= 2).alias("repeat_customers"),
        F.max("money").alias("_top"),
        F.sum("money").alias("_total"),
    )
    share = F.when(F.col("_total") != 0, F.col("_top").cast("double") / F.col("_total").cast("double"))
    return reach.join(_craftsman_names(star), "craftsman_id").select(
        *CRAFTSMAN_KEY, "n_customers", "repeat_customers", share.alias("top_customer_share")
    )


def category_pair_affinity(star: Star, block: int = 256) -> DataFrame:
    """Customers who bought in both categories of each pair (a < b), with each category's buyers.

    No pairs are formed per customer. Categories are numbered in name order; each customer's
    set of category numbers is joined to their (customer, category a) rows, and one aggregate per
    category a counts, for every category b of a block, the buyers of a whose set holds b. The
    catalogue's categories are handled ``block`` at a time, so any number of them is covered.
    """
    spark = star.f_order.sparkSession
    bought = priced_facts(star).where(F.col("product_type").isNotNull()).select("customer_id", "product_type").distinct()
    categories = bought.select("product_type").distinct()
    numbered = categories.withColumn("idx", F.row_number().over(Window.orderBy("product_type")) - 1)
    indexed = bought.join(numbered, "product_type")
    sets = indexed.groupBy("customer_id").agg(F.collect_set("idx").alias("bought"))
    rows = indexed.join(sets, "customer_id").select(F.col("idx").alias("a"), "bought")
    n_categories = numbered.count()
    parts = []
    for start in range(0, n_categories, block):
        bs = list(range(start, min(start + block, n_categories)))
        counts = rows.groupBy("a").agg(
            *[F.count_if(F.array_contains("bought", F.lit(b))).alias(f"b{b}") for b in bs]
        )
        stacked = counts.select(
            "a", F.explode(F.array(*[F.struct(F.lit(b).alias("b"), F.col(f"b{b}").alias("n")) for b in bs])).alias("x")
        ).select("a", "x.b", "x.n")
        parts.append(stacked.where((F.col("a") < F.col("b")) & (F.col("n") > 0)))
    if not parts:
        return spark.createDataFrame([], "category_a string, category_b string, n_customers bigint, n_a bigint, n_b bigint")
    pairs = parts[0]
    for p in parts[1:]:
        pairs = pairs.unionByName(p)
    buyers = indexed.groupBy("idx").agg(F.count(F.lit(1)).alias("buyers"))
    names_a = numbered.select(F.col("idx").alias("a"), F.col("product_type").alias("category_a"))
    names_b = numbered.select(F.col("idx").alias("b"), F.col("product_type").alias("category_b"))
    return (
        pairs.join(names_a, "a")
        .join(names_b, "b")
        .join(buyers.select(F.col("idx").alias("a"), F.col("buyers").alias("n_a")), "a")
        .join(buyers.select(F.col("idx").alias("b"), F.col("buyers").alias("n_b")), "b")
        .select("category_a", "category_b", F.col("n").cast("long").alias("n_customers"), "n_a", "n_b")
    )


# --- approximate analyses ---------------------------------------------------------------------


def approx_median_completion(star: Star, accuracy: int = 10000) -> DataFrame:
    """Per customer and month, a completion-days value with rank error at most 1/accuracy."""
    lines = priced_facts(star)
    approx = lines.groupBy("customer_id", "report_period").agg(
        F.percentile_approx("duration_days", 0.5, accuracy).cast("int").alias("approx_median_days")
    )
    return approx.join(_customer_names(star), "customer_id").select(*CUSTOMER_KEY, "report_period", "approx_median_days")


def approx_active_customers_by_month(star: Star, rsd: float = 0.01) -> DataFrame:
    """Distinct buyers per month estimated with HyperLogLog++ (relative standard deviation ``rsd``)."""
    months = star.f_order.select("customer_id", F.date_format("order_created_date", "yyyy-MM").alias("report_period"))
    return months.groupBy("report_period").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("est_customers")
    )


def approx_top_craftsmen(star: Star, share: float = 0.01) -> DataFrame:
    """Craftsmen with at least ``share`` of all facts, with their order counts, in one scan.

    The facts are read once, into per-craftsman counts combined on the map side; those counts
    are checkpointed, and the total and the threshold come from them, not from the facts.
    Counts are exact, within any error bound.
    """
    checkpoint_root(star.f_order.sparkSession)
    counts = star.f_order.groupBy("craftsman_id").agg(F.count(F.lit(1)).alias("est_orders")).checkpoint(eager=True)
    total = counts.agg(F.sum("est_orders")).first()[0] or 0
    heavy = counts.where(F.col("est_orders") >= F.lit(share * total))
    return heavy.join(_craftsman_names(star), "craftsman_id").select(*CRAFTSMAN_KEY, "est_orders")


def approx_spend_deciles(report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of customer spend per month from the report rows.

    ``percentile_approx`` gives, per month and decile, the first value whose rank reaches the
    target; when a run of tied values straddles the target, the largest value below the run can
    be closer in rank. One more aggregate over the report rows joined to their month's nine
    candidates (a small side: nine rows per month) counts both ranks and keeps the closer value.
    """
    qs = [q / 10 for q in range(1, 10)]
    per_month = report.groupBy("report_period").agg(
        F.percentile_approx("customer_money", qs, accuracy).alias("spend"), F.count(F.lit(1)).alias("n")
    )
    candidates = per_month.select("report_period", "n", F.posexplode("spend").alias("pos", "value"))
    money = F.col("customer_money")
    ranks = (
        report.select("report_period", "customer_money")
        .join(candidates, "report_period")
        .groupBy("report_period", "pos", "value", "n")
        .agg(
            F.count_if(money <= F.col("value")).alias("le"),
            F.count_if(money < F.col("value")).alias("lt"),
            F.max(F.when(money < F.col("value"), money)).alias("below"),
        )
    )
    target = (F.col("pos") + 1) * F.col("n") / F.lit(10)
    closer_below = F.col("below").isNotNull() & (F.abs(F.col("lt") - target) < F.abs(F.col("le") - target))
    return ranks.select(
        "report_period",
        (F.col("pos") + 1).cast("int").alias("decile"),
        F.when(closer_below, F.col("below")).otherwise(F.col("value")).cast(MONEY).alias("spend_at"),
    )
