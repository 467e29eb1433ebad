"""Customers that the warehouse keeps apart although only letter case or outer white space differs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.plans.warehouse import Star
from martwright.schemas import CUSTOMER_KEY, TOTAL_MONEY


def normal_form(text: Column | str) -> Column:
    """``text`` in lower case without white space at either end, both as Unicode defines them."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+\z", ""))


def merge_customer_identities(star: Star) -> DataFrame:
    """Each customer with a fact, who stands for the person, and the person's orders and spend.

    Facts of one person that agree in craftsman, product and creation date are one order. The person's first
    customer by name and email stands for all. Only customers that others are merged into or from can have such
    facts in common, but all are counted the same way.
    """
    key = [normal_form(c).alias(f"_{c}") for c in CUSTOMER_KEY]
    buyers = star.d_customer.join(star.f_order.select("customer_id").distinct(), "customer_id", "left_semi").select("customer_id", *CUSTOMER_KEY, *key)
    same = [f"_{c}" for c in CUSTOMER_KEY]
    persons = buyers.groupBy(*same).agg(F.min(F.struct(*CUSTOMER_KEY, "customer_id")).alias("master"), F.count(F.lit(1)).alias("n_identities"))
    members = buyers.join(persons, same).select("customer_id", *CUSTOMER_KEY, "master", "n_identities")
    # Only the few merged customers take part in this join, and each large customer's facts stay where they are read.
    merged = members.where(F.col("customer_id") != F.col("master.customer_id")).select("customer_id", F.col("master.customer_id").alias("_master"))
    facts = star.f_order.join(merged, "customer_id", "left").select(
        F.coalesce("_master", "customer_id").alias("master_id"), "craftsman_id", "product_id", "order_created_date"
    )
    prices = star.d_product.select("product_id", "product_price")
    totals = (
        facts.distinct()
        .groupBy("master_id", "product_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(prices, "product_id")
        .groupBy("master_id")
        .agg(F.sum("n").alias("merged_orders"), F.sum(F.col("n") * F.col("product_price")).cast(TOTAL_MONEY).alias("merged_money"))
    )
    return members.join(totals, F.col("master.customer_id") == F.col("master_id")).select(
        *CUSTOMER_KEY,
        F.col("master.customer_name").alias("master_name"),
        F.col("master.customer_email").alias("master_email"),
        "n_identities",
        "merged_orders",
        "merged_money",
    )
