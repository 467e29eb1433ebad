"""How likely each customer is to order again within three months, learned from earlier quarters.

For each score date a logistic regression is trained on the same customers at earlier dates, each three months
before the next, whose outcome was known by then. Nothing after the score date is read.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.columns import date_literal
from martwright.plans.warehouse import Star
from martwright.schemas import CUSTOMER_KEY

SCORE_DATES = (dt.date(2023, 10, 1), dt.date(2024, 1, 1))
HORIZON_MONTHS = 3
#: Earlier dates to learn from: one year, so that each season counts once.
TRAINING_DATES = 4
#: Days before a date in which orders are counted.
RECENT_DAYS = (30, 91, 182, 365)


def _months_before(date: dt.date, months: int) -> dt.date:
    month = date.year * 12 + date.month - 1 - months
    return dt.date(month // 12, month % 12 + 1, date.day)


def customer_features(days: DataFrame, date: dt.date) -> DataFrame:
    """Per customer with an order before ``date``: how many, how recent and how regular, up to the day before.

    ``days`` holds customer_id, order_created_date and ``n`` orders. ``again`` says whether an order followed
    within the horizon; it is no feature.
    """
    age = F.datediff(date_literal(date), "order_created_date")
    past = age > 0
    until = date_literal(_months_before(date, -HORIZON_MONTHS))

    def orders(condition: Column) -> Column:
        return F.log1p(F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)))

    recent = [orders(past & (age <= d)).alias(f"orders_{d}") for d in RECENT_DAYS]
    return (
        days.where(F.col("order_created_date") < until)
        .groupBy("customer_id")
        .agg(
            orders(past).alias("orders"),
            F.log1p(F.min(F.when(past, age))).alias("last_order"),
            F.log1p(F.max(F.when(past, age))).alias("first_order"),
            *recent,
            F.max(F.when(~past, 1.0).otherwise(0.0)).alias("again"),
        )
        .where(F.col("last_order").isNotNull())
    )


def reorder_likelihood(star: Star, date: dt.date) -> DataFrame:
    """customer_id and reorder_probability of each customer with an order before ``date``.

    Without any earlier date to learn from, every customer has the probability 0.5.
    """
    days = star.f_order.where(F.col("order_created_date") < date_literal(date)).groupBy("customer_id", "order_created_date").agg(F.count(F.lit(1)).alias("n"))
    customers = customer_features(days, date).drop("again")
    earlier = [_months_before(date, HORIZON_MONTHS * k) for k in range(1, TRAINING_DATES + 1)]
    known = reduce(DataFrame.unionByName, [customer_features(days, d) for d in earlier]).persist()
    if known.isEmpty():
        known.unpersist()
        return customers.select("customer_id", F.lit(0.5).alias("reorder_probability"))
    inputs = [c for c in customers.columns if c != "customer_id"]
    steps = [VectorAssembler(inputCols=inputs, outputCol="features"), LogisticRegression(labelCol="again", regParam=0.001)]
    model = Pipeline(stages=steps).fit(known)
    known.unpersist()
    return model.transform(customers).select("customer_id", vector_to_array("probability")[1].alias("reorder_probability"))


def score_customers(star: Star, dates: tuple[dt.date, ...] = SCORE_DATES) -> DataFrame:
    """One row per score date and customer by natural key."""
    scores = reduce(DataFrame.unionByName, [reorder_likelihood(star, d).withColumn("score_date", date_literal(d)) for d in dates])
    return scores.join(star.d_customer.select("customer_id", *CUSTOMER_KEY), "customer_id").select("score_date", *CUSTOMER_KEY, "reorder_probability")


def reorder_quality(star: Star, scores: DataFrame, date: dt.date) -> DataFrame:
    """How good the scores of ``date`` were, once the facts show who ordered again.

    ``ranked_right``: the share of pairs of a customer who did and one who didn't in which the first had the higher
    probability, ties counting half. ``mean_probability`` should be near ``share_again``.
    """
    until = date_literal(_months_before(date, -HORIZON_MONTHS))
    again = star.f_order.where(F.col("order_created_date").between(date_literal(date), F.date_sub(until, 1))).select("customer_id").distinct()
    buyers = star.d_customer.join(again, "customer_id", "left_semi").select(*CUSTOMER_KEY, F.lit(1).alias("again"))
    scored = scores.where(F.col("score_date") == date_literal(date)).join(buyers, CUSTOMER_KEY, "left")
    # Customers with the same rounded probability are one row, so the ordering step has at most 10,001 rows.
    levels = scored.groupBy(F.round("reorder_probability", 4).alias("level")).agg(
        F.count("again").alias("yes"), F.count_if(F.col("again").isNull()).alias("no"), F.sum("reorder_probability").alias("total")
    )
    below = F.coalesce(F.sum("no").over(Window.orderBy("level").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pairs = levels.withColumn("right", F.col("yes") * (below + F.col("no") / 2))
    count = F.sum(F.col("yes") + F.col("no"))
    return pairs.agg(
        count.alias("customers"),
        F.try_divide(F.sum("right"), F.sum("yes") * F.sum("no")).alias("ranked_right"),
        F.try_divide(F.sum("total"), count).alias("mean_probability"),
        F.try_divide(F.sum("yes"), count).alias("share_again"),
    )
