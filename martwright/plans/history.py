"""How the warehouse came to hold what it holds: past states, origins of facts, and former addresses.

The warehouse keeps only the current values. These jobs go back to the order rows of the sources, which say when
they were last changed, and work out the rest from the load's own rules.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.columns import date_literal, micros, month_label
from martwright.operators.merge import pick_first, sort_key
from martwright.plans.warehouse import FACT_VERSION_ORDER, is_valid, valid_records
from martwright.schemas import CUSTOMER_KEY, FACT_NATURAL_KEY, ORDER_TABLES, TOTAL_MONEY
from martwright.sources.assemble import assembled_sources, union_all_sources
from martwright.sources.tables import SourceTables

FIRST_LOAD = dt.date(2021, 2, 1)
LAST_LOAD = dt.date(2024, 4, 1)


def report_restatements(sources: SourceTables, first: dt.date = FIRST_LOAD, last: dt.date = LAST_LOAD) -> DataFrame:
    """Orders, spend and finished orders of each month as reported after each monthly load.

    Loads run on the first day of each month from ``first`` to ``last``; each sees the order rows changed before it. A
    record therefore matters from one load on. Per fact, the best version so far is a running minimum over the loads
    that brought new ones, so all past states follow from one pass. Only the loads where a fact appears or
    changes between done and not done leave a mark in its month; their running sums are the report.
    """
    seen = F.greatest(F.add_months(F.trunc("updated_at", "month"), 1), date_literal(first))
    records = valid_records(union_all_sources(sources, ["updated_at"])).withColumn("load_date", seen).where(F.col("load_date") <= date_literal(last))
    versions = pick_first(records, [*FACT_NATURAL_KEY, "load_date"], FACT_VERSION_ORDER, ["order_completion_date", "order_status"])
    loads = Window.partitionBy(*FACT_NATURAL_KEY).orderBy("load_date")
    best = F.min(F.struct(*sort_key(versions, FACT_VERSION_ORDER), "order_status")).over(loads)
    states = versions.withColumn("done", F.coalesce(best["order_status"] == "done", F.lit(False)).cast("long")).withColumn("before", F.lag("done").over(loads))
    new = F.col("before").isNull()
    changes = states.groupBy(month_label("order_created_date").alias("report_period"), "load_date").agg(
        F.count_if(new).alias("orders"),
        F.sum(F.when(new, F.col("product_price"))).alias("money"),
        F.sum(F.col("done") - F.coalesce("before", F.lit(0))).alias("done"),
    )
    # One row per month of orders and load date: a few thousand in all, however large the sources.
    months = changes.groupBy("report_period").agg(F.min("load_date").alias("start"))
    grid = months.select("report_period", F.explode(F.sequence("start", date_literal(last), F.expr("interval 1 month"))).alias("load_date"))
    so_far = Window.partitionBy("report_period").orderBy("load_date")
    return grid.join(changes, ["report_period", "load_date"], "left").select(
        "load_date",
        "report_period",
        F.sum("orders").over(so_far).alias("count_order"),
        F.sum("money").over(so_far).cast(TOTAL_MONEY).alias("customer_money"),
        F.sum("done").over(so_far).alias("count_order_done"),
    )


def trace_source_orders(sources: SourceTables) -> DataFrame:
    """Where each distinct row of the order tables ended: its fact, or why it has none.

    ``orphaned`` rows have no catalogue, craftsman or customer row to join, ``rejected`` ones an incomplete natural key.
    ``loaded`` rows agree with their fact, which took other values than a ``superseded`` row.
    """
    row = ["order_id", "updated_at"]
    rows = sources.map_orders(lambda df: df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_copies")))
    origin = ["source_table", *row, "n_copies"]
    records, orphans = [], []
    for table, assembled in zip(ORDER_TABLES, assembled_sources(rows, ["updated_at", "n_copies"]).values()):
        found = assembled.select(F.lit(table).alias("source_table"), *row, "n_copies", *FACT_NATURAL_KEY, "order_completion_date", "order_status")
        records.append(found)
        if table != "wide_orders":
            named = getattr(rows, table).select(F.lit(table).alias("source_table"), *row, "n_copies")
            orphans.append(named.join(found.select(*row), row, "left_anti"))
    # Repeated rows of a party table repeat their orders. Dealt out by fact, the records need no other
    # shuffle to drop these repeats and to be compared; rejected ones share no key with valid ones.
    found = reduce(DataFrame.unionByName, records).repartition(*FACT_NATURAL_KEY).distinct()
    version = F.struct(*sort_key(found, FACT_VERSION_ORDER))
    won = F.min(version).over(Window.partitionBy(*FACT_NATURAL_KEY)) == version
    outcome = F.when(~is_valid(), "rejected").when(won, "loaded").otherwise("superseded")
    traced = found.select(*origin, outcome.alias("outcome"), *[F.when(is_valid(), F.col(c)).alias(c) for c in FACT_NATURAL_KEY])
    no_fact = [F.lit(None).cast(found.schema[c].dataType).alias(c) for c in FACT_NATURAL_KEY]
    orphaned = reduce(DataFrame.unionByName, orphans).select(*origin, F.lit("orphaned").alias("outcome"), *no_fact)
    return traced.unionByName(orphaned)


def customer_address_history(sources: SourceTables) -> DataFrame:
    """Each customer's addresses with the days from which and until which they held, by the orders that carry them.

    A day's address is that of its most recently changed row, ties to the smallest address. An address holds
    until the day before the next different one; the last has no end.
    """
    address = ["customer_address"]
    rows = sources.wide_orders.select(*CUSTOMER_KEY, *address, "order_created_date", "updated_at").unionByName(
        sources.master_orders.select(*CUSTOMER_KEY, *address, "order_created_date", "updated_at")
    )
    known = rows.where(is_valid([*CUSTOMER_KEY, *address, "order_created_date"])).withColumn("age", -micros("updated_at"))
    days = pick_first(known, [*CUSTOMER_KEY, "order_created_date"], [("age", "asc"), ("customer_address", "asc")], address)
    # A customer has at most one row per day here, so even the largest fits a task many times over.
    in_time = Window.partitionBy(*CUSTOMER_KEY).orderBy("order_created_date")
    moves = days.withColumn("before", F.lag("customer_address").over(in_time)).where(F.col("before").isNull() | (F.col("before") != F.col("customer_address")))
    until = F.date_sub(F.lead("order_created_date").over(in_time), 1)
    return moves.select(*CUSTOMER_KEY, *address, F.col("order_created_date").alias("valid_from"), until.alias("valid_to"))


def completion_survival(lines: DataFrame, last_day: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Per craftsman the estimated share of orders that is completed within so many days (Kaplan-Meier).

    ``lines`` are order lines. Unfinished orders in a known status count as not completed within the days from their
    creation to ``last_day``; others without a completion date are left out.
    """
    craftsman = ["craftsman_name", "craftsman_email"]
    completed = F.col("order_completion_date").isNotNull()
    waiting = F.col("order_status").isin("created", "in progress", "delivery")
    days = F.datediff(F.coalesce("order_completion_date", date_literal(last_day)), "order_created_date")
    counted = (
        lines.where(completed | waiting)
        .groupBy(*craftsman, days.alias("days"))
        .agg(F.count_if(completed).alias("n_completed"), F.count(F.lit(1)).alias("n"))
    )
    # At most one row per craftsman and number of days from here on.
    at_least = Window.partitionBy(*craftsman).orderBy(F.desc("days"))
    up_to = Window.partitionBy(*craftsman).orderBy("days")
    at_risk = counted.withColumn("n_at_risk", F.sum("n").over(at_least)).where(F.col("n_completed") > 0)
    open_share = F.product(1 - F.col("n_completed") / F.col("n_at_risk")).over(up_to)
    return at_risk.select(*craftsman, "days", "n_completed", "n_at_risk", (1 - open_share).alias("share_completed"))
