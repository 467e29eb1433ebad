"""Source and warehouse quality checks run before or beside a load."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import KNOWN_STATUSES
from martwright.plans.store import Store
from martwright.plans.warehouse import Star, facts_with_natural_keys, is_valid, reject_invalid_records, valid_records
from martwright.schemas import CRAFTSMAN_KEY, CUSTOMER_KEY, FACT_NATURAL_KEY, RECORD_COLUMNS
from martwright.sources.assemble import tagged_sources, union_all_sources, union_sources
from martwright.sources.tables import SourceTables

SOURCES = ("wide", "catalog", "normalized", "external")
ORPHAN_COLUMNS = ["order_id", "updated_at", "craftsman_id", "product_id", "customer_id"]


def _orphans(orders: DataFrame, partner: DataFrame, keys: list[str], table: str, missing: str) -> DataFrame:
    rows = orders.select(*ORPHAN_COLUMNS).distinct()
    lost = rows.join(partner.select(*keys).distinct(), keys, "left_anti")
    return lost.select(F.lit(table).alias("source_table"), *ORPHAN_COLUMNS, F.lit(missing).alias("missing"))


def orphan_source_orders(src: SourceTables) -> DataFrame:
    """Distinct order rows the source joins drop, one row per missing partner."""
    parts = [
        _orphans(src.master_orders, src.master_products, ["craftsman_id", "product_id"], "master_orders", "catalogue"),
        _orphans(src.shop_orders, src.shop_craftsmen, ["craftsman_id"], "shop_orders", "craftsman"),
        _orphans(src.shop_orders, src.shop_customers, ["customer_id"], "shop_orders", "customer"),
        _orphans(src.ext_orders, src.ext_customers, ["customer_id"], "ext_orders", "customer"),
    ]
    return reduce(DataFrame.unionByName, parts)


QUARANTINE = "quarantine"


def _quarantined(store: Store, table: str, rows: DataFrame) -> DataFrame:
    snap = store.begin(QUARANTINE)
    written = snap.write(table, rows)
    store.commit(snap)
    return written


def quarantine_orphans(store: Store, src: SourceTables) -> DataFrame:
    """Write the orphaned order rows to a quarantine snapshot of the store and return them from it."""
    return _quarantined(store, "orphan_source_orders", orphan_source_orders(src))


def quarantine_rejects(store: Store, src: SourceTables) -> DataFrame:
    """Write the distinct records with an incomplete natural key to a quarantine snapshot and return them from it."""
    return _quarantined(store, "invalid_records", reject_invalid_records(union_all_sources(src)).distinct())


def source_quality_profile(src: SourceTables) -> DataFrame:
    """Rows, nulls and exact distinct non-null values for every column of every source table.

    Each table is unpivoted to (column, value) once and grouped, so the distinct counts of all
    columns come from one shuffle per table instead of one per column.
    """
    parts = []
    for table, df in src.as_dict().items():
        cols = df.columns
        totals = df.agg(
            F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        nulls = totals.select(
            "row_count",
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])).alias("x"),
        ).select("row_count", "x.column_name", "x.null_count")
        cells = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("x")
        ).select("x.column_name", "x.value")
        distinct = (
            cells.where(F.col("value").isNotNull())
            .distinct()
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("distinct_count"))
        )
        profile = nulls.join(distinct, "column_name", "left").select(
            F.lit(table).alias("table_name"),
            "column_name",
            F.col("row_count").cast("long"),
            F.col("null_count").cast("long"),
            F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
        )
        parts.append(profile)
    return reduce(DataFrame.unionByName, parts)


def cross_source_duplicates(src: SourceTables) -> DataFrame:
    """Fact keys reached by more than one (source, order id) among valid assembled rows.

    Equal records collapse first, with one bit for each source that has them, so every source is read once.
    They are dealt out by fact key before that, so that no later step has to move them again.
    """
    source = F.coalesce(*[F.when(F.col("source") == name, F.lit(1 << i)) for i, name in enumerate(SOURCES)])
    rows = valid_records(tagged_sources(src)).repartition(*FACT_NATURAL_KEY)
    records = rows.groupBy(*RECORD_COLUMNS).agg(F.bit_or(source).alias("_sources"))
    per_key = records.groupBy(*FACT_NATURAL_KEY).agg(
        F.bit_count(F.bit_or("_sources")).cast("long").alias("n_sources"),
        F.countDistinct("order_id").alias("n_order_ids"),
        F.count(F.lit(1)).alias("n_records"),
        F.max(F.col("order_id").isNull().cast("int")).alias("_no_id"),
    )
    return per_key.where((F.col("n_sources") > 1) | (F.col("n_order_ids") + F.col("_no_id") > 1)).drop("_no_id")


def status_anomalies(star: Star) -> DataFrame:
    """One row per fact and each life-cycle rule it breaks; only these facts are joined to their names."""
    status = F.col("order_status")
    completed = F.col("order_completion_date")
    known = status.isin(*KNOWN_STATUSES)
    checks = [
        ("null_status", status.isNull()),
        ("unknown_status", status.isNotNull() & ~known),
        ("completed_before_created", completed < F.col("order_created_date")),
        ("completion_not_done", completed.isNotNull() & ~F.coalesce(status == "done", F.lit(False))),
        ("done_without_completion", (status == "done") & completed.isNull()),
    ]
    flags = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    broken = star.f_order.withColumn("_broken", flags).where(F.size("_broken") > 0)
    return facts_with_natural_keys(replace(star, f_order=broken)).select(
        *FACT_NATURAL_KEY, "order_completion_date", "order_status", F.explode("_broken").alias("anomaly")
    )


def distinct_party_versions(records: DataFrame) -> DataFrame:
    """Distinct (kind, name, address, birthday, email) of customers and craftsmen among valid records."""
    valid = valid_records(records)

    def versions(kind: str, prefix: str) -> DataFrame:
        return valid.select(
            F.lit(kind).alias("kind"),
            F.col(f"{prefix}_name").alias("name"),
            F.col(f"{prefix}_address").alias("address"),
            F.col(f"{prefix}_birthday").alias("birthday"),
            F.col(f"{prefix}_email").alias("email"),
        )

    return versions("customer", "customer").unionByName(versions("craftsman", "craftsman")).distinct()


def natural_key_conflicts(records: DataFrame) -> DataFrame:
    """Natural keys that arrive with more than one attribute set in one load."""
    valid = valid_records(records)
    price_text = F.format_number(F.col("product_price"), 2)
    specs = [
        ("customer", [F.col(c) for c in CUSTOMER_KEY], ["customer_address", "customer_birthday"]),
        ("craftsman", [F.col(c) for c in CRAFTSMAN_KEY], ["craftsman_address", "craftsman_birthday"]),
        ("product", [F.col("product_name"), F.col("product_description"), F.regexp_replace(price_text, ",", "")], ["product_type"]),
    ]
    parts = []
    for kind, key, attrs in specs:
        versions = valid.select(F.array(*key).alias("natural_key"), *attrs).distinct()
        conflicts = versions.groupBy("natural_key").agg(F.count(F.lit(1)).alias("n_variants")).where(F.col("n_variants") > 1)
        parts.append(conflicts.select(F.lit(kind).alias("kind"), "natural_key", "n_variants"))
    return reduce(DataFrame.unionByName, parts)


def product_price_versions(records: DataFrame, star: Star) -> DataFrame:
    """Products (name and description) sold under more than one price, with their facts."""
    valid = valid_records(records)
    name = ["product_name", "product_description"]
    prices = valid.select(*name, "product_price").distinct().groupBy(*name).agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.min("product_price").alias("min_price"),
        F.max("product_price").alias("max_price"),
    )
    facts = (
        star.f_order.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(star.d_product.select("product_id", *name), "product_id")
        .groupBy(*name)
        .agg(F.sum("n").cast("long").alias("n_facts"))
    )
    return (
        prices.where(F.col("n_prices") > 1)
        .join(facts, name, "left")
        .select(*name, "n_prices", "min_price", "max_price", F.coalesce(F.col("n_facts"), F.lit(0)).alias("n_facts"))
    )


def source_contribution(src: SourceTables) -> DataFrame:
    """Per source system and creation month: rows, valid rows and distinct fact keys among them."""
    tagged = tagged_sources(src).withColumn("report_period", F.date_format("order_created_date", "yyyy-MM"))
    tagged = tagged.withColumn("_valid", is_valid())
    per_key = tagged.groupBy("source", "report_period", "_valid", *FACT_NATURAL_KEY).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_key.groupBy("source", "report_period").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.sum(F.when(F.col("_valid"), F.col("n")).otherwise(0)).cast("long").alias("n_valid"),
        F.count_if(F.col("_valid")).alias("n_facts"),
    )

