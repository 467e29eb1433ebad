"""Named jobs over a folder of source tables, each a function of ``(spark, source_dir)``.

Every job that reads "the warehouse" loads the eight tables under ``source_dir`` with the load
job into a snapshot store under the session's shared work folder. The loaded warehouse is reused
by later jobs of the same session while the folder holds the same files, as a team would load once
and then run its reports.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.plans import analytics, history, identities, marketing, quality, refresh, reorder, report
from martwright.plans.store import Store
from martwright.plans.warehouse import (
    Star,
    fact_versions,
    facts_with_natural_keys,
    load_warehouse,
    read_star,
    valid_records,
)
from martwright.plans.warehouse import resolve_keys as resolve_natural_keys
from martwright.schemas import CUSTOMER_KEY, FACT_NATURAL_KEY, ORDER_TABLES
from martwright.session import new_work_dir
from martwright.sources import assemble
from martwright.sources.assemble import union_sources
from martwright.sources.tables import SourceTables, empty_sources, scan_sources

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Loaded:
    store: Store
    star: Star


_LOADED: dict[tuple[str, str], tuple[frozenset[str], str]] = {}


def loaded_warehouse(spark: SparkSession, source_dir: str) -> Loaded:
    """The warehouse loaded from ``source_dir``, read back from its snapshot while the source files are the same."""
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
    sources = scan_sources(spark, source_dir)
    files = frozenset(file for table in sources.as_dict().values() for file in table.inputFiles())
    known, root = _LOADED.get(key, (None, None))
    if known == files:
        store = Store(spark, root)
        star = read_star(store)
        if star is not None:
            return Loaded(store, star)
    store = Store(spark, new_work_dir(spark, "warehouse"))
    result = load_warehouse(store, sources, _now())
    _LOADED[key] = (files, store.root)
    return Loaded(store, result.star)


def star_of(spark: SparkSession, source_dir: str) -> Star:
    return loaded_warehouse(spark, source_dir).star


# --- the report -------------------------------------------------------------------------------


def customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and month: spend, revenue, counts, median days, favourite category and craftsman."""
    return report.customer_report(star_of(spark, source_dir))


def customer_report_monthly_favourites(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer report with favourites chosen within each month."""
    return report.customer_report(star_of(spark, source_dir), top_scope="month")


def craftsman_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly report keyed by craftsman."""
    return report.craftsman_report(star_of(spark, source_dir))


def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact with its parties and product, completion days and report month."""
    return report.order_lines_by_natural_key(star_of(spark, source_dir))


def monthly_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.monthly_metrics(star_of(spark, source_dir))


def category_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.category_frequency(star_of(spark, source_dir))


def craftsman_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.craftsman_frequency(star_of(spark, source_dir))


def tied_top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.tied_top_categories(star_of(spark, source_dir))


def favourite_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.favourite_category(star_of(spark, source_dir))


def favourite_craftsman(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.favourite_craftsman(star_of(spark, source_dir))


# --- the warehouse ----------------------------------------------------------------------------


def warehouse_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per fact after a load: natural keys, created and completion dates, status."""
    star = star_of(spark, source_dir)
    return facts_with_natural_keys(star).select(*FACT_NATURAL_KEY, "order_completion_date", "order_status")


def resolve_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct fact versions of the valid records with their three dimension keys."""
    loaded = loaded_warehouse(spark, source_dir)
    star = loaded.star
    versions = fact_versions(valid_records(union_sources(scan_sources(spark, source_dir))))
    return resolve_natural_keys(versions, star.d_customer, star.d_craftsman, star.d_product).select(
        *FACT_NATURAL_KEY, "customer_id", "craftsman_id", "product_id", "order_completion_date", "order_status"
    )


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys handed out by a first load into an empty dimension."""
    return star_of(spark, source_dir).d_customer.select(*CUSTOMER_KEY, "customer_id")


def check_mart_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Broken mart rules of the customer report; no row means it may be written."""
    return refresh.check_mart_constraints(customer_report(spark, source_dir))


def rebuild_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all tables into a new warehouse, reset mart and log, refresh once; the stored mart."""
    store = Store(spark, new_work_dir(spark, "rebuild"))
    load_warehouse(store, scan_sources(spark, source_dir), _now())
    refresh.rebuild_mart(store)
    return refresh.read_mart(store)


def integrate_external_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the three legacy systems, then merge the external system alone into that warehouse."""
    store = Store(spark, new_work_dir(spark, "integrate"))
    sources = scan_sources(spark, source_dir)
    empty = empty_sources(spark)
    legacy = sources.with_tables(ext_orders=empty.ext_orders, ext_customers=empty.ext_customers)
    external = empty.with_tables(ext_orders=sources.ext_orders, ext_customers=sources.ext_customers)
    first_load = _now()
    load_warehouse(store, legacy, first_load)
    second = load_warehouse(store, external, first_load + dt.timedelta(seconds=1))
    reached = (
        valid_records(union_sources(external)).select(*FACT_NATURAL_KEY).distinct().withColumn("_ext", F.lit(True))
    )
    facts = facts_with_natural_keys(second.star).select(*FACT_NATURAL_KEY, "order_completion_date", "order_status")
    return facts.join(reached, FACT_NATURAL_KEY, "left").select(
        *FACT_NATURAL_KEY,
        "order_completion_date",
        "order_status",
        F.when(F.col("_ext"), F.lit("external")).otherwise(F.lit("legacy")).alias("values_from"),
    )


# --- sources ----------------------------------------------------------------------------------


def conform_wide_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return assemble.conform_wide_source(scan_sources(spark, source_dir))


def assemble_catalog_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return assemble.assemble_catalog_source(scan_sources(spark, source_dir))


def assemble_normalized_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return assemble.assemble_normalized_source(scan_sources(spark, source_dir))


def assemble_external_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return assemble.assemble_external_source(scan_sources(spark, source_dir))


def union_sources_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct order records of the four systems."""
    return union_sources(scan_sources(spark, source_dir))


def reject_invalid_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records with an incomplete natural key, written to a quarantine table and read back."""
    store = Store(spark, new_work_dir(spark, "quarantine"))
    return quality.quarantine_rejects(store, scan_sources(spark, source_dir))


def orphan_source_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows the source joins would drop, written to a quarantine table and read back."""
    store = Store(spark, new_work_dir(spark, "quarantine"))
    return quality.quarantine_orphans(store, scan_sources(spark, source_dir))


def source_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.source_quality_profile(scan_sources(spark, source_dir))


def cross_source_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.cross_source_duplicates(scan_sources(spark, source_dir))


def source_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.source_contribution(scan_sources(spark, source_dir))


def distinct_party_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.distinct_party_versions(union_sources(scan_sources(spark, source_dir)))


def natural_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.natural_key_conflicts(union_sources(scan_sources(spark, source_dir)))


def product_price_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    records = union_sources(scan_sources(spark, source_dir))
    return quality.product_price_versions(records, star_of(spark, source_dir))


def status_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.status_anomalies(star_of(spark, source_dir))


# --- analyses ---------------------------------------------------------------------------------


def top_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_customers_by_month(customer_report(spark, source_dir))


def platform_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.platform_revenue_by_month(customer_report(spark, source_dir))


def status_counts_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.status_counts_by_month(star_of(spark, source_dir))


def customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_lifetime_summary(star_of(spark, source_dir))


def category_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_sales_by_month(star_of(spark, source_dir))


def craftsman_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.craftsman_sales_by_month(star_of(spark, source_dir))


def open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The backlog on the last day any order table was updated (the end of the data)."""
    return analytics.open_order_backlog(star_of(spark, source_dir), last_update_date(scan_sources(spark, source_dir)))


def completion_time_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.completion_time_by_category(star_of(spark, source_dir))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.repeat_purchase_rate(star_of(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_cohort_retention(star_of(spark, source_dir))


def category_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_pair_affinity(star_of(spark, source_dir))


def age_band_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.age_band_spend(star_of(spark, source_dir))


def craftsman_customer_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.craftsman_customer_reach(star_of(spark, source_dir))


def approx_median_completion(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_median_completion(star_of(spark, source_dir))


def approx_active_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_active_customers_by_month(star_of(spark, source_dir))


def approx_top_craftsmen(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_top_craftsmen(star_of(spark, source_dir))


def approx_spend_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_spend_deciles(customer_report(spark, source_dir))


def next_month_spend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's expected spend in the month after the last reported one."""
    return marketing.next_month_spend_forecast(customer_report(spark, source_dir))


def craftsman_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five new craftsmen per customer, popular in the customer's favourite category."""
    return marketing.craftsman_recommendations(star_of(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loyalty segments by spend, frequency, recency and favourite category."""
    return marketing.customer_segments(star_of(spark, source_dir))


def reorder_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each customer was to order again within three months, at two dates.

    The outcome of the first is known; how well its scores met it is logged.
    """
    star = star_of(spark, source_dir)
    scores = reorder.score_customers(star)
    quality = reorder.reorder_quality(star, scores, reorder.SCORE_DATES[0]).first()
    log.info("reorder likelihood at %s: %s", reorder.SCORE_DATES[0], quality.asDict())
    return scores


def merge_customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who differ only by letter case or outer white space, with the orders of the person they are."""
    return identities.merge_customer_identities(star_of(spark, source_dir))


# --- how the warehouse came to be -------------------------------------------------------------


def report_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each month's report said after every monthly load."""
    return history.report_restatements(scan_sources(spark, source_dir))


def trace_source_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact that each source order row ended in, or why it has none."""
    return history.trace_source_orders(scan_sources(spark, source_dir))


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each customer lived over time, by the addresses on their orders."""
    return history.customer_address_history(scan_sources(spark, source_dir))


def completion_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per craftsman the estimated share of orders completed within so many days."""
    return history.completion_survival(order_lines(spark, source_dir))


def last_update_date(sources: SourceTables) -> dt.date:
    """The date of the latest ``updated_at`` in the four order tables: where the data ends."""
    latest = None
    for name in ORDER_TABLES:
        part = getattr(sources, name).select("updated_at")
        latest = part if latest is None else latest.unionByName(part)
    value = latest.agg(F.max("updated_at")).first()[0]
    return value.date() if value is not None else dt.date.today()


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)
