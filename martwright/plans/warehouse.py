"""The load job: four order systems into three dimensions and an order fact table.

Steps, each a Spark plan:

1. Assemble the four systems onto one record shape (staged for reuse).
2. Set aside the distinct records with a missing natural-key part as rejects.
3. Merge craftsmen, products and customers by natural key; new members get stable keys.
   The dimensions are written first, so that facts refer to fixed keys.
4. Swap natural keys for dimension keys, pick one version per fact key, and merge the facts.
5. Publish the four tables and the rejects together; the manifest row is written last. A table that the
   load doesn't change keeps its folder.

Each merge restamps only rows that it inserts or whose values change (``touch="changed"``), so a
repeated load with unchanged sources changes nothing and the report refresh finds no work.

The distinct records of all systems are not materialised: members and fact versions are picked
by ``min`` aggregates, which repeated rows cannot change, so the load skips the shuffle of every
record on all 19 columns and only the (small) reject set is deduplicated.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.merge import BROADCAST_IDS, UpsertResult, pick_first, upsert
from martwright.plans.store import Store
from martwright.schemas import (
    CRAFTSMAN_KEY,
    CUSTOMER_KEY,
    FACT_NATURAL_KEY,
    PRODUCT_KEY,
    RECORD_COLUMNS,
    REJECTS,
    REQUIRED_FOR_VALID,
    WAREHOUSE_SCHEMAS,
)
from martwright.sources.assemble import stage, union_all_sources
from martwright.sources.tables import SourceTables

WAREHOUSE = "warehouse"
FACT_KEY = ["customer_id", "craftsman_id", "product_id", "order_created_date"]
# Among records sharing a fact key: latest completion first, then the smallest status.
FACT_VERSION_ORDER = [("order_completion_date", "desc"), ("order_status", "asc")]


@dataclass(frozen=True)
class Star:
    """The warehouse: three dimensions and the order facts."""

    d_customer: DataFrame
    d_craftsman: DataFrame
    d_product: DataFrame
    f_order: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "d_customer": self.d_customer,
            "d_craftsman": self.d_craftsman,
            "d_product": self.d_product,
            "f_order": self.f_order,
        }


@dataclass(frozen=True)
class Dimension:
    table: str
    id_col: str
    keys: list[str]
    attributes: list[str]


DIMENSIONS = (
    Dimension("d_craftsman", "craftsman_id", CRAFTSMAN_KEY, ["craftsman_address", "craftsman_birthday"]),
    Dimension("d_product", "product_id", PRODUCT_KEY, ["product_type"]),
    Dimension("d_customer", "customer_id", CUSTOMER_KEY, ["customer_address", "customer_birthday"]),
)


def empty_star(spark: SparkSession) -> Star:
    return Star(**{name: spark.createDataFrame([], schema) for name, schema in WAREHOUSE_SCHEMAS.items()})


def read_star(store: Store, version: int | None = None) -> Star | None:
    """The warehouse of the latest (or a given) committed load, or None before the first load."""
    tables = {name: store.read(WAREHOUSE, name, schema, version) for name, schema in WAREHOUSE_SCHEMAS.items()}
    if any(t is None for t in tables.values()):
        return None
    return Star(**tables)


def last_change(store: Store) -> dt.datetime | None:
    """The time of the latest load that added or changed a row, where the store recorded it."""
    stamp = store.meta(WAREHOUSE).get("changed_at")
    return dt.datetime.fromisoformat(stamp) if stamp else None


def current_star(store: Store) -> Star:
    return read_star(store) or empty_star(store.spark)


def is_valid(columns: list[str] = REQUIRED_FOR_VALID):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def valid_records(records: DataFrame) -> DataFrame:
    """Records whose customer, craftsman and product natural keys are complete."""
    return records.where(is_valid())


def reject_invalid_records(records: DataFrame) -> DataFrame:
    """Records with a missing natural-key part, and the list of missing columns in key order."""
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FOR_VALID]), lambda x: x.isNotNull()
    )
    return records.where(~is_valid()).select(*RECORD_COLUMNS, missing.alias("missing"))


def dimension_members(valid: DataFrame, dim: Dimension) -> DataFrame:
    """One row per natural key: the attribute set that sorts first (ascending, nulls last)."""
    return pick_first(valid, dim.keys, [(a, "asc") for a in dim.attributes], dim.attributes)


def fact_versions(valid: DataFrame) -> DataFrame:
    """Distinct fact versions: natural keys, dates and status; source ids play no part."""
    return valid.select(*FACT_NATURAL_KEY, "order_completion_date", "order_status").distinct()


def pick_fact_versions(facts: DataFrame) -> DataFrame:
    """One version per fact, by the fact version order, of rows that carry dimension keys."""
    return pick_first(facts, FACT_KEY, FACT_VERSION_ORDER, ["order_completion_date", "order_status"])


def resolve_keys(facts: DataFrame, d_customer: DataFrame, d_craftsman: DataFrame, d_product: DataFrame) -> DataFrame:
    """Add the three dimension keys to rows carrying natural keys; unmatched rows drop out."""
    return (
        facts.join(d_craftsman.select("craftsman_id", *CRAFTSMAN_KEY), CRAFTSMAN_KEY)
        .join(d_product.select("product_id", *PRODUCT_KEY), PRODUCT_KEY)
        .join(d_customer.select("customer_id", *CUSTOMER_KEY), CUSTOMER_KEY)
    )


def stage_facts(valid: DataFrame, dims: dict[str, DataFrame], sizes: dict[str, int]) -> DataFrame:
    """One row per fact of the valid records, with dimension keys; ``sizes`` are the rows of each dimension.

    Versions are compared once the long natural keys are gone. A dimension too large to broadcast is hashed
    part by part, so the wide records are never sorted.
    """
    hashed = {t: d.hint("shuffle_hash") if sizes[t] > BROADCAST_IDS else d for t, d in dims.items()}
    named = valid.select(*FACT_NATURAL_KEY, "order_completion_date", "order_status")
    return pick_fact_versions(resolve_keys(named, **hashed).select(*FACT_KEY, "order_completion_date", "order_status"))


@dataclass
class LoadResult:
    star: Star
    rejects: DataFrame
    version: int
    load_ts: dt.datetime


def load_warehouse(
    store: Store,
    sources: SourceTables,
    load_ts: dt.datetime,
    touch: str = "changed",
    merge: str = "replace",
) -> LoadResult:
    """Load the sources into the store's warehouse and publish a new snapshot.

    ``load_ts`` stamps inserted and changed rows; it must be later than the previous load, so that
    a refresh comparing stamps with its mark sees each load exactly once.

    ``merge="replace"``: a member or fact that the load carries takes the load's values, as a
    full resend of the sources states the current truth. ``merge="best"``: stored and incoming
    values are combined by the same order that picks among one load's versions, for loads that
    carry increments (a stream's micro-batches), which may arrive late or twice.
    """
    if merge not in ("replace", "best"):
        raise ValueError("merge must be 'replace' or 'best'")
    spark = store.spark
    previous = store.latest(WAREHOUSE)
    if previous is not None and previous.stamp is not None and load_ts <= previous.stamp:
        raise ValueError(f"load time {load_ts} is not later than the previous load at {previous.stamp}")
    star = current_star(store)
    known = store.meta(WAREHOUSE)
    known_max = known.get("max_ids", {})
    max_ids: dict[str, int] = {}

    records = stage(union_all_sources(sources))
    valid = valid_records(records)
    snap = store.begin(WAREHOUSE)
    touched = 0

    def publish(table: str, merged: UpsertResult) -> DataFrame:
        schema = WAREHOUSE_SCHEMAS[table]
        if previous is not None and not merged.touched:
            return snap.keep(table, schema)
        return snap.write(table, merged.table.select(*schema.fieldNames()))

    def merge_dimension(dim: Dimension):
        merged = upsert(
            getattr(star, dim.table),
            dimension_members(valid, dim),
            dim.keys,
            dim.attributes,
            dim.id_col,
            load_ts,
            touch,
            prefer=[(a, "asc") for a in dim.attributes] if merge == "best" else None,
            current_max=known_max.get(dim.table, 0 if previous is None else None),
        )
        return dim.table, merged, publish(dim.table, merged)

    # The three dimensions and the rejects are independent: their jobs run concurrently and share the cluster.
    dims: dict[str, DataFrame] = {}
    with ThreadPoolExecutor(max_workers=len(DIMENSIONS) + 1) as pool:
        rejected = pool.submit(snap.write, "rejects", reject_invalid_records(records).distinct())
        for table, merged, written in pool.map(merge_dimension, DIMENSIONS):
            max_ids[table] = merged.max_id
            dims[table] = written
            touched += merged.touched

    facts = upsert(
        star.f_order,
        stage_facts(valid, dims, max_ids),
        FACT_KEY,
        ["order_completion_date", "order_status"],
        "order_id",
        load_ts,
        touch,
        prefer=FACT_VERSION_ORDER if merge == "best" else None,
        current_max=known_max.get("f_order", 0 if previous is None else None),
    )
    max_ids["f_order"] = facts.max_id
    f_order = publish("f_order", facts)
    changed_at = load_ts.isoformat() if touched + facts.touched else known.get("changed_at")
    store.commit(snap, load_ts, {"max_ids": max_ids, "changed_at": changed_at})
    records.unpersist()
    return LoadResult(Star(f_order=f_order, **dims), rejected.result(), snap.version, load_ts)


def read_rejects(store: Store, version: int | None = None) -> DataFrame | None:
    return store.read(WAREHOUSE, "rejects", REJECTS, version)


def facts_with_natural_keys(star: Star) -> DataFrame:
    """Each fact with the natural keys of its customer, craftsman and product."""
    return (
        star.f_order.join(star.d_craftsman.select("craftsman_id", *CRAFTSMAN_KEY), "craftsman_id")
        .join(star.d_customer.select("customer_id", *CUSTOMER_KEY), "customer_id")
        .join(star.d_product.select("product_id", *PRODUCT_KEY), "product_id")
    )
