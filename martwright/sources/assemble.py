"""Reducing the four differently shaped order systems to one common order record.

Each system is projected onto the same 19 columns; then the four are combined into one set of
distinct records. Source ids only join rows inside one system; identity across systems is decided
later, by natural key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.schemas import RECORD, RECORD_COLUMNS
from martwright.sources.tables import SourceTables

SOURCE_LABELS = ("wide", "catalog", "normalized", "external")


def conform(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Project onto the 19 common columns, cast to the record types; of other columns only ``extra`` stay."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RECORD.fields], *extra)


def conform_wide_source(src: SourceTables, extra: Sequence[str] = ()) -> DataFrame:
    """The wide system already holds every attribute inline; one row per source row."""
    return conform(src.wide_orders, extra)


def _party(df: DataFrame, prefix: str, alias: str) -> list:
    return [F.col(f"{alias}.{c}").alias(c) for c in RECORD_COLUMNS if c.startswith(prefix)]


def _carried(extra: Sequence[str]) -> list:
    return [F.col(f"o.{c}") for c in extra]


def assemble_catalog_source(src: SourceTables, extra: Sequence[str] = ()) -> DataFrame:
    """Orders joined to the catalogue on (craftsman_id, product_id).

    Craftsman and product columns, ids included, come from the catalogue; orders without a
    catalogue row drop out. The catalogue grows with the number of products, so the join strategy
    is left to the planner (broadcast only while its measured size is under the threshold).
    """
    o = src.master_orders.alias("o")
    p = src.master_products.alias("p")
    joined = o.join(
        p, (F.col("o.craftsman_id") == F.col("p.craftsman_id")) & (F.col("o.product_id") == F.col("p.product_id"))
    )
    return conform(
        joined.select(
            *_party(o, "order_", "o"),
            *_party(p, "craftsman_", "p"),
            *_party(p, "product_", "p"),
            *_party(o, "customer_", "o"),
            *_carried(extra),
        ),
        extra,
    )


def assemble_normalized_source(src: SourceTables, extra: Sequence[str] = ()) -> DataFrame:
    """Orders joined to their craftsman and customer rows; orders missing either party drop out."""
    o = src.shop_orders.alias("o")
    c = src.shop_craftsmen.alias("c")
    u = src.shop_customers.alias("u")
    joined = o.join(c, F.col("o.craftsman_id") == F.col("c.craftsman_id")).join(
        u, F.col("o.customer_id") == F.col("u.customer_id")
    )
    return conform(
        joined.select(
            *_party(o, "order_", "o"),
            *_party(c, "craftsman_", "c"),
            *_party(o, "product_", "o"),
            *_party(u, "customer_", "u"),
            *_carried(extra),
        ),
        extra,
    )


def assemble_external_source(src: SourceTables, extra: Sequence[str] = ()) -> DataFrame:
    """External orders joined to the external customer table; a repeated customer row repeats its orders."""
    o = src.ext_orders.alias("o")
    u = src.ext_customers.alias("u")
    joined = o.join(u, F.col("o.customer_id") == F.col("u.customer_id"))
    return conform(
        joined.select(
            *_party(o, "order_", "o"),
            *_party(o, "craftsman_", "o"),
            *_party(o, "product_", "o"),
            *_party(u, "customer_", "u"),
            *_carried(extra),
        ),
        extra,
    )


def assembled_sources(src: SourceTables, extra: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The four systems, each projected onto the common record, keyed by source label.

    ``extra`` names columns of the order tables to keep beside the record, such as ``updated_at``.
    """
    return {
        "wide": conform_wide_source(src, extra),
        "catalog": assemble_catalog_source(src, extra),
        "normalized": assemble_normalized_source(src, extra),
        "external": assemble_external_source(src, extra),
    }


def tagged_sources(src: SourceTables) -> DataFrame:
    """All assembled rows with a ``source`` label, repeats kept."""
    parts = [df.withColumn("source", F.lit(label)) for label, df in assembled_sources(src).items()]
    return reduce(DataFrame.unionByName, parts)


def union_all_sources(src: SourceTables, extra: Sequence[str] = ()) -> DataFrame:
    """All assembled rows of the four systems, repeats kept (no shuffle)."""
    return reduce(DataFrame.unionByName, assembled_sources(src, extra).values())


def union_sources(src: SourceTables) -> DataFrame:
    """The distinct order records of all four systems.

    Rows equal on all 19 columns, source ids included, collapse to one (nulls compare equal);
    anything that differs, such as the same order under two ids, stays.
    """
    return union_all_sources(src).distinct()


def stage(records: DataFrame, name: str | None = None) -> DataFrame:
    """Keep a result for reuse by later steps of the same job (memory, spilling to disk).

    Lost blocks are recomputed from lineage if an executor goes away; ``name`` also registers it
    as a temporary view for SQL steps.
    """
    staged = records.persist(StorageLevel.MEMORY_AND_DISK)
    if name:
        staged.createOrReplaceTempView(name)
    return staged
