"""Reading the eight source tables of the four order systems."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from martwright.schemas import ORDER_TABLES, SOURCE_SCHEMAS


@dataclass(frozen=True)
class SourceTables:
    """The raw tables of the four order systems, as one load receives them.

    Any of them may be a DataFrame from any reader (Parquet, JDBC, a stream's micro-batch);
    ``scan_sources`` is the usual way to read them from one folder.
    """

    wide_orders: DataFrame
    master_products: DataFrame
    master_orders: DataFrame
    shop_orders: DataFrame
    shop_craftsmen: DataFrame
    shop_customers: DataFrame
    ext_orders: DataFrame
    ext_customers: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_tables(self, **tables: DataFrame) -> SourceTables:
        return replace(self, **tables)

    def map_orders(self, fn) -> SourceTables:
        """Apply ``fn`` to each of the four order tables, keeping catalogue and party tables."""
        return replace(self, **{name: fn(getattr(self, name)) for name in ORDER_TABLES})


def scan_source(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one source table in full with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(f"{location.rstrip('/')}/{table}.parquet")


def scan_sources(spark: SparkSession, location: str) -> SourceTables:
    """Read all eight source tables from a folder holding ``<table>.parquet`` for each."""
    return SourceTables(**{name: scan_source(spark, location, name) for name in SOURCE_SCHEMAS})


def empty_sources(spark: SparkSession) -> SourceTables:
    return SourceTables(**{name: spark.createDataFrame([], schema) for name, schema in SOURCE_SCHEMAS.items()})
