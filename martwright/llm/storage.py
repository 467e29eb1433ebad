"""Reading corpus tables and storing intermediate results where every executor can reach them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder, and read again.

    Later steps neither recompute it nor depend on executors that may be lost.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
