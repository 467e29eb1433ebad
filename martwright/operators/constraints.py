"""Table rules that Parquet does not enforce: required columns and a unique key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.merge import BROADCAST_IDS


def check_constraints(df: DataFrame, not_null: Sequence[str], unique: Sequence[str]) -> DataFrame:
    """One row per broken rule: ``(rule, column_name, violations)``; no row means the table is valid.

    ``not_null`` rules are counted in one aggregate pass; the ``unique`` rule counts the rows whose
    key occurs more than once.
    """
    spark = df.sparkSession
    null_counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null]) if not_null else None
    parts = []
    if null_counts is not None:
        stacked = null_counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations")) for c in not_null])
            ).alias("v")
        ).select(F.lit("not_null").alias("rule"), "v.column_name", "v.violations")
        parts.append(stacked.where(F.col("violations") > 0))
    if unique:
        dup = (
            df.groupBy(*unique)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .agg(F.sum("n").alias("violations"))
            .select(F.lit("unique").alias("rule"), F.lit(",".join(unique)).alias("column_name"), "violations")
            .where(F.col("violations").isNotNull())
        )
        parts.append(dup)
    if not parts:
        return spark.createDataFrame([], "rule string, column_name string, violations bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule", "column_name", F.col("violations").cast("long").alias("violations"))


def violating_rows(df: DataFrame, not_null: Sequence[str], unique: Sequence[str]) -> DataFrame:
    """The rows behind the broken rules, with the list of rules each breaks.

    Repeated keys are counted first, which runs a job, and only they are looked up in the table. The other keys,
    normally all of them, are never gathered for a join, however small the planner takes them to be.
    """
    nulls = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in not_null]
    flagged = df
    if unique:
        repeated = df.groupBy(*unique).agg(F.count(F.lit(1)).alias("_key_rows")).where(F.col("_key_rows") > 1)
        n_repeated = repeated.count()
        if n_repeated:
            found = F.broadcast(repeated) if n_repeated <= BROADCAST_IDS else repeated.hint("merge")
            flagged = df.join(found, list(unique), "left")
            nulls.append(F.when(F.col("_key_rows").isNotNull(), F.lit("unique:" + ",".join(unique))))
    broken = F.filter(F.array(*nulls), lambda x: x.isNotNull()) if nulls else F.array()
    out = flagged.withColumn("broken_rules", broken).where(F.size("broken_rules") > 0)
    return out.select(*df.columns, "broken_rules")


def broken_rule_counts(rows: DataFrame) -> DataFrame:
    """The result of ``check_constraints``, counted from the rows that ``violating_rows`` returned."""
    rule = F.split("broken", ":", 2)
    counts = rows.select(F.explode("broken_rules").alias("broken")).groupBy("broken").agg(F.count(F.lit(1)).alias("violations"))
    return counts.orderBy("broken").select(rule[0].alias("rule"), rule[1].alias("column_name"), "violations")
