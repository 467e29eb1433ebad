"""Incremental maintenance of stored monthly reports (marts) and their load logs.

The customer report and the craftsman report are each kept with a log of their own. A refresh reads
the mark (the newest load time logged so far), finds the facts changed since then directly or
through their customer, craftsman or product, and recomputes every month of the parties they belong
to from their full history, since medians and favourites cannot be patched from a delta. Rows of
other parties are carried over unchanged; recomputed rows keep the id of the party-month they
replace, and new party-months are numbered after the largest id.

Order of writes: the new mart snapshot is published first and the log row appended last, so a
refresh that stops in between is simply repeated: the rerun finds the same delta and reaches the
same mart and log. A refresh with an empty delta writes and logs nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.functions.columns import timestamp_literal
from martwright.operators.constraints import broken_rule_counts, check_constraints, violating_rows
from martwright.operators.keys import complete_keys, max_key
from martwright.operators.merge import BROADCAST_IDS, without_ids
from martwright.plans.report import CRAFTSMAN_ROLE, CUSTOMER_ROLE, craftsman_report, customer_report
from martwright.plans.store import Store, append_row
from martwright.plans.warehouse import DIMENSIONS, Star, last_change, read_star
from martwright.session import checkpoint_root
from martwright.schemas import CRAFTSMAN_MART, LOAD_LOG, MART, MART_NULLABLE

VIOLATIONS_TABLE = "violations"
EMPTY_LOG_MARK = dt.datetime(1900, 1, 1)
#: Tasks that share one party's facts until they are aggregated.
SPREAD = 16


@dataclass(frozen=True)
class StoredReport:
    """A monthly report kept in the store, with its own load log and row ids."""

    name: str
    table: str
    log_table: str
    party_id: str
    schema: T.StructType
    compute: Callable[..., DataFrame]

    @property
    def key(self) -> list[str]:
        return [self.party_id, "report_period"]


CUSTOMERS = StoredReport(
    "mart",
    "customer_report_datamart",
    "load_dates_customer_report_datamart",
    CUSTOMER_ROLE.party_id,
    MART,
    customer_report,
)
CRAFTSMEN = StoredReport(
    "craftsman_mart",
    "craftsman_report_datamart",
    "load_dates_craftsman_report_datamart",
    CRAFTSMAN_ROLE.party_id,
    CRAFTSMAN_MART,
    craftsman_report,
)


class MartViolation(Exception):
    """The recomputed mart breaks its declared rules; nothing was published."""

    def __init__(self, violations: list):
        super().__init__(f"mart rules broken: {violations}")
        self.violations = violations


def reset_mart(store: Store, report: StoredReport = CUSTOMERS) -> None:
    """Start an empty mart with an empty log, together; the next refresh sees every fact."""
    snap = store.begin(f"{report.name}_epoch")
    snap.write(report.log_table, store.spark.createDataFrame([], LOAD_LOG))
    store.commit(snap)


def _epoch(store: Store, report: StoredReport):
    kind = f"{report.name}_epoch"
    if store.latest(kind) is None:
        reset_mart(store, report)
    return store.latest(kind)


def _mart_kind(epoch, report: StoredReport) -> str:
    return f"{report.name}@{epoch.version}"


def read_log(store: Store, report: StoredReport = CUSTOMERS) -> DataFrame:
    """The load log of the current mart; empty before the first refresh."""
    return store.spark.read.schema(LOAD_LOG).parquet(f"{_epoch(store, report).path}/{report.log_table}")


def read_mart(store: Store, report: StoredReport = CUSTOMERS) -> DataFrame:
    """The latest complete mart snapshot; empty before the first refresh."""
    mart = store.read(_mart_kind(_epoch(store, report), report), report.table, report.schema)
    return mart if mart is not None else store.spark.createDataFrame([], report.schema)


def read_violations(store: Store, report: StoredReport = CUSTOMERS) -> DataFrame | None:
    """The rows of the latest mart that break its rules, each with the rules it breaks."""
    schema = T.StructType([*report.schema.fields, T.StructField("broken_rules", T.ArrayType(T.StringType()))])
    return store.read(_mart_kind(_epoch(store, report), report), VIOLATIONS_TABLE, schema)


def read_watermark(log: DataFrame) -> dt.datetime:
    """The latest logged load time, or 1900-01-01 for an empty log."""
    return log.agg(F.coalesce(F.max("load_dttm"), timestamp_literal(EMPTY_LOG_MARK))).first()[0]


def order_delta(star: Star, mark: dt.datetime) -> DataFrame:
    """Facts inserted or changed after ``mark``, directly or through a dimension row.

    One pass over the facts: changed dimension rows (a pushed-down filter on their stamps) are
    left-joined by key, so the planner can broadcast them while they are small.
    ``fact_changed`` marks facts whose own row changed.
    """
    after = F.col("load_dttm") > timestamp_literal(mark)

    def changed(table: DataFrame, key: str, flag: str) -> DataFrame:
        return table.where(after).select(key).withColumn(flag, F.lit(True))

    return (
        star.f_order.join(changed(star.d_craftsman, "craftsman_id", "_c"), "craftsman_id", "left")
        .join(changed(star.d_product, "product_id", "_p"), "product_id", "left")
        .join(changed(star.d_customer, "customer_id", "_u"), "customer_id", "left")
        .withColumn("fact_changed", F.coalesce(after, F.lit(False)))
        .where(F.col("fact_changed") | F.col("_c").isNotNull() | F.col("_p").isNotNull() | F.col("_u").isNotNull())
        .drop("_c", "_p", "_u")
    )


def touched_parties(star: Star, mark: dt.datetime, party_id: str = CUSTOMERS.party_id) -> DataFrame:
    """Distinct parties with at least one delta fact: all their months must be recomputed.

    Each cause gives its own set of parties, reduced before any shuffle by party, so one that
    holds a large share of all orders doesn't gather them in one task.
    """
    after = F.col("load_dttm") > timestamp_literal(mark)
    facts = star.f_order
    causes = [facts.where(after).select(party_id).distinct()]
    for dim in DIMENSIONS:
        changed = getattr(star, dim.table).where(after).select(dim.id_col)
        orders = facts.select(party_id).distinct() if dim.id_col == party_id else facts
        causes.append(orders.join(changed, dim.id_col, "left_semi").select(party_id).distinct())
    return reduce(DataFrame.unionByName, causes).distinct()


def processed_mark(star: Star, mark: dt.datetime) -> dt.datetime | None:
    """The newest load stamp among fact and dimension rows changed after ``mark``."""
    stamps = None
    for table in star.as_dict().values():
        part = table.where(F.col("load_dttm") > timestamp_literal(mark)).select("load_dttm")
        stamps = part if stamps is None else stamps.unionByName(part)
    return stamps.agg(F.max("load_dttm")).first()[0]


def facts_of_parties(facts: DataFrame, parties: DataFrame, n_parties: int, party_id: str = CUSTOMERS.party_id) -> DataFrame:
    """The facts of the given parties, of which there are ``n_parties``.

    A few parties are broadcast, so the facts stay where they are. Many are matched by party and a part of the
    order ids: a join by party alone would leave all facts of a wholesale customer in one task, and the report's
    aggregates would follow it there. That join is always a merge join, since the planner takes the repeated
    parties for as small as the parties themselves and would collect them all on the driver.
    """
    if n_parties <= BROADCAST_IDS:
        return facts.join(F.broadcast(parties), party_id, "left_semi").select(*facts.columns)
    part = F.pmod(F.xxhash64("order_id"), F.lit(SPREAD)).cast("int")
    wanted = parties.select(party_id, F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part"))
    found = facts.withColumn("_part", part).join(wanted.hint("merge"), [party_id, "_part"], "left_semi")
    return found.select(*facts.columns)


def recompute_parties(star: Star, parties: DataFrame, n_parties: int, report: StoredReport = CUSTOMERS) -> DataFrame:
    """Report rows of the given parties, from their full history."""
    return report.compute(star, facts=facts_of_parties(star.f_order, parties, n_parties, report.party_id))


def mark_recomputed(mart: DataFrame, star: Star, mark: dt.datetime, report: StoredReport = CUSTOMERS) -> DataFrame:
    """``mart`` with ``recomputed``: whether a refresh from ``mark`` on had to compute the row's party anew."""
    touched = touched_parties(star, mark, report.party_id).withColumn("_touched", F.lit(True))
    return mart.join(touched, report.party_id, "left").select(*mart.columns, F.col("_touched").isNotNull().alias("recomputed"))


def apply_report(
    mart: DataFrame, rows: DataFrame, current_max: int | None = None, report: StoredReport = CUSTOMERS
) -> tuple[DataFrame, int]:
    """Replace mart rows by the recomputed ``rows`` of their party-month, keeping its id; also the largest id.

    A party-month never disappears (facts are never deleted and keep their parties and
    creation date), so the recomputed rows of a party cover all its rows of the mart.
    """
    columns = report.schema.fieldNames()
    start = max_key(mart, "id") if current_max is None else current_max
    matched = rows.join(mart.select("id", *report.key), report.key, "left")
    keyed = complete_keys(matched, ["report_period", report.party_id], start, "id")
    return without_ids(mart, keyed, "id").select(*columns).unionByName(keyed.rows.select(*columns)), start + keyed.added


def _required(mart: DataFrame, report: StoredReport) -> list[str]:
    return [c for c in report.schema.fieldNames() if c in mart.columns and c not in MART_NULLABLE]


def check_mart_constraints(mart: DataFrame, report: StoredReport = CUSTOMERS) -> DataFrame:
    """The mart's declared rules: every column but the median filled, one row per party and month."""
    return check_constraints(mart, _required(mart, report), report.key)


@dataclass
class RefreshResult:
    mart: DataFrame
    mark: dt.datetime | None
    touched: int
    violations: list


def refresh_mart_snapshot(store: Store, strict: bool = False, report: StoredReport = CUSTOMERS) -> RefreshResult:
    """Recompute touched parties and publish a new mart snapshot, without logging.

    Returns the mark to log (None when the delta was empty and nothing was written). The rows that
    break the mart's rules are written beside it, and counted per rule in ``violations``. With
    ``strict``, a mart that breaks its rules is not published and ``MartViolation`` is raised.
    """
    checkpoint_root(store.spark)
    epoch = _epoch(store, report)
    star = read_star(store)
    mart = read_mart(store, report)
    if star is None:
        return RefreshResult(mart, None, 0, [])
    mark = read_watermark(read_log(store, report))
    new_mark = last_change(store)
    if new_mark is not None and new_mark <= mark:
        return RefreshResult(mart, None, 0, [])
    # Short lineage: cached blocks lost with an executor are recomputed.
    touched = touched_parties(star, mark, report.party_id).persist(StorageLevel.MEMORY_AND_DISK)
    n_touched = touched.count()
    if n_touched == 0:
        touched.unpersist()
        return RefreshResult(mart, None, 0, [])
    new_mark = new_mark or processed_mark(star, mark)
    kind = _mart_kind(epoch, report)
    known_max = store.meta(kind).get("max_id", 0 if store.latest(kind) is None else None)
    updated, max_id = apply_report(mart, recompute_parties(star, touched, n_touched, report), known_max, report)
    snap = store.begin(kind)
    typed = updated.select(*[F.col(f.name).cast(f.dataType) for f in report.schema.fields])
    written = snap.write(report.table, typed)
    broken = snap.write(VIOLATIONS_TABLE, violating_rows(written, _required(written, report), report.key))
    violations = [tuple(v) for v in broken_rule_counts(broken).collect()]
    touched.unpersist()
    if violations and strict:
        raise MartViolation(violations)
    store.commit(snap, new_mark, {"max_id": max_id})
    return RefreshResult(written, new_mark, n_touched, violations)


def advance_watermark(store: Store, mark: dt.datetime, report: StoredReport = CUSTOMERS) -> None:
    """Append the newest processed change time to the log, after the mart is published."""
    next_id = max_key(read_log(store, report), "id") + 1
    location = f"{_epoch(store, report).path}/{report.log_table}"
    append_row(store.spark, location, {"id": next_id, "load_dttm": mark}, LOAD_LOG)


def refresh_mart(store: Store, strict: bool = False, report: StoredReport = CUSTOMERS) -> RefreshResult:
    """One incremental refresh: publish the mart, then log the mark; no-op for an empty delta."""
    result = refresh_mart_snapshot(store, strict, report)
    if result.mark is not None:
        advance_watermark(store, result.mark, report)
    return result


def rebuild_mart(store: Store, strict: bool = False, report: StoredReport = CUSTOMERS) -> RefreshResult:
    """Reset mart and log together, then one refresh over the whole warehouse."""
    reset_mart(store, report)
    return refresh_mart(store, strict, report)
