"""Upserts on immutable tables: the ``MERGE`` pattern as joins that produce a new snapshot.

Plain Parquet has no ``MERGE`` or ``UPDATE``. A merge joins the incoming rows with the current table on
the match key and keeps only those that are new or change something. These replace or extend the table's
rows; all others are carried over as they are, without being cached. Nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import timestamp_literal
from martwright.operators.keys import KeyedRows, complete_keys, max_key

#: Most ids that a job broadcasts (about 25 MB as a hash table, several of which may be built at once).
BROADCAST_IDS = 250_000


def sort_key(df: DataFrame, order: Sequence[tuple[str, str]]) -> list[Column]:
    """Fields whose struct compares like rows of ``df`` sorted by ``order``, nulls last."""
    fields: list[Column] = []
    for i, (name, direction) in enumerate(order):
        value = F.col(name)
        if direction == "desc":
            value = -F.unix_date(value) if df.schema[name].dataType.typeName() == "date" else -value
        fields += [F.col(name).isNull().alias(f"_n{i}"), value.alias(f"_v{i}")]
    return fields


def pick_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    payload: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the ``payload`` of the row that sorts first by ``order``.

    ``order`` is a list of ``(column, "asc" | "desc")``; nulls sort last either way, and ``desc``
    is for numeric and date columns. This is an aggregate, not a window, so a key that holds a
    large share of the rows is combined on the map side before any shuffle.
    """
    carried = [F.col(c).alias(f"_p_{c}") for c in payload]
    best = F.min(F.struct(*sort_key(df, order), *carried)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best._p_{c}").alias(c) for c in payload])


def _sort_struct(alias: str, order: Sequence[tuple[str, str]], dtypes: dict[str, str]) -> Column:
    fields: list[Column] = []
    for name, direction in order:
        col = F.col(f"{alias}.{name}")
        if direction == "desc":
            col = -F.unix_date(col) if dtypes[name] == "date" else -col
        fields += [F.col(f"{alias}.{name}").isNull(), col]
    return F.struct(*fields)


def changed_null_safe(old: Sequence[Column], new: Sequence[Column]) -> Column:
    """True when any pair differs, treating two nulls as equal."""
    return reduce(lambda a, b: a | b, [~o.eqNullSafe(n) for o, n in zip(old, new)], F.lit(False))


@dataclass(frozen=True)
class UpsertResult:
    """The merged table, the same with per-row flags, its largest id, and how many rows were added or written anew."""

    table: DataFrame
    flagged: DataFrame
    max_id: int
    touched: int


def upsert(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    id_col: str,
    load_ts,
    touch: str = "changed",
    stamp_col: str = "load_dttm",
    prefer: Sequence[tuple[str, str]] | None = None,
    current_max: int | None = None,
) -> UpsertResult:
    """Merge ``incoming`` (one row per key) into ``target`` by ``keys``.

    Matched rows get ``update_cols`` from ``incoming`` and keep their id; ``touch="changed"``
    restamps them only when a value changed (null-safe), ``touch="always"`` restamps every match.
    New keys get ids above the current maximum, in key order, and the load stamp. ``flagged``
    is the merged table plus ``is_new`` and ``is_changed``.

    With ``prefer`` (an order as in ``pick_first``), a match keeps whichever of the stored and
    incoming values sorts first, so that merging increments in any order, or the same increment
    twice, ends with the value a single load of everything would pick. ``current_max`` is the
    target's largest id when the caller already knows it (saving a scan).
    """
    if touch not in ("changed", "always"):
        raise ValueError(f"touch must be 'changed' or 'always', not {touch!r}")
    start = max_key(target, id_col) if current_max is None else current_max
    stored = target.select(id_col, *keys, *update_cols)
    # The planner takes the size of compressed files for that of their rows, and would collect a large table on the driver.
    t = (stored.hint("merge") if start > BROADCAST_IDS else stored).alias("t")
    s = incoming.select(*keys, *update_cols).alias("s")
    cond = reduce(lambda a, b: a & b, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys])
    is_new = F.col(f"t.{id_col}").isNull()
    differs = changed_null_safe([F.col(f"t.{c}") for c in update_cols], [F.col(f"s.{c}") for c in update_cols])
    taken = F.lit(True)
    if prefer:
        dtypes = {f.name: f.dataType.typeName() for f in incoming.schema.fields}
        taken = _sort_struct("s", prefer, dtypes) <= _sort_struct("t", prefer, dtypes)
    delta = (
        s.join(t, cond, "left")
        .where(is_new | (taken & (differs if touch == "changed" else F.lit(True))))
        .select(f"t.{id_col}", *[f"s.{c}" for c in [*keys, *update_cols]], is_new.alias("is_new"), (~is_new & differs).alias("is_changed"))
    )
    keyed = complete_keys(delta, keys, start, id_col)

    columns = [id_col, *keys, *update_cols, stamp_col]
    flagged = without_ids(target, keyed, id_col).select(
        *columns, F.lit(False).alias("is_new"), F.lit(False).alias("is_changed")
    )
    if keyed.added or keyed.kept:
        stamped = keyed.rows.withColumn(stamp_col, timestamp_literal(load_ts))
        flagged = flagged.unionByName(stamped.select(*columns, "is_new", "is_changed"))
    return UpsertResult(flagged.select(*columns), flagged, start + keyed.added, keyed.added + keyed.kept)


def without_ids(target: DataFrame, replaced: KeyedRows, id_col: str) -> DataFrame:
    """``target`` without the rows that ``replaced`` states anew.

    Their ids are broadcast only where they were counted to be few; beyond that both sides are shuffled.
    """
    if not replaced.kept:
        return target
    ids = replaced.rows.select(id_col)
    return target.join(F.broadcast(ids) if replaced.added + replaced.kept <= BROADCAST_IDS else ids, id_col, "left_anti")


def update_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Overwrite ``cols`` of target rows that match ``updates`` on ``keys``; other rows unchanged."""
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in cols]).withColumn("_matched", F.lit(True))
    joined = target.join(u, list(keys), "left")
    hit = F.col("_matched").isNotNull()
    return joined.select(
        *[F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c) for c in target.columns]
    )


def new_rows(df: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key ``existing`` does not hold (anti join)."""
    return df.join(existing.select(*keys), list(keys), "left_anti")


def existing_rows(df: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key ``existing`` holds (semi join)."""
    return df.join(existing.select(*keys), list(keys), "left_semi")
