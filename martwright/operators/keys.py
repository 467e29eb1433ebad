"""Stable surrogate keys for new rows, as an identity column would hand them out.

A global ``row_number()`` runs in one task, and ``monotonically_increasing_id`` alone leaves gaps
and depends on partitioning. Instead the new rows are range-partitioned and sorted by their
natural key and checkpointed, so that partitions and row order are fixed; each partition's row
count then gives it an offset. The ids equal ``start + row_number() OVER (ORDER BY order_by)``
without any step that sees all rows at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above the low 33 bits


@dataclass(frozen=True)
class KeyedRows:
    """Rows that all have a key, kept at a checkpoint; ``added`` of them got a new one, ``kept`` had theirs."""

    rows: DataFrame
    added: int
    kept: int


def complete_keys(
    rows: DataFrame, order_by: Sequence[str | Column], start: int, id_col: str, num_partitions: int | None = None
) -> KeyedRows:
    """Number the rows whose ``id_col`` is null ``start + 1, start + 2, ...`` in ``order_by`` order.

    Rows with an id keep it. They are sorted behind the others, so that a row's position is its number.
    """
    known = F.col(id_col).isNotNull()
    keys = [known, *[F.col(c) if isinstance(c, str) else c for c in order_by]]
    checkpoint_root(rows.sparkSession)
    ranged = rows.repartitionByRange(num_partitions, *keys) if num_partitions else rows.repartitionByRange(*keys)
    # The count below is the checkpoint's first use and writes it.
    fixed = ranged.sortWithinPartitions(*keys).checkpoint(eager=False)
    row = F.monotonically_increasing_id()
    part = F.shiftright(row, _ROW_BITS).cast("int")
    # One row per partition, so the driver can add them up.
    counted = fixed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.count_if(~known).alias("added"))
    counts = {r.part: r for r in counted.collect()}
    sizes = (counts[i].n if i in counts else 0 for i in range(max(counts, default=0)))
    before = F.element_at(F.array(*[F.lit(x).cast("long") for x in accumulate(sizes, initial=start)]), part + 1)
    number = before + row.bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + F.lit(1)
    added = sum(r.added for r in counts.values())
    return KeyedRows(
        fixed.withColumn(id_col, F.coalesce(F.col(id_col), number)), added, sum(r.n for r in counts.values()) - added
    )


def assign_keys(
    rows: DataFrame, order_by: Sequence[str | Column], start: int, id_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Number ``rows`` ``start + 1, start + 2, ...`` in ``order_by`` order into ``id_col``.

    ``order_by`` should be unique per row (a natural key), so that the same rows always receive
    the same ids whatever their input partitioning.
    """
    return complete_keys(rows.withColumn(id_col, F.lit(None).cast("long")), order_by, start, id_col, num_partitions).rows


def max_key(df: DataFrame, id_col: str) -> int:
    """The largest id in ``df``, or 0 when it is empty; a single-value aggregate."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
