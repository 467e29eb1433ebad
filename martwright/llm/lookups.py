"""Picking documents by id from a large table without shuffling their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

FILTER_BITS = 1 << 26


def _marked(docs: DataFrame, wanted: DataFrame) -> tuple[DataFrame, Column]:
    """``docs`` beside a broadcast map of wanted ids, and whether a row's bit is set in it."""
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    maps = wanted.groupBy(F.bitmap_bucket_number(spot).alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("_bits"))
    at = F.bitmap_bit_position(spot).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = docs.join(F.broadcast(maps), F.bitmap_bucket_number(spot) == F.col("_part"), "left")
    return marked, F.coalesce(F.pmod(F.floor(byte / F.pow(F.lit(2), at % 8)), F.lit(2)) == 1, F.lit(False))


def likely_rows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ids are wanted, and few others, without shuffling texts.

    Wanted ids set bits in a map of ``FILTER_BITS``. The map is broadcast: at most 8 MB, whatever the number
    of ids. With very many ids more bits are set, and more other rows pass.
    """
    marked, found = _marked(docs, wanted)
    return marked.where(found).select(*docs.columns)


def unlikely_rows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """All rows of ``docs`` that ``likely_rows`` leaves out; none of them is wanted."""
    marked, found = _marked(docs, wanted)
    return marked.where(~found).select(*docs.columns)
