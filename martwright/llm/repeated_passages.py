"""Removal of long passages that occur more than once in a corpus, by a run-length compressed index.

Two equal passages of ``LENGTH`` bytes contain the same anchor at the same place: the byte string with
the smallest hash among all those of ``ANCHOR`` bytes in the passage. So only the surroundings of anchors that occur
again can hold repeats. Equal surroundings are kept once, and the rest go to groups by anchor. Each group streams over its
texts, aligned at their anchors, through a run-length compressed Burrows-Wheeler transform that gives every text's longest
match with another one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from martwright.llm.lookups import likely_rows, unlikely_rows
from martwright.llm.storage import read_table, stored
from martwright.llm.word_hashes import BLOCK_BYTES, byte_sums, mix, spread, text_blocks

LENGTH, ANCHOR = 400, 128
#: Positions of an anchor within a passage.
PLACES = LENGTH - ANCHOR + 1
#: A repeated passage reaches at least ``STEP * i`` bytes to the left of its anchor and covers a string of
#: ``LENGTH - STEP`` bytes from there, for one i from 0 to 3.
STEP = (LENGTH - ANCHOR) // 4
#: Surroundings that one group indexes, on average.
GROUP_TEXTS = 4000
#: An anchor with more different surroundings than this doesn't go to a group; its passages are compared by hash.
MAX_VARIANTS = 50_000
#: Surroundings with more than this part of all anchors are sent to all tasks.
HOT_PARTS = 1000

PARTS = ["part0", "part1", "part2", "part3"]
_NONE = np.uint64(np.iinfo(np.uint64).max)


def _sliding(values: np.ndarray, width: int, best: np.ufunc, empty: np.uint64) -> np.ndarray:
    """The least or largest of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, empty)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:n], ahead[width - 1 : width - 1 + n])


def _string_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return mix(spread(byte_sums(data), first, last))


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: position, hash, hash of all that passages with it can cover, and of four parts of that.

    A part that would reach beyond the text has hash 0.
    """
    found = []
    step = BLOCK_BYTES - 2 * LENGTH
    for a in range(0, max(1, len(data) - LENGTH + 1), step):  # parts overlap, so that each passage is whole in one
        part = data[max(0, a - PLACES) : a + step + 2 * LENGTH - PLACES]
        if len(part) < LENGTH:
            continue
        at = np.arange(len(part) - ANCHOR + 1)
        hashes = _string_hashes(part, at, at + ANCHOR)
        least = _sliding(hashes, PLACES, np.minimum, _NONE)
        padded = np.zeros(len(least) + 2 * (PLACES - 1), np.uint64)
        padded[PLACES - 1 : PLACES - 1 + len(least)] = least
        chosen = np.flatnonzero(_sliding(padded, PLACES, np.maximum, np.uint64(0)) == hashes)
        found.append((chosen + max(0, a - PLACES), hashes[chosen]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty((0, 4), np.uint64)
    at, where = np.unique(np.concatenate([x for x, _ in found]), return_index=True)
    hashes = np.concatenate([x for _, x in found])[where]
    around, parts = np.empty(len(at), np.uint64), np.zeros((len(at), 4), np.uint64)
    for i in range(0, len(at), 1000):
        own = at[i : i + 1000]
        for j in np.split(np.arange(len(own)), np.flatnonzero(np.diff((own - own[0]) // (BLOCK_BYTES // 2))) + 1):
            low, high = np.maximum(own[j] - PLACES + 1, 0), np.minimum(own[j] + LENGTH, len(data))
            sums = byte_sums(data[low[0] : high[-1]])
            around[i + j] = mix(mix(spread(sums, low - low[0], high - low[0])) + (own[j] - low).astype(np.uint64), 7)
            for k in range(4):
                first = own[j] - STEP * k
                inside = (first >= low) & (first + LENGTH - STEP <= high)
                first = first[inside] - low[0]
                parts[i + j[inside], k] = mix(spread(sums, first, first + LENGTH - STEP)) >> np.uint64(33)
    return at, hashes, around, parts


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for row, end, data, offsets in text_blocks(batch.column("text")):
            own = [anchors(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            *columns, parts = (np.concatenate(x) for x in zip(*own))
            columns = [np.repeat(ids[row:end], [len(x[0]) for x in own]), *columns]
            arrays = [*(pa.array(c.view(np.int64)) for c in columns), *(pa.array(parts[:, k].astype(np.int32)) for k in range(4))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "at", "anchor", "around", *PARTS])


def aligned_matches(left: np.ndarray, right: np.ndarray, right_sizes: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What of each text lies in passages that another text of its group has at the same place.

    ``left`` and ``right`` hold the bytes before an anchor (nearest first) and from it on, one row per text, padded with 0xFF.
    Returns how far the repeated stretch reaches to the left and to the right; both are 0 if there is none.

    This builds the positional Burrows-Wheeler transform of the texts, column by column away from the anchor: texts with equal
    bytes so far stay together, in the order of what follows them. ``shared`` is sampled where rows meet: the
    match of a row with the one above. Where a column has a single run of equal bytes, order and samples stay; other
    runs are split, and their samples are the least ones between the rows that come together.
    """
    key = np.ascontiguousarray(right).view(f"S{right.shape[1]}").ravel()
    order = np.lexsort((key, groups))
    rows, sizes = right[order], right_sizes[order]
    differs = rows[1:] != rows[:-1]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), right.shape[1])
    shared = np.concatenate(([0], np.minimum(shared, np.minimum(sizes[1:], sizes[:-1]))))
    runs = groups[order].astype(np.int64)
    shared[1:][runs[1:] != runs[:-1]] = 0
    low, high = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    for reach in range(PLACES):
        if reach:
            column = left[order, reach - 1]
            ends = runs[1:] != runs[:-1]
            if ((column[1:] != column[:-1]) & ~ends).any() or (column == 0xFF).any():
                by = np.lexsort((column, runs))  # stable, so the order of what follows stays
                by = by[column[by] != 0xFF]
                if not len(by):
                    break
                runs = runs[by] * 256 + column[by]
                together = np.concatenate(([False], runs[1:] == runs[:-1]))
                between = np.stack((np.concatenate(([0], by[:-1])) + 1, by + 1), axis=1)[together].ravel()
                least = np.minimum.reduceat(np.append(shared, 0), between)[::2] if len(between) else shared[:0]
                order, shared = order[by], np.zeros(len(by), np.int64)
                shared[together] = least
                runs = np.cumsum(~together)
        longest = np.maximum(shared, np.append(shared[1:], 0))
        found = longest + reach >= LENGTH
        own = order[found]
        low[own] = reach
        high[own] = np.maximum(high[own], longest[found])
        if reach % 16 == 0:  # rows that can't match any more go, with those they would have matched
            open_ = np.maximum(longest, 0) >= ANCHOR
            if not open_.all():
                order, runs, shared = order[open_], runs[open_], shared[open_]
                if not len(order):
                    break
    return low, high


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """The borders (start, end, start, ...) of what the given stretches cover together."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    inside = np.concatenate(([False], np.cumsum(change)[:-1] > 0, [False]))
    return np.flatnonzero(inside[1:] != inside[:-1])


def _padded(parts: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(x.ljust(width, b"\xff") for x in parts), np.uint8).reshape(len(parts), width)


def _index_group(rows: pd.DataFrame) -> pd.DataFrame:
    """What of each text of a group of anchors is repeated, as a stretch relative to its anchor."""
    rows = rows.sort_values(["anchor", "around"], ignore_index=True)
    before = [body[:at][::-1] for body, at in zip(rows["body"], rows["left"])]
    after = [body[at:] for body, at in zip(rows["body"], rows["left"])]
    sizes = np.array([len(x) for x in after])
    low, high = aligned_matches(_padded(before, PLACES), _padded(after, LENGTH), sizes, pd.factorize(rows["anchor"])[0])
    return rows[["anchor", "around"]].assign(low=-low, high=high)[high > 0]


def _passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of every passage of each text."""
    for batch in batches:
        for row in batch.itertuples():
            data = np.frombuffer(row.body, np.uint8)
            at = np.arange(max(0, len(data) - LENGTH + 1))
            yield pd.DataFrame({"anchor": row.anchor, "around": row.around, "low": at - row.left, "passage": _string_hashes(data, at, at + LENGTH).view(np.int64)})


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for text, wanted in zip(batch["text"], batch["wanted"]):
            data = text.encode()
            rows = [(w["anchor"], w["around"], data[max(0, w["at"] - PLACES + 1) : w["at"] + LENGTH], min(w["at"], PLACES - 1)) for w in wanted]
            yield pd.DataFrame(rows, columns=["anchor", "around", "body", "left"])


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """(doc_id, low, high): stretches of bytes that lie in repeated passages. They may overlap."""
    found = stored(
        docs.select("doc_id", "text").mapInArrow(_find_anchors, f"doc_id long, at long, anchor long, around long, {', '.join(f'{p} int' for p in PARTS)}"), "anchors"
    )
    parts = [F.first(p).alias(p) for p in PARTS]
    variants = stored(found.groupBy("anchor", "around").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "at")).alias("first"), *parts), "variants")
    # Surroundings with a copy are repeated as a whole. Others are searched for, if they share a part with different ones.
    copied = variants.where("copies > 1").select("anchor", "around", F.lit(1 - PLACES).cast("long").alias("low"), F.lit(LENGTH).cast("long").alias("high"))
    several = variants.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    each = variants.join(several, "anchor").select("anchor", "around", "copies", "first", F.posexplode(F.array(*PARTS)).alias("k", "part")).where("part != 0")
    shared = each.groupBy("anchor", "k", "part").agg(F.count("*").alias("n"), F.min("copies").alias("least")).where("n > 1 and least = 1")
    wanted = each.join(shared, ["anchor", "k", "part"]).select("anchor", "around", "first").distinct()
    per_doc = stored(wanted.groupBy("first.doc_id").agg(F.collect_list(F.struct("first.at", "anchor", "around")).alias("wanted")), "wanted")
    texts = likely_rows(docs.select("doc_id", "text"), per_doc.select("doc_id")).join(per_doc, "doc_id").select("text", "wanted")
    bodies = stored(texts.mapInPandas(_surroundings, "anchor long, around long, body binary, left long"), "surroundings")
    hot = bodies.groupBy("anchor").count().where(F.col("count") > MAX_VARIANTS).select("anchor")
    groups = F.lit(max(1, -(-bodies.count() // GROUP_TEXTS)))
    stretch = "anchor long, around long, low long, high long"
    searched = bodies.join(hot, "anchor", "left_anti").groupBy(F.pmod(F.xxhash64("anchor"), groups)).applyInPandas(_index_group, stretch)
    passages = bodies.join(hot, "anchor", "left_semi").repartition("anchor", "around").mapInPandas(_passages, "anchor long, around long, low long, passage long")
    same = ["anchor", "low", "passage"]
    again = passages.groupBy(*same).count().where("count > 1")
    compared = passages.join(again, same).select("anchor", "around", "low", (F.col("low") + LENGTH).alias("high"))
    # All stretches of one text contain its anchor, so together they are a single one.
    every = copied.unionByName(searched).unionByName(compared)
    stretches = every.groupBy("anchor", "around").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    # At most HOT_PARTS surroundings can be this frequent. They are repeated as a whole, so their places need no join that
    # would gather them in one task.
    frequent = variants.where(F.col("copies") > found.count() / HOT_PARTS).where("copies > 1").select("anchor", "around", F.lit(True).alias("frequent"))
    placed = found.join(F.broadcast(frequent), ["anchor", "around"], "left")
    whole = placed.where("frequent").select("doc_id", "at", F.lit(1 - PLACES).alias("low"), F.lit(LENGTH).alias("high"))
    others = placed.where("frequent is null").join(stretches, ["anchor", "around"]).select("doc_id", "at", "low", "high")
    return whole.unionByName(others).select("doc_id", (F.col("at") + F.col("low")).alias("low"), (F.col("at") + F.col("high")).alias("high"))


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, stretches in zip(batch["doc_id"], batch["text"], batch["stretches"]):
            data = text.encode()
            low = np.maximum([s["low"] for s in stretches], 0)
            high = np.minimum([s["high"] for s in stretches], len(data))
            long_enough = high - low >= LENGTH
            borders = _covered(low[long_enough], (high - low)[long_enough], len(data))
            kept = b"".join(data[a:b] for a, b in zip([0, *borders[1::2]], [*borders[::2], len(data)]))
            rows.append((doc, len(data) - len(kept), len(borders) // 2, kept))
        yield pd.DataFrame(rows, columns=["doc_id", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document that has repeated passages: n_removed (bytes), n_spans and ``kept``, its other bytes.

    A byte goes if it lies in any string of ``LENGTH`` bytes that starts more than once in the corpus, within one
    document or across several; no copy stays. Needs ``doc_id`` (unique) and ``text``. Null, empty and shorter texts have no
    repeats. ``kept`` may cut characters in two.
    """
    per_doc = stored(repeated_stretches(docs).distinct().groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("stretches")), "stretches")
    texts = likely_rows(docs.select("doc_id", "text"), per_doc.select("doc_id")).join(per_doc, "doc_id")
    return texts.mapInPandas(_remove, "doc_id long, n_removed long, n_spans long, kept binary").where("n_removed > 0")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document's ``text`` without repeated passages, as bytes, and what was removed: n_bytes, n_removed and n_spans.

    Texts without repeats aren't shuffled.
    """
    plain = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    removed = stored(remove_repeats(docs), "kept")
    none = F.lit(0).cast("long")
    untouched = unlikely_rows(plain, removed).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), F.col("text").cast("binary").alias("text"))
    likely = likely_rows(plain, removed.select("doc_id")).join(removed, "doc_id", "left")
    return untouched.unionByName(
        likely.select(
            "doc_id",
            F.octet_length("text").cast("long").alias("n_bytes"),
            F.coalesce("n_removed", none).alias("n_removed"),
            F.coalesce("n_spans", none).alias("n_spans"),
            F.coalesce("kept", F.col("text").cast("binary")).alias("text"),
        )
    )


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is removed from each document, a digest of the rest and the rest itself; bytes of cut characters show as U+FFFD."""
    cleaned = without_repeats(read_table(spark, sf_dir, "documents"))
    text = F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"), text)
