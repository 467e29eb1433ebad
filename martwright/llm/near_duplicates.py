"""Near-duplicate documents by an LSH forest over min-hash signatures of word shingles.

Every document gets several signatures, each a sequence of min-hash values. Sorting all documents by one
of them puts documents with the longest common signature prefix side by side. Neighbours that
share at least ``MIN_DEPTH`` values become candidates: in a dense region of the order they agree on many
values, in a sparse one on few. Each candidate pair is then confirmed on the full shingle sets.

Neighbours don't cover a run of documents with a common prefix that is longer than the window. Where such a run
isn't one group yet, all its documents of different groups are compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from martwright.llm.components import connected_components
from martwright.llm.lookups import likely_rows
from martwright.llm.storage import read_table, stored
from martwright.llm.word_hashes import mix, shingles, text_blocks, word_hashes

SHINGLE_WORDS = 5
#: Documents are linked from this similarity on: shared shingles per hundred of the union.
MIN_SIMILARITY_PERCENT = 75
#: Number of sorted orders, and of min-hash values in each signature. At similarity 0.75, two documents
#: share a prefix of three values in at least one order with probability 0.99998.
ORDERS, DEPTH, MIN_DEPTH = 20, 6, 3
#: Each document is first compared with so many following ones in each order.
NEIGHBOURS = 4
#: Long runs are compared in blocks of about so many documents, and of so many shingles.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 1 << 19
#: Shingles that are counted at a time.
_COLUMNS = 4096

_FACTORS = mix(np.arange(ORDERS * DEPTH, dtype=np.uint64), 0x2545F4914F6CDD1D) | np.uint64(1)


def _signature(own: np.ndarray) -> bytes:
    """All signatures of a shingle set, two bytes per value, for comparison as bytes."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for a in range(0, len(own), 1024):
        part = own[a : a + 1024]
        np.minimum(least, (_FACTORS[:, None] * part[None, :]).min(axis=1), out=least)
    return mix(least).astype(">u2").tobytes()


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, low, high, signatures = [], [], [], []
        for _, _, data, offsets in text_blocks(batch.column("text")):
            for own in shingles(*word_hashes(data, offsets), SHINGLE_WORDS):
                counts.append(len(own))
                low.append(mix(own, 1).sum())
                high.append(mix(own, 2).sum())
                signatures.append(_signature(own) if len(own) else None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(counts, pa.int64()),
                pa.array(np.array(low, np.uint64).view(np.int64)),
                pa.array(np.array(high, np.uint64).view(np.int64)),
                pa.array(signatures, pa.binary()),
            ],
            ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_blocks(batch.column("text")):
            own = [x.view(np.int64) for x in shingles(*word_hashes(data, offsets), SHINGLE_WORDS)]
            bounds = np.cumsum([0, *map(len, own)]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(own)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[row:end], column], ["doc_id", "shingles"])


def _neighbour_pairs(keys: np.ndarray, trees: np.ndarray, ids: np.ndarray) -> Iterator[pd.DataFrame]:
    """Pairs of close rows of one order that share a long enough prefix. Rows are sorted."""
    for step in range(1, NEIGHBOURS + 1):
        same = (trees[step:] == trees[:-step]) & (keys[step:, :MIN_DEPTH] == keys[:-step, :MIN_DEPTH]).all(axis=1)
        a, b = ids[step:][same], ids[:-step][same]
        yield pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)})


def _adjacent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Candidate pairs within a sorted partition, and its first and last rows to join it to others."""
    held, started = None, False
    for batch in batches:
        if not len(batch):
            continue
        if not started:
            yield batch.head(NEIGHBOURS).assign(a=None, b=None)
            started = True
        held = batch if held is None else pd.concat([held, batch])
        keys = np.frombuffer(b"".join(held["key"]), np.uint16).reshape(len(held), DEPTH)
        for pairs in _neighbour_pairs(keys, held["tree"].to_numpy(), held["doc_id"].to_numpy()):
            yield pairs.assign(tree=None, key=None, doc_id=None)
        held = held.tail(NEIGHBOURS)
    if held is not None:
        yield held.assign(a=None, b=None)


def candidate_pairs(signed: DataFrame) -> DataFrame:
    """Distinct pairs ``a`` > ``b`` of documents that are close in some sorted order.

    The orders are dealt to tasks by ranges of (order, signature, document), so that a large group of
    similar documents is spread over many tasks.
    """
    orders = signed.select(
        "doc_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(ORDERS - 1)), lambda t: F.struct(t.alias("tree"), F.expr("signature").substr(t * (2 * DEPTH) + 1, F.lit(2 * DEPTH)).alias("key")))).alias("x")
    ).select("x.tree", "x.key", "doc_id")
    by = ("tree", "key", "doc_id")
    found = stored(
        orders.repartitionByRange(*by).sortWithinPartitions(*by).mapInPandas(_adjacent, "tree int, key binary, doc_id long, a long, b long"),
        "neighbours",
    )
    edges = found.where("a is null").select("tree", "key", "doc_id").distinct()
    across = edges.groupBy("tree").applyInPandas(
        lambda rows: pd.concat(
            _neighbour_pairs(
                np.frombuffer(b"".join((rows := rows.sort_values(["key", "doc_id"]))["key"]), np.uint16).reshape(len(rows), DEPTH),
                rows["tree"].to_numpy(),
                rows["doc_id"].to_numpy(),
            )
        ),
        "a long, b long",
    )
    return found.where("a is not null").select("a", "b").unionByName(across).distinct()


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full shingle sets of the wanted documents, and of few others."""
    return stored(likely_rows(docs.select("doc_id", "text"), wanted).mapInArrow(_sets, "doc_id long, shingles array<long>"), "shingles")


def confirmed_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    sets = _shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    total = F.size("x") + F.size("y") - F.col("shared")
    both = pairs.join(left, "a").join(right, "b")
    return both.select("a", "b", "x", "y", shared.alias("shared")).where(100 * F.col("shared") >= MIN_SIMILARITY_PERCENT * total).select("a", "b")


def _similar(left: list[np.ndarray], right: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the similar pairs between two lists of shingle sets."""
    sizes = [np.array([len(s) for s in sets]) for sets in (left, right)]
    flat = [np.concatenate(sets) for sets in (left, right)]
    common = np.intersect1d(*flat)
    cells = []
    for own, size in zip(flat, sizes):
        row = np.repeat(np.arange(len(size)), size)
        column = np.searchsorted(common, own)
        known = column < len(common)
        known[known] = common[column[known]] == own[known]
        order = np.argsort(column[known], kind="stable")
        cells.append((row[known][order], column[known][order]))
    shared = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _COLUMNS):
        parts = []
        for (row, column), size in zip(cells, sizes):
            a, b = np.searchsorted(column, [start, start + _COLUMNS])
            part = np.zeros((len(size), min(_COLUMNS, len(common) - start)), np.float32)
            part[row[a:b], column[a:b] - start] = 1
            parts.append(part)
        shared += (parts[0] @ parts[1].T).astype(np.int64)
    return np.nonzero(100 * shared >= MIN_SIMILARITY_PERCENT * (sizes[0][:, None] + sizes[1][None, :] - shared))


def _block_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the groups of similar documents in two blocks of a run, or within one block."""
    one = rows["low"].iloc[0] == rows["high"].iloc[0]
    left = rows if one else rows[rows["block"] == rows["low"]]
    right = rows if one else rows[rows["block"] == rows["high"]]
    # Members of the largest group needn't be compared with each other.
    largest = rows["component"].mode().iloc[0]
    inside, others = left["component"] == largest, right["component"] != largest
    found = [np.zeros((0, 2), np.int64)]
    for x, y in ((left[~inside], right), (left[inside], right[others])):
        if len(x) and len(y):
            a, b = _similar(x["shingles"].tolist(), y["shingles"].tolist())
            found.append(np.unique(np.stack((x["component"].to_numpy()[a], y["component"].to_numpy()[b]), axis=1), axis=0))
    links = np.concatenate(found)
    links = links[links[:, 0] != links[:, 1]]
    return pd.DataFrame({"a": links.max(axis=1), "b": links.min(axis=1)}).drop_duplicates()


def links_in_long_runs(signed: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between groups that only a full comparison of long runs finds.

    ``signed`` has doc_id, n_shingles, signature and the ``component`` known so far. A run holds the documents with
    the same first ``MIN_DEPTH`` values in one order. Its documents are dealt to blocks, and each pair of blocks is a
    task of its own, so no task grows with the run.
    """
    prefixes = F.transform(
        F.sequence(F.lit(0), F.lit(ORDERS - 1)),
        lambda t: F.struct(t.alias("tree"), F.col("signature").substr(t * (2 * DEPTH) + 1, F.lit(2 * MIN_DEPTH)).alias("prefix")),
    )
    members = signed.select("doc_id", "n_shingles", "component", F.explode(prefixes).alias("run")).select("run.*", "doc_id", "n_shingles", "component")
    runs = (
        members.groupBy("tree", "prefix")
        .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"), F.min("component").alias("first"), F.max("component").alias("last"))
        .where((F.col("n") > NEIGHBOURS + 1) & (F.col("first") != F.col("last")))
        .select("tree", "prefix", F.ceil(F.greatest(F.col("n") / BLOCK_DOCUMENTS, F.col("total") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    )
    members = stored(members.join(runs, ["tree", "prefix"]).drop("n_shingles"), "long-runs")
    sets = _shingle_sets(docs, members.select("doc_id").distinct())
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (
        members.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("tree", "prefix", "doc_id", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    return dealt.join(sets, "doc_id").groupBy("tree", "prefix", "low", "high").applyInPandas(_block_links, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: its number of shingles, its group and whether it stays.

    ``component_id`` is the smallest ``doc_id`` that can be reached over similar documents; that document is
    kept. A null text, or one without words, is similar to nothing. Only ``doc_id`` (unique) and
    ``text`` are read; an empty table gives an empty result.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(_sign, "doc_id long, n_shingles long, set_a long, set_b long, signature binary"), "signatures")
    same_set = ["set_a", "set_b", "n_shingles"]
    filled = signed.where("n_shingles > 0")
    firsts = filled.groupBy(*same_set).agg(F.min("doc_id").alias("first"), F.min_by("signature", "doc_id").alias("signature"))
    firsts = stored(firsts, "distinct-sets")
    pairs = stored(candidate_pairs(firsts.select(F.col("first").alias("doc_id"), "signature")), "candidates")
    groups = connected_components(confirmed_pairs(pairs, docs))
    known = firsts.join(groups, firsts["first"] == groups["node"], "left").select(
        F.col("first").alias("doc_id"), "n_shingles", "signature", F.coalesce("component", "first").alias("component")
    )
    more = stored(links_in_long_runs(known, docs), "long-run-links")
    if not more.isEmpty():
        groups = connected_components(groups.select("node", "component").unionByName(more.select(F.col("a").alias("node"), F.col("b").alias("component"))))
    grouped = firsts.join(groups, firsts["first"] == groups["node"], "left").select(*same_set, F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.join(grouped, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without all but the first document of each group of near duplicates."""
    copies = near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))
