"""Near-duplicate vectors by cosine similarity, compared tile by tile in the order of their principal axes.

Vectors are turned so that the leading coordinates hold most of their length. A pair's leading coordinates
are multiplied first; the rest can add at most the product of what is left of both lengths. Most pairs can't reach the
threshold any more, and only the others are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from martwright.llm.components import connected_components
from martwright.llm.storage import read_table, stored

MIN_COSINE = 0.95
#: Vectors in a tile, on average, and leading coordinates that are multiplied first.
TILE, LEADING = 4096, 16
#: Vectors from which the borders of the tiles are taken.
BORDER_SAMPLE = 20_000
_ROWS = 256


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """The axes of all vectors by falling share of their length, as columns."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            x = _unit(_matrix(batch["embedding"]))
            total += x.T @ x
        yield pd.DataFrame({"row": np.arange(size), "products": list(total)})

    parts = vectors.select("embedding").mapInPandas(products, "row int, products array<double>")
    sums = parts.select("row", F.posexplode("products")).groupBy("row", "pos").agg(F.sum("col").alias("x")).toPandas()
    total = np.zeros((size, size))
    total[sums["row"], sums["pos"]] = sums["x"]
    return np.linalg.eigh(total)[1][:, ::-1]


def tile_borders(sample: np.ndarray, depth: int) -> np.ndarray:
    """Medians that halve the sample again and again, along one leading axis after the other; children of i are 2 i and 2 i + 1."""
    borders, parts = np.zeros(1 << depth), {1: sample}
    for i in range(1, 1 << depth):
        part, axis = parts.pop(i), (i.bit_length() - 1) % sample.shape[1]
        borders[i] = np.median(part[:, axis]) if len(part) else 0.0
        above = part[:, axis] > borders[i]
        parts[2 * i], parts[2 * i + 1] = part[~above], part[above]
    return borders


def _tiles(x: np.ndarray, borders: np.ndarray) -> np.ndarray:
    at = np.ones(len(x), np.int64)
    while len(at) and at[0] < len(borders):
        axis = (int(at[0]).bit_length() - 1) % x.shape[1]
        at = 2 * at + (x[:, axis] > borders[at])
    return at - len(borders)


def _near_tiles(borders: np.ndarray, axes: int, reach: float) -> list[tuple[int, int]]:
    """Pairs of tiles that are close enough in the leading axes to hold similar vectors."""
    n = len(borders)
    low, high = np.full((2 * n, axes), -np.inf), np.full((2 * n, axes), np.inf)
    for i in range(1, n):
        axis = (i.bit_length() - 1) % axes
        low[2 * i] = low[2 * i + 1] = low[i]
        high[2 * i] = high[2 * i + 1] = high[i]
        high[2 * i, axis] = low[2 * i + 1, axis] = borders[i]
    low, high = low[n:], high[n:]
    pairs = []
    for a in range(n):
        gap = np.maximum(np.maximum(low[a] - high[a:], low[a:] - high[a]), 0)
        pairs += [(a, a + int(b)) for b in np.flatnonzero((gap**2).sum(axis=1) <= reach**2)]
    return pairs


def _spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect what the given ones do."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        if (label[a] == least).all() and (label[b] == least).all():
            break
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def _similar(left: np.ndarray, right: np.ndarray, axes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of similar vectors, for some rows of ``left`` at a time."""
    x, y = (left @ axes).astype(np.float32), (right @ axes).astype(np.float32)
    rest_x, rest_y = (np.sqrt(np.maximum(0, (v[:, LEADING:] ** 2).sum(axis=1))) for v in (x, y))
    for i in range(0, len(x), _ROWS):
        product = x[i : i + _ROWS, :LEADING] @ y[:, :LEADING].T
        product += rest_x[i : i + _ROWS, None] * rest_y[None, :]
        a, b = np.nonzero(product >= MIN_COSINE - 1e-4)
        for k in range(0, len(a), 1 << 16):
            own, other = a[k : k + (1 << 16)] + i, b[k : k + (1 << 16)]
            close = np.einsum("ij,ij->i", left[own], right[other]) >= MIN_COSINE
            yield own[close], other[close]


def _similar_in_tiles(vectors: DataFrame, size: int, count: int) -> DataFrame:
    """Per pair of tiles: how many others each vector is similar to, and links that connect them."""
    axes = principal_axes(vectors, size)
    leading = min(4, size)
    share = min(1.0, BORDER_SAMPLE / count)
    sample = vectors.select("embedding").sample(share, seed=1).toPandas()["embedding"]
    depth = max(0, int(np.ceil(np.log2(count / TILE))))
    borders = tile_borders(_unit(_matrix(sample)) @ axes[:, :leading] if len(sample) else np.zeros((0, leading)), depth)
    pairs = _near_tiles(borders, leading, np.sqrt(2 - 2 * MIN_COSINE) + 1e-6)
    of_tile: list[list[tuple[int, bool]]] = [[] for _ in borders]
    for pair, (a, b) in enumerate(pairs):
        of_tile[a].append((pair, True))
        if b != a:
            of_tile[b].append((pair, False))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tiles = _tiles(_unit(_matrix(batch["embedding"])) @ axes[:, :leading], borders)
            for tile in np.unique(tiles):
                own = batch[tiles == tile]
                for pair, first in of_tile[tile]:
                    yield own.assign(pair=pair, first=first)

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        one = pairs[key[0]][0] == pairs[key[0]][1]
        left = rows[rows["first"]]
        right = left if one else rows[~rows["first"]]
        if left.empty or right.empty:
            return pd.DataFrame({"vec_id": [], "links": [], "other": []})
        ids, others = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        copies, other_copies = left["copies"].to_numpy(), right["copies"].to_numpy()
        links, other_links = np.zeros(len(ids), np.int64), np.zeros(len(others), np.int64)
        joined = []
        for a, b in _similar(_unit(_matrix(left["embedding"])), _unit(_matrix(right["embedding"])), axes):
            if one:
                a, b = a[a != b], b[a != b]
            np.add.at(links, a, other_copies[b])
            np.add.at(other_links, b, copies[a])
            joined.append(_spanning_links(ids[a], others[b]))
        found = [pd.DataFrame({"vec_id": ids[links > 0], "links": links[links > 0]})]
        if not one:
            found.append(pd.DataFrame({"vec_id": others[other_links > 0], "links": other_links[other_links > 0]}))
        a, b = _spanning_links(*(np.concatenate(x) for x in zip(*joined))) if joined else ([], [])
        return pd.concat([*found, pd.DataFrame({"vec_id": a, "other": b})]).reindex(columns=["vec_id", "links", "other"])

    dealt = vectors.mapInPandas(deal, "vec_id long, copies long, embedding array<float>, pair int, first boolean")
    return dealt.groupBy("pair").applyInPandas(compare, "vec_id long, links long, other long")


def _similar_in_length(rows: pd.DataFrame) -> pd.DataFrame:
    """What ``_similar_in_tiles`` returns, for the few vectors of one length."""
    ids, copies, x = rows["vec_id"].to_numpy(), rows["copies"].to_numpy(), _unit(_matrix(rows["embedding"]))
    links, joined = np.zeros(len(ids), np.int64), []
    for i in range(0, len(x), _ROWS):
        a, b = np.nonzero(x[i : i + _ROWS] @ x.T >= MIN_COSINE)
        a, b = a[a + i != b] + i, b[a + i != b]
        np.add.at(links, a, copies[b])
        joined.append(_spanning_links(ids[a], ids[b]))
    a, b = _spanning_links(*(np.concatenate(part) for part in zip(*joined)))
    found = pd.DataFrame({"vec_id": ids[links > 0], "links": links[links > 0]})
    return pd.concat([found, pd.DataFrame({"vec_id": a, "other": b})]).reindex(columns=["vec_id", "links", "other"])


def vector_groups(vectors: DataFrame) -> DataFrame:
    """One row per vector: the number of similar others, its group, and whether it stays.

    Needs ``vec_id`` (unique) and ``embedding``. ``component_id`` is the smallest ``vec_id`` that can be
    reached over similar vectors; that vector is kept. Null and zero vectors and those with null or non-finite components
    are similar to nothing, and others only to vectors of their own length.
    """
    kind = "array<float>"
    vectors = vectors.select("vec_id", F.col("embedding").cast(kind).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists("embedding", lambda x: x != 0))
    distinct = stored(usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).select("vec_id", "copies", "embedding"), "vectors")
    length = F.size("embedding")
    lengths = distinct.groupBy(length.alias("size")).agg(F.count("*").alias("n"))
    frequent = lengths.where(F.col("n") > TILE).collect() or lengths.orderBy(F.desc("n"), "size").limit(1).collect()
    rare = distinct.where(~length.isin([x["size"] for x in frequent]))
    found = rare.groupBy(length).applyInPandas(_similar_in_length, "vec_id long, links long, other long")
    for x in frequent:
        found = found.unionByName(_similar_in_tiles(distinct.where(length == x["size"]), x["size"], x["n"]))
    found = stored(found, "similar-vectors")
    groups = connected_components(found.where("other is not null").select("vec_id", "other"))
    links = found.where("links is not null").groupBy("vec_id").agg(F.sum("links").alias("links"))
    judged = (
        distinct.join(links, "vec_id", "left")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
    )
    component = F.coalesce("component", "vec_id")
    return vectors.join(judged, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of all embeddings, whatever their labels."""
    return vector_groups(read_table(spark, sf_dir, "embeddings"))
