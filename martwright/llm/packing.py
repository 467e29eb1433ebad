"""Packing of tokenised documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence. Pieces are then dealt to random groups of bounded
size, and each group packs its own by first-fit decreasing: longest piece first, into the first
open sequence with room for it. A tournament tree over the free space of all sequences finds that one in
logarithmic time.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from martwright.llm.chunk_table import byte_level_table
from martwright.llm.storage import read_table, stored

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Pieces that one group packs, on average.
GROUP_PIECES = 20_000
#: Pieces that a task hands on together.
BATCH_PIECES = 4_000


def document_ids(texts: pa.Array, definition: str) -> Iterator[bytes]:
    """The ids of each text as little-endian unsigned 32-bit numbers, as the tokenizer's plain call gives them.

    Strings of special tokens become those tokens; texts that hold any go to the tokenizer whole.
    """
    special = "|".join(re.escape(t["content"]) for t in json.loads(definition)["added_tokens"])
    marked = pc.match_substring_regex(texts.fill_null(""), special) if special else pa.array([False] * len(texts))
    ordinary = pc.if_else(marked, "", texts)
    row = 0
    for ids, ends in byte_level_table(definition)(ordinary):
        data, ends = ids.tobytes(), (4 * ends).tolist()
        for a, b in zip(ends, ends[1:]):
            if marked[row].as_py():
                yield np.array(plain_tokenizer(definition).encode(texts[row].as_py(), add_special_tokens=False).ids, "<u4").tobytes()
            else:
                yield data[a:b]
            row += 1


@lru_cache(maxsize=1)
def plain_tokenizer(definition: str) -> Tokenizer:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def token_pieces(docs: DataFrame, definition: str, keep_ids: bool = False) -> DataFrame:
    """Each document's pieces of at most ``SEQUENCE_TOKENS`` ids, an end mark included.

    ``definition`` is the tokenizer's JSON. Returns doc_id, start, length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit numbers), doc_tokens and, if asked for, the ids themselves.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    step = 4 * SEQUENCE_TOKENS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = [], []
            for doc, own in zip(batch.column(0).to_pylist(), document_ids(batch.column(1), shared.value)):
                own += end
                for a in range(0, len(own), step):
                    piece = own[a : a + step]
                    rows.append((doc, a // 4, len(piece) // 4, zlib.crc32(piece), len(own) // 4))
                    if keep_ids:
                        ids.append(np.frombuffer(piece, "<u4").astype(np.int32))
                if len(rows) >= BATCH_PIECES:
                    yield piece_batch(rows, ids)
                    rows, ids = [], []
            if rows:
                yield piece_batch(rows, ids)

    def piece_batch(rows: list[tuple], ids: list[np.ndarray]) -> pa.RecordBatch:
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)] + ([pa.array(ids, pa.list_(pa.int32()))] if keep_ids else [])
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][: len(columns)])

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def first_fit(sizes: list[int], capacity: int) -> Iterator[tuple[int, int]]:
    """The bin and the offset in it of each size in turn, each in the first bin with room for it."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # of the winner below each node; children of i are 2 i and 2 i + 1
    for size in sizes:
        i = 1
        while i < leaves:
            i *= 2
            if room[i] < size:
                i += 1
        yield i - leaves, capacity - room[i]
        room[i] -= size
        while i > 1:
            i //= 2
            best = max(room[2 * i], room[2 * i + 1])
            if room[i] == best:
                break
            room[i] = best


def pack_pieces(pieces: DataFrame, seed: int = 0) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and the ``offset`` in it at which each one lies.

    Needs doc_id, start and length (at most ``SEQUENCE_TOKENS``); other columns pass through. Ties are broken by document
    and start, so the result doesn't depend on partitioning. An empty table gives an empty result.
    """
    groups = -(-pieces.count() // GROUP_PIECES)

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        placed = np.array(list(first_fit(rows["length"].tolist(), SEQUENCE_TOKENS)), np.int64)
        return rows.assign(sequence_id=(key[0] << 32) + placed[:, 0], offset=placed[:, 1]).drop(columns="_group")

    group = F.pmod(F.xxhash64("doc_id", "start", F.lit(seed)), F.lit(max(1, groups)))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return pieces.withColumn("_group", group).groupBy("_group").applyInPandas(pack, schema)


def _definition(tokenizer: str | None) -> str:
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def packed_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies: one row per piece, without the ids.

    ``tokenizer`` is the path of a tokenizer's JSON file, by default the byte-level one in the folder
    that TOKENIZER_DIR names. A null text is empty and has only the end mark.
    """
    return pack_pieces(stored(token_pieces(docs, _definition(tokenizer)), "pieces"))


def packed_sequences(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The sequences themselves: sequence_id and up to ``SEQUENCE_TOKENS`` ids, unpadded."""
    packed = pack_pieces(stored(token_pieces(docs, _definition(tokenizer), keep_ids=True), "pieces"))
    in_order = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(in_order, lambda x: x["ids"])).alias("ids"))


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packing of all documents."""
    return packed_documents(read_table(spark, sf_dir, "documents"))
