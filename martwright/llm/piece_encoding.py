"""Encoding texts into the ids of a sentencepiece model, and decoding them again.

No piece of such a vocabulary goes on past a white-space marker, so marked words don't influence each other. Each
task cuts its texts at such places, segments each distinct chunk once and joins its ids back at every position where
it occurs (see ``chunk_table``). Nothing is shuffled: a table of the whole corpus's words would have to be joined to
every word of every text, or sent to all tasks however large it is.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from martwright.llm.chunk_table import marked_texts, piece_processor, piece_table
from martwright.llm.storage import read_table

MODEL_FILE = "piece_bpe_32k.model"
#: Ids that are decoded together, about.
DECODED_IDS = 1 << 20


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id and ``ids`` of each text, without begin and end ids, as the model's own library gives them.

    A null or empty text has no ids; texts may be of any length. Other columns are ignored, and rows with equal
    ids or texts stay apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(shared.value)
        for batch in batches:
            row = 0
            for ids, ends in table(marked_texts(batch.column(1))):
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.view("<i4")))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(lists)), lists], ["doc_id", "ids"])
                row += len(lists)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the ``text`` of its ``ids``, as the model's own library decodes them. No ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    others = [c for c in encoded.columns if c not in ("ids", "text")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = piece_processor(shared.value)
        for batch in batches:
            ids = batch.column(batch.num_columns - 1)
            total = np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())))
            row = 0
            while row < len(ids):
                end = max(row + 1, int(np.searchsorted(total, total[row] + DECODED_IDS, "right")) - 1)
                texts = [processor.decode(own) if own else "" for own in ids.slice(row, end - row).to_pylist()]
                kept = batch.slice(row, end - row).columns[:-1]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], [*others, "text"])
                row = end

    kept = encoded.select(*others, "ids")
    schema = kept.drop("ids").withColumn("text", F.lit("").cast("string")).schema
    return kept.mapInArrow(decode, schema)


def document_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many ids each document has, and digests of the ids and of the text that they decode to."""
    model = read_model()
    encoded = encode_documents(read_table(spark, sf_dir, "documents"), model)
    digests = encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "ids",
    )
    decoded = decode_documents(digests, model)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
