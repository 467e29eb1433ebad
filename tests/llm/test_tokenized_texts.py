"""Encoding by distinct chunks, against the tokenizers' own libraries. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest

from martwright.llm import chunk_table, piece_encoding, token_alignment

PARTS = [
    "a", "b", "the", "Word", " ", "  ", "\n", "\t", "\r\n", "'s", "'", "don't", "é", "ü", "à", "—", "’", "12", "3", ".", ",", "!?", "$$$", "://",
    "▁", "\x01", "\x00", "\x85", "\xa0", "　", " ", "​", "😀", "中文", "²", "ﬁ", "Å", "()", "_", "<|endoftext|>", "<s>", "<0x0A>",
]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    mixed = ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    return [None, "", " ", "\n", "▁", "x" * 5000, "word, " * 3000, *mixed, *mixed[:10]]


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def ids_by_text(table: chunk_table.ChunkTable, texts: pa.Array) -> list[list[int]]:
    return [ids[a:b].tolist() for ids, ends in table(texts) for a, b in zip(ends, ends[1:])]


def test_byte_level_ids_equal_those_of_the_library(texts, definition, monkeypatch):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(definition)
    whole.encode_special_tokens = True
    expected = [e.ids for e in whole.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert ids_by_text(chunk_table.byte_level_table(definition), pa.array(texts)) == expected
    monkeypatch.setattr(chunk_table, "MAX_CHUNKS", 500)  # a table that is often full, and blocks of few texts
    monkeypatch.setattr(chunk_table, "BLOCK_BYTES", 2000)
    assert ids_by_text(chunk_table.byte_level_table(definition), pa.array(texts, pa.large_string()).slice(3)) == expected[3:]


def test_piece_ids_equal_those_of_the_library(spark, texts):
    model = piece_encoding.read_model()
    whole = chunk_table.piece_processor(model)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = piece_encoding.encode_documents(docs, model)
    found = {r.doc_id: r for r in piece_encoding.decode_documents(encoded.withColumn("copy", encoded.ids), model).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = whole.encode(text or "")
        assert (found[i].copy, found[i].text) == (ids, whole.decode(ids))
    assert piece_encoding.encode_documents(docs.limit(0), model).count() == 0


def test_digests_of_encodings(spark, tmp_path):
    rows = [(1, "Two words, two  words."), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in piece_encoding.document_encodings(spark, str(tmp_path)).collect()}
    ids = chunk_table.piece_processor(piece_encoding.read_model()).encode(rows[0][1])
    assert found[1].n_tokens == len(ids)
    assert found[1].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert found[1].decoded_sha256 == hashlib.sha256(rows[0][1].encode()).hexdigest()
    assert (found[2].n_tokens, found[2].ids_sha256, found[2].decoded_sha256) == (0, *[hashlib.sha256(b"").hexdigest()] * 2)


def test_alignment_equals_full_comparison(spark, texts, definition, tmp_path):
    from tokenizers import Tokenizer

    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    whole = Tokenizer.from_str(definition)
    whole.encode_special_tokens = True
    processor = chunk_table.piece_processor(piece_encoding.read_model())
    a_bytes, b_bytes = chunk_table.byte_level_entries(definition), chunk_table.piece_entries(processor)

    def ends(ids: list[int], entries: list[bytes]) -> list[int]:
        return list(accumulate(len(entries[i]) for i in ids))

    expected, pairs = {}, Counter()
    for doc, text in enumerate(texts):
        a, b = whole.encode(" " + (text or "")).ids, processor.encode(text or "")
        if not text or b"".join(a_bytes[i] for i in a) != b"".join(b_bytes[i] for i in b):
            expected[doc] = (0, 0, [], "")
            continue
        a_ends, b_ends = ends(a, a_bytes), ends(b, b_bytes)
        b_at = {e: j for j, e in enumerate(b_ends)}
        groups, links, i, j = [], [], 0, 0
        for k, e in enumerate(a_ends):
            if e in b_at:
                groups.append(",".join(map(str, a[i : k + 1])) + "|" + ",".join(map(str, b[j : b_at[e] + 1])))
                links.append((a[k], b[b_at[e]]))
                i, j = k + 1, b_at[e] + 1
        pairs.update(links)
        expected[doc] = (len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest())
    best: dict[int, int] = {}
    for (_, b), n in pairs.items():
        best[b] = max(n, best.get(b, 0))
    found = token_alignment.document_alignments(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == {
        (doc, n_a, n_b, len(links), len(links), sum(pairs[x] == best[x[1]] for x in links), sum(pairs[x] for x in links), digest)
        for doc, (n_a, n_b, links, digest) in expected.items()
    } and len(found) == len(texts)
