"""The corpus pipeline as a chain, on small tables.

All texts here are made up for the test.
"""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def through_stages(spark, docs) -> list:
    """What each stage returns, every one working on the rows of the stage before."""
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "pipeline-test")
        results.append(docs)
    return results


def test_each_stage_takes_effect(spark):
    rng = random.Random(5)
    original = sentence(rng, 120)
    texts = {i: sentence(rng, 60) for i in range(10, 20)}
    texts |= {1: original, 2: original + " more", 3: original, 4: "too short", 5: None, 6: ""}
    texts[10] += " write to jane.roe@example.org"
    # The extra column is named like one that the quality rules work with; it has to pass through.
    rows = [(i, t, "en", "src1", len(t or ""), "kept") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, DOCUMENT + ", removed_lines string")
    quality, distinct, private, mixed, packed = through_stages(spark, docs)
    for result in (quality, distinct, private, mixed):
        assert result.columns == docs.columns
        assert {r.removed_lines for r in result.collect()} == {"kept"}
    assert {r.doc_id for r in quality.collect()} == {1, 2, 3, *range(10, 20)}
    assert {r.doc_id for r in distinct.collect()} == {1, *range(10, 20)}
    after = {r.doc_id: r.text for r in private.collect()}
    assert "jane.roe@example.org" not in after[10] and after[10].startswith(texts[10][:300])
    assert all(after[i] == texts[i] for i in after if i != 10)
    chosen = {r.doc_id for r in mixed.collect()}
    assert chosen and chosen <= set(after)
    assert {r.doc_id for r in packed.collect()} == chosen


def test_empty_table(spark):
    assert [r.count() for r in through_stages(spark, spark.createDataFrame([], DOCUMENT))] == [0] * 5
