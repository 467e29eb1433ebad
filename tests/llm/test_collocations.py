"""Phrases against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from martwright.llm import collocations


def plain_collocations(rows: list[tuple], min_count: int, limit: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for _, text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            own.update(words[i : i + k] for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in often.items():
            if any(100 * b >= 100 * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in often.items() if len(q) > len(p)):
                continue
            score, k = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(kept)[:limit])]
    return found


@pytest.mark.parametrize("limit", [15, 2000])
def test_collocations_equal_plain_counts(spark, limit):
    rng = random.Random(9)
    parts = ["New", "york", "city", "a", "b", "c", "é", "É", "a a a a a", "as well as", "of the", "x\x0bof", "\x00", "\xa0b"]
    rows = [(i, "".join(rng.choice(parts) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", ".", ""]) for _ in range(60)), rng.choice(["en", "en", "de", None])) for i in range(300)]
    rows += [(900, None, "en"), (901, "", "xx"), (902, "new york " * 2000, "de"), (903, " ,\n", None), *rows[:20]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("phrase", collocations.F.lit(1)).repartition(5)
    found = [tuple(r) for r in collocations.collocations(docs, 10, limit).collect()]
    assert sorted(found) == sorted(plain_collocations(rows, 10, limit)) and len(found) > 30


def test_no_texts_have_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    big = 3 * 10**12 + 1
    rows = [("en", None, 10**14 + 7), ("en", "a", big), ("en", "b", big + 4), ("en", "a b", big - 2)]
    (found,) = collocations.scored_phrases(spark.createDataFrame(rows, "lang string, phrase string, n long")).collect()
    assert found.score == 1000 * (big - 2) * (10**14 + 7) // (big * (big + 4))
