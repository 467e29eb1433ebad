"""Identification of a text's language from its letters.

A text is described by the TF-IDF weights of its character n-grams, hashed to a fixed number of features. A multinomial logistic
regression is trained by follow-the-regularised-leader with an elastic-net penalty, which leaves weights of
useless features at zero. A temperature fitted on other texts makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from martwright.llm.storage import read_table

FEATURES = 1 << 14
ORDERS = (1, 2, 3)
#: Documents that the model is fitted on at most; every fifth one only sets the temperature.
TRAINING_DOCUMENTS = 4000
EPOCHS = 3
#: Learning rate, its offset, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
UNKNOWN = "und"

#: Letters among the characters of the basic plane, in lower case; other characters are 0.
_LETTERS = np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(1 << 16)], np.uint32)


class Model(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def ngram_counts(text: str) -> np.ndarray | None:
    """How often each feature occurs in the whole text; None if it has no letter.

    Runs of other characters count as one space.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letters = np.where(codes < 1 << 16, _LETTERS[codes & 0xFFFF], codes * np.uint32(any(c.isalpha() for c in text if c > "\uffff")) if (codes >> 16).any() else 0)
    if not letters.any():
        return None
    letters = np.concatenate((np.zeros(1, np.uint32), letters, np.zeros(1, np.uint32)))
    letters = letters[np.concatenate(([True], (letters[1:] != 0) | (letters[:-1] != 0)))]
    total = np.zeros(FEATURES, np.int64)
    run = np.zeros(len(letters), np.uint32)
    for n in range(1, max(ORDERS) + 1):
        run = run[: len(letters) - n + 1] * np.uint32(0x01000193) + (letters[n - 1 :] + np.uint32(n)) * np.uint32(0x9E3779B1)
        if n in ORDERS:
            total += np.bincount((run ^ (run >> np.uint32(15))) & np.uint32(FEATURES - 1), minlength=FEATURES)
    return total


def _tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.sqrt(counts, dtype=np.float32) * idf
    return x / np.sqrt((x * x).sum(axis=-1, keepdims=True))


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(features: Sequence[np.ndarray], counts: Sequence[np.ndarray], labels: np.ndarray) -> Model:
    """A model of the given texts: the features that each has, how often it has them, and its language."""
    languages, y = np.unique(labels, return_inverse=True)
    seen = np.zeros(FEATURES, np.int64)
    for at in features:
        seen[at] += 1
    idf = np.log((1 + len(y)) / (1 + seen)).astype(np.float32) + 1
    held = np.arange(len(y)) % 5 == 4
    z, n = np.zeros((2, FEATURES + 1, len(languages)))

    def leader(at: np.ndarray) -> np.ndarray:
        strong = np.abs(z[at]) > L1
        return np.where(strong, (np.sign(z[at]) * L1 - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0)

    random = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in random.permutation(np.flatnonzero(~held)):
            at = np.append(features[i], FEATURES)
            x = np.append(_tfidf(counts[i], idf[features[i]]), 1.0)
            weights = leader(at)
            error = _softmax(x @ weights)
            error[y[i]] -= 1
            gradient = x[:, None] * error
            sigma = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - sigma * weights
            n[at] += gradient**2
    weights = leader(np.arange(FEATURES + 1))
    temperature = 1.0
    if held.any():
        scores = np.stack([_tfidf(counts[i], idf[features[i]]) @ weights[features[i]] + weights[-1] for i in np.flatnonzero(held)])
        own = np.arange(len(scores)), y[held]
        temperature = min(np.geomspace(0.05, 20, 61), key=lambda t: -np.log(_softmax(scores / t)[own] + 1e-12).mean())
    return Model([str(x) for x in languages], idf, weights[:-1].astype(np.float32), weights[-1], float(temperature))


def _featurised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(i, lang, c) for i, text, lang in zip(*(c.to_pylist() for c in batch.columns)) if (c := ngram_counts(text)) is not None]
        at = [np.flatnonzero(c).astype(np.int32) for *_, c in found]
        columns = [
            pa.array([i for i, *_ in found], pa.int64()),
            pa.array([lang for _, lang, _ in found], pa.string()),
            pa.array(at, pa.list_(pa.int32())),
            pa.array([c[a].astype(np.int32) for (*_, c), a in zip(found, at)], pa.list_(pa.int32())),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", "at", "n"])


def train(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Model | None:
    """A model of at most ``documents`` random rows with text and ``lang``; None if there are no such rows."""
    labelled = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    drawn = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    # The ids are at most ``documents``, so they can be broadcast; texts stay where they are read.
    chosen = labelled.join(F.broadcast(drawn), "doc_id", "left_semi")
    found = chosen.mapInArrow(_featurised, "doc_id long, lang string, at array<int>, n array<int>").toArrow()
    if not found.num_rows:
        return None
    rows = found.sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    features, counts = ([x.values.to_numpy() for x in rows[c]] for c in ("at", "n"))
    return fit(features, counts, np.array(rows["lang"].to_pylist()))


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id, the most likely language of each whole text, and its probability.

    Texts that are null or have no letter are ``und`` with score 0, as are all without a model. Reads only doc_id and text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for whole in batches:
            for row in range(0, whole.num_rows, 256):
                batch = whole.slice(row, 256)
                counts = [ngram_counts(t) if t and own else None for t in batch.column(1).to_pylist()]
                known = [i for i, c in enumerate(counts) if c is not None]
                languages, scores = [UNKNOWN] * len(counts), np.zeros(len(counts))
                if known:
                    x = _tfidf(np.stack([counts[i] for i in known]), own.idf)
                    chances = _softmax((x @ own.weights + own.bias) / own.temperature)
                    scores[known] = chances.max(axis=1)
                    for i, best in zip(known, chances.argmax(axis=1)):
                        languages[i] = own.languages[best]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, lang_pred string, score double")


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document. A third of them, ``held_out``, has no part in training."""
    docs = read_table(spark, sf_dir, "documents")
    found = predict(docs, train(docs.where(~_held_out(F.col("doc_id")))))
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
