"""Alignment of the tokens that two tokenizers cut the same text into.

Both tokenise whole texts. Where tokens of both end just before a token that begins with a space, the text is cut into
windows of a few tokens each. A window's alignment depends only on its ids, so each distinct window of a block of texts
is aligned once and its result put back at every place where it occurs.

Inside a window, the byte offsets where tokens of both end cut it into groups: the smallest runs of tokens that
cover the same bytes. The last two tokens of a group are linked. How often two ids are linked in a whole
corpus says which ids stand for each other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from martwright.llm.chunk_table import MARKER, byte_level_entries, byte_level_table, marked_texts, piece_entries, piece_processor, piece_table
from martwright.llm.piece_encoding import read_model
from martwright.llm.storage import read_table, stored

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
#: Texts that are aligned together at most, and links that are scored together, about.
ALIGNED_ROWS = 1000
SCORED_LINKS = 1 << 19
#: No id: stands between the ids of a window's two sides.
_BETWEEN = np.uint32(0xFFFFFFFF)


def possible_links(a_entries: list[bytes], b_entries: list[bytes]) -> np.ndarray:
    """All pairs of ids that can be linked, as sorted numbers ``a * len(b_entries) + b``.

    Linked tokens end together, so one of them ends with the other. This bounds their number by the bytes of both
    vocabularies, whatever the corpus.
    """
    n = len(b_entries)

    def ids_of(entries: list[bytes]) -> dict[bytes, list[int]]:
        found: dict[bytes, list[int]] = {}
        for i, entry in enumerate(entries):
            found.setdefault(entry, []).append(i)
        return found

    by_a, by_b = ids_of(a_entries), ids_of(b_entries)
    codes = [a * n + b for a, entry in enumerate(a_entries) for k in range(len(entry)) for b in by_b.get(entry[k:], ())]
    codes += [a * n + b for b, entry in enumerate(b_entries) for k in range(1, len(entry)) for a in by_a.get(entry[k:], ())]
    return np.unique(np.array(codes, np.int64))


class WindowAligner:
    """Aligns texts that both tokenizers have encoded."""

    def __init__(self, definition: str, model: bytes) -> None:
        a_entries, b_entries = byte_level_entries(definition), piece_entries(piece_processor(model))
        self._a_bytes, self._b_bytes = (np.array([len(e) for e in entries], np.int64) for entries in (a_entries, b_entries))
        self._spaced = np.array([e.startswith(b" ") for e in a_entries])
        self._links = possible_links(a_entries, b_entries)
        # Each id as text with what follows it: another token of its group, or the group's end on its side.
        texts = [f"{i}{after}" for entries, end in ((a_entries, "|"), (b_entries, ";")) for i in range(len(entries)) for after in (",", end)]
        self._texts = pa.array(texts, pa.large_string()).cast(pa.large_binary())

    def _align(self, windows: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The groups of each window as text, with ``;`` after each, and its links as numbers of ``possible_links``."""
        sizes = np.diff(np.frombuffer(windows.buffers()[1], np.int64)[: len(windows) + 1]) // 4
        ids = np.frombuffer(windows.buffers()[2], "<u4")[: sizes.sum()]
        between = ids == _BETWEEN
        second = np.cumsum(between) > np.repeat(np.arange(len(sizes)), sizes)
        a, b = ids[~second], ids[second & ~between]
        a_ends, b_ends = np.cumsum(self._a_bytes[a]), np.cumsum(self._b_bytes[b])
        a_last, b_last = _among(a_ends, b_ends), _among(b_ends, a_ends)
        a_stops, b_stops = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1  # of each group
        placed = np.empty(len(a) + len(b), np.int64)
        # A group's tokens come after all earlier groups, those of b after those of a.
        placed[np.arange(len(a)) + np.concatenate(([0], b_stops))[np.cumsum(a_last) - a_last]] = 2 * a + a_last
        placed[np.arange(len(b)) + a_stops[np.cumsum(b_last) - b_last]] = 2 * (len(self._a_bytes) + b.astype(np.int64)) + b_last
        texts = self._texts.take(pa.array(placed))
        links = np.searchsorted(self._links, a[a_last].astype(np.int64) * len(self._b_bytes) + b[b_last]).astype("<i4")
        ends = np.concatenate(([0], np.cumsum(sizes - 1)))  # windows without what is between their sides
        a_counts = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[~second], minlength=len(sizes))
        links_at = np.searchsorted(a_stops, np.concatenate(([0], np.cumsum(a_counts))), "right")
        return (
            pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(np.frombuffer(texts.buffers()[1], np.int64)[ends]), texts.buffers()[2]]),
            pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(4 * links_at), pa.py_buffer(links)]),
        )

    def __call__(self, a: np.ndarray, b: np.ndarray, rows: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Groups and links of each text. ``rows`` are the texts' offsets among the ids ``a``."""
        a_ends, b_ends = np.cumsum(self._a_bytes[a]), np.cumsum(self._b_bytes[b])
        before_space = np.append(self._spaced[a[1:]], True)
        before_space[rows[1:][rows[1:] > 0] - 1] = True
        last = np.flatnonzero(_among(a_ends, b_ends) & before_space)  # the last token of each window
        a_cuts = np.concatenate(([0], last + 1))
        b_cuts = np.concatenate(([0], np.searchsorted(b_ends, a_ends[last]) + 1))

        def windows(ids: np.ndarray, cuts: np.ndarray) -> pa.Array:
            return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(4 * cuts), pa.py_buffer(ids)])

        between = pa.scalar(_BETWEEN.tobytes(), pa.large_binary())
        known = pc.binary_join_element_wise(windows(a, a_cuts), windows(b, b_cuts), between).dictionary_encode()
        groups, links = self._align(known.dictionary)
        of_row = np.searchsorted(a_cuts, rows)
        text, text_ends = _joined(groups, known.indices, of_row)
        numbers, number_ends = _joined(links, known.indices, of_row)
        lists = pa.ListArray.from_arrays(pa.array((number_ends // 4).astype(np.int32)), pa.array(np.frombuffer(numbers, "<i4")[: number_ends[-1] // 4]))
        texts = pa.Array.from_buffers(pa.large_binary(), len(rows) - 1, [None, pa.py_buffer(text_ends), text])
        return pc.binary_slice(texts, 0, -1).cast(pa.string()), lists


def _among(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the rising byte offsets ``ends`` are also in ``others``, which reach as far."""
    marks = np.zeros(others[-1] + 1, bool)
    marks[others] = True
    return marks[ends]


def _joined(values: pa.Array, indices: pa.Array, of_row: np.ndarray) -> tuple[pa.Buffer, np.ndarray]:
    """The values at ``indices`` one after the other, and the offsets of rows in them."""
    placed = values.take(indices)
    return placed.buffers()[2] or pa.py_buffer(b""), np.frombuffer(placed.buffers()[1], np.int64)[of_row]


@lru_cache(maxsize=1)
def window_aligner(definition: str, model: bytes) -> WindowAligner:
    """The aligner of this Python worker, which serves all tasks that it runs."""
    return WindowAligner(definition, model)


def align_documents(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """The alignment of each text's tokens by a byte-level tokenizer (a) and a piece model (b).

    Both see a space before the text, and strings of special tokens are ordinary text. Returns doc_id, the numbers of
    tokens ``n_a`` and ``n_b``, ``groups`` (like ``a1,a2|b1;a3|b2,b3``, with ids) and ``links``, the linked pairs of
    ids in turn as positions in ``possible_links``. A text has no tokens if it is null or empty, or
    if the piece model doesn't keep its bytes, as with the marker character. Texts may be of any length.
    """
    files = docs.sparkSession.sparkContext.broadcast((definition, model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_table, b_table, aligner = byte_level_table(files.value[0]), piece_table(files.value[1]), window_aligner(*files.value)
        for batch in (whole.slice(row, ALIGNED_ROWS) for whole in batches for row in range(0, whole.num_rows, ALIGNED_ROWS)):
            texts = batch.column(1).fill_null("")
            texts = marked_texts(pc.if_else(pc.match_substring(texts, MARKER), "", texts))
            row = 0
            for (a, a_rows), (b, b_rows) in zip(a_table(texts), b_table(texts)):
                n = len(a_rows) - 1
                groups, links = aligner(a, b, a_rows) if len(a) else (pa.array([""] * n), pa.array([[]] * n, pa.list_(pa.int32())))
                columns = [batch.column(0).slice(row, n), pa.array(np.diff(a_rows)), pa.array(np.diff(b_rows)), groups, links]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "groups", "links"])
                row += n
            # Several workers share an executor's memory, so what a batch no longer needs goes back at once.
            del texts, a, b, groups, links, columns
            pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, "doc_id long, n_a long, n_b long, groups string, links array<int>")


def link_counts(aligned: DataFrame, definition: str, model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """How often each of the ``possible_links`` occurs, and whether that is the most that its b id has with any a id.

    The driver gets at most one row per possible pair, which the vocabularies bound.
    """
    b_entries = piece_entries(piece_processor(model))
    possible = possible_links(byte_level_entries(definition), b_entries)
    counts = np.zeros(len(possible), np.int64)
    for link, n in aligned.select(F.explode("links").alias("link")).groupBy("link").count().toLocalIterator():
        counts[link] = n
    best = np.zeros(len(b_entries), np.int64)
    np.maximum.at(best, possible % len(b_entries), counts)
    return counts, counts == best[possible % len(b_entries)]


def score_links(aligned: DataFrame, counts: np.ndarray, best: np.ndarray) -> DataFrame:
    """``aligned`` without its links, but with ``n_links``, ``n_best`` of them that are their b id's most frequent,
    and ``count_sum``, the sum of their counts."""
    shared = aligned.sparkSession.sparkContext.broadcast((counts, best))
    others = [c for c in aligned.columns if c != "links"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            of_row = np.concatenate(([0], np.cumsum(batch.column(batch.num_columns - 1).value_lengths().to_numpy())))
            row = 0
            while row < batch.num_rows:
                end = max(row + 1, int(np.searchsorted(of_row, of_row[row] + SCORED_LINKS, "right")) - 1)
                part = batch.slice(row, end - row)
                own, ends = part.column(part.num_columns - 1).flatten().to_numpy(), of_row[row : end + 1] - of_row[row]
                sums = [np.concatenate(([0], np.cumsum(values[own], dtype=np.int64)))[ends] for values in (best, counts)]
                columns = [pa.array(np.diff(x).astype(np.int64)) for x in (ends, *sums)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], [*others, "n_links", "n_best", "count_sum"])
                row = end

    kept = aligned.select(*others, "links")
    zero = F.lit(0).cast("long")
    return kept.mapInArrow(score, kept.select(*others, zero.alias("n_links"), zero.alias("n_best"), zero.alias("count_sum")).schema)


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how its tokens by both tokenizers correspond, and a digest of the groups."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE), encoding="utf-8") as file:
        definition = file.read()
    model = read_model()
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_documents(read_table(spark, sf_dir, "documents"), definition, model)
    digests = stored(aligned.select("doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), groups.alias("groups_sha256"), "links"), "alignments")
    scored = score_links(digests, *link_counts(digests, definition, model))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
