"""Token ids of whole columns of text from a table of distinct chunks.

Byte-pair tokenizers only join neighbours that some vocabulary entry holds together. Between two bytes that no
entry has side by side, such as the end of a word and the space before the next, a text can be cut, and its chunks
encoded alone have the same ids. Most chunks occur again and again, so each distinct one is encoded once, kept in a
table, and its ids are put back at every position where it occurs. The table belongs to a Python worker and serves
all tasks that it runs. It is bounded: a full one starts anew.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

if TYPE_CHECKING:
    from sentencepiece import SentencePieceProcessor

#: Stands for a space in piece vocabularies.
MARKER = "\u2581"

#: Texts are encoded together up to about this many bytes. A longer text is a block of its own.
BLOCK_BYTES = 4 << 20
#: Chunks that a table remembers, and the longest of them in bytes.
MAX_CHUNKS = 150_000
MAX_CHUNK_BYTES = 64

_WHITE = b"\t\n\x0b\x0c\r "
_WIDE_WHITE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def joined_bytes(entries: Iterable[bytes]) -> np.ndarray:
    """For each pair of bytes whether some entry has them side by side; characters are never cut."""
    joined = np.zeros((256, 256), bool)
    for entry in entries:
        own = np.frombuffer(entry, np.uint8)
        joined[own[:-1], own[1:]] = True
    joined[:, 0x80:0xC0] = True
    return joined


class ChunkTable:
    """Encodes columns of text by distinct chunks.

    ``joined`` says which pairs of bytes can't be cut. ``encode`` gives the ids of many chunks as little-endian
    unsigned 32-bit numbers. ``kept`` may find more places that can't be cut, given as the ends of its matches, which
    hold a character from U+0080 to U+00BF or from U+1000 on.
    """

    def __init__(self, joined: np.ndarray, encode: Callable[[list[bytes]], list[bytes]], kept: re.Pattern[bytes] | None = None) -> None:
        self._cut = ~joined.ravel()
        self._encode = encode
        self._kept = kept
        self._ids: dict[bytes, bytes] = {}

    def _lookup(self, chunks: list[bytes]) -> list[bytes]:
        ids = self._ids
        new = [c for c in chunks if c not in ids]
        if len(ids) + len(new) > MAX_CHUNKS:
            ids.clear()
            new = chunks
        ids.update(zip(new, self._encode(new)))
        found = [ids[c] for c in chunks]
        for c in new:
            if len(c) > MAX_CHUNK_BYTES:
                del ids[c]
        return found

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of runs of rows in turn, and each row's offsets in them. A null text is empty."""
        texts = texts.fill_null("").cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(ends, ends[row] + BLOCK_BYTES, "right")) - 1)
            yield self._block(data[ends[row] : ends[end]], ends[row : end + 1] - ends[row])
            row = end

    def _block(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, "<u4"), np.zeros(len(rows), np.int64)
        starts = np.zeros(len(data) + 1, bool)
        starts[1:-1] = self._cut[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        if self._kept and ((data == 0xC2) | (data >= 0xE1)).any():
            starts[[m.end() for m in self._kept.finditer(data.data)]] = False
        starts[rows] = True
        bounds = np.flatnonzero(starts)
        chunks = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        distinct = chunks.dictionary_encode()
        _, ends, own = distinct.dictionary.buffers()
        ends, own = np.frombuffer(ends, np.int64)[: len(distinct.dictionary) + 1].tolist(), own.to_pybytes()
        ids = pa.array(self._lookup([own[a:b] for a, b in zip(ends, ends[1:])]), pa.large_binary()).take(distinct.indices)
        offsets = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(bounds, rows)] // 4
        return np.frombuffer(ids.buffers()[2] or b"", "<u4")[: offsets[-1]], offsets


#: Joins with nothing in either kind of vocabulary, so it separates chunks that are encoded in one go.
_MARK = b"\x01"


def _separated(chunks: list[bytes], encode: Callable[[str], list[int]], alone: Callable[[bytes], bool]) -> list[bytes]:
    """The ids of each chunk, most of them from encoding many at a time."""
    (*_, mark) = encode(_MARK.decode())
    ids = dict.fromkeys(chunks, b"")
    many = [c for c in chunks if _MARK not in c and not alone(c)]
    for a in range(0, len(many), 1000):
        part = many[a : a + 1000]
        found = np.array(encode((_MARK + _MARK.join(part)).decode()), "<u4")
        starts = (4 * np.flatnonzero(found == mark)).tolist()
        data = found.tobytes()
        ids.update(zip(part, (data[x + 4 : y] for x, y in zip(starts, [*starts[1:], len(data)]))))
    return [ids[c] for c in chunks]


#: How byte-level vocabularies of this kind split texts before joining bytes.
_WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_entries(definition: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary in a tokenizer's JSON, special tokens as their text."""
    from tokenizers.pre_tokenizers import ByteLevel

    model = json.loads(definition)
    # Such a vocabulary writes printable bytes as themselves, and the others, in order, as characters from U+0100 on.
    shown = {ord(c) for c in ByteLevel.alphabet()}
    byte_of = {chr(b): b for b in range(256) if b in shown}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    special = {t["id"] for t in model["added_tokens"]}
    vocabulary = sorted(model["model"]["vocab"].items(), key=lambda x: x[1])
    if [i for _, i in vocabulary] != list(range(len(vocabulary))):
        raise ValueError("the vocabulary's ids have gaps")
    return [t.encode() if i in special else bytes(map(byte_of.__getitem__, t)) for t, i in vocabulary]


@lru_cache(maxsize=1)
def byte_level_table(definition: str) -> ChunkTable:
    """The table of this Python worker for a byte-level tokenizer, given as its JSON.

    Strings of special tokens are ordinary text. Ids must follow the order of merges, as they do in
    vocabularies of this kind; new chunks then go through the faster library for these.
    """
    import tiktoken

    model = json.loads(definition)
    ids = model["model"]["vocab"]
    merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in model["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids don't follow the order of its merges")
    special = {t["id"] for t in model["added_tokens"]}
    ranks = {entry: i for i, entry in enumerate(byte_level_entries(definition)) if i not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    joined = joined_bytes(ranks)
    joined[list(_WHITE)] = True  # white space is split by what follows it,
    joined[:, ord("'")] = True  # and so are short forms such as 's
    white_end = re.compile(rb"(?:[\t-\r ]|%b)\Z" % _WIDE_WHITE.pattern)

    def encode(chunks: list[bytes]) -> list[bytes]:
        def alone(chunk: bytes) -> bool:
            return chunk[:1] == b"'" or white_end.search(chunk) is not None

        found = _separated(chunks, encoding.encode_ordinary, alone)
        return [f or np.array(encoding.encode_ordinary(c.decode()), "<u4").tobytes() for c, f in zip(chunks, found)]

    return ChunkTable(joined, encode, _WIDE_WHITE)


def piece_entries(processor: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a piece vocabulary, markers as spaces; nothing for control pieces."""
    entries = []
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            entries.append(bytes([int(piece[1:-1], 16)]))
        else:
            entries.append(b"" if processor.is_control(i) or processor.is_unknown(i) else piece.replace(MARKER, " ").encode())
    return entries


@lru_cache(maxsize=1)
def piece_processor(model: bytes) -> SentencePieceProcessor:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=1)
def piece_table(model: bytes) -> ChunkTable:
    """The table of this Python worker for a sentencepiece model that keeps white space as it is.

    Its texts must be marked: see ``marked_texts``.
    """
    processor = piece_processor(model)
    if processor.encode("a  Å b")[:1] != processor.encode("a")[:1] or processor.decode(processor.encode(" ﬁ  \t")) != " ﬁ  \t":
        raise ValueError("this model changes texts before it splits them")

    def encode(chunks: list[bytes]) -> list[bytes]:
        found = _separated(chunks, processor.encode, lambda chunk: False)
        # What is left holds the separator. After it, a chunk has the same ids as anywhere.
        rest = {c: np.array(processor.encode((_MARK + c).decode())[2:], "<u4").tobytes() for c, f in zip(chunks, found) if not f}
        return [f or rest[c] for c, f in zip(chunks, found)]

    return ChunkTable(joined_bytes(piece_entries(processor)), encode)


def marked_texts(texts: pa.Array) -> pa.Array:
    """``texts`` with the space that the model puts before each, and with its marker characters as spaces."""
    texts = pc.replace_substring(texts.fill_null("").cast(pa.large_string()), MARKER, " ")
    before = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ").cast(pa.large_string())
    return pc.binary_join_element_wise(before, texts, pa.scalar("", pa.large_string()))
