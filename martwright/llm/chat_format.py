"""Formatting of conversations for training, with marks on the text that a model learns to write."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from martwright.llm.chat_template import compile_template, unescape

TEMPLATE = (
    "{% for turn in turns %}<turn {{ turn.role | escape }}>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}{% endif %}"
    "</turn>\n{% endfor %}"
)
_TURN = re.compile(r"<turn ((?:\\.|[^\\>])*)>((?:\\.|[^\\<])*)</turn>\n", re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a conversation that ``TEMPLATE`` formatted."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: conv_id, ``formatted`` and ``loss_spans``, the (start, end) of generated text in it.

    Needs conv_id, turn, role and text. Turns are in the order of ``turn``, nulls first; ties are ordered by
    role and text, and repeated rows stay. Null roles and texts are empty. A task holds one conversation at a time.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        done: list[tuple] = []

        def out() -> pa.RecordBatch:
            spans = pa.array([[{"start": a, "end": b} for a, b in s] for _, _, s in done], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in done], pa.int64()), pa.array([r[1] for r in done], pa.string()), spans], ["conv_id", "formatted", "loss_spans"])

        for conversation, own in groupby(rows, lambda r: r[0]):
            done.append((conversation, *write({"turns": [{"role": role or "", "text": text or ""} for _, role, text in own]})))
            if len(done) == 500:
                yield out()
                done.clear()
        if done:
            yield out()

    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return in_order.select("conv_id", "role", "text").mapInArrow(render, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>")


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for conversation, formatted, spans in batch.itertuples(index=False):
            turns = read_turns(formatted)
            whole = "".join(f"{role}\n{text}\n" for role, text in turns)
            learned = "".join(unescape(formatted[s["start"] : s["end"]]) for s in spans)
            digests = (hashlib.sha256(x.encode()).hexdigest() for x in (whole, learned))
            rows.append((conversation, len(turns), next(digests), len(learned), next(digests), len(formatted)))
        yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: sizes and digests of all turns and of the text under the loss mask."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return format_conversations(turns).mapInPandas(_digest, schema)
