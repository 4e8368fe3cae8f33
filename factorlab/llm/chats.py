r"""Conversations as token sequences for training, with a mask of the text that a model learns to say.

A conversation is rendered as one text, in which control tokens mark where each
role and text begins and where the turn ends:

    <|turn|>user<|text|>Good morning<|end|><|turn|>assistant<|text|>Hello<|end|>

A text can't fake them: every ``<|`` in it gets a backslash before its bar, and
reading takes one away again, so ``<|end|>`` is written ``<\|end|>`` and
``<\|`` becomes ``<\\|``.

The whole text is encoded once. Each learned span is then matched with the tokens
by binary search in their offsets. Tokens never cross a control token, so the
mask begins and ends exactly with the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.llm import byte_pairs

TURN, TEXT, END = CONTROLS = "<|turn|>", "<|text|>", "<|end|>"
PART = 1 << 20  # letters after which a conversation goes on in another part
FORMATTED = "conv_id long, part int, text string, tokens array<int>, learned array<struct<start:int,end:int>>"
READ = "conv_id long, n_turns long, turns_sha256 string, learned_chars long, learned_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: Iterable[tuple[str, str]], learned: str) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text, and where in its bytes the turns of the learned role have their texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        start = at + len(head.encode())
        at = start + len(body.encode())
        if role == learned and body:
            spans.append((start, at))
        at += len(END)
        parts += [head, body, END]
    return "".join(parts), spans


def token_spans(sizes: np.ndarray, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The tokens (from, up to) that cover each span of bytes, given all tokens' sizes."""
    ends = sizes.cumsum()
    places = np.array(spans, np.int64).reshape(-1, 2)
    first = np.searchsorted(ends, places[:, 0], "right")
    last = np.searchsorted(ends, places[:, 1], "left")
    return list(zip(first.tolist(), (last + 1).tolist()))


def turns_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str]]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def parts_of(turns: Iterable[tuple[int | None, str, str]], most: int) -> Iterator[tuple[int | None, int, list[tuple[str, str]]]]:
    """Sorted turns as conversations; those of over ``most`` letters are cut between turns."""
    held, size, at, part = [], 0, None, 0
    for conv, role, text in turns:
        if held and (conv != at or size > most):
            yield at, part, held
            part = part + 1 if conv == at else 0
            held, size = [], 0
        at = conv
        held.append((role, text))
        size += len(role) + len(text)
    if held:
        yield at, part, held


def batches_of(rows: Iterable[tuple], schema: pa.Schema, most: int = 200) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def format_turns(turns: DataFrame, spec: str, learned: str = "assistant", part_chars: int = PART) -> DataFrame:
    """Format conversations for training, from rows of conv_id, turn, role and text.

    ``spec`` is the text of a byte-level BPE tokenizer's .json file. Returns conv_id,
    part, text, tokens, and ``learned``: the ranges of tokens (end exclusive) under
    the loss, which hold the texts of the learned role. Conversations of over
    ``part_chars`` letters go on in further parts, so none has to fit in memory; all parts
    come from one task, in order.

    Rows are ordered by turn, null first, then role and text; repeated rows stay. A
    null role or text counts as empty, and an empty text has no range. Rows without
    a conv_id form a conversation of their own. An empty table gives no rows.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *text)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("tokens", pa.list_(pa.int32())),
                        ("learned", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = byte_pairs.load(spec, CONTROLS)

        def rows() -> Iterator[tuple]:
            for conv, part, held in parts_of(turns_of(batches), part_chars):
                text, spans = render(held, learned)
                tokens = known.encode(text)
                ranges = token_spans(known.sizes[tokens], spans)
                yield conv, part, text, tokens, [{"start": s, "end": e} for s, e in ranges]

        yield from batches_of(rows(), schema)

    return ordered.mapInArrow(formatted, FORMATTED)


def read_back(formatted: DataFrame, spec: str) -> DataFrame:
    """Fingerprints of conversations as their tokens alone give them back, to compare with the source.

    Returns conv_id, n_turns, turns_sha256 (over each role, a line feed, its text and a
    line feed), the length and hash of all text under the loss, and the length of the
    formatted text. Takes the rows as ``format_turns`` returns them, each
    conversation's parts in order.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("learned_chars", pa.int64()), ("learned_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = byte_pairs.load(spec, CONTROLS)

        def plain(tokens: list[int]) -> str:
            return b"".join(map(known.bytes.__getitem__, tokens)).decode()

        def rows() -> Iterator[tuple]:
            at, open_ = None, False
            for batch in batches:
                for conv, part, tokens, learned in zip(*(batch[c].to_pylist() for c in ("conv_id", "part", "tokens", "learned"))):
                    if open_ and part == 0:
                        yield at, n, turns.hexdigest(), chars, said.hexdigest(), size
                    if part == 0:
                        at, open_, n, chars, size, turns, said = conv, True, 0, 0, 0, sha256(), sha256()
                    whole = plain(tokens)
                    size += len(whole)
                    for turn in whole.split(TURN)[1:]:
                        role, text = turn.removesuffix(END).split(TEXT)
                        turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                        n += 1
                    for span in learned:
                        text = unescape(plain(tokens[span["start"]:span["end"]]))
                        said.update(text.encode())
                        chars += len(text)
            if open_:
                yield at, n, turns.hexdigest(), chars, said.hexdigest(), size

        yield from batches_of(rows(), schema)

    return formatted.select("conv_id", "part", "tokens", "learned").mapInArrow(read, READ)
