"""Alignment of two tokenizers' tokens over the same texts, and how well corpus-wide use supports each link.

Both token sequences cover the same bytes. The list of token ends that is shorter
is searched for in the longer one by galloping: steps that double from the last
match on, then a binary search within the last step. Ends found in both lists cut
the tokens into groups. The ranks found also tell which tokens overlap: those
between the ranks of a token's start and end.

The first vocabulary is byte-level BPE, the second SentencePiece. No piece of the
second spans a space after another letter, and neither does any token of the
first, so each distinct word is encoded once for many texts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from factorlab.llm import byte_pairs
from factorlab.llm.rows import as_records, field, text_of

CHUNK = 1 << 20  # letters aligned at a time, which bounds memory
PART = 200  # words encoded as one text
KNOWN_WORDS = 200_000  # encoded words kept between chunks
FREQUENT = 1_000_000  # linked pairs sent to every task
WORD_START = re.compile(r"(?<=\S) (?=\S)")
ALIGNED = (
    "n_first int, n_second int, groups array<struct<first:array<int>,second:array<int>>>,"
    "links array<struct<first:int,second:int,times:int>>")


def ranks_of(ends: list[int], among: list[int]) -> list[int]:
    """For each of ``ends``, the place of the first value in ``among`` that isn't smaller; both ascend and end alike."""
    found, at, last = [], 0, len(among) - 1
    for end in ends:
        if among[at] < end:
            at += 1
            if among[at] < end:
                step = 1
                while at + step <= last and among[at + step] < end:
                    at += step
                    step += step
                at = bisect_left(among, end, at + 1, min(at + step, last))
        found.append(at)
    return found


def overlaps(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """From both sides' token ends: where groups end on each side, and the places of all overlapping tokens."""
    if len(first) > len(second):
        b_cuts, a_cuts, b, a = overlaps(second, first)
        return a_cuts, b_cuts, a, b
    ranks = np.array(ranks_of(first.tolist(), second.tolist()), np.int64)
    common = second[ranks] == first
    start = np.zeros(len(ranks), np.int64)
    start[1:] = ranks[:-1] + common[:-1]
    count = ranks - start + 1
    a = np.repeat(np.arange(len(first)), count)
    b = np.arange(len(a)) + np.repeat(start - (count.cumsum() - count), count)
    return np.flatnonzero(common) + 1, ranks[common] + 1, a, b


class Pieces:
    """A SentencePiece model with the bytes of each piece."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(names)]
        self.sizes = np.array([len(b) for b in self.bytes], np.int64)
        self.by_word = not any("▁" in p.lstrip("▁") for p in names)


@dataclass
class Tokens:
    """One vocabulary's tokens of numbered words: ids end to end, and where each word starts."""

    ids: np.ndarray
    starts: np.ndarray

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a sequence of words, and how many each has."""
        counts = self.starts[words + 1] - self.starts[words]
        shift = self.starts[words] - (counts.cumsum() - counts)
        return self.ids[np.arange(counts.sum()) + np.repeat(shift, counts)], counts


NONE = np.zeros(0, np.int64)


class Pair:
    """Both vocabularies, and the words encoded so far."""

    def __init__(self, spec: str, model: bytes):
        self.first, self.second = byte_pairs.load(spec), Pieces(model)
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.same = np.zeros(0, bool)
        self.tokens = Tokens(NONE, np.zeros(1, np.int64)), Tokens(NONE, np.zeros(1, np.int64))

    def encode(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Both sides' ids and token counts by word, and whether the words come back unchanged.

        The words are encoded as one text, in which no token spans two of them.
        Words that don't come back are found by halving the list.
        """
        text = " ".join(words)
        b = self.second.model.encode(text, num_threads=1)
        if b"".join(map(self.second.bytes.__getitem__, b)) != b" " + text.encode():
            half = len(words) // 2
            return self.encode(words[:half]) + self.encode(words[half:]) if half else [(NONE, np.zeros(1, int)) * 2 + (np.zeros(1, bool),)]
        found, ends = [], np.cumsum([len(w.encode()) + 1 for w in words])
        for side, ids in ((self.first, self.first.encode(" " + text)), (self.second, b)):
            ids = np.array(ids, np.int64)
            found += [ids, np.diff(np.searchsorted(side.sizes[ids].cumsum(), ends, "right"), prepend=0)]
        return [(*found, np.ones(len(words), bool))]

    def learn(self, words: list[str]) -> None:
        if len(self.words) > KNOWN_WORDS:
            self.forget()
        new = [w for w in dict.fromkeys(words) if w not in self.words]
        # White space at the edge of a text could join that of its neighbour.
        plain = [w for w in new if self.second.by_word and w == w.strip()]
        known = set(plain)
        edges = [w for w in new if w not in known]
        found = [x for part in [plain[i:i + PART] for i in range(0, len(plain), PART)] + [[w] for w in edges] for x in self.encode(part)]
        if not found:
            return
        for word in plain + edges:
            self.words[word] = len(self.words)
        a, a_counts, b, b_counts, same = map(np.concatenate, zip(*found))
        self.same = np.append(self.same, same)
        self.tokens = tuple(Tokens(np.append(t.ids, ids), np.append(t.starts, t.starts[-1] + counts.cumsum()))
                            for t, ids, counts in zip(self.tokens, (a, b), (a_counts, b_counts)))

    def align(self, texts: list[str]) -> pa.StructArray:
        """One ``ALIGNED`` for each text."""
        cut = [(WORD_START.split(t) if self.second.by_word else [t]) if t else [] for t in texts]
        flat = [w for words in cut for w in words]
        self.learn(flat)
        words = np.fromiter(map(self.words.__getitem__, flat), np.int64, len(flat))
        text = np.repeat(np.arange(len(texts)), [len(c) for c in cut])
        whole = ~np.isin(text, text[~self.same[words]])
        words, text = words[whole], text[whole]
        ends = np.searchsorted(text, np.arange(len(texts) + 1))
        (a_ids, a_counts), (b_ids, b_counts) = (t.of(words) for t in self.tokens)
        a_ends, b_ends = (np.append(0, c.cumsum())[ends] for c in (a_counts, b_counts))
        # Laid end to end, all texts are aligned in one pass: both sides share the end of each text.
        a_cuts, b_cuts, a, b = overlaps(self.first.sizes[a_ids].cumsum(), self.second.sizes[b_ids].cumsum())
        groups = pa.StructArray.from_arrays(
            [lists(np.append(0, a_cuts), pa.array(a_ids, pa.int32())), lists(np.append(0, b_cuts), pa.array(b_ids, pa.int32()))],
            ["first", "second"])
        n, m = len(self.first.bytes), len(self.second.bytes)
        place = np.repeat(np.arange(len(texts)), np.diff(a_ends))
        pairs, times = np.unique((place[a] * n + a_ids[a]) * m + b_ids[b], return_counts=True)
        links = pa.StructArray.from_arrays(
            [pa.array(x, pa.int32()) for x in (pairs // m % n, pairs % m, times)], ["first", "second", "times"])
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(a_ends), pa.int32()), pa.array(np.diff(b_ends), pa.int32()),
             lists(np.searchsorted(a_cuts, a_ends, "right"), groups),
             lists(np.searchsorted(pairs, np.arange(len(texts) + 1) * n * m), links)],
            ["n_first", "n_second", "groups", "links"])


def lists(ends: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


@lru_cache(maxsize=2)
def load(spec: str, model: bytes) -> Pair:
    """Both vocabularies, loaded once in each Python process."""
    return Pair(spec, model)


def chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Cut a list into ranges of about ``CHUNK`` letters; a longer text has a range of its own."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > CHUNK:
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def align(docs: DataFrame, spec: str, model: bytes, text_col: str = "text") -> DataFrame:
    """Align the tokens of every text under a byte-level BPE (its .json text) and a SentencePiece model (its file's bytes).

    Returns record and ``aligned``: the token counts of both sides; the groups, in
    order, each with its token ids of both sides; and the links, which are the
    distinct pairs of ids whose tokens overlap, with how often they do. A space is
    put before the text, as the second model does itself. Special tokens named in
    a text are ordinary text. Null and empty texts, and texts that either side
    doesn't give back byte for byte, have no tokens, groups or links.
    """

    rows = as_records(docs).select("record", text_of(text_col).alias("text"))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load(spec, model)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in chunks(texts):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pair.align(texts[start:end])], ["record", "aligned"])

    return rows.mapInArrow(aligned, StructType([rows.schema["record"], StructField("aligned", StructType.fromDDL(ALIGNED))]))


def count_pairs(rows: DataFrame) -> DataFrame:
    """Each linked pair of ids with the number of rows that hold it (``documents``), and whether no
    other pair of its first id is in more rows (``best``). ``rows`` has a column ``links``."""
    pairs = rows.select(F.explode("links").alias("l")).groupBy("l.first", "l.second").agg(F.count("*").alias("documents"))
    return pairs.join(pairs.groupBy("first").agg(F.max("documents").alias("most")), "first").select(
        "first", "second", "documents", (F.col("documents") == F.col("most")).alias("best"))


def support(rows: DataFrame, pairs: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` with a link: n_links, n_best (links of a best pair) and count_sum (the links' ``documents``).

    Both tables should be stored. The most frequent pairs, up to a million, go to
    every task, which settles nearly all links without a shuffle and leaves no hot
    pair to the join of the others.
    """
    by_size = pairs.groupBy(F.floor(F.log2("documents")).alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("size"))
    held, least = 0, None
    for size, n in by_size.collect():  # one row for each power of two
        if (held := held + n) > FREQUENT:
            break
        least = size
    links = rows.select(key, F.explode("links").alias("l")).select(key, "l.*")
    sides = []
    if least is not None:
        frequent = F.broadcast(pairs.where(F.col("documents") >= 2 ** least))
        sides.append(links.join(frequent, ["first", "second"]))
        links = links.join(frequent, ["first", "second"], "left_anti")
    if least != 0:
        sides.append(links.join(pairs, ["first", "second"]))
    times = F.col("times").cast("long")
    sums = [side.groupBy(key).agg(F.sum(times).alias("n_links"), F.sum(F.when(F.col("best"), times).otherwise(0)).alias("n_best"),
                                  F.sum(times * F.col("documents")).alias("count_sum")) for side in sides]
    return reduce(DataFrame.unionByName, sums).groupBy(key).agg(*[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")])
