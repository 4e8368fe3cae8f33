"""Benchmark items that leaked into a corpus, verbatim or paraphrased.

Passages of documents and items are compared in a latent space, the leading
directions of the corpus's TF-IDF passages, found by a randomised singular value
decomposition over all of them. Pairs with a high cosine are candidates.
A candidate counts when the item's words appear in order near the passage
(longest common subsequence); with fewer of them in order it is a paraphrase, and
counts only if the item's answer is there too. An unbroken run of ``RUN`` words of the
item counts as well, however small a share of the item it is.

Words are runs of letters and digits, lower-cased. Word statistics cover all documents;
words more frequent than ``COMMON`` carry no weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.llm import words as W
from factorlab.llm.rows import as_records, text_of
from factorlab.llm.sums import total_of_tasks

BITS = 16
RANK, EXTRA = 32, 16  # latent dimensions, and further ones that the decomposition tries
STEP, STEPS = 5, 3  # passages of 15 words begin at every fifth word
COSINE = 0.6
COMMON = 1e-3
SUMMED = 8  # tasks at most that add up the passages' matrices, each of which they write once
VERBATIM, PARAPHRASE, ANSWER = 0.8, 0.5, 0.5  # shares of an item's words in order, and of its answer's words
RUN = 25  # words of an item in one piece that are no chance
MAX_ITEMS = 200_000
CELLS = 1 << 22  # cosines computed at once
FOUND = "array<struct<item:int,cosine:double,in_order:double>>"


def terms(texts: pa.Array):
    """For each slice of texts: first text, word hashes, hashed terms, and where each text's words begin."""
    for first, _, raw, at in W.slices(pc.utf8_lower(texts)):
        hashes, text_at = W.words_of(raw, at, W.PUNCTUATION)
        yield first, hashes, (hashes >> np.uint64(64 - BITS)).astype(np.int64), text_at


def passage_starts(text_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each passage, and its text. A text's last passage may be shorter."""
    length = np.diff(text_at)
    count = np.where(length > 0, np.maximum(1, -(-(length - STEP * (STEPS - 1)) // STEP)), 0)
    owner = np.repeat(np.arange(len(length)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return text_at[owner] + STEP * place, owner


def in_steps(term: np.ndarray, text_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms in rows of ``STEP`` words, filled up at the end of each text, and whether a passage begins at a row.

    Texts with words have ``STEPS`` rows at least. The last rows, which no whole passage follows, are left out of the second array.
    """
    length = np.diff(text_at)
    rows = np.where(length > 0, np.maximum(STEPS, -(-length // STEP)), 0)
    last = np.cumsum(rows)
    steps = np.full(int(last[-1]) * STEP, 1 << BITS)
    steps[np.arange(len(term)) + np.repeat((last - rows) * STEP - text_at[:-1], length)] = term
    begins = np.ones(int(last[-1]), bool)
    for i in range(1, STEPS):
        begins[last[rows > 0] - i] = False
    return steps.reshape(-1, STEP), begins[:1 - STEPS]


def in_passages(values: np.ndarray) -> np.ndarray:
    """Sum over ``STEPS`` rows from each row on."""
    return sum(values[i:len(values) - STEPS + 1 + i] for i in range(STEPS))


def sums_at(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the values of each passage."""
    running = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, 0, dtype=np.float64)])
    return running[ends] - running[starts]


@dataclass(frozen=True)
class LatentSpace:
    """Weight of each hashed term, and its place in the latent space."""

    weight: np.ndarray
    directions: np.ndarray

    def vectors(self, term: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Unit vectors of passages, given by their first words and lengths."""
        begins = np.cumsum(lengths) - lengths
        flat = term[np.arange(int(lengths.sum())) - np.repeat(begins - starts, lengths)]
        out = np.add.reduceat(self.directions[flat] * self.weight[flat, None], begins) if len(flat) else np.zeros((0, RANK))
        return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def fit(docs: DataFrame, text_col: str = "text") -> LatentSpace:
    """Term weights and latent directions from the passages of all documents."""
    texts = as_records(docs).select(text_of(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times = sum((np.bincount(t, minlength=1 << BITS) for _, _, t, _ in terms(batch.column(0))), np.zeros(1 << BITS, int))
            term = np.flatnonzero(times)
            yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(times[term])], ["term", "times"])

    counts = texts.mapInArrow(count, "term long, times long").groupBy("term").agg(F.sum("times").alias("times")).toArrow()
    seen = np.zeros(1 << BITS)
    seen[counts["term"].to_numpy()] = counts["times"].to_numpy()
    # A word rarely occurs twice in 15 words, so its occurrences stand for the passages that have it.
    weight = np.maximum(0, np.log(COMMON * (seen.sum() + 1) / (seen + 1))).astype(np.float32)
    passages = texts.coalesce(SUMMED)

    def spread(basis: np.ndarray, gram: bool):
        """For passages A: A'(A basis), or the small product (A basis)'(A basis)."""
        # The last row stands for places without a word.
        placing = np.append(basis * weight[:, None], np.zeros((1, basis.shape[1]), np.float32), 0)
        mass = np.append(weight ** 2, np.float32(0))

        def measure(batches: Iterator[pa.Array]) -> np.ndarray:
            out = np.zeros((basis.shape[1],) * 2 if gram else placing.shape)
            for _, _, term, text_at in (t for batch in batches for t in terms(batch)):
                if not len(term):
                    continue
                steps, begins = in_steps(term, text_at)
                scale = begins / np.sqrt(np.maximum(1e-9, in_passages(mass[steps].sum(1, np.float64))))
                by_row = sum((placing[steps[:, i]] for i in range(STEP)), np.zeros((len(steps), basis.shape[1])))
                placed = in_passages(by_row) * scale[:, None]
                if gram:
                    out += placed.T @ placed
                    continue
                placed *= scale[:, None]
                back = np.zeros((len(steps), basis.shape[1]))
                for i in range(STEPS):
                    back[i:i + len(placed)] += placed
                own, place = np.unique(steps.ravel(), return_inverse=True)
                out[own] += np.stack([np.bincount(place, np.repeat(b, STEP), len(own)) for b in back.T], 1)
            return out if gram else out[:-1] * weight[:, None]
        return measure

    start = np.random.default_rng(3).standard_normal((1 << BITS, RANK + EXTRA)).astype(np.float32)
    basis = np.linalg.qr(total_of_tasks(passages, spread(start, False), start.shape))[0].astype(np.float32)
    _, turned = np.linalg.eigh(total_of_tasks(passages, spread(basis, True), (RANK + EXTRA,) * 2))
    return LatentSpace(weight, (basis @ turned[:, ::-1][:, :RANK]).astype(np.float32))


def in_order(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[int, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in words:
        match = row & places.get(w, 0)
        row = (row + match | row - match) & full
    return len(item) - row.bit_count()


def longest_run(item: list[int], words: list[int]) -> int:
    """Length of the longest run of the item's words that stands unbroken among the words."""
    places: dict[int, list[int]] = {}
    for i, w in enumerate(item):
        places.setdefault(w, []).append(i)
    best, before = 0, {}
    for w in words:
        before = {i: before.get(i - 1, 0) + 1 for i in places.get(w, ())}
        best = max(best, max(before.values(), default=0))
    return best


def told(item: list[int], answer: set[int], words: list[int]) -> float:
    """Share of the item's words that stand in order among the words, or 0 if they don't tell the item."""
    ordered = in_order(item, words)
    share = ordered / len(item)
    if (share >= VERBATIM or share >= PARAPHRASE and len(answer.intersection(words)) >= ANSWER * len(answer)
            or ordered >= RUN and longest_run(item, words) >= RUN):
        return share
    return 0.0


class Items:
    """Benchmark items prepared for the search."""

    def __init__(self, texts: pa.Array, answers: pa.Array | None, space: LatentSpace):
        self.space, self.words, self.answers = space, [], []
        vectors, owners, least = [], [], []
        given = [h[a:b] for _, h, _, at in terms(answers) for a, b in zip(at[:-1], at[1:])] if answers is not None else None
        for _, hashes, term, at in terms(texts):
            for a, b in zip(at[:-1], at[1:]):
                own = hashes[a:b]
                rarest = own[np.argsort(-space.weight[term[a:b]], kind="stable")[:max(1, len(own) // 4)]]
                answer = given[len(self.words)] if given else rarest
                if len(own):
                    size = min(len(own), STEP * STEPS)
                    starts = np.unique(np.append(np.arange(a, b - size + 1, size), b - size))
                    vectors.append(space.vectors(term, starts, np.full(len(starts), size)))
                    owners += [len(self.words)] * len(starts)
                    least += [COSINE * np.sqrt(size / (STEP * STEPS))] * len(starts)
                self.words.append(own.tolist())
                self.answers.append(set(answer.tolist()))
        self.vectors = np.concatenate(vectors) if vectors else np.zeros((0, RANK), np.float32)
        self.owners, self.least = np.array(owners, np.int64), np.array(least, np.float32)
        self.known = np.unique(np.array([w for own in self.words for w in own], np.uint64))
        self.share = float(self.least.min()) ** 2 if owners else 1.0
        table = np.zeros(1 << BITS, bool)
        table[(self.known >> np.uint64(64 - BITS)).astype(np.int64)] = True
        self.table = table

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """The items found in each text."""
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, hashes, term, text_at in terms(texts):
            starts, owner = passage_starts(text_at)
            if not len(starts) or not len(self.vectors):
                continue
            ends = np.minimum(starts + STEP * STEPS, text_at[owner + 1])
            # The cosine of two TF-IDF vectors is at most the root of the share that known words have in either.
            known = np.flatnonzero(self.table[term])
            known = known[np.isin(hashes[known], self.known)]
            mass = np.zeros((len(term), 2))
            mass[:, 1] = self.space.weight[term] ** 2
            mass[known, 0] = mass[known, 1]
            mass = sums_at(mass, starts, ends)
            kept = np.flatnonzero((mass[:, 0] > 0) & (mass[:, 0] >= self.share * mass[:, 1]))
            close: dict[tuple[int, int], list] = {}
            for part in np.array_split(kept, len(kept) * len(self.vectors) // CELLS + 1):
                cosine = self.space.vectors(term, starts[part], (ends - starts)[part]) @ self.vectors.T
                for p, v in zip(*np.nonzero(cosine >= self.least)):
                    at = close.setdefault((int(owner[part[p]]), int(self.owners[v])), [0.0, set()])
                    at[0] = max(at[0], float(cosine[p, v]))
                    at[1].add(int(starts[part[p]]))
            for (text, item), (cosine, places) in close.items():
                own = self.words[item]
                stretches = merged(places, len(own) + STEP * STEPS, text_at[text], text_at[text + 1])
                best = max(told(own, self.answers[item], hashes[low:high].tolist()) for low, high in stretches)
                if best:
                    out[first + text].append({"item": item, "cosine": cosine, "in_order": best})
        return out


def merged(places: set[int], reach: int, low: int, high: int) -> list[tuple[int, int]]:
    """Stretches of words around the places, joined where places lie within reach of each other."""
    out: list[list[int]] = []
    for p in sorted(places):
        if out and p - out[-1][1] <= reach:
            out[-1][1] = p
        else:
            out.append([p, p])
    return [(max(int(low), a - reach), min(int(high), b + reach)) for a, b in out]


def find(docs: DataFrame, benchmark: DataFrame, space: LatentSpace, text_col: str = "text", item_id: str = "item_id",
         item_text: str = "text", answer_col: str | None = None) -> DataFrame:
    """Each row with the benchmark items that its text holds: record, leaks.

    ``leaks`` is an array of (item_id, cosine, in_order), empty for clean, null
    and empty texts. Without an answer column, an item's rarest words stand for
    its answer. Items without words are never found. The benchmark is held by
    every task and may have ``MAX_ITEMS`` rows at most.
    """
    columns = [F.col(item_id).alias("id"), F.coalesce(F.col(item_text), F.lit("")).alias("text")]
    if answer_col:
        columns.append(F.coalesce(F.col(answer_col), F.lit("")).alias("answer"))
    rows = benchmark.select(*columns).limit(MAX_ITEMS + 1).toArrow().combine_chunks()
    if rows.num_rows > MAX_ITEMS:
        raise ValueError(f"the benchmark has more than {MAX_ITEMS} items; search it in parts")
    whole = lambda name: pa.concat_arrays(rows[name].chunks) if rows.num_rows else pa.array([], pa.string())
    spark = docs.sparkSession
    items = spark.sparkContext.broadcast(Items(whole("text"), whole("answer") if answer_col else None, space))

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(items.value.search(texts), pa.list_(pa.struct(
            [("item", pa.int32()), ("cosine", pa.float64()), ("in_order", pa.float64())])))

    kind = benchmark.schema[item_id].dataType
    ids = F.lit(whole("id").to_pylist()) if rows.num_rows else F.array().cast(f"array<{kind.simpleString()}>")
    named = F.transform("found", lambda f: F.struct(
        ids[f["item"]].cast(kind).alias("item_id"), f["cosine"].alias("cosine"), f["in_order"].alias("in_order")))
    return as_records(docs).withColumn("found", search(text_of(text_col))).select("record", named.alias("leaks"))
