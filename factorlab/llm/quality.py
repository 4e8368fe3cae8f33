"""Text quality by a linear classifier on n-gram indicators.

Each indicator is scaled by the log ratio of its rates in the two classes, as
in naive Bayes, and a linear model with hinge loss is fitted on the scaled
indicators by dual coordinate descent. Beside words, the n-grams run over word
shapes (case, punctuation, repetition of the word before), which carry over to
words that the labelled texts lack.

All labelled texts are dealt into parts of bounded size. Each part is fitted by
one task, and the model is the mean of all parts' models, so the fit needs the
same memory for any corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.llm import words as W
from factorlab.llm.rows import as_records, field, text_of
from factorlab.llm.sums import SCHEMA, sliced, total

PART = 6_000  # labelled texts that one task fits a model on
BITS = 18
MOST_BITS = 1 << 27  # of the bitmap that tells which texts have a label
EPOCHS = 12
COST = 0.1

_KIND = np.full(256, 5, np.uint64)  # other symbols
_KIND[97:123] = _KIND[128:] = 0
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[44, 46]] = 3
_KIND[33] = 4


@dataclass(frozen=True)
class QualityModel:
    """Weight of each indicator and a constant, which add up to the log odds of class 1."""

    weights: np.ndarray
    offset: float

    def score(self, features: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """Probability of class 1 for each text."""
        odds = np.bincount(owner, self.weights[features], texts) * norms(owner, texts) + self.offset
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def norms(owner: np.ndarray, texts: int) -> np.ndarray:
    """One over the root of each text's number of indicators, which keeps long texts from larger margins."""
    return 1 / np.sqrt(np.maximum(1, np.bincount(owner, minlength=texts)))


def indicators(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of each text, and the text that has them."""
    starts, ends, text_at = W.word_spans(raw, at)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    owner, hashes = W.owners(text_at), W.hash_words(raw, starts, ends)
    again = np.zeros(len(hashes), np.uint64)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    second = np.where(ends - starts > 1, _KIND[raw[np.minimum(starts + 1, len(raw) - 1)]], np.uint64(6))
    shape = W.mix(((_KIND[raw[starts]] * np.uint64(7) + second) * np.uint64(7) + _KIND[raw[ends - 1]])
                  * np.uint64(2) + again)
    runs = [W.grams(hashes, owner, n) for n in (1, 2)] + [W.grams(shape, owner, n) for n in (1, 2, 3)]
    keys = np.concatenate([(o.astype(np.uint64) << np.uint64(BITS)) | (g >> np.uint64(64 - BITS)) for g, o in runs])
    keys = np.unique(keys).astype(np.int64)
    return keys & ((1 << BITS) - 1), keys >> BITS


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", part: int = PART) -> QualityModel:
    """Fit on all labelled texts, about ``part`` of them in each task.

    Labels other than 0 and 1 and rows without an identifier are passed over.
    With fewer than two classes among the labelled texts, every score is the
    share of class 1 (0.5 without any label).
    """
    known = (
        labels.select(F.col(id_col).try_cast(docs.schema[id_col].dataType).alias("id"), F.col(label_col).cast("int").alias("label"))
        .where("id is not null and label in (0, 1)").dropDuplicates(["id"])
    )
    n_known = known.count()
    group = F.pmod(F.xxhash64("id"), F.lit(max(1, -(-n_known // part)))).alias("group")

    def learn(texts: pa.Table, known: pa.Table) -> pa.Table:
        place = pc.index_in(texts["id"], known["id"].combine_chunks())
        rows = texts.append_column("label", known["label"].take(place)).filter(place.is_valid())
        if not len(rows):
            return pa.table([[], []], pa.schema([("part", pa.int32()), ("data", pa.binary())]))
        rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        x = []
        for first, end, raw, at in W.slices(rows["text"].combine_chunks()):
            features, owner = indicators(raw, at)
            x += np.split(features.astype(np.int32), np.searchsorted(owner, np.arange(1, end - first)))
        model = fit_rows(x, rows["label"].to_numpy())
        return pa.table([*sliced(np.append(model.weights, [model.offset, 1.0]))], ["part", "data"])

    texts = as_records(docs).select(field(id_col).alias("id"), text_of(text_col).alias("text"))
    summed = total(likely_labelled(texts, known, n_known).select(group, "id", "text").groupBy("group").cogroup(
        known.select(group, "id", "label").groupBy("group")).applyInArrow(learn, SCHEMA))
    if not len(summed):
        return fit_rows([], np.zeros(0, np.int64))
    return QualityModel(summed[:-2] / summed[-1], float(summed[-2] / summed[-1]))


def likely_labelled(texts: DataFrame, known: DataFrame, n_known: int) -> DataFrame:
    """All texts whose ``id`` is among the ``n_known`` of ``known``, and few others, without a shuffle of texts.

    A bitmap of the known identifiers' hashes, of 16 MB at most, goes to every executor. With up to six million
    identifiers, one in twenty of the other texts stays at most.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(min(MOST_BITS, 1 << (32 * n_known).bit_length())))
    page, bit = F.bitmap_bucket_number(place).alias("page"), F.bitmap_bit_position(place)
    bitmap = known.groupBy(page).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return texts.select("*", page, bit.cast("int").alias("bit")).join(F.broadcast(bitmap), "page").where(
        F.getbit(byte, F.col("bit") % 8) == 1).select(*texts.columns)


def fit_rows(x: list[np.ndarray], label: np.ndarray) -> QualityModel:
    """Fit on three quarters of the rows and scale margins to probabilities on the rest."""
    size = 1 << BITS
    share = (label.sum() + 1) / (len(label) + 2)
    constant = QualityModel(np.zeros(size), float(np.log(share / (1 - share))))
    order = np.random.default_rng(7).permutation(len(x))
    held, used = order[::4], np.setdiff1d(order, order[::4])
    if len(set(label[used])) < 2 or len(set(label[held])) < 2:
        return constant
    rate = [np.bincount(np.concatenate([x[i] for i in used if label[i] == k] or [x[0][:0]]), minlength=size) + 1.0
            for k in (0, 1)]
    counts = np.bincount(label[used], minlength=2)
    ratio = np.log(rate[1] / (counts[1] + 2)) - np.log(rate[0] / (counts[0] + 2))
    y = np.where(label == 1, 1.0, -1.0)
    cost = COST * counts.sum() / (2 * counts)[label]  # both classes weigh the same
    weights, bias, alpha = np.zeros(size), 0.0, np.zeros(len(x))
    scale = np.array([1 / np.sqrt(max(1, len(f))) for f in x])
    values = {i: ratio[x[i]] * scale[i] for i in used}
    square = {i: float(v @ v) + 1 for i, v in values.items()}
    rng = np.random.default_rng(11)
    for _ in range(EPOCHS):
        for i in rng.permutation(used):
            f, v = x[i], values[i]
            gradient = y[i] * (weights[f] @ v + bias) - 1
            new = min(max(alpha[i] - gradient / square[i], 0.0), cost[i])
            step, alpha[i] = (new - alpha[i]) * y[i], new
            if step:
                weights[f] += step * v
                bias += step
    weights *= ratio
    margin = np.array([weights[x[i]].sum() * scale[i] + bias for i in held])
    slope, offset = calibrate(margin, label[held])
    return QualityModel(slope * weights.astype(np.float32).astype(np.float64), slope * bias + offset)


def calibrate(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Logistic scale of margins, by Newton steps with smoothed targets and a small ridge."""
    ones = label.sum()
    target = np.where(label == 1, (ones + 1) / (ones + 2), 1 / (len(label) - ones + 2))
    design, theta = np.stack([margin, np.ones_like(margin)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (p - target) + 1e-3 * (theta - [1.0, 0.0]))
        theta = theta - np.clip(step, -2, 2)
    return float(max(theta[0], 0.0)), float(theta[1])


def score(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Each row with the probability that its text is of class 1: record, score.

    Null and empty texts have no indicator and all get the same score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(*indicators(raw, at), end - first) for first, end, raw, at in W.slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return as_records(docs).withColumn("score", probability(text_of(text_col)))
