"""Log probability of whole texts under a recurrent language model and under word frequencies.

Word counts cover all training texts and stay distributed. Only words above a
frequency that at most ``COMMON`` words reach are sent to every task; counts of
rarer words are joined. The recurrent model starts from a small sample and then
learns from every training text: in each round, every task trains a copy of the
model on all of its texts, and the copies' weights are averaged by their number of
words. It
predicts the most frequent words and the event of any other word, whose own
probability then follows from its count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.llm import words as W
from factorlab.llm.gru import LanguageModel
from factorlab.llm.rows import about
from factorlab.llm.sums import total_of_tasks
from factorlab.plans.common import write_result

COMMON = 200_000  # words whose counts every task holds
VOCABULARY = 2_048  # words that the model predicts one by one
SAMPLE = 3_000  # texts that give the model its first weights
RATES = 0.006, 0.004, 0.002, 0.001  # of the rounds over all training texts; each text is read in one of them
TASK_WORDS = 2_000_000  # training words of a task at least, or its copy of the model would hardly move
END = np.uint64(0x656E64)
MEASURES = "n_tokens:long,n_known:long,common:double,other:double,n_other:long,model:double,rare:array<long>"


def with_ends(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of texts: word hashes with the end mark after each text, and where each text begins."""
    for first, end, raw, at in W.slices(texts):
        hashes, text_at = W.words_of(raw, at)
        yield np.insert(hashes, text_at[1:], END), text_at + np.arange(end - first + 1)


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of each word hash, the end mark included: word, times."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [h for h, _ in with_ends(batch.column(0))]
            word, times = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(times)], ["word", "times"])

    return texts.mapInArrow(counts, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))


def frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Words above the lowest count that at most ``most`` words reach, by hash, with their counts."""
    level = F.floor(8 * F.log2("times"))
    sizes = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    reached = np.cumsum([r["count"] for r in sizes])
    fitting = [r["level"] for r, n in zip(sizes, reached) if n <= most]
    rows = counts.where(level >= min(fitting, default=1 << 30)).toArrow()
    word, times = rows["word"].to_numpy().view(np.uint64), rows["times"].to_numpy()
    order = np.argsort(word)
    return word[order], times[order]


def learn_all(model: LanguageModel, texts: DataFrame, numbered: Callable[[pa.Array], Iterator[np.ndarray]],
              words: int) -> LanguageModel:
    """The model after training on every text of the one-column table, which has ``words`` words."""
    texts = texts.coalesce(max(1, words // TASK_WORDS))
    for turn, rate in enumerate(RATES):
        start = model.weights()

        def trained(batches: Iterator[pa.Array]) -> np.ndarray:
            own = model.with_weights(start)
            seen = own.learn((run for batch in batches for run in numbered(batch)), rate, words)
            return np.append(own.weights().astype(np.float64), 1) * seen

        drawn = texts.where(F.pmod(F.xxhash64("text"), F.lit(len(RATES))) == turn)
        summed = total_of_tasks(drawn, trained, (len(start) + 1,))
        if summed[-1]:
            model = model.with_weights(summed[:-1] / summed[-1])
    return model


def score(docs: DataFrame, train: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Scores of every text of ``docs``, learned from the texts of ``train``.

    Returns record (the columns named in ``keep``), n_tokens, n_known (tokens seen
    in training), train_tokens, base_score and score, both log10 probabilities.
    Every text ends with an end mark, which counts as a token, so null and empty
    texts have one token. Without training texts all words are equally unknown.
    """
    spark = docs.sparkSession
    texts = lambda df: df.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    counts = write_result(spark, count_words(texts(train)), "word-counts")
    size = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    common, times = frequent(counts, COMMON)
    # The model's words by falling count; the end mark is always one of them.
    best = np.argsort(-times, kind="stable")[:VOCABULARY]
    number = np.zeros(len(common), np.int64)
    number[best] = np.arange(1, len(best) + 1)
    where_end = np.flatnonzero(common == END)
    if not len(where_end) or not number[where_end[0]]:
        if not len(where_end):
            ends = counts.where(F.col("word") == int(END)).first()
            common, times = np.append(common, END), np.append(times, ends["times"] if ends else 0)
            number = np.append(number, 0)
            order = np.argsort(common)
            common, times, number = common[order], times[order], number[order]
        number[common == END] = len(best) + 1
    words, end = int(number.max()), int(number[common == END][0])
    predicted = number > 0
    rest = size[0] - int(times[predicted].sum()) + 0.5 * (size[1] - int((times[predicted] > 0).sum()) + 1)

    known = spark.sparkContext.broadcast((common, number))

    def numbered(batch: pa.Array) -> Iterator[np.ndarray]:
        common, number = known.value
        for hashes, _ in with_ends(batch):
            at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
            yield np.where(common[at] == hashes, number[at], 0)

    model = LanguageModel(words, end)
    sample = about(texts(train), SAMPLE, "text").toArrow()["text"].combine_chunks()
    model.fit(list(numbered(sample)) if len(sample) else [])
    model = learn_all(model, texts(train), numbered, size[0])
    shared = spark.sparkContext.broadcast((common, times, number, model))

    @F.arrow_udf(f"struct<{MEASURES}>")
    def measure(batch: pa.Array) -> pa.Array:
        common, times, number, model = shared.value
        sums, rare, lengths, sequences = [], [], [], []
        for hashes, text_at in with_ends(batch):
            at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
            found = common[at] == hashes
            owner, n = W.owners(text_at), len(text_at) - 1
            logs = np.where(found, np.log10(times[at] + 0.5), 0)
            word = np.where(found, number[at], 0)
            other = found & (word == 0)
            add = lambda x: np.bincount(owner, x, n)
            sums.append(np.stack([np.diff(text_at), add(found & (times[at] > 0)), add(logs), add(logs * other), add(word == 0)], 1))
            rare.append(hashes[~found].view(np.int64))
            lengths.append(add(~found).astype(np.int64))
            sequences += np.split(word, text_at[1:-1])
        if not sums:
            return pa.array([], measure_type)
        total = np.concatenate(sums)
        ends = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int32)
        columns = [total[:, 0].astype(np.int64), total[:, 1].astype(np.int64), total[:, 2], total[:, 3],
                   total[:, 4].astype(np.int64), model.score(sequences) / np.log(10)]
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rare)))
        return pa.StructArray.from_arrays([*map(pa.array, columns), lists], [f.name for f in measure_type])

    measure_type = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("common", pa.float64()),
                              ("other", pa.float64()), ("n_other", pa.int64()), ("model", pa.float64()),
                              ("rare", pa.list_(pa.int64()))])
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # Rows get their number when they are written, so it stays the same for all later reads.
    rows = write_result(
        spark, docs.select(F.struct(*keep).alias("record"), measure(text).alias("m"))
        .select("record", "m.*", F.monotonically_increasing_id().alias("row")), "text-measures")
    joined = rows.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    rare = joined.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("times", F.lit(0)) + 0.5)).alias("rare_log"), F.count("times").alias("rare_known"))
    log = F.coalesce("rare_log", F.lit(0.0))
    return rows.join(rare, "row", "left").select(
        "record", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(size[0]).cast("long").alias("train_tokens"),
        (F.col("common") + log - F.col("n_tokens") * float(np.log10(size[0] + 0.5 * (size[1] + 1)))).alias("base_score"),
        (F.col("model") + F.col("other") + log - F.col("n_other") * float(np.log10(rest))).alias("score"))
