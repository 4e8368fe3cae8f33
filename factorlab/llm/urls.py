"""URL filter: rules first, then a logistic regression on the URL's characters.

A rule names a host and the start of a path, and holds for all subdomains. URLs
that no rule fits are judged by a model on hashed character n-grams of host and
path. It is trained from a small table of labelled URLs; the table is read on
the driver and must not exceed ``MAX_LABELLED`` rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlab.llm import words as W
from factorlab.llm.rows import as_records, field

MAX_LABELLED = 100_000
BITS = 16
SIZES = (2, 3, 4)
STEPS = 400
BLOCKED_SHARE = 0.4  # of all URLs, whatever their share of the labelled ones; URLs unlike any of these are allowed
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def first_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule that fits, or null. Of equally long rules the one with the longer host wins."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r.index("/"))):
        own, start = rule.split("/", 1)
        fits = ((host == own) | host.endswith("." + own)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def ngrams(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of each URL, ends marked, and the URL that has them. A leading ``www.`` tells nothing."""
    found, owners = [], []
    hosts = pc.replace_substring_regex(hosts, r"^www\.", "")
    for salt, part in enumerate((hosts, paths)):
        raw, at = W.utf8(part)
        owner = np.repeat(np.arange(len(part)), np.diff(at) + 2)
        marked = np.full(len(owner), 256, np.uint64)  # one mark before and after each text
        marked[np.arange(len(raw)) + 2 * np.repeat(np.arange(len(part)), np.diff(at)) + 1] = raw
        marked = W.mix(marked + np.uint64(1000 * (salt + 1)))
        for n in SIZES:
            g, o = W.grams(marked, owner, n)
            found.append(g >> np.uint64(64 - BITS))
            owners.append(o)
    return np.concatenate(found).astype(np.int64), np.concatenate(owners)


@dataclass(frozen=True)
class UrlModel:
    """Weight of each hashed n-gram."""

    weights: np.ndarray
    bias: float

    def score(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        """Probability that each URL should be blocked."""
        features, owner = ngrams(hosts, paths)
        count = np.maximum(1, np.bincount(owner, minlength=len(hosts)))
        margin = np.bincount(owner, self.weights[features], len(hosts)) / np.sqrt(count) + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(labelled: DataFrame, url_col: str = "url", label_col: str = "blocked", ridge: float = 1e-3) -> UrlModel:
    """Fit on labelled URLs (label 1: block). Rows without a URL or label are passed over.

    ``BLOCKED_SHARE`` sets the weight of the classes. With labels of one class only, or none, the
    model allows everything.
    """
    rows = (
        labelled.where(F.col(url_col).isNotNull() & F.col(label_col).isNotNull())
        .select(host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"),
                F.col(label_col).cast("int").alias("label")).limit(MAX_LABELLED + 1)
    ).toArrow().combine_chunks()
    if rows.num_rows > MAX_LABELLED:
        raise ValueError(f"more than {MAX_LABELLED} labelled URLs; pass a sample")
    label = rows["label"].to_numpy().astype(float)
    if len(set(label)) < 2:
        return UrlModel(np.zeros(1 << BITS), -1.0)
    features, owner = ngrams(*(pa.concat_arrays(rows[c].chunks) for c in ("host", "path")))
    value = 1 / np.sqrt(np.bincount(owner, minlength=len(label)))[owner]
    share = np.where(label == 1, BLOCKED_SHARE / label.sum(), (1 - BLOCKED_SHARE) / (len(label) - label.sum()))
    weights, bias = np.zeros(1 << BITS), 0.0
    for step in range(STEPS):
        margin = np.bincount(owner, weights[features] * value, len(label)) + bias
        error = (1 / (1 + np.exp(-margin)) - label) * share
        rate = 4.0
        weights -= rate * (np.bincount(features, error[owner] * value, 1 << BITS) + ridge * weights)
        bias -= rate * error.sum()
    return UrlModel(weights, float(bias))


def judge(pages: DataFrame, model: UrlModel, rules: dict[str, str], url_col: str = "url",
          threshold: float = 0.5) -> DataFrame:
    """Each row with its verdict: record, host, path, rule, score, verdict.

    ``rules`` maps rules such as ``example.com/en/`` to ``allow`` or ``block``; a
    rule that fits decides, else the model's score does. A null URL, or one
    without ``://``, has an empty host and path and is left to the model.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(hosts, paths), pa.float64())

    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    url = field(url_col).cast("string")
    rows = as_records(pages).withColumn("host", host_of(url)).withColumn("path", path_of(url))
    rows = rows.withColumn("rule", first_rule(rules, F.col("host"), F.col("path")))
    rows = rows.withColumn("score", probability("host", "path"))
    learned = F.when(F.col("score") >= threshold, F.lit("block")).otherwise(F.lit("allow"))
    ruled = F.coalesce(verdicts[F.col("rule")], learned) if rules else learned
    return rows.withColumn("verdict", ruled)
