"""Approximate jobs checked against exact answers computed on the same rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from factorlab.operators.profiles import approx_distinct
from factorlab.plans import associations, ratings
from factorlab.plans.common import clean_associations, clean_ratings
from factorlab.sources import tables


def rank_ok(values, estimate, q):
    """Is ``estimate`` a value whose rank lies within max(1, 0.01 n) of ceil(q n)?"""
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


def test_rating_quantiles_within_rank_bound(spark, small):
    est = {r.movie_id: r for r in ratings.approx_rating_quantiles_per_movie(spark, small).collect()}
    per_movie = {}
    for r in clean_ratings(spark, small).select("movie_id", "rating").collect():
        per_movie.setdefault(r.movie_id, []).append(r.rating)
    assert set(est) == set(per_movie)
    for m, vals in per_movie.items():
        assert est[m].n_ratings == len(vals)
        assert rank_ok(vals, est[m].median_rating, 0.5)
        assert rank_ok(vals, est[m].p90_rating, 0.9)


def test_fdr_quantiles_within_rank_bound(spark, small):
    est = {r.disease: r for r in associations.approx_fdr_quantiles_per_disease(spark, small).collect()}
    per = {}
    for r in clean_associations(spark, small).select("disease", "fdr").collect():
        per.setdefault(r.disease, []).append(r.fdr)
    for d, vals in per.items():
        assert rank_ok(vals, est[d].p05_fdr, 0.05) and rank_ok(vals, est[d].median_fdr, 0.5)


def test_distinct_raters_within_bound(spark, odd):
    est = {r.movie_id: r.approx_raters for r in ratings.approx_distinct_raters_per_movie(spark, odd).collect()}
    feed = tables.movie_ratings(spark, odd)
    ok = F.col("user_id").between(1, 2147483647) & F.col("movie_id").between(1, 2147483647)
    exact = {r.movie_id: r.n for r in feed.where(ok).groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[m] - n) / n for m, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_sketches_of_keys_with_few_values_stay_small(spark):
    rows = spark.range(3000).selectExpr("cast(id % 1000 as int) as k", "id as v")
    found = approx_distinct(rows.unionByName(rows), "k", "v")
    assert {r.approx_distinct for r in found.collect()} == {3}
    # Buffers of a fixed size would take 13 KB a key in every task.
    assert "ObjectHashAggregate" in found._jdf.queryExecution().executedPlan().toString()
