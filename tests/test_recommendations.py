"""Top-k lists, folded-in users and list quality against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from factorlab.operators.fold_in import fold_in
from factorlab.plans import recommendations as jobs
from factorlab.plans.common import clean_ratings
from factorlab.plans.exports import exported_factors
from factorlab.plans.models import rating_holdout
from factorlab.sources import readers

VECTORS = "id int, features array<double>"


def score(x, y):
    total = 0.0
    for a, b in zip(x, y):
        total += a * b
    return total


def best(x, items, seen, k, sign=-1):
    return sorted((sign * score(x, y), i) for i, y in items.items() if i not in seen)[:k]


def test_fold_in_solves_each_user(spark):
    items = spark.createDataFrame([(1, [1.0]), (2, [2.0])], VECTORS)
    rows = spark.createDataFrame([(5, 1, 3.0), (5, 2, 4.0), (5, 9, 1.0), (6, 9, 1.0)], "user_id int, item_id int, rating double")
    found = fold_in(rows, items, 0.01).collect()
    assert [(r["id"], r["n_used"]) for r in found] == [(5, 2)] and abs(found[0]["features"][0] - 11 / 5.02) < 1e-12
    assert fold_in(rows, items.limit(0), 0.01).count() == 0
    with pytest.raises(ValueError):
        fold_in(rows, items, 0.0)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_missing_users_get_the_least_squares_vector(spark, request, scratch, folder):
    base = request.getfixturevalue(folder)
    got = {r["user_id"]: r for r in jobs.fold_in_missing_users(spark, base, out=scratch + "/export").collect()}
    movies = {r["id"]: np.array(r["features"]) for r in exported_factors(spark, base, "movies", "item").collect()}
    known = {r["id"] for r in exported_factors(spark, base, "movies", "user").collect()}
    rated = defaultdict(list)
    for r in clean_ratings(spark, base).collect():
        if r["user_id"] not in known and r["movie_id"] in movies:
            rated[r["user_id"]].append((movies[r["movie_id"]], r["rating"]))
    assert got.keys() == rated.keys() and got
    for user, rows in rated.items():
        y, r = np.array([v for v, _ in rows]), np.array([v for _, v in rows])
        # The same minimum as an ordinary least-squares problem with the penalty as further rows.
        penalty = np.sqrt(0.01 * len(rows)) * np.eye(y.shape[1])
        want = np.linalg.lstsq(np.vstack([y, penalty]), np.append(r, np.zeros(y.shape[1])), rcond=None)[0]
        assert got[user]["n_used"] == len(rows) and np.allclose(got[user]["features"], want, atol=1e-8)
    lines = spark.read.text(scratch + "/export/userFeatures").select(
        "value", F.lit("p").alias("path"), F.lit("movies").alias("dataset"), F.lit("user_features").alias("kind"),
        F.lit(1).alias("file_id"), F.lit(1).alias("line_no"), F.current_timestamp().alias("received_at"))
    back, rejects = readers.read_factor_lines(lines)
    assert rejects.count() == 0 and {r["id"]: r["features"] for r in back.collect()} == {u: r["features"] for u, r in got.items()}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_list_quality_equals_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    train, test = rating_holdout(spark, base)
    users, movies = ({r["id"]: r["features"] for r in exported_factors(spark, base, "movies", side).collect()} for side in ("user", "item"))
    seen, liked, popular = defaultdict(set), defaultdict(set), dict.fromkeys(movies, 0)
    for r in train.collect():
        seen[r["user_id"]].add(r["movie_id"])
        if r["movie_id"] in popular:
            popular[r["movie_id"]] += 1
    for r in test.where("rating >= 4").collect():
        if r["user_id"] in users:
            liked[r["user_id"]].add(r["movie_id"])
    got = {r["recommender"]: r for r in jobs.top_ten_recommendation_quality(spark, base).collect()}
    for name in ("model", "popular"):
        lists = {u: {i for _, i in (best(users[u], movies, seen[u], 10) if name == "model" else
                                    best([1.0], {i: [float(n)] for i, n in popular.items()}, seen[u], 10))} for u in liked}
        hits = {u: len(lists[u] & liked[u]) for u in liked}
        r = got[name]
        assert (r["n_users"], r["n_movies"]) == (len(liked), len(set().union(*lists.values())))
        assert abs(r["precision"] - np.mean([h / 10 for h in hits.values()])) < 1e-12
        assert abs(r["recall"] - np.mean([hits[u] / len(liked[u]) for u in liked])) < 1e-12
