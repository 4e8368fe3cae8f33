"""ALS fits judged by optimality, recovery and constraints, never by stored factor values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorlab.operators import factorization as fz


@pytest.fixture(scope="module")
def tiny(spark):
    rows = [(u, i, u * i / 4.0) for u in range(1, 5) for i in range(1, 6)]
    return spark.createDataFrame(rows, "user_id int, item_id int, rating double")


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(5)
    rows = [(u, i, float((1 + u % 4) * (1 + i % 3) * 2 + (u % 5) * (i % 5)) / 8)
            for u in range(1, 120) for i in range(1, 60) if rng.random() < 0.5]
    return spark.createDataFrame(rows, "user_id int, item_id int, rating double")


def factors(model, side):
    return {r.id: np.array(r.features) for r in fz.factor_table(model, side).collect()}


def test_user_gradient_is_near_zero(planted):
    reg = 0.05
    model = fz.fit(planted, 3, 15, reg, blocks=2)
    xs, ys = factors(model, "user"), factors(model, "item")
    by_user = {}
    for r in planted.collect():
        by_user.setdefault(r.user_id, []).append((r.item_id, r.rating))
    worst = 0.0
    for u, rated in by_user.items():
        x = xs[u]
        grad = sum((x @ ys[i] - r) * ys[i] for i, r in rated) + reg * len(rated) * x
        scale = max(1.0, max(abs(reg * len(rated) * x).max(), max(abs(ys[i]).max() for i, _ in rated)))
        worst = max(worst, abs(grad).max() / scale)
    assert worst < 1e-3


def test_nonnegative_factors(planted):
    model = fz.fit(planted, 3, 10, 0.05, nonnegative=True, blocks=2)
    for side in ("user", "item"):
        assert min(v.min() for v in factors(model, side).values()) >= 0


def test_prediction_is_double_dot_and_cold_start_nan(spark, planted):
    model = fz.fit(planted, 3, 5, 0.05, blocks=2)
    xs, ys = factors(model, "user"), factors(model, "item")
    pairs = spark.createDataFrame([(1, 1, 1.0), (1, 9999, 1.0), (9999, 1, 1.0)], "user_id int, item_id int, rating double")
    got = {(r.user_id, r.item_id): r.prediction for r in fz.score(model, pairs).collect()}
    assert abs(got[(1, 1)] - float(xs[1] @ ys[1])) < 1e-9
    assert np.isnan(got[(1, 9999)]) and np.isnan(got[(9999, 1)])


def test_objective_matches_numpy(planted):
    reg = 0.05
    model = fz.fit(planted, 2, 5, reg, blocks=2)
    xs, ys = factors(model, "user"), factors(model, "item")
    want = sum((r.rating - xs[r.user_id] @ ys[r.item_id]) ** 2 + reg * (xs[r.user_id] @ xs[r.user_id] + ys[r.item_id] @ ys[r.item_id])
               for r in planted.collect())
    got = fz.objective(planted, model, reg).first().objective
    assert abs(got - want) / want < 1e-9


def test_rmse_by_rater_activity_partitions_the_test_rows(spark, small):
    from factorlab.plans.models import rating_holdout, rmse_by_rater_activity

    rows = rmse_by_rater_activity(spark, small).collect()
    _, test = rating_holdout(spark, small)
    assert sum(r.n_test for r in rows) == test.count()
    assert all(r.n_scored <= r.n_test for r in rows)


def test_association_factor_export_reads_back(spark, small, scratch):
    from factorlab.plans.exports import export_association_factors
    from factorlab.sources import readers

    out = scratch + "/export"
    got = export_association_factors(spark, small, out=out).collect()
    assert min(min(r.features) for r in got) >= 0
    lines = spark.read.text(out + "/userFeatures").withColumn("path", F.lit("u")) \
        .withColumn("line_no", F.monotonically_increasing_id()).withColumn("kind", F.lit("user_features")) \
        .withColumn("dataset", F.lit("lncrna")).withColumn("file_id", F.lit(1)) \
        .withColumn("received_at", F.current_timestamp())
    back, rejects = readers.read_factor_lines(lines)
    assert rejects.count() == 0
    want = {r.id: r.features for r in got if r.side == "user"}
    assert {r.id: r.features for r in back.collect()} == want
