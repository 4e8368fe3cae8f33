"""Exact ROC and AUC against hand-checked values and a brute-force pair count."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from factorlab.operators import roc

HAND = [(0.9, 1), (0.8, 1), (0.8, 0), (0.6, 1), (0.4, 0), (0.2, 0)]


def brute_auc(rows, higher=True):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    total = 0.0
    for p in pos:
        for n in neg:
            if p == n:
                total += 0.5
            elif (p > n) == higher:
                total += 1
    return total / (len(pos) * len(neg))


def test_hand_case_points(spark):
    df = spark.createDataFrame(HAND, "score double, label int")
    pts = roc.roc_points(df, [], "score", "label").orderBy(F.col("threshold").desc_nulls_first()).collect()
    assert [(r.threshold, r.tp, r.fp) for r in pts] == [
        (None, 0, 0), (0.9, 1, 0), (0.8, 2, 1), (0.6, 3, 1), (0.4, 3, 2), (0.2, 3, 3)]
    assert pts[-1].fpr == 1.0 and pts[-1].tpr == 1.0
    a = roc.auc(df, [], "score", "label").first()
    assert abs(a.auc - 5 / 6) < 1e-12


def test_one_class_gives_null(spark):
    df = spark.createDataFrame([(0.1, 1), (0.5, 1)], "score double, label int")
    assert roc.auc(df, [], "score", "label").first().auc is None
    pts = roc.roc_points(df, [], "score", "label").collect()
    assert all(r.fpr is None for r in pts)


@pytest.mark.parametrize("higher", [True, False])
def test_matches_brute_force_with_ties_and_many_ranges(spark, higher):
    rng = random.Random(7)
    groups = {g: [(round(rng.random(), 2), rng.randint(0, 1)) for _ in range(400)] for g in range(3)}
    rows = [(g, s, y) for g, rs in groups.items() for s, y in rs]
    df = spark.createDataFrame(rows, "g int, score double, label int")
    got = {r.g: r.auc for r in roc.auc(df, ["g"], "score", "label", higher, keys_per_range=40).collect()}
    for g, rs in groups.items():
        assert abs(got[g] - brute_auc(rs, higher)) < 1e-12


def test_auc_equals_trapezoid_area(spark):
    rng = random.Random(3)
    rows = [(round(rng.gauss(0, 1), 1), rng.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "score double, label int")
    pts = sorted(((r.fpr, r.tpr) for r in roc.roc_points(df, [], "score", "label", keys_per_range=10).collect()))
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert abs(area - roc.auc(df, [], "score", "label").first().auc) < 1e-9


def test_approx_auc_within_tolerance(spark):
    rng = random.Random(11)
    rows = [(g, rng.random() ** 3, rng.randint(0, 1)) for g in range(3) for _ in range(2000)]
    rows += [(3, 0.5, 1), (3, 0.5, 1)]
    df = spark.createDataFrame(rows, "g int, score double, label int")
    exact = {r.g: r.auc for r in roc.auc(df, ["g"], "score", "label").collect()}
    est = {r.g: r.auc_estimate for r in roc.approx_auc(df, ["g"], "score", "label", bins=64).collect()}
    for g in range(3):
        assert abs(est[g] - exact[g]) <= 0.005
    assert est[3] is None and exact[3] is None


def test_valid_scores_drops_defects(spark):
    df = spark.createDataFrame([(None, 1), (float("nan"), 0), (0.3, 2), (0.4, None), (0.5, 1)],
                               "score double, label int")
    assert roc.valid_scores(df).count() == 1


def test_matches_spark_unbinned_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rng = random.Random(5)
    rows = [(round(rng.random(), 2), float(rng.randint(0, 1))) for _ in range(500)]
    df = spark.createDataFrame(rows, "score double, label double")
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    ours = roc.auc(df.withColumn("label", F.col("label").cast("int")), [], "score", "label").first().auc
    assert abs(ev.evaluate(df) - ours) < 1e-9


def test_approx_auc_falls_back_to_exact_when_bins_are_too_coarse(spark):
    rng = random.Random(13)
    rows = [(rng.random(), rng.randint(0, 1)) for _ in range(500)]
    df = spark.createDataFrame(rows, "score double, label int")
    exact = roc.auc(df, [], "score", "label").first().auc
    est = roc.approx_auc(df, [], "score", "label", bins=2).first().auc_estimate
    assert est == exact


def test_best_cutoff_and_average_precision_by_hand(spark):
    rows = [(0.9, 1), (0.8, 1), (0.8, 0), (0.6, 1), (0.4, 0), (0.2, 0)]
    df = spark.createDataFrame([(1, s, y) for s, y in rows] + [(2, 0.5, 0)], "run int, score double, label int")
    r, = roc.best_cutoff(df, ["run"]).collect()
    assert (r.run, r.cutoff, r.precision, r.recall) == (1, 0.6, 0.75, 1.0)
    assert abs(r.average_precision - 29 / 36) < 1e-12 and abs(r.f1 - 6 / 7) < 1e-12


def test_a_large_group_has_as_many_ranges_as_it_needs(spark):
    rows = spark.range(5500).selectExpr("'one' AS g", "double(id) AS key", "id % 2 AS p", "1 - id % 2 AS n")
    sizes = [r["count"] for r in roc._ranged(rows, ["g"], 5).groupBy("g", "rng").count().collect()]
    assert sum(sizes) == 5500 and len(sizes) > 1024 * 0.8 and max(sizes) < 50
