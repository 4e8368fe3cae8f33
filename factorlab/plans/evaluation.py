"""Holdout splits and ROC evaluation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.operators import profiles, roc
from factorlab.operators.split import cold_start, hash_holdout, hash_split, holdout_sizes, random_split
from factorlab.plans.associations import PAIR_BUCKET_SQL
from factorlab.plans.common import clean_ratings
from factorlab.plans.ratings import CLEAN_RATINGS_SQL
from factorlab.session import new_output_dir
from factorlab.sources import tables

SEED = 1234

HASH_SPLIT_SQL = f"""
WITH c AS (SELECT user_id, movie_id, rating, {PAIR_BUCKET_SQL.format(a='user_id', b='movie_id')} AS bucket
           FROM ({CLEAN_RATINGS_SQL}) x)
SELECT user_id, movie_id, rating, bucket, CASE WHEN bucket >= 8000 THEN 'test' ELSE 'train' END AS side FROM c
"""

HOLDOUT_SIZES_SQL = f"""
WITH c AS (SELECT user_id, movie_id, {PAIR_BUCKET_SQL.format(a='user_id', b='movie_id')} AS bucket
           FROM ({CLEAN_RATINGS_SQL}) x),
f AS (SELECT * FROM (VALUES (0.1, 9000), (0.2, 8000), (0.3, 7000)) t(test_fraction, thr)),
tr AS (SELECT f.test_fraction, c.* FROM c, f WHERE c.bucket < f.thr),
te AS (SELECT f.test_fraction, c.* FROM c, f WHERE c.bucket >= f.thr)
SELECT f.test_fraction::DOUBLE AS test_fraction,
  (SELECT count(*) FROM tr WHERE tr.test_fraction = f.test_fraction) AS n_train,
  (SELECT count(*) FROM te WHERE te.test_fraction = f.test_fraction) AS n_test,
  (SELECT count(*) FROM te WHERE te.test_fraction = f.test_fraction
     AND EXISTS (SELECT 1 FROM tr WHERE tr.test_fraction = te.test_fraction AND tr.user_id = te.user_id)
     AND EXISTS (SELECT 1 FROM tr WHERE tr.test_fraction = te.test_fraction AND tr.movie_id = te.movie_id)) AS n_scorable,
  (SELECT count(DISTINCT user_id) FROM tr WHERE tr.test_fraction = f.test_fraction) AS n_train_users,
  (SELECT count(DISTINCT movie_id) FROM tr WHERE tr.test_fraction = f.test_fraction) AS n_train_movies
FROM f
"""

COLD_START_SQL = f"""
WITH c AS (SELECT user_id, movie_id, rating, {PAIR_BUCKET_SQL.format(a='user_id', b='movie_id')} AS bucket
           FROM ({CLEAN_RATINGS_SQL}) x),
tr AS (SELECT * FROM c WHERE bucket < 8000),
te AS (SELECT * FROM c WHERE bucket >= 8000),
f AS (SELECT user_id, movie_id, rating,
             user_id NOT IN (SELECT user_id FROM tr) AS cold_user,
             movie_id NOT IN (SELECT movie_id FROM tr) AS cold_movie FROM te)
SELECT * FROM f WHERE cold_user OR cold_movie
"""

MEAN_BASELINE_SQL = f"""
WITH c AS (SELECT user_id, movie_id, rating, {PAIR_BUCKET_SQL.format(a='user_id', b='movie_id')} AS bucket
           FROM ({CLEAN_RATINGS_SQL}) x),
m AS (SELECT avg(rating) AS train_mean, count(*) AS n_train FROM c WHERE bucket < 8000)
SELECT m.train_mean, (SELECT sqrt(avg(pow(rating - m.train_mean, 2))) FROM c WHERE bucket >= 8000) AS rmse,
       m.n_train, (SELECT count(*) FROM c WHERE bucket >= 8000) AS n_test
FROM m
"""

VALID_SCORES_SQL = """
SELECT s.run_id, s.score, s.label, r.higher_is_positive AS hip
FROM roc_scores s JOIN eval_runs r USING (run_id)
WHERE s.score IS NOT NULL AND NOT isnan(s.score) AND s.label IN (0, 1)
"""

ROC_POINTS_SQL = f"""
WITH k AS (
  SELECT run_id, score, CASE WHEN hip THEN score ELSE -score END AS key,
         count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
  FROM ({VALID_SCORES_SQL}) v GROUP BY run_id, score, hip),
c AS (
  SELECT run_id, score, p, n,
         sum(p) OVER (PARTITION BY run_id ORDER BY key DESC) AS tp,
         sum(n) OVER (PARTITION BY run_id ORDER BY key DESC) AS fp,
         sum(p) OVER (PARTITION BY run_id) AS pp, sum(n) OVER (PARTITION BY run_id) AS nn
  FROM k)
SELECT run_id, score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN nn > 0 THEN fp / nn END AS fpr, CASE WHEN pp > 0 THEN tp / pp END AS tpr
FROM c
UNION ALL
SELECT run_id, NULL, 0, 0, CASE WHEN sum(n) > 0 THEN 0.0 END, CASE WHEN sum(p) > 0 THEN 0.0 END
FROM k GROUP BY run_id
"""

AUC_PER_RUN_SQL = f"""
WITH k AS (
  SELECT run_id, CASE WHEN hip THEN score ELSE -score END AS key,
         count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
  FROM ({VALID_SCORES_SQL}) v GROUP BY run_id, score, hip),
c AS (SELECT run_id, p, n, sum(p) OVER (PARTITION BY run_id ORDER BY key DESC) AS tp FROM k),
a AS (SELECT run_id, sum(p) AS pp, sum(n) AS nn, sum(n * (2.0 * tp - p)) AS s FROM c GROUP BY run_id)
SELECT r.run_id, r.name, CAST(coalesce(a.pp, 0) AS BIGINT) AS n_positive, CAST(coalesce(a.nn, 0) AS BIGINT) AS n_negative,
       CASE WHEN a.pp > 0 AND a.nn > 0 THEN a.s / (2.0 * a.pp * a.nn) END AS auc
FROM eval_runs r LEFT JOIN a USING (run_id)
"""

BEST_CUTOFF_SQL = f"""
WITH k AS (
  SELECT run_id, score, CASE WHEN hip THEN score ELSE -score END AS key,
         count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
  FROM ({VALID_SCORES_SQL}) v GROUP BY run_id, score, hip),
c AS (
  SELECT run_id, score, p, sum(p) OVER (PARTITION BY run_id ORDER BY key DESC) AS tp,
         sum(p + n) OVER (PARTITION BY run_id ORDER BY key DESC) AS above, sum(p) OVER (PARTITION BY run_id) AS pp
  FROM k),
f AS (
  SELECT *, 2.0 * tp / (pp + above) AS f1, sum(p / pp * tp / above) OVER (PARTITION BY run_id) AS average_precision,
         row_number() OVER (PARTITION BY run_id ORDER BY 2.0 * tp / (pp + above) DESC, above) AS place
  FROM c WHERE pp > 0)
SELECT r.run_id, average_precision, score AS cutoff, tp / above AS precision, tp / pp AS recall, f1
FROM eval_runs r LEFT JOIN (SELECT * FROM f WHERE place = 1) b USING (run_id)
"""

AUC_LEAKAGE_GAP_SQL = f"""
WITH a AS ({AUC_PER_RUN_SQL}),
j AS (SELECT r.dataset, r.test_fraction, r.includes_training, a.auc FROM a JOIN eval_runs r USING (run_id)),
g AS (SELECT dataset, test_fraction,
             avg(auc) FILTER (WHERE includes_training) AS auc_with_training,
             avg(auc) FILTER (WHERE NOT includes_training) AS auc_without,
             count(*) FILTER (WHERE includes_training) AS nw, count(*) FILTER (WHERE NOT includes_training) AS nwo
      FROM j GROUP BY dataset, test_fraction)
SELECT dataset, test_fraction, auc_with_training, auc_without, auc_with_training - auc_without AS gap
FROM g WHERE nw > 0 AND nwo > 0
"""

SCORE_AUDIT_SQL = """
WITH a AS (
  SELECT run_id, count(*) AS n_rows,
         count(*) FILTER (WHERE score IS NULL) AS n_null_score,
         count(*) FILTER (WHERE isnan(score)) AS n_nan_score,
         count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1)) AS n_bad_label,
         count(*) FILTER (WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1)) AS n_valid,
         count(DISTINCT score) FILTER (WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1)) AS n_distinct_scores,
         count(*) FILTER (WHERE score IS NOT NULL AND NOT isnan(score) AND label = 1) AS pos,
         count(*) FILTER (WHERE score IS NOT NULL AND NOT isnan(score) AND label = 0) AS neg
  FROM roc_scores GROUP BY run_id)
SELECT r.run_id, coalesce(n_rows, 0) AS n_rows, coalesce(n_null_score, 0) AS n_null_score,
       coalesce(n_nan_score, 0) AS n_nan_score, coalesce(n_bad_label, 0) AS n_bad_label,
       coalesce(n_valid, 0) AS n_valid, coalesce(n_distinct_scores, 0) AS n_distinct_scores,
       coalesce(pos, 0) = 0 OR coalesce(neg, 0) = 0 AS single_class
FROM eval_runs r LEFT JOIN a USING (run_id)
"""


def hash_holdout_split(spark: SparkSession, base: str, test_fraction: float = 0.2) -> DataFrame:
    """Clean ratings tagged with pair bucket and side, reproducible on any cluster."""
    return hash_split(clean_ratings(spark, base), "user_id", "movie_id", SEED, test_fraction).select(
        "user_id", "movie_id", "rating", "bucket", "side")


def random_holdout_split(spark: SparkSession, base: str, weights=(0.8, 0.2)) -> DataFrame:
    """Clean ratings split row by row at random; sides depend on partitioning."""
    return random_split(clean_ratings(spark, base).select("user_id", "movie_id", "rating"), weights, SEED)


def holdout_sizes_by_fraction(spark: SparkSession, base: str) -> DataFrame:
    """Train, test and scorable test sizes, and distinct training ids, for the 10%, 20% and 30% hash holdouts."""
    sizes = holdout_sizes(clean_ratings(spark, base), "user_id", "movie_id", (0.1, 0.2, 0.3), SEED)
    return sizes.withColumnRenamed("n_train_ids1", "n_train_users").withColumnRenamed(
        "n_train_ids2", "n_train_movies")


def cold_start_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Held-out ratings a model cannot score: their user or movie has no training row."""
    train, test = hash_holdout(clean_ratings(spark, base), "user_id", "movie_id", SEED, 0.2)
    cold = cold_start(test.select("user_id", "movie_id", "rating"), train, "user_id", "movie_id")
    return cold.select("user_id", "movie_id", "rating", F.col("cold_1").alias("cold_user"),
                       F.col("cold_2").alias("cold_movie"))


def _run_scores(spark: SparkSession, base: str) -> DataFrame:
    """Valid score rows of registered runs, each with its run's score direction."""
    runs = tables.eval_runs(spark, base).select("run_id", "higher_is_positive")
    return roc.valid_scores(tables.roc_scores(spark, base)).join(runs, "run_id")


def roc_points_per_run(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC points of every run in its own score direction: one per distinct score plus the origin."""
    pts = roc.roc_points(_run_scores(spark, base), ["run_id"], "score", "label", F.col("higher_is_positive"))
    return pts.select("run_id", "threshold", "tp", "fp", "fpr", "tpr")


def auc_per_run(spark: SparkSession, base: str) -> DataFrame:
    """Exact AUC of every registered run; runs without valid rows get zero counts and a null AUC."""
    a = roc.auc(_run_scores(spark, base), ["run_id"], "score", "label", F.col("higher_is_positive"))
    runs = tables.eval_runs(spark, base).select("run_id", "name")
    zero = F.lit(0).cast("bigint")
    return runs.join(a, "run_id", "left").select(
        "run_id", "name", F.coalesce("n_positive", zero).alias("n_positive"),
        F.coalesce("n_negative", zero).alias("n_negative"), "auc")


def best_cutoff_per_run(spark: SparkSession, base: str) -> DataFrame:
    """Average precision of every registered run, and the score cutoff with the greatest F1; null without positives."""
    best = roc.best_cutoff(_run_scores(spark, base), ["run_id"], "score", "label", F.col("higher_is_positive"))
    return tables.eval_runs(spark, base).select("run_id").join(best, "run_id", "left")


def auc_leakage_gap(spark: SparkSession, base: str) -> DataFrame:
    """Mean AUC of runs that scored training pairs against runs that excluded them."""
    runs = tables.eval_runs(spark, base)
    a = auc_per_run(spark, base).select("run_id", "auc").join(
        runs.select("run_id", "dataset", "test_fraction", "includes_training"), "run_id")
    g = a.groupBy("dataset", "test_fraction").agg(
        F.avg(F.when(F.col("includes_training"), F.col("auc"))).alias("auc_with_training"),
        F.avg(F.when(~F.col("includes_training"), F.col("auc"))).alias("auc_without"),
        F.count(F.when(F.col("includes_training"), 1)).alias("nw"),
        F.count(F.when(~F.col("includes_training"), 1)).alias("nwo"),
    )
    return g.where((F.col("nw") > 0) & (F.col("nwo") > 0)).select(
        "dataset", "test_fraction", "auc_with_training", "auc_without",
        (F.col("auc_with_training") - F.col("auc_without")).alias("gap"))


def approx_auc_per_run(spark: SparkSession, base: str, tolerance: float = 0.005) -> DataFrame:
    """Histogram AUC per run, within the tolerance of the exact value (exact fallback otherwise)."""
    a = roc.approx_auc(_run_scores(spark, base), ["run_id"], "score", "label", F.col("higher_is_positive"),
                       tolerance=tolerance)
    return tables.eval_runs(spark, base).select("run_id").join(a, "run_id", "left").select("run_id", "auc_estimate")


def score_label_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per registered run: missing and NaN scores, invalid labels, valid rows, distinct scores and one-class runs."""
    return profiles.score_audit(tables.roc_scores(spark, base), tables.eval_runs(spark, base))


def write_roc_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write each run's ROC coordinates as headerless CSV (fpr, tpr), sorted, and read them back.

    Each run gets its own folder (``run_id=<id>``). A range partitioning on
    (run_id, fpr, tpr) orders the part files, so a large run is written by
    many tasks and its files, taken in part order, are sorted.
    """
    from factorlab.sinks.text import write_sorted_csv_per_group

    pts = roc_points_per_run(spark, base).where(F.col("fpr").isNotNull() & F.col("tpr").isNotNull())
    target = out or new_output_dir(spark, "roc_csv")
    write_sorted_csv_per_group(pts.select("run_id", "fpr", "tpr"), "run_id", ["fpr", "tpr"], target)
    back = spark.read.schema("fpr double, tpr double, run_id bigint").csv(target)
    return back.select("run_id", "fpr", "tpr")
