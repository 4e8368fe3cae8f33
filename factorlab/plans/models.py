"""Jobs that fit, inspect, save and apply rating and association models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.operators import factorization as fz
from factorlab.operators.metrics import mean_baseline, rmse
from factorlab.operators.split import hash_holdout
from factorlab.plans.common import clean_associations, clean_ratings, write_parquet, write_result
from factorlab.session import new_output_dir
from factorlab.sources import readers
from factorlab.sources.files import text_files

SEED = 1234
TEST_FRACTION = 0.2


def rating_holdout(spark: SparkSession, base: str, test_fraction: float = TEST_FRACTION, store: bool = True):
    """(train, test) of the clean ratings (user_id, movie_id, rating) by the pair hash, seed 1234.

    With ``store`` the clean ratings are stored once (shared folder), so
    a job that reads both sides, or fits on one, filters one stored table
    instead of aggregating the feed again; a job that reads one side once
    passes ``store=False``.
    """
    clean = clean_ratings(spark, base).select("user_id", "movie_id", "rating")
    clean = write_result(spark, clean, "clean_ratings") if store else clean
    return hash_holdout(clean, "user_id", "movie_id", SEED, test_fraction)


def association_holdout(spark: SparkSession, base: str, test_fraction: float = TEST_FRACTION, store: bool = True):
    """(train, test) of the clean associations by the pair hash, seed 1234 (stored once with ``store``)."""
    clean = clean_associations(spark, base)
    clean = clean.checkpoint(eager=True) if store else clean
    return hash_holdout(clean, "lncrna", "disease", SEED, test_fraction)


def fit_on_latest_ratings(spark: SparkSession, base: str, rank: int = 2, max_iter: int = 15,
                          reg: float = 0.05) -> DataFrame:
    """How well does a rank-2 explicit model predict held-out clean ratings? One summary row."""
    train, test = rating_holdout(spark, base)
    model = fz.fit(train, rank, max_iter, reg, user="user_id", item="movie_id", materialize=False)
    scored = fz.score(model, test.select("user_id", "movie_id", "rating"), "user_id", "movie_id")
    return rmse(scored.select("rating", "prediction")).select(
        F.lit(rank).cast("int").alias("rank"), F.lit(float(reg)).alias("reg_param"),
        "rmse", "n_scored", "n_dropped")


def mean_baseline_rmse(spark: SparkSession, base: str) -> DataFrame:
    """Test RMSE of predicting the mean training rating: the floor any model must beat."""
    train, test = rating_holdout(spark, base)
    return mean_baseline(train, test, "rating")


def fit_explicit_ratings(spark: SparkSession, base: str, rank: int = 10, max_iter: int = 15,
                         reg: float = 0.05) -> DataFrame:
    """Predict every held-out clean rating from an unconstrained model fitted on the rest."""
    train, test = rating_holdout(spark, base)
    model = fz.fit(train, rank, max_iter, reg, user="user_id", item="movie_id", materialize=False)
    return fz.score(model, test.select("user_id", "movie_id", "rating"), "user_id", "movie_id")


def factor_tables(spark: SparkSession, base: str, rank: int = 10) -> DataFrame:
    """Per-user and per-movie factors of the held-out rating model."""
    train, _ = rating_holdout(spark, base)
    return fz.factor_tables(fz.fit(train, rank, 15, 0.05, user="user_id", item="movie_id", materialize=False))


def factorize_all_ratings(spark: SparkSession, base: str, rank: int = 10, max_iter: int = 15,
                          blocks: int | None = None) -> DataFrame:
    """Both factor tables of an explicit model fitted on every clean rating, lambda 0.01."""
    clean = clean_ratings(spark, base)
    return fz.factor_tables(fz.fit(clean, rank, max_iter, 0.01, user="user_id", item="movie_id", blocks=blocks))


def fit_nonnegative_associations(spark: SparkSession, base: str, rank: int = 10, max_iter: int = 15,
                                 reg: float = 0.05) -> DataFrame:
    """lncRNA (side 'user') and disease (side 'item') factors of a non-negative model of fdr."""
    train, _ = association_holdout(spark, base)
    model = fz.fit(train, rank, max_iter, reg, nonnegative=True, user="lncrna", item="disease", rating="fdr",
                   materialize=False)
    return fz.factor_tables(model)


def model_save_and_reload(spark: SparkSession, base: str, rank: int = 10, path: str | None = None) -> DataFrame:
    """Fit on all clean ratings, save, reload, and compare the two models.

    One row: the loaded rank, its factor counts and the largest difference
    between the saved and loaded models' predictions over every input pair.
    """
    clean = write_result(spark, clean_ratings(spark, base).select("user_id", "movie_id", "rating"), "clean_ratings")
    model = fz.fit(clean, rank, 15, 0.05, user="user_id", item="movie_id", materialize=False)
    target = path or new_output_dir(spark, "rating_model")
    fz.save_model(model, target)
    loaded = fz.load_model(target)
    before = fz.score(model, clean, "user_id", "movie_id", out="p_saved")
    both = fz.score(loaded, before, "user_id", "movie_id", out="p_loaded")
    diff = both.agg(F.max(F.abs(F.col("p_saved") - F.col("p_loaded"))).alias("max_abs_diff"))
    return diff.select(
        F.lit(loaded.rank).cast("int").alias("rank"),
        loaded.userFactors.agg(F.count(F.lit(1))).scalar().alias("n_users"),
        loaded.itemFactors.agg(F.count(F.lit(1))).scalar().alias("n_items"),
        F.coalesce(F.col("max_abs_diff"), F.lit(0.0)).alias("max_abs_diff"),
    )


ACTIVITY_BUCKETS = [
    # (bucket, smallest number of training ratings of the user), ascending.
    ("1", 1),
    ("2-4", 2),
    ("5-9", 5),
    ("10-19", 10),
    ("20-49", 20),
    ("50+", 50),
]


def rmse_by_rater_activity(spark: SparkSession, base: str, rank: int = 10) -> DataFrame:
    """Test RMSE of the explicit rating model per bucket of the user's training-set size.

    Sparse raters are where a factor model is least reliable; this shows how
    the held-out error falls as users rate more. Cold-start users (no
    training rating) form the bucket '0' with no RMSE.
    """
    train, test = rating_holdout(spark, base)
    model = fz.fit(train, rank, 15, 0.05, user="user_id", item="movie_id", materialize=False)
    activity = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_train"))
    scored = fz.score(model, test.select("user_id", "movie_id", "rating"), "user_id", "movie_id") \
        .join(activity, "user_id", "left").withColumn("n_train", F.coalesce("n_train", F.lit(0)))
    bucket = F.lit("0")
    for name, lower in ACTIVITY_BUCKETS:
        bucket = F.when(F.col("n_train") >= lower, F.lit(name)).otherwise(bucket)
    ok = ~F.isnan("prediction")
    return scored.groupBy(bucket.alias("activity_bucket")).agg(
        F.min("n_train").alias("min_train_ratings"),
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(ok, 1)).alias("n_scored"),
        F.sqrt(F.avg(F.when(ok, F.pow(F.col("rating") - F.col("prediction"), 2)))).alias("rmse"),
    )


def train_from_rating_folder(spark: SparkSession, folder: str, rank: int = 10, max_iter: int = 15, reg: float = 0.05,
                             rejected: str | None = None) -> DataFrame:
    """Train and judge a rating model from ``user,movie,rating,time`` files alone; one row per file.

    ``folder`` is a file or a folder of files. Lines without a valid user,
    movie and rating are written to ``rejected`` (path, line_no, value,
    reason). One model is fitted on the training side of all files. Columns:
    path, n_lines, n_rejected, n_train, n_test, n_scored (test rows whose user
    and movie occur in training) and rmse over these. Files without lines have no row.
    """
    judged = write_result(spark, readers.judge(text_files(spark, folder), readers.RATINGS), "judged_rating_lines")
    bad = F.col("reason").isNotNull()
    write_parquet(judged.where(bad).select("path", "line_no", "value", "reason"),
                  rejected or new_output_dir(spark, "rejected_rating_lines"))
    rows = readers.project_movie_ratings(judged.where(~bad))
    train, test = hash_holdout(rows, "user_id", "movie_id", SEED, TEST_FRACTION)
    if train.isEmpty():
        scored = test.withColumn("prediction", F.lit(float("nan")))
    else:
        model = fz.fit(train, rank, max_iter, reg, user="user_id", item="movie_id")
        scored = fz.score(model, test, "user_id", "movie_id")
    error = F.when(~F.isnan("prediction"), F.pow(F.col("prediction") - F.col("rating"), 2))
    lines = judged.groupBy("path").agg(F.count("*").alias("n_lines"), F.count(F.when(bad, 1)).alias("n_rejected"))
    tested = scored.groupBy("path").agg(F.count("*").alias("n_test"), F.count(error).alias("n_scored"),
                                        F.sqrt(F.avg(error)).alias("rmse"))
    n_test, n_scored = (F.coalesce(c, F.lit(0)).alias(c) for c in ("n_test", "n_scored"))
    return lines.join(tested, "path", "left").select(
        "path", "n_lines", "n_rejected", (F.col("n_lines") - F.col("n_rejected") - n_test).alias("n_train"),
        n_test, n_scored, "rmse")
