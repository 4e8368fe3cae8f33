"""Descriptive profiles of the rating and association tables.

All of these are hash aggregations with partial combining, so a movie or
disease that holds a large share of the rows is reduced on the map side
before any shuffle. Sketches (HyperLogLog++ and quantile summaries) merge the
same way. Totals used as denominators are scalar subqueries, evaluated once,
not joined onto every row.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reused(df: DataFrame) -> DataFrame:
    """Keep an input that a job reads more than once (totals and groups), so it is computed once."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def rating_stats_per_movie(clean: DataFrame) -> DataFrame:
    """Count, mean, population spread (0 for one rating) and rating-time span per movie."""
    return clean.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.coalesce(F.stddev_pop("rating"), F.lit(0.0)).alias("stddev_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def rating_stats_per_user(clean: DataFrame) -> DataFrame:
    """Count, mean, share of whole-star ratings and rating-time span per user."""
    return clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.avg(F.when(F.col("rating") == F.floor("rating"), 1.0).otherwise(0.0)).alias("whole_star_share"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def value_histogram(clean: DataFrame, value: str = "rating") -> DataFrame:
    """Rows per distinct value and their share of all rows."""
    clean = reused(clean.select(value))
    total = clean.agg(F.count(F.lit(1))).scalar()
    return clean.groupBy(value).agg(F.count(F.lit(1)).alias("n_ratings")).select(
        value, "n_ratings", (F.col("n_ratings") / total).alias("share"))


LATENESS_BUCKETS = [
    # Lateness buckets with their exclusive upper bounds in seconds; the last is open.
    ("negative", 0),
    ("under_1h", 3600),
    ("1h_to_1d", 86400),
    ("1d_to_7d", 7 * 86400),
    ("7d_to_30d", 30 * 86400),
    ("over_30d", None),
]


def late_arrival_profile(feed: DataFrame) -> DataFrame:
    """Rows per lateness bucket (ingested_at - rated_at), with share and largest lateness.

    Lateness is measured in microseconds and reported in whole seconds
    rounded down. Each bucket includes its lower bound.
    """
    rows = reused(feed.where(F.col("rated_at").isNotNull()).select("rated_at", "ingested_at"))
    micros = F.unix_micros("ingested_at") - F.unix_micros("rated_at")
    bucket = None
    for name, upper in LATENESS_BUCKETS:
        if upper is None:
            bucket = bucket.otherwise(F.lit(name))
        else:
            cond = micros < F.lit(upper * 1_000_000)
            bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return (
        rows.select(bucket.alias("bucket"), micros.alias("micros"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("micros").alias("max_micros"))
        .select("bucket", "n_rows", (F.col("n_rows") / total).alias("share"),
                F.floor(F.col("max_micros") / 1_000_000).cast("bigint").alias("max_lateness_seconds"))
    )


def top_concentration(clean: DataFrame, key: str = "movie_id", k: int = 20) -> DataFrame:
    """The k keys with most rows (ties by smaller key) with share and cumulative share.

    The top-k is a bounded ``TakeOrderedAndProject``: each partition keeps
    only its k best, so nothing but k rows per partition reaches the final
    task. The cumulative window then runs over those k rows only.
    """
    counts = reused(clean.groupBy(key).agg(F.count(F.lit(1)).alias("n_ratings")))
    total = counts.agg(F.sum("n_ratings")).scalar()
    top = counts.orderBy(F.desc("n_ratings"), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc("n_ratings"), F.asc(key))
    return top.select(
        F.row_number().over(w).alias("position"),
        key, "n_ratings",
        (F.col("n_ratings") / total).alias("share"),
    ).withColumn("cumulative_share", F.sum("share").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def approx_distinct(df: DataFrame, key: str, value: str, precision: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct values per key; repeats never change a sketch.

    A sketch has 2 to the power of ``precision`` registers once it needs them (a standard
    error of 0.8% at 14); a key with few values takes a few bytes.
    """
    return df.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, precision)).alias("approx_distinct"))


def approx_quantiles(df: DataFrame, key: str, value: str, quantiles: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Per key: approximate quantiles (relative rank error about 1/accuracy) and the exact count."""
    return df.groupBy(key).agg(
        F.percentile_approx(value, quantiles, accuracy).alias("q"),
        F.count(F.lit(1)).alias("n"),
    )


def exact_mean(col: str) -> F.Column:
    """Mean from an exact decimal sum (38 digits, 18 after the point), divided in double.

    A double sum depends on the order partitions are combined in, which moves
    the last bit of the mean from run to run; the decimal sum does not. Each
    value enters the sum as its shortest decimal text (0.120528, not the
    binary expansion), and the sum goes to double through its decimal text,
    which rounds correctly (a direct cast of a long-backed decimal divides by
    a power of ten and can round twice).
    """
    total = F.sum(F.col(col).cast("decimal(38,18)")).cast("string").cast("double")
    return total / F.count(F.col(col))


def association_stats_per_disease(clean: DataFrame) -> DataFrame:
    """Rows, known (gs = 1) and unlabelled pairs, exact mean and minimum fdr per disease."""
    return clean.groupBy("disease").agg(
        F.count(F.lit(1)).alias("n_lncrna"),
        F.count(F.when(F.col("gs") == 1, 1)).alias("n_known"),
        F.count(F.when(F.col("gs").isNull(), 1)).alias("n_unlabelled"),
        exact_mean("fdr").alias("mean_fdr"),
        F.min("fdr").alias("min_fdr"),
    )


def matrix_summary(pairs: DataFrame, name: str, row: str, col: str) -> DataFrame:
    """Size and sparsity of a pair matrix with one row per (row, col) pair."""
    pairs = reused(pairs.select(row, col))
    per_row = pairs.groupBy(row).agg(F.count(F.lit(1)).alias("c"))
    per_col = pairs.groupBy(col).agg(F.count(F.lit(1)).alias("c"))
    r = per_row.agg(F.count(F.lit(1)).alias("n"), F.max("c").alias("m"))
    c = per_col.agg(F.count(F.lit(1)).alias("n"), F.max("c").alias("m"))
    n_rows = r.select("n").scalar()
    n_cols = c.select("n").scalar()
    return pairs.agg(F.count(F.lit(1)).alias("n_entries")).select(
        F.lit(name).alias("matrix"),
        n_rows.alias("n_rows"),
        n_cols.alias("n_cols"),
        "n_entries",
        (F.col("n_entries") / (n_rows.cast("double") * n_cols.cast("double"))).alias("density"),
        r.select("m").scalar().alias("max_row_entries"),
        c.select("m").scalar().alias("max_col_entries"),
    )


def confusion(df: DataFrame, predicted: str = "prediction", truth: str = "gs") -> DataFrame:
    """Confusion counts of 0/1 calls against 0/1 truth, with precision and recall."""
    rows = df.where(F.col(predicted).isin(0, 1) & F.col(truth).isin(0, 1))
    p, t = F.col(predicted), F.col(truth)
    c = rows.agg(
        F.count(F.when((p == 1) & (t == 1), 1)).alias("tp"),
        F.count(F.when((p == 1) & (t == 0), 1)).alias("fp"),
        F.count(F.when((p == 0) & (t == 1), 1)).alias("fn"),
        F.count(F.when((p == 0) & (t == 0), 1)).alias("tn"),
    )
    return c.select(
        "tp", "fp", "fn", "tn",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
    )


def score_audit(scores: DataFrame, runs: DataFrame, run: str = "run_id", score: str = "score",
                label: str = "label") -> DataFrame:
    """Per registered run: row counts by defect, valid rows, distinct valid scores, single class."""
    s, lab = F.col(score), F.col(label)
    valid = s.isNotNull() & ~F.isnan(s) & lab.isin(0, 1)
    per_run = scores.groupBy(run).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(s.isNull(), 1)).alias("n_null_score"),
        F.count(F.when(F.isnan(s), 1)).alias("n_nan_score"),
        F.count(F.when(lab.isNull() | ~lab.isin(0, 1), 1)).alias("n_bad_label"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.count_distinct(F.when(valid, s)).alias("n_distinct_scores"),
        F.count(F.when(valid & (lab == 1), 1)).alias("_pos"),
        F.count(F.when(valid & (lab == 0), 1)).alias("_neg"),
    )
    zero = F.lit(0).cast("bigint")
    return runs.select(run).join(per_run, run, "left").select(
        run,
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ["n_rows", "n_null_score", "n_nan_score", "n_bad_label", "n_valid", "n_distinct_scores"]],
        ((F.coalesce(F.col("_pos"), zero) == 0) | (F.coalesce(F.col("_neg"), zero) == 0)).alias("single_class"),
    )
