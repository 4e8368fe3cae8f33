"""Exact ROC curves and AUC per group, computed without a single-task window.

A ROC curve needs running sums of positives and negatives from the most
positive score down. A window over a whole group would put the group in one
task, and one evaluation run may hold a large share of all rows. Instead:

1. count positives ``p`` and negatives ``n`` per (group, distinct score);
   map-side combining makes ties cheap, however many rows share a score;
2. sort these counts over all tasks by ranges of at most about a million scores,
   so a group has as many ranges as it needs;
3. take running sums inside each (group, range), a bounded window;
4. add the totals of all more-positive ranges, from a table of one row per
   range.

Every point is exact. Counts are multiplied as doubles, so ``2·P·N`` cannot
overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlab.sinks.tables import write_result

# Target number of distinct scores per range.
KEYS_PER_RANGE = 1_000_000


def valid_scores(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Rows usable for ROC analysis: a finite score and a 0/1 label."""
    s = F.col(score)
    return df.where(s.isNotNull() & ~F.isnan(s) & F.col(label).isin(0, 1))


def _keyed(df: DataFrame, group: list[str], score: str, label: str, higher_is_positive) -> DataFrame:
    """Per (group, key): p and n, with key = score oriented so larger is more positive."""
    hip = higher_is_positive if isinstance(higher_is_positive, Column) else F.lit(bool(higher_is_positive))
    s = F.col(score).cast("double")
    return (
        df.select(*group, F.when(hip, s).otherwise(-s).alias("key"), F.col(label).alias("label"),
                  hip.alias("hip"))
        .groupBy(*group, "key")
        .agg(
            F.count(F.when(F.col("label") == 1, 1)).alias("p"),
            F.count(F.when(F.col("label") == 0, 1)).alias("n"),
            F.first("hip").alias("hip"),
        )
    )


def _ranged(keyed: DataFrame, group: list[str], keys_per_range: int) -> DataFrame:
    """Store the counts sorted into ranges ``rng``; within a group, range numbers rise as scores get less positive.

    The ranges are cut at sampled scores, which affects only their sizes. Storing
    fixes them, should an executor be lost later, and keeps nothing in memory.
    """
    spark = keyed.sparkSession
    counts = write_result(spark, keyed, "score_counts")
    ranges = max(1, -(-counts.count() // keys_per_range))
    ordered = counts.repartitionByRange(ranges, *group, F.desc("key")).withColumn("rng", F.spark_partition_id())
    return write_result(spark, ordered, "score_ranges")


def _whole(df: DataFrame, group: list[str]) -> tuple[DataFrame, list[str]]:
    """Treat an ungrouped input as one group, so every step stays a keyed join."""
    if group:
        return df, list(group)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def roc_points(df: DataFrame, group: list[str], score: str = "score", label: str = "label",
               higher_is_positive=True, keys_per_range: int = KEYS_PER_RANGE, origin: bool = True) -> DataFrame:
    """Exact ROC points per group: one per distinct score, plus an origin row.

    Input rows must already be valid (see ``valid_scores``). Columns: group
    columns, threshold, tp, fp, fpr, tpr, p, n, n_positive, n_negative.
    Thresholds are the scores themselves (not the oriented keys); ties move together.
    """
    if not group:
        return roc_points(*_whole(df, group), score, label, higher_is_positive, keys_per_range, origin).drop("_all")
    ranged = _ranged(_keyed(df, group, score, label, higher_is_positive), group, keys_per_range)

    in_range = Window.partitionBy(*group, "rng").orderBy(F.desc("key")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("tp_in", F.sum("p").over(in_range)).withColumn("fp_in", F.sum("n").over(in_range))

    totals = ranged.groupBy(*group, "rng").agg(F.sum("p").alias("rp"), F.sum("n").alias("rn"))
    higher = Window.partitionBy(*group).orderBy("rng").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    totals = (
        totals.withColumn("tp_off", F.coalesce(F.sum("rp").over(higher), F.lit(0)))
        .withColumn("fp_off", F.coalesce(F.sum("rn").over(higher), F.lit(0)))
        .withColumn("n_positive", F.sum("rp").over(whole))
        .withColumn("n_negative", F.sum("rn").over(whole))
        .drop("rp", "rn")
    )
    pts = ranged.join(totals, [*group, "rng"], "inner").select(
        *group,
        (F.when(F.col("hip"), F.col("key")).otherwise(-F.col("key")) + F.lit(0.0)).alias("threshold"),  # no negative zero
        (F.col("tp_off") + F.col("tp_in")).cast("bigint").alias("tp"),
        (F.col("fp_off") + F.col("fp_in")).cast("bigint").alias("fp"),
        F.col("p").cast("bigint").alias("p"),
        F.col("n").cast("bigint").alias("n"),
        F.col("n_positive").cast("bigint").alias("n_positive"),
        F.col("n_negative").cast("bigint").alias("n_negative"),
    )
    if origin:
        origins = pts.groupBy(*group).agg(
            F.first("n_positive").alias("n_positive"), F.first("n_negative").alias("n_negative")
        ).select(
            *group, F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("bigint").alias("tp"),
            F.lit(0).cast("bigint").alias("fp"), F.lit(0).cast("bigint").alias("p"),
            F.lit(0).cast("bigint").alias("n"), "n_positive", "n_negative",
        )
        pts = pts.unionByName(origins)
    return pts.withColumn(
        "fpr", F.when(F.col("n_negative") > 0, F.col("fp") / F.col("n_negative"))
    ).withColumn(
        "tpr", F.when(F.col("n_positive") > 0, F.col("tp") / F.col("n_positive"))
    )


def best_cutoff(df: DataFrame, group: list[str], score: str = "score", label: str = "label",
                higher_is_positive=True) -> DataFrame:
    """Average precision per group, and the cutoff with the greatest F1 (ties: the more positive score).

    Columns: group columns, average_precision, cutoff, precision, recall, f1.
    Groups without positive rows are left out.
    """
    pts = roc_points(df, group, score, label, higher_is_positive, origin=False).where(F.col("n_positive") > 0)
    above = F.col("tp") + F.col("fp")
    best = F.max(F.struct((2 * F.col("tp") / (F.col("n_positive") + above)).alias("f1"), (-above).alias("fewest"),
                          F.col("threshold").alias("cutoff"), (F.col("tp") / above).alias("precision"),
                          F.col("tpr").alias("recall")))
    found = pts.groupBy(*group).agg(
        F.sum(F.col("p") / F.col("n_positive") * F.col("tp") / above).alias("average_precision"), best.alias("b"))
    return found.select(*group, "average_precision", "b.cutoff", "b.precision", "b.recall", "b.f1")


def auc_from_points(points: DataFrame, group: list[str]) -> DataFrame:
    """AUC per group from ROC points: sum of n·(2·tp − p) / (2·P·N); null with one class."""
    pn = F.col("n_positive").cast("double") * F.col("n_negative").cast("double")
    term = F.col("n").cast("double") * (2.0 * F.col("tp").cast("double") - F.col("p").cast("double"))
    return points.groupBy(*group).agg(
        F.first("n_positive").alias("n_positive"),
        F.first("n_negative").alias("n_negative"),
        F.sum(term).alias("_s"),
        F.first(pn).alias("_pn"),
    ).select(
        *group, "n_positive", "n_negative",
        F.when(F.col("_pn") > 0, F.col("_s") / (2.0 * F.col("_pn"))).alias("auc"),
    )


def auc(df: DataFrame, group: list[str], score: str = "score", label: str = "label",
        higher_is_positive=True, keys_per_range: int = KEYS_PER_RANGE) -> DataFrame:
    """Exact AUC per group, ties counted one half."""
    if not group:
        return auc(*_whole(df, group), score, label, higher_is_positive, keys_per_range).drop("_all")
    pts = roc_points(df, group, score, label, higher_is_positive, keys_per_range, origin=False)
    return auc_from_points(pts, group)


def approx_auc(df: DataFrame, group: list[str], score: str = "score", label: str = "label",
               higher_is_positive=True, bins: int = 4096, tolerance: float = 0.005) -> DataFrame:
    """AUC per group from an equal-width score histogram, within ``tolerance`` of the exact value.

    Treating a bin as one tie changes the area by at most p_b·n_b / (2·P·N)
    for a bin holding more than one distinct score. That bound is computed
    alongside the estimate; groups whose bound exceeds the tolerance fall
    back to the exact computation, so the stated error always holds. The
    histogram has at most ``bins`` rows per group, so its running sums are a
    small, bounded window.
    """
    if not group:
        return approx_auc(*_whole(df, group), score, label, higher_is_positive, bins, tolerance).drop("_all")
    hip = higher_is_positive if isinstance(higher_is_positive, Column) else F.lit(bool(higher_is_positive))
    s = F.col(score).cast("double")
    keyed = df.select(*group, F.when(hip, s).otherwise(-s).alias("key"), F.col(label).alias("label"))
    span = keyed.groupBy(*group).agg(F.min("key").alias("lo"), F.max("key").alias("hi"))
    width = F.col("hi") - F.col("lo")
    b = F.when(width > 0, F.least(F.floor((F.col("key") - F.col("lo")) / width * bins), F.lit(bins - 1))
               ).otherwise(F.lit(0)).cast("int")
    hist = (
        keyed.join(span, group, "inner").withColumn("bin", b)
        .groupBy(*group, "bin")
        .agg(
            F.count(F.when(F.col("label") == 1, 1)).alias("p"),
            F.count(F.when(F.col("label") == 0, 1)).alias("n"),
            (F.min("key") < F.max("key")).alias("mixed"),
        )
    )
    above = Window.partitionBy(*group).orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("tp", F.sum("p").over(above))
    est = hist.groupBy(*group).agg(
        F.sum("p").alias("P"), F.sum("n").alias("N"),
        F.sum(F.col("n").cast("double") * (2.0 * F.col("tp") - F.col("p"))).alias("_s"),
        F.sum(F.when(F.col("mixed"), F.col("p").cast("double") * F.col("n"))).alias("_e"),
    )
    pn = F.col("P").cast("double") * F.col("N").cast("double")
    est = write_result(df.sparkSession, est.select(
        *group,
        F.when(pn > 0, F.col("_s") / (2.0 * pn)).alias("auc_estimate"),
        F.when(pn > 0, F.coalesce(F.col("_e"), F.lit(0.0)) / (2.0 * pn)).alias("error_bound"),
    ), "auc_estimates")
    good = est.where(F.col("error_bound").isNull() | (F.col("error_bound") <= tolerance))
    bad = est.where(F.col("error_bound") > tolerance).select(*group)
    if bad.isEmpty():
        return good
    exact = auc(df.join(bad, group, "left_semi"), group, score, label, higher_is_positive).select(
        *group, F.col("auc").alias("auc_estimate"), F.lit(0.0).alias("error_bound"))
    return good.unionByName(exact)
