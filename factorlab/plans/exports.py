"""Jobs that apply exported factor files and write text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.functions.vectors import format_vector_line
from factorlab.operators import factorization as fz
from factorlab.operators import roc
from factorlab.operators.metrics import drop_unscored, rmse
from factorlab.operators.tables import as_text
from factorlab.plans.common import clean_associations, clean_ratings, write_result
from factorlab.plans.landing import factor_lines, read_triples
from factorlab.plans.models import association_holdout, rating_holdout
from factorlab.session import new_output_dir
from factorlab.sinks.text import require_new, write_factor_lines, write_lines


def exported_factors(spark: SparkSession, base: str, dataset: str, side: str) -> DataFrame:
    """Factor vectors of one dataset and side from the exported factor files: id, features."""
    factors, _ = factor_lines(spark, base)
    return factors.where((F.col("dataset") == dataset) & (F.col("side") == side)).select("id", "features")


def score_pairs_with_exported_factors(spark: SparkSession, base: str) -> DataFrame:
    """Held-out clean ratings scored with the exported movie model; NaN where a vector is missing."""
    _, test = rating_holdout(spark, base, store=False)
    return fz.score_with_factors(test.select("user_id", "movie_id", "rating"),
                                 exported_factors(spark, base, "movies", "user"),
                                 exported_factors(spark, base, "movies", "item"), "user_id", "movie_id")


def drop_unscored_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Scored held-out ratings without any null or NaN: the rows a metric may use."""
    return drop_unscored(score_pairs_with_exported_factors(spark, base))


def rmse_of_exported_factors(spark: SparkSession, base: str) -> DataFrame:
    """Held-out RMSE of the exported movie model, with scored and dropped row counts."""
    return rmse(score_pairs_with_exported_factors(spark, base), "rating", "prediction")


def scored_associations(spark: SparkSession, base: str) -> DataFrame:
    """Held-out clean associations with the exported lncRNA model's prediction: lncrna, disease, fdr, gs, prediction.

    The label travels with its pair through the scoring, so it needs no join of
    its own. Pairs without a label are left out.
    """
    _, test = association_holdout(spark, base, store=False)
    return fz.score_with_factors(test.where("gs IS NOT NULL").select("lncrna", "disease", "fdr", "gs"),
                                 exported_factors(spark, base, "lncrna", "user"),
                                 exported_factors(spark, base, "lncrna", "item"), "lncrna", "disease")


def attach_gold_labels(spark: SparkSession, base: str) -> DataFrame:
    """Scored held-out associations with the gold label of their pair: lncrna, disease, prediction, gs."""
    return scored_associations(spark, base).select("lncrna", "disease", "prediction", "gs")


def export_scored_columns(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write 'lncrna,disease,fdr,prediction,gs' lines, keeping the pair key with every value."""
    columns = ("lncrna", "disease", "fdr", "prediction", "gs")
    rows = scored_associations(spark, base).select("lncrna", "disease", F.concat_ws(",", *[as_text(c) for c in columns]).alias("line"))
    return export_lines(rows, out or new_output_dir(spark, "scored_columns"))


def export_lines(rows: DataFrame, out: str) -> DataFrame:
    """Write the column ``line`` as text to ``out`` and return all rows; each line is computed once."""
    stored = write_result(rows.sparkSession, rows, "exported_lines")
    write_lines(stored, "line", out)
    return stored


def association_auc_from_exported_factors(spark: SparkSession, base: str) -> DataFrame:
    """AUC of predicted fdr (lower is more positive) against gs, over pairs with a prediction."""
    rows = attach_gold_labels(spark, base).where(~F.isnan("prediction"))
    a = roc.auc(roc.valid_scores(rows, "prediction", "gs"), [], "prediction", "gs", higher_is_positive=False)
    n = rows.agg(F.count(F.lit(1))).scalar()
    return a.select(n.alias("n_pairs"), "n_positive", "n_negative", "auc")


def export_ratings_as_triples(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write clean ratings as 'user,movie,rating' lines (rating with one decimal)."""
    lines = clean_ratings(spark, base).select(
        "user_id", "movie_id", F.format_string("%d,%d,%.1f", "user_id", "movie_id", "rating").alias("line"))
    return export_lines(lines, out or new_output_dir(spark, "rating_triples"))


def train_export_factors(spark: SparkSession, base: str, rank: int = 10, iterations: int = 10,
                         blocks: int | None = None, strict: bool = False, out: str | None = None) -> DataFrame:
    """Fit ALS (lambda 0.01) on every valid triple line and export both factor sides as text.

    Repeated pairs are not merged. Lines go under ``userFeatures`` and
    ``productFeatures`` in a folder that must not exist yet.
    """
    target = out or new_output_dir(spark, "factor_export")
    require_new(spark, target)
    triples = read_triples(spark, base, strict)
    model = fz.fit(triples, rank, iterations, 0.01, user="user_id", item="item_id", blocks=blocks)
    users, items = fz.factor_table(model, "user"), fz.factor_table(model, "item")
    write_factor_lines(users, items, target)
    both = users.select(F.lit("user").alias("side"), "id", "features").unionByName(
        items.select(F.lit("item").alias("side"), "id", "features"))
    return both.withColumn("line", format_vector_line(F.col("id"), F.col("features")))


def export_association_factors(spark: SparkSession, base: str, rank: int = 5, iterations: int = 15,
                               reg: float = 0.001, out: str | None = None) -> DataFrame:
    """Fit non-negative ALS of fdr on all clean associations and export lncRNA and disease factor lines.

    The lines go under ``userFeatures`` (lncRNAs) and ``productFeatures``
    (diseases), the layout the scoring jobs read back. The default lambda is
    small because fdr targets are small: a larger one shrinks every
    prediction toward zero.
    """
    target = out or new_output_dir(spark, "association_factor_export")
    require_new(spark, target)
    clean = clean_associations(spark, base)
    model = fz.fit(clean, rank, iterations, reg, True, "lncrna", "disease", "fdr")
    users, items = fz.factor_table(model, "user"), fz.factor_table(model, "item")
    write_factor_lines(users, items, target)
    both = users.select(F.lit("user").alias("side"), "id", "features").unionByName(
        items.select(F.lit("item").alias("side"), "id", "features"))
    return both.withColumn("line", format_vector_line(F.col("id"), F.col("features")))
