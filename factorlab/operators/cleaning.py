"""Validation, quarantine and current-record selection for the two pair feeds.

The rating feed and the association loads both deliver repeated and revised
records. A model may only see one current, valid record per pair. These
operators decide validity row by row (a projection) and choose the current
record per pair with one aggregation of a struct maximum, which combines
partially on the map side (structs are compared field by field, so the
maximum is the record that takes precedence). Grouping on the *pair* spreads
a hot movie or disease over all reducers, since the other id varies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlab.functions.text import INT32_MAX

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "ingested_at"]
ASSOCIATION_COLUMNS = ["lncrna", "disease", "score", "fdr", "gs", "prediction", "release", "loaded_at"]


def _id_out_of_range(*ids: str) -> Column:
    cond = F.lit(False)
    for c in ids:
        cond = cond | (F.col(c) < 1) | (F.col(c) > INT32_MAX)
    return cond


def rating_reject_reason() -> Column:
    """First reason a feed row cannot be used by a rating model; null when valid."""
    r = F.col("rating")
    return (
        F.when(F.col("user_id").isNull() | F.col("movie_id").isNull(), "null_id")
        .when(_id_out_of_range("user_id", "movie_id"), "id_out_of_range")
        .when(r.isNull() | F.isnan(r), "null_rating")
        .when((r < 0.5) | (r > 5.0) | (r * 2 != F.floor(r * 2)), "bad_rating")
        .when(F.col("rated_at").isNull(), "null_rated_at")
    )


def quarantine_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Every feed row that fails validation, unchanged, with its first failing reason."""
    tagged = ratings.select(*RATING_COLUMNS, rating_reject_reason().alias("reason"))
    return tagged.where(F.col("reason").isNotNull())


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Feed rows that pass validation, repeats kept, ids still as in the feed."""
    return ratings.select(*RATING_COLUMNS).where(rating_reject_reason().isNull())


def rating_precedence() -> Column:
    """Order of precedence between two rows of a pair: later rating time, later ingestion, higher rating."""
    return F.struct("rated_at", "ingested_at", "rating")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per (user_id, movie_id): the clean ratings.

    Among valid rows of a pair, the greatest (rated_at, ingested_at, rating)
    wins, so the result is independent of row order and exact repeats
    collapse.
    """
    best = (
        valid_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .agg(F.max(rating_precedence()).alias("b"))
    )
    return best.select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("movie_id").cast("int").alias("movie_id"),
        F.col("b.rating").alias("rating"),
        F.col("b.rated_at").alias("rated_at"),
        F.col("b.ingested_at").alias("ingested_at"),
    )


def association_reject_reason() -> Column:
    """First reason an association record cannot enter a factor model; null when valid."""
    f = F.col("fdr")
    return (
        F.when(F.col("lncrna").isNull() | F.col("disease").isNull(), "null_id")
        .when(_id_out_of_range("lncrna", "disease"), "id_out_of_range")
        .when(f.isNull() | F.isnan(f), "null_fdr")
        .when((f < 0) | (f > 1), "fdr_out_of_range")
    )


def quarantine_invalid_associations(assoc: DataFrame) -> DataFrame:
    """Every association record that fails validation, unchanged, with its first failing reason."""
    tagged = assoc.select(*ASSOCIATION_COLUMNS, association_reject_reason().alias("reason"))
    return tagged.where(F.col("reason").isNotNull())


def valid_associations(assoc: DataFrame) -> DataFrame:
    """Association records that pass validation, repeats kept, ids still as loaded."""
    return assoc.select(*ASSOCIATION_COLUMNS).where(association_reject_reason().isNull())


def association_precedence() -> Column:
    """Later load, later release, smaller fdr, greater score (NaN after all numbers, null last).

    The remaining columns break exact ties so the choice never depends on
    row order.
    """
    s = F.col("score")
    score_known = F.when(s.isNull(), 0).when(F.isnan(s), 1).otherwise(2)
    return F.struct(
        F.col("loaded_at").alias("loaded_at"),
        F.col("release").alias("release"),
        (-F.col("fdr")).alias("neg_fdr"),
        score_known.alias("score_known"),
        F.when(score_known == 2, s).alias("score_value"),
        F.col("gs").alias("gs"),
        F.col("prediction").alias("prediction"),
        F.col("score").alias("score"),
        F.col("fdr").alias("fdr"),
    )


def latest_associations(assoc: DataFrame) -> DataFrame:
    """One current record per (lncrna, disease): the clean associations."""
    best = (
        valid_associations(assoc)
        .groupBy("lncrna", "disease")
        .agg(F.max(association_precedence()).alias("b"))
    )
    return best.select(
        F.col("lncrna").cast("int").alias("lncrna"),
        F.col("disease").cast("int").alias("disease"),
        F.col("b.score").alias("score"),
        F.col("b.fdr").alias("fdr"),
        F.col("b.gs").alias("gs"),
        F.col("b.prediction").alias("prediction"),
        F.col("b.release").alias("release"),
        F.col("b.loaded_at").alias("loaded_at"),
    )
