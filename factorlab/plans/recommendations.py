"""Jobs that serve and judge recommendations from the exported movie model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.functions.vectors import format_vector_line
from factorlab.operators.fold_in import fold_in
from factorlab.operators.metrics import list_quality
from factorlab.operators.recommend import top_items
from factorlab.plans.common import clean_ratings, write_result
from factorlab.plans.exports import exported_factors
from factorlab.plans.models import rating_holdout
from factorlab.session import new_output_dir
from factorlab.sinks.text import write_lines

LIKED = 4.0


def stored_movie_factors(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """User and movie vectors of the exported movie model, stored so that joins with them can split popular ids."""
    return tuple(write_result(spark, exported_factors(spark, base, "movies", side), f"{side}_factors") for side in ("user", "item"))


def fold_in_missing_users(spark: SparkSession, base: str, reg: float = 0.01, out: str | None = None) -> DataFrame:
    """Vectors for users that joined after the exported movie model was trained, without training it again.

    One row per user who has no vector but has rated a movie that has one:
    user_id, n_used (such movies) and features. The vectors are also written as
    user factor lines under ``out``/userFeatures, to be loaded beside the exported
    ones, which stay as they are.
    """
    users, movies = stored_movie_factors(spark, base)
    newcomers = clean_ratings(spark, base).join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    found = write_result(spark, fold_in(newcomers, movies, reg, "user_id", "movie_id"), "folded_in_users")
    write_lines(found.select(format_vector_line(F.col("id"), F.col("features")).alias("line")), "line",
                f"{out or new_output_dir(spark, 'folded_in_export')}/userFeatures")
    return found.select(F.col("id").alias("user_id"), "n_used", "features")


def top_ten_recommendation_quality(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """How many held-out movies that users liked are in their top-ten lists: the exported model against plain popularity.

    Judges users with a vector and a held-out rating of at least four stars. Both
    recommenders list k movies that have a vector and that the user hasn't rated in
    training. One row each: recommender, n_users, precision, recall and n_movies,
    the number of different movies over all lists.
    """
    train, test = rating_holdout(spark, base)
    users, movies = stored_movie_factors(spark, base)
    liked = write_result(spark, test.where(F.col("rating") >= LIKED).select(F.col("user_id").alias("u"), F.col("movie_id").alias("i")).join(
        users.select(F.col("id").alias("u")), "u", "left_semi"), "liked_movies")
    judged = users.join(liked.select(F.col("u").alias("id")), "id", "left_semi")
    # Popularity is a model with one factor: how often a movie was rated, alike for every user.
    counts = train.groupBy(F.col("movie_id").alias("id")).agg(F.count("*").cast("double").alias("n"))
    popularity = movies.join(counts, "id", "left").select("id", F.array(F.coalesce("n", F.lit(0.0))).alias("features"))
    anyone = judged.select("id", F.array(F.lit(1.0)).alias("features"))
    seen = train.select("user_id", "movie_id")
    found = [list_quality(top_items(*sides, seen, k), liked, k).select(F.lit(name).alias("recommender"), "*")
             for name, sides in (("model", (judged, movies)), ("popular", (anyone, popularity)))]
    return found[0].unionByName(found[1])
