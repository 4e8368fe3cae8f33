"""One training table from all sources of ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.functions.text import INT32_MAX
from factorlab.plans.common import clean_ratings, write_parquet
from factorlab.session import new_output_dir
from factorlab.sources import readers
from factorlab.sources.landing import landed_lines

SOURCES = ("dat", "csv", "feed")  # of equal times, the later source counts
LAST_SECOND = 4102444799  # 2099-12-31 23:59:59 UTC


def rating_rows(rows: DataFrame, seconds: Column, source: str) -> DataFrame:
    """Typed rows of a rating file that a model may use, with their time."""
    usable = (F.col("user_id").between(1, INT32_MAX) & F.col("movie_id").between(1, INT32_MAX) & F.col("rating").between(0.5, 5.0)
              & (F.col("rating") * 2 == F.floor(F.col("rating") * 2)) & seconds.between(0, LAST_SECOND))
    return rows.where(usable).select("user_id", "movie_id", F.col("rating").cast("double").alias("rating"),
                                     F.timestamp_seconds(seconds).alias("rated_at"), F.lit(SOURCES.index(source)).alias("source"))


def merge_sources(rows: DataFrame) -> DataFrame:
    """The latest rating of each pair over all sources: later source and greater rating at equal times.

    Adds ``n_sources``, the number of sources that hold the pair.
    """
    latest = F.max(F.struct("rated_at", "source", "rating")).alias("b")
    held = F.bit_count(F.bit_or(F.expr("shiftleft(1, source)"))).cast("int").alias("n_sources")
    names = F.array(*[F.lit(s) for s in SOURCES])
    return rows.groupBy("user_id", "movie_id").agg(latest, held).select(
        "user_id", "movie_id", "b.rating", "b.rated_at", F.get(names, F.col("b.source")).alias("source"), "n_sources")


def current_ratings_from_all_sources(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Current rating per user and movie from the feed ('feed') and the landed rating files ('csv' and 'dat').

    Columns: user_id, movie_id, rating, rated_at, source of the kept row, and
    n_sources that hold the pair. Of a pair's rows the latest counts; at equal times
    the feed comes before csv, csv before dat, and then the greater rating.
    Rating triples carry no reliable time and stay out. The table is written to ``out``.
    """
    csv, _ = readers.read_movie_rating_lines(landed_lines(spark, base, [readers.RATINGS.kind]))
    dat, _ = readers.load_typed_rating_files(landed_lines(spark, base, [readers.RATINGS_DAT.kind]))
    typed = readers.project_movie_ratings(csv, keep=("ts",))
    stamp = F.trim("ts")
    feed = clean_ratings(spark, base).select("user_id", "movie_id", "rating", "rated_at", F.lit(SOURCES.index("feed")).alias("source"))
    rows = [feed, rating_rows(typed, F.when(stamp.rlike(r"^[0-9]+\z"), stamp.try_cast("long")), "csv"), rating_rows(dat, F.col("ts"), "dat")]
    return write_parquet(merge_sources(reduce(DataFrame.unionByName, rows)), out or new_output_dir(spark, "ratings_of_all_sources"))
