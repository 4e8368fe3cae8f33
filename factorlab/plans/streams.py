"""Jobs that read a dataset's tables as streams, up to the rows there when they start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlab.plans.ratings import CLEAN_RATINGS_SQL, VALID_RATINGS_SQL
from factorlab.session import new_output_dir
from factorlab.sources import tables
from factorlab.streaming import feeds

DAILY_COUNTS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
d AS (SELECT CAST(floor(epoch_us(rated_at) / 86400000000) AS BIGINT) AS dn, rating,
             epoch_us(ingested_at) < (floor(epoch_us(rated_at) / 86400000000) + 3) * 86400000000 AS ok FROM v)
SELECT CAST(to_timestamp(dn * 86400) AS DATE) AS day, count(*) FILTER (WHERE ok) AS n_ratings,
       avg(rating) FILTER (WHERE ok) AS mean_rating, count(*) FILTER (WHERE NOT ok) AS n_late_dropped
FROM d GROUP BY dn HAVING count(*) FILTER (WHERE ok) > 0
"""

MOVIE_STATS_SQL = f"""
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM ({CLEAN_RATINGS_SQL}) c GROUP BY movie_id
"""


def _upserted_ratings(spark: SparkSession, base: str, target: str | None) -> str:
    """Stream the rating feed into an upsert table (a new one unless given) and compact it; returns its folder.

    The stream's progress lies beside the table, so a later run with the same
    folder takes only new files.
    """
    target = target or new_output_dir(spark, "rating_upserts")
    feed = tables.stream(spark, base, tables.MOVIE_RATINGS)
    feeds.start_rating_upserts(feed, target, f"{target}_checkpoint").awaitTermination()
    feeds.compact(spark, target, feeds.current_ratings)
    return target


def ratings_feed_stream_ingest(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The current rating per user and movie, kept by a stream over the feed."""
    return feeds.current_ratings(spark, _upserted_ratings(spark, base, target))


def ratings_stream_movie_stats(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Ratings and mean rating per movie over the streamed current ratings, each user's latest only."""
    return feeds.movie_stats(spark, _upserted_ratings(spark, base, target))


def association_stream_upsert(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The current record per lncRNA and disease, kept by a stream over the association loads."""
    target = target or new_output_dir(spark, "association_upserts")
    loads = tables.stream(spark, base, tables.LNC_DISEASE)
    feeds.start_association_upserts(loads, target, f"{target}_checkpoint").awaitTermination()
    feeds.compact(spark, target, feeds.current_associations)
    return feeds.current_associations(spark, target)


def ratings_stream_daily_counts(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Ratings per UTC day of rating, without rows that arrive over two days after the day's end."""
    target = target or new_output_dir(spark, "daily_counts")
    feed = tables.stream(spark, base, tables.MOVIE_RATINGS)
    feeds.start_daily_counts(feed, target, f"{target}_checkpoint").awaitTermination()
    return feeds.daily_counts(spark, target)
