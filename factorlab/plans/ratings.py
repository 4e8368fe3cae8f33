"""Jobs over the rating feed: quarantine, current ratings and their profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.operators import cleaning, profiles
from factorlab.operators.tables import preview, query
from factorlab.plans.common import clean_ratings, write_result
from factorlab.sources import tables

VALID_RATINGS_SQL = """
SELECT * FROM movie_ratings
WHERE user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
  AND rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0
  AND rating * 2 = floor(rating * 2) AND rated_at IS NOT NULL
"""

CLEAN_RATINGS_SQL = f"""
SELECT CAST(user_id AS INT) AS user_id, CAST(movie_id AS INT) AS movie_id, rating, rated_at, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS rn
  FROM ({VALID_RATINGS_SQL}) v
) t
WHERE rn = 1
"""

QUARANTINED_RATINGS_SQL = """
SELECT * FROM (
  SELECT user_id, movie_id, rating, rated_at, ingested_at,
    CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'null_id'
         WHEN user_id < 1 OR user_id > 2147483647 OR movie_id < 1 OR movie_id > 2147483647 THEN 'id_out_of_range'
         WHEN rating IS NULL OR isnan(rating) THEN 'null_rating'
         WHEN rating < 0.5 OR rating > 5.0 OR rating * 2 <> floor(rating * 2) THEN 'bad_rating'
         WHEN rated_at IS NULL THEN 'null_rated_at' END AS reason
  FROM movie_ratings) t
WHERE reason IS NOT NULL
"""

RATINGS_VIEW_SQL = "SELECT * FROM movie_ratings"

RATING_PREVIEW_SQL = f"""
SELECT user_id, movie_id, rating, rated_at FROM ({CLEAN_RATINGS_SQL}) c
ORDER BY user_id, movie_id LIMIT 20
"""

RATING_STATS_PER_MOVIE_SQL = f"""
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       coalesce(stddev_pop(rating), 0.0) AS stddev_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ({CLEAN_RATINGS_SQL}) c GROUP BY movie_id
"""

RATING_STATS_PER_USER_SQL = f"""
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       avg(CASE WHEN rating = floor(rating) THEN 1.0 ELSE 0.0 END) AS whole_star_share,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ({CLEAN_RATINGS_SQL}) c GROUP BY user_id
"""

RATING_HISTOGRAM_SQL = f"""
SELECT rating, count(*) AS n_ratings, count(*) / sum(count(*)) OVER () AS share
FROM ({CLEAN_RATINGS_SQL}) c GROUP BY rating
"""

LATE_ARRIVAL_SQL = """
WITH r AS (
  SELECT epoch_us(ingested_at) - epoch_us(rated_at) AS us FROM movie_ratings WHERE rated_at IS NOT NULL
), b AS (
  SELECT us, CASE WHEN us < 0 THEN 'negative' WHEN us < 3600000000 THEN 'under_1h'
                  WHEN us < 86400000000 THEN '1h_to_1d' WHEN us < 604800000000 THEN '1d_to_7d'
                  WHEN us < 2592000000000 THEN '7d_to_30d' ELSE 'over_30d' END AS bucket FROM r
)
SELECT bucket, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
       CAST(floor(max(us) / 1000000) AS BIGINT) AS max_lateness_seconds
FROM b GROUP BY bucket
"""

MOVIE_CONCENTRATION_SQL = f"""
WITH c AS (SELECT movie_id, count(*) AS n_ratings FROM ({CLEAN_RATINGS_SQL}) x GROUP BY movie_id),
t AS (SELECT sum(n_ratings) AS total FROM c),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS INT) AS position, movie_id, n_ratings,
             n_ratings / (SELECT total FROM t) AS share FROM c)
SELECT position, movie_id, n_ratings, share,
       sum(share) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM r WHERE position <= 20
"""


def latest_rating_per_pair(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the feed into the current-ratings table and return it.

    The table is written to the shared folder, so jobs downstream can read
    the stored table instead of recomputing the selection.
    """
    return write_result(spark, clean_ratings(spark, base), "current_ratings")


def quarantine_invalid_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Write the feed rows no rating model may use, each with its first failing reason."""
    bad = cleaning.quarantine_invalid_ratings(tables.movie_ratings(spark, base))
    return write_result(spark, bad, "rating_quarantine")


def ratings_view_query(spark: SparkSession, base: str, view: str = "rating") -> DataFrame:
    """Register the raw feed as a temporary view (replacing an earlier one) and select it whole."""
    return query(tables.movie_ratings(spark, base), view, f"SELECT * FROM {view}")


def preview_ratings(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The n clean ratings with the smallest (user_id, movie_id), a repeatable preview."""
    return preview(clean_ratings(spark, base), n, ["user_id", "movie_id"]).select(
        "user_id", "movie_id", "rating", "rated_at")


def rating_stats_per_movie(spark: SparkSession, base: str) -> DataFrame:
    """Per movie over the clean ratings: count, mean, population spread, first and last rating time."""
    return profiles.rating_stats_per_movie(clean_ratings(spark, base))


def rating_stats_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Per user over the clean ratings: count, mean, share of whole stars, first and last rating time."""
    return profiles.rating_stats_per_user(clean_ratings(spark, base))


def rating_value_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Clean ratings per star value and their share of all clean ratings."""
    return profiles.value_histogram(clean_ratings(spark, base), "rating")


def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    """How late feed rows arrive after they were rated, by lateness bucket, to size lateness allowances."""
    return profiles.late_arrival_profile(tables.movie_ratings(spark, base))


def movie_concentration_top20(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The most-rated movies with their share and cumulative share of all clean ratings, to expose skew."""
    return profiles.top_concentration(clean_ratings(spark, base), "movie_id", k)


def approx_distinct_raters_per_movie(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raters per movie over the raw feed rows with valid ids, estimated by HyperLogLog sketches."""
    feed = tables.movie_ratings(spark, base)
    ok = F.col("user_id").between(1, 2147483647) & F.col("movie_id").between(1, 2147483647)
    rows = feed.where(ok).select(F.col("movie_id").cast("int").alias("movie_id"), "user_id")
    return profiles.approx_distinct(rows, "movie_id", "user_id").withColumnRenamed(
        "approx_distinct", "approx_raters")


def approx_rating_quantiles_per_movie(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th-percentile clean rating per movie (bounded rank error), with the exact count."""
    q = profiles.approx_quantiles(clean_ratings(spark, base), "movie_id", "rating", [0.5, 0.9])
    return q.select("movie_id", F.col("q")[0].alias("median_rating"), F.col("q")[1].alias("p90_rating"),
                    F.col("n").alias("n_ratings"))


MERGE_RECORD_SQL = f"""
WITH v AS (SELECT *, CAST(to_timestamp(floor(epoch_us(ingested_at) / 86400000000) * 86400) AS DATE) AS batch_date
           FROM ({VALID_RATINGS_SQL}) x),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_date, user_id, movie_id
                                                  ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS rn FROM v) t
      WHERE rn = 1),
o AS (SELECT b.*, (SELECT max_by(struct_pack(r := p.rated_at, i := p.ingested_at, g := p.rating), (p.rated_at, p.ingested_at, p.rating))
                   FROM b p WHERE p.user_id = b.user_id AND p.movie_id = b.movie_id AND p.batch_date < b.batch_date) AS prev
      FROM b)
SELECT batch_date, (SELECT count(*) FROM v WHERE v.batch_date = o.batch_date) AS n_valid,
       count(*) FILTER (WHERE prev IS NULL) AS n_inserted,
       count(*) FILTER (WHERE prev IS NOT NULL AND (rated_at, ingested_at, rating) > (prev.r, prev.i, prev.g)) AS n_updated
FROM o GROUP BY batch_date
"""


def merge_rating_batches(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Merge the feed into a current-ratings table one ingestion date at a time; one record row per date."""
    from factorlab.operators.merge import merge_by_day
    from factorlab.session import new_output_dir

    return merge_by_day(spark, tables.movie_ratings(spark, base), target or new_output_dir(spark, "merged_ratings"))
