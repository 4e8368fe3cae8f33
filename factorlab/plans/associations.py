"""Jobs over the lncRNA-disease association loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.operators import cleaning, profiles
from factorlab.operators.split import exclude_seen, with_bucket
from factorlab.plans.common import clean_associations, clean_ratings, write_result
from factorlab.plans.ratings import CLEAN_RATINGS_SQL
from factorlab.sources import tables

VALID_ASSOCIATIONS_SQL = """
SELECT * FROM lnc_disease
WHERE lncrna BETWEEN 1 AND 2147483647 AND disease BETWEEN 1 AND 2147483647
  AND fdr IS NOT NULL AND NOT isnan(fdr) AND fdr >= 0 AND fdr <= 1
"""

CLEAN_ASSOCIATIONS_SQL = f"""
SELECT CAST(lncrna AS INT) AS lncrna, CAST(disease AS INT) AS disease, score, fdr, gs, prediction, release, loaded_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY lncrna, disease
      ORDER BY loaded_at DESC, release DESC, fdr ASC,
               CASE WHEN score IS NULL THEN 0 WHEN isnan(score) THEN 1 ELSE 2 END DESC,
               CASE WHEN score IS NULL OR isnan(score) THEN NULL ELSE score END DESC NULLS LAST,
               gs DESC NULLS LAST, prediction DESC NULLS LAST, (score IS NULL) ASC) AS rn
  FROM ({VALID_ASSOCIATIONS_SQL}) v
) t
WHERE rn = 1
"""

QUARANTINED_ASSOCIATIONS_SQL = """
SELECT * FROM (
  SELECT lncrna, disease, score, fdr, gs, prediction, release, loaded_at,
    CASE WHEN lncrna IS NULL OR disease IS NULL THEN 'null_id'
         WHEN lncrna < 1 OR lncrna > 2147483647 OR disease < 1 OR disease > 2147483647 THEN 'id_out_of_range'
         WHEN fdr IS NULL OR isnan(fdr) THEN 'null_fdr'
         WHEN fdr < 0 OR fdr > 1 THEN 'fdr_out_of_range' END AS reason
  FROM lnc_disease) t
WHERE reason IS NOT NULL
"""

ASSOCIATION_STATS_SQL = f"""
SELECT disease, count(*) AS n_lncrna, count(*) FILTER (WHERE gs = 1) AS n_known,
       count(*) FILTER (WHERE gs IS NULL) AS n_unlabelled,
       CAST(sum(CAST(CAST(fdr AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) / count(fdr) AS mean_fdr,
       min(fdr) AS min_fdr
FROM ({CLEAN_ASSOCIATIONS_SQL}) c GROUP BY disease
"""

PRIOR_CALL_CONFUSION_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_ASSOCIATIONS_SQL}) x WHERE gs IN (0, 1) AND prediction IN (0, 1)),
m AS (SELECT count(*) FILTER (WHERE prediction = 1 AND gs = 1) AS tp,
             count(*) FILTER (WHERE prediction = 1 AND gs = 0) AS fp,
             count(*) FILTER (WHERE prediction = 0 AND gs = 1) AS fn,
             count(*) FILTER (WHERE prediction = 0 AND gs = 0) AS tn FROM c)
SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM m
"""

PAIR_BUCKET_SQL = ("CAST(CAST(concat('0x', substr(md5(concat_ws(':', 1234, {a}, {b})), 1, 8)) AS BIGINT) "
                   "% 10000 AS INT)")

EXCLUDE_SEEN_SQL = f"""
WITH c AS (SELECT *, {PAIR_BUCKET_SQL.format(a='lncrna', b='disease')} AS bucket FROM ({CLEAN_ASSOCIATIONS_SQL}) x)
SELECT lncrna, disease, fdr, gs FROM c e
WHERE bucket >= 7000
  AND NOT EXISTS (SELECT 1 FROM c t WHERE t.bucket < 8000 AND t.lncrna = e.lncrna AND t.disease = e.disease)
"""

INTERACTION_SUMMARY_SQL = f"""
WITH m AS (SELECT user_id AS r, movie_id AS c FROM ({CLEAN_RATINGS_SQL}) x),
l AS (SELECT lncrna AS r, disease AS c FROM ({CLEAN_ASSOCIATIONS_SQL}) y),
s AS (
  SELECT 'movies' AS matrix, * FROM m
  UNION ALL SELECT 'lncrna', * FROM l),
rr AS (SELECT matrix, r, count(*) AS k FROM s GROUP BY matrix, r),
cc AS (SELECT matrix, c, count(*) AS k FROM s GROUP BY matrix, c)
SELECT matrix,
       (SELECT count(*) FROM rr WHERE rr.matrix = t.matrix) AS n_rows,
       (SELECT count(*) FROM cc WHERE cc.matrix = t.matrix) AS n_cols,
       count(*) AS n_entries,
       count(*) / ((SELECT count(*) FROM rr WHERE rr.matrix = t.matrix) * (SELECT count(*) FROM cc WHERE cc.matrix = t.matrix)::DOUBLE) AS density,
       (SELECT max(k) FROM rr WHERE rr.matrix = t.matrix) AS max_row_entries,
       (SELECT max(k) FROM cc WHERE cc.matrix = t.matrix) AS max_col_entries
FROM s t GROUP BY matrix
"""


def latest_association_per_pair(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the association loads into the current-associations table and return it."""
    return write_result(spark, clean_associations(spark, base), "current_associations")


def quarantine_invalid_associations(spark: SparkSession, base: str) -> DataFrame:
    """Write the association records no factor model may use, each with its first failing reason."""
    bad = cleaning.quarantine_invalid_associations(tables.lnc_disease(spark, base))
    return write_result(spark, bad, "association_quarantine")


def association_stats_per_disease(spark: SparkSession, base: str) -> DataFrame:
    """Per disease over the clean associations: lncRNA count, known and unlabelled pairs, fdr level."""
    return profiles.association_stats_per_disease(clean_associations(spark, base))


def approx_fdr_quantiles_per_disease(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 5th-percentile and median fdr per disease (bounded rank error), with the exact count."""
    q = profiles.approx_quantiles(clean_associations(spark, base), "disease", "fdr", [0.05, 0.5])
    return q.select("disease", F.col("q")[0].alias("p05_fdr"), F.col("q")[1].alias("median_fdr"), "n")


def prior_call_confusion(spark: SparkSession, base: str) -> DataFrame:
    """Agreement of the upstream 0/1 calls with the gold standard."""
    return profiles.confusion(clean_associations(spark, base), "prediction", "gs")


def exclude_seen_pairs(spark: SparkSession, base: str, seed: int = 1234) -> DataFrame:
    """Evaluation pairs (bucket >= 7000) minus any pair in training (bucket < 8000), by key only."""
    b = with_bucket(clean_associations(spark, base), "lncrna", "disease", seed)
    train = b.where(F.col("bucket") < 8000)
    evaluation = b.where(F.col("bucket") >= 7000)
    return exclude_seen(evaluation, train, ["lncrna", "disease"]).select("lncrna", "disease", "fdr", "gs")


def interaction_matrix_summary(spark: SparkSession, base: str) -> DataFrame:
    """Size and sparsity of the movie and lncRNA matrices the models factorize."""
    movies = profiles.matrix_summary(clean_ratings(spark, base), "movies", "user_id", "movie_id")
    lnc = profiles.matrix_summary(clean_associations(spark, base), "lncrna", "lncrna", "disease")
    return movies.unionByName(lnc)
