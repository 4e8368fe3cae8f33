"""Holdout splits and the pair-level set operations that go with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.functions.hashing import pair_bucket, test_threshold
from factorlab.sinks.tables import write_result


def with_bucket(df: DataFrame, id1: str, id2: str, seed: int = 1234) -> DataFrame:
    """Add the pair hash bucket (0 to 9999) as ``bucket``."""
    return df.withColumn("bucket", pair_bucket(id1, id2, seed))


def hash_split(df: DataFrame, id1: str, id2: str, seed: int = 1234, test_fraction: float = 0.2) -> DataFrame:
    """Tag every row with its pair bucket and side ('train' or 'test').

    A row is held out when its bucket is at or above 10000 - round(10000 *
    test_fraction). The tag is a projection, so it needs no shuffle and is
    identical on every partitioning; a larger fraction only moves rows from
    train to test.
    """
    thr = test_threshold(test_fraction)
    return with_bucket(df, id1, id2, seed).withColumn(
        "side", F.when(F.col("bucket") >= thr, F.lit("test")).otherwise(F.lit("train"))
    )


def hash_holdout(df: DataFrame, id1: str, id2: str, seed: int = 1234,
                 test_fraction: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """(train, test) by the pair hash; both keep the input columns only."""
    thr = test_threshold(test_fraction)
    b = pair_bucket(id1, id2, seed)
    return df.where(b < thr), df.where(b >= thr)


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 1234) -> DataFrame:
    """Tag every row at random with a side ('train' or 'test'), in proportion to the two weights.

    Each row gets one draw, so it is on one side by construction. Which rows
    land where depends on the partitioning.
    """
    train, test = weights
    return df.withColumn("side", F.when(F.rand(seed) < train / (train + test), "train").otherwise("test"))


def exclude_seen(pairs: DataFrame, train: DataFrame, keys: list[str]) -> DataFrame:
    """Evaluation pairs whose key does not occur in training; values are never compared."""
    return pairs.join(train.select(*keys).distinct(), keys, "left_anti")


def seen_flags(test: DataFrame, train: DataFrame, id1: str, id2: str) -> DataFrame:
    """Add seen_1 / seen_2: whether each id of a test row has a training row.

    Each side joins against the distinct training ids, a table that grows
    with the id vocabulary, not the ratings. It is stored first: adaptive
    execution can split the rows of a popular id only where both sides of the
    join are plain shuffles, not where one comes from an aggregation.
    """
    spark = train.sparkSession
    ids1 = write_result(spark, train.select(id1).distinct(), "train_ids").withColumn("seen_1", F.lit(True))
    ids2 = write_result(spark, train.select(id2).distinct(), "train_ids").withColumn("seen_2", F.lit(True))
    return (
        test.join(ids1, id1, "left")
        .join(ids2, id2, "left")
        .withColumn("seen_1", F.coalesce("seen_1", F.lit(False)))
        .withColumn("seen_2", F.coalesce("seen_2", F.lit(False)))
    )


def cold_start(test: DataFrame, train: DataFrame, id1: str, id2: str) -> DataFrame:
    """Test rows whose first or second id never appears in training, with cold flags."""
    flagged = seen_flags(test, train, id1, id2)
    return (
        flagged.withColumn("cold_1", ~F.col("seen_1"))
        .withColumn("cold_2", ~F.col("seen_2"))
        .where(F.col("cold_1") | F.col("cold_2"))
        .drop("seen_1", "seen_2")
    )


def holdout_sizes(df: DataFrame, id1: str, id2: str, fractions=(0.1, 0.2, 0.3), seed: int = 1234) -> DataFrame:
    """Train/test sizes and scorable test rows for several hash holdouts in one pass.

    An id occurs in training at a fraction exactly when its smallest bucket
    lies below that fraction's threshold, so one aggregation per id side
    serves every fraction, and the rows are scanned once for all of them.
    The aggregations are stored, so that the joins can split popular ids.
    """
    spark = df.sparkSession
    b = write_result(spark, with_bucket(df.select(id1, id2), id1, id2, seed), "pair_buckets")
    min1 = write_result(spark, b.groupBy(id1).agg(F.min("bucket").alias("min_1")), "smallest_buckets")
    min2 = write_result(spark, b.groupBy(id2).agg(F.min("bucket").alias("min_2")), "smallest_buckets")
    joined = b.join(min1, id1).join(min2, id2)
    aggs, id_aggs1, id_aggs2 = [], [], []
    for i, f in enumerate(fractions):
        thr = test_threshold(f)
        is_test = F.col("bucket") >= thr
        aggs += [
            F.count(F.when(~is_test, 1)).alias(f"n_train_{i}"),
            F.count(F.when(is_test, 1)).alias(f"n_test_{i}"),
            F.count(F.when(is_test & (F.col("min_1") < thr) & (F.col("min_2") < thr), 1)).alias(f"n_scorable_{i}"),
        ]
        id_aggs1.append(F.count(F.when(F.col("min_1") < thr, 1)).alias(f"n_ids1_{i}"))
        id_aggs2.append(F.count(F.when(F.col("min_2") < thr, 1)).alias(f"n_ids2_{i}"))
    row_counts = joined.agg(*aggs)
    rows = []
    for i, f in enumerate(fractions):
        rows.append(F.struct(
            F.lit(float(f)).alias("test_fraction"),
            F.col(f"n_train_{i}").alias("n_train"),
            F.col(f"n_test_{i}").alias("n_test"),
            F.col(f"n_scorable_{i}").alias("n_scorable"),
            min1.agg(id_aggs1[i]).scalar().alias("n_train_ids1"),
            min2.agg(id_aggs2[i]).scalar().alias("n_train_ids2"),
        ))
    return row_counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
