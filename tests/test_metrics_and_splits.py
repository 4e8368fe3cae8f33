"""RMSE, running mean, hash and random splits on small hand-made tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from factorlab.functions.hashing import pair_bucket
from factorlab.operators.split import cold_start, hash_split, random_split


def test_bucket_matches_md5_rule(spark):
    import hashlib

    df = spark.createDataFrame([(1, 10), (123456, 7), (2147483647, 1)], "a int, b int")
    got = [r[0] for r in df.select(pair_bucket("a", "b", 1234)).collect()]
    want = [int(hashlib.md5(f"1234:{a}:{b}".encode()).hexdigest()[:8], 16) % 10000
            for a, b in [(1, 10), (123456, 7), (2147483647, 1)]]
    assert got == want


def test_larger_fraction_only_moves_rows_to_test(spark):
    df = spark.range(2000).select((F.col("id") % 97).cast("int").alias("u"), (F.col("id") % 89).cast("int").alias("i"))
    a = {(r.u, r.i) for r in hash_split(df, "u", "i", 1234, 0.1).where("side = 'test'").collect()}
    b = {(r.u, r.i) for r in hash_split(df, "u", "i", 1234, 0.3).where("side = 'test'").collect()}
    assert a <= b and len(a) < len(b)


def test_random_split_covers_every_row_once(spark):
    df = spark.range(5000).select(F.col("id").cast("int").alias("u"), F.lit(1).alias("i"), F.lit(3.0).alias("rating"))
    s = random_split(df, (0.8, 0.2), 1234)
    assert s.count() == 5000 and s.select("u").distinct().count() == 5000
    share = s.where("side = 'test'").count() / 5000
    assert abs(share - 0.2) < 4 * (0.2 * 0.8 / 5000) ** 0.5


def test_cold_start_flags(spark):
    train = spark.createDataFrame([(1, 1), (2, 2)], "u int, i int")
    test = spark.createDataFrame([(1, 2, 3.0), (3, 1, 4.0), (4, 9, 2.0), (1, 1, 5.0)], "u int, i int, rating double")
    got = {(r.u, r.i): (r.cold_1, r.cold_2) for r in cold_start(test, train, "u", "i").collect()}
    assert got == {(3, 1): (True, False), (4, 9): (True, True)}


def test_generic_table_operations(spark):
    from factorlab.operators.tables import as_text, attach_labels, preview, query

    df = spark.createDataFrame([(2, 1.5), (1, float("nan")), (3, None)], "k int, v double")
    assert [r.k for r in preview(df, 2, ["k"]).collect()] == [1, 2]
    assert query(df, "t", "SELECT count(*) AS n FROM t").first().n == 3
    assert [r[0] for r in df.orderBy("k").select(as_text("v")).collect()] == ["NaN", "1.5", ""]
    truth = spark.createDataFrame([(1, 1), (2, None)], "k int, label int")
    assert [(r.k, r.label) for r in attach_labels(df, truth, ["k"], "label").collect()] == [(1, 1)]


def test_rows_of_a_popular_id_are_split_over_tasks(spark):
    # Unlike sizes: one movie holds nearly all test rows.
    test = spark.range(60_000).select(F.col("id").cast("int").alias("u"), F.when(F.col("id") % 50 == 0, F.col("id") % 997)
                                      .otherwise(7).cast("int").alias("i"), F.lit(3.0).alias("rating"))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = cold_start(test.repartition(8), test.where("u % 3 > 0"), "u", "i")
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
