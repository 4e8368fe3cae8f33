"""Sweeps that go on where an earlier call stopped, and laws of their results."""

from __future__ import annotations

import os

from factorlab.operators import factorization as fz


def test_fits_drop_shuffle_files_every_few_iterations(spark):
    assert 1 <= fz.make_als(spark, 2, max_iter=100).getCheckpointInterval() <= 5


def test_pairs_are_not_shuffled_with_factors(spark):
    rows = spark.range(400).selectExpr("cast(id % 20 as int) as user_id", "cast(id % 19 as int) as item_id", "cast(id % 5 as double) as rating")
    model = fz.fit(rows, 2, 2, item="item_id")
    was = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = fz.score(model, rows, "user_id", "item_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", was)
    assert plan.count("BroadcastHashJoin") == 1
