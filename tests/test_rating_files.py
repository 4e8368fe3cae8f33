"""Rating files on disk: line numbers, and a model trained from nothing but their folder.

The files are made up for the test; some lines are deliberately malformed.
"""

from __future__ import annotations

import math
import os
import random

from pyspark.sql import functions as F

from factorlab.plans import models
from factorlab.sources.files import text_files


def write(folder, name, text):
    with open(os.path.join(folder, name), "wb") as f:
        f.write(text.encode())


def test_lines_are_numbered_across_blocks(spark, scratch):
    lines = [f"line {i}" + "x" * (i % 50) for i in range(1, 3001)]
    write(scratch, "long.txt", "\n".join(lines) + "\n")
    write(scratch, "marked.txt", "﻿first\r\n\nlast")
    write(scratch, "empty.txt", "")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = text_files(spark, scratch)
        assert found.rdd.getNumPartitions() > 1
        rows = {(os.path.basename(r.path), r.line_no): r.value for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {("long.txt", i + 1): v for i, v in enumerate(lines)}
    want |= {("marked.txt", 1): "first\r", ("marked.txt", 2): "", ("marked.txt", 3): "last"}
    assert rows == want


def test_model_from_a_folder_of_files(spark, scratch):
    rng = random.Random(5)
    good = [f"{u},{m},{rng.choice([1, 2.5, 4])},1700000000" for u in range(1, 31) for m in range(1, 21)]
    write(scratch, "a.csv", "\n".join(["user,movie,rating,time", *good[:400], "", "7,8", "7,x,3,1"]) + "\r\n")
    write(scratch, "b.csv", "\n".join(good[400:]))
    write(scratch, "c.csv", "user,movie,rating,time\n")
    rejected = os.path.join(scratch + "-rejected")
    rows = {os.path.basename(r.path): r for r in models.train_from_rating_folder(
        spark, scratch, rank=2, max_iter=3, rejected=rejected).collect()}
    assert [rows[n].n_lines for n in ("a.csv", "b.csv", "c.csv")] == [404, 200, 1]
    assert [rows[n].n_rejected for n in ("a.csv", "b.csv", "c.csv")] == [4, 0, 1]
    for r in rows.values():
        assert r.n_lines == r.n_rejected + r.n_train + r.n_test and r.n_scored <= r.n_test
    assert 0 < rows["a.csv"].rmse < 3 and rows["c.csv"].rmse is None and rows["c.csv"].n_scored == 0
    bad = spark.read.parquet(rejected).orderBy("path", "line_no").collect()
    assert [(os.path.basename(r.path), r.line_no, r.reason) for r in bad] == [
        ("a.csv", 1, "bad_number"), ("a.csv", 402, "blank"), ("a.csv", 403, "field_count"), ("a.csv", 404, "bad_number"),
        ("c.csv", 1, "bad_number")]


def test_folder_without_a_valid_line(spark, scratch):
    write(scratch, "a.csv", "no,rating\n")
    row = models.train_from_rating_folder(spark, scratch).first()
    assert (row.n_lines, row.n_rejected, row.n_train, row.n_test, row.rmse) == (1, 1, 0, 0, None)


def test_explicit_model_beats_the_mean(spark, data_dir):
    # Ten factors need more ratings per user than the smallest dataset has.
    small = os.path.join(data_dir, "sf0.01")
    scored = models.fit_explicit_ratings(spark, small).where(~F.isnan("prediction"))
    error = scored.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2)))).first()[0]
    assert not math.isnan(error) and error < models.mean_baseline_rmse(spark, small).first()["rmse"]
