"""Landed delimited files: delivery resolution and line access.

Files arrive in a landing area and may be delivered again under the same
path. Each path is loaded once, from its latest delivery. The manifest has
one row per delivery, so resolving it is a small aggregation; the lines of
the chosen deliveries are then selected with an equi-join on file_id, which
adaptive execution turns into a broadcast when the manifest is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.sources import tables


def latest_deliveries(landed: DataFrame) -> DataFrame:
    """One row per path: its latest delivery (greatest received_at, then file_id) and delivery count."""
    best = landed.groupBy("path").agg(
        F.max(F.struct("received_at", "file_id", "kind", "dataset")).alias("b"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )
    return best.select(
        "path", F.col("b.kind").alias("kind"), F.col("b.dataset").alias("dataset"),
        F.col("b.file_id").alias("file_id"), F.col("b.received_at").alias("received_at"), "n_deliveries",
    )


def lines_of_latest(landed: DataFrame, lines: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """Lines of each path's latest delivery: path, kind, dataset, file_id, received_at, line_no, value."""
    files = latest_deliveries(landed)
    if kinds is not None:
        files = files.where(F.col("kind").isin(*kinds))
    files = files.select("file_id", "path", "kind", "dataset", "received_at")
    return lines.join(files, "file_id").select(
        "path", "kind", "dataset", "file_id", "received_at", "line_no", "value")


def landed_lines(spark: SparkSession, base: str, kinds: list[str] | None = None) -> DataFrame:
    """Lines of the latest deliveries in a dataset folder, optionally of some kinds only."""
    return lines_of_latest(tables.landed_files(spark, base), tables.text_lines(spark, base), kinds)

