"""Text files on disk, read into the columns that the line readers expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def text_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a text file, or of all files below a folder: path, line_no (from 1), value.

    Only a newline ends a line, so a carriage return stays in the value. A
    byte-order mark at the start of a file is left out. Large files are read
    by many tasks: lines are numbered within each block, and a small table of
    line counts per block places the blocks in their file.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = raw.groupBy("path", "block").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "path", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return raw.join(blocks, ["path", "block"]).select("path", (F.col("at") + F.col("shift")).alias("line_no"), "value")
