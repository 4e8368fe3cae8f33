"""Text and CSV sinks.

Every sink refuses to write into an existing path (Spark's default save
mode), so a rerun never mixes old and new files. Tasks write their own part
files in parallel; nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.functions.vectors import format_vector_line
from factorlab.session import path_exists


def require_new(df_or_spark, path: str) -> None:
    """Fail when ``path`` already exists, before anything is written under it."""
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    if path_exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def write_lines(df: DataFrame, line: str, path: str) -> None:
    """Write one text line per row from the string column ``line``."""
    df.select(F.col(line).alias("value")).write.mode("errorifexists").text(path)


def write_factor_lines(user_factors: DataFrame, item_factors: DataFrame, folder: str) -> None:
    """Write 'id,[f1, f2, ...]' lines under folder/userFeatures and folder/productFeatures.

    Fails when ``folder`` already exists.
    """
    require_new(user_factors, folder)
    for name, f in (("userFeatures", user_factors), ("productFeatures", item_factors)):
        write_lines(f.select(format_vector_line(F.col("id"), F.col("features")).alias("line")), "line",
                    f"{folder.rstrip('/')}/{name}")


def write_sorted_csv_per_group(df: DataFrame, group: str, order: list[str], path: str,
                               partitions: int | None = None) -> None:
    """Headerless CSV per group value (folder ``group=<value>``), rows sorted by ``order``.

    Range partitioning on (group, order) lets many tasks share a large group
    while keeping its part files in sorted order.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, group, *order)
       .sortWithinPartitions(group, *order)
       .write.mode("errorifexists").partitionBy(group).option("header", False).csv(path))
