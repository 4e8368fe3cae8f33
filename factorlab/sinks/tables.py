"""Parquet tables that jobs write once and continue from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlab.session import new_output_dir


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a table (failing if the path exists) and return it read back.

    Reading back from the written files also cuts the lineage: later steps
    start from the stored table instead of recomputing the plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_result(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a job's table to a fresh folder under the shared folder and return it."""
    return write_parquet(df, new_output_dir(spark, name))
