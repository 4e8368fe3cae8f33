"""Shared steps of the jobs: the clean tables and writing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlab.operators.cleaning import latest_associations, latest_ratings
from factorlab.sinks.tables import write_parquet, write_result
from factorlab.sources import tables


def clean_ratings(spark: SparkSession, base: str) -> DataFrame:
    """The clean ratings: one current valid rating per (user_id, movie_id)."""
    return latest_ratings(tables.movie_ratings(spark, base))


def clean_associations(spark: SparkSession, base: str) -> DataFrame:
    """The clean associations: one current valid record per (lncrna, disease)."""
    return latest_associations(tables.lnc_disease(spark, base))


__all__ = ["clean_ratings", "clean_associations", "write_parquet", "write_result"]
