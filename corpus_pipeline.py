"""Corpus cleaning from raw documents to sampled token sequences.

Each stage takes the documents that the one before kept and returns those that it
keeps; the last one returns their segmentations. Stages are written as Parquet
in between, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm import exact_dedup, jaccard, leaks, quality, queries, segmentation
from factorlab.plans.common import write_result


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, doesn't reject."""
    scored = quality.score(docs, quality.fit(docs, spark.read.parquet(f"{base}/labels.parquet")))
    return scored.where(F.col("score") >= queries.QUALITY_THRESHOLD).select("record.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.mark_copies(docs).where("kept").select("record.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group that links by a similarity of 0.8 on five-word shingles."""
    return jaccard.link_groups(docs, size=5, percent=80).where("stands").select("record.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = leaks.find(docs, spark.read.parquet(f"{base}/benchmark.parquet"), leaks.fit(docs))
    return found.where(F.size("leaks") == 0).select("record.*")


def segment_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Sampled segmentations of each document."""
    return queries.segmentation_rows(segmentation.encode(docs, queries.vocabulary()))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("segmentation", segment_texts),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs = queries.documents(spark, base)
    for name, stage in STAGES:
        docs = write_result(spark, stage(spark, docs, base), name.replace(" ", "-"))
    return docs
