"""Exact duplicates by sorting the corpus on its content.

Rows are range-partitioned on the leading bytes and the digest of the
normalised text, sorted (spilling to disk as needed), and compared in full with
their neighbours, so equal texts form one run of adjacent rows. Spark samples
the splitters; they hold leading bytes and digests, never whole texts, so the
sample stays small however long the texts are.

A text with more copies than ``HEAVY_SHARE`` of all rows would fill one task.
Digest counts made before the sort find such texts, and their rows are sorted as
several runs split by identifier. There are at most ``1 / HEAVY_SHARE`` such
texts, which bounds the table that is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab.llm.rows import as_records, field, text_of

HEAVY_SHARE = 1 / 20_000
HEAVY_ROWS = 100  # fewer copies than this are never split
LEADING_CHARS = 16
# White space that one space replaces. A single space stands already, so it isn't matched.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row with the row of equal text that stays.

    Texts are equal when they are identical after every run of ASCII white
    space is replaced by one space. Returns record, keep_id (smallest identifier
    of the group), group_size, kept and text_sha256. A null identifier sorts
    last. Of rows that repeat text and identifier, exactly one is kept. An empty
    table gives an empty result.
    """
    content = F.regexp_replace(text_of(text_col), UNEVEN_SPACE, " ")
    rows = (
        as_records(docs).withColumn("id", field(id_col)).withColumn("content", content)
        .withColumn("digest", F.sha2(F.col("content").cast("binary"), 256))
        .withColumn("lead", F.substring("content", 1, LEADING_CHARS))
        .drop("content")
    )
    heavy_rows = max(HEAVY_ROWS, int(docs.count() * HEAVY_SHARE))
    heavy = (
        rows.groupBy("digest").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
        .where(F.col("copies") > heavy_rows)
        .withColumn("runs", F.ceil(F.col("copies") / heavy_rows))
    )
    run = F.when(F.col("runs").isNotNull(), F.pmod(F.xxhash64("id"), F.col("runs"))).otherwise(F.lit(0))
    ranged = (
        rows.join(F.broadcast(heavy), "digest", "left")
        .withColumn("run", run)
        .repartitionByRange("lead", "digest", "run")
        .withColumn("content", content)
    )
    # The windows need no further shuffle: the range partitioning already keeps each run in one task.
    adjacent = Window.partitionBy("lead", "digest", "run", "content")
    in_order = adjacent.orderBy(F.col("id").asc_nulls_last())
    whole_run = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_heavy = F.col("copies").isNotNull()
    return (
        ranged.withColumn("place", F.row_number().over(in_order))
        .withColumn("run_first", F.first("id").over(whole_run))
        .withColumn("run_size", F.count("*").over(whole_run))
        .select(
            "record",
            F.when(is_heavy, F.col("first_id")).otherwise(F.col("run_first")).alias("keep_id"),
            F.when(is_heavy, F.col("copies")).otherwise(F.col("run_size")).alias("group_size"),
            ((F.col("place") == 1) & (~is_heavy | F.col("id").eqNullSafe(F.col("first_id")))).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )
