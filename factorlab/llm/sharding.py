"""A uniform random order of a corpus, written as shards of equal row count.

The shuffle takes two passes. The first scatters rows over buckets by a seeded
hash, so many buckets that each fits in a task's memory. The second puts each
bucket into random order (a Fisher-Yates shuffle of its rows) and lays the
buckets end to end. Cutting that sequence into equal lengths gives the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab.llm.rows import as_records, field, text_of

BUCKET_BYTES = 16 << 20


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 42, id_col: str = "doc_id",
                 text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all rows in random order under ``path/shard=N`` and return them.

    Returns record, slot (place within the shard, from 0 without gaps) and shard.
    The shards' row counts differ by one at most; with fewer rows than shards,
    some stay empty. The bucket depends on the seed, identifier and text, so rows
    that repeat an identifier (or lack one) still spread unless their texts are
    equal too. An empty table writes no shard and returns no row.
    """
    size = F.octet_length(text_of(text_col)) + 16
    rows = as_records(docs)
    total = rows.agg(F.count("*").alias("n"), F.sum(size).alias("bytes")).first()
    buckets = max(1, -(-(total["bytes"] or 0) // bucket_bytes))
    scattered = rows.select(
        "record",
        F.xxhash64(F.lit(seed), field(id_col), text_of(text_col)).alias("draw"),
    ).withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    # One row per bucket; the running total places each bucket in the whole sequence.
    starts = (
        scattered.groupBy("bucket").agg(F.count("*").alias("n"))
        .select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start"))
    )
    # Sorting first makes the shuffle independent of the order in which rows arrive.
    shuffled = (
        scattered.groupBy("bucket").agg(F.collect_list(F.struct("draw", "record")).alias("rows"))
        .withColumn("rows", F.shuffle(F.array_sort("rows"), seed))
    )
    ranked = (
        shuffled.join(starts.hint("shuffle_hash"), "bucket")
        .select("start", F.posexplode("rows").alias("place", "row"))
        .select("row.record", (F.col("start") + F.col("place")).alias("rank"))
    )
    placed = ranked.withColumn("shard", F.expr(f"int(rank * {shards}L div {max(1, total['n'])}L)")).select(
        "record", (F.col("rank") - F.ceil(F.col("shard") * F.lit(total["n"]) / shards)).cast("long").alias("slot"), "shard")
    placed.sortWithinPartitions("shard", "slot").write.mode("errorifexists").partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)
