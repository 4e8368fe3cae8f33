"""Day-by-day merge of the rating feed into a current-ratings table.

The feed is cut into batches by the UTC date of ingestion and merged in
date order: a pair not yet in the table is inserted; a row that takes
precedence over the stored one replaces it; anything else changes nothing.

A daily run reads the new date's rows and the stored rows of their pairs. A first
load covers years, and one job per date would take hours, so several dates can be merged
in one pass: per pair, the stored row before a day is the best of the table and the pair's
earlier days, so a window over each pair's own days (a few rows per pair, never a hot
group) tells whether the day inserts, updates or does nothing.

Each pass writes the winning rows and the quarantined rows of its dates into a
folder of its own, then appends those dates to the record of merged dates; the record is
the commit. Rows of a pass that stopped before its record entry are never read, and the next
run goes on from there. The record keeps each date's row count; a run
starts at the first date whose rows are new or have grown in number, so rows that
arrive late on a merged date are merged too, and rerunning changes nothing.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.functions.time import utc_date
from factorlab.operators import cleaning
from factorlab.session import path_exists


ROWS_AT_ONCE = 100_000_000
RECORD = "batch_date date, n_rows long, n_valid long, n_inserted long, n_updated long, run string, merged_at long"
TO_MERGE_AGAIN = -1  # row count of a merged date whose earlier dates have changed since
PAIR = ["user_id", "movie_id"]


def daily_outcomes(feed: DataFrame, merged: DataFrame | None = None) -> DataFrame:
    """Per (batch_date, pair): the day's best valid row, its valid row count and its outcome.

    ``merged`` holds the rows that earlier dates put into the table.
    """
    valid = cleaning.valid_ratings(feed).withColumn("batch_date", utc_date("ingested_at"))
    days = valid.groupBy("batch_date", *PAIR).agg(F.max(cleaning.rating_precedence()).alias("best"), F.count(F.lit(1)).alias("n_rows"))
    if merged is not None:
        stored = merged.join(days.select(*PAIR).distinct(), PAIR, "left_semi").groupBy(*PAIR).agg(
            F.max(cleaning.rating_precedence()).alias("best"))
        days = days.unionByName(stored, allowMissingColumns=True)  # without a date, so it comes before all days
    w = Window.partitionBy(*PAIR).orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = days.withColumn("stored", F.max("best").over(w)).where(F.col("batch_date").isNotNull())
    return with_prev.withColumn(
        "outcome",
        F.when(F.col("stored").isNull(), F.lit("inserted"))
        .when(F.col("best") > F.col("stored"), F.lit("updated"))
        .otherwise(F.lit("unchanged")),
    )


def latest_record(spark: SparkSession, target: str) -> DataFrame:
    """The last merge of each date: batch_date, n_rows, n_valid, n_inserted, n_updated, run."""
    if not path_exists(spark, f"{target}/merged"):
        return spark.createDataFrame([], RECORD).drop("merged_at")
    last = F.max_by(F.struct("n_rows", "n_valid", "n_inserted", "n_updated", "run"), "merged_at").alias("last")
    return spark.read.schema(RECORD).parquet(f"{target}/merged").groupBy("batch_date").agg(last).select("batch_date", "last.*")


def merged_rows(spark: SparkSession, target: str, before: dt.date | None = None) -> DataFrame:
    """All rows that the merged dates, or those before a date, put into the table; a pair has one for each change."""
    merged = latest_record(spark, target).select("batch_date", "run")
    if before:
        merged = merged.where(F.col("batch_date") < F.lit(before))
    return spark.read.parquet(f"{target}/current").join(merged, ["batch_date", "run"], "left_semi")


def merge_dates(spark: SparkSession, feed: DataFrame, target: str, sizes: dict[dt.date, int]) -> None:
    """Merge consecutive dates, given with their row counts, in one pass and commit them together."""
    first, last = min(sizes), max(sizes)
    # Bounds on the column itself let the scan skip files and row groups of other dates.
    begin, end = (F.timestamp_seconds(F.lit((d - dt.date(1970, 1, 1)).days * 86400)) for d in (first, last + dt.timedelta(days=1)))
    rows = feed.where((F.col("ingested_at") >= begin) & (F.col("ingested_at") < end))
    known = latest_record(spark, target)
    earlier = merged_rows(spark, target, first) if path_exists(spark, f"{target}/merged") else None
    outcomes = daily_outcomes(rows, earlier).persist(StorageLevel.MEMORY_AND_DISK)
    run = uuid.uuid4().hex[:12]
    outcomes.where(F.col("outcome") != "unchanged").select(
        "batch_date", *PAIR, "best.rating", "best.rated_at", "best.ingested_at"
    ).write.mode("errorifexists").parquet(f"{target}/current/run={run}")
    cleaning.quarantine_invalid_ratings(rows).withColumn("batch_date", utc_date("ingested_at")).write.mode(
        "errorifexists").parquet(f"{target}/quarantine/run={run}")
    counts = outcomes.groupBy("batch_date").agg(
        F.sum("n_rows").alias("n_valid"),
        F.count(F.when(F.col("outcome") == "inserted", 1)).alias("n_inserted"),
        F.count(F.when(F.col("outcome") == "updated", 1)).alias("n_updated"),
    )
    days = spark.createDataFrame(list(sizes.items()), "batch_date date, n_rows long")
    record = days.join(counts, "batch_date", "left").fillna(0, ["n_valid", "n_inserted", "n_updated"]).withColumn("run", F.lit(run))
    later = known.where(F.col("batch_date") > F.lit(last)).withColumn("n_rows", F.lit(TO_MERGE_AGAIN).cast("long"))
    record.unionByName(later).coalesce(1).withColumn("merged_at", F.lit(time.time_ns())).write.mode("append").parquet(f"{target}/merged")
    outcomes.unpersist()


def merge_by_day(spark: SparkSession, feed: DataFrame, target: str, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """Merge the feed's dates from the first new or grown one on into ``target``; return the per-date record.

    Dates are merged and committed together while they hold at most ``rows_at_once``
    rows, larger ones by themselves; a run that stops loses no more than that.

    Layout: ``target/current/run=<id>`` holds the rows that a pass's dates
    inserted or updated, ``target/quarantine/run=<id>`` their invalid rows
    with the reason, and ``target/merged`` the record (batch_date, n_rows,
    n_valid, n_inserted, n_updated, run, merged_at). Of a date merged again,
    the last pass counts.
    """
    days = feed.where(F.col("ingested_at").isNotNull()).groupBy(utc_date("ingested_at").alias("batch_date")).count()
    sizes = dict(sorted(map(tuple, days.collect())))  # one entry for each date
    known = {r["batch_date"]: r["n_rows"] for r in latest_record(spark, target).collect()}
    start = min((d for d, n in sizes.items() if known.get(d) != n), default=None)
    passes: list[dict[dt.date, int]] = []
    for date, n in sizes.items():
        if start and date >= start:
            if not passes or sum(passes[-1].values()) + n > rows_at_once:
                passes.append({})
            passes[-1][date] = n
    for dates in passes:
        merge_dates(spark, feed, target, dates)
    return latest_record(spark, target).where("n_valid > 0").drop("n_rows", "run")


def merged_table(spark: SparkSession, target: str) -> DataFrame:
    """The current-ratings table after the merged dates: one row per pair."""
    best = merged_rows(spark, target).groupBy(*PAIR).agg(F.max(cleaning.rating_precedence()).alias("b"))
    return best.select(*PAIR, "b.rating", "b.rated_at", "b.ingested_at")
