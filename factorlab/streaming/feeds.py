"""Structured Streaming jobs over the rating feed and the association loads.

Every job here writes through ``foreachBatch`` into write-once folders named
by batch id (see ``factorlab.sinks.attempts``). The stream's checkpoint
records which offsets each batch covered, so after a stop the restarted
query replays an unfinished batch with the same rows; a batch already
written completely is skipped, and readers take one complete attempt per
batch: nothing is lost or counted twice, and nothing is deleted.

Current-record tables are upsert logs: each batch writes the best row per
pair it saw, and readers resolve the log with the same precedence rule as
the batch jobs (a struct maximum per pair, combined on the map side). The
result therefore does not depend on batch boundaries, arrival order or
restarts, and equals the batch selection over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factorlab.functions.time import MICROS_PER_DAY, utc_date, utc_day_start_micros
from factorlab.operators import cleaning
from factorlab.sinks.attempts import complete_attempts, read_units, write_once


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch's rows once, in a fresh attempt folder."""
    write_once(df, folder, "batch", batch_id)


def _start(stream: DataFrame, handler, checkpoint: str, name: str, available_now: bool = True,
           interval: str | None = None) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval or "1 minute")
    return w.start()


def read_batches(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """Rows of every batch written so far, with its ``batch`` id (empty with ``schema`` when none yet)."""
    return read_units(spark, folder, "batch", schema)


def _latest_snapshot(spark: SparkSession, target: str) -> tuple[int, str] | None:
    """(batch id covered, folder) of the newest complete snapshot of ``target``, if any."""
    found = complete_attempts(spark, f"{target}/snapshot", "upto")
    if not found:
        return None
    upto = max(int(k) for k in found)
    return upto, found[str(upto)]


def _changed_rows(spark: SparkSession, target: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows that can hold a pair's current record: the newest snapshot plus later batches.

    Later batches are chosen from the folder listing, so a read after
    compaction touches only the snapshot and the recent batch folders.
    ``before`` limits the view to batches written before that batch id.
    """
    snap = _latest_snapshot(spark, target)
    if snap is not None and before is not None and snap[0] >= before:
        snap = None
    after = -1 if snap is None else snap[0]
    rows = read_units(spark, f"{target}/changes", "batch", schema,
                      lambda b: int(b) > after and (before is None or int(b) < before)).drop("batch")
    if snap is not None:
        rows = spark.read.parquet(snap[1]).unionByName(rows)
    return rows


def compact(spark: SparkSession, target: str, current) -> int | None:
    """Write the current records of an upsert log as a snapshot and return the batch it covers.

    ``current`` resolves the rows into one record per key (for example
    ``current_ratings``). Batches written after the snapshot are still read
    on top of it, so compacting while a stream runs is safe.
    """
    batches = complete_attempts(spark, f"{target}/changes", "batch")
    if not batches:
        return None
    upto = max(int(k) for k in batches)
    snap = _latest_snapshot(spark, target)
    if snap is not None and snap[0] >= upto:
        return snap[0]
    write_once(current(spark, target, upto=upto), f"{target}/snapshot", "upto", upto)
    return upto


# Current ratings -----------------------------------------------------------

RATING_SCHEMA = "user_id int, movie_id int, rating double, rated_at timestamp, ingested_at timestamp"


def start_rating_upserts(stream: DataFrame, target: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Upsert the feed into ``target``: current rating per pair, invalid rows to quarantine.

    ``target/changes`` holds each batch's best valid row per pair;
    ``target/quarantine`` holds invalid rows with their reason.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(cleaning.quarantine_invalid_ratings(batch), f"{target}/quarantine", batch_id)
        _write_batch(cleaning.latest_ratings(batch), f"{target}/changes", batch_id)

    return _start(stream, handle, checkpoint, "rating_upserts", **trigger)


def current_ratings(spark: SparkSession, target: str, upto: int | None = None) -> DataFrame:
    """The upserted current-ratings table: one row per pair, latest by precedence.

    With ``upto``, only batches up to that id count.
    """
    changes = _changed_rows(spark, target, RATING_SCHEMA, None if upto is None else upto + 1)
    best = changes.groupBy("user_id", "movie_id").agg(F.max(cleaning.rating_precedence()).alias("b"))
    return best.select("user_id", "movie_id", "b.rating", "b.rated_at", "b.ingested_at")


# Current associations ------------------------------------------------------

ASSOCIATION_SCHEMA = ("lncrna int, disease int, score double, fdr double, gs int, prediction int, release int, "
                      "loaded_at timestamp")


def start_association_upserts(stream: DataFrame, target: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Upsert association loads into ``target``: current record per pair, invalid rows to quarantine."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(cleaning.quarantine_invalid_associations(batch), f"{target}/quarantine", batch_id)
        _write_batch(cleaning.latest_associations(batch), f"{target}/changes", batch_id)

    return _start(stream, handle, checkpoint, "association_upserts", **trigger)


def current_associations(spark: SparkSession, target: str, upto: int | None = None) -> DataFrame:
    """The upserted current-associations table: one record per (lncrna, disease)."""
    changes = _changed_rows(spark, target, ASSOCIATION_SCHEMA, None if upto is None else upto + 1)
    return cleaning.latest_associations(changes)


# Daily counts with an acceptance horizon -----------------------------------

DAILY_SCHEMA = "day date, n_accepted bigint, rating_sum double, n_late bigint"


def start_daily_counts(stream: DataFrame, target: str, checkpoint: str, allowed_days: int = 2,
                       **trigger) -> StreamingQuery:
    """Count valid ratings per UTC day of rating, accepting rows ingested before day end + ``allowed_days``.

    Acceptance is decided per row from its own timestamps, so it never
    depends on when a batch ran. Each batch writes partial sums per day; the
    daily table adds them up, so a day's row is updated whenever rows of that
    day arrive and is final once ingestion passes its horizon.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = cleaning.valid_ratings(batch)
        horizon = utc_day_start_micros("rated_at") + F.lit((1 + allowed_days) * MICROS_PER_DAY)
        accepted = F.unix_micros("ingested_at") < horizon
        partial = valid.groupBy(utc_date("rated_at").alias("day")).agg(
            F.count(F.when(accepted, 1)).alias("n_accepted"),
            F.sum(F.when(accepted, F.col("rating"))).alias("rating_sum"),
            F.count(F.when(~accepted, 1)).alias("n_late"),
        )
        _write_batch(partial, f"{target}/daily", batch_id)

    return _start(stream, handle, checkpoint, "daily_counts", **trigger)


def daily_counts(spark: SparkSession, target: str) -> DataFrame:
    """Daily counts table: accepted ratings, their mean and late rows dropped, per UTC day of rating."""
    parts = read_batches(spark, f"{target}/daily", DAILY_SCHEMA)
    g = parts.groupBy("day").agg(F.sum("n_accepted").alias("n_ratings"), F.sum("rating_sum").alias("s"),
                                 F.sum("n_late").alias("n_late_dropped"))
    return g.where(F.col("n_ratings") > 0).select(
        "day", F.col("n_ratings").cast("bigint").alias("n_ratings"), (F.col("s") / F.col("n_ratings")).alias("mean_rating"),
        F.col("n_late_dropped").cast("bigint").alias("n_late_dropped"))


# Per-movie statistics over current ratings ---------------------------------


def movie_stats(spark: SparkSession, target: str) -> DataFrame:
    """Per-movie count and mean over the current ratings that ``start_rating_upserts`` keeps in ``target``.

    A changed rating replaces the user's earlier one. A batch costs the same
    however long the history is; after ``compact``, so does a read, but for
    the current table itself.
    """
    return current_ratings(spark, target).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
