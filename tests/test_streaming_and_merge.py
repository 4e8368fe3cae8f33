"""Streaming upserts and the day-by-day merge: restarts, replays and batch equivalence.

The feed rows are made up for the test, with repeats, revisions, late rows
and invalid rows.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from factorlab.operators import cleaning, merge
from factorlab.operators.merge import merge_by_day, merged_table
from factorlab.streaming import feeds
from tests.helpers import same_rows

SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, ingested_at timestamp"


def made_up_feed(n=600, seed=3):
    rng = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for _ in range(n):
        rated = t0 + dt.timedelta(seconds=rng.randint(0, 20 * 86400))
        late = dt.timedelta(seconds=rng.choice([60, 3600, 2 * 86400, 5 * 86400, -30]))
        rows.append((rng.randint(1, 30), rng.randint(1, 12), rng.choice([0.5, 3.0, 4.5, 5.0, 4.25, None]),
                     rated, rated + late))
    rows += rows[:50]                                               # exact re-deliveries
    rows += [(None, 1, 3.0, t0, t0), (2 ** 31, 1, 3.0, t0, t0), (3, 1, float("nan"), t0, t0), (3, 2, 2.0, None, t0)]
    return rows


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(made_up_feed(), SCHEMA)


def write_files(df, folder, n, order="ingested_at"):
    df.repartitionByRange(n, order).write.parquet(folder)


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_rating_upserts_survive_restart(spark, feed, scratch):
    first, second = feed.where(F.col("ingested_at") < "2024-01-10"), feed.where(F.col("ingested_at") >= "2024-01-10")
    src, target, ckpt = (os.path.join(scratch, x) for x in ("src", "target", "ckpt"))
    write_files(first, src + "/a", 3)
    feeds.start_rating_upserts(stream_of(spark, src + "/*", feed.schema), target, ckpt).awaitTermination()
    write_files(second, src + "/b", 3)
    feeds.start_rating_upserts(stream_of(spark, src + "/*", feed.schema), target, ckpt).awaitTermination()
    got = feeds.current_ratings(spark, target)
    assert same_rows(got.collect(), cleaning.latest_ratings(feed).collect())
    n_batches = len(os.listdir(os.path.join(target, "changes")))
    feeds.start_rating_upserts(stream_of(spark, src + "/*", feed.schema), target, ckpt).awaitTermination()
    assert len(os.listdir(os.path.join(target, "changes"))) == n_batches
    bad = spark.read.parquet(os.path.join(target, "quarantine"))
    assert bad.count() == cleaning.quarantine_invalid_ratings(feed).count()


def test_daily_counts_and_movie_stats_equal_batch(spark, feed, scratch):
    src = os.path.join(scratch, "src")
    write_files(feed, src, 4)
    feeds.start_daily_counts(stream_of(spark, src, feed.schema), scratch + "/daily", scratch + "/c1").awaitTermination()
    feeds.start_rating_upserts(stream_of(spark, src, feed.schema), scratch + "/stats", scratch + "/c2").awaitTermination()
    valid = cleaning.valid_ratings(feed)
    horizon = F.date_add(F.to_date("rated_at"), 3).cast("timestamp")
    ok = F.col("ingested_at") < horizon
    want = valid.groupBy(F.to_date("rated_at").alias("day")).agg(
        F.count(F.when(ok, 1)).alias("n"), F.avg(F.when(ok, F.col("rating"))).alias("m"),
        F.count(F.when(~ok, 1)).alias("late")).where("n > 0")
    assert same_rows(feeds.daily_counts(spark, scratch + "/daily").collect(), want.collect())
    clean = cleaning.latest_ratings(feed)
    want_stats = clean.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("m"))
    assert same_rows(feeds.movie_stats(spark, scratch + "/stats").collect(), want_stats.collect())


def test_association_upserts(spark, scratch):
    t = dt.datetime(2023, 5, 1)
    rows = [(1, 2, 0.5, 0.1, 1, 1, 1, t), (1, 2, 0.6, 0.05, 1, 0, 2, t + dt.timedelta(days=9)),
            (1, 2, 0.6, 0.05, 1, 0, 2, t + dt.timedelta(days=9)), (1, 3, None, 0.2, None, 0, 1, t),
            (1, 3, 0.9, 1.5, 0, 0, 2, t + dt.timedelta(days=9)), (None, 3, 0.9, 0.2, 0, 0, 1, t)]
    df = spark.createDataFrame(rows, "lncrna bigint, disease bigint, score double, fdr double, gs int, "
                                     "prediction int, release int, loaded_at timestamp")
    write_files(df, scratch + "/src", 2, "loaded_at")
    feeds.start_association_upserts(stream_of(spark, scratch + "/src", df.schema), scratch + "/t",
                                    scratch + "/c").awaitTermination()
    got = {(r.lncrna, r.disease): (r.fdr, r.release) for r in feeds.current_associations(spark, scratch + "/t").collect()}
    assert got == {(1, 2): (0.05, 2), (1, 3): (0.2, 1)}


def test_merge_by_day_equals_latest_and_rerun_changes_nothing(spark, feed, scratch):
    target = os.path.join(scratch, "merged")
    record = merge_by_day(spark, feed, target)
    assert same_rows(merged_table(spark, target).collect(), cleaning.latest_ratings(feed).collect())
    totals = record.agg(F.sum("n_inserted"), F.sum("n_valid")).first()
    assert totals[0] == cleaning.latest_ratings(feed).count()
    assert totals[1] == cleaning.valid_ratings(feed).count()
    before = sorted(tuple(r) for r in record.collect())
    again = merge_by_day(spark, feed, target)
    assert sorted(tuple(r) for r in again.collect()) == before


def test_merge_takes_rows_that_arrive_later_on_a_merged_day(spark, feed, scratch):
    target = os.path.join(scratch, "merged")
    noon = feed.agg(F.percentile_approx(F.col("ingested_at").cast("double"), 0.5).alias("t")).first()["t"]
    merge_by_day(spark, feed.where(F.col("ingested_at").cast("double") <= noon), target)
    record = merge_by_day(spark, feed, target)
    assert same_rows(merged_table(spark, target).collect(), cleaning.latest_ratings(feed).collect())
    whole = merge_by_day(spark, feed, os.path.join(scratch, "at-once"))
    assert same_rows(record.collect(), whole.collect())


def test_merge_resumes_at_the_date_where_it_stopped(spark, feed, scratch, monkeypatch):
    feed = feed.where(F.col("ingested_at") < "2024-01-05")
    target, passes, merge_dates = os.path.join(scratch, "merged"), [], merge.merge_dates

    def stop_at_third(spark, feed, target, sizes):
        if len(passes) == 2:
            raise RuntimeError("stopped")
        passes.append(list(sizes))
        merge_dates(spark, feed, target, sizes)

    monkeypatch.setattr(merge, "merge_dates", stop_at_third)
    with pytest.raises(RuntimeError):
        merge_by_day(spark, feed, target, rows_at_once=1)
    done = [d for dates in passes for d in dates]
    until = feed.where(F.to_date("ingested_at") <= F.lit(done[-1]))
    assert same_rows(merged_table(spark, target).collect(), cleaning.latest_ratings(until).collect())
    monkeypatch.setattr(merge, "merge_dates", lambda *a: (passes.append(list(a[3])), merge_dates(*a)))
    record = merge_by_day(spark, feed, target, rows_at_once=1)
    dates = [d for own in passes for d in own]
    assert len(dates) == len(set(dates)) and dates == sorted(dates) and len(dates) > 3
    assert same_rows(record.collect(), merge_by_day(spark, feed, os.path.join(scratch, "at-once")).collect())
    assert same_rows(merged_table(spark, target).collect(), cleaning.latest_ratings(feed).collect())


def test_late_rows_of_a_merged_day_survive_a_stop(spark, feed, scratch, monkeypatch):
    feed = feed.where(F.col("ingested_at") < "2024-01-05")
    target, merge_dates = os.path.join(scratch, "merged"), merge.merge_dates
    merge_by_day(spark, feed.where("user_id % 2 = 0 or ingested_at >= '2024-01-03'"), target)

    def only_first(*given):
        merge_dates(*given)
        raise RuntimeError("stopped")

    monkeypatch.setattr(merge, "merge_dates", only_first)
    with pytest.raises(RuntimeError):
        merge_by_day(spark, feed, target, rows_at_once=100)
    monkeypatch.undo()
    record = merge_by_day(spark, feed, target)
    assert same_rows(record.collect(), merge_by_day(spark, feed, os.path.join(scratch, "at-once")).collect())
    assert same_rows(merged_table(spark, target).collect(), cleaning.latest_ratings(feed).collect())


def test_movie_stats_survive_restart(spark, feed, scratch):
    src, target, ckpt = (os.path.join(scratch, x) for x in ("src", "target", "ckpt"))
    write_files(feed.where(F.col("ingested_at") < "2024-01-08"), src + "/a", 2)
    feeds.start_rating_upserts(stream_of(spark, src + "/*", feed.schema), target, ckpt).awaitTermination()
    write_files(feed.where(F.col("ingested_at") >= "2024-01-08"), src + "/b", 3)
    feeds.start_rating_upserts(stream_of(spark, src + "/*", feed.schema), target, ckpt).awaitTermination()
    clean = cleaning.latest_ratings(feed)
    want = clean.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("m"))
    assert same_rows(feeds.movie_stats(spark, target).collect(), want.collect())


def test_compaction_keeps_current_records(spark, feed, scratch):
    src, target, ckpt = (os.path.join(scratch, x) for x in ("src", "target", "ckpt"))
    write_files(feed.where(F.col("ingested_at") < "2024-01-10"), src + "/a", 3)
    feeds.start_rating_upserts(stream_of(spark, src + "/*", feed.schema), target, ckpt).awaitTermination()
    first = feeds.compact(spark, target, feeds.current_ratings)
    assert first is not None
    write_files(feed.where(F.col("ingested_at") >= "2024-01-10"), src + "/b", 3)
    feeds.start_rating_upserts(stream_of(spark, src + "/*", feed.schema), target, ckpt).awaitTermination()
    want = cleaning.latest_ratings(feed).collect()
    assert same_rows(feeds.current_ratings(spark, target).collect(), want)
    second = feeds.compact(spark, target, feeds.current_ratings)
    assert second > first
    assert same_rows(feeds.current_ratings(spark, target).collect(), want)
    assert same_rows(feeds.current_ratings(spark, target, upto=first).collect(),
                     cleaning.latest_ratings(feed.where(F.col("ingested_at") < "2024-01-10")).collect())


def test_movie_stats_after_compaction(spark, feed, scratch):
    src, target, ckpt = (os.path.join(scratch, x) for x in ("src", "target", "ckpt"))
    write_files(feed.where(F.col("ingested_at") < "2024-01-08"), src + "/a", 2)
    feeds.start_rating_upserts(stream_of(spark, src + "/*", feed.schema), target, ckpt).awaitTermination()
    feeds.compact(spark, target, feeds.current_ratings)
    write_files(feed.where(F.col("ingested_at") >= "2024-01-08"), src + "/b", 3)
    feeds.start_rating_upserts(stream_of(spark, src + "/*", feed.schema), target, ckpt).awaitTermination()
    want = cleaning.latest_ratings(feed).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"),
                                                                 F.avg("rating").alias("m"))
    assert same_rows(feeds.movie_stats(spark, target).collect(), want.collect())
