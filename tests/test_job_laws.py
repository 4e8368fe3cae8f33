"""Jobs without SQL, checked by their laws: round trips, reruns and invariants.

The landed files below are made up for the test; several lines are
deliberately malformed (headers, blanks, short lines, decimal commas, a
cut-off vector, CRLF endings).
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from factorlab.plans import evaluation, exports, landing
from factorlab.plans.common import clean_ratings
from factorlab.sources import readers

T0 = dt.datetime(2024, 5, 1)

FILES = [
    # file_id, path, kind, dataset, received days after T0, lines
    (1, "/l/r/a.csv", "ratings", "movies", 0,
     ["userId,movieId,rating,timestamp", "1,10,3.5,1700000000", "2,10,4,1700000001", "", "3,11",
      "4,12, 4.0 ,1700000002\r", "5,13,abc,1"]),
    (2, "/l/r/a.csv", "ratings", "movies", 1,
     ["userId,movieId,rating,timestamp", "1,10,3.5,1700000000", "2,10,4,1700000001", "", "3,11",
      "4,12, 4.0 ,1700000002\r", "5,13,abc,1"]),
    (3, "/l/t/t.csv", "triples", "movies", 0,
     ["1,10,3.5", "1,11,2.0,1700000000", "2,10,5.0", "2,12,1.0", "3,11,4.0", "3,12,2.5", "x,1,1", "1,2"]),
    (4, "/l/a/a.csv", "associations", "lncrna", 0,
     ["lncrna;disease;score;fdr;gs;prediction", "7;3;0.8;0.01;1;1", "7;4;0,8;0,2;0;0", "8;3;0.1;0.5;0;0;"]),
    (5, "/l/s/s.csv", "scores", "lncrna", 0,
     ["score,label", "0.9,1", "0.8,1", "0.8,0", "0.6,1", "0.4,0", "0.2,0", "0.5,2"]),
    (6, "/l/m/u", "user_features", "movies", 0, ["1,[0.5, -0.25]", "2,[1.0E-4, 3.0]", "3,[0.1, 0.2"]),
    (7, "/l/m/i", "item_features", "movies", 0, ["10,[1.0, 2.0]", "11,[0.5, 0.5]"]),
    (8, "/l/d/d.dat", "ratings_dat", "movies", 0, ["1::10::3.5::9::", "1::10::3.5::9::7", "2::11::4.0::10"]),
    (9, "/l/at/a.csv", "associations_typed", "lncrna", 0, ["7,3,0.82,0.01,1,1", "7,3,0.82,0.01,1,0.5"]),
]


@pytest.fixture(scope="module")
def landing_dir(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("landing"))
    files = [(fid, path, kind, ds, T0 + dt.timedelta(days=d)) for fid, path, kind, ds, d, _ in FILES]
    lines = [(fid, i + 1, v) for fid, _, _, _, _, vals in FILES for i, v in enumerate(vals)]
    spark.createDataFrame(files, "file_id bigint, path string, kind string, dataset string, received_at timestamp") \
        .write.parquet(os.path.join(base, "landed_files.parquet"))
    spark.createDataFrame(lines, "file_id bigint, line_no bigint, value string") \
        .write.parquet(os.path.join(base, "text_lines.parquet"))
    return base


def test_each_path_loads_once_from_latest_delivery(spark, landing_dir):
    d = {r.path: r for r in landing.latest_file_deliveries(spark, landing_dir).collect()}
    assert d["/l/r/a.csv"].file_id == 2 and d["/l/r/a.csv"].n_deliveries == 2
    rows = landing.read_movie_rating_lines(spark, landing_dir).collect()
    assert sorted(r.line_no for r in rows) == [1, 2, 3, 6, 7]


def test_ingest_counts_and_rerun_writes_nothing(spark, landing_dir, scratch):
    wh = os.path.join(scratch, "wh")
    log = {r.path: r for r in landing.landed_file_ingest(spark, landing_dir, wh).collect()}
    assert all(r.n_valid + r.n_rejected == r.n_lines for r in log.values())
    assert (log["/l/r/a.csv"].n_valid, log["/l/r/a.csv"].n_rejected) == (3, 4)
    assert (log["/l/m/u"].n_valid, log["/l/m/u"].n_rejected) == (2, 1)
    before = sorted(os.listdir(os.path.join(wh, "load_log")))
    landing.landed_file_ingest(spark, landing_dir, wh)
    assert sorted(os.listdir(os.path.join(wh, "load_log"))) == before
    typed = landing.loaded_rows(spark, wh, "ratings").collect()
    assert sorted((r.user_id, r.rating) for r in typed) == [(1, 3.5), (2, 4.0), (4, 4.0)]


def test_rejects_by_reason(spark, landing_dir):
    got = {(r.kind, r.reason): r.n_lines for r in landing.line_rejects_by_reason(spark, landing_dir).collect()}
    assert got[("ratings", "bad_number")] == 2
    assert got[("ratings", "blank")] == 1 and got[("ratings", "field_count")] == 1
    assert got[("associations", "bad_number")] == 2          # the header and a decimal comma
    assert got[("user_features", "bad_vector")] == 1
    assert got[("ratings_dat", "field_count")] == 1


def test_roc_curve_from_score_files(spark, landing_dir, scratch):
    out = os.path.join(scratch, "roc")
    pts = landing.roc_curve_from_score_files(spark, landing_dir, out=out).collect()
    assert {round(r.auc, 12) for r in pts} == {round(5 / 6, 12)}
    csv = spark.read.schema("fpr double, tpr double").csv(os.path.join(out, "csv"))
    assert csv.count() == 6


def test_train_export_factors_laws(spark, landing_dir, scratch):
    out = os.path.join(scratch, "factors")
    rows = exports.train_export_factors(spark, landing_dir, rank=2, iterations=10, out=out).collect()
    triples = landing.read_triples(spark, landing_dir).collect()
    assert sorted(r.id for r in rows if r.side == "user") == sorted({t.user_id for t in triples})
    assert sorted(r.id for r in rows if r.side == "item") == sorted({t.item_id for t in triples})
    written = spark.read.text(os.path.join(out, "userFeatures")).collect()
    assert sorted(w.value for w in written) == sorted(r.line for r in rows if r.side == "user")
    with pytest.raises(Exception):
        exports.train_export_factors(spark, landing_dir, rank=2, iterations=2, out=out)


def test_triples_round_trip(spark, small, scratch):
    out = os.path.join(scratch, "triples")
    exports.export_ratings_as_triples(spark, small, out=out)
    lines = spark.read.text(out).withColumn("path", F.lit("p")).withColumn("line_no", F.monotonically_increasing_id())
    back, rejects = readers.read_triples(lines)
    assert rejects.count() == 0
    want = clean_ratings(spark, small).select("user_id", "movie_id", "rating")
    got = back.select("user_id", F.col("item_id").alias("movie_id"), "rating")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_scored_columns_split_back(spark, small, scratch):
    out = os.path.join(scratch, "cols")
    rows = exports.export_scored_columns(spark, small, out=out).collect()
    labelled = {(r.lncrna, r.disease): r for r in exports.attach_gold_labels(spark, small).collect()}
    for r in rows:
        f = r.line.split(",")
        assert (int(f[0]), int(f[1])) == (r.lncrna, r.disease)
        src = labelled[(r.lncrna, r.disease)]
        assert (f[3] == "NaN" and src.prediction != src.prediction) or float(f[3]) == src.prediction
        assert int(f[4]) == src.gs
    assert len(spark.read.text(out).collect()) == len(rows)


def test_write_roc_csv_reads_back_points(spark, small, scratch):
    out = os.path.join(scratch, "runs")
    back = evaluation.write_roc_csv(spark, small, out=out)
    pts = evaluation.roc_points_per_run(spark, small).where("fpr IS NOT NULL AND tpr IS NOT NULL")
    assert back.exceptAll(pts.select("run_id", "fpr", "tpr")).count() == 0
    assert back.count() == pts.count()


def test_model_save_and_reload(spark, small, scratch):
    from factorlab.plans.models import model_save_and_reload

    path = os.path.join(scratch, "model")
    r = model_save_and_reload(spark, small, rank=3, path=path).first()
    assert r.rank == 3 and r.max_abs_diff == 0.0
    with pytest.raises(Exception):
        model_save_and_reload(spark, small, rank=3, path=path)


def test_ingest_resumes_after_a_stop(spark, landing_dir, scratch):
    from factorlab.sources import tables

    wh = os.path.join(scratch, "wh2")
    landed, lines = tables.landed_files(spark, landing_dir), tables.text_lines(spark, landing_dir)
    # A run that stopped before its log entry: its rows must never become visible.
    first = landed.where(F.col("file_id") == 1)
    landing.ingest(spark, first, lines, wh)
    stray = spark.read.parquet(os.path.join(wh, "typed", "ratings"))
    stray.drop("run").write.parquet(os.path.join(wh, "typed", "ratings", "run=stopped"))
    # The second delivery of the same path arrives; only it may be visible afterwards.
    landing.ingest(spark, landed, lines, wh)
    typed = landing.loaded_rows(spark, wh, "ratings")
    assert typed.select("file_id").distinct().collect()[0].file_id == 2
    assert sorted((r.user_id, r.rating) for r in typed.collect()) == [(1, 3.5), (2, 4.0), (4, 4.0)]


def test_command_line_runner_writes_a_job_result(spark, small, scratch):
    from factorlab.__main__ import main

    out = os.path.join(scratch, "cli")
    main(["models.mean_baseline_rmse", small, "--out", out])
    row = spark.read.parquet(out).first()
    assert row.n_train > 0 and row.n_test > 0 and row.rmse > 0


def test_missing_scores_come_after_nan_whatever_the_label(spark):
    from factorlab.operators.cleaning import latest_associations

    # Made up for the test: records of one pair that differ in score, gs and prediction only.
    at, nan = "timestamp'2024-01-01 00:00:00'", "double('NaN')"
    order = [(0.2, 0, 0), (0.1, 1, 1), (nan, 0, 1), (nan, 0, 0), ("null", 1, 1), ("null", 1, "null")]
    rows = ", ".join(f"({n}L, 1L, cast({s} as double), 0.5D, {gs}, cast({p} as int), 1, {at})"
                     for n in range(1, 6) for s, gs, p in order[n - 1:])
    table = spark.sql(f"SELECT * FROM VALUES {rows} AS t(lncrna, disease, score, fdr, gs, prediction, release, loaded_at)")
    kept = latest_associations(table).orderBy("lncrna").selectExpr("string(score)", "gs", "prediction").collect()
    assert [tuple(r) for r in kept] == [("0.2", 0, 0), ("0.1", 1, 1), ("NaN", 0, 1), ("NaN", 0, 0), (None, 1, 1)]
