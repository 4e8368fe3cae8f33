"""Line splitting, number parsing and reader reasons on hand-made lines.

Every line here is made up for the test; several are deliberately malformed.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from factorlab.functions import text as T
from factorlab.sources import readers


def lines_df(spark, values, kind=None):
    rows = [("p", i + 1, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "path string, line_no bigint, value string")
    return df if kind is None else df.withColumn("kind", F.lit(kind))


def test_split_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame([("1,10,3.5,",), ("a,,b",), (",,",), ("x",)], "v string")
    got = [r[0] for r in df.select(T.split_fields(F.col("v"), ",")).collect()]
    assert got == [["1", "10", "3.5"], ["a", "", "b"], [], ["x"]]


def test_split_on_two_char_separator(spark):
    df = spark.createDataFrame([("1::10::3.5::9::",), ("1::10::3.5::9::7",)], "v string")
    got = [r[0] for r in df.select(T.split_fields(F.col("v"), "::")).collect()]
    assert got == [["1", "10", "3.5", "9"], ["1", "10", "3.5", "9", "7"]]


@pytest.mark.parametrize("text,expected", [
    ("42", 42), (" 42 ", 42), ("+7", 7), ("-3", -3), ("2147483647", 2147483647),
    ("2147483648", None), ("4.0", None), ("", None), ("NA", None), ("﻿48", None), ("３", None),
])
def test_parse_int32(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(T.parse_int32(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("3.5", 3.5), ("4", 4.0), (" 4.0 ", 4.0), ("1e0", 1.0), ("1.5E-7", 1.5e-7), (".5", 0.5),
    ("0,82", None), ("NaN", None), ("Infinity", None), ("1e999", None), ("abc", None), ("", None),
])
def test_parse_decimal(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(T.parse_decimal(F.col("t"))).first()[0] == expected


def reasons(spark, layout, values, full=True):
    judged = readers.judge(lines_df(spark, values), layout, full=full)
    return [r["reason"] for r in judged.orderBy("line_no").collect()]


def test_triples_reasons(spark):
    got = reasons(spark, readers.TRIPLES, ["1,10,3.5,extra", "1,10", "", "user,item,rating", "99999999999,1,2.0",
                                           "1,2,3.0\r"])
    assert got == [None, "field_count", "blank", "bad_number", "out_of_range", None]


def test_movie_rating_lines_only_check_count(spark):
    valid, rejects = readers.read_movie_rating_lines(
        lines_df(spark, ["userId,movieId,rating,timestamp", "1,10,3.5,", "1,10,3.5,17,web", "\r", "1,10,,5"]))
    assert sorted(r.line_no for r in valid.collect()) == [1, 3, 5]
    assert {r.line_no: r.reason for r in rejects.collect()} == {2: "field_count", 4: "blank"}


def test_typed_ratings_exact_count(spark):
    got = reasons(spark, readers.RATINGS_DAT, ["1::10::3.5::9::", "1::10::3.5::9::7", "1::10::x::9",
                                               "1::10::3.5::99999999999999999999"])
    assert got == [None, "field_count", "bad_number", "out_of_range"]


def test_association_typed_lines(spark):
    valid, rejects = readers.read_association_typed_lines(
        lines_df(spark, ["7,3,0.82,0.01,1,1", "7,3,0.82,0.01,1,0.5", "7,3,0.82,0.01,1,1,9", "7,3,0.82,0.01,1,1,"]))
    assert sorted(r.line_no for r in valid.collect()) == [1, 4]
    assert {r.line_no: r.reason for r in rejects.collect()} == {2: "bad_number", 3: "field_count"}


def test_association_projection_decimal_comma(spark):
    valid, _ = readers.read_association_lines(lines_df(spark, ["7;3;0,82;0,01;1;1", "7;3;0.82;0.01;1;1"]))
    rows = {r.line_no: r for r in readers.project_associations(valid).collect()}
    assert rows[1].fdr is None and rows[1].lncrna == 7
    assert abs(rows[2].fdr - 0.01) < 1e-9


def test_rating_projection_truncates(spark):
    lines = lines_df(spark, ["1,2,3.5,0", "1,2,0.5,0", "1,2,-3.9,0", "1,2,abc,0", "1,2,4,0"])
    valid, _ = readers.read_movie_rating_lines(lines)
    got = [r.rating for r in readers.project_movie_ratings(valid, truncate=True).orderBy("line_no").collect()]
    assert got == [3, 0, -3, None, 4]
    kept = [r.rating for r in readers.project_movie_ratings(valid).orderBy("line_no").collect()]
    assert kept == [3.5, 0.5, -3.9, None, 4.0]


def test_scores_reasons(spark):
    got = reasons(spark, readers.SCORES, ["0.9,1", "﻿0.9,1", "score,label", "0.5,2", "0.5,0,", "0.3, 4.0 "])
    assert got == [None, "bad_number", "bad_number", "bad_number", None, "bad_number"]


def test_strict_reader_fails_on_first_bad_line(spark):
    valid, _ = readers.read_triples(lines_df(spark, ["1,2,3.0", "bad"]), strict=True)
    with pytest.raises(Exception):
        valid.collect()


def test_factor_lines_round_trip_and_cut_line(spark):
    from factorlab.functions.vectors import format_vector_line

    values = ["7,[0.5, -0.25]", "8,[1.0E-4, 3.0]", "9,[0.1, 0.2", "10,[1.5]"]
    df = lines_df(spark, values, "user_features").withColumn("dataset", F.lit("m")) \
        .withColumn("file_id", F.lit(1)).withColumn("received_at", F.current_timestamp())
    factors, rejects = readers.read_factor_lines(df)
    got = {r.id: r.features for r in factors.collect()}
    assert got == {7: [0.5, -0.25], 8: [1.0e-4, 3.0]}
    assert {r.line_no: r.reason for r in rejects.collect()} == {3: "bad_vector", 4: "bad_vector"}
    back = factors.select(format_vector_line(F.col("id"), F.col("features")).alias("v")).collect()
    assert sorted(r.v for r in back) == ["7,[0.5, -0.25]", "8,[1.0E-4, 3.0]"]


def test_rejects_report_the_real_field_count(spark):
    _, rejects = readers.read_association_typed_lines(lines_df(spark, ["7,3,0.82,0.01,1,1,9", "7,3"]))
    assert {r.line_no: (r.reason, r.n_fields) for r in rejects.collect()} == {
        1: ("field_count", 7), 2: ("field_count", 2)}
