"""Model selection, tests on later data and the merge of rating sources, against brute force."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from factorlab.operators.cleaning import latest_associations, latest_ratings
from factorlab.plans import sources
from factorlab.plans.common import clean_ratings
from factorlab.sources import tables


def area(rows):
    """Share of pairs of a known and an unknown association in which the known one has the lower value."""
    known, other = ([v for v, gs in rows if gs == want] for want in (1, 0))
    wins = sum((a < b) + (a == b) / 2 for a in known for b in other)
    return wins / (len(known) * len(other)) if known and other else None


def test_merged_sources_keep_the_latest_rating(spark):
    at = "timestamp'2024-05-01 00:00:00'"
    rows = spark.sql(f"""SELECT * FROM VALUES (1, 1, 2.0D, {at}, 2), (1, 1, 5.0D, {at}, 1), (1, 1, 4.0D, {at}, 1),
        (1, 2, 3.0D, {at}, 0), (1, 2, 4.5D, {at}, 0), (1, 3, 1.0D, {at}, 2), (1, 3, 2.0D, {at} + INTERVAL 1 SECOND, 0)
        AS t(user_id, movie_id, rating, rated_at, source)""")
    got = {(r["movie_id"], r["rating"], r["source"], r["n_sources"]) for r in sources.merge_sources(rows).collect()}
    assert got == {(1, 2.0, "feed", 2), (2, 4.5, "dat", 1), (3, 2.0, "dat", 2)}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_sources_equal_brute_force(spark, request, scratch, folder):
    base = request.getfixturevalue(folder)
    found = defaultdict(list)
    for r in clean_ratings(spark, base).select("user_id", "movie_id", "rating", F.unix_seconds("rated_at").alias("t")).collect():
        found[r["user_id"], r["movie_id"]].append((r["t"], 2, r["rating"]))
    latest = {}
    for f in tables.landed_files(spark, base).where("kind like 'ratings%'").collect():
        latest[f["path"]] = max(latest.get(f["path"], f), f, key=lambda x: (x["received_at"], x["file_id"]))
    files = {f["file_id"]: f["kind"] for f in latest.values()}
    for line in tables.text_lines(spark, base).dropDuplicates(["file_id", "line_no"]).collect():
        kind = files.get(line["file_id"])
        parts = line["value"].removesuffix("\r").split("," if kind == "ratings" else "::") if kind else []
        while parts and not parts[-1]:
            parts.pop()
        parts = [p.strip(" ") for p in parts]
        if len(parts) < 4 or (kind == "ratings_dat" and len(parts) > 4) or not parts[2].isascii():
            continue
        if not all(p.isascii() and p.isdigit() for p in (*parts[:2], parts[3])):
            continue
        try:
            user, movie, rating, t = int(parts[0]), int(parts[1]), float(parts[2]), int(parts[3])
        except ValueError:
            continue
        if 1 <= user < 2 ** 31 and 1 <= movie < 2 ** 31 and 0.5 <= rating <= 5 and rating * 2 % 1 == 0 and t <= 4102444799:
            found[user, movie].append((t, kind == "ratings", rating))
    got = sources.current_ratings_from_all_sources(spark, base, out=scratch + "/merged").withColumn("t", F.unix_seconds("rated_at")).collect()
    want = {pair: (*max(rows), len({r[1] for r in rows})) for pair, rows in found.items()}
    names = ["dat", "csv", "feed"]
    assert {(r["user_id"], r["movie_id"]): (r["t"], names.index(r["source"]), r["rating"], r["n_sources"]) for r in got} == want
    assert len(got) == len(want) and {r["source"] for r in got} == set(names)
