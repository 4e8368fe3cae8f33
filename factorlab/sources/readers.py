"""Readers of landed delimited lines, one layout per file kind.

A line is judged with column expressions only: remove one trailing carriage
return, split on the kind's separator, drop trailing empty fields, check
the field count, then type-check fields left to right. The first failing
rule names the reason:

- ``blank``: nothing left after removing the carriage return;
- ``field_count``: too few fields (or not exactly the count, for strict layouts);
- ``out_of_range``: a well-formed integer that does not fit its type;
- ``bad_number``: any other unparsable or disallowed field;
- ``bad_vector``: a malformed or wrong-length factor vector.

Every reader returns ``(valid, rejects)``. Rejects keep path, line number,
text, reason and the number of fields the line really has, so they can be
written to a quarantine. With
``strict=True`` the first invalid line fails the job instead.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field as dc_field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlab.functions import text as T
from factorlab.functions.vectors import parse_vector


@dataclass(frozen=True)
class Layout:
    """Separator, field-count rule and field types of one file kind.

    Field types: 'text' (kept as is, never checked), 'int32', 'int64',
    'decimal' (double), 'float', 'label' (the integer 0 or 1).
    ``typed_later`` names 'text' fields that a later projection types; a
    loader checks them as those types.
    """

    kind: str
    sep: str
    min_fields: int
    exact: bool
    fields: tuple[tuple[str, str], ...]
    typed_later: dict = dc_field(default_factory=dict)


# Layouts of the landed file kinds.
RATINGS = Layout("ratings", ",", 4, False,
                 (("user_id", "text"), ("movie_id", "text"), ("rating", "text"), ("ts", "text")),
                 {"user_id": "int32", "movie_id": "int32", "rating": "decimal"})
RATINGS_DAT = Layout("ratings_dat", "::", 4, True,
                     (("user_id", "int32"), ("movie_id", "int32"), ("rating", "float"), ("ts", "int64")))
TRIPLES = Layout("triples", ",", 3, False,
                 (("user_id", "int32"), ("item_id", "int32"), ("rating", "decimal")))
ASSOCIATIONS = Layout("associations", ";", 6, False,
                      (("lncrna", "text"), ("disease", "text"), ("score", "text"), ("fdr", "text"),
                       ("gs", "text"), ("prediction", "text")),
                      {"lncrna": "int32", "disease": "int32", "fdr": "float"})
ASSOCIATIONS_TYPED = Layout("associations_typed", ",", 6, True,
                            (("lncrna", "int32"), ("disease", "int32"), ("score", "decimal"), ("fdr", "float"),
                             ("gs", "int32"), ("prediction", "int32")))
SCORES = Layout("scores", ",", 2, True, (("score", "decimal"), ("label", "label")))

LAYOUTS = {lay.kind: lay for lay in (RATINGS, RATINGS_DAT, TRIPLES, ASSOCIATIONS, ASSOCIATIONS_TYPED, SCORES)}
FEATURE_KINDS = {"user_features": "user", "item_features": "item"}


def _typed(text: Column, kind: str) -> Column:
    if kind == "int32":
        return T.parse_int32(text)
    if kind == "int64":
        return T.parse_int64(text)
    if kind == "decimal":
        return T.parse_decimal(text, "double")
    if kind == "float":
        return T.parse_decimal(text, "float")
    if kind == "label":
        v = T.parse_int32(text)
        return F.when(v.isin(0, 1), v)
    return text


def _check(text: Column, kind: str) -> Column | None:
    if kind == "int32":
        return T.int_check(text, 32)
    if kind == "int64":
        return T.int_check(text, 64)
    if kind in ("decimal", "float"):
        return F.when(_typed(text, kind).isNull(), F.lit("bad_number"))
    if kind == "label":
        return F.when(_typed(text, kind).isNull(), F.lit("bad_number"))
    return None


def _prepare(lines: DataFrame, sep: str | Column) -> DataFrame:
    """Add ``_line`` (carriage return removed) and ``_parts`` (its fields) as columns.

    They are computed once per row in their own projections; the checks then
    refer to the stored columns instead of splitting the line again for
    every field.
    """
    with_line = lines.select("*", T.strip_carriage_return(F.col("value")).alias("_line"))
    return with_line.select("*", T.split_fields(F.col("_line"), sep).alias("_parts"))


def _reason_and_fields(layout: Layout, full: bool) -> tuple[Column, list[Column]]:
    """First failing reason (null when valid) and typed fields, over ``_line`` and ``_parts``."""
    line, parts = F.col("_line"), F.col("_parts")
    n = F.size(parts)
    count_bad = (n != layout.min_fields) if layout.exact else (n < layout.min_fields)
    checks = []
    cols = []
    for i, (name, kind) in enumerate(layout.fields):
        raw = T.field(parts, i)
        cols.append(_typed(raw, kind).alias(name))
        check_kind = kind if kind != "text" else (layout.typed_later.get(name) if full else None)
        if check_kind:
            c = _check(raw, check_kind)
            if c is not None:
                checks.append(c)
    field_reason = F.coalesce(*checks) if len(checks) > 1 else (checks[0] if checks else F.lit(None))
    reason = (
        F.when(line == "", F.lit("blank"))
        .when(count_bad, F.lit("field_count"))
        .otherwise(field_reason.cast("string"))
    )
    return reason, cols


def judge(lines: DataFrame, layout: Layout, full: bool = True) -> DataFrame:
    """Add the layout's fields (typed) and ``reason`` (null when valid).

    With ``full`` the fields a later projection types are checked too, as a
    loader does; without it only the reader's own rules apply.
    """
    reason, cols = _reason_and_fields(layout, full)
    return _prepare(lines, layout.sep).select(*lines.columns, *cols, reason.alias("reason"),
                                              F.size("_parts").alias("n_fields"))


def judge_delimited(lines: DataFrame, kind_col: str = "kind", full: bool = True) -> DataFrame:
    """Add ``reason`` to lines of any delimited kind, each under its own kind's layout.

    One scan serves every kind: the separator is chosen per row, and each
    row evaluates only its own kind's checks.
    """
    sep = None
    reason = None
    for kind, layout in LAYOUTS.items():
        cond = F.col(kind_col) == F.lit(kind)
        pattern = F.lit(re.escape(layout.sep))
        sep = F.when(cond, pattern) if sep is None else sep.when(cond, pattern)
        r, _ = _reason_and_fields(layout, full)
        reason = F.when(cond, r) if reason is None else reason.when(cond, r)
    return _prepare(lines, sep).select(*lines.columns, reason.alias("reason"))


def fail_on_reject(df: DataFrame) -> DataFrame:
    """Raise on the first row that carries a reason; otherwise pass rows through.

    The check sits in a filter, so column pruning can never remove it.
    """
    msg = F.concat(F.lit("invalid line "), F.col("path"), F.lit(":"), F.col("line_no").cast("string"),
                   F.lit(": "), F.col("reason"))
    return df.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(msg)))


def stored(judged: DataFrame) -> DataFrame:
    """Keep judged lines (memory, spilling to disk) for the two outputs taken from them.

    Valid rows and rejects both come from one judgement. Storing it means the
    lines are judged once, and the filters that separate the outputs apply to
    stored columns instead of being pushed into the parsing expressions.
    """
    return judged.persist(StorageLevel.MEMORY_AND_DISK)


def _split(judged: DataFrame, keep: list[str], strict: bool) -> tuple[DataFrame, DataFrame]:
    if strict:
        judged = fail_on_reject(judged)
    judged = stored(judged)
    valid = judged.where(F.col("reason").isNull()).select("path", "line_no", *keep)
    rejects = judged.where(F.col("reason").isNotNull()).select("path", "line_no", "value", "reason", "n_fields")
    return valid, rejects


def read_layout(lines: DataFrame, layout: Layout, keep: list[str] | None = None, strict: bool = False,
                full: bool = False) -> tuple[DataFrame, DataFrame]:
    """(valid, rejects) of lines under a layout; valid keeps path, line_no and ``keep`` fields."""
    keep = keep if keep is not None else [name for name, _ in layout.fields]
    return _split(judge(lines, layout, full), keep, strict)


def read_triples(lines: DataFrame, strict: bool = False):
    """Comma-separated (user, item, rating); extra fields ignored."""
    return read_layout(lines, TRIPLES, strict=strict)


def read_movie_rating_lines(lines: DataFrame, strict: bool = False):
    """Comma-separated movie ratings: the first four fields as text; only short lines are rejected."""
    return read_layout(lines, RATINGS, strict=strict)


def read_association_lines(lines: DataFrame, strict: bool = False):
    """Semicolon-separated associations: the first six fields as text; only short lines are rejected."""
    return read_layout(lines, ASSOCIATIONS, strict=strict)


def read_association_typed_lines(lines: DataFrame, strict: bool = False):
    """Exactly six typed comma-separated fields; keeps lncrna, disease and fdr."""
    return read_layout(lines, ASSOCIATIONS_TYPED, keep=["lncrna", "disease", "fdr"], strict=strict)


def read_scored_label_lines(lines: DataFrame, strict: bool = False):
    """Exactly 'score,label' with a finite score and a 0/1 label."""
    return read_layout(lines, SCORES, strict=strict)


def load_typed_rating_files(lines: DataFrame, strict: bool = False):
    """Exactly four '::'-separated fields: int, int, float rating, 64-bit timestamp."""
    return read_layout(lines, RATINGS_DAT, strict=strict)


def project_movie_ratings(rows: DataFrame, truncate: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type raw rating fields; fractions kept, or truncated toward zero with ``truncate``."""
    rating = T.parse_decimal(F.col("rating"), "double")
    if truncate:
        rating = rating.try_cast("int")
    return rows.select("path", *keep, "line_no", T.parse_int32(F.col("user_id")).alias("user_id"),
                       T.parse_int32(F.col("movie_id")).alias("movie_id"), rating.alias("rating"))


def project_associations(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type raw association fields: int ids and a float fdr; the other fields are dropped."""
    return rows.select("path", *keep, "line_no", T.parse_int32(F.col("lncrna")).alias("lncrna"),
                       T.parse_int32(F.col("disease")).alias("disease"),
                       T.parse_decimal(F.col("fdr"), "float").alias("fdr"))


def _vector_parts(lines: DataFrame) -> DataFrame:
    """Add side, id, features and the reason a line fails before its length is compared."""
    line = T.strip_carriage_return(F.col("value"))
    has_comma = line.contains(",")
    id_text = F.regexp_extract(line, r"^([^,]*),", 1)
    vec_text = F.regexp_extract(line, r"^[^,]*,(.*)$", 1)
    vec = parse_vector(vec_text)
    side = F.when(F.col("kind") == "user_features", F.lit("user")).otherwise(F.lit("item"))
    return lines.select(
        "*", side.alias("side"), T.parse_int32(id_text).alias("id"), vec.alias("features"),
        F.when(line == "", F.lit("blank"))
        .when(~has_comma, F.lit("field_count"))
        .otherwise(F.coalesce(T.int_check(id_text, 32), F.when(vec.isNull(), F.lit("bad_vector"))))
        .alias("pre_reason"),
    )


def factor_ranks(lines: DataFrame) -> DataFrame:
    """Model rank per (dataset, side): the vector length most well-formed lines share.

    The table has one row per dataset and side, so it stays tiny.
    """
    pre = _vector_parts(lines)
    return (pre.where(F.col("pre_reason").isNull())
            .groupBy("dataset", "side", F.size("features").alias("len")).count()
            .groupBy("dataset", "side").agg(F.max(F.struct("count", "len")).alias("m"))
            .select("dataset", "side", F.col("m.len").alias("rank")))


def judge_factor_lines(lines: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """Add id, features and reason to lines of factor files ('id,[f1, f2, ...]').

    A line must have the model rank of its dataset and side; a line of another
    length, such as one cut off mid-vector, is rejected. ``ranks`` (from
    ``factor_ranks``) defaults to the ranks of the given lines; a loader that
    judges only new files passes the ranks of all current files.
    """
    pre = _vector_parts(lines)
    judged = pre.join(ranks if ranks is not None else factor_ranks(lines), ["dataset", "side"], "left")
    reason = F.coalesce(
        F.col("pre_reason"),
        F.when(F.size("features") != F.col("rank"), F.lit("bad_vector")),
    )
    return judged.withColumn("reason", reason).drop("pre_reason")


def read_factor_lines(lines: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(factors, rejects): one vector per (dataset, side, id), from the latest delivery holding it."""
    judged = judge_factor_lines(lines)
    if strict:
        judged = fail_on_reject(judged)
    judged = stored(judged)
    valid = judged.where(F.col("reason").isNull())
    one = valid.groupBy("dataset", "side", "id").agg(
        F.max(F.struct("received_at", "file_id", "line_no", "features")).alias("b"))
    factors = one.select("dataset", "side", "id", F.col("b.features").alias("features"))
    rejects = judged.where(F.col("reason").isNotNull()).select("path", "line_no", "value", "reason")
    return factors, rejects
