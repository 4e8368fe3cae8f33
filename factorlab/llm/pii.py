"""Personal data in texts: fixed rules, plus candidates judged by boosted trees.

Generators with high recall propose spans, which may overlap: every match of a
rule, and narrower readings that the rules' leftmost matches swallow, such as
two card numbers side by side. Gradient-boosted trees score each proposal from
its format and the characters around it, and a threshold per kind, set on
proposals kept out of the fit, selects those to redact. Matches that pass their
rule are always kept.

No labelled spans exist, so the trees learn from the rules' own checks (digit
counts, check digit, number ranges) on all texts of the corpus. All work,
scoring included, is column expressions: the trees become CASE expressions
inside the text's row, so spans are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, field as attribute

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlab.llm.rows import as_records, text_of
from factorlab.plans.common import write_result

KINDS = ("email", "ip", "card", "phone")
# Each rule matches from the start of a run or the end of the last match, so long runs are read once.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Narrower readings: a whole run of digits or four groups of four; an address of short parts; one phone number.
NARROW = {
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])",
    "phone": r"\+[0-9]{1,3}[\x20-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20-]?[0-9]{3,4}[\x20-]?[0-9]{3,4}(?![0-9])",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
PRECISION = 0.98
SPAN = "struct<kind:string,start:int,end:int,valid:boolean,features:array<double>>"


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as one SQL expression over the array ``x.features``, and the least score by kind."""

    margin: str = "0D"
    thresholds: dict[str, float] = attribute(default_factory=dict)


def check_digit_passes(digits: str) -> str:
    """SQL: whether a string of at most 19 digits passes the Luhn check."""
    padded = f"lpad({digits}, 19, '0')"
    doubled = f"translate({padded}, '0123456789', '0246813579')"
    places = [f"int(substr({doubled if i % 2 == 0 else padded}, {i}, 1))" for i in range(1, 20)]
    return f"({' + '.join(places)}) % 10 = 0"


def passes(kind: str, match: str) -> str:
    """SQL: whether a match passes its kind's check."""
    digits = f"regexp_replace({match}, '[^0-9]', '')"
    return {
        "email": "true",
        "ip": f"{match} rlike r'^{BYTE}(?:\\.{BYTE}){{3}}$'",
        "card": f"length({digits}) between 13 and 19 and {check_digit_passes(digits)}",
        "phone": f"length({digits}) between 9 and 15",
    }[kind]


# What a format check adds to the features: whether the check digit is right, and the largest part of an address.
CHECKED = {
    "card": "int(" + check_digit_passes("left(regexp_replace({m}, '[^0-9]', ''), 19)") + ")",
    "ip": r"array_max(transform(split({m}, '[.]'), v -> double(v)))",
}


def spans(kind: str, pattern: str, text: str = "text") -> str:
    """SQL: all matches of a pattern with their places in code points, check result and features.

    The pieces between matches give the places: a match begins where the pieces
    and matches before it end.
    """
    match = "m.match"
    before, after = "right(m.piece, 1)", "left(m.next, 1)"
    features = [
        f"{KINDS.index(kind)}", f"length({match})", f"length(regexp_replace({match}, '[^0-9]', ''))",
        f"length(regexp_replace({match}, '[0-9A-Za-z]', ''))", CHECKED.get(kind, "0").format(m=match),
        f"int({before} rlike '[0-9A-Za-z]')", f"int({after} rlike '[0-9A-Za-z]')",
        f"int({before} in ('', ' ', '\\n'))", f"int({after} in ('', ' ', '\\n', '.', ','))",
    ]
    pieces, matches = f"split({text}, r'{pattern}', -1)", f"regexp_extract_all({text}, r'{pattern}', 0)"
    parts = f"transform({matches}, (v, i) -> struct(v as match, p[i] as piece, p[i + 1] as next))"
    # The inner transform over one element names the pieces, so that the text is split once.
    zipped = f"flatten(transform(array({pieces}), p -> {parts}))"
    span = (f"struct('{kind}' as kind, a.at + length(m.piece) as start, "
            f"a.at + length(m.piece) + length({match}) as end, {passes(kind, match)} as valid, "
            f"array({', '.join(f'double({f})' for f in features)}) as features)")
    return (f"aggregate({zipped}, struct(0 as at, cast(array() as array<{SPAN}>) as found), "
            f"(a, m) -> struct(a.at + length(m.piece) + length({match}) as at, array_append(a.found, {span}) as found), "
            f"a -> a.found)")


def none() -> Column:
    return F.expr(f"cast(array() as array<{SPAN}>)")


def propose(texts: DataFrame) -> DataFrame:
    """Adds base (matches that pass their rule) and proposed (all proposals) for the column text."""
    marked = {"email": F.col("text").contains("@"), "phone": F.col("text").contains("+")}
    found = {k: F.when(marked.get(k, F.lit(True)), F.expr(spans(k, RULES[k]))).otherwise(none()) for k in KINDS}
    narrow = [F.expr(spans(k, p)) for k, p in NARROW.items()]
    has_any = F.col("text").rlike("[0-9@]")
    return (
        texts.withColumn("ruled", F.when(has_any, F.concat(*found.values())).otherwise(none()))
        .withColumn("proposed", F.when(has_any, F.concat("ruled", *narrow)).otherwise(none()))
        .withColumn("base", F.expr("filter(ruled, x -> x.valid)")).drop("ruled")
    )


def tree_sql(node) -> str:
    """One regression tree as a CASE expression."""
    if node.subtreeDepth() == 0:
        return f"{node.prediction()!r}D"
    split = node.split()
    return (f"CASE WHEN x.features[{split.featureIndex()}] <= {split.threshold()!r}D "
            f"THEN {tree_sql(node.leftChild())} ELSE {tree_sql(node.rightChild())} END")


def fit(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Fit trees on the proposals of all texts, and set thresholds on a quarter of them kept out of the fit.

    Equal proposals count as one row with a weight, so the fit's table grows with
    the formats found, not with the texts. Without proposals of both outcomes
    there is nothing to learn; the model then adds no span.
    """
    texts = as_records(docs).select(text_of(text_col).alias("text")).where(F.col("text").rlike("[0-9@]"))
    held = F.pmod(F.xxhash64("draw", "x.start"), F.lit(4)) == 0
    found = propose(texts).select(F.xxhash64("text").alias("draw"), F.explode("proposed").alias("x")).groupBy(
        F.col("x.kind").alias("kind"), F.col("x.valid").cast("double").alias("label"),
        F.col("x.features").alias("features"), held.alias("held"))
    rows = write_result(docs.sparkSession, found.agg(F.count("*").cast("double").alias("weight")), "span-proposals")
    used = rows.where("not held")
    if used.select("label").distinct().count() < 2:
        return SpanModel()
    train = used.select("label", "weight", array_to_vector("features").alias("features"))
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=5, weightCol="weight").fit(train)
    trees = zip(model.treeWeights, model.trees)
    margin = " + ".join(f"{w!r}D * ({tree_sql(t._call_java('rootNode'))})" for w, t in trees)
    levels = (
        rows.where("held").select("kind", "label", "weight", F.struct("features").alias("x"))
        .selectExpr("kind", "label * weight as valid", "weight", f"{margin} as score")
        .groupBy("kind", "score").agg(F.sum("valid").alias("valid"), F.sum("weight").alias("weight"))
    )
    # The least score at which this and all better proposals reach the precision, ties included.
    better = Window.partitionBy("kind").orderBy(F.desc("score"))
    good = levels.select("kind", "score", (F.sum("valid").over(better) >= PRECISION * F.sum("weight").over(better)).alias("good"))
    least = good.where("good").groupBy("kind").agg(F.min("score").alias("score")).orderBy("kind").collect()
    return SpanModel(margin, {r["kind"]: r["score"] for r in least})


def find(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Each row with its spans: record, base and spans, arrays of (kind, start, end).

    Places count code points from 0; the end is exclusive. Spans are ordered by
    kind (email, ip, card, phone), then start. Added spans don't overlap rule
    matches of their kind. Null and empty texts have none.
    """
    order = "CASE kind WHEN 'email' THEN 0 WHEN 'ip' THEN 1 WHEN 'card' THEN 2 ELSE 3 END"
    limit = " ".join(f"WHEN '{k}' THEN {v!r}D" for k, v in model.thresholds.items())
    chosen = f"({model.margin}) >= CASE x.kind {limit} END" if limit else "false"
    clear = "not exists(base, b -> b.kind = x.kind and b.start < x.end and x.start < b.end)"
    plain = "x -> struct({} as place, x.kind as kind, x.start as start, x.end as end)".format(
        order.replace("CASE kind", "CASE x.kind"))
    cut = "transform(array_sort(array_distinct(transform({}, " + plain + "))), x -> struct(x.kind, x.start, x.end))"
    rows = propose(as_records(docs).withColumn("text", text_of(text_col)))
    return (
        rows.withColumn("added", F.expr(f"filter(proposed, x -> {chosen} and {clear})"))
        .select("record", F.expr(cut.format("base")).alias("base"),
                F.expr(cut.format("concat(base, added)")).alias("spans"))
    )


def redact(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(a: Column, s: Column) -> Column:
        grown = F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("["), s["kind"], F.lit("]"))
        inside = s["start"] < a["at"]
        return F.struct(F.when(inside, a["at"]).otherwise(s["end"]).alias("at"),
                        F.when(inside, a["out"]).otherwise(grown).alias("out"))

    return F.aggregate(ordered, start, step, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
