"""Jobs over landed text files: delivery resolution, readers, projections and ingest."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.functions.vectors import format_vector_line
from factorlab.operators import roc
from factorlab.session import new_output_dir, path_exists
from factorlab.sinks.text import require_new, write_sorted_csv_per_group
from factorlab.sources import readers, tables
from factorlab.sources.landing import landed_lines, latest_deliveries, lines_of_latest
from factorlab.plans.common import write_parquet

LATEST_DELIVERIES_SQL = """
SELECT path, kind, dataset, file_id, received_at, n_deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY received_at DESC, file_id DESC) AS rn,
         count(*) OVER (PARTITION BY path) AS n_deliveries
  FROM landed_files) t
WHERE rn = 1
"""


def _quarantined(spark: SparkSession, valid: DataFrame, rejects: DataFrame, name: str) -> DataFrame:
    """Write the rejected lines to a quarantine folder and return the valid rows."""
    rejects.write.mode("errorifexists").parquet(new_output_dir(spark, f"{name}_quarantine"))
    return valid


def latest_file_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """One row per landed path: its latest delivery and how many times it was delivered."""
    return latest_deliveries(tables.landed_files(spark, base))


def read_triples(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Typed (user, item, rating) rows of the triple files; malformed lines are quarantined, or fail the job when strict."""
    valid, rejects = readers.read_triples(landed_lines(spark, base, ["triples"]), strict)
    return _quarantined(spark, valid, rejects, "triples")


def read_movie_rating_lines(spark: SparkSession, base: str) -> DataFrame:
    """First four fields of each rating line as text; short lines are quarantined."""
    valid, rejects = readers.read_movie_rating_lines(landed_lines(spark, base, ["ratings"]))
    return _quarantined(spark, valid, rejects, "ratings")


def read_association_lines(spark: SparkSession, base: str) -> DataFrame:
    """First six fields of each association line as text; short lines are quarantined."""
    valid, rejects = readers.read_association_lines(landed_lines(spark, base, ["associations"]))
    return _quarantined(spark, valid, rejects, "associations")


def read_association_typed_lines(spark: SparkSession, base: str) -> DataFrame:
    """lncrna, disease and fdr of strictly typed six-field association lines; others are quarantined."""
    valid, rejects = readers.read_association_typed_lines(landed_lines(spark, base, ["associations_typed"]))
    return _quarantined(spark, valid, rejects, "associations_typed")


def read_scored_label_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed (score, label) rows of the score files; headers and malformed lines are quarantined."""
    valid, rejects = readers.read_scored_label_lines(landed_lines(spark, base, ["scores"]))
    return _quarantined(spark, valid, rejects, "scores")


def load_typed_rating_files(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Strict '::' rating files: typed table and rejected lines both written; returns the typed table."""
    valid, rejects = readers.load_typed_rating_files(landed_lines(spark, base, ["ratings_dat"]), strict)
    out = new_output_dir(spark, "ratings_dat")
    rejects.write.mode("errorifexists").parquet(f"{out}/rejected")
    return write_parquet(valid, f"{out}/typed")


def factor_lines(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(factors, rejects) of the exported factor files of every dataset."""
    return readers.read_factor_lines(landed_lines(spark, base, list(readers.FEATURE_KINDS)))


def read_factor_lines(spark: SparkSession, base: str) -> DataFrame:
    """Exported factor vectors per dataset, side and id; malformed or cut-off lines are quarantined."""
    factors, rejects = factor_lines(spark, base)
    return _quarantined(spark, factors, rejects, "factor_lines")


def format_factor_lines(spark: SparkSession, base: str) -> DataFrame:
    """Render the exported vectors back to 'id,[f1, f2, ...]' lines, losslessly."""
    factors, _ = factor_lines(spark, base)
    return factors.select("dataset", "side", "id", format_vector_line(F.col("id"), F.col("features")).alias("line"))


def project_movie_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Rating text fields typed: int ids and the rating with fractions kept; rows are never dropped."""
    valid, _ = readers.read_movie_rating_lines(landed_lines(spark, base, ["ratings"]))
    return readers.project_movie_ratings(valid)


def project_movie_ratings_truncated(spark: SparkSession, base: str) -> DataFrame:
    """Rating fields typed with the rating truncated toward zero ('3.5' gives 3), as whole-star experiments use them."""
    valid, _ = readers.read_movie_rating_lines(landed_lines(spark, base, ["ratings"]))
    return readers.project_movie_ratings(valid, truncate=True)


def project_associations(spark: SparkSession, base: str) -> DataFrame:
    """Association text fields typed: int ids and a float fdr; rows are never dropped."""
    valid, _ = readers.read_association_lines(landed_lines(spark, base, ["associations"]))
    return readers.project_associations(valid)


def _loadable(spark: SparkSession, base: str, layout: readers.Layout, quarantine: str | None) -> DataFrame:
    """Valid lines of one kind as a loader judges them; rejects written to ``quarantine`` when given."""
    judged = readers.stored(readers.judge(landed_lines(spark, base, [layout.kind]), layout, full=True))
    if quarantine:
        judged.where(F.col("reason").isNotNull()).select("path", "line_no", "value", "reason") \
            .write.mode("errorifexists").parquet(quarantine)
    return judged.where(F.col("reason").isNull())


def typed_movie_ratings(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Rating lines typed with fractions kept; lines lacking an id or a rating left out (and quarantined)."""
    return readers.project_movie_ratings(_loadable(spark, base, readers.RATINGS, quarantine))


def typed_associations(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Association lines typed; lines lacking an id or fdr left out (and quarantined)."""
    return readers.project_associations(_loadable(spark, base, readers.ASSOCIATIONS, quarantine))


def judged_lines(lines: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """Every line judged by its kind's loader: path, kind, dataset, file_id, line_no, value, reason.

    The judgement is stored (memory, spilling to disk) so that filters on
    ``reason`` read the stored column instead of re-parsing each line.
    """
    cols = ["path", "kind", "dataset", "file_id", "line_no", "value"]
    delimited = readers.judge_delimited(lines.where(F.col("kind").isin(*readers.LAYOUTS)).select(*cols))
    vectors = readers.judge_factor_lines(lines.where(F.col("kind").isin(*readers.FEATURE_KINDS)), ranks)
    return readers.stored(delimited.unionByName(vectors.select(*cols, "reason")))


def line_rejects_by_reason(spark: SparkSession, base: str) -> DataFrame:
    """Failing lines per kind and first failing reason, with the number of paths holding them."""
    judged = judged_lines(landed_lines(spark, base))
    failing = F.col("reason").isNotNull()
    # Conditional counts, filtered after aggregation, keep the parsing
    # expressions in one projection instead of copying them into a filter.
    counts = judged.groupBy("kind", "reason").agg(
        F.count(F.when(failing, 1)).alias("n_lines"),
        F.count_distinct(F.when(failing, F.col("path"))).alias("n_paths"))
    return counts.where(F.col("n_lines") > 0)


def _typed_valid(lines: DataFrame, kind: str, ranks: DataFrame | None = None) -> DataFrame:
    """Valid lines of one kind in their typed table layout, with path, file_id and line_no."""
    if kind in readers.FEATURE_KINDS:
        j = readers.stored(readers.judge_factor_lines(lines.where(F.col("kind") == kind), ranks))
        return j.where(F.col("reason").isNull()).select("path", "file_id", "line_no", "dataset", "side", "id",
                                                        "features")
    lay = readers.LAYOUTS[kind]
    j = readers.stored(readers.judge(lines.where(F.col("kind") == kind), lay, full=True)).where(
        F.col("reason").isNull())
    if kind == "ratings":
        return readers.project_movie_ratings(j, keep=("file_id",))
    if kind == "associations":
        return readers.project_associations(j, keep=("file_id",))
    keep = ["lncrna", "disease", "fdr"] if kind == "associations_typed" else [n for n, _ in lay.fields]
    return j.select("path", "file_id", "line_no", *keep)


ALL_KINDS = list(readers.LAYOUTS) + list(readers.FEATURE_KINDS)


def ingest(spark: SparkSession, landed: DataFrame, lines: DataFrame, warehouse: str) -> DataFrame:
    """Load newly landed files into one typed table per kind; restartable and idempotent.

    Layout under ``warehouse``: ``typed/<kind>/run=<id>``, ``quarantine/run=<id>``
    and ``load_log``. A run writes its typed rows and rejects into folders of
    its own and appends to the load log last; the log is the commit. Rows of
    a run that stopped before its log entry are never visible (see
    ``loaded_rows``), and a rerun loads those paths again into a new run
    folder, so each valid line is visible exactly once. Paths whose latest
    delivery is already in the log are skipped, so a rerun on unchanged
    input writes nothing.

    Returns the load log: one row per loaded path with its line counts.
    """
    log_path = f"{warehouse}/load_log"
    files = latest_deliveries(landed)
    if path_exists(spark, log_path):
        done = spark.read.parquet(log_path).select("path", "file_id")
        files = files.join(done, ["path", "file_id"], "left_anti")
    files = files.select("path", "kind", "dataset", "file_id", "received_at")
    if files.isEmpty():
        return load_log(spark, warehouse)
    run = uuid.uuid4().hex[:12]
    # Lines of the new deliveries feed one typed table per kind and the counts; read them once.
    todo = readers.stored(lines.join(files.select("file_id", "path", "kind", "dataset", "received_at"), "file_id"))
    # Factor lines are checked against the rank of all current files of their model, not only new ones.
    ranks = readers.factor_ranks(lines_of_latest(landed, lines, list(readers.FEATURE_KINDS))).checkpoint(eager=True)

    def write_kind(kind: str) -> None:
        _typed_valid(todo, kind, ranks).write.mode("errorifexists").parquet(f"{warehouse}/typed/{kind}/run={run}")

    # The typed tables are independent jobs; submit them from a few driver threads.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write_kind, ALL_KINDS))
    judged = judged_lines(todo, ranks)
    judged.where(F.col("reason").isNotNull()).select("path", "file_id", "line_no", "kind", "value", "reason") \
        .write.mode("errorifexists").parquet(f"{warehouse}/quarantine/run={run}")
    counts = judged.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"))
    zero = F.lit(0).cast("bigint")
    summary = files.join(counts, "path", "left").select(
        "path", "kind", "dataset", "file_id",
        F.coalesce("n_lines", zero).alias("n_lines"), F.coalesce("n_valid", zero).alias("n_valid"),
        (F.coalesce("n_lines", zero) - F.coalesce("n_valid", zero)).alias("n_rejected"),
        F.lit(run).alias("run"), F.col("received_at"),
    )
    summary.write.mode("append").parquet(log_path)
    return load_log(spark, warehouse)


def load_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """The committed load of each path: its latest logged delivery and line counts."""
    log = spark.read.parquet(f"{warehouse}/load_log")
    best = log.groupBy("path").agg(F.max(F.struct("received_at", "file_id", "kind", "dataset", "n_lines",
                                                    "n_valid", "n_rejected", "run")).alias("b"))
    return best.select("path", "b.kind", "b.dataset", "b.file_id", "b.n_lines", "b.n_valid", "b.n_rejected",
                       "b.run")


def loaded_rows(spark: SparkSession, warehouse: str, kind: str) -> DataFrame:
    """Visible rows of a typed table: those of committed runs for each path's current delivery."""
    rows = spark.read.parquet(f"{warehouse}/typed/{kind}")
    current = load_log(spark, warehouse).select("path", "file_id", "run")
    return rows.join(current, ["path", "file_id", "run"], "left_semi").drop("run")


def landed_file_ingest(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Ingest the landing area of a dataset folder into a fresh warehouse; one row per path."""
    target = warehouse or new_output_dir(spark, "landing_warehouse")
    log = ingest(spark, tables.landed_files(spark, base), tables.text_lines(spark, base), target)
    return log.drop("run")


def roc_curve_from_score_files(spark: SparkSession, base: str, higher_is_positive: bool = True,
                               out: str | None = None) -> DataFrame:
    """Exact ROC curve and AUC of each score file; each curve written as CSV (fpr, tpr)."""
    valid, _ = readers.read_scored_label_lines(landed_lines(spark, base, ["scores"]))
    pts = roc.roc_points(valid, ["path"], "score", "label", higher_is_positive)
    a = roc.auc_from_points(pts.where(F.col("threshold").isNotNull()), ["path"]).select("path", "auc")
    curve = pts.join(a, "path").select("path", "threshold", "tp", "fp", "fpr", "tpr", "auc")
    target = out or new_output_dir(spark, "roc_curves")
    require_new(spark, target)
    stored = write_parquet(curve, f"{target}/points")
    write_sorted_csv_per_group(stored.where(F.col("fpr").isNotNull() & F.col("tpr").isNotNull())
                               .select("path", "fpr", "tpr"), "path", ["fpr", "tpr"], f"{target}/csv")
    return stored

