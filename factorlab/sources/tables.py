"""Named Parquet tables of a dataset folder.

Each table is one Parquet file or folder, ``<base>/<name>.parquet``. Reads are
lazy, so later filters and projections reach the scan (pushed filters,
pruned columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MOVIE_RATINGS = "movie_ratings"
LNC_DISEASE = "lnc_disease"
EVAL_RUNS = "eval_runs"
ROC_SCORES = "roc_scores"
LANDED_FILES = "landed_files"
TEXT_LINES = "text_lines"


def table_path(base: str, name: str) -> str:
    """Path of a named table in a dataset folder."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a named table of a dataset folder."""
    return spark.read.parquet(table_path(base, name))


def stream(spark: SparkSession, base: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A named table as a stream of its files, oldest first; by default each batch takes all new files."""
    path = table_path(base, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, the path may name a single file as well as a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def movie_ratings(spark: SparkSession, base: str) -> DataFrame:
    """The rating feed."""
    return read_table(spark, base, MOVIE_RATINGS)


def lnc_disease(spark: SparkSession, base: str) -> DataFrame:
    """The association loads."""
    return read_table(spark, base, LNC_DISEASE)


def eval_runs(spark: SparkSession, base: str) -> DataFrame:
    """The registry of evaluation runs."""
    return read_table(spark, base, EVAL_RUNS)


def roc_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scored test items of the evaluation runs."""
    return read_table(spark, base, ROC_SCORES)


def landed_files(spark: SparkSession, base: str) -> DataFrame:
    """The manifest of landed files."""
    return read_table(spark, base, LANDED_FILES)


def text_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every line of every landed file."""
    return read_table(spark, base, TEXT_LINES)
