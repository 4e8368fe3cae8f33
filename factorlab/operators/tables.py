"""Small table operations shared by the jobs: SQL over a view, previews, labels, text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def query(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Register ``df`` as a temporary view (replacing an earlier one) and run ``sql`` over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first n rows in key order: a bounded top-n, repeatable when the keys are unique."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def attach_labels(scored: DataFrame, truth: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Pair each scored row with its true label by key (never by row position).

    ``truth`` must hold one row per key; rows without a label are left out.
    """
    return scored.join(truth.select(*keys, label).where(F.col(label).isNotNull()), keys, "inner")


def as_text(col: str) -> F.Column:
    """A column as text that reads back to the same value ('NaN' for NaN, Java's double notation); '' for null."""
    return F.coalesce(F.col(col).cast("string"), F.lit(""))
