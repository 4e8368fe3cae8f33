"""Row handling that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_records(df: DataFrame) -> DataFrame:
    """The table with each row packed into the one struct column ``record``."""
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("record"))


def field(name: str) -> Column:
    """A field of ``record``."""
    return F.col("record").getField(name)


def text_of(name: str) -> Column:
    """A text field of ``record``; null counts as empty."""
    return F.coalesce(field(name).cast("string"), F.lit(""))


def about(df: DataFrame, most: int, *key: str) -> DataFrame:
    """All rows if there are at most ``most``, else about that many, drawn by a hash of the key."""
    rows = df.count()
    if rows <= most:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit(most), *key), F.lit(1 << 30)) < F.lit(int(most / rows * (1 << 30))))
