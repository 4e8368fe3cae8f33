"""Reproducible pair hashing for holdout splits.

A pair's bucket depends only on the seed and the two ids, so a split is the
same on any cluster, partitioning and row order, and every copy of a pair
lands on the same side. It is a plain projection: no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10000


def pair_bucket(id1: Column | str, id2: Column | str, seed: int = 1234) -> Column:
    """Bucket in [0, 10000): the first 8 hex digits of md5('seed:id1:id2'), unsigned, modulo 10000."""
    text = F.concat_ws(":", F.lit(str(seed)), F.col(id1).cast("string") if isinstance(id1, str) else id1.cast("string"),
                       F.col(id2).cast("string") if isinstance(id2, str) else id2.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(BUCKETS)).cast("int")


def test_threshold(test_fraction: float) -> int:
    """Smallest bucket of the test side: buckets at or above it are held out."""
    return BUCKETS - int(round(BUCKETS * test_fraction))
