"""Column expressions over factor vectors stored as ``array<double>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Element pattern of a vector printed by Java's Arrays.toString: a finite decimal, optional spaces.
_ELEMENT = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
VECTOR_PATTERN = r"^\[" + _ELEMENT + r"(," + _ELEMENT + r")*\]\z"


def dot(u: Column, v: Column, rank: int | None = None) -> Column:
    """Dot product in double precision; NaN when either vector is missing.

    With a known rank the sum is unrolled into plain arithmetic, which keeps
    it inside whole-stage code generation. Without one, a higher-order
    aggregate handles vectors of any length.
    """
    if rank is not None:
        total = F.lit(0.0)
        for i in range(rank):
            total = total + F.get(u, i) * F.get(v, i)
    else:
        total = F.aggregate(F.zip_with(u, v, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    return F.when(u.isNull() | v.isNull(), F.lit(float("nan"))).otherwise(total)


def squared_norm(u: Column, rank: int | None = None) -> Column:
    """Squared Euclidean norm of a vector, unrolled when the rank is known."""
    if rank is not None:
        total = F.lit(0.0)
        for i in range(rank):
            total = total + F.get(u, i) * F.get(u, i)
        return total
    return F.aggregate(u, F.lit(0.0), lambda acc, x: acc + x * x)


def format_vector_line(id_col: Column, features: Column) -> Column:
    """'id,[f1, f2, ...]' with each value in Java's shortest round-trip notation."""
    return F.concat(id_col.cast("string"), F.lit(","), features.cast("array<double>").cast("string"))


def parse_vector(text: Column) -> Column:
    """'[f1, f2, ...]' to array<double>; null when malformed or not finite."""
    inner = F.regexp_extract(text, r"^\[(.*)\]$", 1)
    values = F.transform(F.split(inner, ","), lambda e: F.trim(e).try_cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.when(text.rlike(VECTOR_PATTERN) & finite, values)
