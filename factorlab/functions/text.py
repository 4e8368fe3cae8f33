"""Column expressions for parsing delimited text lines.

Everything here builds JVM-side Catalyst expressions, so parsing stays inside
whole-stage code generation and runs in parallel on every partition of the
input lines. No Python code runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MAX = 2147483647

# A signed run of ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A finite decimal in plain or exponent notation: '4', '3.5', '.5', '3.', '1e0', '1.5E-7'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return, as left by files with CRLF endings."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column, sep: str | Column) -> Column:
    """Split a line on a separator and drop trailing empty fields.

    ``sep`` is a literal separator, or a column holding an already escaped
    pattern. This follows the usual ``String.split`` convention of delimited
    exports: ``'1,10,3.5,'`` has three fields, not four, and a line of
    separators only has none. Empty fields in the middle are kept. Trailing
    separators are cut with a regular expression before splitting, so the
    whole expression is generated code and shared subexpressions are
    evaluated once per row.
    """
    pattern = F.lit(re.escape(sep)) if isinstance(sep, str) else sep
    trimmed = F.regexp_replace(line, F.concat(F.lit("(?:"), pattern, F.lit(r")+\z")), F.lit(""))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, pattern, -1))


def field(fields: Column, i: int) -> Column:
    """The i-th field (0-based) of a split line, or null when the line is shorter."""
    return F.get(fields, i)


def is_int_text(text: Column) -> Column:
    """True when text, spaces around it ignored, is an integer of ASCII digits."""
    return F.coalesce(F.trim(text).rlike(INTEGER_PATTERN), F.lit(False))


def parse_int32(text: Column) -> Column:
    """Integer that fits in 32 bits, spaces around it ignored; else null."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_int64(text: Column) -> Column:
    """Integer that fits in 64 bits, spaces around it ignored; else null."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_decimal(text: Column, type_name: str = "double") -> Column:
    """Finite decimal (exponent allowed), spaces around it ignored; else null.

    A decimal comma such as ``'0,82'``, ``'NA'``, ``'NaN'`` and values that
    overflow to infinity all give null.
    """
    t = F.trim(text)
    v = t.try_cast(type_name)
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(t.rlike(DECIMAL_PATTERN) & finite, v)


def int_check(text: Column, bits: int = 32) -> Column:
    """Failure reason of an integer field: null when valid, else a reason string.

    'out_of_range' is a well-formed integer that does not fit; 'bad_number' is
    any other text.
    """
    parsed = parse_int32(text) if bits == 32 else parse_int64(text)
    return (
        F.when(parsed.isNotNull(), F.lit(None).cast("string"))
        .when(is_int_text(text), F.lit("out_of_range"))
        .otherwise(F.lit("bad_number"))
    )
