"""Scalar column expressions shared by the jobs.

All are native Catalyst expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up(c) -> Column:
    """Round to the nearest integer with halves toward +infinity, as a double.

    ``floor(x + 0.5)``: 2.5 gives 3, -2.5 gives -2 and -2.6 gives -3. SQL
    ``round`` would give -3 for -2.5, so it is not used for features.
    """
    return F.floor(_col(c).cast("double") + F.lit(0.5)).cast("double")


def quantize(c, factor: float = 1.0) -> Column:
    """``half_up(c * factor)``."""
    return half_up(_col(c).cast("double") * F.lit(float(factor)))


def scaled_confidence(value, top) -> Column:
    """Integer confidence 0-10 with the best value scoring 10.

    ``floor(value / (top / 10) + 0.5)`` when ``top > 0``, else 0. Negative
    values are not clamped.
    """
    value, top = _col(value).cast("double"), _col(top).cast("double")
    return (
        F.when(top > 0, F.floor(value / (top / F.lit(10.0)) + F.lit(0.5)))
        .otherwise(F.lit(0))
        .cast("int")
    )


def md5_bucket(key, seed: int = 42, buckets: int = 100) -> Column:
    """Reproducible bucket of a key, independent of partitioning.

    The first 8 hexadecimal digits of ``md5('<seed>:' || key)`` read as an
    unsigned integer, modulo ``buckets``.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key)))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


# Plain decimal text: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. No surrounding spaces, no nan or inf.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def decimal_or_null(c) -> Column:
    """Parse text as a finite double; text that is not a plain decimal number
    (empty, nan, inf, padded) or too large for a double gives null."""
    c = _col(c)
    number = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)
