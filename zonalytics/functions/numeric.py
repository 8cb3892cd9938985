"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, places: int) -> Column:
    """Round like NumPy: scale, round half to even on the double, scale back.

    Spark's ``round``/``bround`` work on the decimal text of the double and
    turn 1.015 into 1.02; the analysis rounds the binary value (1.01).
    """
    c = F.col(col) if isinstance(col, str) else col
    factor = float(10 ** places)
    return F.rint(c * F.lit(factor)) / F.lit(factor)
