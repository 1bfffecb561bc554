"""Sums of doubles that do not depend on the order of the rows.

Adding up doubles rounds after every step, so another partitioning gives
another sum. Here each value is cut into two whole numbers, whose sums are
exact in any order: the value in units of 2**-26, and the rest in units of
2**-52. Values should lie around 1 in size: with a mean size of 1, some
10**11 of them fit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = 2.0**26


def exact_sum(x: Column) -> Column:
    """A struct of both sums of ``x``; NaN and infinite values are left out."""
    high = F.rint(x * UNIT)
    rest = F.rint((x * UNIT - high) * UNIT)
    return F.struct(F.sum(high.try_cast("bigint")).alias("high"), F.sum(rest.try_cast("bigint")).alias("rest"))


def total(parts) -> float:
    """The double nearest to the exact sum."""
    return ((parts["high"] or 0) * 2**26 + (parts["rest"] or 0)) / 2**52


def exact_moments(df: DataFrame, columns) -> list[tuple[float | None, float]]:
    """Mean and sample standard deviation of each column, the same for any order of the rows.

    Values are measured from the smallest one, in a power of two near their
    range. A column with infinite values has no numbers as mean and deviation.
    """
    first = df.agg(*[F.struct(F.count(c).alias("n"), F.min(c).alias("least"), F.max(c).alias("most")) for c in columns]).first()
    spans = [r["most"] - r["least"] if r["n"] else 0.0 for r in first]
    units = [2.0 ** math.frexp(span)[1] if span and math.isfinite(span) else 1.0 for span in spans]
    sums = df.agg(*[exact_sum((F.col(c) - r["least"]) / unit) for c, r, unit in zip(columns, first, units)]).first()
    means = [r["least"] + total(s) * unit / r["n"] if r["n"] else None for s, r, unit in zip(sums, first, units)]
    apart = [(F.col(c) - F.lit(mean)) / unit for c, mean, unit in zip(columns, means, units)]
    squares = df.agg(*[exact_sum(x * x) for x in apart]).first()
    deviations = [math.sqrt(total(s) / (r["n"] - 1)) * unit if r["n"] > 1 else 0.0 for s, r, unit in zip(squares, first, units)]
    finite = [math.isfinite(span) for span in spans]
    return [(mean, deviation) if known else (math.nan, math.nan) for mean, deviation, known in zip(means, deviations, finite)]
