"""Exact quantiles of several columns at once, by distributed rank selection.

No task and no driver ever holds a column. As long as many values may be the
wanted one, a round narrows them down: one sketch per column brings back
approximate quantiles on both sides of every wanted rank, and exact counts of
the values below them tell between which two the rank lies. Each round leaves
a few ten-thousandths of the values; the last ones are read and counted off.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rank error of the approximate quantiles of a round: one in so many values.
ACCURACY = 10_000
# This many values, at most, are read to find the ranks among them.
FEW = 1 << 14


def _inside(column: str, low: float | None, high: float | None) -> Column:
    """The column's values from ``low`` to ``high``, both included; None is no bound."""
    test = F.lit(True)
    if low is not None:
        test = test & (F.col(column) >= low)
    if high is not None:
        test = test & (F.col(column) <= high)
    return F.when(test, F.col(column))


def values_at_ranks(numbers: DataFrame, ranks: Sequence[tuple[str, int]], sizes: dict[str, int]) -> dict:
    """The value at each (column, 0-based rank) of double columns without NaN.

    ``sizes`` holds the number of non-null values of each column.
    """
    found: dict[tuple[str, int], float] = {}
    # Ranks by where they lie: column, least and greatest value, number of values below, number inside.
    spans = {}
    for c, r in ranks:
        spans.setdefault((c, None, None, 0, sizes[c]), []).append(r)
    while spans:
        few = {span: wanted for span, wanted in spans.items() if span[4] <= FEW}
        many = {span: wanted for span, wanted in spans.items() if span[4] > FEW}
        spans = {}
        if few:
            read = numbers.agg(*[F.sort_array(F.collect_list(_inside(*span[:3]))) for span in few]).first()
            for ((c, _, _, below, _), wanted), values in zip(few.items(), read):
                found |= {(c, r): values[r - below] for r in wanted}
        if not many:
            continue
        near = [[min(max((r - below + 0.5) / n + step / ACCURACY, 0.0), 1.0) for r in wanted for step in (-2, 2)]
                for (_, _, _, below, n), wanted in many.items()]
        sketches = [F.percentile_approx(_inside(*span[:3]), at, ACCURACY) for span, at in zip(many, near)]
        probed = [sorted(set(values)) for values in numbers.agg(*sketches).first()]
        counts = iter(numbers.agg(*[
            F.count_if(test) for (c, *_), values in zip(many, probed) for v in values
            for test in (F.col(c) < v, F.col(c) <= v)
        ]).first())
        for ((c, low, high, below, n), wanted), values in zip(many.items(), probed):
            less, up_to = zip(*[(next(counts), next(counts)) for _ in values])
            for r in wanted:
                at = next((i for i, most in enumerate(up_to) if r < most), len(values))
                if at < len(values) and less[at] <= r:
                    found[c, r] = values[at]
                    continue
                # Between two probes, which are ruled out themselves.
                first = math.nextafter(values[at - 1], math.inf) if at else low
                last = math.nextafter(values[at], -math.inf) if at < len(values) else high
                start, end = up_to[at - 1] if at else below, less[at] if at < len(values) else below + n
                spans.setdefault((c, first, last, start, end - start), []).append(r)
    return found


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list]:
    """Quantiles of each column, interpolated at position p * (n - 1).

    Nulls are left out, NaN counts as larger than every number. A column
    without values has null quantiles.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    counted = values.agg(*[F.count(c) for c in columns], *[F.count(F.when(~F.isnan(c), F.col(c))) for c in columns]).first()
    present, sizes = (dict(zip(columns, part)) for part in (counted[: len(columns)], counted[len(columns):]))
    places = {c: [p * (present[c] - 1) for p in probs] for c in columns}
    ranks = {(c, r) for c in columns for at in places[c] for r in (math.floor(at), math.ceil(at)) if 0 <= r < sizes[c]}
    numbers = values.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) for c in columns])
    found = values_at_ranks(numbers, sorted(ranks), sizes)

    def quantile(c: str, at: float) -> float | None:
        if not present[c]:
            return None
        lower, higher = math.floor(at), math.ceil(at)
        a, b = (found.get((c, r), math.nan) for r in (lower, higher))
        return a if a == b else (higher - at) * a + (at - lower) * b

    return {c: [quantile(c, at) for at in places[c]] for c in columns}
