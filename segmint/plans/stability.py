"""Whether segments depend on which customers they were fitted on."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.operators import kmeans as km
from segmint.operators.features import SCALED
from segmint.plans.segmentation import row_order, segment

STABILITY_SCHEMA = "half int, fitted_rows bigint, rows bigint, unchanged bigint, share double"


def most_agreeing(counts: dict[tuple[int, int], int], k: int) -> int:
    """Rows that keep their segment when the numbers of two clusterings are paired to agree most."""
    return max(sum(counts.get((i, j), 0) for i, j in enumerate(other)) for other in permutations(range(k)))


def segment_stability(customers: DataFrame, k: int = km.DEFAULT_K) -> DataFrame:
    """Fit each half of the customers alone and count who stays in their segment.

    A customer's half comes from a hash of the id, so it does not depend on
    row order. Only k * k counts per half return to the driver.
    """
    seg = segment(customers, k=k)
    order = row_order(seg.scaled)
    half = F.conv(F.right(F.md5(F.coalesce("customerid", F.lit(""))), F.lit(1)), 16, 10).cast("int") % 2
    out = []
    for number in (0, 1):
        points = seg.scaled.where(half == number)
        fitted = points.count()
        if not fitted:
            continue
        fit = km.deterministic_kmeans(points, k, order, SCALED)
        both = fit.assign(seg.scored, cluster="other", distance=None).groupBy("cluster", "other").count().collect()
        rows = sum(r["count"] for r in both)
        unchanged = most_agreeing({(r["cluster"], r["other"]): r["count"] for r in both}, k)
        out.append((number, fitted, rows, unchanged, unchanged / rows))
    seg.release()
    return customers.sparkSession.createDataFrame(out, STABILITY_SCHEMA)
