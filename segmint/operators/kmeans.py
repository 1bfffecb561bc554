"""k-means: a deterministic Lloyd variant, Spark ML's k-means, silhouette.

Deterministic mode
    Starting centres are the first k distinct points in a given row order.
    Each round assigns rows to the nearest centre (ties to the smaller
    number) and moves each centre to the mean of its rows; a centre without
    rows stays. It stops when a round changes no assignment, or after
    ``max_iter`` rounds. Centres enter the plan as k literal structs, so a
    round is one projection plus a k-group partial aggregation: only k rows
    per task are shuffled, and only k rows come back to the driver. Sums are
    exact, so the result does not depend on partitioning or row order, and
    equal sizes and sums tell that no assignment changed.

Silhouette
    Closed form with squared Euclidean distance: per cluster c keep n_c,
    the vector sum S_c and the sum of squared norms P_c. The mean squared
    distance of x to cluster c is |x|^2 - 2 x.S_c/n_c + P_c/n_c, which gives
    every row's a and b in one pass without pairing rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.functions.columns import nearest_centre
from segmint.operators.exact_sums import exact_sum, total

MAX_ITER = 20
DEFAULT_K = 4
SEED = 42
TOL = 1e-4


@dataclass(frozen=True)
class ClusterStats:
    """Per-cluster sums over the final assignment."""

    size: int
    sums: tuple
    sq_norm: float
    cost: float


@dataclass
class KMeansFit:
    """Fitted centres and the statistics of the final assignment."""

    k: int
    point_cols: tuple
    centres: list  # list of (cluster, coords)
    iterations: int
    stats: dict = field(default_factory=dict)  # cluster -> ClusterStats (sizes > 0 only)

    def nearest(self) -> Column:
        return nearest_centre([F.col(c) for c in self.point_cols], self.centres)

    def assign(self, df: DataFrame, cluster: str = "cluster", distance: str | None = "distance") -> DataFrame:
        """Add the nearest-centre number (and its Euclidean distance)."""
        n = self.nearest()
        cols = {cluster: n.getField("cluster")}
        if distance:
            cols[distance] = F.sqrt(n.getField("d2"))
        return df.withColumns(cols)

    @property
    def sizes(self) -> dict:
        return {c: s.size for c, s in self.stats.items()}

    @property
    def cost(self) -> float:
        return float(sum(s.cost for s in self.stats.values()))

    @property
    def non_empty(self) -> int:
        return sum(1 for s in self.stats.values() if s.size > 0)


def first_distinct_points(df: DataFrame, k: int, order_cols: Sequence[str],
                          point_cols: Sequence[str]) -> list[tuple]:
    """The first k distinct points of ``df`` in the order of ``order_cols``.

    Takes the first k rows (a top-k in each task, not a full sort) among
    those whose point is not found yet. That finds all points at once unless
    some repeat, and at least one more each time, so it takes k passes at most.
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    found: list[tuple] = []
    left = df.select(*order_cols, *point_cols)
    while len(found) < k:
        rows = left.orderBy(*order).limit(k).collect()
        points = list(dict.fromkeys(tuple(float(r[c]) for c in point_cols) for r in rows))
        # A repeat hides later points only beyond the last row read, so these are in order.
        found += points[: k - len(found)]
        if len(rows) < k:
            break
        for point in points:
            same = [F.col(c) == F.lit(v) for c, v in zip(point_cols, point)]
            left = left.where(~reduce(and_, same))
    return found


def _round_aggs(point_cols, d2: Column):
    sq = None
    for c in point_cols:
        t = F.col(c) * F.col(c)
        sq = t if sq is None else sq + t
    return [
        F.count(F.lit(1)).alias("n"),
        *[exact_sum(F.col(c)).alias(f"sum_{i}") for i, c in enumerate(point_cols)],
        F.sum(sq).alias("sq"),
        F.sum(d2).alias("cost"),
    ]


def _collect_stats(rows, dims) -> dict:
    return {
        int(r["c"]): ClusterStats(int(r["n"]), tuple(total(r[f"sum_{i}"]) for i in range(dims)), float(r["sq"]), float(r["cost"]))
        for r in rows
    }


def final_stats(df: DataFrame, fit: KMeansFit) -> dict:
    """One pass: size, sums, squared norms and cost per cluster."""
    n = fit.nearest()
    rows = (df.select(n.alias("nc"), *fit.point_cols)
            .groupBy(F.col("nc.cluster").alias("c"))
            .agg(*_round_aggs(fit.point_cols, F.col("nc.d2")))
            .collect())
    return _collect_stats(rows, len(fit.point_cols))


def lloyd(df: DataFrame, init: Sequence[Sequence[float]], point_cols: Sequence[str],
          max_iter: int = MAX_ITER) -> KMeansFit:
    """Lloyd rounds from the given starting centres (numbered in their order).

    ``df`` should be persisted by the caller; each round is one job.
    """
    point_cols = tuple(point_cols)
    dims = len(point_cols)
    centres = [(j, tuple(c)) for j, c in enumerate(init)]
    before = None
    stats: dict = {}
    iterations = 0
    converged = False
    pts = [F.col(c) for c in point_cols]
    for it in range(1, max_iter + 1):
        rows = (df.select(nearest_centre(pts, centres).alias("nc"), *point_cols)
                .groupBy(F.col("nc.cluster").alias("c"))
                .agg(*_round_aggs(point_cols, F.col("nc.d2")))
                .collect())
        stats = _collect_stats(rows, dims)
        iterations = it
        now = {c: (s.size, s.sums) for c, s in stats.items()}
        if now == before:
            converged = True
            break
        before = now
        moved = dict(centres)
        for c, s in stats.items():
            moved[c] = tuple(v / s.size for v in s.sums)
        centres = sorted(moved.items())
    fit = KMeansFit(len(centres), point_cols, centres, iterations)
    fit.stats = stats if converged else final_stats(df, fit)
    return fit


def deterministic_kmeans(df: DataFrame, k: int, order_cols: Sequence[str], point_cols: Sequence[str],
                         max_iter: int = MAX_ITER) -> KMeansFit:
    """Deterministic k-means of the points of ``df`` (see module docstring)."""
    init = first_distinct_points(df, k, order_cols, point_cols)
    if not init:
        return KMeansFit(0, tuple(point_cols), [], 0, {})
    return lloyd(df, init, point_cols, max_iter)


def centres_frame(spark, fit: KMeansFit, names: Sequence[str] = ("c_age", "c_spend", "c_recency", "c_frequency")) -> DataFrame:
    """One row per centre: cluster, coordinates, size (0 possible)."""
    rows = [(int(c), *[float(v) for v in coords], int(fit.sizes.get(c, 0))) for c, coords in fit.centres]
    schema = "cluster int, " + ", ".join(f"{n} double" for n in names) + ", size bigint"
    return spark.createDataFrame(rows, schema)


def silhouette_column(fit: KMeansFit, cluster: str = "cluster") -> Column:
    """Per-row silhouette (squared Euclidean) from the fit's cluster sums.

    Null when fewer than two clusters are non-empty; 0 for a singleton.
    """
    live = [(c, s) for c, s in sorted(fit.stats.items()) if s.size > 0]
    if len(live) < 2:
        return F.lit(None).cast("double")
    pts = [F.col(c) for c in fit.point_cols]
    norm = None
    for p in pts:
        norm = p * p if norm is None else norm + p * p
    mean_d = {}
    for c, s in live:
        dot = None
        for p, v in zip(pts, s.sums):
            t = p * F.lit(v / s.size)
            dot = t if dot is None else dot + t
        mean_d[c] = norm - F.lit(2.0) * dot + F.lit(s.sq_norm / s.size)
    own = F.col(cluster)
    a = None
    for c, s in live:
        own_mean = mean_d[c] * F.lit(s.size / (s.size - 1)) if s.size > 1 else F.lit(0.0)
        a = F.when(own == c, own_mean) if a is None else a.when(own == c, own_mean)
    b = None
    for c, _ in live:
        others = [mean_d[o] for o, _ in live if o != c]
        m = others[0] if len(others) == 1 else F.least(*others)
        b = F.when(own == c, m) if b is None else b.when(own == c, m)
    singleton = None
    for c, s in live:
        e = F.lit(s.size == 1)
        singleton = F.when(own == c, e) if singleton is None else singleton.when(own == c, e)
    s_val = (F.when(singleton, F.lit(0.0))
             .when(a < b, F.lit(1.0) - a / b)
             .when(a > b, b / a - F.lit(1.0))
             .otherwise(F.lit(0.0)))
    return s_val


def silhouette(df: DataFrame, fit: KMeansFit, cluster: str = "cluster") -> float | None:
    """Mean silhouette over all assigned rows (one pass)."""
    if sum(1 for s in fit.stats.values() if s.size > 0) < 2:
        return None
    return df.agg(F.avg(silhouette_column(fit, cluster)).alias("s")).first()["s"]


def silhouette_per_cluster(df: DataFrame, fit: KMeansFit, cluster: str = "cluster") -> DataFrame:
    return (df.groupBy(F.col(cluster).cast("int").alias("cluster"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("size"),
                 F.avg(silhouette_column(fit, cluster)).alias("silhouette")))


def standard_kmeans(df: DataFrame, point_cols: Sequence[str], k: int = DEFAULT_K, seed: int = SEED,
                    max_iter: int = MAX_ITER, tol: float = TOL) -> KMeansFit:
    """Spark ML k-means (k-means|| start, random): centres depend on partitioning.

    Returns the fitted centres wrapped like the deterministic fit, so both
    modes share assignment, silhouette and reports.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=list(point_cols), outputCol="features_").transform(df.select(*point_cols))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features_").fit(vec)
    centres = [(j, tuple(float(v) for v in c)) for j, c in enumerate(model.clusterCenters())]
    fit = KMeansFit(len(centres), tuple(point_cols), centres, int(model.summary.numIter))
    fit.stats = final_stats(df, fit)
    return fit


# Reference SQL (DuckDB) for the deterministic k-means. It runs a fixed
# number of Lloyd rounds in a recursive CTE; once assignments stop changing
# the centres are a fixed point, so this equals stopping at convergence.
def deterministic_kmeans_cte(k: int = DEFAULT_K, points: str = "scaled",
                             order: str = "customerid, age, spend, recency, frequency",
                             rounds: int = MAX_ITER, suffix: str = "") -> str:
    """CTEs ``pts{suffix}``, ``iter{suffix}`` (centres per round), ``centres{suffix}``
    (final) and ``assigned{suffix}`` (rows with cluster and distance)."""
    s = suffix
    d = ("(p.s_age - c.ca) * (p.s_age - c.ca) + (p.s_spend - c.cs) * (p.s_spend - c.cs)"
         " + (p.s_recency - c.cr) * (p.s_recency - c.cr) + (p.s_frequency - c.cf) * (p.s_frequency - c.cf)")
    return f"""
pts{s} AS (SELECT row_number() OVER () AS rid, * FROM {points}),
ranked{s} AS (SELECT *, row_number() OVER (ORDER BY {order}) AS rn FROM pts{s}),
firstrow{s} AS (SELECT s_age, s_spend, s_recency, s_frequency, min(rn) AS rn FROM ranked{s}
                GROUP BY s_age, s_spend, s_recency, s_frequency),
init{s} AS (SELECT (row_number() OVER (ORDER BY rn) - 1)::INT AS cid, s_age AS ca, s_spend AS cs,
                   s_recency AS cr, s_frequency AS cf FROM firstrow{s} QUALIFY cid < {k}),
iter{s} AS (
  SELECT 0 AS it, cid, ca, cs, cr, cf FROM init{s}
  UNION ALL
  SELECT * FROM (
    WITH cur AS (SELECT * FROM iter{s}),
    asg AS (SELECT p.rid, min({{'d': {d}, 'c': c.cid}}).c AS cid, any_value(p.s_age) AS s_age,
                   any_value(p.s_spend) AS s_spend, any_value(p.s_recency) AS s_recency,
                   any_value(p.s_frequency) AS s_frequency
            FROM pts{s} p CROSS JOIN cur c GROUP BY p.rid),
    upd AS (SELECT cid, avg(s_age) AS ca, avg(s_spend) AS cs, avg(s_recency) AS cr, avg(s_frequency) AS cf
            FROM asg GROUP BY cid)
    SELECT cur.it + 1, cur.cid, coalesce(upd.ca, cur.ca), coalesce(upd.cs, cur.cs), coalesce(upd.cr, cur.cr),
           coalesce(upd.cf, cur.cf)
    FROM cur LEFT JOIN upd USING (cid) WHERE cur.it < {rounds})),
centres{s} AS (SELECT cid, ca, cs, cr, cf FROM iter{s} WHERE it = (SELECT max(it) FROM iter{s})),
best{s} AS (SELECT p.rid, min({{'d': {d}, 'c': c.cid}}) AS b FROM pts{s} p CROSS JOIN centres{s} c
            GROUP BY p.rid),
assigned{s} AS (SELECT p.*, best{s}.b.c AS cluster, sqrt(best{s}.b.d) AS distance
                FROM pts{s} p JOIN best{s} USING (rid))
"""


def silhouette_rows_cte(assigned: str = "assigned", suffix: str = "") -> str:
    """Per-row silhouette by brute force over all pairs (squared Euclidean)."""
    s = suffix
    return f"""
pair{s} AS (
  SELECT a.rid, a.cluster AS own, b.cluster AS other,
         sum((a.s_age - b.s_age) ^ 2 + (a.s_spend - b.s_spend) ^ 2 + (a.s_recency - b.s_recency) ^ 2
             + (a.s_frequency - b.s_frequency) ^ 2) AS total, count(*) AS n
  FROM {assigned} a JOIN {assigned} b ON a.rid <> b.rid GROUP BY a.rid, a.cluster, b.cluster),
sizes{s} AS (SELECT cluster, count(*) AS n FROM {assigned} GROUP BY cluster),
ab{s} AS (
  SELECT x.rid, x.cluster,
         (SELECT p.total / p.n FROM pair{s} p WHERE p.rid = x.rid AND p.other = x.cluster) AS a,
         (SELECT min(p.total / p.n) FROM pair{s} p WHERE p.rid = x.rid AND p.other <> x.cluster) AS b,
         (SELECT n FROM sizes{s} z WHERE z.cluster = x.cluster) AS own_n,
         (SELECT count(*) FROM sizes{s}) AS clusters
  FROM {assigned} x),
sil{s} AS (
  SELECT rid, cluster, CASE WHEN clusters < 2 THEN NULL WHEN own_n = 1 THEN 0.0
                            WHEN a < b THEN 1 - a / b WHEN a > b THEN b / a - 1 ELSE 0.0 END AS s
  FROM ab{s})
"""


# The deterministic segmentation of the cleaned customer table as a CTE prefix.
def segmentation_sql(body: str, k: int = DEFAULT_K, order: str = "customerid, age, spend, recency, frequency") -> str:
    from segmint.operators.features import SCALED_CUSTOMERS_CTE, _with_clean

    return _with_clean(f", {SCALED_CUSTOMERS_CTE}, {deterministic_kmeans_cte(k, order=order)} {body}").replace(
        "WITH ", "WITH RECURSIVE ", 1)


KMEANS_REPRODUCIBLE_CENTERS_SQL = segmentation_sql("""
SELECT c.cid AS cluster, c.ca AS c_age, c.cs AS c_spend, c.cr AS c_recency, c.cf AS c_frequency,
       (SELECT count(*) FROM assigned a WHERE a.cluster = c.cid)::BIGINT AS size
FROM centres c
""")

KMEANS_ASSIGNMENTS_SQL = segmentation_sql("SELECT customerid, cluster, distance FROM assigned")

SEGMENTATION_REPRODUCIBLE_SQL = segmentation_sql(
    "SELECT customerid, age, spend, recency, frequency, cluster FROM assigned")

SILHOUETTE_SQL = segmentation_sql(", " + silhouette_rows_cte().strip() + " SELECT avg(s) AS silhouette FROM sil")

SILHOUETTE_PER_CLUSTER_SQL = segmentation_sql(", " + silhouette_rows_cte().strip() + """
SELECT cluster, count(*)::BIGINT AS size, avg(s) AS silhouette FROM sil GROUP BY cluster""")

CLUSTER_METRICS_SQL = segmentation_sql(""",
per_round AS (
  SELECT i.it + 1 AS rnd, p.rid,
         min({'d': (p.s_age - i.ca) ^ 2 + (p.s_spend - i.cs) ^ 2 + (p.s_recency - i.cr) ^ 2
                    + (p.s_frequency - i.cf) ^ 2, 'c': i.cid}).c AS cid
  FROM pts p JOIN iter i ON i.it < 20 GROUP BY i.it, p.rid),
changes AS (
  SELECT a.rnd, count(*) FILTER (WHERE a.cid <> b.cid) AS changed
  FROM per_round a JOIN per_round b ON a.rid = b.rid AND b.rnd = a.rnd - 1 GROUP BY a.rnd)
SELECT 4 AS k, (SELECT count(DISTINCT cluster) FROM assigned)::INT AS clusters,
       (SELECT count(*) FROM assigned)::BIGINT AS rows,
       coalesce((SELECT min(rnd) FROM changes WHERE changed = 0), 20)::INT AS iterations,
       (SELECT sum(distance * distance) FROM assigned) AS cost
""")


def k_selection_sql(ks=range(2, 9)) -> str:
    from segmint.operators.features import SCALED_CUSTOMERS_CTE, _with_clean

    ctes = ", ".join(deterministic_kmeans_cte(k, suffix=f"_{k}") + ", " +
                     silhouette_rows_cte(f"assigned_{k}", suffix=f"_{k}") for k in ks)
    body = " UNION ALL ".join(
        f"SELECT {k} AS k, (SELECT count(DISTINCT cluster) FROM assigned_{k})::INT AS clusters, "
        f"(SELECT sum(distance * distance) FROM assigned_{k}) AS cost, (SELECT avg(s) FROM sil_{k}) AS silhouette"
        for k in ks)
    return _with_clean(f", {SCALED_CUSTOMERS_CTE}, {ctes} {body}").replace("WITH ", "WITH RECURSIVE ", 1)


K_SELECTION_SWEEP_SQL = k_selection_sql()
