"""Segment reports over scored customers.

Every report is a grouped aggregation whose result has at most k rows (or
k times a small label set), computed with partial aggregation so a hot
segment costs one row per task before the shuffle. Inputs are scored rows
with the cleaned measures, ``cluster`` and the carried text columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmint import MEASURES
from segmint.functions.columns import half_up, normalized_label, segment_name
from segmint.sources.customers import id_columns

SCATTER_POINTS = 1000
DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def _n():
    return F.count(F.lit(1)).cast("bigint")


def cluster_aggregates(scored: DataFrame) -> DataFrame:
    """Size, unrounded means and spend range per cluster (one aggregation)."""
    return scored.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        _n().alias("size"),
        *[F.avg(m).alias(f"avg_{m}") for m in MEASURES],
        F.min("spend").alias("min_spend"),
        F.max("spend").alias("max_spend"),
    )


def top_category(scored: DataFrame, column: str = "category") -> DataFrame:
    """Most common normalised category per cluster (ties: smallest name)."""
    per = scored.groupBy(F.col("cluster").cast("int").alias("cluster"),
                         normalized_label(column).alias("cat")).agg(_n().alias("n"))
    best = per.groupBy("cluster").agg(
        F.min(F.when(F.col("cat").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("cat")))).alias("b"))
    return best.select("cluster", F.col("b.cat").alias("top_category"),
                       F.coalesce(-F.col("b.neg"), F.lit(0)).cast("bigint").alias("customers"))


def segment_description(scored: DataFrame) -> DataFrame:
    agg = scored.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        F.avg("age").alias("avg_age"), F.avg("spend").alias("avg_spend"), F.avg("frequency").alias("avg_frequency"))
    return agg.withColumn("description", segment_name("avg_age", "avg_spend", "avg_frequency"))


def segment_profile(scored: DataFrame, category: str = "category") -> DataFrame:
    """Per-cluster profile in rank order (largest first, ties by number)."""
    agg = cluster_aggregates(scored)
    if category in scored.columns:
        agg = agg.join(top_category(scored, category).select("cluster", "top_category"), "cluster", "left")
    else:
        agg = agg.withColumn("top_category", F.lit(None).cast("string"))
    rank = F.row_number().over(Window.orderBy(F.desc("size"), F.asc("cluster")))
    return agg.select(
        "cluster",
        rank.cast("int").alias("rank"),
        "size",
        half_up("avg_age", 1).alias("avg_age"),
        half_up("avg_spend", 2).alias("avg_spend"),
        half_up("avg_recency", 1).alias("avg_recency"),
        half_up("avg_frequency", 1).alias("avg_frequency"),
        half_up("min_spend", 2).alias("min_spend"),
        half_up("max_spend", 2).alias("max_spend"),
        "top_category",
        segment_name("avg_age", "avg_spend", "avg_frequency").alias("description"),
    )


def cluster_counts(scored: DataFrame) -> DataFrame:
    return (scored.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(_n().alias("customers"))
            .select("cluster", F.concat(F.lit("Cluster "), F.col("cluster").cast("string")).alias("label"),
                    "customers"))


def radar_means(scored: DataFrame) -> DataFrame:
    return scored.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        *[half_up(F.avg(m), 1).alias(m) for m in MEASURES])


def radar_scaled(scored: DataFrame) -> DataFrame:
    """Cluster means of five features min-max scaled to 0..100 across clusters.

    The fifth feature, engagement, is the mean rf_ratio (nulls ignored).
    """
    feats = [*MEASURES, "engagement"]
    eng = F.try_divide(F.col("frequency"), F.col("recency") + 1)
    means = scored.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        *[F.avg(m).alias(m) for m in MEASURES], F.avg(eng).alias("engagement"))
    long = means.select("cluster", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("m")) for f in feats])))
    w = Window.partitionBy("feature")
    lo, hi = F.min("m").over(w), F.max("m").over(w)
    value = (F.when(F.col("m").isNull(), F.lit(None).cast("double"))
             .when(hi == lo, F.lit(0.0))
             .otherwise(F.lit(100.0) * (F.col("m") - lo) / (hi - lo)))
    return long.select("cluster", "feature", half_up(value, 1).alias("value"))


def _band_label(start):
    return F.concat(start.cast("string"), F.lit("-"), (start + 10).cast("string"))


def spend_by_age_band(df: DataFrame) -> DataFrame:
    """Mean spend per band [20,30) ... [70,80); rows outside fall out."""
    start = (F.floor(F.col("age") / 10) * 10).cast("int")
    return (df.where((F.col("age") >= 20) & (F.col("age") < 80))
            .groupBy(start.alias("band_start"))
            .agg(_n().alias("customers"), F.avg("spend").alias("avg_spend"))
            .select("band_start", _band_label(F.col("band_start")).alias("label"), "customers", "avg_spend"))


def open_band(age="age"):
    a = F.col(age)
    return F.when(a >= 70, F.lit(70)).otherwise((F.floor(a / 10) * 10).cast("int"))


def open_band_label(start):
    return F.when(start == 70, F.lit("70+")).otherwise(_band_label(start))


def spend_by_age_band_open(df: DataFrame) -> DataFrame:
    """Bands 20-30 ... 60-70 and an open 70+; ages below 20 fall out."""
    return (df.where(F.col("age") >= 20)
            .groupBy(open_band().alias("band_start"))
            .agg(_n().alias("customers"), F.avg("spend").alias("avg_spend"))
            .select("band_start", open_band_label(F.col("band_start")).alias("label"), "customers", "avg_spend"))


def age_distribution(scored: DataFrame) -> DataFrame:
    return (scored.where(F.col("age") >= 20)
            .groupBy(open_band().alias("band_start"), F.col("cluster").cast("int").alias("cluster"))
            .agg(_n().alias("customers"))
            .select("band_start", open_band_label(F.col("band_start")).alias("label"), "cluster", "customers"))


def customer_segment_names(df: DataFrame) -> DataFrame:
    """Rule-based segments from each row's own measures, no clustering."""
    return (df.groupBy(segment_name("age", "spend", "frequency").alias("description"))
            .agg(_n().alias("customers"), F.avg("spend").alias("avg_spend")))


def segment_totals(scored: DataFrame) -> DataFrame:
    sizes = scored.groupBy("cluster").agg(_n().alias("n"))
    return sizes.agg(F.count(F.lit(1)).cast("int").alias("clusters"),
                     F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("customers")).select(
        "clusters", "customers",
        F.when(F.col("clusters") > 0, F.round(F.col("customers") / F.col("clusters"))).cast("bigint")
        .alias("avg_cluster_size"))


def segment_mix(scored: DataFrame, column: str) -> DataFrame:
    """Customers per (normalised label, cluster) and their share of the label."""
    per = scored.groupBy(normalized_label(column).alias(column),
                         F.col("cluster").cast("int").alias("cluster")).agg(_n().alias("customers"))
    total = F.sum("customers").over(Window.partitionBy(column))
    return per.select(column, "cluster", "customers", (F.col("customers") / total).alias("share"))


def scatter_sample(scored: DataFrame, n: int = SCATTER_POINTS, hashed: bool = False) -> DataFrame:
    return scatter_points(scored, n, hashed).drop("frequency")


def scatter_points(scored: DataFrame, n: int = SCATTER_POINTS, hashed: bool = False) -> DataFrame:
    """At most n points (age, spend, recency, cluster) in a fixed order, with the frequency that ends that order.

    ``hashed`` orders by a 64-bit hash of the id first (of the measures in a
    table without ids), which spreads the sample over the whole id range.
    Planned as a per-task top-n. ``customerid`` is null without ids.
    """
    ids = id_columns(scored)
    order = [F.col(c).asc_nulls_first() for c in (*ids, *MEASURES)]
    if hashed:
        order = [F.xxhash64(*(ids or MEASURES)).asc(), *order]
    customer = F.col(ids[0]) if ids else F.lit(None).cast("string")
    return (scored.orderBy(*order).limit(n)
            .select(customer.alias("customerid"), F.col("age").alias("x"), F.col("spend").alias("y"),
                    F.col("recency").alias("z"), F.col("cluster").cast("int").alias("segment"), "frequency"))


def segment_points(scored: DataFrame, cluster: int = 0) -> DataFrame:
    return scored.where(F.col("cluster") == cluster).select(*id_columns(scored), *MEASURES)


def spend_quantiles(scored: DataFrame, probs=DECILES, accuracy: int = 1000) -> DataFrame:
    """Approximate spend quantiles per cluster (rank error <= n/accuracy)."""
    q = F.percentile_approx(F.col("spend"), list(probs), accuracy)
    per = scored.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(q.alias("q"))
    return per.select("cluster", F.posexplode("q").alias("i", "spend")).select(
        "cluster", F.round((F.col("i") + 1) / 10.0, 1).alias("p"), "spend")


# Reference SQL (DuckDB). ``assigned`` is the deterministic segmentation of
# the cleaned customers (see operators.kmeans.segmentation_sql).
def _seg(body: str) -> str:
    from segmint.operators.kmeans import segmentation_sql

    return segmentation_sql(body)


def _clean(body: str) -> str:
    from segmint.operators.features import _with_clean

    return _with_clean(body)


LABEL_SQL = "nullif(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), '')"
NAME_SQL = """CASE WHEN {s} > 1500 THEN CASE WHEN {a} > 55 THEN 'Luxury Segment' ELSE 'Premium Customers' END
     WHEN {s} > 900 THEN 'Regular Shoppers' WHEN {f} < 3 THEN 'Budget Conscious'
     ELSE 'Emerging Customers' END"""

TOP_CATEGORY_CTE = f"""
catcount AS (SELECT cluster, {LABEL_SQL.format(c='category')} AS cat, count(*) AS n FROM assigned GROUP BY ALL),
topcat AS (
  SELECT s.cluster, t.cat AS top_category, coalesce(t.n, 0)::BIGINT AS customers
  FROM (SELECT DISTINCT cluster FROM assigned) s
  LEFT JOIN (SELECT cluster, cat, n FROM catcount WHERE cat IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY n DESC, cat) = 1) t USING (cluster))
"""

TOP_CATEGORY_SQL = _seg(", " + TOP_CATEGORY_CTE + " SELECT * FROM topcat")

SEGMENT_DESCRIPTION_SQL = _seg(f"""
SELECT cluster, avg(age) AS avg_age, avg(spend) AS avg_spend, avg(frequency) AS avg_frequency,
       {NAME_SQL.format(s='avg(spend)', a='avg(age)', f='avg(frequency)')} AS description
FROM assigned GROUP BY cluster
""")

SEGMENT_PROFILE_CTE = f"""
{TOP_CATEGORY_CTE},
prof AS (
  SELECT cluster, count(*)::BIGINT AS size, avg(age) AS a, avg(spend) AS s, avg(recency) AS r,
         avg(frequency) AS f, min(spend) AS lo, max(spend) AS hi FROM assigned GROUP BY cluster),
profile AS (
  SELECT p.cluster, (row_number() OVER (ORDER BY size DESC, p.cluster))::INT AS rank, size,
         round(a, 1) AS avg_age, round(s, 2) AS avg_spend, round(r, 1) AS avg_recency,
         round(f, 1) AS avg_frequency, round(lo, 2) AS min_spend, round(hi, 2) AS max_spend,
         t.top_category, {NAME_SQL.format(s='s', a='a', f='f')} AS description
  FROM prof p JOIN topcat t USING (cluster))
"""

SEGMENT_PROFILE_SQL = _seg(", " + SEGMENT_PROFILE_CTE + " SELECT * FROM profile")

SUMMARY_EXPORT_SQL = _seg(", " + SEGMENT_PROFILE_CTE + """
SELECT 'Segment ' || cluster AS "Segment", size AS "Size", avg_age AS "AvgAge", avg_spend AS "AvgSpend",
       top_category AS "TopCategory", description AS "Description" FROM profile""")

CLUSTER_COUNTS_SQL = _seg(
    "SELECT cluster, 'Cluster ' || cluster AS label, count(*)::BIGINT AS customers FROM assigned GROUP BY cluster")

RADAR_MEANS_SQL = _seg("""
SELECT cluster, round(avg(age), 1) AS age, round(avg(spend), 1) AS spend, round(avg(recency), 1) AS recency,
       round(avg(frequency), 1) AS frequency FROM assigned GROUP BY cluster""")

RADAR_SCALED_SQL = _seg("""
, m AS (SELECT cluster, avg(age) AS age, avg(spend) AS spend, avg(recency) AS recency, avg(frequency) AS frequency,
               avg(CASE WHEN recency + 1 = 0 THEN NULL ELSE frequency / (recency + 1) END) AS engagement
        FROM assigned GROUP BY cluster),
l AS (UNPIVOT m ON age, spend, recency, frequency, engagement INTO NAME feature VALUE v),
r AS (SELECT cluster, feature, v, min(v) OVER (PARTITION BY feature) AS lo,
             max(v) OVER (PARTITION BY feature) AS hi FROM l)
SELECT cluster, feature, round(CASE WHEN hi = lo THEN 0 ELSE 100 * (v - lo) / (hi - lo) END, 1) AS value FROM r""")

SPEND_BY_AGE_BAND_SQL = _clean("""
SELECT (floor(age / 10) * 10)::INT AS band_start,
       (floor(age / 10) * 10)::INT || '-' || (floor(age / 10) * 10 + 10)::INT AS label,
       count(*)::BIGINT AS customers, avg(spend) AS avg_spend
FROM clean WHERE age >= 20 AND age < 80 GROUP BY ALL""")

OPEN_BAND_SQL = "CASE WHEN age >= 70 THEN 70 ELSE (floor(age / 10) * 10)::INT END"
OPEN_LABEL_SQL = "CASE WHEN band_start = 70 THEN '70+' ELSE band_start || '-' || (band_start + 10) END"

SPEND_BY_AGE_BAND_OPEN_SQL = _clean(f"""
SELECT band_start, {OPEN_LABEL_SQL} AS label, customers, avg_spend FROM (
  SELECT {OPEN_BAND_SQL} AS band_start, count(*)::BIGINT AS customers, avg(spend) AS avg_spend
  FROM clean WHERE age >= 20 GROUP BY ALL)""")

AGE_DISTRIBUTION_SQL = _seg(f"""
SELECT band_start, {OPEN_LABEL_SQL} AS label, cluster, customers FROM (
  SELECT {OPEN_BAND_SQL} AS band_start, cluster, count(*)::BIGINT AS customers
  FROM assigned WHERE age >= 20 GROUP BY ALL)""")

CUSTOMER_SEGMENT_NAMES_SQL = _clean(f"""
SELECT {NAME_SQL.format(s='spend', a='age', f='frequency')} AS description, count(*)::BIGINT AS customers,
       avg(spend) AS avg_spend FROM clean GROUP BY ALL""")

SEGMENT_TOTALS_SQL = _seg("""
SELECT count(DISTINCT cluster)::INT AS clusters, count(*)::BIGINT AS customers,
       round(count(*) / count(DISTINCT cluster))::BIGINT AS avg_cluster_size FROM assigned""")


def _mix_sql(col: str) -> str:
    return _seg(f"""
SELECT {col}, cluster, customers, customers / sum(customers) OVER (PARTITION BY {col}) AS share FROM (
  SELECT {LABEL_SQL.format(c=col)} AS {col}, cluster, count(*)::BIGINT AS customers FROM assigned GROUP BY ALL)""")


REGION_SEGMENT_MIX_SQL = _mix_sql("region")
CATEGORY_SEGMENT_MIX_SQL = _mix_sql("category")

SCATTER_SAMPLE_SQL = _seg("""
SELECT customerid, age AS x, spend AS y, recency AS z, cluster AS segment FROM assigned
ORDER BY customerid, age, spend, recency, frequency LIMIT 1000""")

SEGMENT_POINTS_SQL = _seg("SELECT customerid, age, spend, recency, frequency FROM assigned WHERE cluster = 0")
