"""Segmentation of registered shoppers from raw purchases, and how it drifts.

Inputs per shopper (age, spend, recency, frequency, favourite category,
region) are built from the shopper master and distinct purchases; shoppers
without purchases are left out. The same deterministic k-means as for
uploaded customer tables runs on them, ordered by shopper_id.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmint import MEASURES
from segmint.functions.columns import canonical_category, is_known_category, segment_name
from segmint.operators import purchases as pu
from segmint.operators.clean import clean_with, fit_fill_values
from segmint.operators.quantiles import values_at_ranks
from segmint.plans.segmentation import Segmentation, score_with, segment_clean
from segmint.session import stored

ORDER = ("shopper_id", *MEASURES)
EARLIER_DATE = dt.date(2025, 1, 1)


@dataclass
class ShopperSegmentation:
    segmentation: Segmentation
    scored_shoppers: DataFrame
    inputs: DataFrame  # the fitted shoppers' measures before missing ones are filled


def shopper_inputs(shoppers, purchases, territories, reference_date=pu.REFERENCE_DATE) -> DataFrame:
    """Segment inputs of shoppers with at least one purchase."""
    return pu.segment_inputs(shoppers, purchases, territories, reference_date).where(F.col("frequency") > 0)


def segment_shoppers(shoppers: DataFrame, purchases: DataFrame, territories: DataFrame,
                     k: int = 4, reference_date=pu.REFERENCE_DATE) -> ShopperSegmentation:
    # One row per shopper, written once: fitting reads it many times.
    inputs = stored(shopper_inputs(shoppers, purchases, territories, reference_date), "shopper-inputs")
    fv = fit_fill_values(inputs)
    clean = clean_with(inputs, fv)
    seg = segment_clean(clean, fv, k=k, order=ORDER)
    scored = seg.scored
    names = scored.groupBy("cluster").agg(segment_name(F.avg("age"), F.avg("spend"), F.avg("frequency"))).collect()
    name = F.lit(None).cast("string")
    for cluster, text in names:  # at most k
        name = F.when(F.col("cluster") == cluster, F.lit(text)).otherwise(name)
    out = scored.select("shopper_id", *MEASURES, "category", "region", F.col("cluster").cast("int").alias("cluster"),
                        name.alias("segment_name"))
    return ShopperSegmentation(seg, out, inputs)


def lifetime_value_bands(scored: DataFrame, shoppers: DataFrame, purchases: DataFrame,
                         last_month=dt.date(2025, 12, 1)) -> DataFrame:
    """Spend per month of tenure of segmented shoppers, in four bands of about equal size.

    Tenure runs from the month of sign-up, or of the first purchase if that
    is earlier, through ``last_month``. A shopper's band is 1 plus the
    quarters of all shoppers that have a strictly smaller value; equal
    values share a band.
    """
    bought = pu.distinct_shopper_purchases(purchases).groupBy("shopper_id").agg(
        F.sum("amount").alias("spend"), F.min("purchased_at").alias("first"))
    start = F.trunc(F.least("signup_at", "first"), "month")
    tenure = F.greatest(F.months_between(F.lit(last_month), start).cast("int") + 1, F.lit(1))
    values = stored(
        scored.select("shopper_id", "cluster", "segment_name").join(shoppers.select("shopper_id", "signup_at"), "shopper_id")
        .join(bought, "shopper_id")
        .select("shopper_id", "cluster", "segment_name", F.round(F.coalesce("spend", F.lit(0.0)), 2).alias("spend"),
                tenure.alias("tenure_months"))
        .withColumn("monthly_value", F.col("spend") / F.col("tenure_months")), "shopper-values")
    n = values.count()
    # A value has at least m smaller ones if it exceeds the m-th smallest.
    ranks = sorted({("monthly_value", -(-quarter * n // 4) - 1) for quarter in (1, 2, 3)}) if n else []
    limits = values_at_ranks(values, ranks, {"monthly_value": n})
    band = F.lit(1)
    for quarter in (1, 2, 3) if n else ():
        limit = limits["monthly_value", -(-quarter * n // 4) - 1]
        band = band + (F.col("monthly_value") > limit).cast("int")
    return values.withColumn("value_band", band)


def value_summary(banded: DataFrame) -> DataFrame:
    """Shoppers and mean monthly value per segment and band."""
    return banded.groupBy("segment_name", "value_band").agg(
        F.count(F.lit(1)).alias("shoppers"), F.avg("monthly_value").alias("mean_monthly_value"))


def category_recommendations(scored: DataFrame, purchases: DataFrame, n: int = 3) -> DataFrame:
    """Up to ``n`` known categories per shopper that the own segment buys most and the shopper never bought.

    Every shopper carries the set of bought categories (at most eight), and
    every cluster its ranked categories, so no purchases meet on a cluster.
    """
    known = pu.distinct_shopper_purchases(purchases, ("category",)).where(is_known_category("category"))
    bought = known.groupBy("shopper_id").agg(F.collect_set(canonical_category("category")).alias("bought"))
    shoppers = scored.select("shopper_id", "cluster").join(bought, "shopper_id", "left")
    buyers = shoppers.select("cluster", F.explode("bought").alias("category")).groupBy("cluster", "category").agg(
        F.count(F.lit(1)).alias("buyers"))
    ranked = buyers.groupBy("cluster").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("buyers")).alias("fewer"), "category"))).alias("ranked"))
    new = F.filter("ranked", lambda x: F.coalesce(~F.array_contains("bought", x["category"]), F.lit(True)))
    return (shoppers.join(F.broadcast(ranked), "cluster")  # one row per cluster
            .select("shopper_id", "cluster", F.posexplode(F.slice(new, 1, n)).alias("at", "r"))
            .select("shopper_id", (F.col("at") + 1).alias("rank"), "cluster", "r.category",
                    (-F.col("r.fewer")).alias("buyers")))


def migration(later: ShopperSegmentation, shoppers: DataFrame, purchases: DataFrame, territories: DataFrame,
              earlier_date=EARLIER_DATE) -> DataFrame:
    """Transition counts (from_cluster, to_cluster) between two snapshots.

    The earlier snapshot uses only purchases before ``earlier_date`` and is
    scored against the later segmentation's fill values, scaling and
    centres; shoppers without earlier purchases come from null.
    """
    seg = later.segmentation
    before = purchases.where(F.col("purchased_at") < F.lit(earlier_date.isoformat()).cast("timestamp_ntz"))
    early = shopper_inputs(shoppers, before, territories, earlier_date)
    early_scored = score_with(early, seg.fills, seg.moments, seg.fit).select(
        "shopper_id", F.col("cluster").cast("int").alias("from_cluster"))
    pairs = later.scored_shoppers.select("shopper_id", F.col("cluster").alias("to_cluster")).join(
        early_scored, "shopper_id", "left")
    return pairs.groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).cast("bigint").alias("shoppers"))


def segment_history(saved: ShopperSegmentation, shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """From when to when each shopper belonged to which segment, by the measures at the end of every month.

    Months are scored with the saved fill values, scaling and centres. A row
    is an unbroken run of months in one cluster; the last run is open.
    """
    seg = saved.segmentation
    # Merge joins: both tables have a row per shopper, too many to hold whole in every task's process.
    segmented = saved.scored_shoppers.select("shopper_id").hint("merge")
    born = shoppers.select("shopper_id", "birth_date").join(segmented, "shopper_id", "left_semi")
    months = pu.monthly_rfm_snapshots(purchases).join(born.hint("merge"), "shopper_id").select(
        "shopper_id", "month", pu.age_on("birth_date", F.add_months("month", 1)).alias("age"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"), "recency", "frequency")
    scored = score_with(months, seg.fills, seg.moments, seg.fit).select("shopper_id", "month", F.col("cluster").cast("int").alias("cluster"))
    in_order = Window.partitionBy("shopper_id").orderBy("month")
    before = F.lag("cluster").over(in_order)
    starts = scored.withColumn("previous_cluster", before).where(
        F.col("previous_cluster").isNull() | (F.col("previous_cluster") != F.col("cluster")))
    last = F.add_months(F.lead("month").over(in_order), -1)  # months of a shopper have no gaps
    return starts.select("shopper_id", F.col("month").alias("from_month"), last.alias("to_month"), "cluster", "previous_cluster")


# Reference SQL (DuckDB) for the shopper segmentation and what builds on it.
def _shopper_segmentation_sql(body: str) -> str:
    from segmint.operators.features import SCALED_CUSTOMERS_CTE
    from segmint.operators.kmeans import deterministic_kmeans_cte

    return f"""WITH RECURSIVE {pu.SHOPPER_PURCHASES_CTE}, {pu.TOP_CATEGORY_CTE}, {pu.segment_inputs_cte()},
incl AS (SELECT * FROM inputs WHERE frequency > 0),
med AS (SELECT median(age) AS a, median(spend) AS s, median(recency) AS r, median(frequency) AS f FROM incl),
clean AS (
  SELECT shopper_id,
         (CASE WHEN age IS NULL THEN coalesce(trunc(med.a), 0) ELSE age END)::DOUBLE AS age,
         CASE WHEN spend IS NULL OR isnan(spend) THEN coalesce(med.s, 0) ELSE spend END AS spend,
         (CASE WHEN recency IS NULL THEN coalesce(trunc(med.r), 0) ELSE recency END)::DOUBLE AS recency,
         (CASE WHEN frequency IS NULL THEN coalesce(trunc(med.f), 0) ELSE frequency END)::DOUBLE AS frequency,
         category, region
  FROM incl CROSS JOIN med),
{SCALED_CUSTOMERS_CTE},
{deterministic_kmeans_cte(order="shopper_id, age, spend, recency, frequency")},
names AS (SELECT cluster, CASE WHEN avg(spend) > 1500 THEN CASE WHEN avg(age) > 55 THEN 'Luxury Segment'
                                    ELSE 'Premium Customers' END
                               WHEN avg(spend) > 900 THEN 'Regular Shoppers'
                               WHEN avg(frequency) < 3 THEN 'Budget Conscious'
                               ELSE 'Emerging Customers' END AS segment_name
          FROM assigned GROUP BY cluster)
{body}"""


RFM_SEGMENTATION_JOB_SQL = _shopper_segmentation_sql("""
SELECT shopper_id, age, spend, recency, frequency, category, region, cluster, segment_name
FROM assigned JOIN names USING (cluster)""")

LIFETIME_VALUE_BANDS_SQL = _shopper_segmentation_sql(""",
bought AS (SELECT shopper_id, sum(amount) AS total, min(purchased_at) AS first FROM sp GROUP BY shopper_id),
vals AS (
  SELECT a.shopper_id, a.cluster, n.segment_name, round(coalesce(b.total, 0), 2) AS spend,
         greatest(datediff('month', least(s.signup_at, b.first), TIMESTAMP '2025-12-01') + 1, 1)::INT AS tenure_months
  FROM assigned a JOIN names n USING (cluster) JOIN bought b USING (shopper_id) JOIN shoppers s USING (shopper_id)),
monthly AS (SELECT *, spend / tenure_months AS monthly_value FROM vals)
SELECT *, (1 + 4 * (rank() OVER (ORDER BY monthly_value) - 1) // count(*) OVER ())::INT AS value_band FROM monthly""")

CATEGORY_RECOMMENDATIONS_SQL = _shopper_segmentation_sql(f""",
had AS (SELECT DISTINCT a.cluster, c.shopper_id, c.category FROM cats c JOIN assigned a USING (shopper_id)
        WHERE lower(c.category) IN {pu.KNOWN_CATEGORIES_SQL}),
popular AS (SELECT cluster, category, count(*)::BIGINT AS buyers FROM had GROUP BY ALL),
missing AS (SELECT a.shopper_id, p.* FROM assigned a JOIN popular p USING (cluster)
            ANTI JOIN had h ON h.shopper_id = a.shopper_id AND h.category = p.category),
placed AS (SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY buyers DESC, category)::INT AS rank FROM missing)
SELECT shopper_id, rank, cluster, category, buyers FROM placed WHERE rank <= 3""")

SPEND_BY_CHANNEL_SEGMENT_SQL =_shopper_segmentation_sql("""
SELECT a.cluster, sp.channel, count(*)::BIGINT AS purchases, sum(sp.amount) AS spend
FROM sp JOIN assigned a USING (shopper_id) GROUP BY a.cluster, sp.channel""")

SEGMENT_MIGRATION_SQL = _shopper_segmentation_sql(f""",
sp_early AS (SELECT * FROM sp WHERE purchased_at < TIMESTAMP '2025-01-01 00:00:00'),
early AS (
  SELECT sh.shopper_id, {pu.age_sql('2025-01-01')} AS age, e.spend, e.frequency,
         (DATE '2025-01-01' - e.last::DATE)::INT AS recency
  FROM shoppers sh JOIN (SELECT shopper_id, sum(amount) AS spend, count(*) AS frequency,
                                max(purchased_at) AS last FROM sp_early GROUP BY shopper_id) e USING (shopper_id)),
early_scaled AS (
  SELECT e.shopper_id,
    CASE WHEN coalesce(sa, 0) = 0 THEN 0 ELSE ((CASE WHEN age IS NULL THEN coalesce(trunc(med.a), 0) ELSE age END)
                                               - ma) / sa END AS s_age,
    CASE WHEN coalesce(ss, 0) = 0 THEN 0 ELSE (coalesce(spend, med.s) - ms) / ss END AS s_spend,
    CASE WHEN coalesce(sr, 0) = 0 THEN 0 ELSE (recency - mr) / sr END AS s_recency,
    CASE WHEN coalesce(sf, 0) = 0 THEN 0 ELSE (frequency - mf) / sf END AS s_frequency
  FROM early e CROSS JOIN med CROSS JOIN moments),
early_cluster AS (
  SELECT p.shopper_id, min({{'d': (p.s_age - c.ca) ^ 2 + (p.s_spend - c.cs) ^ 2 + (p.s_recency - c.cr) ^ 2
                              + (p.s_frequency - c.cf) ^ 2, 'c': c.cid}}).c AS cluster
  FROM early_scaled p CROSS JOIN centres c GROUP BY p.shopper_id)
SELECT e.cluster AS from_cluster, a.cluster AS to_cluster, count(*)::BIGINT AS shoppers
FROM assigned a LEFT JOIN early_cluster e USING (shopper_id) GROUP BY ALL""")

SEGMENT_HISTORY_SQL = _shopper_segmentation_sql(f""",
cuts AS (SELECT (DATE '2024-01-01' + to_months(i::INT))::DATE AS month, (DATE '2024-01-01' + to_months(i::INT + 1))::DATE AS cut
         FROM range(24) r(i)),
ends AS (SELECT sp.shopper_id, month, cut, coalesce(sum(amount), 0) AS spend, count(*) AS frequency, cut - max(purchased_at)::DATE AS recency
         FROM cuts JOIN sp ON sp.purchased_at < cut GROUP BY sp.shopper_id, month, cut),
aged AS (SELECT e.*, year(cut) - year(birth_date) - CASE WHEN (month(cut), day(cut)) < (month(birth_date), day(birth_date)) THEN 1 ELSE 0 END AS age
         FROM ends e JOIN shoppers s USING (shopper_id) SEMI JOIN assigned a USING (shopper_id)),
points AS (SELECT shopper_id, month, (coalesce(age, trunc(med.a)) - ma) / sa AS a, (spend - ms) / ss AS s,
                  (recency - mr) / sr AS r, (frequency - mf) / sf AS f FROM aged CROSS JOIN med CROSS JOIN moments),
monthly AS (SELECT shopper_id, month, min({{'d': (a - ca) ^ 2 + (s - cs) ^ 2 + (r - cr) ^ 2 + (f - cf) ^ 2, 'c': cid}}).c AS cluster
            FROM points CROSS JOIN centres GROUP BY ALL),
moved AS (SELECT *, lag(cluster) OVER w AS previous_cluster FROM monthly WINDOW w AS (PARTITION BY shopper_id ORDER BY month))
SELECT shopper_id, month AS from_month, (lead(month) OVER (PARTITION BY shopper_id ORDER BY month) - INTERVAL 1 MONTH)::DATE AS to_month,
       cluster, previous_cluster FROM moved WHERE previous_cluster IS DISTINCT FROM cluster""")

# Streamed measures end equal to the batch ones, so each shopper's final
# segment is the nearest saved centre to the same standardised point.
STREAMING_ASSIGNMENT_SQL = _shopper_segmentation_sql("SELECT shopper_id, cluster FROM assigned")
