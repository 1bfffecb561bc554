"""Purchase events -> customer measures.

A purchase may be delivered more than once (same purchase_id, later
loaded_at). Everything here counts a purchase once, as it first arrived, also
where a later delivery corrects it. Keys are chosen so no single task receives
a hot shopper's rows: deduplication groups by purchase_id, which spreads even
the shared guest account, and per-shopper aggregates are partial (map-side)
aggregations, so a heavy shopper costs one row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmint.functions.columns import canonical_category, is_known_category, strip_ws

REFERENCE_DATE = dt.date(2026, 1, 1)
GUEST_CODE = "GUEST-MARKETPLACE"
PURCHASE_COLUMNS = ("purchase_id", "shopper_id", "purchased_at", "loaded_at", "amount", "quantity",
                    "category", "channel")
DAY_MICROS = 24 * 3600 * 1_000_000


def _lit_date(d) -> Column:
    if isinstance(d, Column):
        return d
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


def _deliveries(purchases: DataFrame):
    """Purchases grouped by purchase_id, brought together before anything is aggregated.

    Most purchases arrive once, so aggregating each input task's rows first
    would save no shuffled rows, only hold all of them in the task's memory.
    """
    return purchases.repartition("purchase_id").groupBy("purchase_id")


def dedupe_purchases(purchases: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per purchase_id, loaded_at the earliest arrival.

    ``min(struct(loaded_at, ...))`` keeps the whole first-arriving row in one
    aggregation. ``with_copies`` adds ``copies``, the number of raw rows.
    """
    rest = [c for c in purchases.columns if c not in ("purchase_id", "loaded_at")]
    aggs = [F.min(F.struct("loaded_at", *rest)).alias("r")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = _deliveries(purchases).agg(*aggs)
    cols = [F.col("purchase_id") if c == "purchase_id" else F.col(f"r.{c}").alias(c) for c in purchases.columns]
    if with_copies:
        cols.append(F.col("copies"))
    return out.select(*cols)


def delay_micros(purchases: DataFrame) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col("purchased_at"), F.col("loaded_at"))


def late_purchases(purchases: DataFrame, hours: float = 24.0) -> DataFrame:
    """Purchases whose first arrival came more than ``hours`` after the event."""
    d = dedupe_purchases(purchases.select("purchase_id", "shopper_id", "purchased_at", "loaded_at"))
    micros = delay_micros(d)
    return d.where(micros > F.lit(int(hours * 3600 * 1_000_000))).select(
        "purchase_id", "shopper_id", "purchased_at", "loaded_at", (micros / 3.6e9).alias("delay_hours"))


def distinct_shopper_purchases(purchases: DataFrame, columns=("purchased_at", "amount")) -> DataFrame:
    """One row per purchase of a known shopper, with its values at the first arrival.

    A purchase whose first arrival names no shopper belongs to none, whatever
    later deliveries say. Grouping by purchase spreads the guest account.
    """
    return (_deliveries(purchases.select("purchase_id", "loaded_at", "shopper_id", *columns))
            .agg(*[F.min_by(c, "loaded_at").alias(c) for c in ("shopper_id", *columns)])
            .where(F.col("shopper_id").isNotNull()))


def rfm_aggregate(distinct: DataFrame, reference_date=REFERENCE_DATE) -> DataFrame:
    """spend (sum of non-null amounts), frequency, last_purchase_at, recency per shopper."""
    return distinct.groupBy("shopper_id").agg(
        F.sum("amount").alias("spend"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.max("purchased_at").alias("last_purchase_at"),
    ).withColumn("recency", F.datediff(_lit_date(reference_date), F.to_date("last_purchase_at")))


def rfm_from_purchases(shoppers: DataFrame, purchases: DataFrame, reference_date=REFERENCE_DATE) -> DataFrame:
    """One row per registered shopper; frequency 0 and null spend/recency without purchases."""
    agg = rfm_aggregate(distinct_shopper_purchases(purchases), reference_date)
    return (shoppers.select("shopper_id").join(agg, "shopper_id", "left")
            .select("shopper_id", "spend", F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
                    F.col("recency").cast("int").alias("recency")))


def shopper_top_category(purchases: DataFrame) -> DataFrame:
    """Favourite category per shopper: most purchases, ties to the smallest value."""
    d = distinct_shopper_purchases(purchases, ("category",))
    per = (d.select("shopper_id", canonical_category("category").alias("category"))
           .where(F.col("category").isNotNull())
           .groupBy("shopper_id", "category").agg(F.count(F.lit(1)).alias("n")))
    best = per.groupBy("shopper_id").agg(F.min(F.struct((-F.col("n")).alias("neg"), "category")).alias("b"))
    return best.select("shopper_id", F.col("b.category").alias("category"),
                       (-F.col("b.neg")).cast("bigint").alias("purchases"))


def age_on(birth: str | Column, on) -> Column:
    """Whole years from birth to the date ``on`` (birthday rule)."""
    b = F.col(birth) if isinstance(birth, str) else birth
    ref = _lit_date(on)
    before = (F.month(ref) < F.month(b)) | ((F.month(ref) == F.month(b)) & (F.dayofmonth(ref) < F.dayofmonth(b)))
    return (F.year(ref) - F.year(b) - F.when(before, 1).otherwise(0)).cast("int")


def segment_inputs(shoppers: DataFrame, purchases: DataFrame, territories: DataFrame,
                   reference_date=REFERENCE_DATE) -> DataFrame:
    """age, spend, recency, frequency, favourite category and region per shopper.

    The purchases are read and deduplicated once: totals per shopper and
    category give both the measures and the favourite category. The region
    comes from the trimmed, upper-cased territory code.
    """
    distinct = distinct_shopper_purchases(purchases, ("purchased_at", "amount", "category"))
    per_category = distinct.groupBy("shopper_id", canonical_category("category").alias("category")).agg(
        F.sum("amount").alias("s"), F.count(F.lit(1)).alias("n"), F.max("purchased_at").alias("last"))
    favourite = F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("n")).alias("fewer"), "category")))
    measures = per_category.groupBy("shopper_id").agg(
        F.sum("s").alias("spend"), F.sum("n").alias("frequency"),
        F.datediff(_lit_date(reference_date), F.to_date(F.max("last"))).alias("recency"),
        favourite["category"].alias("category"))
    regions = territories.select(F.col("territory_code").alias("code"), "region")
    base = shoppers.select("shopper_id", age_on("birth_date", reference_date).alias("age"),
                           F.upper(strip_ws("territory_code")).alias("code"))
    return (base.join(regions, "code", "left").join(measures, "shopper_id", "left")
            .select("shopper_id", "age", "spend", "recency",
                    F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"), "category", "region"))


def monthly_rfm_snapshots(purchases: DataFrame, first_month=dt.date(2024, 1, 1),
                          last_month=dt.date(2025, 12, 1)) -> DataFrame:
    """Each shopper's spend, frequency, recency at the end of every month.

    Purchases are reduced to (shopper, month) first; running totals over a
    shopper's months come from a window on that small table, and each row
    is then repeated for the months until the shopper's next active month.
    """
    d = distinct_shopper_purchases(purchases)
    month = F.trunc(F.col("purchased_at"), "month").cast("date")
    monthly = d.groupBy("shopper_id", month.alias("month")).agg(
        F.sum("amount").alias("s"), F.count(F.lit(1)).alias("n"), F.max("purchased_at").alias("last"))
    w = Window.partitionBy("shopper_id").orderBy("month")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = monthly.select(
        "shopper_id", "month",
        F.sum("s").over(run).alias("spend"),
        F.sum("n").over(run).cast("bigint").alias("frequency"),
        F.max("last").over(run).alias("last"),
        F.lead("month").over(w).alias("next_month"),
    )
    end = F.least(F.coalesce(F.add_months(F.col("next_month"), -1), F.lit(last_month)), F.lit(last_month))
    start = F.greatest(F.col("month"), F.lit(first_month))
    out = (runs.where(start <= end)
           .select("shopper_id", "spend", "frequency", "last",
                   F.explode(F.sequence(start, end, F.expr("interval 1 month"))).alias("month")))
    cut = F.add_months(F.col("month"), 1)
    return out.select("shopper_id", "month", "spend", "frequency",
                      F.datediff(cut, F.to_date("last")).cast("int").alias("recency"))


def guest_account_share(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Purchases and spend of the guest account, of no account, and of the rest."""
    guest = shoppers.where(F.col("shopper_code") == GUEST_CODE).select("shopper_id", F.lit(True).alias("_guest"))
    d = dedupe_purchases(purchases.select("purchase_id", "shopper_id", "loaded_at", "amount"))
    d = d.join(F.broadcast(guest), "shopper_id", "left")  # codes are unique: one row
    grp = (F.when(F.col("shopper_id").isNull(), F.lit("no_account"))
           .when(F.col("_guest"), F.lit("guest"))
           .otherwise(F.lit("registered")))
    aggs = []
    for g in ("guest", "no_account", "registered"):
        aggs.append(F.sum(F.when(grp == g, 1).otherwise(0)).cast("bigint").alias(f"{g}_n"))
        aggs.append(F.coalesce(F.sum(F.when(grp == g, F.col("amount"))), F.lit(0.0)).alias(f"{g}_s"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    rows = [F.struct(F.lit(g).alias("account"), F.col(f"{g}_n").alias("purchases"), F.col(f"{g}_s").alias("spend"),
                     (F.col(f"{g}_n") / F.col("total")).alias("purchase_share"))
            for g in ("guest", "no_account", "registered")]
    return d.agg(*aggs).select(F.inline(F.array(*rows)))


CHECKS = ("null_shopper", "unknown_shopper", "null_amount", "negative_amount", "null_quantity",
          "null_category", "unknown_category", "late", "redelivered")


def purchase_checks(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Distinct purchases with one boolean column per check."""
    d = dedupe_purchases(purchases, with_copies=True)
    # Unknown ids are found on one row per shopper (skew-free), and only that
    # short list is joined back to the purchases.
    seen = d.where(F.col("shopper_id").isNotNull()).groupBy("shopper_id").agg(F.count(F.lit(1)).alias("_n"))
    unknown = (seen.join(shoppers.select("shopper_id"), "shopper_id", "left_anti")
               .select("shopper_id", F.lit(True).alias("_unknown")))
    d = d.join(unknown, "shopper_id", "left")
    flags = {
        "null_shopper": F.col("shopper_id").isNull(),
        "unknown_shopper": F.coalesce(F.col("_unknown"), F.lit(False)),
        "null_amount": F.col("amount").isNull(),
        "negative_amount": F.coalesce(F.col("amount") < 0, F.lit(False)),
        "null_quantity": F.col("quantity").isNull(),
        "null_category": F.col("category").isNull(),
        "unknown_category": F.col("category").isNotNull() & ~is_known_category("category"),
        "late": delay_micros(d) > F.lit(DAY_MICROS),
        "redelivered": F.col("copies") > 1,
    }
    return d.withColumns(flags).drop("_unknown")


def purchase_validation(checked: DataFrame) -> DataFrame:
    """One row per check with the number of purchases failing it."""
    aggs = [F.sum(F.col(c).cast("int")).cast("bigint").alias(c) for c in CHECKS]
    rows = [F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).alias("purchases")) for c in CHECKS]
    return checked.agg(*aggs).select(F.inline(F.array(*rows)))


QUARANTINE_CHECKS = ("null_shopper", "unknown_shopper", "null_amount")


def purchase_quarantine(checked: DataFrame) -> DataFrame:
    """Purchases failing a blocking check, one row per failed check."""
    failed = F.filter(F.array(*[F.when(F.col(c), F.lit(c)) for c in QUARANTINE_CHECKS]), lambda x: x.isNotNull())
    return checked.select(*PURCHASE_COLUMNS, F.explode(failed).alias("check"))


def approx_distinct_shoppers_monthly(purchases: DataFrame) -> DataFrame:
    """Distinct shoppers per (month, channel) from one pass of theta sketches.

    A sketch keeps 4,096 hashes: counts up to that are exact, larger ones
    have a relative standard error of 1.6%.
    """
    month = F.trunc("purchased_at", "month").cast("date").alias("month")
    sketch = F.theta_sketch_agg("shopper_id", 12)
    return (purchases.where(F.col("shopper_id").isNotNull()).groupBy(month, "channel")
            .agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("shoppers")))


def at_risk_shoppers(purchases: DataFrame, reference_date=REFERENCE_DATE) -> DataFrame:
    """Shoppers that have been silent for longer than ever between two purchase days.

    Purchases are reduced to distinct days first, so a shopper's window holds
    at most one row a day. ``at_risk`` is null with a single purchase day.
    """
    days = distinct_shopper_purchases(purchases, ("purchased_at",)).select(
        "shopper_id", F.to_date("purchased_at").alias("day")).distinct()
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("shopper_id").orderBy("day")))
    return days.withColumn("gap", gap).groupBy("shopper_id").agg(
        F.count(F.lit(1)).alias("purchase_days"), F.max("day").alias("last_purchase_on"), F.max("gap").alias("longest_gap"),
    ).withColumn("silence", F.datediff(_lit_date(reference_date), "last_purchase_on")).withColumn(
        "at_risk", F.col("silence") > F.col("longest_gap"))


def cohort_retention(purchases: DataFrame, last_month=dt.date(2025, 12, 1)) -> DataFrame:
    """For shoppers won in the same month, the share that buys in each month up to ``last_month``.

    A shopper's purchases are first reduced to the months in which there are
    any, so everything after that sees at most one row per shopper and month.
    """
    bought = distinct_shopper_purchases(purchases, ("purchased_at",)).where(
        F.col("purchased_at") < F.add_months(F.lit(last_month), 1))
    month = F.trunc("purchased_at", "month").cast("date")
    shoppers = bought.groupBy("shopper_id").agg(F.collect_set(month).alias("months")).withColumn("cohort_month", F.array_min("months"))
    since = lambda later: F.months_between(later, F.col("cohort_month")).cast("int")
    active = shoppers.select("cohort_month", F.explode("months").alias("month")).groupBy(
        "cohort_month", since(F.col("month")).alias("months_since")).agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active")))
    every = F.explode(F.sequence(F.lit(0), since(F.lit(last_month))))
    cohorts = active.groupBy("cohort_month").agg(size.alias("shoppers")).select("cohort_month", every.alias("months_since"), "shoppers")
    return cohorts.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "shoppers", F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
    ).withColumn("retention", F.col("active") / F.col("shoppers"))


def spend_by_channel(purchases: DataFrame, clusters: DataFrame) -> DataFrame:
    """Purchases and spend per (cluster, channel) for shoppers in ``clusters``.

    Purchases are first reduced to (shopper, channel) totals, so the join
    with the per-shopper clusters sees one row per shopper and channel and
    a heavy shopper never lands whole in one join task.
    """
    d = distinct_shopper_purchases(purchases, ("amount", "channel"))
    per = d.groupBy("shopper_id", "channel").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    return (per.join(clusters.select("shopper_id", "cluster"), "shopper_id")
            .groupBy(F.col("cluster").cast("int").alias("cluster"), "channel")
            .agg(F.sum("n").cast("bigint").alias("purchases"), F.sum("s").alias("spend")))


# Reference SQL (DuckDB) over purchases, shoppers and territories.
DISTINCT_PURCHASES_CTE = """
first_arrival AS (
  SELECT * EXCLUDE (rn, copies) , copies FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY loaded_at) AS rn,
           count(*) OVER (PARTITION BY purchase_id) AS copies FROM purchases) WHERE rn = 1)
"""

SHOPPER_PURCHASES_CTE = f"""{DISTINCT_PURCHASES_CTE.rstrip()},
sp AS (SELECT shopper_id, purchase_id, purchased_at, amount, category, channel FROM first_arrival WHERE shopper_id IS NOT NULL)
"""

DEDUPE_PURCHASES_SQL = f"""WITH {DISTINCT_PURCHASES_CTE}
SELECT purchase_id, shopper_id, purchased_at, loaded_at, amount, quantity, category, channel FROM first_arrival"""

COHORT_RETENTION_SQL = f"""
WITH {SHOPPER_PURCHASES_CTE},
bought AS (SELECT DISTINCT shopper_id, date_trunc('month', purchased_at)::DATE AS month FROM sp WHERE purchased_at < '2026-01-01'),
won AS (SELECT shopper_id, min(month) AS cohort_month FROM bought GROUP BY shopper_id),
cohorts AS (SELECT cohort_month, count(*) AS shoppers FROM won GROUP BY cohort_month),
grid AS (SELECT *, unnest(range(0, datediff('month', cohort_month, DATE '2025-12-01') + 1))::INT AS months_since FROM cohorts),
seen AS (SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_since, count(*) AS active
         FROM bought JOIN won USING (shopper_id) GROUP BY ALL)
SELECT cohort_month, months_since, shoppers, coalesce(active, 0)::BIGINT AS active, coalesce(active, 0) / shoppers AS retention
FROM grid LEFT JOIN seen USING (cohort_month, months_since)"""

AT_RISK_SHOPPERS_SQL = f"""
WITH {SHOPPER_PURCHASES_CTE}, days AS (SELECT DISTINCT shopper_id, purchased_at::DATE AS day FROM sp),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY shopper_id ORDER BY day) AS gap FROM days)
SELECT shopper_id, count(*)::BIGINT AS purchase_days, max(day) AS last_purchase_on, max(gap)::INT AS longest_gap,
       (DATE '2026-01-01' - max(day))::INT AS silence, DATE '2026-01-01' - max(day) > max(gap) AS at_risk
FROM gaps GROUP BY shopper_id"""

LATE_PURCHASES_SQL = f"""WITH {DISTINCT_PURCHASES_CTE}
SELECT purchase_id, shopper_id, purchased_at, loaded_at,
       (epoch_us(loaded_at) - epoch_us(purchased_at)) / 3.6e9 AS delay_hours
FROM first_arrival WHERE epoch_us(loaded_at) - epoch_us(purchased_at) > 86400000000"""

KNOWN_CATEGORIES_SQL = "('electronics', 'fashion', 'home & garden', 'books', 'furniture', 'luxury', 'groceries', 'sports')"

PURCHASE_VALIDATION_SQL = f"""WITH {DISTINCT_PURCHASES_CTE},
flags AS (
  SELECT f.*, s.shopper_id IS NOT NULL AS known FROM first_arrival f
  LEFT JOIN (SELECT DISTINCT shopper_id FROM shoppers) s ON f.shopper_id = s.shopper_id)
SELECT * FROM (
  SELECT 'null_shopper' AS "check", count(*) FILTER (WHERE shopper_id IS NULL) AS purchases FROM flags
  UNION ALL SELECT 'unknown_shopper', count(*) FILTER (WHERE shopper_id IS NOT NULL AND NOT known) FROM flags
  UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE amount IS NULL) FROM flags
  UNION ALL SELECT 'negative_amount', count(*) FILTER (WHERE amount < 0) FROM flags
  UNION ALL SELECT 'null_quantity', count(*) FILTER (WHERE quantity IS NULL) FROM flags
  UNION ALL SELECT 'null_category', count(*) FILTER (WHERE category IS NULL) FROM flags
  UNION ALL SELECT 'unknown_category', count(*) FILTER (
    WHERE category IS NOT NULL
      AND lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) NOT IN {KNOWN_CATEGORIES_SQL}) FROM flags
  UNION ALL SELECT 'late', count(*) FILTER (
    WHERE epoch_us(loaded_at) - epoch_us(purchased_at) > 86400000000) FROM flags
  UNION ALL SELECT 'redelivered', count(*) FILTER (WHERE copies > 1) FROM flags)
"""

CANONICAL_CATEGORY_SQL = """CASE
  WHEN regexp_replace(category, '^\\s+|\\s+$', '', 'g') = '' THEN NULL
  WHEN lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) = 'electronics' THEN 'Electronics'
  WHEN lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) = 'fashion' THEN 'Fashion'
  WHEN lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) = 'home & garden' THEN 'Home & Garden'
  WHEN lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) = 'books' THEN 'Books'
  WHEN lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) = 'furniture' THEN 'Furniture'
  WHEN lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) = 'luxury' THEN 'Luxury'
  WHEN lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) = 'groceries' THEN 'Groceries'
  WHEN lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) = 'sports' THEN 'Sports'
  ELSE regexp_replace(category, '^\\s+|\\s+$', '', 'g') END"""

TOP_CATEGORY_CTE = f"""
cats AS (SELECT shopper_id, {CANONICAL_CATEGORY_SQL} AS category FROM sp),
favourite AS (
  SELECT shopper_id, category, n AS purchases FROM (
    SELECT shopper_id, category, count(*)::BIGINT AS n FROM cats WHERE category IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY n DESC, category) = 1)
"""

SHOPPER_TOP_CATEGORY_SQL = f"WITH {SHOPPER_PURCHASES_CTE}, {TOP_CATEGORY_CTE} SELECT * FROM favourite"


def rfm_cte(ref: str = "2026-01-01", name: str = "rfm", source: str = "sp") -> str:
    return f"""
{name} AS (
  SELECT s.shopper_id, a.spend, coalesce(a.frequency, 0)::BIGINT AS frequency,
         (DATE '{ref}' - a.last::DATE)::INT AS recency, a.last AS last_purchase_at
  FROM shoppers s LEFT JOIN (
    SELECT shopper_id, sum(amount) AS spend, count(*) AS frequency, max(purchased_at) AS last
    FROM {source} GROUP BY shopper_id) a USING (shopper_id))
"""


RFM_FROM_PURCHASES_SQL = f"""WITH {SHOPPER_PURCHASES_CTE}, {rfm_cte()}
SELECT shopper_id, spend, frequency, recency FROM rfm"""

INCREMENTAL_RFM_SQL = f"""WITH {SHOPPER_PURCHASES_CTE},
a AS (SELECT shopper_id, sum(amount) AS spend, count(*)::BIGINT AS frequency, max(purchased_at) AS last_purchase_at
      FROM sp GROUP BY shopper_id)
SELECT shopper_id, spend, frequency, last_purchase_at, (DATE '2026-01-01' - last_purchase_at::DATE)::INT AS recency
FROM a"""

STREAMING_RFM_SQL = f"""WITH {SHOPPER_PURCHASES_CTE}
SELECT shopper_id, sum(amount) AS spend, count(*)::BIGINT AS frequency, max(purchased_at) AS last_purchase_at
FROM sp GROUP BY shopper_id"""


def age_sql(ref: str) -> str:
    return (f"(year(DATE '{ref}') - year(birth_date) - CASE WHEN month(DATE '{ref}') < month(birth_date) OR "
            f"(month(DATE '{ref}') = month(birth_date) AND day(DATE '{ref}') < day(birth_date)) THEN 1 ELSE 0 END)::INT")


def segment_inputs_cte(ref: str = "2026-01-01", suffix: str = "", source: str = "sp") -> str:
    s = suffix
    return f"""
{rfm_cte(ref, 'rfm' + s, source)},
inputs{s} AS (
  SELECT sh.shopper_id, {age_sql(ref)} AS age, r.spend, r.recency, r.frequency, f.category, t.region
  FROM shoppers sh JOIN rfm{s} r USING (shopper_id)
  LEFT JOIN (SELECT shopper_id, category FROM favourite) f USING (shopper_id)
  LEFT JOIN territories t ON upper(regexp_replace(sh.territory_code, '^\\s+|\\s+$', '', 'g')) = t.territory_code)
"""


SEGMENT_INPUTS_SQL = f"""WITH {SHOPPER_PURCHASES_CTE}, {TOP_CATEGORY_CTE}, {segment_inputs_cte()}
SELECT * FROM inputs"""

MONTHLY_RFM_SNAPSHOTS_SQL = f"""WITH {SHOPPER_PURCHASES_CTE},
months AS (SELECT (DATE '2024-01-01' + to_months(i::INT))::DATE AS month,
                  (DATE '2024-01-01' + to_months(i::INT + 1))::DATE AS cut FROM range(24) r(i))
SELECT sp.shopper_id, m.month, sum(sp.amount) AS spend, count(*)::BIGINT AS frequency,
       (m.cut - max(sp.purchased_at)::DATE)::INT AS recency
FROM months m JOIN sp ON sp.purchased_at < m.cut GROUP BY sp.shopper_id, m.month, m.cut"""

GUEST_ACCOUNT_SHARE_SQL = f"""WITH {DISTINCT_PURCHASES_CTE},
g AS (SELECT CASE WHEN f.shopper_id IS NULL THEN 'no_account'
                  WHEN f.shopper_id IN (SELECT shopper_id FROM shoppers WHERE shopper_code = 'GUEST-MARKETPLACE')
                  THEN 'guest' ELSE 'registered' END AS account, amount FROM first_arrival f),
names AS (SELECT * FROM (VALUES ('guest'), ('no_account'), ('registered')) v(account))
SELECT n.account, count(g.account)::BIGINT AS purchases, coalesce(sum(g.amount), 0) AS spend,
       count(g.account) / (SELECT count(*) FROM first_arrival) AS purchase_share
FROM names n LEFT JOIN g USING (account) GROUP BY n.account"""

DAILY_CATEGORY_SPEND_SQL = f"""
WITH kept AS (SELECT * FROM purchases WHERE epoch_us(loaded_at) - epoch_us(purchased_at) <= 7 * 86400000000),
one AS (SELECT purchase_id, min(purchased_at) AS purchased_at, min(amount) AS amount, min(category) AS category
        FROM kept GROUP BY purchase_id)
SELECT purchased_at::DATE AS day, coalesce({CANONICAL_CATEGORY_SQL}, 'unknown') AS category,
       count(*)::BIGINT AS purchases, sum(amount) AS spend
FROM one GROUP BY ALL"""
