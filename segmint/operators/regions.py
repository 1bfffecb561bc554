"""Purchases by the home region that each shopper had at the time.

A shopper's territory changes over time, so every purchase takes the record
that was in force when it was made. Records and purchases are put in one order
per shopper and month, where each month starts from the record carried into
it: a heavy shopper's purchases are split by month and read once, in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmint.functions.columns import strip_ws
from segmint.operators.purchases import dedupe_purchases

UNKNOWN_REGION = "unknown"


def territory_records(shoppers: DataFrame, changes: DataFrame) -> DataFrame:
    """Every record a shopper had: shopper_id, since (null: from the start), change_id, code."""
    code = F.when(F.lower("op") != "delete", F.col("territory_code")).alias("code")
    changed = changes.dropDuplicates(["change_id"]).select("shopper_id", F.col("changed_at").alias("since"), "change_id", code)
    return changed.unionByName(
        shoppers.select("shopper_id", F.col("territory_code").alias("code")), allowMissingColumns=True)


def spend_by_home_region(purchases: DataFrame, shoppers: DataFrame, changes: DataFrame,
                         territories: DataFrame) -> DataFrame:
    """Purchases, distinct shoppers and spend per month and region.

    Region is ``unknown`` for purchases without an account, without a record
    in force, or with a code that no territory has.
    """
    bought = dedupe_purchases(purchases.select("purchase_id", "shopper_id", "purchased_at", "loaded_at", "amount"))
    bought = bought.select("shopper_id", "amount", F.col("purchased_at").alias("at"),
                           F.trunc("purchased_at", "month").alias("month"))
    records = territory_records(shoppers, changes)
    # The record in force at the start of each month with purchases, one row per shopper and month.
    span = purchases.agg(F.trunc(F.min("purchased_at"), "month").alias("first"),
                         F.trunc(F.max("purchased_at"), "month").alias("last")).first()
    in_order = Window.partitionBy("shopper_id").orderBy(F.col("since").asc_nulls_first(), "change_id")
    month_after = lambda at: F.when(at == F.trunc(at, "month"), F.to_date(at)).otherwise(F.add_months(F.trunc(at, "month"), 1))
    start = F.greatest(F.lit(span["first"]).cast("date"), month_after(F.col("since")))
    end = F.least(F.lit(span["last"]).cast("date"), F.date_sub(month_after(F.lead("since").over(in_order)), 1))
    carried = (
        records.withColumns({"_start": start, "_end": end}).where("_start <= _end")
        .withColumn("month", F.explode(F.expr("sequence(_start, _end, interval 1 month)")))
        .select("shopper_id", "month", F.col("month").cast("timestamp_ntz").alias("at"), F.lit(0).alias("step"), F.struct("code").alias("record"))
    )
    changed = records.where("since is not null").select(
        "shopper_id", F.trunc("since", "month").alias("month"), F.col("since").alias("at"), F.lit(1).alias("step"),
        "change_id", F.struct("code").alias("record"))
    known = bought.where("shopper_id is not null").withColumn("step", F.lit(2))
    events = known.unionByName(changed, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    so_far = Window.partitionBy("shopper_id", "month").orderBy("at", "step", "change_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = events.withColumn("record", F.last("record", ignorenulls=True).over(so_far)).where("step = 2").select(
        "month", "shopper_id", "amount", F.upper(strip_ws("record.code")).alias("territory_code"))
    placed = placed.unionByName(bought.where("shopper_id is null").select("month", "shopper_id", "amount"), allowMissingColumns=True)
    region = F.coalesce("region", F.lit(UNKNOWN_REGION)).alias("region")
    per_shopper = (
        placed.join(territories.select("territory_code", "region"), "territory_code", "left")
        .groupBy("month", region, "shopper_id").agg(F.count("*").alias("purchases"), F.sum("amount").alias("spend"))
    )
    return per_shopper.groupBy("month", "region").agg(
        F.sum("purchases").alias("purchases"), F.count("shopper_id").alias("shoppers"), F.sum("spend").alias("spend"))


# Reference SQL (DuckDB, tables as views named after them) for the query above.
REGIONAL_SPEND_HISTORY_SQL = """
WITH p AS (
  SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY loaded_at) = 1),
c AS (
  SELECT DISTINCT change_id, shopper_id, changed_at, CASE WHEN lower(op) <> 'delete' THEN territory_code END AS code
  FROM profile_changes),
latest AS (
  SELECT p.purchase_id, c.change_id, c.code
  FROM p JOIN c ON c.shopper_id = p.shopper_id AND c.changed_at <= p.purchased_at
  QUALIFY row_number() OVER (PARTITION BY p.purchase_id ORDER BY c.changed_at DESC, c.change_id DESC) = 1),
placed AS (
  SELECT p.*, CASE WHEN latest.change_id IS NULL THEN shoppers.territory_code ELSE latest.code END AS code
  FROM p LEFT JOIN latest USING (purchase_id) LEFT JOIN shoppers ON shoppers.shopper_id = p.shopper_id)
SELECT date_trunc('month', purchased_at)::DATE AS month, coalesce(t.region, 'unknown') AS region,
       count(*)::BIGINT AS purchases, count(DISTINCT shopper_id)::BIGINT AS shoppers, sum(amount) AS spend
FROM placed LEFT JOIN territories t ON t.territory_code = upper(regexp_replace(code, '^\\s+|\\s+$', '', 'g'))
GROUP BY ALL
"""
