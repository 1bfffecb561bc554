"""Shopper master maintenance: applying the profile change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_FIELDS = ("birth_date", "gender", "territory_code")
SHOPPER_COLUMNS = ("shopper_id", "shopper_code", "birth_date", "gender", "territory_code", "signup_at", "updated_at")


def winning_changes(changes: DataFrame) -> DataFrame:
    """Latest change per shopper (ties to the larger change_id), op lower-cased.

    Repeated change rows are identical, so they cannot change the winner;
    one partial aggregation keyed by shopper_id does the whole job.
    """
    best = changes.groupBy("shopper_id").agg(
        F.max(F.struct("changed_at", "change_id", F.lower("op").alias("op"), *PROFILE_FIELDS)).alias("w"))
    return best.select("shopper_id", *[F.col(f"w.{c}").alias(c) for c in ("changed_at", "change_id", "op",
                                                                          *PROFILE_FIELDS)])


def apply_changes(shoppers: DataFrame, changes: DataFrame) -> DataFrame:
    """Shopper table after the changes: latest change wins, deletes remove.

    Idempotent: applying the same changes to the result gives the result.
    """
    if "updated_at" not in shoppers.columns:
        shoppers = shoppers.withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
    win = winning_changes(changes)
    s = shoppers.alias("s")
    w = win.alias("w")
    j = s.join(w, F.col("s.shopper_id") == F.col("w.shopper_id"), "full_outer")
    has_change = F.col("w.shopper_id").isNotNull()
    out = j.where(~has_change | (F.col("w.op") != "delete")).select(
        F.coalesce(F.col("s.shopper_id"), F.col("w.shopper_id")).alias("shopper_id"),
        F.col("s.shopper_code").alias("shopper_code"),
        *[F.when(has_change, F.col(f"w.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in PROFILE_FIELDS],
        F.col("s.signup_at").alias("signup_at"),
        F.when(has_change, F.col("w.changed_at")).otherwise(F.col("s.updated_at")).cast("timestamp_ntz")
        .alias("updated_at"),
    )
    return out


# Reference SQL (DuckDB): the shopper table after the change feed.
SHOPPER_PROFILE_MERGE_SQL = """
WITH ch AS (SELECT DISTINCT * FROM profile_changes),
win AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY changed_at DESC,
                                                    change_id DESC) = 1)
SELECT coalesce(s.shopper_id, w.shopper_id) AS shopper_id, s.shopper_code,
       CASE WHEN w.shopper_id IS NULL THEN s.birth_date ELSE w.birth_date END AS birth_date,
       CASE WHEN w.shopper_id IS NULL THEN s.gender ELSE w.gender END AS gender,
       CASE WHEN w.shopper_id IS NULL THEN s.territory_code ELSE w.territory_code END AS territory_code,
       s.signup_at, w.changed_at AS updated_at
FROM shoppers s FULL OUTER JOIN win w ON s.shopper_id = w.shopper_id
WHERE w.shopper_id IS NULL OR lower(w.op) <> 'delete'
"""
