"""Derived features, feature vectors and standardisation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint import MEASURES
from segmint.functions.columns import decade, is_missing
from segmint.operators.exact_sums import exact_moments

SCALED = tuple(f"s_{m}" for m in MEASURES)


def derived_features(df: DataFrame) -> DataFrame:
    """Add age_group (decade toward zero), rf_ratio and spend_per_purchase.

    An age_group column already in the input is kept. Division by zero
    (recency or frequency of -1) gives null instead of an error.
    """
    out = {}
    if "age_group" not in df.columns:
        out["age_group"] = decade("age")
    out["rf_ratio"] = F.try_divide(F.col("frequency"), F.col("recency") + 1)
    out["spend_per_purchase"] = F.try_divide(F.col("spend"), F.col("frequency") + 1)
    return df.withColumns(out)


def feature_vectors(df: DataFrame, columns=MEASURES, out: str = "features") -> DataFrame:
    """Array of the measures in fixed order; a null or NaN stops the job."""
    bad = None
    for c in columns:
        e = is_missing(c)
        bad = e if bad is None else bad | e
    arr = F.array(*[F.col(c).cast("double") for c in columns])
    return df.withColumn(out, F.when(bad, F.raise_error(F.lit("null or NaN measure in feature vector"))).otherwise(arr))


@dataclass(frozen=True)
class Moments:
    """Mean and sample standard deviation per measure (0 for a constant one)."""

    means: tuple
    stddevs: tuple
    columns: tuple = MEASURES

    def rows(self) -> list[tuple]:
        return [(c, i, self.means[i], self.stddevs[i]) for i, c in enumerate(self.columns)]


def moment_exprs(columns=MEASURES):
    out = []
    for c in columns:
        out.append(F.avg(c).alias(f"{c}__mean"))
        out.append(F.stddev_samp(c).alias(f"{c}__sd"))
    return out


def fit_moments(df: DataFrame, columns=MEASURES) -> Moments:
    """Scaling parameters, the same for any partitioning and order of the rows."""
    means, deviations = zip(*exact_moments(df, columns))
    return Moments(means, deviations, tuple(columns))


def scaler_moments(df: DataFrame, columns=MEASURES) -> DataFrame:
    """One row per measure: feature, position, mean, stddev (0 when constant)."""
    rows = [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit(i).alias("position"),
            F.col(f"{c}__mean").alias("mean"),
            F.coalesce(F.col(f"{c}__sd"), F.lit(0.0)).alias("stddev"),
        )
        for i, c in enumerate(columns)
    ]
    return df.agg(*moment_exprs(columns)).select(F.inline(F.array(*rows)))


def scale_with(df: DataFrame, m: Moments, prefix: str = "s_") -> DataFrame:
    """Add ``s_<measure>`` = (x - mean) / stddev, 0 where stddev is 0."""
    out = {}
    for c, mu, sd in zip(m.columns, m.means, m.stddevs):
        if mu is None or sd == 0.0:
            out[prefix + c] = F.lit(0.0)
        else:
            out[prefix + c] = (F.col(c) - F.lit(mu)) / F.lit(sd)
    return df.withColumns(out)


def scaled_features(df: DataFrame) -> tuple[DataFrame, Moments]:
    m = fit_moments(df)
    return scale_with(df, m), m


# Reference SQL (DuckDB) over the cleaned customers (see operators.clean).
def _with_clean(body: str) -> str:
    from segmint.operators.clean import CLEAN_CUSTOMERS_CTE

    return f"WITH {CLEAN_CUSTOMERS_CTE} {body}"


DERIVED_FEATURES_SQL = _with_clean("""
SELECT customerid, age, spend, recency, frequency, (trunc(age / 10) * 10)::INT AS age_group,
       CASE WHEN recency + 1 = 0 THEN NULL ELSE frequency / (recency + 1) END AS rf_ratio,
       CASE WHEN frequency + 1 = 0 THEN NULL ELSE spend / (frequency + 1) END AS spend_per_purchase
FROM clean
""")

FEATURE_VECTORS_SQL = _with_clean("SELECT customerid, [age, spend, recency, frequency] AS features FROM clean")

SCALER_MOMENTS_SQL = _with_clean("""
SELECT 'age' AS feature, 0 AS position, avg(age) AS mean, coalesce(stddev_samp(age), 0) AS stddev FROM clean
UNION ALL SELECT 'spend', 1, avg(spend), coalesce(stddev_samp(spend), 0) FROM clean
UNION ALL SELECT 'recency', 2, avg(recency), coalesce(stddev_samp(recency), 0) FROM clean
UNION ALL SELECT 'frequency', 3, avg(frequency), coalesce(stddev_samp(frequency), 0) FROM clean
""")

SCALED_CUSTOMERS_CTE = """
moments AS (SELECT avg(age) AS ma, stddev_samp(age) AS sa, avg(spend) AS ms, stddev_samp(spend) AS ss,
                   avg(recency) AS mr, stddev_samp(recency) AS sr, avg(frequency) AS mf,
                   stddev_samp(frequency) AS sf FROM clean),
scaled AS (
  SELECT clean.*,
         CASE WHEN coalesce(sa, 0) = 0 THEN 0 ELSE (age - ma) / sa END AS s_age,
         CASE WHEN coalesce(ss, 0) = 0 THEN 0 ELSE (spend - ms) / ss END AS s_spend,
         CASE WHEN coalesce(sr, 0) = 0 THEN 0 ELSE (recency - mr) / sr END AS s_recency,
         CASE WHEN coalesce(sf, 0) = 0 THEN 0 ELSE (frequency - mf) / sf END AS s_frequency
  FROM clean CROSS JOIN moments)
"""

SCALED_FEATURES_SQL = _with_clean(f", {SCALED_CUSTOMERS_CTE} SELECT customerid, s_age, s_spend, s_recency, "
                                  "s_frequency FROM scaled")
