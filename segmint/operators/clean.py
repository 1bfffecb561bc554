"""Cleaning: median imputation, incomplete rows, optional outlier rules.

Statistics (medians, moments, quartiles) are computed in one aggregation
each and come back to the driver as a handful of numbers, which then enter
later plans as literals; the rows themselves never leave the executors.

Exact medians and quartiles come from rank selection over a few passes (see
``quantiles``). The ``approx`` variants take one pass of
``percentile_approx`` with a stated rank error.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from segmint import MEASURES
from segmint.functions.columns import is_missing
from segmint.operators.quantiles import exact_quantiles

# Rank accuracy of approximate quantiles: rank error <= n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000
INF = float("inf")


def numeric_measures(df: DataFrame, columns=MEASURES) -> DataFrame:
    """Turn text measures into doubles (malformed text becomes null).

    Numeric columns keep their type, so an int column keeps int semantics.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    casts = {c: F.col(c).try_cast("double") for c in columns if isinstance(types.get(c), StringType)}
    return df.withColumns(casts) if casts else df


def _is_integral(dtype) -> bool:
    return isinstance(dtype, NumericType) and not isinstance(dtype, (DoubleType, FloatType)) and \
        dtype.typeName() in ("integer", "long", "short", "byte")


def approx_median_exprs(columns=MEASURES, accuracy: int = APPROX_ACCURACY) -> list[Column]:
    """Approximate medians with rank error <= n/accuracy.

    The sketch takes NaN as infinity, since both lie above every finite
    number. If it answers infinity, the counts of both tell which is meant.
    """
    out = []
    for c in columns:
        x = F.col(c).cast("double")
        q = F.percentile_approx(F.nanvl(x, F.lit(INF)), 0.5, accuracy)
        nans = F.count_if(F.isnan(x))
        is_nan = (F.count_if(x == INF) == 0) | (F.ceil(F.count(x) / 2) > F.count(x) - nans)
        out.append(F.when((q == INF) & is_nan, F.lit(float("nan"))).otherwise(q).alias(f"{c}_median"))
    return out


def measure_medians(df: DataFrame, approx: bool = False, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row with the median of each measure, as double."""
    df = numeric_measures(df)
    if approx:
        return df.agg(*approx_median_exprs(accuracy=accuracy))
    medians = exact_quantiles(df, MEASURES, [0.5])
    return df.sparkSession.createDataFrame(
        [tuple(medians[c][0] for c in MEASURES)], ", ".join(f"{c}_median double" for c in MEASURES))


@dataclass(frozen=True)
class FillValues:
    """Medians of a fitted table and the values that fill each column."""

    medians: dict
    fills: dict

    def as_row(self) -> dict:
        return {f"{c}_median": self.medians[c] for c in self.medians}


def fill_values(df: DataFrame, medians: dict) -> FillValues:
    """Fill value per measure in the column's own type (int medians truncate)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    fills = {}
    for c, m in medians.items():
        if m is None:
            fills[c] = 0
        elif _is_integral(types.get(c)) and not math.isnan(m):
            fills[c] = int(math.trunc(m))
        else:
            fills[c] = float(m)
    return FillValues(dict(medians), fills)


def fit_fill_values(df: DataFrame, approx: bool = False) -> FillValues:
    """Compute the medians of ``df`` (one job) and the fill values they give."""
    df = numeric_measures(df)
    row = measure_medians(df, approx=approx).first()
    return fill_values(df, {c: row[f"{c}_median"] for c in MEASURES})


def impute(df: DataFrame, fv: FillValues) -> DataFrame:
    """Replace null and NaN measures with the fill values; every row stays."""
    df = numeric_measures(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    repl = {}
    for c, v in fv.fills.items():
        lit = F.lit(v).cast(types[c])
        repl[c] = F.when(is_missing(c), lit).otherwise(F.col(c))
    return df.withColumns(repl)


def drop_incomplete(df: DataFrame, columns=MEASURES) -> DataFrame:
    cond = None
    for c in columns:
        e = ~is_missing(c)
        cond = e if cond is None else cond & e
    return df.where(cond)


def as_double(df: DataFrame, columns=MEASURES) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in columns})


def clean_with(df: DataFrame, fv: FillValues) -> DataFrame:
    """Impute, drop rows still incomplete, cast the measures to double."""
    return as_double(drop_incomplete(impute(df, fv)))


def clean_customers(df: DataFrame, approx: bool = False) -> tuple[DataFrame, FillValues]:
    """Cleaned customer table and the fill values fitted on it."""
    fv = fit_fill_values(df, approx=approx)
    return clean_with(df, fv), fv


def abs_measures(df: DataFrame, columns=MEASURES) -> DataFrame:
    """Optional step: negative measures become their absolute values."""
    return df.withColumns({c: F.abs(F.col(c)) for c in columns})


def spend_stats(df: DataFrame, column: str = "spend") -> DataFrame:
    """Count, min, max, mean and sample standard deviation in one pass."""
    x = F.col(column)
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.min(x).alias("min_spend"),
        F.max(x).alias("max_spend"),
        F.avg(x).alias("mean_spend"),
        F.stddev_samp(x).alias("stddev_spend"),
    )


def sigma_bound(df: DataFrame, column: str = "spend", sigmas: float = 3.0):
    row = df.agg(F.avg(column).alias("m"), F.stddev_samp(column).alias("s")).first()
    if row["m"] is None or row["s"] is None or math.isnan(row["s"]):
        return None
    return row["m"] + sigmas * row["s"]


def outliers_sigma(df: DataFrame, column: str = "spend", sigmas: float = 3.0) -> DataFrame:
    """Drop rows above mean + sigmas * sample stddev (upper side only)."""
    bound = sigma_bound(df, column, sigmas)
    return df if bound is None else df.where(F.col(column) <= F.lit(bound))


def quartiles(df: DataFrame, column: str = "spend", approx: bool = False,
              accuracy: int = APPROX_ACCURACY) -> tuple:
    if not approx:
        return tuple(exact_quantiles(df, [column], [0.25, 0.75])[column])
    row = df.agg(F.percentile_approx(F.col(column), [0.25, 0.75], accuracy).alias("q")).first()
    return (None, None) if row["q"] is None else tuple(row["q"])


def outliers_iqr(df: DataFrame, column: str = "spend", factor: float = 1.5,
                 approx: bool = False, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Keep rows within factor * IQR of the quartiles (both sides)."""
    q1, q3 = quartiles(df, column, approx, accuracy)
    if q1 is None:
        return df
    iqr = q3 - q1
    return df.where(F.col(column).between(F.lit(q1 - factor * iqr), F.lit(q3 + factor * iqr)))


# Reference SQL (DuckDB) for the cleaning queries over customer_measures.
MEASURE_MEDIANS_SQL = """
SELECT median(age)::DOUBLE AS age_median, median(spend)::DOUBLE AS spend_median,
       median(recency)::DOUBLE AS recency_median, median(frequency)::DOUBLE AS frequency_median
FROM customer_measures
"""

IMPUTED_CUSTOMERS_CTE = """
medians AS (SELECT median(age) AS a, median(spend) AS s, median(recency) AS r, median(frequency) AS f
            FROM customer_measures),
imputed AS (
  SELECT customerid,
         CASE WHEN age IS NULL THEN coalesce(trunc(medians.a), 0)::INT ELSE age END AS age,
         gender,
         CASE WHEN spend IS NULL OR isnan(spend) THEN coalesce(medians.s, 0) ELSE spend END AS spend,
         CASE WHEN recency IS NULL THEN coalesce(trunc(medians.r), 0)::INT ELSE recency END AS recency,
         CASE WHEN frequency IS NULL THEN coalesce(trunc(medians.f), 0)::INT ELSE frequency END AS frequency,
         category, region
  FROM customer_measures CROSS JOIN medians)
"""

IMPUTE_MEDIANS_SQL = f"""
WITH {IMPUTED_CUSTOMERS_CTE}
SELECT customerid, age, spend, recency, frequency FROM imputed
"""

CLEAN_CUSTOMERS_CTE = f"""
{IMPUTED_CUSTOMERS_CTE},
clean AS (
  SELECT customerid, age::DOUBLE AS age, gender, spend, recency::DOUBLE AS recency,
         frequency::DOUBLE AS frequency, category, region
  FROM imputed
  WHERE age IS NOT NULL AND spend IS NOT NULL AND NOT isnan(spend) AND recency IS NOT NULL
    AND frequency IS NOT NULL)
"""

CLEAN_CUSTOMERS_SQL = f"WITH {CLEAN_CUSTOMERS_CTE} SELECT * FROM clean"

ABS_MEASURES_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}
SELECT customerid, abs(age) AS age, abs(spend) AS spend, abs(recency) AS recency, abs(frequency) AS frequency
FROM clean
"""

SPEND_STATS_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}
SELECT count(*)::BIGINT AS customers, min(spend) AS min_spend, max(spend) AS max_spend,
       avg(spend) AS mean_spend, stddev_samp(spend) AS stddev_spend
FROM clean
"""

OUTLIERS_SIGMA_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE},
b AS (SELECT avg(spend) + 3 * stddev_samp(spend) AS hi FROM clean)
SELECT clean.* FROM clean CROSS JOIN b WHERE b.hi IS NULL OR spend <= b.hi
"""

OUTLIERS_IQR_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE},
q AS (SELECT quantile_cont(spend, 0.25) AS q1, quantile_cont(spend, 0.75) AS q3 FROM clean)
SELECT clean.* FROM clean CROSS JOIN q
WHERE spend BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
"""
