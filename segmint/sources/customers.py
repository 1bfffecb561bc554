"""Customer tables: header normalisation, validation and first looks.

A customer table has one row per customer with the four required measures
age, spend, recency and frequency; any other column (id, gender, category,
region, notes, ...) is carried along.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmint import MEASURES
from segmint.functions.columns import is_missing, text_or_empty

RESERVED_OUTPUTS = ("features", "scaled_features", "cluster")


class SegmentationInputError(ValueError):
    """The customer table cannot be segmented as it is."""


def normalized_name(name: str) -> str:
    return name.lstrip("\ufeff").strip().lower()


def header_collisions(names: list[str]) -> list[str]:
    """Normalised names that occur more than once, sorted."""
    counts = Counter(normalized_name(n) for n in names)
    return sorted(n for n, c in counts.items() if c > 1)


def missing_measures(names: list[str]) -> list[str]:
    present = {normalized_name(n) for n in names}
    return [m for m in MEASURES if m not in present]


def validate_customer_columns(df: DataFrame) -> None:
    """Raise one error naming every problem with the columns of ``df``.

    Problems: missing required measures (all listed), names that collide
    after trimming and lower-casing, and columns the segmentation writes.
    """
    problems = []
    missing = missing_measures(df.columns)
    if missing:
        problems.append("missing required columns: " + ", ".join(missing))
    dup = header_collisions(df.columns)
    if dup:
        problems.append("duplicate columns: " + ", ".join(dup))
    taken = [c for c in df.columns if normalized_name(c) in RESERVED_OUTPUTS]
    if taken:
        problems.append("columns reserved for results already present: " + ", ".join(taken))
    if problems:
        raise SegmentationInputError("; ".join(problems))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its trimmed, lower-cased name (one projection)."""
    dup = header_collisions(df.columns)
    if dup:
        raise SegmentationInputError("duplicate columns: " + ", ".join(dup))
    return df.toDF(*[normalized_name(c) for c in df.columns])


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of input rows, repeated rows included."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def required_columns(df: DataFrame) -> DataFrame:
    """One row per required measure: presence, type and bad-value counts.

    All counts come from a single aggregation over the table.
    """
    spark = df.sparkSession
    by_norm = {normalized_name(c): c for c in df.columns}
    types = dict(df.dtypes)
    aggs = []
    for m in MEASURES:
        src = by_norm.get(m)
        if src is None:
            continue
        c = F.col(f"`{src}`")
        if types[src] == "string":
            bad = c.isNotNull() & c.try_cast("double").isNull()
            missing = c.isNull() | F.isnan(F.coalesce(c.try_cast("double"), F.lit(0.0)))
        else:
            bad = F.lit(False)
            missing = is_missing(c)
        aggs.append(F.sum(F.when(missing, 1).otherwise(0)).cast("bigint").alias(f"{m}__nulls"))
        aggs.append(F.sum(F.when(bad, 1).otherwise(0)).cast("bigint").alias(f"{m}__bad"))
    rows = []
    counts = df.agg(*aggs) if aggs else None
    for m in MEASURES:
        src = by_norm.get(m)
        if src is None:
            rows.append(F.struct(F.lit(m).alias("column"), F.lit(False).alias("present"),
                                 F.lit(None).cast("string").alias("source_type"),
                                 F.lit(None).cast("bigint").alias("nulls"),
                                 F.lit(None).cast("bigint").alias("uncastable")))
        else:
            rows.append(F.struct(F.lit(m).alias("column"), F.lit(True).alias("present"),
                                 F.lit(types[src].lower()).alias("source_type"),
                                 F.coalesce(F.col(f"{m}__nulls"), F.lit(0)).alias("nulls"),
                                 F.coalesce(F.col(f"{m}__bad"), F.lit(0)).alias("uncastable")))
    base = counts if counts is not None else spark.range(1)
    return base.select(F.inline(F.array(*rows)))


PREVIEW_COLUMNS = ("customerid", "age", "gender", "spend", "recency", "frequency", "category", "region")


def preview_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in a total order, text trimmed, null text as ''.

    ``orderBy(...).limit(n)`` plans as a top-n per partition, so only n rows
    per task reach the final merge.
    """
    types = dict(df.dtypes)
    cols = [c for c in PREVIEW_COLUMNS if c in df.columns]
    top = df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)
    rn = F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in cols]))
    out = [rn.cast("int").alias("row_no")]
    for c in cols:
        out.append(text_or_empty(c).alias(c) if types[c] == "string" else F.col(c))
    return top.select(*out)


def duplicate_customers(df: DataFrame, id_col: str = "customerid") -> DataFrame:
    """Ids on more than one row, with how many of those rows differ.

    Rows are compared on every column; grouping treats null as equal to null
    and NaN as equal to NaN. Both steps are partial (map-side) aggregations,
    so a hot id costs one row per task before the shuffle.
    """
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy(id_col)
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def id_columns(df: DataFrame) -> list[str]:
    """The column that names the customers: customerid, else id; none for a table without ids."""
    return [c for c in ("customerid", "id") if c in df.columns][:1]


def read_customers(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a customer table (Parquet, or CSV with a header row)."""
    if fmt == "csv":
        reader = spark.read.option("header", True)
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
        return reader.csv(path)
    return spark.read.format(fmt).load(path)


def read_customer_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read an uploaded customer CSV (header row, quotes doubled inside quotes) as it is written.

    Columns keep their header names, also where two collide, and are text,
    except measures whose every number is whole: they become whole numbers,
    so their medians are filled like those of a typed table. An empty field
    is null. Quoted line breaks need ``multi_line``, which reads each file in
    one task; switch it off to split large files without such breaks.
    """
    reader = spark.read.options(
        nullValue=r"\N", emptyValue="", escape='"', multiLine=str(multi_line).lower(),
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    header = reader.csv(path).first()
    if header is None:
        raise SegmentationInputError("the file has no header row")
    places = [f"c{i}" for i in range(len(header))]
    df = reader.option("header", True).schema(", ".join(f"{c} string" for c in places)).csv(path)
    measures = {c: n for c, n in zip(places, header) if n is not None and normalized_name(n) in MEASURES}
    if measures:
        broken = df.agg(*[
            F.max(F.col(c).try_cast("double").isNotNull() & ~F.col(c).rlike(r"^\s*[+-]?[0-9]{1,18}\s*$")).alias(c)
            for c in measures]).first()
        df = df.withColumns({c: F.col(c).try_cast("bigint") for c in measures if not broken[c]})
    return df.toDF(*[n or c for c, n in zip(places, header)])


# Reference SQL (DuckDB, tables as views named after them) for the queries above.
ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS rows FROM customer_measures"

REQUIRED_COLUMNS_SQL = """
SELECT 'age' AS "column", true AS present, 'int' AS source_type,
       count(*) FILTER (WHERE age IS NULL)::BIGINT AS nulls, 0::BIGINT AS uncastable FROM customer_measures
UNION ALL
SELECT 'spend', true, 'double', count(*) FILTER (WHERE spend IS NULL OR isnan(spend)), 0 FROM customer_measures
UNION ALL
SELECT 'recency', true, 'int', count(*) FILTER (WHERE recency IS NULL), 0 FROM customer_measures
UNION ALL
SELECT 'frequency', true, 'int', count(*) FILTER (WHERE frequency IS NULL), 0 FROM customer_measures
"""

PREVIEW_ROWS_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (ORDER BY customerid NULLS FIRST, age NULLS FIRST, gender NULLS FIRST,
         spend NULLS FIRST, recency NULLS FIRST, frequency NULLS FIRST, category NULLS FIRST,
         region NULLS FIRST) AS rn
  FROM customer_measures)
SELECT rn::INT AS row_no,
       coalesce(regexp_replace(customerid, '^\\s+|\\s+$', '', 'g'), '') AS customerid, age,
       coalesce(regexp_replace(gender, '^\\s+|\\s+$', '', 'g'), '') AS gender, spend, recency, frequency,
       coalesce(regexp_replace(category, '^\\s+|\\s+$', '', 'g'), '') AS category,
       coalesce(regexp_replace(region, '^\\s+|\\s+$', '', 'g'), '') AS region
FROM o WHERE rn <= 10
"""

DUPLICATE_CUSTOMERS_SQL = """
WITH d AS (
  SELECT customerid, count(*) AS n FROM customer_measures
  GROUP BY customerid, age, gender, spend, recency, frequency, category, region)
SELECT customerid, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM d GROUP BY customerid HAVING sum(n) > 1
"""
