"""Nested result documents and the downloadable summary.

Each document is one row built by a single aggregation over small inputs
(k profile rows, at most 1,000 scatter points, six age bands), so nothing
is collected to the driver to assemble it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.plans.sinks import CSV_OPTIONS, iso_now, read_csv


def _ordered(key, value):
    """Sorted list of ``value`` by ``key`` (collect_list alone has no order)."""
    lst = F.sort_array(F.collect_list(F.struct(key.alias("k"), value.alias("v"))))
    return F.transform(lst, lambda x: x["v"])


def profile_document(profile: DataFrame, silhouette: float | None) -> DataFrame:
    """One row: numClusters, totalCustomers, clusters (by rank), silhouetteScore, generatedAt."""
    rec = F.struct(
        F.col("cluster").cast("int").alias("id"),
        F.col("size").cast("bigint").alias("size"),
        F.col("avg_age").alias("avgAge"),
        F.col("avg_spend").alias("avgSpend"),
        F.col("avg_recency").alias("avgRecency"),
        F.col("avg_frequency").alias("avgFrequency"),
        F.col("min_spend").alias("minSpend"),
        F.col("max_spend").alias("maxSpend"),
        F.col("top_category").alias("topCategory"),
        F.col("description").alias("description"),
    )
    return profile.agg(
        F.count(F.lit(1)).cast("int").alias("numClusters"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("totalCustomers"),
        _ordered(F.col("rank"), rec).alias("clusters"),
    ).select("numClusters", "totalCustomers", "clusters",
             F.lit(silhouette).cast("double").alias("silhouetteScore"),
             iso_now().alias("generatedAt"))


def chart_document(counts: DataFrame, scatter: DataFrame, bands: DataFrame, radar: DataFrame) -> DataFrame:
    """One row with clusterCounts, scatterPlot, lineChart, radarChart, generatedAt."""
    c = counts.agg(_ordered(F.col("cluster"), F.struct("label", "customers")).alias("cc")).select(
        F.struct(F.transform("cc", lambda x: x["label"]).alias("labels"),
                 F.transform("cc", lambda x: x["customers"]).alias("data")).alias("clusterCounts"))
    s = scatter.agg(_ordered(F.struct("customerid", "x", "y", "z", "frequency", "segment"),
                             F.struct("x", "y", "z", "segment")).alias("scatterPlot"))
    line = bands.agg(_ordered(F.col("band_start"),
                              F.struct(F.col("label").alias("ageGroup"),
                                       F.round("avg_spend", 2).alias("avgSpend"))).alias("lineChart"))
    r = radar.agg(_ordered(F.col("cluster"),
                           F.struct("cluster", "age", "spend", "recency", "frequency")).alias("radarChart"))
    parts = c.unionByName(s, allowMissingColumns=True).unionByName(line, allowMissingColumns=True) \
        .unionByName(r, allowMissingColumns=True)
    names = ["clusterCounts", "scatterPlot", "lineChart", "radarChart"]
    return parts.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names]).select(
        *names, iso_now().alias("generatedAt"))


SUMMARY_SCHEMA = ("Segment string, Size bigint, AvgAge double, AvgSpend double, "
                  "TopCategory string, Description string")


def summary_table(profile: DataFrame) -> DataFrame:
    return profile.orderBy("rank").select(
        F.concat(F.lit("Segment "), F.col("cluster").cast("string")).alias("Segment"),
        F.col("size").alias("Size"), F.col("avg_age").alias("AvgAge"), F.col("avg_spend").alias("AvgSpend"),
        F.col("top_category").alias("TopCategory"), F.col("description").alias("Description"))


def write_summary(profile: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write the summary as one CSV (with header) or JSON file, in rank order."""
    w = summary_table(profile).coalesce(1).write.mode("overwrite")
    if fmt == "csv":
        w.options(**CSV_OPTIONS).csv(path)
    else:
        w.json(path)


def read_summary(spark, path: str, fmt: str = "csv") -> DataFrame:
    if fmt == "csv":
        return read_csv(spark, path, SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).json(path)


def run_record(job_id: str, k: int, rows_processed: int, clusters: int, silhouette: float | None,
               spark, status: str = "completed") -> DataFrame:
    """One summary row of a finished run."""
    return spark.range(1).select(
        F.lit(job_id).alias("job_id"), F.lit(status).alias("status"), F.lit(k).cast("int").alias("k"),
        F.lit(rows_processed).cast("bigint").alias("rows_processed"),
        F.lit(clusters).cast("int").alias("clusters"),
        F.lit(silhouette).cast("double").alias("silhouette"),
        F.current_timestamp().alias("created_at"))
