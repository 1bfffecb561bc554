"""How far the values of many groups depart from those of a whole table.

The distance of two sets of values is the largest difference between their
cumulative shares (the Kolmogorov-Smirnov statistic). Values are counted first
and then cut into ranges; running counts within a range and the totals of the
ranges before it give every cumulative count, so no task orders a whole column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmint import MEASURES
from segmint.session import stored


def _value_counts(df: DataFrame, group, columns) -> DataFrame:
    values = F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).try_cast("double").alias("value")) for c in columns]))
    return (df.select(group.alias("group"), values.alias("v")).select("group", "v.*")
            .where("value is not null and not isnan(value)")
            .groupBy("group", "measure", "value").agg(F.count("*").alias("n")))


def distances(rows: DataFrame, group: str, table: DataFrame, columns=MEASURES) -> DataFrame:
    """Per ``group`` of ``rows`` and measure with values: present and distance to ``table``.

    ``distance`` is null where the table has no value. Null and NaN are no values.
    """
    counted = _value_counts(rows.where(F.col(group).isNotNull()), F.col(group), columns).union(
        _value_counts(table, F.lit(None), columns))
    ranged = stored(counted.repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id()), "drift-values")
    # What each side has in the ranges before a value's own, and in all.
    parts = ranged.groupBy("group", "measure", "part").agg(F.sum("n").alias("_n"))
    side = Window.partitionBy("group", "measure")
    before = parts.select("group", "measure", "part", F.sum("_n").over(side).alias("total"),
                          (F.sum("_n").over(side.orderBy("part")) - F.col("_n")).alias("before"))
    table_n = parts.where("group is null").groupBy("measure").agg(F.sum("_n").alias("t_total"))
    used = parts.select("measure", "part").distinct().withColumnRenamed("part", "_at")
    table_before = used.join(parts.where("group is null").select("measure", "part", "_n"), "measure", "left").groupBy(
        "measure", F.col("_at").alias("part")).agg(
        F.coalesce(F.sum(F.when(F.col("part") < F.col("_at"), F.col("_n"))), F.lit(0)).alias("t_before"))
    ours = F.when(F.col("group").isNull(), F.col("n")).otherwise(0)
    within = Window.partitionBy("measure", "part")
    running = ranged.withColumns({
        "t_upto": F.sum(ours).over(within.orderBy("value")),
        "t_here": F.sum(ours).over(Window.partitionBy("measure", "part", "value")),
        "upto": F.sum("n").over(Window.partitionBy("group", "measure", "part").orderBy("value")),
    }).where("group is not null")
    share = lambda first, upto, total: (F.col(first) + upto) / F.col(total)
    gap = F.greatest(
        F.abs(share("before", F.col("upto"), "total") - share("t_before", F.col("t_upto"), "t_total")),
        F.abs(share("before", F.col("upto") - F.col("n"), "total") - share("t_before", F.col("t_upto") - F.col("t_here"), "t_total")))
    return (running.join(before, ["group", "measure", "part"]).join(table_before, ["measure", "part"])
            .join(table_n, "measure", "left").groupBy(F.col("group").alias(group), "measure")
            .agg(F.sum("n").alias("present"), F.max(gap).alias("distance")))


def upload_drift(valid_uploads: DataFrame, accepted: DataFrame, customers: DataFrame) -> DataFrame:
    """Drift of every valid upload and measure; uploads without values have present 0 and no distance."""
    measure = F.explode(F.array(*map(F.lit, MEASURES))).alias("measure")
    found = distances(accepted, "upload_id", customers)
    return valid_uploads.select("upload_id", measure).join(found, ["upload_id", "measure"], "left").select(
        "upload_id", "measure", F.coalesce("present", F.lit(0)).alias("present"), "distance")
