"""Run-by-run merging and streams over small purchase tables built here.

The purchases below are made up for the test: a re-delivery arriving much
later, a row without a shopper, a null amount, and a refund.
"""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from segmint.operators import purchases as pu
from segmint.streaming import jobs

SCHEMA = ("purchase_id bigint, shopper_id bigint, purchased_at timestamp_ntz, loaded_at timestamp_ntz, "
          "amount double, quantity int, category string, channel string")
T = dt.datetime


def rows():
    return [
        (1, 10, T(2025, 1, 1, 10), T(2025, 1, 1, 11), 10.0, 1, "Books", "web"),
        (2, 10, T(2025, 1, 2, 10), T(2025, 1, 2, 10, 5), None, 1, " books ", "app"),
        (3, 11, T(2025, 1, 3, 9), T(2025, 1, 3, 9, 1), -4.5, 2, "Luxury", "store"),
        (4, None, T(2025, 1, 3, 12), T(2025, 1, 3, 12, 1), 7.0, 1, None, "web"),
        (1, 10, T(2025, 1, 1, 10), T(2025, 1, 20, 8), 10.0, 1, "Books", "web"),   # re-delivery, 19 days late
        (5, 11, T(2025, 1, 10, 9), T(2025, 1, 10, 9, 30), 20.0, 1, "Sports\t", "web"),
        (6, 12, T(2025, 1, 5, 9), T(2025, 1, 15, 9), 3.0, 1, "Fashion", "web"),   # 10 days late
        (5, 11, T(2025, 1, 10, 9), T(2025, 1, 10, 9, 30), 20.0, 1, "Sports\t", "web"),  # exact copy
    ]


def expected(spark, df):
    return sorted(map(tuple, pu.rfm_aggregate(pu.distinct_shopper_purchases(df))
                      .select("shopper_id", "spend", "frequency", "last_purchase_at").collect()))


def _land(spark, df, root, parts):
    paths = []
    for i, cond in enumerate(parts):
        p = f"{root}/chunk={i:02d}"
        df.where(cond).coalesce(1).write.parquet(p)
        for f in glob.glob(f"{p}/*.parquet"):
            os.utime(f, (1_000_000 + i, 1_000_000 + i))
        paths.append(p)
    return paths


def test_rfm_stream_survives_restart(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    root = tempfile.mkdtemp(prefix="stream-")
    land = f"{root}/landing"
    early, late = F.col("loaded_at") < T(2025, 1, 5), F.col("loaded_at") >= T(2025, 1, 5)
    # First only the early file has arrived; after a stop the late one arrives
    # and the stream resumes from the same checkpoint.
    _land(spark, df, land, [early])
    jobs.start_rfm_stream(spark, f"{land}/*", f"{root}/state", f"{root}/ck").awaitTermination()
    first = sorted(map(tuple, jobs.rfm_stream_table(spark, f"{root}/state").collect()))
    assert first == expected(spark, df.where(early))
    _land(spark, df.where(late), f"{root}/later", [F.lit(True)])
    os.rename(f"{root}/later/chunk=00", f"{land}/chunk=01")
    jobs.start_rfm_stream(spark, f"{land}/*", f"{root}/state", f"{root}/ck").awaitTermination()
    got = sorted(map(tuple, jobs.rfm_stream_table(spark, f"{root}/state").collect()))
    assert got == expected(spark, df)


def test_daily_category_stream_drops_only_too_late_rows(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    root = tempfile.mkdtemp(prefix="stream-")
    land = f"{root}/landing"
    _land(spark, df, land, [F.col("loaded_at") < T(2025, 1, 5), F.col("loaded_at") >= T(2025, 1, 5)])
    for q in jobs.start_daily_category_stream(spark, f"{land}/*", f"{root}/out", f"{root}/ck"):
        q.awaitTermination()
    got = {(r["day"], r["category"]): (r["purchases"], r["spend"])
           for r in jobs.daily_category_table(spark, f"{root}/out").collect()}
    d = dt.date
    # Purchase 6 came 10 days late and is dropped; purchase 1 counts once (its first copy was on time).
    assert got == {(d(2025, 1, 1), "Books"): (1, 10.0), (d(2025, 1, 2), "Books"): (1, None),
                   (d(2025, 1, 3), "Luxury"): (1, -4.5), (d(2025, 1, 3), "unknown"): (1, 7.0),
                   (d(2025, 1, 10), "Sports"): (1, 20.0)}
    dropped = spark.read.json(f"{root}/out/dropped_late").agg(F.sum("dropped_late_rows")).first()[0]
    assert dropped == 2
