"""Bounded training samples, and features that travel as bytes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hash_sample(rows: DataFrame, value: str, size: int) -> DataFrame:
    """At most ``size`` ids with their ``value``: those whose hashes are smallest, so reruns agree.

    Rows without id or value are left out. An id with several values keeps
    the smallest.
    """
    return (
        rows.where(F.col("doc_id").isNotNull() & F.col(value).isNotNull())
        .groupBy("doc_id").agg(F.min(value).alias(value))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    )


def even_sample(rows: DataFrame, value: str, size: int) -> DataFrame:
    """About ``size`` ids with their ``value``, as many of each value as there are or as an even share allows.

    Every value has at least one id, however rare it is. The ids are those
    whose hashes are smallest for their value, so reruns agree. Rows without
    id or value are left out. An id with several values keeps the smallest.
    """
    place = (F.xxhash64("doc_id") / 2.0**64 + 0.5).alias("_place")  # from 0 to 1
    ids = (
        rows.where(F.col("doc_id").isNotNull() & F.col(value).isNotNull())
        .groupBy("doc_id").agg(F.min(value).alias(value)).select("doc_id", value, place)
    )
    counts = ids.groupBy(value).agg(F.count("*").alias("n"), F.min("_place").alias("first")).collect()
    left, share = size, float("inf")
    for i, n in enumerate(sorted(r.n for r in counts)):
        if n * (len(counts) - i) > left:
            share = left / (len(counts) - i)
            break
        left -= n
    ends = [(r[value], max(share / r.n, r.first)) for r in counts]
    ends = rows.sparkSession.createDataFrame(ends, T.StructType([ids.schema[value], T.StructField("_end", T.DoubleType())]))
    return ids.join(F.broadcast(ends), value).where("_place <= _end").select("doc_id", value)


def collected(rows: DataFrame, value: str, features: str) -> tuple[list, np.ndarray]:
    """Values and float32 feature vectors of a bounded sample, in the order of their ids."""
    found = sorted((r.doc_id, r[value], bytes(r[features])) for r in rows.select("doc_id", value, features).collect())
    vectors = [np.frombuffer(f, np.float32) for _, _, f in found]
    return [v for _, v, _ in found], np.stack(vectors) if vectors else np.zeros((0, 0), np.float32)
