"""Exact top-k search by inner product over a bit-sliced index.

Vectors become small integers. Bit b of component d of all rows of a block is
one bitmap. A query adds the bitmaps that its own bits select, with carries,
which gives all scores of the block as bitmaps; the best rows are then read
off from the highest bitmap downwards, and ties at the border are settled by
the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of a block, and queries that one task answers from it.
BLOCK_ROWS, BLOCK_QUERIES = 1 << 14, 1 << 12
# Whole components must be smaller than this.
LIMIT = 2.0**62


class SlicedIndex:
    """Bitmaps of a block of integer vectors, shape (rows, dimensions)."""

    def __init__(self, rows: np.ndarray):
        self.n = len(rows)
        rows = rows - rows.min(initial=0)
        self.bits = max(int(rows.max(initial=0)).bit_length(), 1)
        padded = np.zeros((-(-self.n // 64) * 64, rows.shape[1]), np.int64)
        padded[: self.n] = rows
        bitmaps = [np.packbits((padded.T >> b & 1).astype(bool), axis=1, bitorder="little") for b in range(self.bits)]
        self.slices = np.stack([np.ascontiguousarray(bitmap).view(np.uint64) for bitmap in bitmaps])
        self.rows = np.packbits(np.arange(len(padded)) < self.n, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of all scores, lowest bit first, up to a constant of the query.

        A negative component multiplies the complement instead, which differs
        by a constant and keeps every term positive.
        """
        flip = np.where(query < 0, np.uint64(2**64 - 1), np.uint64(0))[:, None]
        size = np.abs(query)
        levels: list[list[np.ndarray]] = []
        for a in range(int(size.max(initial=0)).bit_length()):
            used = np.flatnonzero(size >> a & 1)
            for b in range(self.bits if len(used) else 0):
                levels += [[] for _ in range(a + b + 1 - len(levels))]
                levels[a + b].append(self.slices[b][used] ^ flip[used])
        out = []
        for level, parts in enumerate(levels):  # grows while carries arise
            terms = np.concatenate(parts) if parts else self.rows[None] & np.uint64(0)
            while len(terms) > 1:
                third = max(len(terms) // 3, 1)
                x, y = terms[:third], terms[third : 2 * third]
                z = terms[2 * third : 3 * third] if len(terms) > 2 else np.uint64(0)
                if level + 1 == len(levels):
                    levels.append([])
                levels[level + 1].append((x & y) | (z & (x ^ y)))
                terms = np.concatenate([x ^ y ^ z, terms[3 * third :]])
            out.append(terms[0])
        return out

    def best(self, query: np.ndarray, k: int) -> np.ndarray:
        """Positions of the k highest scores; among equal ones at the border, the first rows."""
        sure, tied, found = self.rows & np.uint64(0), self.rows, 0
        for bitmap in reversed(self.scores(query)):
            high = tied & bitmap
            n = int(np.bitwise_count(high).sum())
            if found + n >= k:
                tied = high
            else:
                sure, tied, found = sure | high, tied & ~bitmap, found + n
        at = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
        return np.concatenate([at(sure), at(tied)[: k - found]])


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows; a shorter one ends in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products, exact also where steps on the way do not fit 64 bits."""
    most = sum(abs(int(q)) * int(m) for q, m in zip(query, np.abs(rows).max(axis=0, initial=0), strict=True))
    if most < 2**63:
        return rows @ query
    products = rows.astype(object) @ query.astype(object)
    if any(not -(2**63) <= p < 2**63 for p in products):
        raise ValueError("a score does not fit 64 bits; use a smaller scale")
    return products.astype(np.int64)


def _search(k: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids, is_query = table.column("vec_id").to_numpy(), table.column("is_query").to_numpy().astype(bool)
        vectors = _matrix(table.column("vector").combine_chunks())
        rows, row_ids = vectors[~is_query], ids[~is_query]
        index, out = SlicedIndex(rows) if len(rows) else None, []
        for own, query in zip(ids[is_query], vectors[is_query], strict=True) if index else ():
            own_rows = np.searchsorted(row_ids, own, "right") - np.searchsorted(row_ids, own)
            best = index.best(query, min(k + own_rows, len(rows)))
            best = best[row_ids[best] != own]
            score = _products(rows[best], query)
            first = np.lexsort((row_ids[best], -score))[:k]
            out.append((np.full(len(first), own), row_ids[best][first], score[first]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns, strict=True)))

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, vector: str = "embedding") -> DataFrame:
    """The k rows of ``vectors`` with the highest scores for every row of ``queries``.

    Both hold vec_id and the vector column; components are floor(scale * x).
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id. A query is never matched with its own id. Rows without id, and
    vectors that are null or hold null or non-finite components, take no
    part. A query whose id is repeated counts once. Components or scores that
    do not fit 64 bits raise an error.
    """
    scaled = lambda x: x.cast("double") * scale
    whole = lambda x: F.when(F.abs(scaled(x)) < LIMIT, F.floor(scaled(x))).otherwise(
        F.raise_error(F.lit("a vector's component is too large; use a smaller scale")).cast("bigint"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    quantised = lambda df: df.where(F.col("vec_id").isNotNull() & F.col(vector).isNotNull()).where(F.forall(vector, finite)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(vector, whole).alias("vector")
    )
    rows, asked = quantised(vectors), quantised(queries).dropDuplicates(["vec_id"])
    n_rows, n_asked = rows.count() // BLOCK_ROWS + 1, asked.count() // BLOCK_QUERIES + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    tasks = rows.withColumn("rows", block(n_rows)).withColumn("asked", every(n_asked)).withColumn("is_query", F.lit(False)).unionByName(
        asked.withColumn("asked", block(n_asked)).withColumn("rows", every(n_rows)).withColumn("is_query", F.lit(True))
    )
    found = tasks.groupBy("rows", "asked").applyInArrow(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
