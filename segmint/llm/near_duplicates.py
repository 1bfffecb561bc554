"""Near-duplicate documents by bottom-k sketches and exact similarity of shingle sets.

A document's set is its distinct five-word shingles. Its sketch keeps the k
smallest hashes, all from one hash function. Documents with equal sets form
one class. Classes that share a rare retained value meet in that value's
inverted list; lists that touch form a neighbourhood. Within neighbourhoods,
shared retained values give an estimate for each pair, and the full sets
decide. Large neighbourhoods are compared in blocks: first all against a few
members, which links nearly everything, then the unlinked rest against all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.llm.batches import Block, blocks, mixed, with_columns
from segmint.llm.components import components
from segmint.llm.storage import possibly_in
from segmint.session import stored

SHINGLE_WORDS = 5
RETAINED = 64
# Of 64 values retained from the union of two sets with similarity 0.75, about
# 48 are shared, and fewer than 26 in less than one pair of 10**9.
LEAST_SHARED = 26
# Classes and shingles of a neighbourhood that are compared as one block.
BLOCK_CLASSES, BLOCK_SHINGLES = 128, 500_000


def shingle_sets(block: Block, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each document's distinct shingle hashes, sorted; with fewer words, one hash of them all."""
    block = block.lowered()
    words, bounds = block.span_hashes(*block.words), block.word_bounds.tolist()
    step = np.uint64(0xD6E8FEB86659FD93)
    shingles = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size if len(shingles) else 0):
        shingles = shingles * step + words[i : i + len(shingles)]
    shingles = mixed(shingles)
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        if last - first >= size:
            yield np.unique(shingles[first : last - size + 1])
        elif last > first:
            whole = np.array([last - first], np.uint64)
            for word in words[first:last]:
                whole = whole * step + word
            yield mixed(whole)
        else:
            yield np.zeros(0, np.uint64)


def set_key(shingles: np.ndarray) -> bytes | None:
    """A 128-bit key of a set; None for the empty set."""
    return np.array([shingles.sum(), mixed(shingles ^ np.uint64(77)).sum()]).tobytes() if len(shingles) else None


def sketches(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``set_key``, ``n_shingles`` and ``sketch`` to every document."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        keys, sizes, kept = [], [], []
        for block in blocks(batch.column(text)):
            for shingles in shingle_sets(block):
                keys.append(set_key(shingles))
                sizes.append(len(shingles))
                kept.append(shingles[:RETAINED].view(np.int64))
        return {"set_key": pa.array(keys, pa.binary()), "n_shingles": pa.array(sizes, pa.int64()), "sketch": pa.array(kept, pa.list_(pa.int64()))}

    fields = {"set_key": T.BinaryType(), "n_shingles": T.LongType(), "sketch": T.ArrayType(T.LongType())}
    return with_columns(docs, compute, fields)


def neighbourhoods(classes: DataFrame, percent: int) -> DataFrame:
    """Classes that may have a similar one, as (set_key, hood); all similar pairs share a hood.

    Two sketches that share at least t of their values also share one of
    their size - t + 1 rarest. Only those are listed, so a passage that many
    documents contain brings no documents together by itself.
    """
    retained = F.size("sketch")
    shared = F.when(retained * 100 < RETAINED * percent, F.ceil(retained * percent / 100)).otherwise(F.lit(LEAST_SHARED))
    values = classes.select("set_key", (retained - shared + 1).alias("_listed"), retained.alias("_size"), F.explode("sketch").alias("value"))
    repeated = values.groupBy("value").agg(F.count("*").alias("_n")).where("_n > 1")
    listed = (
        values.join(repeated, "value").groupBy("set_key", "_listed", "_size")
        .agg(F.sort_array(F.collect_list(F.struct("_n", "value"))).alias("_rare"))
        # Values that occur once are the rarest, and list nothing.
        .withColumn("_rare", F.slice("_rare", 1, F.greatest(F.col("_listed") - (F.col("_size") - F.size("_rare")), F.lit(0)).cast("int")))
        .select("set_key", F.explode("_rare.value").alias("value"))
    )
    listed = stored(listed, "near-lists")
    first = listed.groupBy("value").agg(F.min("set_key").alias("b"))
    found = components(listed.join(first, "value").select(F.col("set_key").alias("a"), "b"), "near-hoods")
    return found.select(F.col("node").alias("set_key"), F.col("root").alias("hood")).union(
        found.select("root", "root").distinct()
    )


class _Lists:
    """Inverted lists of some sets: how many values each shares with a given set."""

    def __init__(self, sets: list[np.ndarray], listed: np.ndarray):
        values = np.concatenate([sets[i] for i in listed])
        owner = np.repeat(listed, [len(sets[i]) for i in listed])
        order = np.argsort(values, kind="stable")
        self.values, self.owner, self.n = values[order], owner[order], len(sets)

    def shared(self, mine: np.ndarray) -> np.ndarray:
        low = np.searchsorted(self.values, mine, "left")
        count = np.searchsorted(self.values, mine, "right") - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.bincount(self.owner[at], minlength=self.n)


_FILL = np.uint64(2**64 - 1)


def estimated_similarity(mine: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Share of the smallest values of each union that both sketches hold; short sketches end in _FILL."""
    merged = np.sort(np.hstack([np.broadcast_to(mine, others.shape), others]), axis=1)
    real = merged[:, 1:] != _FILL
    double = (merged[:, 1:] == merged[:, :-1]) & real
    rank = np.arange(2, merged.shape[1] + 1) - np.cumsum(double, axis=1)
    size = np.minimum(np.where(real, rank, 1).max(axis=1), RETAINED)
    return (double & (rank <= RETAINED)).sum(axis=1) / size


def similar_links(sets: list[np.ndarray], pivot: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set that it is linked with through similar pairs.

    Sets are compared with those marked in ``pivot``; where all are marked,
    with one another. Pairs that are linked already need no comparison.
    """
    label = np.arange(len(sets))
    kept = np.full((len(sets), RETAINED), _FILL)
    for row, s in zip(kept, sets, strict=True):
        row[: len(s)] = s[:RETAINED]
    listed = np.flatnonzero(pivot)
    if not len(listed):
        return label
    retained, full = _Lists([s[:RETAINED] for s in sets], listed), _Lists(sets, listed)
    size = np.array([len(s) for s in sets])
    floor = percent / 100 - 0.3  # over five standard deviations of the estimate
    for i in range(len(sets)) if pivot.all() else np.flatnonzero(~pivot):
        shared = retained.shared(sets[i][:RETAINED])
        near = np.flatnonzero((shared >= floor * min(size[i], RETAINED)) & (label != label[i]))
        near = near[estimated_similarity(kept[i], kept[near]) >= floor] if len(near) else near
        if len(near):
            common = full.shared(sets[i])[near]
            for j in near[100 * common >= percent * (size[i] + size[near] - common)]:
                low, high = sorted((label[i], label[j]))
                label[label == high] = low
    return label


def _compare(parts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between similar sets of each part; parts hold hood, part, pivot and text."""

    def run(table: pa.Table) -> pa.Table:
        sets = [s for block in blocks(table.column("text")) for s in shingle_sets(block)]
        label = similar_links(sets, table.column("pivot").to_numpy().astype(bool), percent)
        linked = np.flatnonzero(label != np.arange(len(sets)))
        keys = lambda rows: pa.array([set_key(sets[i]) for i in rows], pa.binary())
        return pa.table({"a": keys(linked), "b": keys(label[linked])})

    return parts.groupBy("hood", "part").applyInArrow(run, "a binary, b binary")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose sets have 100 * intersection >= ``percent`` * union, also over several steps.

    ``docs`` holds doc_id and text. Returns doc_id, n_shingles, component_id
    (the smallest doc_id of the group) and kept (whether that is the row's
    own) for every row. A text without words is linked with nothing. Rows
    that repeat an id count as one document; a null id is never the smallest.
    """
    docs = docs.select("doc_id", "text")
    sets = stored(sketches(docs).drop("text"), "near-sets")
    classes = stored(
        sets.where("set_key is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")),
        "near-classes",
    )
    members = classes.drop("sketch").join(neighbourhoods(classes, percent), "set_key")
    sizes = members.groupBy("hood").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_CLASSES, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("n_parts")
    )
    members = stored(
        members.join(sizes, "hood").withColumn("part", F.pmod(F.xxhash64("set_key"), "n_parts").cast("int")), "near-members"
    )
    # Only members' texts are compared; they are taken from the documents once.
    wanted = members.select("set_key", F.col("first_id").alias("doc_id"))
    kept = stored(wanted.join(possibly_in(docs, wanted, "doc_id"), "doc_id").select("set_key", "text"), "near-texts")
    texts = lambda rows: rows.join(kept, "set_key").select("hood", "part", "pivot", "text")

    # Everything against the members of part 0, which go to every part.
    everywhere = F.when(F.col("part") == 0, F.sequence(F.lit(0), F.col("n_parts") - 1)).otherwise(F.array("part"))
    first = members.withColumn("pivot", F.col("part").isin(0) | (F.col("n_parts") == 1)).withColumn("part", F.explode(everywhere))
    links = stored(_compare(texts(first), percent), "near-links")
    large = members.where("n_parts > 1")
    if not large.isEmpty():
        # What is not linked with most of its neighbourhood, against all of it.
        roots = components(links, "near-roots").withColumnRenamed("node", "set_key")
        rooted = large.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
        main = rooted.groupBy("hood", "root").agg(F.count("*").alias("_n")).groupBy("hood").agg(F.max(F.struct("_n", "root"))["root"].alias("main"))
        rest = rooted.join(main, "hood").where("root <> main")
        groups = rest.groupBy("hood").agg(F.ceil(F.count("*") / BLOCK_CLASSES).cast("int").alias("n_groups"))
        rest = rest.join(groups, "hood").withColumn("group", F.pmod(F.xxhash64("set_key", F.lit(1)), "n_groups"))
        pair = lambda part, group: (F.col(part) * F.col("n_groups") + F.col(group)).cast("long").alias("part")
        against = rest.withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))).select(
            "set_key", "hood", pair("_part", "group"), F.lit(True).alias("pivot")
        )
        whole = large.join(groups, "hood").withColumn("_group", F.explode(F.sequence(F.lit(0), F.col("n_groups") - 1))).select(
            "set_key", "hood", pair("part", "_group"), F.lit(False).alias("pivot")
        )
        links = links.union(stored(_compare(texts(against.union(whole)), percent), "near-links"))
    roots = components(links, "near-roots").withColumnRenamed("node", "set_key")
    ids = classes.select("set_key", "first_id")
    linked = ids.join(roots.union(roots.select("root", "root").distinct()), "set_key")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("smallest"))
    named = ids.join(linked.join(smallest, "root").select("set_key", "smallest"), "set_key", "left").select(
        "set_key", F.coalesce("smallest", "first_id").alias("smallest")
    )
    component = F.coalesce("smallest", "doc_id")
    return sets.drop("sketch").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
