"""Remove text that occurs earlier in the corpus, byte by byte, and keep its first copy.

A byte goes if a string of 100 bytes that covers it also starts earlier.
Putting all suffixes of a corpus in order would move every byte many times,
so the suffixes are first narrowed down. Every 100-byte string holds an
anchor, the smallest of its 24-byte hashes; equal strings have equal anchors.
Consecutive strings with one anchor form a run. Only runs whose anchor occurs
again can hold earlier text:

- runs with equal bytes: all but the first are earlier text throughout;
- the first runs of different bytes around one anchor: their 100-byte strings
  are put in order, equal ones by place. A string that equals the neighbour
  before it occurs earlier;
- anchors with very many different surroundings: the same decision, made by
  grouping and joining hashes of the strings instead of gathering them.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.llm.batches import Block, blocks, with_columns
from segmint.session import stored

LENGTH, ANCHOR = 100, 24
WINDOW = LENGTH - ANCHOR + 1
# About as many runs are ordered in one task. An anchor with more has its strings grouped instead.
TASK_RUNS = 8000
_PLACE = np.uint64((1 << 28) - 1)  # low bits of a packed hash hold its place in the block


def runs(block: Block) -> tuple[np.ndarray, ...]:
    """Runs of a block's 100-byte strings with one anchor: document, start in it, number, anchor hash, hash of the bytes."""
    n = len(block.data) - LENGTH + 1
    empty = np.zeros(0, np.int64)
    if n <= 0:
        return empty, empty, empty, empty, empty
    at = np.arange(n + WINDOW - 1)
    hashes = block.span_hashes(at, at + ANCHOR)
    least = (hashes & ~_PLACE) | at.astype(np.uint64)
    for width in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-width], least[width:])
    least = np.minimum(least[: n], least[WINDOW - 64 : WINDOW - 64 + n])
    anchor = (least & _PLACE).astype(np.int64)
    doc = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    whole = doc[:n] == doc[LENGTH - 1 :]
    begins = whole.copy()
    begins[1:] &= ~(whole[:-1] & (anchor[1:] == anchor[:-1]) & (doc[1:n] == doc[: n - 1]))
    start = np.flatnonzero(begins)
    strings = np.add.reduceat(whole, start) if len(start) else empty
    content = block.span_hashes(start, start + strings + LENGTH - 1)
    return doc[start], start - block.offsets[doc[start]], strings, hashes[anchor[start]].view(np.int64), content.view(np.int64)


def _anchored(docs: DataFrame) -> DataFrame:
    """All runs as (anchor, content, key, at); ``at`` packs the start and the number of strings."""

    def run(batches):
        for batch in batches:
            key = batch.column("key").to_numpy()
            for block in blocks(batch.column("text")):
                doc, start, strings, anchor, content = runs(block)
                columns = [anchor, content, key[doc + block.first], start * 128 + strings]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "content", "key", "at"])

    return docs.select("key", "text").mapInArrow(run, "anchor long, content long, key long, at long")


def earlier_copies(strings: np.ndarray) -> np.ndarray:
    """Which rows (bytes, in order of place) equal an earlier row, by sorting them."""
    keys = np.ascontiguousarray(strings).view(f"S{strings.shape[1]}")[:, 0]
    order = np.argsort(keys, kind="stable")
    found = np.zeros(len(keys), bool)
    found[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return found


def _in_suffix_order(table: pa.Table) -> pa.Table:
    """Earlier text (key, low, high) among runs given with their bytes."""
    table = table.sort_by([("doc_id", "ascending"), ("key", "ascending"), ("start", "ascending")])
    key, start = table.column("key").to_numpy(), table.column("start").to_numpy()
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (start[1:] != start[:-1])  # a repeated row is the same document
    table, key, start = table.filter(pa.array(new)), key[new], start[new]
    data = b"".join(table.column("content").to_pylist())
    size = np.array([len(c) for c in table.column("content").to_pylist()])
    strings = size - LENGTH + 1
    owner = np.repeat(np.arange(len(size)), strings)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    places = np.repeat(np.cumsum(size) - size, strings) + offset
    views = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), LENGTH)
    found = np.flatnonzero(earlier_copies(views[places]))
    # neighbouring strings make one span
    first = np.ones(len(found), bool)
    first[1:] = (found[1:] != found[:-1] + 1) | (owner[found[1:]] != owner[found[:-1]])
    last = np.append(first[1:], True) if len(found) else first
    low = start[owner[found[first]]] + offset[found[first]]
    high = start[owner[found[last]]] + offset[found[last]] + LENGTH
    return pa.table({"key": key[owner[found[first]]], "low": low, "high": high})


def _contents(rows: DataFrame) -> DataFrame:
    """The bytes of each listed run, or for runs of crowded anchors a hash of each string."""

    def run(batches):
        names = ["anchor", "doc_id", "key", "start", "gram", "content"]
        types = [pa.int64()] * 5 + [pa.binary()]
        for batch in batches:
            lists = batch.column("runs").to_pylist()
            ids, keys = batch.column("doc_id").to_pylist(), batch.column("key").to_pylist()
            for block in blocks(batch.column("text")):
                out = [[] for _ in names]
                for i, base in enumerate(block.offsets[:-1].tolist()):
                    row = i + block.first
                    for r in lists[row]:
                        start, n = r["at"] >> 7, r["at"] & 127
                        if r["crowded"]:
                            at = np.arange(base + start, base + start + n)
                            grams = block.span_hashes(at, at + LENGTH).view(np.int64).tolist()
                            new = [(r["anchor"], ids[row], keys[row], start + j, g, None) for j, g in enumerate(grams)]
                        else:
                            content = block.data[base + start : base + start + n + LENGTH - 1].tobytes()
                            new = [(r["anchor"], ids[row], keys[row], start, None, content)]
                        for column, values in zip(out, zip(*new, strict=True), strict=True):
                            column.extend(values)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types, strict=True)], names)

    return rows.mapInArrow(run, "anchor long, doc_id long, key long, start long, gram long, content binary")


def earlier_text(docs: DataFrame) -> DataFrame:
    """Spans of earlier text, (key, low, high) in bytes, for documents (doc_id, key, text).

    ``key`` names a text; of several documents with one text, only the first counts.
    """
    first_ids = docs.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    anchored = _anchored(docs)
    repeated = anchored.groupBy("anchor").agg(F.count("*").alias("_n")).where("_n > 1").select("anchor")
    found = stored(anchored.join(repeated, "anchor").distinct().join(first_ids, "key"), "repeat-runs")
    firsts = stored(
        found.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "key", "at")).alias("first"), F.count("*").alias("_n")),
        "repeat-firsts",
    )
    start, strings = F.shiftright("at", 7), F.col("at").bitwiseAND(127)
    copies = (
        found.join(firsts.where("_n > 1").select("anchor", "content", "first"), ["anchor", "content"])
        .where("key <> first.key or at <> first.at")
        .select("key", start.alias("low"), (start + strings + LENGTH - 1).alias("high"))
    )
    contested = firsts.groupBy("anchor").agg(F.count("*").alias("_surroundings")).where("_surroundings > 1")
    listed = (
        firsts.join(contested, "anchor")
        .select("first.key", F.struct("anchor", "first.at", (F.col("_surroundings") > TASK_RUNS).alias("crowded")).alias("run"))
        .groupBy("key").agg(F.collect_list("run").alias("runs"))
        .join(first_ids, "key")
    )
    contents = stored(_contents(docs.join(listed, ["key", "doc_id"]).select("doc_id", "key", "text", "runs")), "repeat-contents")
    plain, crowded = contents.where("gram is null").drop("gram"), contents.where("gram is not null").drop("content").distinct()
    n_tasks = plain.count() // TASK_RUNS + 1
    ordered = plain.groupBy(F.pmod("anchor", F.lit(n_tasks)).alias("task")).applyInArrow(
        _in_suffix_order, "key long, low long, high long"
    )
    first_grams = crowded.groupBy("anchor", "gram").agg(F.min(F.struct("doc_id", "key", "start")).alias("first"), F.count("*").alias("_n"))
    matched = (
        crowded.join(first_grams.where("_n > 1"), ["anchor", "gram"]).where("key <> first.key or start <> first.start")
        .select("key", F.col("start").alias("low"), (F.col("start") + LENGTH).alias("high"))
    )
    return copies.union(ordered).union(matched)


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, in order."""
    out: list[tuple[int, int]] = []
    for low, high in sorted((s["low"], s["high"]) for s in spans):
        if out and low <= out[-1][1]:
            out[-1] = out[-1][0], max(high, out[-1][1])
        else:
            out.append((low, high))
    return out


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What stays of every document (doc_id, text) once earlier text is removed.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept_text,
    whose bytes that no longer form characters are replaced. Earlier is a
    smaller doc_id, or a smaller start in the same document. A null text is
    empty. Rows that repeat both id and text are one document and get equal
    results; a null id comes after all others.
    """
    # A null id is moved behind the others, so that it can be compared.
    last = F.lit(2**63 - 1)
    docs = docs.select(
        F.coalesce("doc_id", last).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"),
    )
    spans = earlier_text(docs).groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    first = docs.groupBy("key").agg(F.min("doc_id").alias("first_id")).join(spans, "key", "left")

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
        out = {n: [] for n in names}
        rows = zip(*(batch.column(c).to_pylist() for c in ("text", "doc_id", "first_id", "spans")), strict=True)
        for text, doc_id, first_id, spans in rows:
            data = text.encode()
            cut = [(0, len(data))] if doc_id != first_id and len(data) >= LENGTH else merged(spans or [])
            edges = [0, *(e for span in cut for e in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            values = len(data), len(data) - len(kept), len(cut), sha256(kept).hexdigest(), kept.decode(errors="replace")
            for n, v in zip(names, values, strict=True):
                out[n].append(v)
        return {n: pa.array(v, pa.string() if n.startswith("kept") else pa.int64()) for n, v in out.items()}

    fields = {n: T.LongType() for n in ("n_bytes", "n_removed", "n_spans")} | {n: T.StringType() for n in ("kept_sha256", "kept_text")}
    return with_columns(docs.join(first, "key"), compute, fields).select(F.nullif("doc_id", last).alias("doc_id"), *fields)
