"""The prefix tree of conversations: which openings they share, and what sharing them saves.

Conversations are sorted by their turns and cut into ranges at splitters. Only
nodes on the path of a splitter can have conversations in several ranges; these
form a small skeleton that every task gets. A task finishes all other nodes of
its range in one pass, and leaves its part of each skeleton node to be added up.
"""

from __future__ import annotations

import struct
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.session import stored

# A turn in a path: the 16-byte digest of role and text, then the text's length in 4 bytes.
TURN = 20
SAMPLE_PER_RANGE = 32
BATCH_ROWS = 1 << 14
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_FOUND = f"kind string, skeleton int, {_NODE}, ids binary"
_NO_ENDS = sha256(b"").hexdigest()


@dataclass
class Skeleton:
    """The tree of the splitters' paths; node 0 is the root, and parents come before their children."""

    splitters: list[tuple[bytes, int]]
    children: dict[tuple[int, bytes], int] = field(default_factory=dict)
    nodes: list[tuple[int, int, int]] = field(default_factory=lambda: [(-1, 0, 0)])  # parent, depth, bytes of the last text

    def __post_init__(self) -> None:
        for path, _ in self.splitters:
            node = 0
            for at in range(0, len(path), TURN):
                turn = path[at : at + TURN]
                if (node, turn) not in self.children:
                    self.children[node, turn] = len(self.nodes)
                    self.nodes.append((node, at // TURN + 1, _text_bytes(turn)))
                node = self.children[node, turn]


def _text_bytes(turn: bytes) -> int:
    return struct.unpack(">I", turn[16:])[0]


def _decimal(ids: Iterable[int]) -> bytes:
    return ",".join(map(str, ids)).encode()


class _Node:
    """An open node of the pass over a range."""

    __slots__ = ("skeleton", "text_bytes", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends", "below")

    def __init__(self, skeleton: int | None, text_bytes: int):
        self.skeleton, self.text_bytes, self.conv_id = skeleton, text_bytes, None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.ends: list[int] = []  # conversations that end here and are not digested yet
        self.below: list[tuple] = []  # finished children, which wait for this node's smallest conversation


class _Pass:
    """One pass over sorted conversations; ``rows`` gathers what is finished."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton, self.rows = skeleton, []
        self.open, self.path = [_Node(0, 0)], b""
        self.digests: list = [None]  # running digest of each open node's ends

    def add(self, path: bytes, conv_id: int) -> None:
        if path != self.path:
            shared, most = 0, min(len(path), len(self.path))
            while shared < most and path[shared : shared + TURN] == self.path[shared : shared + TURN]:
                shared += TURN
            while len(self.open) > shared // TURN + 1:
                self.close()
            for at in range(shared, len(path), TURN):
                turn, above = path[at : at + TURN], self.open[-1].skeleton
                node = None if above is None else self.skeleton.children.get((above, turn))
                self.open.append(_Node(node, _text_bytes(turn)))
                self.digests.append(None)
            self.path = path
        node = self.open[-1]
        node.n_convs += 1
        if node.conv_id is None or conv_id < node.conv_id:
            node.conv_id = conv_id
        node.ends.append(conv_id)
        if len(node.ends) >= BATCH_ROWS:
            self.flush_ends()

    def flush_ends(self) -> None:
        """Digest the ends of the last open node, or pass them on where other ranges may hold more of them."""
        node = self.open[-1]
        if not node.ends:
            return
        ids = _decimal(node.ends)
        if node.skeleton is not None:
            self.rows.append(("ends", node.skeleton, node.ends[0], *[None] * 7, ids))
        elif self.digests[-1] is None:
            self.digests[-1] = sha256(ids)
        else:
            self.digests[-1].update(b"," + ids)
        node.ends = []

    def close(self) -> None:
        self.flush_ends()
        node, digest = self.open.pop(), self.digests.pop()
        if node.skeleton is not None:
            if node.n_convs:
                counts = (node.n_convs, node.n_children, node.n_leaves, node.saved)
                self.rows.append(("part", node.skeleton, node.conv_id, None, None, *counts, None, None))
            return
        above = self.open[-1]
        node.n_leaves = node.n_leaves or 1
        node.saved += (node.n_convs - 1) * node.text_bytes
        self.rows += [("node", None, conv_id, depth, node.conv_id, *rest, None) for conv_id, depth, *rest in node.below]
        row = (node.conv_id, len(self.open), node.n_convs, node.n_children, node.n_leaves, node.saved, digest.hexdigest() if digest else _NO_ENDS)
        if above.skeleton is None:
            above.below.append(row)
        else:
            self.rows.append(("node", above.skeleton, row[0], row[1], None, *row[2:], None))
        above.n_convs += node.n_convs
        above.n_children += 1
        above.n_leaves += node.n_leaves
        above.saved += node.saved
        if above.conv_id is None or node.conv_id < above.conv_id:
            above.conv_id = node.conv_id


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's turns as one binary ``path``, in which equal openings are equal bytes."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    size = F.lpad(F.hex(F.octet_length(text)), 8, "0")
    found = turns.select("conv_id", F.struct(F.col("turn").isNotNull(), "turn", F.concat(digest, size).alias("key")).alias("_turn"))
    if conversations is not None:
        found = found.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("_turn"))
    return found.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(F.array_join(ordered["key"], "")).alias("path"))


def _splitters(found: DataFrame, ranges: int) -> list[tuple[bytes, int]]:
    """Paths and ids that cut the sorted conversations into about equal ranges, from a small sample."""
    sample = found.orderBy(F.xxhash64("conv_id"), "conv_id").limit(ranges * SAMPLE_PER_RANGE).collect()
    places = sorted((bytes(r.path), r.conv_id) for r in sample)
    return places[SAMPLE_PER_RANGE::SAMPLE_PER_RANGE]


def _whole_skeleton(skeleton: Skeleton, parts: dict[int, tuple], digests: dict[int, str]) -> list[tuple]:
    """Rows of the skeleton's nodes, with their number first, from what the ranges found beside its own links."""
    sums = [list(parts.get(i, (None, 0, 0, 0, 0))) for i in range(len(skeleton.nodes))]
    for i in range(len(skeleton.nodes) - 1, -1, -1):  # children first
        parent, _, text_bytes = skeleton.nodes[i]
        conv_id, n_convs, _, n_leaves, saved = sums[i]
        sums[i][3] = n_leaves = n_leaves or 1
        sums[i][4] = saved = saved + (n_convs - 1) * text_bytes
        if parent >= 0:
            above = sums[parent]
            above[0] = conv_id if above[0] is None else min(above[0], conv_id)
            above[1:] = above[1] + n_convs, above[2] + 1, above[3] + n_leaves, above[4] + saved
    return [
        (i, conv_id, depth, sums[parent][0] if parent >= 0 else None, *counts, digests.get(i, _NO_ENDS))
        for i, ((parent, depth, _), (conv_id, *counts)) in enumerate(zip(skeleton.nodes, sums, strict=True))
    ]


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each skeleton node, from its ends in order of their first id."""
    now, digest, done = None, None, []
    for batch in batches:
        for node, ids in zip(batch["skeleton"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if node == now:
                digest.update(b"," + ids)
            else:
                if digest:
                    done.append((now, digest.hexdigest()))
                now, digest = node, sha256(ids)
    if digest:
        done.append((now, digest.hexdigest()))
    yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.int32()), pa.array([d for _, d in done], pa.string())], ["skeleton", "digest"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening (the first turns, from none to all) of the conversations.

    Turns are rows of conv_id (a long), turn, role and text, in order of
    ``turn``, nulls first, ties by digest; a null role or text is empty.
    Conversations without turns can be named in ``conversations`` (conv_id);
    rows without conv_id are left out and repeated rows are repeated turns.
    No conversation gives no node. Other columns are ignored.

    ``conv_id`` is the smallest conversation that starts so, ``parent_conv_id``
    that of the opening one turn shorter, ``n_convs`` counts conversations,
    ``n_children`` the openings one turn longer, ``n_leaves`` those below that
    nothing continues. ``saved_tokens`` is the number of text bytes, here and
    below, that need no second computation when openings are shared, and
    ``ends_sha256`` digests the ids of conversations that end here. A task
    holds one conversation's digests, 20 bytes a turn, and its range's nodes.
    """
    spark = turns.sparkSession
    found = stored(paths(turns, conversations), "conversation-paths")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    skeleton = Skeleton(_splitters(found, ranges))
    shared = spark.sparkContext.broadcast(skeleton)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitters = shared.value.splitters
        for batch in batches:
            rows = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist(), strict=True)
            yield batch.append_column("range", pa.array([bisect_right(splitters, row) for row in rows], pa.int32()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = _Pass(shared.value)
        for batch in batches:
            for path, conv_id in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
                tree.add(path, conv_id)
            yield from written(tree)
        while tree.open:
            tree.close()
        yield from written(tree)

    def written(tree: _Pass) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(tree.rows), BATCH_ROWS):
            columns = zip(*tree.rows[at : at + BATCH_ROWS], strict=True)
            types = [pa.string(), pa.int32(), *[pa.int64()] * 7, pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
        tree.rows = []

    names = [column.split()[0] for column in _FOUND.split(", ")]
    placed = found.select("path", "conv_id").mapInArrow(place, "path binary, conv_id long, range int")
    ordered = placed.repartitionById(ranges, "range").sortWithinPartitions("path", "conv_id").select("path", "conv_id")
    nodes = stored(ordered.mapInArrow(scan, _FOUND), "conversation-nodes")

    parts = nodes.where("kind = 'part'").groupBy("skeleton").agg(
        F.min("conv_id"), *[F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    )
    ends = nodes.where("kind = 'ends'").select("skeleton", "conv_id", "ids")
    ends = ends.repartition("skeleton").sortWithinPartitions("skeleton", "conv_id").mapInArrow(_digest_ends, "skeleton int, digest string")
    parts = {r[0]: tuple(r[1:]) for r in parts.collect()}
    whole = _whole_skeleton(skeleton, parts, dict(map(tuple, ends.collect()))) if parts else []
    whole = spark.createDataFrame(whole, f"skeleton int, {_NODE}")
    above = F.broadcast(whole.select("skeleton", F.col("conv_id").alias("_above")))  # a node for each turn of a splitter at most
    inner = nodes.where("kind = 'node'").join(above, "skeleton", "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above"))
    columns = [column.split()[0] for column in _NODE.split(", ")]
    return whole.select(columns).union(inner.select(columns))
