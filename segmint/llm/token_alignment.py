"""Which tokens of one tokenizer line up with which of another, counted over a corpus.

Both tokenizers cut the same bytes: a space and the text. Where tokens of both
end at the same byte they are linked. Links are kept as an inverted index: for
each pair of ids, a compressed bitmap of the documents that hold the pair, and
further bitmaps for the binary digits of how often. Documents are numbered
within chunks, so bitmaps of different chunks never overlap: their union is
counted by adding up their bits. Each pair's score then goes back to the
documents in its bitmaps.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from segmint.session import stored

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Documents that are encoded together.
BLOCK_DOCS = 64
# A chunk ends with the document that brings it to this many links, or with this many documents.
CHUNK_LINKS, CHUNK_DOCS = 1 << 21, 1 << 16
_INDEX = (
    "chunk long, slot int, doc_id {id}, n_a long, n_b long, n_groups long, groups_sha256 string, "
    "a int, b int, digit int, dense boolean, docs binary"
)


@dataclass
class Tokenizers:
    """Byte-level BPE ranks (tokenizer A) and a SentencePiece model (B), as the contents of their files."""

    ranks: bytes
    pieces: bytes
    pattern: str = SPLIT_PATTERN

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pieces": self.pieces, "pattern": self.pattern}

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())}

    @cached_property
    def _a(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=self.pattern, mergeable_ranks=self._ranks, special_tokens={})

    @cached_property
    def _b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.pieces)

    @cached_property
    def _a_lengths(self) -> np.ndarray:
        lengths = np.zeros(max(self._ranks.values()) + 1, np.int64)
        lengths[list(self._ranks.values())] = [len(token) for token in self._ranks]
        return lengths

    @cached_property
    def _b_bytes(self) -> list[bytes]:
        model = self._b
        return [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        ]

    @cached_property
    def _b_lengths(self) -> np.ndarray:
        return np.array([len(token) for token in self._b_bytes])

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of A and of B for each text with a space before it; none where B's tokens are not its bytes.

        A keeps all bytes by construction.
        """
        found, none = [], np.zeros(0, np.int64)
        for text, b in zip(texts, self._b.encode(texts, num_threads=1), strict=True):
            spaced = " " + text
            if not text or b"".join(map(self._b_bytes.__getitem__, b)) != spaced.encode():
                found.append((none, none))
            else:
                a = self._a.encode_to_numpy(spaced, disallowed_special=())
                found.append((a.astype(np.int64), np.array(b, np.int64)))
        return found

    def ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The byte at which each token ends, for ids of A and of B over the same bytes."""
        return np.cumsum(self._a_lengths[a]), np.cumsum(self._b_lengths[b])


def read_tokenizers(ranks: str, pieces: str) -> Tokenizers:
    """Read a file of BPE ranks and a SentencePiece model that the calling process can see; tasks get their contents."""
    with open(ranks, "rb") as a, open(pieces, "rb") as b:
        return Tokenizers(a.read(), b.read())


def _digits(ids: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Each id's decimal digits and the mark after it as eight bytes, with zeros between."""
    out, rest = np.zeros((len(ids), 8), np.uint8), ids.copy()
    out[:, 7] = marks
    for place in range(6, -1, -1):
        out[:, place] = np.where((rest > 0) | (place == 6), 48 + rest % 10, 0)
        rest //= 10
        if not rest.any():
            break
    return out


def _group_text(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> bytes:
    """``a1,a2|b1;a3|b2,b3``: the ids of each group, given the positions of its last tokens."""
    marks_a, marks_b = np.full(len(a), ord(",")), np.full(len(b), ord(","))
    marks_a[last_a], marks_b[last_b] = ord("|"), ord(";")
    marks_b[-1:] = 0
    group_a = np.searchsorted(last_a, np.arange(len(a)))
    group_b = np.searchsorted(last_b, np.arange(len(b)))
    text = np.zeros((len(a) + len(b), 8), np.uint8)
    text[np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]] = _digits(a, marks_a)
    text[np.arange(len(b)) + (last_a + 1)[group_b]] = _digits(b, marks_b)
    return text[text != 0].tobytes()


def _bitmaps(groups: np.ndarray, slots: np.ndarray, n_slots: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """One compressed bitmap for each group of slots (sorted by group): group, whether dense, bytes.

    A dense bitmap has a bit for each slot; a sparse one lists its slots as 16-bit numbers.
    """
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    counts = np.diff(starts, append=len(groups))
    dense = counts * 16 > n_slots
    rows = np.flatnonzero(dense)
    bits = np.zeros((len(rows), n_slots), bool)
    in_dense = np.repeat(dense, counts)
    bits[np.repeat(np.arange(len(rows)), counts[rows]), slots[in_dense]] = True
    packed = np.packbits(bits, axis=1)
    parts = pa.concat_arrays([
        _binary(slots[~in_dense].astype("<u2").tobytes(), 2 * counts[~dense]),
        _binary(packed.tobytes(), np.full(len(rows), packed.shape[1])),
    ])
    order = np.concatenate([np.flatnonzero(~dense), rows])
    return groups[starts][order], dense[order], parts


def _binary(data: bytes, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _postings(a: np.ndarray, b: np.ndarray, slots: np.ndarray, n_slots: int) -> Iterator[dict[str, pa.Array]]:
    """Bitmaps of a chunk's links: digit -1 marks the documents of a pair, digit j those where bit j of its further links is set."""
    places, links = np.unique(a << 40 | b << 16 | slots, return_counts=True)
    for digit in range(-1, int((links - 1).max(initial=0)).bit_length()):
        held = places if digit < 0 else places[(links - 1) >> digit & 1 > 0]
        pairs, dense, docs = _bitmaps(held >> 16, held & 0xFFFF, n_slots)
        yield {
            "a": pa.array(pairs >> 24, pa.int32()), "b": pa.array(pairs & 0xFFFFFF, pa.int32()),
            "digit": pa.array(np.full(len(pairs), digit), pa.int32()), "dense": pa.array(dense), "docs": docs,
        }


class _Chunk:
    """Documents and links gathered until there are enough for one set of bitmaps."""

    def __init__(self, number: int):
        self.number, self.docs, self.links, self.n_links = number, [], [], 0

    def add(self, doc_id: object, a: np.ndarray, b: np.ndarray, tokenizers: Tokenizers) -> None:
        ends_a, ends_b = tokenizers.ends(a, b)
        _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        digest = sha256(_group_text(a, b, last_a, last_b)).hexdigest() if len(a) else ""
        self.links.append((a[last_a], b[last_b], np.full(len(last_a), len(self.docs))))
        self.docs.append((doc_id, len(a), len(b), len(last_a), digest))
        self.n_links += len(last_a)

    @property
    def full(self) -> bool:
        return self.n_links >= CHUNK_LINKS or len(self.docs) >= CHUNK_DOCS

    def rows(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        def batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            columns["chunk"] = pa.array(np.full(n, self.number))
            return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

        if self.docs:
            ids, n_a, n_b, n_groups, digests = zip(*self.docs, strict=True)
            yield batch({
                "slot": pa.array(range(len(ids)), pa.int32()), "doc_id": pa.array(ids, schema.field("doc_id").type),
                "n_a": pa.array(n_a, pa.int64()), "n_b": pa.array(n_b, pa.int64()), "n_groups": pa.array(n_groups, pa.int64()),
                "groups_sha256": pa.array(digests),
            })
        if self.n_links:
            a, b, slots = (np.concatenate(column) for column in zip(*self.links, strict=True))
            yield from map(batch, _postings(a, b, slots, len(self.docs)))


def index_links(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Encode all texts once; rows are documents (with a ``slot``) and bitmaps of pairs (with ``a`` and ``b``), by chunk."""
    schema = _INDEX.format(id=docs.schema["doc_id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        chunk = _Chunk(number)
        for batch in batches:
            ids, texts = batch.columns
            for at in range(0, len(texts), BLOCK_DOCS):  # few at a time: tokens take more room than text
                part = [t or "" for t in texts.slice(at, BLOCK_DOCS).to_pylist()]
                for doc_id, (a, b) in zip(ids.slice(at, BLOCK_DOCS).to_pylist(), tokenizers.encode(part), strict=True):
                    chunk.add(doc_id, a, b, tokenizers)
                    if chunk.full:
                        yield from chunk.rows(arrow)
                        chunk = _Chunk(number := number + 1)
        yield from chunk.rows(arrow)

    arrow = to_arrow_schema(_parse_datatype_string(schema))
    return stored(docs.select("doc_id", "text").mapInArrow(run, schema), "token-links")


def pair_counts(index: DataFrame) -> DataFrame:
    """Documents and links of each pair of ids, and whether no other ``a`` has more links with its ``b``."""
    bits = F.when(F.col("dense"), F.bitmap_count("docs")).otherwise(F.length("docs") / 2).cast("long")
    further = F.when(F.col("digit") < 0, bits).otherwise(bits * F.pow(F.lit(2), "digit").cast("long"))
    counts = index.where("a IS NOT NULL").groupBy("a", "b").agg(
        F.sum(F.when(F.col("digit") < 0, bits)).alias("n_docs"), F.sum(further).alias("n_links")
    )
    return counts.withColumn("best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("b")))


def _slots(dense: bool, docs: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(docs, np.uint8))) if dense else np.frombuffer(docs, "<u2")


def _scored(chunk: pa.Table) -> pa.Table:
    """Add up, for each document of a chunk, the counts of its links and those that are the best of their ``b``."""
    docs = chunk.filter(pc.is_valid(chunk["slot"]))
    sums, best = np.zeros((2, len(docs)), np.int64)
    pairs = chunk.filter(pc.is_null(chunk["slot"])).select(["dense", "docs", "digit", "pair_links", "best"])
    for part in pairs.to_batches(max_chunksize=1 << 16):
        dense, bitmaps, digit, links, is_best = part.columns
        dense, digit = dense.to_numpy(zero_copy_only=False), digit.to_numpy()
        times = np.left_shift(1, np.maximum(digit, 0))
        slots = [_slots(*row) for row in zip(dense, bitmaps.to_pylist(), strict=True)]
        sizes, slots = [len(s) for s in slots], np.concatenate(slots)
        np.add.at(sums, slots, np.repeat(times * links.to_numpy(), sizes))
        np.add.at(best, slots, np.repeat(times * is_best.to_numpy(zero_copy_only=False), sizes))
    at = docs["slot"].to_numpy()
    kept = docs.select(["doc_id", "n_a", "n_b", "n_groups"])
    new = {"n_links": docs["n_groups"], "n_best": pa.array(best[at]), "count_sum": pa.array(sums[at]), "groups_sha256": docs["groups_sha256"]}
    for name, column in new.items():
        kept = kept.append_column(name, column)
    return kept


def align(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Token counts, groups and links of every document, with how common its links are in all documents.

    Bytes where tokens of both tokenizers end cut the text into groups; the
    last tokens of a group are linked. ``n_best`` counts links whose pair is
    linked as often as any with the same id of B, ``count_sum`` adds up how
    often the pairs are linked. ``groups_sha256`` is over the ids of all groups.

    Null and empty texts, and texts that B does not keep byte for byte, have
    no tokens: all counts are 0 and the digest is ''. Each row counts for
    itself, also where rows or ids repeat or an id is null. Other columns are
    left out. A task holds a whole text with its tokens, about 50 bytes for
    each byte of text.
    """
    index = index_links(docs, tokenizers)
    scores = pair_counts(index).select("a", "b", F.col("n_links").alias("pair_links"), "best")
    pairs = index.where("a IS NOT NULL").join(scores, ["a", "b"]).select("chunk", "digit", "dense", "docs", "pair_links", "best")
    rows = index.where("slot IS NOT NULL").select("chunk", "slot", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.unionByName(pairs, allowMissingColumns=True).groupBy("chunk").applyInArrow(
        _scored, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
