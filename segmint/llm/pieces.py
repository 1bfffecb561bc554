"""SentencePiece encoding that keeps each piece's place in the source text.

A text is normalised by longest-prefix matching through the model's compiled
character map, and every normalised byte keeps the source byte that it came
from. Pieces of the normalised text thus have exact byte spans in the source.
"""

from __future__ import annotations

import struct
from array import array
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from segmint.llm.batches import with_columns

SPACE_MARK = "▁"


class CharacterMap:
    """The compiled map of a model: a double-array trie and the replacements it points to."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = array("I", compiled[4 : 4 + size])
        self.replacements = compiled[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, int] | None:
        """Length of the longest mapped prefix of ``data[at:]`` and its replacement's position."""
        units, found = self.units, None
        if not units:
            return None
        offset = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        node = offset(units[0])
        for i in range(at, len(data)):
            node ^= data[i]
            if node >= len(units) or units[node] & 0x800000FF != data[i]:
                break
            has_value = units[node] >> 8 & 1
            node ^= offset(units[node])
            if has_value:
                found = i + 1 - at, units[node] & 0x7FFFFFFF
        return found

    def replacement(self, position: int) -> bytes:
        return self.replacements[position : self.replacements.index(0, position)]


@dataclass
class PieceModel:
    """A SentencePiece model read from its serialized form."""

    serialized: bytes

    def __getstate__(self) -> dict:
        return {"serialized": self.serialized}

    @cached_property
    def _proto(self) -> model_pb2.ModelProto:
        proto = model_pb2.ModelProto()
        proto.ParseFromString(self.serialized)
        if proto.trainer_spec.treat_whitespace_as_suffix or not proto.normalizer_spec.escape_whitespaces:
            raise ValueError("models that mark spaces as suffixes, or not at all, are not supported")
        return proto

    @cached_property
    def _map(self) -> CharacterMap:
        return CharacterMap(self._proto.normalizer_spec.precompiled_charsmap)

    @cached_property
    def _decoder(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def _encoder(self) -> sentencepiece.SentencePieceProcessor:
        """The same pieces for text that is normalised already."""
        proto = model_pb2.ModelProto()
        proto.CopyFrom(self._proto)
        spec = proto.normalizer_spec
        spec.name, spec.precompiled_charsmap = "identity", b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        return sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())

    @cached_property
    def _names(self) -> list[str]:
        return [str(i) for i in range(len(self._proto.pieces))]

    @cached_property
    def _byte_lengths(self) -> np.ndarray:
        """Bytes of the normalised text that each piece stands for; 0 for the unknown piece."""
        return np.array([{1: len(p.piece.encode()), 4: len(p.piece.encode()), 6: 1}.get(p.type, 0) for p in self._proto.pieces])

    def normalised(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text, and for each of its bytes the start of its source in the UTF-8 text.

        The second part has one more entry, the source's length. It is None
        where the model keeps all characters: byte i then comes from byte i,
        apart from the space marks.
        """
        spec = self._proto.normalizer_spec
        if not self._map.units and not spec.remove_extra_whitespaces:
            plain = text.replace(" ", SPACE_MARK)
            return (SPACE_MARK + plain if spec.add_dummy_prefix and text else plain), None
        data, at, chars = text.encode(), 0, []  # (normalised character, start of its source)
        while at < len(data):
            if hit := self._map.longest(data, at):
                chars += [(c, at) for c in self._map.replacement(hit[1]).decode()]
                at += hit[0]
            else:
                width = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                chars.append((data[at : at + width].decode(), at))
                at += width
        if spec.remove_extra_whitespaces:
            kept: list[tuple[str, int]] = []
            for c in chars:
                if c[0] != " " or kept and kept[-1][0] != " ":
                    kept.append(c)
            end = len(data)
            while kept and kept[-1][0] == " ":
                end = kept.pop()[1]
            chars = kept
        else:
            end = len(data)
        if spec.add_dummy_prefix and chars:
            chars.insert(0, (" ", chars[0][1]))
        marked = [(SPACE_MARK if c == " " else c, at) for c, at in chars]
        return "".join(c for c, _ in marked), np.array([at for c, at in marked for _ in c.encode()] + [end])

    def _source_bytes(self, text: str, normal: str) -> np.ndarray:
        """The alignment where only spaces changed: a mark has three bytes, its space one."""
        data = np.frombuffer(normal.encode(), np.uint8)
        mark = (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81) if len(data) > 2 else np.zeros(0, bool)
        at = np.flatnonzero(mark)
        width = np.ones(len(data), np.int64)
        width[at + 1] = width[at + 2] = 0
        if SPACE_MARK in text:  # marks of the source itself keep their three bytes
            own = np.array([c == SPACE_MARK for c in text if c in (" ", SPACE_MARK)])
            own = np.concatenate([[False] * (len(at) - len(own)), own]).astype(bool)
            width[at[own] + 1] = width[at[own] + 2] = 1
        if self._proto.normalizer_spec.add_dummy_prefix and len(data):
            width[0] = 0
        return np.concatenate([[0], np.cumsum(width)])

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Piece ids of each text, without begin or end ids."""
        return self._encoder.encode([self.normalised(t)[0] for t in texts], num_threads=1) if texts else []

    def spans(self, text: str, ids: list[int]) -> np.ndarray:
        """Start and end of each piece in the UTF-8 bytes of ``text``, shape (pieces, 2).

        The space that a model puts before a text has no source bytes. Pieces
        of an unknown character take the bytes that lie between their neighbours.
        """
        normal, source = self.normalised(text)
        source = self._source_bytes(text, normal) if source is None else source
        lengths = self._byte_lengths[ids] if ids else np.zeros(0, np.int64)
        if (lengths == 0).any():
            surfaces = self._encoder.encode(normal, return_type="proto").pieces
            lengths = np.array([len(p.surface.encode()) for p in surfaces])
        ends = np.cumsum(lengths)
        return np.stack([source[ends - lengths], source[ends]], axis=1) if len(ids) else np.zeros((0, 2), np.int64)

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self._decoder.decode(ids, num_threads=1) if ids else []

    def id_text(self, ids: list[int]) -> str:
        """Decimal ids joined by commas."""
        return ",".join(map(self._names.__getitem__, ids))


def read_model(path: str) -> PieceModel:
    """Read a model file that the calling process can see; tasks get its contents."""
    with open(path, "rb") as f:
        return PieceModel(f.read())


def _placed(texts: pa.Array, model: PieceModel) -> tuple[list[list[int]], list[np.ndarray]]:
    """Piece ids of each text, and the pieces' spans in its bytes."""
    plain = [t or "" for t in texts.to_pylist()]
    ids = model.encode(plain)
    return ids, [model.spans(t, i) for t, i in zip(plain, ids, strict=True)]


def tokenize(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add ``pieces`` (ids), ``piece_starts`` and ``piece_ends`` (bytes of the source) to every document.

    A null or empty text has no pieces. Columns of these names are replaced.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        ids, spans = _placed(batch.column(text), model)
        return {
            "pieces": pa.array(ids, pa.list_(pa.int32())),
            "piece_starts": pa.array([s[:, 0] for s in spans], pa.list_(pa.int64())),
            "piece_ends": pa.array([s[:, 1] for s in spans], pa.list_(pa.int64())),
        }

    fields = {"pieces": T.IntegerType(), "piece_starts": T.LongType(), "piece_ends": T.LongType()}
    return with_columns(docs, compute, {k: T.ArrayType(t) for k, t in fields.items()})


def round_trip(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add the number of pieces and digests of what ``tokenize`` gives, and of the decoded text, to every document.

    ``ids_sha256`` is over the decimal ids joined by commas, ``spans_sha256``
    over each piece's start and end in turn as little-endian 64-bit numbers,
    ``decoded_sha256`` over the decoded text in UTF-8. A null text counts as
    empty.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        counts, ids_sha, spans_sha, decoded_sha = [], [], [], []
        texts = batch.column(text)
        for at in range(0, len(texts), 64):  # few documents at a time: ids and spans take more room than text
            ids, spans = _placed(texts.slice(at, 64), model)
            counts += map(len, ids)
            ids_sha += [sha256(model.id_text(i).encode()).hexdigest() for i in ids]
            spans_sha += [sha256(s.astype("<i8").tobytes()).hexdigest() for s in spans]
            decoded_sha += [sha256(t.encode()).hexdigest() for t in model.decode(ids)]
        return {
            "n_tokens": pa.array(counts, pa.int64()),
            "ids_sha256": pa.array(ids_sha, pa.string()),
            "spans_sha256": pa.array(spans_sha, pa.string()),
            "decoded_sha256": pa.array(decoded_sha, pa.string()),
        }

    digests = {name: T.StringType() for name in ("ids_sha256", "spans_sha256", "decoded_sha256")}
    return with_columns(docs, compute, {"n_tokens": T.LongType(), **digests})
