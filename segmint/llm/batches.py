"""Arrow batches of documents, cut into blocks of text with word and span hashes.

A block holds the UTF-8 bytes of some documents end to end. Hashes of any
byte span come from one running sum per block, so a batch is hashed with a
few NumPy passes instead of a Python loop over words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Documents are hashed together up to this many bytes; a longer one has a block of its own.
BLOCK_BYTES = 1 << 19
# Batches are handled in parts of about this size, since results can be larger than texts.
PART_BYTES = 1 << 20
# Space and the control characters from tab to carriage return separate words.
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_CODES = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[:] = tables
    return _powers[0], _powers[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (an invertible mix)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def release_memory() -> None:
    """Give freed memory back to the system, so that workers waiting for their next task hold little."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


class Block:
    """Documents ``first`` to ``first + len(offsets) - 1`` of a batch, as bytes."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * _power_tables(len(self.data) + 1)[0][: len(self.data)], out=sums[1:])
        return sums

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte spans [start, end); equal bytes, equal hash."""
        inverse = _power_tables(len(self.data) + 1)[1]
        return mixed((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of True in ``inside``, cut at document borders."""
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        start, end = inside.copy(), inside.copy()
        start[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        borders = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        start[borders] = inside[borders]
        end[borders - 1] = inside[borders - 1]
        return np.flatnonzero(start), np.flatnonzero(end) + 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the words."""
        return self.spans(IS_WORD[self.data])

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Position of each document's first word in ``words``, and the end."""
        return np.searchsorted(self.words[0], self.offsets)

    def lowered(self) -> Block:
        """The block with A-Z in lower case; other characters stay."""
        upper = (self.data >= 65) & (self.data <= 90)
        return Block(self.first, self.data + upper.astype(np.uint8) * np.uint8(32), self.offsets)


def blocks(texts: pa.Array | pa.ChunkedArray, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield Block(row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


def with_columns(
    df: DataFrame, compute: Callable[[pa.RecordBatch], dict[str, pa.Array]], fields: dict[str, T.DataType]
) -> DataFrame:
    """Add the columns that ``compute`` derives from each Arrow batch.

    Columns of ``df`` with the same names (in any letter case) are replaced.
    """
    taken = {name.lower() for name in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    schema = T.StructType(kept + [T.StructField(n, t) for n, t in fields.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(batch.num_rows * PART_BYTES // max(batch.nbytes, 1), 1)
            for part in (batch.slice(at, rows) for at in range(0, batch.num_rows, rows)):
                new = compute(part)
                columns = [part.column(f.name) for f in kept] + [new[n] for n in fields]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in schema.fields])
        release_memory()

    return df.mapInArrow(run, schema)
