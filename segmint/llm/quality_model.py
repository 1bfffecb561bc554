"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every word has a fixed sparse random index vector. A word's own vector is
the sum of the index vectors of its neighbours over the whole corpus, so
words used alike have like vectors. Words are hashed into a fixed number of
buckets, which bounds the vectors whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.llm.batches import IS_WORD, Block, blocks, with_columns
from segmint.llm.samples import collected, hash_sample

BUCKETS, DIMENSIONS, REACH = 1 << 13, 32, 2
SLICES = 32  # the vectors are summed in this many pieces
_SYMBOL = IS_WORD & (np.arange(256) < 128) & ~np.array([chr(i).isalnum() for i in range(256)])


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Word buckets of a block and where each document's begin; a run of symbols is a word of its own."""
    starts, ends = (np.concatenate(x) for x in zip(block.spans(_SYMBOL[block.data]), block.spans((IS_WORD & ~_SYMBOL)[block.data]), strict=True))
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    return (block.span_hashes(starts, ends) >> np.uint64(51)).astype(np.int64), np.searchsorted(starts, block.offsets)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two positions and two signs for each bucket."""
    draw = np.random.Generator(np.random.PCG64(3))
    return draw.integers(0, DIMENSIONS, (2, BUCKETS)), draw.choice([-1.0, 1.0], (2, BUCKETS))


def _neighbour_sums(texts: Iterator[Block]) -> np.ndarray:
    positions, signs = _index_vectors()
    total = np.zeros(BUCKETS * DIMENSIONS)
    for block in texts:
        words, bounds = tokens(block)
        doc = np.repeat(np.arange(len(block)), np.diff(bounds))
        for reach in range(1, REACH + 1):
            near = np.flatnonzero(doc[reach:] == doc[:-reach])
            left, right = words[near], words[near + reach]
            for word, other in ((left, right), (right, left)):
                for p, s in zip(positions, signs, strict=True):
                    total += np.bincount(word * DIMENSIONS + p[other], s[other], len(total))
    return total


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Vectors of all word buckets from every text, shape (BUCKETS, DIMENSIONS); a fixed size."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = _neighbour_sums(b for batch in batches for b in blocks(batch.column(0)))
        if total.any():
            parts = [p.tobytes() for p in np.split(total.astype(np.float32), SLICES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "sums"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * DIMENSIONS // SLICES)
        for batch in batches:
            for part in batch.column("sums"):
                total += np.frombuffer(part.as_buffer(), np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["slice", "sums"])

    schema = "slice int, sums binary"
    parts = docs.select(text).mapInArrow(sums, schema).groupBy("slice").applyInArrow(add, schema).collect()
    total = np.zeros((SLICES, BUCKETS * DIMENSIONS // SLICES))
    for r in parts:
        total[r["slice"]] = np.frombuffer(bytes(r["sums"]))
    vectors = total.reshape(BUCKETS, DIMENSIONS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return vectors.astype(np.float32)


def pooled(block: Block, vectors: np.ndarray) -> np.ndarray:
    """Per document: the mean word vector, the mean change from word to word, and the log of the length."""
    words, bounds = tokens(block)
    size = np.diff(bounds)
    out = np.zeros((len(block), 2 * DIMENSIONS + 2), np.float32)
    out[:, -2], out[:, -1] = np.log1p(size) / 5, size > 0
    filled = np.flatnonzero(size)
    if len(filled):
        each = vectors[words]
        change = np.zeros_like(each)
        change[1:] = np.abs(each[1:] - each[:-1])
        change[bounds[filled]] = 0
        out[filled, :DIMENSIONS] = np.add.reduceat(each, bounds[filled], axis=0) / size[filled, None]
        out[filled, DIMENSIONS:-2] = np.add.reduceat(change, bounds[filled], axis=0) / np.maximum(size[filled, None] - 1, 1)
    return out


@dataclass(frozen=True)
class QualityNetwork:
    """Input scaling, two layers, and the temperature that makes scores match frequencies."""

    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.spread @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x.astype(float)) / self.temperature, -30, 30)))


def train(labels: list[int], features: np.ndarray, units: int = 24, steps: int = 600) -> QualityNetwork:
    """Fit the network on four fifths of the rows and its temperature on the rest."""
    x, y = features.astype(float), np.array(labels, float)
    held = np.arange(len(y)) % 5 == 4
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    z, goal = ((x - mean) / spread)[~held], y[~held]
    draw = np.random.Generator(np.random.PCG64(5))
    weights = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], units)), np.zeros(units), np.zeros(units), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        active = np.tanh(z @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-np.clip(active @ weights[2] + weights[3], -30, 30))) - goal) / len(goal)
        back = error[:, None] * weights[2] * (1 - active**2)
        gradients = [z.T @ back + 1e-4 * weights[0], back.sum(axis=0), active.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
        for w, g, m, v in zip(weights, gradients, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g**2 - v)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    net = QualityNetwork(mean, spread, weights[0], weights[1], weights[2], float(weights[3][0]), 1.0)
    if not held.any():
        return net
    logits, sign = net.logits(x[held]), 2 * y[held] - 1
    loss = lambda t: np.logaddexp(0, -sign * logits / t).mean()
    return QualityNetwork(**(vars(net) | {"temperature": float(min(np.geomspace(0.5, 10, 60), key=loss))}))


def _features_of(text: str, vectors: np.ndarray):
    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        rows = [row.tobytes() for block in blocks(batch.column(text)) for row in pooled(block, vectors)]
        return {"_features": pa.array(rows, pa.binary())}

    return compute


def fit(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, sample: int = 6000) -> QualityNetwork | None:
    """Train on at most ``sample`` labelled documents (labels: doc_id, quality); None without any."""
    chosen = hash_sample(labels.where("quality in (0, 1)"), "quality", sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    qualities, features = collected(with_columns(rows, _features_of("text", vectors), {"_features": T.BinaryType()}), "quality", "_features")
    return train(qualities, features) if qualities else None


def score(docs: DataFrame, network: QualityNetwork | None, vectors: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on) to every document.

    A null text counts as empty; empty texts are scored like others. Without
    a network every score is 0.5. Columns of these names are replaced.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = [network.scores(pooled(b, vectors)) if network else np.full(len(b), 0.5) for b in blocks(batch.column(text))]
        scores = np.concatenate([np.zeros(0), *found])
        return {"score": pa.array(scores), "predicted": pa.array((scores >= 0.5).astype(np.int32))}

    return with_columns(docs, compute, {"score": T.DoubleType(), "predicted": T.IntegerType()})
