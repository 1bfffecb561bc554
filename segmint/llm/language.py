"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1. One linear classifier per bit
predicts that bit from hashed byte trigrams; the language whose codeword
costs the predictions least is chosen. Bits count by how well they separated
the training texts, so a few wrong bits do not change the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.llm.batches import Block, blocks, with_columns
from segmint.llm.samples import collected, even_sample

UNDETERMINED = "und"
BUCKETS = 2048
# Lower-case letters and bytes of non-ASCII characters count; all else is a word border.
_FOLD = np.zeros(256, np.uint32)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def trigram_features(block: Block) -> Iterator[np.ndarray]:
    """Unit vectors of the square roots of hashed trigram counts, 256 documents at a time."""
    folded = _FOLD[block.data]
    before, earlier = np.zeros_like(folded), np.zeros_like(folded)  # the two bytes before each; a text starts after a border
    before[1:], earlier[2:] = folded[:-1], folded[:-2]
    starts = block.offsets[:-1][np.diff(block.offsets) > 0]
    before[starts] = earlier[starts] = 0
    earlier[starts[starts + 1 < len(folded)] + 1] = 0
    codes = (((earlier * 961 + before * 31 + folded) * np.uint32(2654435761)) >> np.uint32(21)).astype(np.int64)
    for first in range(0, len(block), 256):
        at = block.offsets[first : first + 257]
        doc = np.repeat(np.arange(len(at) - 1), np.diff(at))
        counts = np.bincount(doc * BUCKETS + codes[at[0] : at[-1]], minlength=(len(at) - 1) * BUCKETS)
        roots = np.sqrt(counts.reshape(-1, BUCKETS).astype(np.float32))
        yield roots / np.maximum(np.linalg.norm(roots, axis=1, keepdims=True), 1)


def codewords(n: int) -> np.ndarray:
    """Codes of n classes, shape (n, bits): every split of up to 5 classes, else 63 random ones."""
    if n <= 5:
        splits = [[1 if i == 0 or bits >> (i - 1) & 1 else -1 for i in range(n)] for bits in range(2 ** max(n - 1, 0) - 1)]
        return np.array(splits, float).reshape(-1, n).T
    draw = np.random.Generator(np.random.PCG64(n))
    return np.stack([draw.permutation(np.where(np.arange(n) % 2, 1.0, -1.0)) for _ in range(63)], axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, their codewords, and a linear classifier for every bit."""

    languages: list[str]
    codes: np.ndarray  # (languages, bits)
    weights: np.ndarray  # (BUCKETS, bits)
    bias: np.ndarray  # (bits,)
    trust: np.ndarray  # (bits,), adds up to 1

    def losses(self, features: np.ndarray) -> np.ndarray:
        """The trust-weighted hinge loss of every codeword, shape (documents, languages)."""
        bits = np.clip(features @ self.weights + self.bias, -1, 1)
        return (1 - (bits * self.trust) @ self.codes.T) / 2

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language, its score and the lead over the next one, per document."""
        if len(self.languages) == 1:
            return np.zeros(len(features), int), np.ones(len(features)), np.ones(len(features))
        losses = self.losses(features)
        order = np.argsort(losses, axis=1, kind="stable")
        best, second = (np.take_along_axis(losses, order[:, i : i + 1], 1)[:, 0] for i in (0, 1))
        odds = np.exp(-12 * (losses - best[:, None]))
        return order[:, 0], 1 / odds.sum(axis=1), second - best


def train(languages: list[str], features: np.ndarray, ridge: float = 1.0) -> LanguageModel:
    """Fit all bits at once by ridge regression; every language weighs the same."""
    known = sorted(set(languages))
    codes = codewords(len(known))
    label = np.searchsorted(known, languages)
    weight = np.sqrt(len(label) / len(known) / np.bincount(label, minlength=len(known)))[label, None]
    x = np.hstack([features, np.ones((len(features), 1), np.float32)]) * weight.astype(np.float32)
    gram = x.T @ x
    gram[np.diag_indices_from(gram)] += ridge
    solved = np.linalg.solve(gram, x.T @ (codes[label] * weight).astype(np.float32)).astype(float)
    error = (weight**2 * (np.sign(x @ solved) != codes[label])).mean(axis=0)
    trust = np.maximum(1 - 2 * error, 1e-3)
    return LanguageModel(known, codes, solved[:-1].astype(np.float32), solved[-1], trust / max(trust.sum(), 1e-9))


def has_letter(text: str) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def fit(docs: DataFrame, sample: int = 2000) -> LanguageModel | None:
    """Learn from about ``sample`` rows of ``docs`` (doc_id, text, lang); None without any.

    The sample is drawn evenly from all languages, so that rare ones are
    learned too. Texts without a letter take no part.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        rows = [row.tobytes() for block in blocks(batch.column("text")) for part in trigram_features(block) for row in part]
        return {"_features": pa.array(rows, pa.binary())}

    docs = docs.where(has_letter("text"))
    chosen = even_sample(docs, "lang", sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    languages, features = collected(with_columns(rows, compute, {"_features": T.BinaryType()}), "lang", "_features")
    return train(languages, features) if languages else None


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.array([t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text", least_lead: float = 0.02) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to every document.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text without a model. ``ambiguous`` marks texts whose two best codewords
    cost nearly the same. Columns of these names are replaced.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        known = _has_letter(batch.column(text)) & (model is not None)
        best, score, lead = np.zeros(len(known), int), np.zeros(len(known)), np.zeros(len(known))
        row = 0
        for block in blocks(batch.column(text)) if known.any() else ():
            for part in trigram_features(block):
                at = slice(row, row := row + len(part))
                best[at], score[at], lead[at] = model.predict(part)
        names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best.tolist(), known.tolist(), strict=True)]
        return {
            "lang_pred": pa.array(names, pa.string()),
            "score": pa.array(np.where(known, score, 0.0)),
            "ambiguous": pa.array(known & (lead < least_lead)),
        }

    return with_columns(docs, compute, {"lang_pred": T.StringType(), "score": T.DoubleType(), "ambiguous": T.BooleanType()})
