"""Quality rules: label each line content or boilerplate, keep texts that are mostly content.

A linear-chain conditional random field scores the sequence of lines of a
text; Viterbi decoding picks the best labels, so one odd line between good
ones does not count as boilerplate by itself. The share of words on content
lines decides. Two plain rules come first: too few words, or too many words
in repeated five-word windows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.llm.batches import IS_WORD, Block, blocks, mixed, with_columns
from segmint.llm.samples import even_sample
from segmint.session import stored

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(97, 123)) | (np.arange(256) >= 128)
_MARKS = ~_LETTER & IS_WORD & ~np.isin(np.arange(256), list(b".,;:?'\"()-"))
N_FEATURES = 9
N_WEIGHTS = 2 * N_FEATURES + 4
UNIT = 2.0**40  # gradients are added up in whole numbers of 1 / UNIT
CONTENT, BOILERPLATE = 0, 1


@dataclass(frozen=True)
class LineLabeller:
    """Weights of the random field: line features by label, and label changes."""

    features: np.ndarray  # (N_FEATURES, 2)
    changes: np.ndarray  # (2, 2), from label, to label

    def labels(self, lines: np.ndarray) -> np.ndarray:
        """The best label sequence for one text's lines (Viterbi decoding)."""
        scores = (lines @ self.features).tolist()
        (cc, cb), (bc, bb) = self.changes.tolist()
        content, boiler = scores[0]
        came = []
        for c, b in scores[1:]:
            came.append((content + cc < boiler + bc, content + cb < boiler + bb))
            content, boiler = c + max(content + cc, boiler + bc), b + max(content + cb, boiler + bb)
        label = int(boiler > content)
        path = [label]
        for step in reversed(came):
            label = int(step[label])
            path.append(label)
        return np.array(path[::-1])


NEUTRAL = LineLabeller(np.zeros((N_FEATURES, 2)), np.zeros((2, 2)))


def _sums(mask: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur earlier in the array, and which occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, several = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    several[order[1:]] = same
    several[order[:-1]] |= same
    return later, several


def measure(block: Block) -> dict[str, np.ndarray]:
    """Counts of each document of the block, and the features of its lines."""
    data, offsets = block.data, block.offsets
    starts, ends = block.words
    bounds = block.word_bounds
    docs = np.arange(len(block), dtype=np.uint64)
    hashes = block.span_hashes(starts, ends)
    n = len(starts)

    # words in five-word windows that the same document holds twice or more
    covered = np.zeros(n + 1, np.int64)
    if n >= 5:
        word_doc = np.repeat(docs, np.diff(bounds))
        window = np.zeros(n - 4, np.uint64)
        for i in range(5):
            window = window * np.uint64(0xD6E8FEB86659FD93) + hashes[i : n - 4 + i]
        whole = np.flatnonzero(word_doc[4:] == word_doc[: n - 4])
        _, several = _repeats(mixed(window[whole]) ^ mixed(word_doc[whole] + np.uint64(1)))
        np.add.at(covered, whole[several], 1)
        np.subtract.at(covered, np.minimum(whole[several] + 5, n), 1)
    in_repeat = _sums(np.cumsum(covered)[:n] > 0)

    line_start, line_end = block.spans(data != 10)
    first, last = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
    worded = last > first
    line_start, line_end, first, last = line_start[worded], line_end[worded], first[worded], last[worded]
    line_bounds = np.searchsorted(line_start, offsets)
    line_doc = np.repeat(docs, np.diff(line_bounds))
    duplicate, _ = _repeats(block.span_hashes(line_start, line_end) ^ mixed(line_doc + np.uint64(1)))

    within = lambda mask: (lambda s: s[line_end] - s[line_start])(_sums(mask[data]))
    words = last - first
    chars = np.maximum(within(IS_WORD), 1)
    letters = within(_LETTER)
    echo = np.zeros(n, bool)
    echo[1:] = hashes[1:] == hashes[:-1]
    echo[bounds[:-1][np.diff(bounds) > 0]] = False  # a text's first word follows none
    echoes = _sums(echo)
    features = np.stack(
        [
            np.ones(len(words)),
            letters / chars,
            np.minimum(within(_MARKS) / words, 4) / 2,
            within(_UPPER) / np.maximum(letters, 1),
            (echoes[last] - echoes[first]) / words,
            duplicate.astype(float),
            np.minimum(chars / words, 20) / 10,
            np.minimum(np.log1p(words), 6) / 4,
            np.isin(data[line_end - 1], list(b".!?:")).astype(float),
        ],
        axis=1,
    )
    by_doc = lambda sums, at: np.diff(sums[at])
    return {
        "n_words": np.diff(bounds),
        "word_chars": by_doc(_sums(IS_WORD[data] & ((data & 0xC0) != 0x80)), offsets),
        "n_symbols": by_doc(_sums(SYMBOLS[data]), offsets),
        "n_dup_lines": by_doc(_sums(duplicate), line_bounds),
        "n_repeat_words": by_doc(in_repeat, bounds),
        "line_bounds": line_bounds,
        "line_words": words,
        "features": features,
    }


def line_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``line_features``: the features of every line with a word, end to end."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        rows = []
        for block in blocks(batch.column(text)):
            m = measure(block)
            at = m["line_bounds"]
            rows += [m["features"][a:b].ravel() for a, b in zip(at[:-1], at[1:], strict=True)]
        return {"line_features": pa.array(rows, pa.list_(pa.float64()))}

    return with_columns(docs, compute, {"line_features": T.ArrayType(T.DoubleType())})


def fit(docs: DataFrame, labels: DataFrame, sample: int = 2000, rounds: int = 150) -> LineLabeller:
    """Train the random field on about ``sample`` labelled documents.

    ``labels`` holds doc_id and quality (1 good, 0 bad); the lines of a good
    document count as content, those of a bad one as boilerplate. The sample
    is drawn evenly from good and bad ones, and reruns agree. Its lines
    stay in a table and tasks add up the gradients text by text, so texts may
    be long. Without labelled lines the neutral labeller returns, which calls
    all content.
    """
    chosen = even_sample(labels.where("quality in (0, 1)"), "quality", sample).withColumnRenamed("quality", "_quality")
    texts = stored(
        line_features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
        .where(F.size("line_features") > 0)
        .select("doc_id", (1 - F.col("_quality")).cast("int").alias("label"), "line_features").repartition("doc_id"),
        "line-features",
    )
    counts = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    if not counts:
        return NEUTRAL

    def summed(labeller: LineLabeller) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(N_WEIGHTS, np.int64)
            for batch in batches:
                for label, lines in zip(batch.column("label").to_pylist(), batch.column("line_features"), strict=True):
                    total += _share(labeller, lines.values.to_numpy().reshape(-1, N_FEATURES), label, counts)
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.int64()))], ["total"])

        return np.sum([r.total for r in texts.select("label", "line_features").mapInArrow(add, "total array<long>").collect()], axis=0)

    return _ascend(summed, rounds)


def train(texts: list[np.ndarray], labels: list[int], rounds: int = 150) -> LineLabeller:
    """Fit the field's weights to texts in memory, as ``fit`` does to those of a table.

    All lines of text i carry ``labels[i]``. Texts count alike, whatever
    their number of lines, and so do the two labels.
    """
    counts = Counter(labels)
    return _ascend(lambda at: np.sum([_share(at, t, n, counts) for t, n in zip(texts, labels, strict=True)], axis=0), rounds)


def _ascend(summed: Callable[[LineLabeller], np.ndarray], rounds: int) -> LineLabeller:
    """Gradient ascent on the log-likelihood; ``summed`` adds up the shares of all texts."""
    weights, speed = np.zeros(N_WEIGHTS), np.full(N_WEIGHTS, 1e-8)
    pace = np.repeat([0.3, 0.1], [2 * N_FEATURES, 4])
    labeller = NEUTRAL
    for _ in range(rounds):
        gradient = summed(labeller) / UNIT - 1e-4 * weights
        speed += gradient**2
        weights = weights + pace * gradient / np.sqrt(speed)
        labeller = LineLabeller(weights[:-4].reshape(-1, 2), weights[-4:].reshape(2, 2))
    return labeller


def _share(labeller: LineLabeller, lines: np.ndarray, label: int, counts: dict[int, int]) -> np.ndarray:
    """One text's share of the gradient, in whole units, so that sums do not depend on their order."""
    return np.rint(UNIT * 0.5 / counts[label] * _gradient(labeller, lines, label)).astype(np.int64)


def _gradient(labeller: LineLabeller, lines: np.ndarray, label: int) -> np.ndarray:
    """Gradient of one text's log-likelihood, divided by its number of lines."""
    scores = lines @ labeller.features
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    changes = np.exp(labeller.changes)
    before, after = _chances(odds, changes), _chances(odds[::-1], changes.T)[::-1]
    single = before * after / odds
    single /= single.sum(axis=1, keepdims=True)
    pairs = before[:-1, :, None] * changes * after[1:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    truth = np.eye(2)[label]
    by_change = (len(lines) - 1) * np.outer(truth, truth) - pairs.sum(axis=0)
    return np.concatenate([(lines.T @ (truth - single)).ravel(), by_change.ravel()]) / len(lines)


def _chances(odds: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Chances of each line's labels, given the lines up to it."""
    (cc, cb), (bc, bb) = changes.tolist()
    found: list[tuple[float, float]] = []
    content = boiler = 0.0
    for c, b in odds.tolist():
        if found:
            c, b = c * (content * cc + boiler * bc), b * (content * cb + boiler * bb)
        content, boiler = c / (c + b), b / (c + b)
        found.append((content, boiler))
    return np.array(found)


def score(
    docs: DataFrame,
    labeller: LineLabeller,
    text: str = "text",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_content: float = 0.5,
) -> DataFrame:
    """Add the counts, ``base_failed``, ``content_share`` and ``kept`` to every document.

    A null text counts as empty: all counts 0, base_failed. Repeated rows get
    equal results. Columns of these names in ``docs`` are replaced.
    """
    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = {name: [] for name in [*longs, "content_share"]}
        for block in blocks(batch.column(text)):
            m = measure(block)
            for name in longs:
                found[name].append(m[name])
            at = m["line_bounds"].tolist()
            share = np.zeros(len(block))
            for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
                if b > a:
                    content = labeller.labels(m["features"][a:b]) == CONTENT
                    share[i] = m["line_words"][a:b][content].sum() / m["line_words"][a:b].sum()
            found["content_share"].append(share)
        joined = {k: np.concatenate(v) if v else np.zeros(0) for k, v in found.items()}
        failed = (joined["n_words"] < min_words) | (
            100 * joined["n_repeat_words"] > max_repeat_percent * joined["n_words"]
        )
        return {k: pa.array(joined[k].astype(np.int64)) for k in longs} | {
            "base_failed": pa.array(failed),
            "content_share": pa.array(joined["content_share"].astype(float)),
            "kept": pa.array(~failed & (joined["content_share"] >= min_content)),
        }

    fields: dict[str, T.DataType] = {name: T.LongType() for name in longs}
    fields |= {"base_failed": T.BooleanType(), "content_share": T.DoubleType(), "kept": T.BooleanType()}
    return with_columns(docs, compute, fields)
