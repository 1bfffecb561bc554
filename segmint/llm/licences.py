"""Find licence statements in texts.

Each template's word triples are thinned by winnowing and kept in an inverted
index. A text's triples that are in the index point to a template and to
where in the text it would begin; an alignment of the words in a narrow band
around that place tells how much of the template is there, and where.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from segmint.llm.batches import blocks, with_columns
from segmint.llm.licence_texts import WORDINGS

# Statements by which texts declare their licence.
_STATEMENTS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "MIT-short": "Licensed under the MIT License.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
}
TEMPLATES = {
    name: ([_STATEMENTS[name]] if name in _STATEMENTS else []) + WORDINGS.get(name, []) for name in {**_STATEMENTS, **WORDINGS}
}
_WORD = re.compile(r"[a-z0-9]+")
_WORD_BYTE = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz0123456789"))
GRAM, WINDOW, BAND = 3, 2, 3


def gram_codes(words: list[str]) -> list[int]:
    return [crc32(" ".join(words[i : i + GRAM]).encode()) for i in range(len(words) - GRAM + 1)]


def winnow(codes: list[int], window: int = WINDOW) -> list[int]:
    """Positions of the smallest code of every window, the last of equal ones."""
    spans = [range(i, min(i + window, len(codes))) for i in range(max(len(codes) - window + 1, 1 if codes else 0))]
    return sorted({min(s, key=lambda i: (codes[i], -i)) for s in spans})


class LicenceIndex:
    """Templates by licence and number, and the inverted index of their fingerprints."""

    def __init__(self, templates: dict[str, list[str]] = TEMPLATES):
        self.words = {(name, k): _WORD.findall(t.lower()) for name, texts in templates.items() for k, t in enumerate(texts)}
        self.lists: dict[str, list[tuple[tuple[str, int], int]]] = defaultdict(list)
        self.least_hits: dict[tuple[str, int], int] = {}
        for key, words in self.words.items():
            marks = winnow(gram_codes(words))
            # A long template is not aligned for a few common words: a tenth of its fingerprints must be near.
            self.least_hits[key] = max(len(marks) // 10, 1)
            for i in marks:
                self.lists[" ".join(words[i : i + GRAM])].append((key, i))


def align(words: list[str], template: list[str], first: int, band: int = BAND) -> tuple[int, int, int]:
    """Template words found in order near ``words[first:]``, and the range of text words that holds them.

    The longest common subsequence whose word pairs lie within ``band``
    places of the diagonal that starts at ``first``; of equal ones, the
    tightest range.
    """
    best: dict[int, tuple[int, int, int]] = {}  # by place in the text: (matches, -range, start)
    answer = (0, 0, 0)
    for j, word in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for i in range(max(first + j - band, 0), min(first + j + band + 1, len(words))):
            options = [best.get(i, (0, 0, i)), row.get(i - 1, (0, 0, i))]
            if words[i] == word:
                n, _, start = best.get(i - 1, (0, 0, i))
                start = start if n else i
                options.append((n + 1, start - i, start))
                answer = max(answer, (n + 1, start - i, start))
            row[i] = max(options)
        best = row
    return answer[0], answer[2], answer[2] - answer[1] + 1


def find_licences(text: str, index: LicenceIndex, least: float = 0.85) -> list[dict]:
    """Licences stated in one text: name, coverage (share of template words), start and end in code points.

    Where statements overlap, the one with more words found, then with the
    larger coverage, is reported: a whole notice rather than its first line.
    """
    places = [(m[0].lower(), m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9]+", text)]
    words = [p[0] for p in places]
    diagonals = Counter(
        (key, i - at) for i in range(len(words) - GRAM + 1) for key, at in index.lists.get(" ".join(words[i : i + GRAM]), ())
    )
    found = []
    for key, first in list(diagonals):
        template = index.words[key]
        band = max(BAND, len(template) // 20)  # names of holders and the like shift what follows
        if sum(diagonals[key, first + d] for d in range(-band, band + 1)) < index.least_hits[key]:
            continue
        matched, start, end = align(words, template, first, band)
        if matched >= least * len(template):
            found.append((matched, matched / len(template), key[0], start, end))
    taken: list[tuple[int, int, str, float]] = []  # by place; none overlaps another
    for _, coverage, name, start, end in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
        low, high = places[start][1], places[end - 1][2]
        at = bisect_left(taken, (high,))
        if not at or taken[at - 1][1] <= low:
            taken.insert(at, (low, high, name, coverage))
    return [{"licence": name, "coverage": coverage, "start": low, "end": high} for low, high, name, coverage in taken]


def scan(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, text: str = "text", least: float = 0.85) -> DataFrame:
    """Add ``licences``, the licence statements of every text, in order.

    A null or empty text has none. Whole texts are scanned; only those that
    share a fingerprint with a template are aligned. A column named
    ``licences`` is replaced.
    """
    index = LicenceIndex(templates)
    kind = pa.list_(pa.struct([("licence", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))

    def triples(block) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = block.spans(_WORD_BYTE[block.data])
        hashes = block.span_hashes(starts, ends)
        joined = np.zeros(max(len(starts) - GRAM + 1, 0), np.uint64)
        for i in range(GRAM if len(joined) else 0):
            joined = joined * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + len(joined)]
        return joined, starts

    known = np.unique(np.concatenate([triples(b.lowered())[0] for b in blocks(pa.array(list(index.lists)))]))

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        out: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for block in blocks(batch.column(text)):
            joined, starts = triples(block.lowered())
            hits = starts[np.flatnonzero(np.isin(joined, known))]
            for row in np.unique(np.searchsorted(block.offsets, hits, "right") - 1) + block.first:
                out[row] = find_licences(batch.column(text)[int(row)].as_py(), index, least)
        return {"licences": pa.array(out, kind)}

    fields = [("licence", T.StringType()), ("coverage", T.DoubleType()), ("start", T.LongType()), ("end", T.LongType())]
    return with_columns(docs, compute, {"licences": T.ArrayType(T.StructType([T.StructField(n, t) for n, t in fields]))})
