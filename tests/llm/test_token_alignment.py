"""Token alignment against a plain version, for texts made up for these tests."""

import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from segmint.llm import token_alignment
from segmint.llm.token_alignment import align, index_links, pair_counts, read_tokenizers

TEXTS = [
    "Hello world, hello token.", "Hello world, hello token.", None, "", "  two  spaces\n\ttabs\r\n", "日本語 et élève 🙂‍↔️", "<|endoftext|> <s> </s> <0x41>",
    "a ▁ mark that the pieces do not keep", "x", "aaaa" * 300, "it's 1234567 o'clock " * 40,
]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return read_tokenizers(os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))


def ends_of(tokens):
    ends, at = [], 0
    for token in tokens:
        at += len(token)
        ends.append(at)
    return ends


def plain(texts):
    """Expected rows, and the links of each text."""
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    rows, links = [], []
    for text in texts:
        spaced = " " + (text or "")
        encoded, b = one.encode(spaced, add_special_tokens=False), other.encode(text or "")
        pieces = [other.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces, strict=True)]
        if not text or b"".join(b_bytes) != spaced.encode():
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        # Each of the byte-level alphabet's characters stands for one byte.
        a_ends, b_ends = ends_of(encoded.tokens), ends_of(b_bytes)
        groups, last = [], 0
        for cut in sorted({*a_ends} & {*b_ends}):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends, strict=True) if last < e <= cut)
                                   for ids, ends in ((encoded.ids, a_ends), (b, b_ends))))
            last = cut
        rows.append((len(encoded.ids), len(b), len(groups), sha256(";".join(groups).encode()).hexdigest()))
        links.append([(i, j) for i, e in zip(encoded.ids, a_ends, strict=True) for j, f in zip(b, b_ends, strict=True) if e == f])
    counts = Counter(link for found in links for link in found)
    best = {b: max(n for (_, other_b), n in counts.items() if other_b == b) for _, b in counts}
    result = [(a, b, g, len(found), sum(counts[x] == best[x[1]] for x in found), sum(counts[x] for x in found), digest)
              for (a, b, g, digest), found in zip(rows, links, strict=True)]
    return result, links


@pytest.mark.parametrize("chunk_docs", [3, 1 << 16])
def test_alignment_equals_a_plain_one(spark, tokenizers, chunk_docs, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_DOCS", chunk_docs)
    rows = [(i, t, "x") for i, t in enumerate([*TEXTS * 3, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chunk string").repartition(3)
    found = {r[0]: tuple(r[1:]) for r in align(docs, tokenizers).collect()}
    expected, _ = plain([t for _, t, _ in rows])
    assert found == dict(enumerate(expected))


def test_pair_counts(spark, tokenizers):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    found = {(r.a, r.b): (r.n_docs, r.n_links) for r in pair_counts(index_links(docs, tokenizers)).collect()}
    _, links = plain(TEXTS)
    n_links, n_docs = Counter(x for found in links for x in found), Counter(x for found in links for x in set(found))
    assert found == {pair: (n_docs[pair], n_links[pair]) for pair in n_links}


def test_repeated_and_missing_ids(spark, tokenizers):
    docs = spark.createDataFrame([(None, "one"), (None, "one"), (1, None)], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.n_links, r.count_sum) for r in align(docs, tokenizers).collect()) == [("1", 0, 0), ("None", 1, 2), ("None", 1, 2)]
    assert align(docs.where("false"), tokenizers).count() == 0
