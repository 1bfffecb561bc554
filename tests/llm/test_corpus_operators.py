"""Corpus operators on small made-up rows, against plain versions of what they compute."""

import os
import random
import re
from functools import cache
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from segmint.llm import (
    language,
    licences,
    mixing,
    near_duplicates,
    personal_data,
    pieces,
    quality_lines,
    quality_model,
    repeated_text,
    vector_search,
)

SCHEMA = "doc_id long, text string, lang string, source string, _key string, score string"
DRAW = random.Random(4)
WORDS = ["".join(DRAW.choices("abcdefghijklmnop", k=DRAW.randint(2, 8))) for _ in range(400)]


def prose(n, words=WORDS):
    return " ".join(DRAW.choices(words, k=n))


@cache
def corpus():
    """Copies, near copies, shared passages, repeats within a text, nulls, and short and long texts."""
    base, passage = prose(120), prose(40)
    texts = [base, base, base.upper(), prose(30), None, "", " \t\n", "one two", "One two", "aaaa" * 90, prose(4000)]
    for _ in range(12):
        words = base.split()
        for _ in range(DRAW.randint(1, 8)):
            words[DRAW.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [f"{prose(20)} {passage} {prose(30)}é日本" for _ in range(8)]
    rows = [(i * 3, t, ["en", "de", None][i % 3], ["a", "b", None, "é"][i % 4], "x", "y") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, base, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_brute_force(docs, none, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 4)  # so that the near copies need several blocks
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    sets = {}
    for doc_id, text, *_ in corpus():
        w = words_of(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    root = {i: i for i in sets if i is not None}
    for _ in root:
        for a in root:
            for b in root:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items() if i is not None} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in root
    }
    assert found[None].component_id == 0 and not found[None].kept
    assert near_duplicates.near_duplicates(none).count() == 0


@pytest.mark.parametrize("task_runs", [8000, 2])
def test_repeated_text_matches_brute_force(docs, none, monkeypatch, task_runs):
    monkeypatch.setattr(repeated_text, "TASK_RUNS", task_runs)
    found = {(r.doc_id, r.n_bytes): r for r in repeated_text.remove_repeats(docs).collect()}
    seen, done = set(), set()
    for doc_id, text, *_ in sorted(corpus(), key=lambda r: (r[0] is None, r[0] or 0)):
        if doc_id in done:
            continue  # a repeated row is the same document
        done.add(doc_id)
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not p for g, p in zip(gone, [False, *gone], strict=False))
        r = found[doc_id, len(data)]
        assert (r.n_removed, r.n_spans, r.kept_sha256) == (sum(gone), spans, sha256(kept).hexdigest()), doc_id
    assert repeated_text.remove_repeats(none).count() == 0


def test_mix_reaches_targets(docs, none):
    rows = mixing.mix(docs, block_words=16).collect()
    assert len(rows) == len(corpus())
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    total = sum(r.size for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r)
    for group in by_source.values():
        assert group[0].source_size == sum(r.size for r in group)
        assert abs(sum(r.taken for r in group) - group[0].target) <= 0.5
    # Code points order the sources, null last: a, b, é and null weigh 1, 2, 3 and 1.
    left, open_sources = total, dict(zip(["a", "b", "é", None], [1, 2, 3, 1], strict=True))
    target = {}
    while over := [s for s, w in open_sources.items() if w * left / sum(open_sources.values()) > 3 * by_source[s][0].source_size]:
        for s in over:
            target[s] = 3 * by_source[s][0].source_size
            open_sources.pop(s)
        left = total - sum(target.values())
    target |= {s: w * left / sum(open_sources.values()) for s, w in open_sources.items()}
    assert {s: g[0].target for s, g in by_source.items()} == pytest.approx(target)
    assert mixing.mix(none).count() == 0


def test_personal_data():
    # Made-up addresses and numbers.
    text = "Mail a.b@c.example.org@d.e 300.1.1.1 10.0.0.255.7 card 4111 1111-1111 1111, +49 (30) 1234567 IBAN DE89370400440532013000"
    found = [(s["kind"], text[s["start"] : s["end"]]) for s in personal_data.find_spans(text)]
    assert found == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111"),
        ("phone", "+49 (30) 1234567"), ("iban", "DE89370400440532013000"),
    ]
    assert personal_data.masked("x a@b.c", personal_data.find_spans("x a@b.c")) == "x [EMAIL]"


def test_personal_data_columns(docs, none):
    rows = personal_data.detect(docs, mask=True).collect()
    assert len(rows) == len(corpus()) and all(r.pii == [] for r in rows)
    assert personal_data.detect(none).count() == 0


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


ODD_TEXTS = ["", " ", "a  b ", "▁ ▁▁ 日本 \x00 é", "ﬁne ① Ǻ ｶﾞ  x", *[t or "" for _, t, *_ in corpus()]]


def test_pieces_keep_their_places(model):
    for text, ids in zip(ODD_TEXTS, model.encode(ODD_TEXTS), strict=True):
        expected = model._decoder.encode(text, return_type="proto").pieces
        assert ids == [p.id for p in expected]
        for (start, end), p in zip(model.spans(text, ids).tolist(), expected, strict=True):
            if model._decoder.is_byte(p.id):  # one byte of a character without a piece
                assert p.piece == f"<0x{text.encode()[start:end].hex().upper()}>"
            else:
                assert (start, end) == (p.begin, p.end)


def test_character_map_matches_the_library(model):
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc")
    proto = model_pb2.ModelProto()
    proto.ParseFromString(model.serialized)
    spec = model_pb2.ModelProto()
    spec.ParseFromString(rules.serialized_model_proto())
    proto.normalizer_spec.precompiled_charsmap = spec.normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = True
    mapped = pieces.PieceModel(proto.SerializeToString())
    assert mapped.encode(ODD_TEXTS) == mapped._decoder.encode(ODD_TEXTS)


def test_token_columns(docs, none, model):
    rows = pieces.tokenize(docs, model).collect()
    assert all(len(r.pieces) == len(r.piece_starts) == len(r.piece_ends) for r in rows)
    by_text = {r.decoded_sha256 for r in pieces.round_trip(docs, model).collect()}
    assert by_text == {sha256((t or "").encode()).hexdigest() for _, t, *_ in corpus()}
    assert pieces.tokenize(none, model).count() == 0


def test_line_counts(docs, none):
    for r in quality_lines.score(docs, quality_lines.NEUTRAL).collect():
        words = words_of(r.text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} if len(words) < 300 else set()
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.kept == (len(words) >= 10 and not r.base_failed)
    assert quality_lines.score(none, quality_lines.NEUTRAL).count() == 0


def test_line_labels_smooth_over_one_odd_line():
    good, bad = np.eye(quality_lines.N_FEATURES)[[0, 1]]
    labeller = quality_lines.train([np.array([good] * 6)] * 5 + [np.array([bad] * 6)] * 5, [0] * 5 + [1] * 5)
    assert labeller.labels(np.array([good, good, good * 0, good])).tolist() == [0] * 4
    assert labeller.labels(np.array([bad] * 3)).tolist() == [1] * 3


def test_language_codes_learn(spark, docs, none):
    """Three made-up languages with words of their own; held-out texts are told apart."""
    kinds = {n: ["".join(DRAW.choices(letters, k=5)) for _ in range(60)] for n, letters in {"x": "abcde", "y": "defgh", "z": "ghija"}.items()}
    rows = [(i, prose(30, kinds[n]), n) for i, n in enumerate(list(kinds) * 60)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    fitted = language.fit(known.where("doc_id < 120"))
    found = language.identify(known.where("doc_id >= 120"), fitted).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    odd = {r.text: r.lang_pred for r in language.identify(docs, fitted).collect()}
    assert odd[None] == odd[""] == odd[" \t\n"] == "und" and odd["one two"] in kinds
    assert language.fit(none) is None and {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_quality_network_learns(spark, none):
    rows = [(i, prose(40) if i % 2 else " ".join([WORDS[i % 50]] * 40)) for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    vectors = quality_model.word_vectors(texts)
    network = quality_model.fit(texts, labels, vectors)
    held = quality_model.score(texts.where("doc_id >= 200"), network, vectors).collect()
    assert np.mean([r.predicted == r.doc_id % 2 for r in held]) > 0.95
    assert quality_model.fit(none, labels, vectors) is None and not quality_model.word_vectors(none).any()


def test_vector_search_is_exact(spark):
    draw = np.random.Generator(np.random.PCG64(1))
    vectors = draw.normal(0, 0.3, (150, 8)).astype(np.float32)
    vectors[40:90] = vectors[40]  # ties at the border
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in vector_search.top_k(table, table.where("vec_id % 20 = 0"), k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(64 * vectors.astype(float)).astype(int)
    assert set(found) == set(range(0, 150, 20))
    for q, got in found.items():
        scores = whole @ whole[q]
        assert got == [(i, scores[i]) for i in sorted(range(150), key=lambda i: (-scores[i], i)) if i != q][:7]
    assert vector_search.top_k(table.limit(0), table.limit(0)).count() == 0


def test_licences(docs, none):
    text = f"{prose(9)}\nlicensed under the apache  license version 2.0 {prose(5)} Licensed under CC BY-NC 4.0."
    index = licences.LicenceIndex()
    assert [(f["licence"], text[f["start"] : f["end"]]) for f in licences.find_licences(text, index)] == [
        ("Apache-2.0", "licensed under the apache  license version 2.0"), ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ]
    assert all(r.licences == [] for r in licences.scan(docs).collect()) and licences.scan(none).count() == 0
