"""Digests of tokens cover the places of the pieces in their texts."""

import os
from hashlib import sha256

import numpy as np

from segmint.llm import pieces


def test_digests_cover_the_places_of_pieces(spark):
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(1, "Some words, é 日本  ▁ here"), (2, ""), (3, None), (4, "one two " * 50)], "doc_id long, text string")
    places = {r.doc_id: np.array([r.piece_starts, r.piece_ends], "<i8").T.tobytes() for r in pieces.tokenize(docs, model).collect()}
    found = {r.doc_id: r.spans_sha256 for r in pieces.round_trip(docs, model).collect()}
    assert found == {doc_id: sha256(data).hexdigest() for doc_id, data in places.items()}
