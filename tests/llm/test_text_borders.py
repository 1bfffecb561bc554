"""What is measured of a text does not depend on the texts before it in a batch."""

import numpy as np
import pyarrow as pa
import pytest

from segmint.llm.batches import blocks
from segmint.llm.language import trigram_features
from segmint.llm.quality_lines import measure

TEXTS = ["a", "el", "", "word", "word word\nword", "\n", "word", "éa", "日", "x word"]


def alone(text):
    return next(blocks(pa.array([text])))


def test_trigrams():
    together = np.concatenate(list(trigram_features(next(blocks(pa.array(TEXTS))))))
    for text, row in zip(TEXTS, together, strict=True):
        assert (row == next(trigram_features(alone(text)))[0]).all()


def test_line_features():
    m = measure(next(blocks(pa.array(TEXTS))))
    for i, text in enumerate(TEXTS):
        own = m["features"][m["line_bounds"][i] : m["line_bounds"][i + 1]]
        assert (own == measure(alone(text))["features"]).all()


def test_large_components(spark):
    from segmint.llm.vector_search import top_k

    rows = [(0, [1.0, 0.0]), (1, [2.0**21, 1.0]), (2, [2.0**22, 1.0]), (3, [-(2.0**40), 0.0]), (4, [2.0**30, 2.0**30])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k(table, table.where("vec_id = 0"), k=5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(4, 2**42), (2, 2**34), (1, 2**33), (3, -(2**52))]
    with pytest.raises(Exception, match="smaller scale"):
        top_k(table, table.where("vec_id = 3"), k=5, scale=1 << 20).collect()
