"""Sources of equal size share all words of the mix."""

import pytest

from segmint.llm import mixing


def test_equal_sources_share_all_words(spark):
    sizes = spark.createDataFrame([(name, 1000) for name in "abcdef"], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx(dict(zip("abcdef", [500, 1000, 1500] * 2, strict=True)))
