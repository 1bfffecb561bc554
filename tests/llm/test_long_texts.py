"""Line labels are learned from long texts without holding their lines in the calling process."""

import tracemalloc

import numpy as np

from segmint.llm import quality_lines


def test_lines_of_long_texts_stay_in_the_tasks(spark):
    rows = [(i, "Plain words make a good line.\n" * 3 if i % 2 else "# $ | HOME | > #\n" * 3) for i in range(100)]
    docs = spark.createDataFrame([*rows, (101, "A line of a long text.\n" * 20000)], "doc_id long, text string").repartition(3)
    labels = docs.selectExpr("doc_id", "doc_id % 2 as quality")
    tracemalloc.start()
    fitted = quality_lines.fit(docs, labels, rounds=3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6

    features = quality_lines.line_features(docs).collect()
    lines = [np.reshape(r.line_features, (-1, quality_lines.N_FEATURES)) for r in features]
    local = quality_lines.train(lines, [1 - r.doc_id % 2 for r in features], rounds=3)
    assert (fitted.features == local.features).all() and (fitted.changes == local.changes).all()
