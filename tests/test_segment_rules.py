"""Rules that describe segments: every customer in one rule, most of them named rightly."""

import pytest

from segmint import MEASURES
from segmint.plans.rules import segment_rules
from segmint.plans.segmentation import segment
from segmint.sources.tables import read_table
from tests.conftest import data_dir


def inside(row, rule):
    return all((rule[f"{m}_from"] is None or row[m] >= rule[f"{m}_from"])
               and (rule[f"{m}_below"] is None or row[m] < rule[f"{m}_below"]) for m in MEASURES)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_rules_cover_all_customers(spark, name):
    scored = segment(read_table(spark, data_dir(name), "customer_measures")).scored
    rules, rows = segment_rules(scored).collect(), scored.select(*MEASURES, "cluster").collect()
    assert 1 <= len(rules) <= 8
    for row in rows:
        assert sum(inside(row, rule) for rule in rules) == 1
    for rule in rules:
        clusters = [row["cluster"] for row in rows if inside(row, rule)]
        most = max(sorted(set(clusters)), key=clusters.count)
        assert (rule["cluster"], rule["customers"], rule["matching"]) == (most, len(clusters), clusters.count(most))
    assert sum(rule["matching"] for rule in rules) >= 0.85 * len(rows)
    large = {c for c in range(4) if sum(row["cluster"] == c for row in rows) >= 0.05 * len(rows)}
    assert large <= {rule["cluster"] for rule in rules}


def test_one_segment_and_no_customers(spark):
    # Made-up customers who all belong to one segment.
    rows = spark.createDataFrame([(30.0, 5.0, 1.0, float(i), 0) for i in range(3)], ", ".join(f"{m} double" for m in MEASURES) + ", cluster int")
    (only,) = segment_rules(rows).collect()
    assert tuple(only) == (1, *[None] * 8, 0, 3, 3)
    assert segment_rules(rows.limit(0)).collect() == []
