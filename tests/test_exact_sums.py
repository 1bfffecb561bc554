"""Results that do not depend on how rows are cut and ordered."""

import statistics

from pyspark.sql import functions as F

from segmint.operators.exact_sums import exact_moments
from segmint.operators.kmeans import first_distinct_points
from segmint.plans.segmentation import segment
from segmint.sources.tables import read_table


def test_segmentation_does_not_depend_on_partitions_or_order(spark, folder):
    customers = read_table(spark, folder, "customer_measures")
    shuffled = [customers.coalesce(1), customers.repartition(13), customers.orderBy(F.rand(3)).repartition(5, F.rand(4))]
    found = [segment(c) for c in shuffled]
    assert len({tuple(s.fit.centres) for s in found}) == 1
    assert len({s.moments for s in found}) == 1
    rows = [sorted(s.scored.select("customerid", "spend", "recency", "cluster", "distance").collect()) for s in found]
    assert rows[0] == rows[1] == rows[2]
    for s in found:
        s.release()


def test_moments(spark):
    columns = {"a": [1e9 + 1, 1e9 + 2, 1e9 + 4], "b": [5.0] * 3, "c": [-1e-9, 0.5e-9, 3e-9], "d": [1e300, -1e300, 0.0], "e": [0.1, float("inf"), 1.0]}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    *found, infinite = exact_moments(df, list(columns))
    for (mean, deviation), values in zip(found, columns.values()):
        assert abs(mean - statistics.fmean(values)) <= 1e-12 * max(map(abs, values))
        assert abs(deviation - statistics.stdev(values)) <= 1e-9 * deviation
    assert infinite[0] != infinite[0] and infinite[1] != infinite[1]
    assert exact_moments(df.where("false"), ["a"]) == [(None, 0.0)]


def test_first_distinct_points_behind_many_copies(spark):
    rows = [(i, 1.0 if i < 500 else float(i // 100)) for i in range(1000)]
    df = spark.createDataFrame(rows, "id int, x double").repartition(7)
    assert first_distinct_points(df, 4, ["id"], ["x"]) == [(1.0,), (5.0,), (6.0,), (7.0,)]
    assert len(first_distinct_points(df, 40, ["id"], ["x"])) == 6
