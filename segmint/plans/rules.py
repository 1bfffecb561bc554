"""Describe segments by a few ranges of the measures, so that customers can be picked without the model.

A small decision tree learns the segments from the measures; each of its
leaves is one rule. The leaves cut the space of the measures into boxes, so
every customer lies in exactly one rule.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint import MEASURES

DEPTH = 3  # at most eight rules
RULE_SCHEMA = "rule int, " + ", ".join(f"{m}_from double, {m}_below double" for m in MEASURES)

Box = dict[str, tuple[float | None, float | None]]


def _leaves(node, box: Box) -> list[Box]:
    """The boxes of a tree's leaves, from low to high values."""
    if node.subtreeDepth() == 0:
        return [box]
    measure = MEASURES[node.split().featureIndex()]
    low, high = box[measure]
    cut = math.nextafter(node.split().threshold(), math.inf)  # the threshold itself belongs to the lower side
    return (_leaves(node.leftChild(), box | {measure: (low, cut)})
            + _leaves(node.rightChild(), box | {measure: (cut, high)}))


def _inside(box: Box) -> Column:
    sides = [F.col(m) >= low for m, (low, _) in box.items() if low is not None]
    sides += [F.col(m) < high for m, (_, high) in box.items() if high is not None]
    return reduce(and_, sides, F.lit(True))


def segment_rules(scored: DataFrame) -> DataFrame:
    """One row per rule: its ranges, the cluster most of its customers are in, and how many it matches.

    ``scored`` holds the measures (complete, as doubles) and ``cluster``. A
    lower bound lies inside its range, an upper one outside; null is open.
    Equally frequent clusters go to the smaller number. No rows give no rules.
    """
    spark = scored.sparkSession
    rows = scored.select(*MEASURES, F.col("cluster").cast("int").alias("cluster"))
    boxes: list[Box] = []
    if not rows.isEmpty():
        points = VectorAssembler(inputCols=list(MEASURES), outputCol="point").transform(rows)
        tree = DecisionTreeClassifier(featuresCol="point", labelCol="cluster", maxDepth=DEPTH, maxBins=256, seed=1)
        boxes = _leaves(tree.fit(points)._java_obj.rootNode(), dict.fromkeys(MEASURES, (None, None)))
    rules = spark.createDataFrame([(i, *[b for m in MEASURES for b in box[m]]) for i, box in enumerate(boxes, 1)], RULE_SCHEMA)
    rule = F.coalesce(*[F.when(_inside(box), F.lit(i)) for i, box in enumerate(boxes, 1)], F.lit(None).cast("int"))
    counts = rows.groupBy(rule.alias("rule"), "cluster").agg(F.count("*").alias("n"))
    named = counts.groupBy("rule").agg(
        F.max(F.struct("n", (-F.col("cluster")).alias("minus"))).alias("most"), F.sum("n").alias("customers"))
    return rules.join(named, "rule").select(
        *rules.columns, (-F.col("most.minus")).cast("int").alias("cluster"), "customers", F.col("most.n").alias("matching"))
