"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a row of equal slots. Slot i's point of the golden-ratio sequence
falls into one source's share of the line from 0 to 1, so every stretch of
the mix holds the sources in their target proportions. The r-th slot of a
source takes the r-th block of that source's shuffled words; a source whose
target exceeds its size starts again from its first block.

All of it is DataFrame operations. Ranks and running sums are taken in small
buckets and joined with the buckets' own running sums, so one large source is
spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.session import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
SLOTS_PER_BUCKET = 1 << 16
BUCKETS_PER_SOURCE = 1 << 10
# 2**32 divided by the golden ratio, as an odd number: multiples of it modulo 2**32 are the sequence.
_GOLDEN = 2654435769


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """Each source's target: its weight's share of all words, at most ``most_repeats`` times its size.

    ``sizes`` holds source and source_size, one row per source. Sources in
    code-point order, null last, take the weights in turn. What a capped
    source leaves is shared by the others by weight until none is above its
    cap: sources are capped in order of cap by weight, as long as the level
    that fills the rest lies above.
    """
    total = F.sum("source_size").over(Window.partitionBy())
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    by_level = Window.orderBy("_level", F.col("source").asc_nulls_last())
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    whole = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0))
    return (
        sizes.withColumn("_total", total)
        .withColumn("_weight", weight)
        .withColumn("_cap", F.col("source_size") * most_repeats)
        .withColumn("_level", F.col("_cap") / F.col("_weight"))
        .withColumn("_fill", rest / F.sum("_weight").over(after))
        .withColumn("_open", F.col("_fill") < F.col("_level"))
        # The first open source's level holds for all after it, also for those that tie with it.
        .withColumn("_fill", F.first(F.when(F.col("_open"), F.col("_fill")), ignorenulls=True).over(whole))
        .withColumn("target", F.when(F.col("_level") <= F.col("_fill"), F.col("_cap")).otherwise(
            F.coalesce(F.col("_weight") * F.col("_fill"), F.col("_cap"))).cast("double"))
        .select("source", "source_size", "target")
    )


def schedule(targets: DataFrame, total_words: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix: one row (source, round, slot) for every block taken, in order of ``slot``.

    ``round`` counts a source's slots from 0. A source gets exactly the slots
    that hold its rounded target: slots beyond it stay unused, and what the
    sequence left short is added at the end (with slot null).
    """
    line = Window.orderBy(F.col("source").asc_nulls_last())
    words = F.round("target")
    per_pass = F.ceil(F.col("source_size") / block_words)
    to = F.sum("target").over(line.rowsBetween(Window.unboundedPreceding, 0))
    scale = 2**32 / F.sum("target").over(Window.partitionBy())
    shares = targets.where("target > 0").select(
        F.struct("source").alias("_key"),
        (F.floor(words / F.col("source_size")) * per_pass + F.ceil(words % F.col("source_size") / block_words)).alias("_needed"),
        ((to - F.col("target")) * scale).alias("_from"),
        (to * scale).alias("_to"),
    )
    cell = lambda point: F.floor(point / 2**20)  # 4,096 cells of the line turn the range join into a key join
    point = F.col("slot") % 2**31 * _GOLDEN % 2**32
    drawn = (
        targets.sparkSession.range(total_words // block_words + 1).withColumnRenamed("id", "slot")
        .withColumn("_point", point).withColumn("_cell", cell(F.col("_point")))
        .join(shares.withColumn("_cell", F.explode(F.sequence(cell(F.col("_from")), cell(F.col("_to"))))), "_cell")
        .where("_point >= _from and _point < _to")
        .withColumn("_bucket", F.floor(F.col("slot") / SLOTS_PER_BUCKET))
        .select("_key", "_bucket", "slot", "_needed")
    )
    counts = drawn.groupBy("_key", "_bucket").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_key", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_key", "_bucket").orderBy("slot")
    ranked = (
        drawn.join(starts, ["_key", "_bucket"])
        .withColumn("round", F.col("_before") + F.row_number().over(within) - 1)
        .where("round < _needed").select("_key", "round", "slot")
    )
    short = (
        shares.join(counts.groupBy("_key").agg(F.sum("_n").alias("_n")), "_key", "left")
        .withColumn("_n", F.coalesce("_n", F.lit(0))).where("_n < _needed")
        .select("_key", F.explode(F.sequence("_n", F.col("_needed") - 1)).alias("round"), F.lit(None).cast("long").alias("slot"))
    )
    return ranked.unionByName(short).select(F.col("_key")["source"].alias("source"), "round", "slot")


def mix(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per input row: doc_id, source, size, source_size, target,
    taken. Null and empty texts have size 0 and take no part. Rows with the
    same id are told apart by their place in the shuffled source, and equal
    rows share what falls on them in any order. An empty table gives an empty
    result.
    """
    sized = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("_mark", F.xxhash64("doc_id", "size"))
        .withColumn("_bucket", F.pmod("_mark", F.lit(BUCKETS_PER_SOURCE))),
        "mix-sizes",
    )
    key = F.struct("source").alias("_key")  # a struct is never null, so a null source joins too
    buckets = sized.groupBy(key, "_bucket").agg(F.sum("size").alias("_words"))
    targets = stored(
        source_targets(buckets.groupBy(F.col("_key")["source"].alias("source")).agg(F.sum("_words").alias("source_size"))),
        "mix-targets",
    )
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    places = buckets.select(
        "_key", "_bucket", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before")
    ).join(targets.select(key, "source_size", "target"), "_key")

    # How often each block is taken whole, and how much of it the last, cut take holds.
    passes = F.floor(F.col("round") / F.ceil(F.col("source_size") / block_words))
    length = F.least(F.lit(block_words), F.col("source_size") - F.col("block") * block_words)
    left = F.round("target") - passes * F.col("source_size") - F.col("block") * block_words
    blocks = (
        schedule(targets, total, block_words)
        .select(key, "round").join(targets.select(key, "source_size", "target"), "_key")
        .withColumn("block", (F.col("round") % F.ceil(F.col("source_size") / block_words)).cast("long"))
        .groupBy("_key", "block")
        .agg(F.count(F.when(left >= length, 1)).alias("_whole"), F.max(F.when(left < length, left)).cast("long").alias("_cut"))
    )
    order = Window.partitionBy("_key", "_bucket").orderBy("_mark", "doc_id", "size")
    start = F.col("_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (
        sized.withColumn("_key", F.struct("source")).join(places, ["_key", "_bucket"])
        .withColumn("_start", start)
        .withColumn("_copy", F.when(F.col("size") == 0, F.row_number().over(order)))
        .withColumn("_end", F.col("_start") + F.col("size"))
        .withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(
            F.floor(F.col("_start") / block_words), F.floor((F.col("_end") - 1) / block_words)))))
        .withColumn("_low", F.greatest(F.col("_start") - F.col("block") * block_words, F.lit(0)))
        .withColumn("_high", F.least(F.col("_end") - F.col("block") * block_words, F.lit(block_words)))
    )
    cut = F.greatest(F.least("_high", F.coalesce("_cut", F.lit(0))) - F.col("_low"), F.lit(0))
    taken = F.coalesce(F.col("_whole") * (F.col("_high") - F.col("_low")) + cut, F.lit(0))
    return (
        placed.join(blocks, ["_key", "block"], "left")
        .groupBy("doc_id", "source", "size", "source_size", "target", "_start", "_bucket", "_copy")
        .agg(F.sum(taken).cast("long").alias("taken"))
        .select("doc_id", "source", "size", "source_size", "target", "taken")
    )
