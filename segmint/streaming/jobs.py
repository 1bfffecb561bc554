"""Structured Streaming jobs over arriving purchase, change-feed and upload files.

Every job reads a folder of Parquet files as a stream, keeps its source
progress in a checkpoint, and writes results either through Spark's own
state (watermarks, deduplication, windowed aggregation) or through
``foreachBatch`` merges into committed table versions keyed by the
micro-batch id. A stop at any point and a restart with the same
checkpoint neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segmint.functions.columns import canonical_category
from segmint.operators import purchases as pu
from segmint.operators.shoppers import SHOPPER_COLUMNS, apply_changes, winning_changes
from segmint.plans.incremental import IncrementalRfm
from segmint.plans.versioned import VersionedTable, rows_of
from segmint.sources.uploads import ParsedUploads

PURCHASE_SCHEMA = ("purchase_id bigint, shopper_id bigint, purchased_at timestamp_ntz, loaded_at timestamp_ntz, "
                   "amount double, quantity int, category string, channel string")
CHANGE_SCHEMA = ("change_id bigint, shopper_id bigint, changed_at timestamp_ntz, op string, birth_date date, "
                 "gender string, territory_code string")
UPLOAD_LINE_SCHEMA = "upload_id bigint, file_name string, line_no int, line string"
SHOPPER_SCHEMA = ("shopper_id bigint, shopper_code string, birth_date date, gender string, territory_code string, "
                  "signup_at timestamp_ntz, updated_at timestamp_ntz")
WINNER_SCHEMA = ("shopper_id bigint, changed_at timestamp_ntz, change_id bigint, op string, birth_date date, "
                 "gender string, territory_code string")
DAILY_SCHEMA = "window_start timestamp, day date, category string, purchases bigint, spend double"
ASSIGN_SCHEMA = "shopper_id bigint, cluster int"
LATE_DAYS = 7


def file_stream(spark: SparkSession, source: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving under ``source`` as a stream; a batch takes all new files, or the oldest few."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(source)


def _start(df: DataFrame, checkpoint: str, fn, available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fn)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


# ---- per-shopper measures ----------------------------------------------------

def start_rfm_stream(spark: SparkSession, source: str, state_root: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Per-shopper spend, frequency, last purchase, merged batch by batch.

    Re-deliveries are recognised against the counted purchase ids (see
    ``IncrementalRfm``), however late they come; nothing is dropped.
    """
    merger = IncrementalRfm(spark, state_root)

    def merge(df: DataFrame, batch_id: int) -> None:
        if not merger.table.done(batch_id):
            merger.merge(df, batch_id=batch_id)

    return _start(file_stream(spark, source, PURCHASE_SCHEMA), checkpoint, merge, available_now)


def rfm_stream_table(spark: SparkSession, state_root: str) -> DataFrame:
    return IncrementalRfm(spark, state_root).state()


def start_assignment_stream(spark: SparkSession, source: str, model, ages: DataFrame, state_root: str,
                            checkpoint: str, reference_date=pu.REFERENCE_DATE,
                            available_now: bool = True) -> StreamingQuery:
    """Keep each shopper's segment current against a saved segmentation.

    ``model`` scores rows with age, spend, recency, frequency; ``ages`` gives
    (shopper_id, age). Only shoppers touched by a batch are rescored.
    """
    merger = IncrementalRfm(spark, f"{state_root}/rfm")
    table = VersionedTable(spark, f"{state_root}/assignments", ASSIGN_SCHEMA)

    def merge(df: DataFrame, batch_id: int) -> None:
        if not merger.table.done(batch_id):
            merger.merge(df, batch_id=batch_id)
        if table.done(batch_id):
            return
        touched = df.where(F.col("shopper_id").isNotNull()).select("shopper_id").distinct()
        cur = merger.state(touched).join(ages, "shopper_id", "left")
        rows = cur.select("shopper_id", F.col("age").cast("double").alias("age"), "spend",
                          F.datediff(pu._lit_date(reference_date), F.to_date("last_purchase_at"))
                          .cast("double").alias("recency"),
                          F.col("frequency").cast("double").alias("frequency"))
        scored = model.score(rows).select("shopper_id", F.col("cluster").cast("int").alias("cluster"))
        table.write(scored, batch_id)

    return _start(file_stream(spark, source, PURCHASE_SCHEMA), checkpoint, merge, available_now)


def assignment_table(spark: SparkSession, state_root: str) -> DataFrame:
    return VersionedTable(spark, f"{state_root}/assignments", ASSIGN_SCHEMA).read()


# ---- daily category spend ----------------------------------------------------

def too_late() -> F.Column:
    """loaded_at more than LATE_DAYS after purchased_at."""
    delay = F.timestamp_diff("MICROSECOND", F.col("purchased_at"), F.col("loaded_at"))
    return delay > F.lit(LATE_DAYS * pu.DAY_MICROS)


def daily_category_spend(stream: DataFrame) -> DataFrame:
    """Windowed daily totals per category; rows more than 7 days late are left out.

    Watermark 8 days on event time: a kept row arrives at most 7 days after
    its event, so neither it nor the deduplication state of its purchase
    has expired when it comes (files arrive in arrival order).
    """
    kept = stream.where(~too_late())
    ev = kept.withColumn("event_ts", F.col("purchased_at").cast("timestamp")).withWatermark("event_ts", "8 days")
    dedup = ev.dropDuplicatesWithinWatermark(["purchase_id"])
    cat = F.coalesce(canonical_category("category"), F.lit("unknown"))
    return dedup.groupBy(F.window("event_ts", "1 day").alias("w"), F.to_date("purchased_at").alias("day"),
                         cat.alias("category")).agg(
        F.count(F.lit(1)).cast("bigint").alias("purchases"), F.sum("amount").alias("spend"))


def start_daily_category_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                                available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries on the same files: the daily totals and a report of dropped late rows.

    A batch appends the new totals of the days it changed, which are final
    once their lateness has passed; nothing written before is rewritten.
    """

    def append(df: DataFrame, batch_id: int) -> None:
        totals = df.select(F.col("w.start").alias("window_start"), "day", "category", "purchases", "spend")
        totals.write.mode("overwrite").parquet(f"{out_root}/daily/batch={batch_id}")  # a batch run again replaces itself

    agg = daily_category_spend(file_stream(spark, source, PURCHASE_SCHEMA))
    q1 = (agg.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/daily")
          .foreachBatch(append))
    q1 = (q1.trigger(availableNow=True) if available_now else q1.trigger(processingTime="30 seconds")).start()

    def report(df: DataFrame, batch_id: int) -> None:
        (df.agg(F.count(F.lit(1)).cast("bigint").alias("dropped_late_rows"))
         .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").json(f"{out_root}/dropped_late/batch={batch_id}"))

    late = file_stream(spark, source, PURCHASE_SCHEMA).where(too_late())
    q2 = _start(late, f"{checkpoint}/late", report, available_now)
    return q1, q2


def daily_category_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest totals of every day and category."""
    totals = spark.read.schema(f"{DAILY_SCHEMA}, batch bigint").parquet(f"{out_root}/daily")
    latest = totals.groupBy("window_start", "day", "category").agg(
        F.max_by(F.struct("purchases", "spend"), "batch").alias("t"))
    return latest.groupBy("day", "category").agg(F.sum("t.purchases").cast("bigint").alias("purchases"),
                                                 F.sum("t.spend").alias("spend"))


# ---- upload ingest -------------------------------------------------------------

def start_upload_ingest_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Stage arriving lines, then (re)ingest only the uploads a batch touched.

    Every batch writes its lines and results into its own folders, so the
    number of files does not depend on the number of uploads, and a batch run
    again replaces itself. The last batch that touched an upload holds all of
    its rows (see ``ingested``).
    """
    staged = f"{out_root}/staged_lines"

    def ingest(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{staged}/batch={batch_id}")
        lines = spark.read.schema(f"{UPLOAD_LINE_SCHEMA}, batch bigint").parquet(staged).where(F.col("batch") <= batch_id)
        new = lines.where(F.col("batch") == batch_id)
        first, last = new.agg(F.min("upload_id"), F.max("upload_id")).first()
        # The range lets the scan skip files of earlier uploads.
        lines = lines.where(F.col("upload_id").between(F.lit(first), F.lit(last))).join(
            new.select("upload_id").distinct(), "upload_id", "left_semi")
        parsed = ParsedUploads(lines.select("upload_id", "file_name", "line_no", "line")).persist()
        # The report comes last: readers take a batch's rows only with it.
        for name, out in (("customers", parsed.accepted()), ("quarantine", parsed.quarantine()),
                          ("validation", parsed.validation_report())):
            out.write.mode("overwrite").parquet(f"{out_root}/{name}/batch={batch_id}")
        parsed.release()

    return _start(file_stream(spark, source, UPLOAD_LINE_SCHEMA), checkpoint, ingest, available_now)


def ingested(spark: SparkSession, out_root: str, name: str = "customers") -> DataFrame:
    """The current ``customers``, ``quarantine`` or ``validation`` rows of all uploads."""
    latest = spark.read.parquet(f"{out_root}/validation").groupBy("upload_id").agg(F.max("batch").alias("batch"))
    return spark.read.parquet(f"{out_root}/{name}").join(latest, ["upload_id", "batch"], "left_semi").drop("batch")


def ingested_customers(spark: SparkSession, out_root: str) -> DataFrame:
    return ingested(spark, out_root).select("upload_id", "line_no", "customerid", "age", "spend", "recency", "frequency",
                                            "gender", "category", "region")


# ---- shopper change feed -----------------------------------------------------

def start_profile_merge_stream(spark: SparkSession, shoppers: DataFrame, source: str, out_root: str,
                               checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Apply the change feed to the shopper table continuously.

    The winning change per shopper (deletes included, as tombstones) is
    kept, so a change arriving late or twice cannot undo a newer one. A batch
    writes only the shoppers that it names.
    """
    winners = VersionedTable(spark, f"{out_root}/winners", WINNER_SCHEMA)
    table = VersionedTable(spark, f"{out_root}/shoppers", SHOPPER_SCHEMA)
    if not table.latest().version:
        table.write(shoppers.select(*SHOPPER_COLUMNS))

    def merge(df: DataFrame, batch_id: int) -> None:
        touched = df.select("shopper_id").distinct()
        if not winners.done(batch_id):
            winners.write(winning_changes(winners.read(touched).unionByName(df.select(*WINNER_SCHEMA_COLUMNS))), batch_id)
        if not table.done(batch_id):
            changed = apply_changes(rows_of(shoppers, touched, "shopper_id"), winners.read(touched)).select(*SHOPPER_COLUMNS)
            table.write(changed, batch_id, removed=rows_of(touched, changed, "shopper_id", "left_anti"))

    return _start(file_stream(spark, source, CHANGE_SCHEMA), checkpoint, merge, available_now)


WINNER_SCHEMA_COLUMNS = ("shopper_id", "changed_at", "change_id", "op", "birth_date", "gender", "territory_code")


def merged_shoppers(spark: SparkSession, out_root: str) -> DataFrame:
    return VersionedTable(spark, f"{out_root}/shoppers", SHOPPER_SCHEMA).read()
