"""Uploads share files: their number does not grow with the uploads."""

from pyspark.sql import functions as F

from segmint.plans import catalog
from segmint.streaming import jobs


def _lines(spark, uploads, numbers):
    """Made-up CSV uploads; line 1 is the header."""
    text = F.when(F.col("n") == 1, "id,age,spend,recency,frequency").otherwise(F.concat_ws(",", "n", "n", "n", "n", "n"))
    return uploads.withColumn("n", F.explode(F.array(*map(F.lit, numbers)))).select(
        F.col("id").alias("upload_id"), F.lit("made-up.csv").alias("file_name"), F.col("n").cast("int").alias("line_no"),
        text.alias("line"))


def test_stream_files_do_not_grow_with_uploads(spark, tmp_path):
    uploads = spark.range(150)
    for numbers in ([1, 2, 3], [3, 4]):  # the second batch repeats a line and completes the uploads
        _lines(spark, uploads, numbers).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/part={numbers[-1]}")
        jobs.start_upload_ingest_stream(spark, f"{tmp_path}/in/*", f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    rows = jobs.ingested_customers(spark, f"{tmp_path}/out")
    assert sorted((r.upload_id, r.line_no) for r in rows.collect()) == [(u, n) for u in range(150) for n in (2, 3, 4)]
    assert {r.data_lines for r in jobs.ingested(spark, f"{tmp_path}/out", "validation").collect()} == {3}
    assert len(list((tmp_path / "out").rglob("*.parquet"))) < 150


def test_scored_uploads_share_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    _lines(spark, spark.range(60), [1, 2, 3, 4]).write.parquet(f"{tmp_path}/in/upload_lines.parquet")
    runs = catalog.upload_segmentation_job(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert {(r.status, r.rows_processed, r.clusters) for r in runs.collect()} == {("completed", 3, 3)}
    assert spark.read.parquet(f"{tmp_path}/out/scored_customers").count() == 180
    assert len(list((tmp_path / "out/scored_customers").rglob("*.parquet"))) < 60
