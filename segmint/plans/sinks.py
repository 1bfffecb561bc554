"""Writers for scored customers, profile and chart documents, run records.

Outputs are folders written by Spark with ``mode('overwrite')``, so a rerun
after a stop replaces every output. Documents are one small row, written
as one JSON object per file; scored customers stay as many part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint import MEASURES
from segmint.sources.customers import id_columns

# Keeps padded ids, quotes and line breaks, and tells an empty text from a missing one.
CSV_OPTIONS = {
    "header": "true", "nullValue": r"\N", "emptyValue": '""', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def export_columns(scored: DataFrame) -> list[str]:
    """customerid, else id, else no id; then the measures and cluster if present."""
    return id_columns(scored) + [c for c in (*MEASURES, "cluster") if c in scored.columns]


def write_scored_csv(scored: DataFrame, path: str, single_file: bool = False) -> None:
    out = scored.select(*export_columns(scored))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark, path: str, schema) -> DataFrame:
    """Read what was written with CSV_OPTIONS, line breaks in values included."""
    return spark.read.options(**CSV_OPTIONS | {"emptyValue": "", "multiLine": "true"}).schema(schema).csv(path)


def read_scored_csv(scored: DataFrame, path: str) -> DataFrame:
    """Read back what ``write_scored_csv`` wrote for ``scored``, in the columns that it has."""
    return read_csv(scored.sparkSession, path, scored.select(*export_columns(scored)).schema)


def write_document(doc: DataFrame, path: str) -> None:
    """Write a one-row document as a JSON file (one task, one small row)."""
    doc.coalesce(1).write.mode("overwrite").json(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(path)


def iso_now():
    return F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
