"""Narrow a table to the rows that a join may need, without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def possibly_in(df: DataFrame, ids: DataFrame, column: str, bits: int = 1 << 25) -> DataFrame:
    """Rows of ``df`` whose ``column`` may occur in ``ids``, without a shuffle; few others pass.

    The ids' hashes are marked in bitmaps of ``bits`` bits in all (4 MB), the
    only thing that every task gets. A join must follow.
    """
    place = F.pmod(F.xxhash64(column), F.lit(bits)) + 1
    marks = ids.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_marks")
    )
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_marks", (at / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    return (
        df.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "_bucket")
        .where(F.getbit(byte, (at % 8).cast("int")) == 1).drop("_bucket", "_marks")
    )
