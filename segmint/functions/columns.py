"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product categories of the purchase feed, in the spelling reports use.
KNOWN_CATEGORIES = (
    "Electronics",
    "Fashion",
    "Home & Garden",
    "Books",
    "Furniture",
    "Luxury",
    "Groceries",
    "Sports",
)

# Segment names and the thresholds that choose them (average spend, age,
# frequency): spend > 1500 -> luxury if age > 55 else premium; spend > 900 ->
# regular; frequency < 3 -> budget; else emerging.
LUXURY = "Luxury Segment"
PREMIUM = "Premium Customers"
REGULAR = "Regular Shoppers"
BUDGET = "Budget Conscious"
EMERGING = "Emerging Customers"
HIGH_SPEND = 1500
MID_SPEND = 900
SENIOR_AGE = 55
LOW_FREQUENCY = 3


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def text_or_empty(c: str | Column) -> Column:
    """Trimmed text, null shown as the empty string."""
    return F.coalesce(strip_ws(c), F.lit(""))


def normalized_label(c: str | Column) -> Column:
    """Trimmed, lower-cased text; null or empty becomes null."""
    t = F.lower(strip_ws(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def canonical_category(c: str | Column) -> Column:
    """Trimmed category; a known name in any case takes its usual spelling.

    Null or empty text gives null; unknown text is kept trimmed.
    """
    t = strip_ws(c)
    low = F.lower(t)
    out = F.when(t == "", F.lit(None).cast("string"))
    for name in KNOWN_CATEGORIES:
        out = out.when(low == name.lower(), F.lit(name))
    return out.otherwise(t)


def is_known_category(c: str | Column) -> Column:
    return F.lower(strip_ws(c)).isin([n.lower() for n in KNOWN_CATEGORIES])


def segment_name(age: str | Column, spend: str | Column, frequency: str | Column) -> Column:
    """Name a segment (or a customer) from average age, spend and frequency."""
    a, s, f = col(age), col(spend), col(frequency)
    return (
        F.when(s > HIGH_SPEND, F.when(a > SENIOR_AGE, F.lit(LUXURY)).otherwise(F.lit(PREMIUM)))
        .when(s > MID_SPEND, F.lit(REGULAR))
        .when(f < LOW_FREQUENCY, F.lit(BUDGET))
        .otherwise(F.lit(EMERGING))
    )


def is_missing(c: str | Column) -> Column:
    """Null, or NaN for floating columns (isnan is false for other types)."""
    x = col(c)
    return x.isNull() | F.isnan(x)


def plain_decimal(c: str | Column) -> Column:
    """True when trimmed text is an optional sign, digits, optional point and digits."""
    return strip_ws(c).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$")


def decade(c: str | Column) -> Column:
    """Value divided by 10 truncated toward zero, times 10, as int (-35 -> -30)."""
    return (col(c) / 10).cast("int") * 10


def squared_distance(point: Sequence[Column], centre: Sequence[float]) -> Column:
    """Squared Euclidean distance of a point to a literal centre."""
    terms = [(p - F.lit(float(c))) * (p - F.lit(float(c))) for p, c in zip(point, centre)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def nearest_centre(point: Sequence[Column], centres: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Struct(d2, cluster) of the nearest centre; ties go to the smaller number. Null without centres.

    ``centres`` are (cluster number, coordinates) pairs put into the plan as
    literals, so assignment is a plain projection with no join or UDF.
    """
    if not centres:
        return F.lit(None).cast("struct<d2:double,cluster:int>")
    cands = [
        F.struct(squared_distance(point, c).alias("d2"), F.lit(int(cid)).alias("cluster"))
        for cid, c in centres
    ]
    return F.array_min(F.array(*cands)) if len(cands) > 1 else cands[0]


def half_up(c: str | Column, digits: int) -> Column:
    """Round half away from zero (Spark's ``round``)."""
    return F.round(col(c), digits)
