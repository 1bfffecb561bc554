"""Document fingerprints from the terms that are neither common nor rare in the corpus.

The distinct terms within a band of inverse document frequency are sorted and
hashed, once for each of several random parts of the lexicon. A small edit
changes only the hashes of those parts that hold one of the changed terms. Parts are
drawn at several densities, so that short and long texts alike have parts with
about one of their terms.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms from this share of all documents to that one: too rare says little, too common says nothing.
LEAST_SHARE, MOST_SHARE = 1e-4, 0.2
# Texts with fewer terms in the band are known by all their terms.
LEAST_TERMS = 8
# The lexicon's parts: each level has PARTS parts and takes half of the terms of the level before.
# Levels on which a text has more than CROWDED terms are not hashed: any edit would change all their parts.
LEVELS, PARTS = 12, 16
CROWDED = 2 * PARTS
# The lexicon is a bitmap of term hashes, of this many bits (2 MB).
LEXICON_BITS = 1 << 24


def terms(text: str) -> Column:
    """Sorted hashes of the distinct words of a text, which white space separates."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.sort_array(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))))


def lexicon(docs: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> DataFrame:
    """One row, ``words``: the bitmap of all terms whose inverse document frequency lies in the band.

    The band is given by the shares of documents that hold a term. No more
    than (mean distinct terms of a document) / ``least`` terms can be in it,
    however large the corpus. A few terms outside share a bit with one inside.
    """
    n_docs = docs.agg(F.count("*")).first()[0]
    found = docs.select(F.explode(terms("text")).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    held = found.where(F.col("n").between(math.ceil(least * n_docs), max(most * n_docs, 1)))
    bit = F.col("term").bitwiseAND(LEXICON_BITS - 1)
    words = held.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(term & 63 AS INT))")).alias("word"))
    every = docs.sparkSession.range(LEXICON_BITS // 64).withColumnRenamed("id", "at").join(words, "at", "left")
    word = F.struct("at", F.coalesce("word", F.lit(0).cast("long")).alias("word"))
    return every.agg(F.sort_array(F.collect_list(word))["word"].alias("words"))


def fingerprint(docs: DataFrame, words: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column: a hash for each part of the lexicon.

    It is null for parts without a term, and 0 on crowded levels. ``words`` is the result of ``lexicon``. Equal texts have equal
    fingerprints, as have texts with the same terms in the band. A text with
    fewer than LEAST_TERMS of them is known by all its terms; one without words
    (or null) has nulls alone. A column called ``name`` is replaced.
    """
    bit = lambda term: term.bitwiseAND(LEXICON_BITS - 1)
    in_band = lambda term: F.getbit(F.get("_words", F.shiftright(bit(term), 6).cast("int")), term.bitwiseAND(63).cast("int")) == 1
    # Bits above those of the lexicon say to which levels a term belongs, and to which part of each.
    of_level = lambda s: F.filter("_terms", lambda t: F.shiftrightunsigned(t, 24).bitwiseAND((1 << s) - 1) == 0)
    place = lambda s, t: F.shiftrightunsigned(t, 36 + 2 * s).bitwiseAND(PARTS - 1)
    numbers = F.array(*map(F.lit, range(PARTS)))
    hashed = lambda part: F.when(F.size(part) > 0, F.xxhash64(part))
    of_parts = lambda s: F.transform(numbers, lambda r: hashed(F.filter(f"_level{s}", lambda t: place(s, t) == r)))
    of_text = lambda s: F.when(F.size(f"_level{s}") <= CROWDED, of_parts(s)).otherwise(F.array_repeat(F.lit(0).cast("long"), PARTS))
    found = docs.withColumns({"_terms": terms(text), "_words": words.scalar()}).withColumn("_terms", F.filter("_terms", in_band))
    known = F.when(F.size("_terms") >= LEAST_TERMS, F.col("_terms")).otherwise(terms(text))
    found = found.drop("_words").withColumn("_terms", known).withColumns({f"_level{s}": of_level(s) for s in range(LEVELS)})
    found = found.withColumn(name, F.flatten(F.array(*map(of_text, range(LEVELS)))))
    return found.drop("_terms", *[f"_level{s}" for s in range(LEVELS)])


def likeness(one: str, other: str) -> Column:
    """How alike two fingerprints are, from 0 to 1: about the share of their terms in the band that both have.

    It is the share of equal hashes among parts of the lexicon where either
    has a term, on levels so thin that most such parts hold just one.
    """
    level = lambda column, s: F.slice(column, s * PARTS + 1, PARTS)
    count = lambda flags: F.size(F.filter(flags, lambda x: x))
    either = lambda a, b: F.coalesce(a, b).isNotNull() & (F.coalesce(a, F.lit(1)) != 0) & (F.coalesce(b, F.lit(1)) != 0)
    used = lambda s: count(F.zip_with(level(one, s), level(other, s), either))
    equal = lambda s: count(F.zip_with(level(one, s), level(other, s), lambda a, b: (a == b) & (a != 0)))
    levels = F.array(*[F.struct(used(s).alias("used"), equal(s).alias("equal")) for s in range(LEVELS)])
    thin = F.filter(levels, lambda x, s: (x["used"] <= PARTS * 3 // 4) | (s == LEVELS - 1))
    total = lambda field: F.aggregate(thin[field], F.lit(0), lambda a, b: a + b)
    return F.when(F.col(one) == F.col(other), 1.0).otherwise(F.coalesce(F.try_divide(total("equal"), total("used")), F.lit(0.0)))
