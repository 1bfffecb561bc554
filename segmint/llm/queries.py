"""The corpus operators applied to a folder of Parquet tables.

Every function takes (spark, folder), runs one operator over the whole
``documents`` or ``embeddings`` table and returns one row per document, or
what its docstring says.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm import (
    language,
    licences,
    mixing,
    near_duplicates,
    personal_data,
    pieces,
    quality_lines,
    quality_model,
    repeated_text,
    token_alignment,
    vector_search,
)
from segmint.sources.tables import read_table


def _span_list(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _fold(doc_id: str, folds: int) -> F.Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mixing.mix(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every text, learned from the labelled documents outside fold 1 of 3."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(_fold("doc_id", 3) != 1)
    vectors = quality_model.word_vectors(docs)
    scored = quality_model.score(docs, quality_model.fit(docs, labels, vectors), vectors)
    return scored.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every text, with digests of the ids, of their places and of the decoded text.

    The model is the 32,000-piece file in the folder that TOKENIZER_DIR names.
    """
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pieces.round_trip(docs, model).drop("text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of every text: their number, names, smallest coverage and places."""
    found = licences.scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", F.size("licences").cast("long").alias("n_licences"), F.array_join("licences.licence", ",").alias("names"),
        F.array_min("licences.coverage").alias("least_coverage"), "licences",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    base = F.filter("pii", lambda s: s["kind"].isin(*personal_data.ALWAYS))
    count = lambda kind: F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_data.detect(docs).select(
        "doc_id",
        *[count(kind) for kind in personal_data.ALWAYS],
        F.sha2(_span_list(base), 256).alias("base_sha256"),
        _span_list(F.col("pii")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 rows with the highest inner products for every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"))


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every text once strings of 100 bytes that occur earlier are removed."""
    return repeated_text.remove_repeats(read_table(spark, folder, "documents")).drop("kept_text")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every text and whether its lines are content enough to keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labeller = quality_lines.fit(docs, read_table(spark, folder, "labels"))
    return quality_lines.score(docs, labeller).drop("text")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text, learned from the documents outside fold 2 of 4."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(_fold("doc_id", 4) != 2))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def token_alignment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every text, and how common its links are.

    The tokenizers are the byte-level ranks and the 32,000-piece model in the
    folder that TOKENIZER_DIR names.
    """
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    return token_alignment.align(read_table(spark, folder, "documents"), token_alignment.read_tokenizers(*files))
