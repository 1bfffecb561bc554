"""End-to-end segmentation of a customer table.

validate -> clean (median fill) -> standardise -> k-means -> score.
The standardised table is persisted once, because k-means reads it once
per round and every report reads it again; everything before it is a
short, deterministic lineage (scan, fill with literals, scale with
literals), so lost blocks are recomputed cheaply.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint import MEASURES
from segmint.operators import kmeans as km
from segmint.operators.clean import FillValues, clean_with, fit_fill_values
from segmint.operators.features import SCALED, Moments, fit_moments, scale_with
from segmint.sources.customers import id_columns, normalize_headers, validate_customer_columns


def row_order(df: DataFrame) -> list[str]:
    """Columns that put customers in order: their id, if the table has one, then the measures."""
    return [*id_columns(df), *MEASURES]


@dataclass
class Segmentation:
    """Scored rows and everything fitted on the way."""

    scored: DataFrame  # cleaned columns, s_* columns, cluster, distance
    fit: km.KMeansFit
    fills: FillValues
    moments: Moments
    scaled: DataFrame

    @property
    def silhouette(self):
        return km.silhouette(self.scored, self.fit)

    def release(self) -> None:
        self.scaled.unpersist()


def prepare(df: DataFrame, approx: bool = False) -> tuple[DataFrame, FillValues]:
    """Validate the columns and clean the table (medians fitted on it)."""
    validate_customer_columns(df)
    df = normalize_headers(df)
    fv = fit_fill_values(df, approx=approx)
    return clean_with(df, fv), fv


def standardise(clean: DataFrame, moments: Moments | None = None) -> tuple[DataFrame, Moments]:
    moments = moments or fit_moments(clean)
    return scale_with(clean, moments), moments


def segment(df: DataFrame, k: int = km.DEFAULT_K, mode: str = "deterministic",
            order: Sequence[str] | None = None, approx: bool = False,
            max_iter: int = km.MAX_ITER, seed: int = km.SEED) -> Segmentation:
    """Segment a raw customer table.

    ``mode`` is ``deterministic`` (Lloyd from the first k distinct points in
    ``order``; independent of partitioning) or ``standard`` (Spark ML
    k-means, seeded, k-means|| start). ``approx`` fills with approximate
    medians, for tables too large for exact ones.
    """
    clean, fv = prepare(df, approx=approx)
    return segment_clean(clean, fv, k=k, mode=mode, order=order, max_iter=max_iter, seed=seed)


def segment_clean(clean: DataFrame, fv: FillValues | None, k: int = km.DEFAULT_K,
                  mode: str = "deterministic", order: Sequence[str] | None = None,
                  max_iter: int = km.MAX_ITER, seed: int = km.SEED,
                  moments: Moments | None = None) -> Segmentation:
    scaled, moments = standardise(clean, moments)
    scaled = scaled.persist(StorageLevel.MEMORY_AND_DISK)
    if mode == "standard":
        fit = km.standard_kmeans(scaled, SCALED, k=k, seed=seed, max_iter=max_iter)
    else:
        fit = km.deterministic_kmeans(scaled, k, order or row_order(clean), SCALED, max_iter=max_iter)
    scored = fit.assign(scaled)
    return Segmentation(scored, fit, fv, moments, scaled)


def score_with(df: DataFrame, fv: FillValues, moments: Moments, fit: km.KMeansFit) -> DataFrame:
    """Score new rows with saved fill values, scaling and centres (no refit)."""
    from segmint.operators.clean import impute

    filled = impute(df, fv).withColumns({m: F.col(m).cast("double") for m in MEASURES})
    return fit.assign(scale_with(filled, moments))
