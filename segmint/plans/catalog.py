"""Named jobs over a folder of tables: each takes (spark, folder) -> DataFrame.

These are the entry points a scheduler calls. Each reads the tables it
needs from ``folder`` (``<folder>/<table>.parquet``), runs the library's
operators and returns the result lazily where it can. Jobs that write
(scored customers, documents, run records) take the output folder as
``out``; a rerun overwrites it. Without one, each call writes to a new
folder under ``spark.checkpoint.dir`` that lasts as long as the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint import MEASURES
from segmint.operators import clean as cl
from segmint.operators import features as ft
from segmint.operators import kmeans as km
from segmint.operators import profile as pf
from segmint.operators import purchases as pu
from segmint.operators import shoppers as sh
from segmint.plans import documents as docs
from segmint.plans import sinks
from segmint.plans.segmentation import Segmentation, prepare, row_order, segment
from segmint.session import output_path
from segmint.sources import customers as cu
from segmint.sources.tables import read_table

CUSTOMERS = "customer_measures"
CLEAN_COLUMNS = ("customerid", "age", "gender", "spend", "recency", "frequency", "category", "region")
SCORED_COLUMNS = ("customerid", "age", "spend", "recency", "frequency", "cluster")


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CUSTOMERS)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return prepare(_customers(spark, folder))[0]


def _reproducible(spark: SparkSession, folder: str, k: int = km.DEFAULT_K) -> Segmentation:
    return segment(_customers(spark, folder), k=k)


# ---- first looks -------------------------------------------------------------

def row_count(spark, folder):
    return cu.row_count(_customers(spark, folder))


def required_columns(spark, folder):
    return cu.required_columns(_customers(spark, folder))


def preview_rows(spark, folder):
    return cu.preview_rows(_customers(spark, folder))


def duplicate_customers(spark, folder):
    return cu.duplicate_customers(_customers(spark, folder))


# ---- cleaning ----------------------------------------------------------------

def measure_medians(spark, folder):
    return cl.measure_medians(_customers(spark, folder))


def measure_medians_approx(spark, folder):
    return cl.measure_medians(_customers(spark, folder), approx=True)


def impute_medians(spark, folder):
    df = _customers(spark, folder)
    fv = cl.fit_fill_values(df)
    return cl.impute(df, fv).select("customerid", *MEASURES)


def clean_customers(spark, folder):
    return _clean(spark, folder).select(*CLEAN_COLUMNS)


def abs_measures(spark, folder):
    return cl.abs_measures(_clean(spark, folder)).select("customerid", *MEASURES)


def outliers_sigma(spark, folder):
    return cl.outliers_sigma(_clean(spark, folder)).select(*CLEAN_COLUMNS)


def outliers_iqr(spark, folder):
    return cl.outliers_iqr(_clean(spark, folder)).select(*CLEAN_COLUMNS)


def outliers_iqr_approx(spark, folder):
    return cl.outliers_iqr(_clean(spark, folder), approx=True).select(*CLEAN_COLUMNS)


def spend_stats(spark, folder):
    return cl.spend_stats(_clean(spark, folder))


# ---- features ----------------------------------------------------------------

def derived_features(spark, folder):
    return ft.derived_features(_clean(spark, folder)).select(
        "customerid", *MEASURES, "age_group", "rf_ratio", "spend_per_purchase")


def feature_vectors(spark, folder):
    return ft.feature_vectors(_clean(spark, folder)).select("customerid", "features")


def scaler_moments(spark, folder):
    return ft.scaler_moments(_clean(spark, folder))


def scaled_features(spark, folder):
    clean = _clean(spark, folder)
    scaled, _ = ft.scaled_features(clean)
    return scaled.select("customerid", *ft.SCALED)


# ---- clustering --------------------------------------------------------------

def kmeans_standard(spark, folder):
    seg = segment(_customers(spark, folder), mode="standard")
    return km.centres_frame(spark, seg.fit).where(F.col("size") > 0)


def kmeans_reproducible_centers(spark, folder):
    seg = _reproducible(spark, folder)
    return km.centres_frame(spark, seg.fit)


def kmeans_assignments(spark, folder):
    return _reproducible(spark, folder).scored.select("customerid", "cluster", "distance")


def silhouette(spark, folder):
    seg = _reproducible(spark, folder)
    return spark.createDataFrame([(seg.silhouette,)], "silhouette double")


def silhouette_per_cluster(spark, folder):
    seg = _reproducible(spark, folder)
    return km.silhouette_per_cluster(seg.scored, seg.fit)


def cluster_metrics(spark, folder):
    seg = _reproducible(spark, folder)
    f = seg.fit
    rows = sum(f.sizes.values())
    return spark.createDataFrame([(km.DEFAULT_K, f.non_empty, rows, f.iterations, f.cost)],
                                 "k int, clusters int, rows bigint, iterations int, cost double")


def k_selection_sweep(spark, folder, ks=range(2, 9)):
    """Deterministic segmentation for each k; the runs are submitted concurrently.

    Each run is the ordinary sequence of small Lloyd jobs over the same
    persisted points; running them from parallel threads lets Spark
    schedule their jobs side by side instead of one after another.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark import StorageLevel

    clean = _clean(spark, folder)
    scaled, _ = ft.scaled_features(clean)
    scaled = scaled.persist(StorageLevel.MEMORY_AND_DISK)
    widest = km.first_distinct_points(scaled, max(ks), row_order(clean), ft.SCALED)

    def run(k):
        if not widest:
            return (int(k), 0, 0.0, None)
        fit = km.lloyd(scaled, widest[:k], ft.SCALED)
        return (int(k), fit.non_empty, fit.cost, km.silhouette(fit.assign(scaled), fit))

    with ThreadPoolExecutor(max_workers=len(ks)) as pool:
        out = list(pool.map(run, ks))
    scaled.unpersist()
    return spark.createDataFrame(out, "k int, clusters int, cost double, silhouette double")


def segmentation_job_reproducible(spark, folder, out: str | None = None, k: int = km.DEFAULT_K,
                                  job_id: str = "segmentation_reproducible"):
    return run_segmentation(_customers(spark, folder), output_path(spark, job_id, out), k=k, job_id=job_id)


def segmentation_job(spark, folder, out: str | None = None, k: int = km.DEFAULT_K, job_id: str = "segmentation"):
    return run_segmentation(_customers(spark, folder), output_path(spark, job_id, out), k=k, job_id=job_id,
                            mode="standard")


def segment_customer_file(spark, path: str, out: str, k: int = km.DEFAULT_K, job_id: str = "segmentation",
                          single_file: bool = False):
    """Segment the customer CSV file at ``path`` and write every result into the folder ``out``.

    The file may name its ids CustomerID or ID, or have none. ``single_file``
    writes the scored customers as one CSV file for download.
    """
    return run_segmentation(cu.read_customer_csv(spark, path), out.rstrip("/"), k=k, job_id=job_id, single_file=single_file)


def run_segmentation(customers: DataFrame, out: str, k: int = km.DEFAULT_K, job_id: str = "segmentation",
                     mode: str = "deterministic", single_file: bool = False) -> DataFrame:
    """Full job: segment, write scored CSV, profile and chart documents, run record into ``out``.

    Returns the scored rows; the written files are outputs only.
    """
    cu.validate_customer_columns(customers)
    rows_in = customers.count()
    seg = segment(customers, k=k, mode=mode)
    scored = seg.scored
    sil = seg.silhouette
    sinks.write_scored_csv(scored, f"{out}/scored_customers", single_file)
    profile = pf.segment_profile(scored)
    sinks.write_document(docs.profile_document(profile, sil), f"{out}/segment_profiles")
    chart = docs.chart_document(pf.cluster_counts(scored), pf.scatter_points(scored),
                                pf.spend_by_age_band(scored), pf.radar_means(scored))
    sinks.write_document(chart, f"{out}/chart_data")
    rec = docs.run_record(job_id, k, rows_in, seg.fit.non_empty, sil, customers.sparkSession)
    sinks.write_table(rec, f"{out}/run_record", "json")
    seg.release()
    return scored.select(*sinks.export_columns(scored))


# ---- reports over the deterministic segmentation -----------------------------

def _scored(spark, folder):
    return _reproducible(spark, folder).scored


def segment_profile(spark, folder):
    return pf.segment_profile(_scored(spark, folder))


def segment_description(spark, folder):
    return pf.segment_description(_scored(spark, folder))


def segment_rules(spark, folder):
    from segmint.plans.rules import segment_rules

    return segment_rules(_scored(spark, folder))


def top_category(spark, folder):
    return pf.top_category(_scored(spark, folder))


def cluster_counts(spark, folder):
    return pf.cluster_counts(_scored(spark, folder))


def radar_means(spark, folder):
    return pf.radar_means(_scored(spark, folder))


def radar_scaled(spark, folder):
    return pf.radar_scaled(_scored(spark, folder))


def spend_by_age_band(spark, folder):
    return pf.spend_by_age_band(_clean(spark, folder))


def spend_by_age_band_open(spark, folder):
    return pf.spend_by_age_band_open(_clean(spark, folder))


def age_distribution(spark, folder):
    return pf.age_distribution(_scored(spark, folder))


def customer_segment_names(spark, folder):
    return pf.customer_segment_names(_clean(spark, folder))


def segment_totals(spark, folder):
    return pf.segment_totals(_scored(spark, folder))


def region_segment_mix(spark, folder):
    return pf.segment_mix(_scored(spark, folder), "region")


def category_segment_mix(spark, folder):
    return pf.segment_mix(_scored(spark, folder), "category")


def scatter_sample(spark, folder):
    return pf.scatter_sample(_scored(spark, folder))


def scatter_sample_hashed(spark, folder):
    return pf.scatter_sample(_scored(spark, folder), hashed=True)


def segment_points(spark, folder, cluster: int = 0):
    return pf.segment_points(_scored(spark, folder), cluster)


def spend_quantiles_approx(spark, folder):
    return pf.spend_quantiles(_scored(spark, folder))


def run_record(spark, folder, job_id: str = "segmentation", out: str | None = None):
    raw = _customers(spark, folder)
    rows_in = raw.count()
    seg = segment(raw)
    rec = docs.run_record(job_id, km.DEFAULT_K, rows_in, seg.fit.non_empty, seg.silhouette, spark)
    sinks.write_table(rec, output_path(spark, "run_record", out), "json")
    return rec


def segmented_customers_export(spark, folder, out: str | None = None):
    seg = _reproducible(spark, folder)
    path = output_path(spark, "segmented_customers", out)
    sinks.write_scored_csv(seg.scored, path)
    return sinks.read_scored_csv(seg.scored, path)


def profile_document(spark, folder, out: str | None = None):
    seg = _reproducible(spark, folder)
    doc = docs.profile_document(pf.segment_profile(seg.scored), seg.silhouette)
    path = output_path(spark, "profile_document", out)
    sinks.write_document(doc, path)
    return doc


def chart_document(spark, folder, out: str | None = None):
    seg = _reproducible(spark, folder)
    s = seg.scored
    doc = docs.chart_document(pf.cluster_counts(s), pf.scatter_points(s), pf.spend_by_age_band(s), pf.radar_means(s))
    sinks.write_document(doc, output_path(spark, "chart_document", out))
    return doc


def summary_export(spark, folder, fmt: str = "csv", out: str | None = None):
    seg = _reproducible(spark, folder)
    path = output_path(spark, "summary_export", out)
    docs.write_summary(pf.segment_profile(seg.scored), path, fmt)
    return docs.read_summary(spark, path, fmt)


def segment_by_region(spark, folder, k: int = km.DEFAULT_K):
    from segmint.functions.columns import normalized_label
    from segmint.plans.grouped import G, segment_within_groups

    out = segment_within_groups(_clean(spark, folder), normalized_label("region"), k=k)
    return out.select("customerid", F.col(G).alias("region"), F.col("cluster").cast("int").alias("cluster"))


def segment_stability(spark, folder):
    from segmint.plans import stability

    return stability.segment_stability(_customers(spark, folder))


def approx_segmentation_large(spark, folder):
    seg = segment(_customers(spark, folder), approx=True)
    return seg.scored.select(*SCORED_COLUMNS)


# ---- purchases and shoppers --------------------------------------------------

def _purchases(spark, folder):
    return read_table(spark, folder, "purchases")


def _shoppers(spark, folder):
    return read_table(spark, folder, "shoppers")


def _territories(spark, folder):
    return read_table(spark, folder, "territories")


def dedupe_purchases(spark, folder, out: str | None = None):
    path = output_path(spark, "purchases_deduplicated", out)
    sinks.write_table(pu.dedupe_purchases(_purchases(spark, folder)), path)
    return spark.read.parquet(path)


def purchase_validation(spark, folder, out: str | None = None):
    checked = pu.purchase_checks(_purchases(spark, folder), _shoppers(spark, folder))
    base = output_path(spark, "purchase_validation", out)
    sinks.write_table(checked, f"{base}/checks")
    checked = spark.read.parquet(f"{base}/checks")
    sinks.write_table(pu.purchase_quarantine(checked), f"{base}/quarantine")
    return pu.purchase_validation(checked)


def late_purchases(spark, folder):
    return pu.late_purchases(_purchases(spark, folder))


def shopper_top_category(spark, folder):
    return pu.shopper_top_category(_purchases(spark, folder))


def rfm_from_purchases(spark, folder):
    return pu.rfm_from_purchases(_shoppers(spark, folder), _purchases(spark, folder))


def segment_inputs_from_purchases(spark, folder, out: str | None = None):
    inputs = pu.segment_inputs(_shoppers(spark, folder), _purchases(spark, folder), _territories(spark, folder))
    path = output_path(spark, "segment_inputs", out)
    sinks.write_table(inputs, path)
    return spark.read.parquet(path)


def monthly_rfm_snapshots(spark, folder):
    return pu.monthly_rfm_snapshots(_purchases(spark, folder))


def guest_account_share(spark, folder):
    return pu.guest_account_share(_purchases(spark, folder), _shoppers(spark, folder))


def approx_distinct_shoppers_monthly(spark, folder):
    return pu.approx_distinct_shoppers_monthly(_purchases(spark, folder))


def shopper_profile_merge(spark, folder, out: str | None = None):
    changes = read_table(spark, folder, "profile_changes")
    merged = sh.apply_changes(_shoppers(spark, folder), changes)
    path = output_path(spark, "shoppers_merged", out)
    sinks.write_table(merged, path)
    return spark.read.parquet(path)


def incremental_rfm_upsert(spark, folder, runs: int = 6, out: str | None = None):
    """Merge the purchases in arrival-ordered runs (one repeated) and return the table.

    With the ``out`` of an earlier call, runs that it has merged are not merged again.
    """
    from segmint.plans.incremental import IncrementalRfm, arrival_marks

    purchases = _purchases(spark, folder)
    job = IncrementalRfm(spark, output_path(spark, "incremental_rfm", out))
    marks = arrival_marks(purchases, runs)
    for i, mark in enumerate(marks):
        job.run(purchases, mark)
        if i == 1:
            job.run(purchases, mark)  # a repeated run is a no-op
    return job.result()


def rfm_segmentation_job(spark, folder, out: str | None = None):
    return shopper_segmentation(spark, folder, out).scored_shoppers


def shopper_segmentation(spark, folder, out: str | None = None):
    from segmint.plans.shopper_segments import segment_shoppers

    res = segment_shoppers(_shoppers(spark, folder), _purchases(spark, folder), _territories(spark, folder))
    base = output_path(spark, "shopper_segmentation", out)
    sinks.write_table(res.scored_shoppers, f"{base}/scored_shoppers")
    sinks.write_document(docs.profile_document(pf.segment_profile(res.segmentation.scored),
                                               res.segmentation.silhouette), f"{base}/segment_profile")
    res.scored_shoppers = spark.read.parquet(f"{base}/scored_shoppers")
    return res


def spend_by_channel_segment(spark, folder):
    res = shopper_segmentation(spark, folder)
    return pu.spend_by_channel(_purchases(spark, folder), res.scored_shoppers)


def segment_migration(spark, folder):
    from segmint.plans.shopper_segments import migration

    res = shopper_segmentation(spark, folder)
    return migration(res, _shoppers(spark, folder), _purchases(spark, folder), _territories(spark, folder))


def segment_history(spark, folder, out: str | None = None):
    from segmint.plans import shopper_segments

    res = shopper_segmentation(spark, folder)
    path = output_path(spark, "segment_history", out)
    sinks.write_table(shopper_segments.segment_history(res, _shoppers(spark, folder), _purchases(spark, folder)), path)
    return spark.read.parquet(path)


def cohort_retention(spark, folder):
    return pu.cohort_retention(_purchases(spark, folder))


def regional_spend_history(spark, folder):
    from segmint.operators.regions import spend_by_home_region

    return spend_by_home_region(_purchases(spark, folder), _shoppers(spark, folder),
                                read_table(spark, folder, "profile_changes"), _territories(spark, folder))


def at_risk_shoppers(spark, folder):
    return pu.at_risk_shoppers(_purchases(spark, folder))


def customer_lifetime_value_bands(spark, folder, out: str | None = None):
    from segmint.plans.shopper_segments import lifetime_value_bands, value_summary

    scored = shopper_segmentation(spark, folder).scored_shoppers
    banded = lifetime_value_bands(scored, _shoppers(spark, folder), _purchases(spark, folder))
    base = output_path(spark, "lifetime_value", out)
    sinks.write_table(banded, f"{base}/shoppers")
    sinks.write_table(value_summary(banded), f"{base}/segments")
    return banded


def category_recommendations(spark, folder, out: str | None = None):
    from segmint.plans import shopper_segments

    scored = shopper_segmentation(spark, folder).scored_shoppers
    path = output_path(spark, "category_recommendations", out)
    sinks.write_table(shopper_segments.category_recommendations(scored, _purchases(spark, folder)), path)
    return spark.read.parquet(path)


# ---- uploaded CSV files ------------------------------------------------------

def _parsed(spark, folder):
    from segmint.sources.uploads import ParsedUploads

    return ParsedUploads(read_table(spark, folder, "upload_lines"))


def ingest_uploads(spark, folder, out: str | None = None):
    p = _parsed(spark, folder).persist()
    base = output_path(spark, "ingest", out)
    sinks.write_table(p.quarantine(), f"{base}/quarantine")
    sinks.write_table(p.accepted(), f"{base}/customers")
    p.release()
    return spark.read.parquet(f"{base}/customers")


def upload_validation_report(spark, folder):
    return _parsed(spark, folder).validation_report()


def malformed_values_report(spark, folder):
    return _parsed(spark, folder).malformed_values()


def upload_drift_report(spark, folder):
    from segmint.operators.drift import upload_drift

    parsed = _parsed(spark, folder)
    valid = parsed.validation_report().where("valid").select("upload_id")
    return upload_drift(valid, parsed.accepted(), _customers(spark, folder))


def normalized_headers(spark, folder):
    return _parsed(spark, folder).normalized_headers()


def upload_segmentation_job(spark, folder, out: str | None = None):
    from segmint.plans.upload_segments import segment_uploads

    p = _parsed(spark, folder).persist()
    base = output_path(spark, "upload_segmentation", out)
    sinks.write_table(p.quarantine(), f"{base}/quarantine")
    scored, runs = segment_uploads(p)
    # In order of uploads: each one's customers lie together, and files do not grow in number with the uploads.
    rows = scored.select("upload_id", "line_no", "customerid", *MEASURES, F.col("cluster").cast("int"))
    ordered = rows.repartitionByRange("upload_id", "line_no").sortWithinPartitions("upload_id", "line_no")
    sinks.write_table(ordered, f"{base}/scored_customers")
    sinks.write_table(runs, f"{base}/run_records", "json")
    p.release()
    return spark.read.schema(
        "upload_id bigint, file_name string, status string, error string, rows_processed bigint, "
        "clusters int, silhouette double").json(f"{base}/run_records")


def _save_segmentation(spark, folder, path: str):
    """Fit the customer table, save the segmentation at ``path`` and load it from there."""
    from segmint.plans.upload_segments import SavedSegmentation

    seg = _reproducible(spark, folder)
    SavedSegmentation(seg.fills, seg.moments, seg.fit).save(spark, path)
    seg.release()
    return SavedSegmentation.load(spark, path)


def assign_to_saved_centers(spark, folder, out: str | None = None):
    base = output_path(spark, "scored_uploads", out)
    model = _save_segmentation(spark, folder, f"{base}/segmentation")
    scored = model.score(_parsed(spark, folder).accepted())
    rows = scored.select("upload_id", "line_no", "customerid", F.col("cluster").cast("int"), "distance")
    sinks.write_table(rows, f"{base}/customers")
    return spark.read.parquet(f"{base}/customers")


def segmentation_refit_job(spark, folder, out: str | None = None):
    """Refit the customer table's segmentation with the uploaded customers; shows who changes segment.

    Writes the saved segmentation, the refitted one and the rescored customers.
    """
    from segmint.plans.refit import refit, with_uploads

    base = output_path(spark, "refit", out)
    saved = _save_segmentation(spark, folder, f"{base}/saved_segmentation")
    customers = _customers(spark, folder)
    refitted, scored = refit(saved, with_uploads(customers, _parsed(spark, folder).accepted()), customers)
    refitted.save(spark, f"{base}/segmentation")
    sinks.write_table(scored.select("upload_id", "line_no", "customerid", "saved_cluster", F.col("cluster").cast("int")),
                      f"{base}/customers")
    return spark.read.parquet(f"{base}/customers")
