"""Segmentations with no SQL form, checked against a NumPy version or their laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmint import MEASURES
from segmint.operators import kmeans as km
from segmint.plans import catalog
from segmint.sources.tables import read_table
from tests import reference_kmeans as ref

ORDER = ("customerid", *MEASURES)


def test_segment_by_region_matches_numpy(spark, folder):
    clean = catalog.clean_customers(spark, folder).toPandas()
    got = catalog.segment_by_region(spark, folder).toPandas()
    clean["key"] = clean["region"].str.strip().str.lower().replace("", None)
    assert len(got) == len(clean)
    want = []
    for key, g in clean.groupby("key", dropna=False):
        pts = ref.standardise(g[list(MEASURES)].to_numpy(float))
        init = ref.first_distinct(pts, g[list(ORDER)].values.tolist(), 4)
        _, labels, _ = ref.lloyd(pts, init)
        want += [(cid, None if key is None or key != key else key, int(c)) for cid, c in zip(g["customerid"], labels)]
    got_rows = sorted(((r.customerid, r.region, int(r.cluster)) for r in got.itertuples()), key=repr)
    assert got_rows == sorted(want, key=repr)


def test_upload_segmentation_matches_numpy(spark, folder):
    runs = {r["upload_id"]: r for r in catalog.upload_segmentation_job(spark, folder).collect()}
    report = {r["upload_id"]: r for r in catalog.upload_validation_report(spark, folder).collect()}
    rows = catalog.ingest_uploads(spark, folder).toPandas()
    assert set(runs) == set(report)
    for u, rep in report.items():
        run = runs[u]
        if not rep["valid"]:
            assert (run["status"], run["error"], run["rows_processed"]) == ("failed", rep["reason"], None)
            continue
        g = rows[rows.upload_id == u].copy()
        for m in MEASURES:
            med = g[m].median()
            g[m] = g[m].fillna(0.0 if med != med else med)
        pts = ref.standardise(g[list(MEASURES)].to_numpy(float))
        init = ref.first_distinct(pts, g[list(ORDER)].values.tolist(), 4)
        _, labels, _ = ref.lloyd(pts, init)
        assert run["status"] == "completed" and run["error"] is None
        assert run["rows_processed"] == len(g)
        assert run["clusters"] == len(set(labels.tolist()))
        want = ref.silhouette(pts, labels)
        assert (run["silhouette"] is None) == (want is None)
        if want is not None:
            assert run["silhouette"] == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_kmeans_standard_laws(spark, folder):
    centres = catalog.kmeans_standard(spark, folder).collect()
    scaled = catalog.scaled_features(spark, folder).toPandas()
    pts = scaled[["s_age", "s_spend", "s_recency", "s_frequency"]].to_numpy()
    c = np.array([[r["c_age"], r["c_spend"], r["c_recency"], r["c_frequency"]] for r in centres])
    ids = [r["cluster"] for r in centres]
    assert len(centres) <= 4 and sum(r["size"] for r in centres) == len(pts)
    near = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(-1).argmin(1)
    for i, r in enumerate(centres):
        members = pts[near == i]
        assert len(members) == r["size"]
        assert (members.min(0) <= c[i] + 1e-9).all() and (c[i] <= members.max(0) + 1e-9).all()
    wss = sum(((pts[near == i] - c[i]) ** 2).sum() for i in range(len(ids)))
    assert wss <= ((pts - pts.mean(0)) ** 2).sum() + 1e-9


def test_segmentation_job_laws(spark, folder):
    out = catalog.segmentation_job(spark, folder).toPandas()
    clean = catalog.clean_customers(spark, folder).toPandas()
    assert len(out) == len(clean)
    assert out["cluster"].nunique() <= 4
    key = out[list(MEASURES)].round(9).astype(str).agg("|".join, axis=1)
    assert (out.groupby(key)["cluster"].nunique() == 1).all()


def _rank_ok(values, v, target, tol):
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return lo - tol <= target <= hi + tol


def test_approx_medians_within_rank_bound(spark, folder):
    got = catalog.measure_medians_approx(spark, folder).first()
    df = read_table(spark, folder, "customer_measures")
    for m in MEASURES:
        # NaN is a value here (ordered above every number); only null is left out.
        vals = [r[0] for r in df.where(F.col(m).isNotNull()).select(F.col(m).cast("double")).collect()]
        vals = sorted(float("inf") if v != v else v for v in vals)
        v = got[f"{m}_median"]
        n = len(vals)
        assert _rank_ok(vals, float("inf") if v != v else v, n / 2, 0.001 * n + 1)


def test_approx_iqr_between_admissible_bounds(spark, folder):
    clean = catalog.clean_customers(spark, folder).toPandas()
    kept = catalog.outliers_iqr_approx(spark, folder).toPandas()
    spend = np.sort(clean["spend"].to_numpy())
    n = len(spend)
    tol = int(0.001 * n) + 1

    def window(p):
        r = int(p * n)
        return spend[max(0, r - tol - 1)], spend[min(n - 1, r + tol)]

    q1lo, q1hi = window(0.25)
    q3lo, q3hi = window(0.75)
    outer = (q1lo - 1.5 * (q3hi - q1lo), q3hi + 1.5 * (q3hi - q1lo))
    inner = (q1hi - 1.5 * (q3lo - q1hi), q3lo + 1.5 * (q3lo - q1hi))
    ks = kept["spend"].to_numpy()
    assert ((ks >= outer[0]) & (ks <= outer[1])).all()
    inside = ((spend >= inner[0]) & (spend <= inner[1])).sum()
    assert len(ks) >= inside


def test_spend_deciles_within_rank_bound(spark, folder):
    got = catalog.spend_quantiles_approx(spark, folder).collect()
    scored = catalog.segmentation_job_reproducible(spark, folder).toPandas()
    by = {}
    for r in got:
        by.setdefault(r["cluster"], []).append((r["p"], r["spend"]))
    for c, qs in by.items():
        vals = sorted(scored[scored.cluster == c]["spend"].tolist())
        n = len(vals)
        qs.sort()
        assert [p for p, _ in qs] == [round(0.1 * i, 1) for i in range(1, 10)]
        assert all(a[1] <= b[1] for a, b in zip(qs, qs[1:]))
        for p, v in qs:
            assert _rank_ok(vals, v, p * n, 0.01 * n + 1)


def test_approx_distinct_shoppers(spark, folder):
    got = {(r["month"], r["channel"]): r["shoppers"] for r in catalog.approx_distinct_shoppers_monthly(spark, folder)
           .collect()}
    p = read_table(spark, folder, "purchases").where(F.col("shopper_id").isNotNull())
    exact = {(r["month"], r["channel"]): r["n"] for r in p.groupBy(
        F.trunc("purchased_at", "month").cast("date").alias("month"), "channel").agg(
        F.count_distinct("shopper_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.15 * n


def test_hashed_scatter_sample(spark, folder):
    a = catalog.scatter_sample_hashed(spark, folder).collect()
    b = catalog.scatter_sample_hashed(spark, folder).collect()
    scored = {(r["customerid"], r["age"], r["spend"], r["recency"], r["cluster"])
              for r in catalog.segmentation_job_reproducible(spark, folder).collect()}
    assert len(a) == min(1000, len(scored)) or len(a) == 1000
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert all((r["customerid"], r["x"], r["y"], r["z"], r["segment"]) in scored for r in a)


def test_approx_segmentation_close_to_exact(spark, folder):
    exact = {(r["customerid"], r["age"], r["recency"], r["frequency"]): r["cluster"]
             for r in catalog.segmentation_job_reproducible(spark, folder).collect()}
    approx = catalog.approx_segmentation_large(spark, folder).collect()
    same = sum(1 for r in approx if exact.get((r["customerid"], r["age"], r["recency"], r["frequency"]))
               == r["cluster"])
    assert len(approx) == len(exact) or len(approx) >= 0.99 * len(exact)
    assert same >= 0.95 * len(approx)


def test_documents_agree_with_tables(spark, folder):
    doc = catalog.profile_document(spark, folder).first()
    prof = sorted(catalog.segment_profile(spark, folder).collect(), key=lambda r: r["rank"])
    assert doc["numClusters"] == len(prof)
    assert [c["id"] for c in doc["clusters"]] == [r["cluster"] for r in prof]
    assert doc["totalCustomers"] == sum(r["size"] for r in prof)
    sil = catalog.silhouette(spark, folder).first()["silhouette"]
    assert doc["silhouetteScore"] == pytest.approx(sil, rel=1e-9)
    chart = catalog.chart_document(spark, folder).first()
    counts = sorted(catalog.cluster_counts(spark, folder).collect(), key=lambda r: r["cluster"])
    assert chart["clusterCounts"]["labels"] == [r["label"] for r in counts]
    assert chart["clusterCounts"]["data"] == [r["customers"] for r in counts]
    assert len(chart["scatterPlot"]) == 1000
    bands = sorted(catalog.spend_by_age_band(spark, folder).collect(), key=lambda r: r["band_start"])
    assert [x["ageGroup"] for x in chart["lineChart"]] == [r["label"] for r in bands]
    rec = catalog.run_record(spark, folder).first()
    assert rec["status"] == "completed" and rec["k"] == 4
    assert rec["rows_processed"] == read_table(spark, folder, "customer_measures").count()
    assert rec["silhouette"] == pytest.approx(sil, rel=1e-9)


def test_full_job_writes_every_output_and_rerun_overwrites(spark, folder, tmp_path):
    import glob
    import os

    base = str(tmp_path)
    first = catalog.segmentation_job_reproducible(spark, folder, base).count()
    again = catalog.segmentation_job_reproducible(spark, folder, base)
    assert again.count() == first == read_table(spark, folder, "customer_measures").count()
    header = None
    for part in sorted(glob.glob(os.path.join(base, "scored_customers", "part-*.csv"))):
        with open(part) as f:
            header = f.readline().strip()
        break
    assert header == "customerid,age,spend,recency,frequency,cluster"
    docs = spark.read.json(f"{base}/segment_profiles").collect()
    assert len(docs) == 1 and docs[0]["numClusters"] == 4
    chart = spark.read.json(f"{base}/chart_data").collect()
    assert len(chart) == 1 and len(chart[0]["scatterPlot"]) == 1000
    rec = spark.read.json(f"{base}/run_record").collect()
    assert len(rec) == 1 and rec[0]["status"] == "completed" and rec[0]["rows_processed"] == first


def test_two_results_stay_readable(spark, folder):
    first = catalog.dedupe_purchases(spark, folder)
    second = catalog.dedupe_purchases(spark, folder)
    assert first.count() == second.count() > 0


def test_segment_stability_matches_numpy(spark, folder):
    import hashlib
    from itertools import permutations

    scaled = catalog.scaled_features(spark, folder).select("s_age", "s_spend", "s_recency", "s_frequency").toPandas().to_numpy()
    clean = catalog.clean_customers(spark, folder).toPandas()
    order = clean[list(ORDER)].values.tolist()
    base = ref.lloyd(scaled, ref.first_distinct(scaled, order, 4))[1]
    half = np.array([int(hashlib.md5(c.encode()).hexdigest()[-1], 16) % 2 for c in clean["customerid"]])
    got = {r["half"]: r for r in catalog.segment_stability(spark, folder).collect()}
    assert set(got) == {0, 1}
    for h in (0, 1):
        own = scaled[half == h]
        centres = ref.lloyd(own, ref.first_distinct(own, [o for o, m in zip(order, half == h) if m], 4))[0]
        other = ((scaled[:, None] - centres[None]) ** 2).sum(-1).argmin(1)
        same = max(int((np.array(p)[base] == other).sum()) for p in permutations(range(4)))
        assert (got[h]["fitted_rows"], got[h]["rows"], got[h]["unchanged"]) == (len(own), len(scaled), same)


def test_upload_drift_matches_plain_shares(spark, folder):
    table = read_table(spark, folder, "customer_measures").toPandas()
    rows = catalog.ingest_uploads(spark, folder).toPandas()
    got = {(r["upload_id"], r["measure"]): r for r in catalog.upload_drift_report(spark, folder).collect()}
    valid = [r["upload_id"] for r in catalog.upload_validation_report(spark, folder).where("valid").collect()]
    assert set(got) == {(u, m) for u in valid for m in MEASURES}
    for (upload, measure), r in got.items():
        mine = np.sort(rows.loc[rows["upload_id"] == upload, measure].dropna().to_numpy(float))
        theirs = np.sort(table[measure].dropna().to_numpy(float))
        assert r["present"] == len(mine)
        if not len(mine):
            assert r["distance"] is None
            continue
        at = np.concatenate([mine, theirs])
        gaps = np.searchsorted(mine, at, "right") / len(mine) - np.searchsorted(theirs, at, "right") / len(theirs)
        assert r["distance"] == pytest.approx(np.abs(gaps).max(), abs=1e-12)
