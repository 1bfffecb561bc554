"""Small inline tables with the awkward values a customer upload can carry."""

import math

import pytest

from segmint.operators import clean as cl
from segmint.operators import features as ft
from segmint.operators import kmeans as km
from segmint.operators import profile as pf
from segmint.plans.segmentation import segment
from segmint.sources.customers import (SegmentationInputError, normalize_headers, required_columns,
                                       validate_customer_columns)

INF, NAN = float("inf"), float("nan")
SCHEMA = "customerid string, age int, spend double, recency int, frequency int, category string"


def table(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def test_int_median_truncates(spark):
    df = table(spark, [("a", 1, 1.0, 1, 1), ("b", 2, 2.0, 2, 2), ("c", None, 3.0, 3, 3)],
               "customerid string, age int, spend double, recency int, frequency int")
    fv = cl.fit_fill_values(df)
    assert fv.medians["age"] == 1.5 and fv.fills["age"] == 1
    assert cl.impute(df, fv).where("customerid = 'c'").first()["age"] == 1


def test_all_null_column_fills_zero(spark):
    df = table(spark, [("a", None, 1.0, 1, 1), ("b", None, 2.0, 2, 2)],
               "customerid string, age int, spend double, recency int, frequency int")
    out, _ = cl.clean_customers(df)
    assert [r["age"] for r in out.collect()] == [0.0, 0.0]


def test_nan_and_null_take_the_median(spark):
    df = table(spark, [("a", 1, 1.0, 1, 1), ("b", 1, float("nan"), 1, 1), ("c", 1, None, 1, 1),
                       ("d", 1, 9.0, 1, 1)], "customerid string, age int, spend double, recency int, frequency int")
    fv = cl.fit_fill_values(df)
    # NaN sorts above every number: values 1, 9, NaN give median 9.
    assert fv.medians["spend"] == 9.0
    got = {r["customerid"]: r["spend"] for r in cl.impute(df, fv).collect()}
    assert got == {"a": 1.0, "b": 9.0, "c": 9.0, "d": 9.0}


def test_nan_median_keeps_nan_and_row_is_dropped(spark):
    df = table(spark, [("a", 1, 1.0, 1, 1), ("b", 1, float("nan"), 1, 1)],
               "customerid string, age int, spend double, recency int, frequency int")
    fv = cl.fit_fill_values(df)
    assert math.isnan(fv.medians["spend"])
    imputed = {r["customerid"]: r["spend"] for r in cl.impute(df, fv).collect()}
    assert math.isnan(imputed["b"])
    out, _ = cl.clean_customers(df)
    assert [r["customerid"] for r in out.collect()] == ["a"]


def test_malformed_text_number_is_counted_then_imputed(spark):
    # Made-up upload with a malformed spend value.
    df = table(spark, [("a", "30", "100.5", "1", "2"), ("b", "40", "x", "2", "3"), ("c", "50", "300", "3", "4")],
               "customerid string, age string, spend string, recency string, frequency string")
    rc = {r["column"]: r for r in required_columns(df).collect()}
    assert rc["spend"]["uncastable"] == 1 and rc["spend"]["source_type"] == "string"
    out, fv = cl.clean_customers(df)
    assert fv.medians["spend"] == 200.25
    assert {r["customerid"]: r["spend"] for r in out.collect()}["b"] == 200.25


def test_recency_minus_one_gives_null_ratio(spark):
    df = table(spark, [("a", 30.0, 10.0, 12.0, 3.0), ("b", 30.0, 10.0, -1.0, -1.0)],
               "customerid string, age double, spend double, recency double, frequency double")
    got = {r["customerid"]: r for r in ft.derived_features(df).collect()}
    assert got["b"]["rf_ratio"] is None and got["b"]["spend_per_purchase"] is None
    assert got["a"]["rf_ratio"] == 3 / 13


def test_negative_age_decade_truncates_toward_zero(spark):
    df = table(spark, [("a", -35.0, 1.0, 1.0, 1.0), ("b", 7.0, 1.0, 1.0, 1.0), ("c", 35.0, 1.0, 1.0, 1.0)],
               "customerid string, age double, spend double, recency double, frequency double")
    got = {r["customerid"]: r["age_group"] for r in ft.derived_features(df).collect()}
    assert got == {"a": -30, "b": 0, "c": 30}


def test_given_age_group_is_kept(spark):
    df = spark.createDataFrame([("a", 35.0, 1.0, 1.0, 1.0, 99)],
                               "customerid string, age double, spend double, recency double, frequency double, "
                               "age_group int")
    assert ft.derived_features(df).first()["age_group"] == 99


def test_headers_are_trimmed_and_lowered(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "` Age ` int, SPEND int, `Recency ` int, frequency int")
    assert normalize_headers(df).columns == ["age", "spend", "recency", "frequency"]


def test_colliding_headers_raise(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5)], "Age int, `age ` int, spend int, recency int, frequency int")
    with pytest.raises(SegmentationInputError, match="duplicate columns: age"):
        validate_customer_columns(df)


def test_missing_columns_listed_together(spark):
    df = spark.createDataFrame([(1, 2)], "age int, frequency int")
    with pytest.raises(SegmentationInputError, match="missing required columns: spend, recency"):
        validate_customer_columns(df)


def test_result_columns_already_present_raise(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 0)], "age int, spend int, recency int, frequency int, cluster int")
    with pytest.raises(SegmentationInputError, match="cluster"):
        segment(df)


def test_constant_column_scales_to_zero(spark):
    df = table(spark, [("a", 5.0, 1.0, 1.0, 1.0), ("b", 5.0, 2.0, 1.0, 2.0)],
               "customerid string, age double, spend double, recency double, frequency double")
    scaled, m = ft.scaled_features(df)
    assert m.stddevs[0] == 0.0
    assert [r["s_age"] for r in scaled.collect()] == [0.0, 0.0]


def test_fewer_distinct_points_than_k(spark):
    df = table(spark, [("a", 1.0, 1.0, 1.0, 1.0), ("b", 1.0, 1.0, 1.0, 1.0), ("c", 2.0, 2.0, 2.0, 2.0)],
               "customerid string, age double, spend double, recency double, frequency double")
    seg = segment(df, k=4)
    assert len(seg.fit.centres) == 2
    assert sorted(seg.fit.sizes.values()) == [1, 2]


def test_single_cluster_has_null_silhouette(spark):
    df = table(spark, [("a", 1.0, 1.0, 1.0, 1.0), ("b", 1.0, 1.0, 1.0, 1.0)],
               "customerid string, age double, spend double, recency double, frequency double")
    seg = segment(df, k=4)
    assert seg.silhouette is None
    rows = km.silhouette_per_cluster(seg.scored, seg.fit).collect()
    assert [r["silhouette"] for r in rows] == [None]


def test_silhouette_with_a_singleton(spark):
    # x = 1, 2, 9 in clusters 0, 0, 1: (0.75 + 0.8571428571... + 0) / 3 with squared distances.
    df = spark.createDataFrame([(1.0, 0), (2.0, 0), (9.0, 1)], "s_x double, cluster int")
    fit = km.KMeansFit(2, ("s_x",), [(0, (1.5,)), (1, (9.0,))], 1)
    fit.stats = km.final_stats(df, fit)
    assert km.silhouette(df, fit) == pytest.approx(0.654655612244898, abs=1e-12)


def test_without_id_column(spark):
    df = spark.createDataFrame([(30, 100.0, 1, 2), (60, 2000.0, 50, 1), (35, 150.0, 3, 4)],
                               "age int, spend double, recency int, frequency int")
    seg = segment(df, k=2)
    assert "customerid" not in seg.scored.columns
    assert seg.scored.count() == 3


def test_segment_names_use_strict_thresholds(spark):
    df = table(spark, [("a", 56.0, 1500.01, 1.0, 5.0), ("b", 55.0, 1500.01, 1.0, 5.0), ("c", 30.0, 1500.0, 1.0, 5.0),
                       ("d", 30.0, 900.0, 1.0, 2.0), ("e", 30.0, 900.0, 1.0, 3.0)],
               "customerid string, age double, spend double, recency double, frequency double")
    got = {r["description"]: r["customers"] for r in pf.customer_segment_names(df).collect()}
    assert got == {"Luxury Segment": 1, "Premium Customers": 1, "Regular Shoppers": 1, "Budget Conscious": 1,
                   "Emerging Customers": 1}


def test_age_bands_edges(spark):
    df = table(spark, [("a", 19.0, 1.0, 1.0, 1.0), ("b", 20.0, 2.0, 1.0, 1.0), ("c", 79.9, 3.0, 1.0, 1.0),
                       ("d", 80.0, 4.0, 1.0, 1.0)],
               "customerid string, age double, spend double, recency double, frequency double")
    closed = {r["label"]: r["customers"] for r in pf.spend_by_age_band(df).collect()}
    assert closed == {"20-30": 1, "70-80": 1}
    opened = {r["label"]: r["customers"] for r in pf.spend_by_age_band_open(df).collect()}
    assert opened == {"20-30": 1, "70+": 2}


def test_exact_quantiles_equal_percentile(spark, folder, monkeypatch):
    from pyspark.sql import functions as F

    from segmint.operators import quantiles
    from segmint.sources.tables import read_table

    monkeypatch.setattr(quantiles, "ACCURACY", 20)  # coarse sketches, so that several rounds are needed
    monkeypatch.setattr(quantiles, "FEW", 3)
    df = read_table(spark, folder, "customer_measures")
    columns = ["age", "spend", "recency"]
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = quantiles.exact_quantiles(df, columns, probs)
    for c in columns:
        want = df.agg(F.percentile(F.col(c).cast("double"), F.array(*map(F.lit, probs)))).first()[0]
        for g, w in zip(got[c], want):
            assert (math.isnan(g) and math.isnan(w)) or g == pytest.approx(w, rel=1e-12)


def test_exact_quantiles_of_awkward_columns(spark):
    from segmint.operators.quantiles import exact_quantiles

    inf, nan = math.inf, math.nan
    rows = [(1.0, -inf, nan, 5.0, None), (inf, -inf, nan, 5.0, None), (inf, 3.0, 1.0, 5.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double")
    got = exact_quantiles(df, df.columns, [0.5])
    assert (got["a"], got["b"], got["d"], got["e"]) == ([inf], [-inf], [5.0], [None])
    assert math.isnan(got["c"][0])


def test_csv_upload_with_messy_headers(spark):
    import os
    import tempfile

    from segmint.sources.customers import read_customers

    # Made-up customers in a CSV file with blank-padded, mixed-case headers.
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "customers.csv")
    with open(path, "w") as f:
        f.write(" CustomerID ,Age,SPEND, Recency,Frequency,Category\n")
        f.write("C1,25,520,10,5,Books\nC2,45,1500,30,12,Luxury\nC3,,900,5,20,Fashion\n")
        f.write("C4,61,2200,90,2,Home\nC5,33,x,12,8,Books\n")
    df = read_customers(spark, path, fmt="csv")
    seg = segment(df, k=2)
    out = {r["customerid"]: r for r in seg.scored.collect()}
    assert set(out) == {"C1", "C2", "C3", "C4", "C5"}
    assert out["C3"]["age"] == 39.0          # median of 25, 33, 45, 61 (39.0) in the int column
    assert out["C5"]["spend"] == 1200.0      # malformed spend filled with the median of the rest
    assert {r["cluster"] for r in out.values()} <= {0, 1}


@pytest.mark.parametrize("values, median", [([1.0, INF, INF], INF), ([1.0, NAN, NAN], NAN), ([1.0, INF, NAN], INF)])
def test_approximate_median_tells_infinity_from_nan(spark, values, median):
    df = spark.createDataFrame([(v, v, v, v) for v in values], "age double, spend double, recency double, frequency double")
    got = cl.measure_medians(df, approx=True).first()["spend_median"]
    assert got == median or math.isnan(got) and math.isnan(median)
