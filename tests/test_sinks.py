"""The scored CSV comes back as it was written; a customer file is segmented like its table."""

import pytest

from segmint.plans import catalog, documents, sinks
from segmint.session import fresh_path
from segmint.sources.customers import SegmentationInputError


def test_scored_csv_round_trip(spark):
    ids = [" C1 ", "", None, 'a "quoted", id', "two\nlines", "\t", "é"]
    rows = [(i, 30.0, None, 2.0, 1.0, n) for n, i in enumerate(ids)]
    path = fresh_path(spark, "scored")
    scored = spark.createDataFrame(rows, "customerid string, age double, spend double, recency double, frequency double, cluster int")
    sinks.write_scored_csv(scored, path)
    found = sinks.read_scored_csv(scored, path).orderBy("cluster").collect()
    assert [tuple(r) for r in found] == rows


def test_customer_file(spark, tmp_path):
    ids = [" C1 ", 'a "quoted", id', "two\nlines", "é", "C5", "C6"]
    # Made-up customers: two ages are missing, one spend is no number. The median age 40.5 fills as 40.
    lines = ["CustomerID, AGE ,Spend,Recency,Frequency"]
    ages, spends = ["20", "40", "", "41", "60", ""], ["1.5", "n/a", "3", "4", "5", "60"]
    for i, age, spend in zip(ids, ages, spends):
        quoted = i.replace('"', '""')
        lines.append(f'"{quoted}",{age},{spend},1,2')
    (tmp_path / "in.csv").write_text("\n".join(lines) + "\n")
    first = catalog.segment_customer_file(spark, f"{tmp_path}/in.csv", f"{tmp_path}/one", k=2, job_id="one")
    catalog.segment_customer_file(spark, f"{tmp_path}/in.csv", f"{tmp_path}/two", k=3, job_id="two")
    found = {r["customerid"]: r for r in first.collect()}
    assert set(found) == set(ids) and {r["cluster"] for r in found.values()} == {0, 1}
    assert found["two\nlines"]["age"] == 40.0 and found['a "quoted", id']["spend"] == 4.0
    for name, k in (("one", 2), ("two", 3)):
        assert spark.read.json(f"{tmp_path}/{name}/run_record").first()["k"] == k
        assert sinks.read_scored_csv(first, f"{tmp_path}/{name}/scored_customers").count() == len(ids)


def test_customer_file_with_colliding_headers(spark, tmp_path):
    (tmp_path / "in.csv").write_text("Age,age,Spend,Recency\n1,1,1,1\n")
    with pytest.raises(SegmentationInputError, match="missing required columns: frequency; duplicate columns: age"):
        catalog.segment_customer_file(spark, f"{tmp_path}/in.csv", f"{tmp_path}/out")


@pytest.mark.parametrize("header", ["ID,", ""])
def test_customer_file_with_other_ids(spark, tmp_path, header):
    # Made-up customers, named by an id column or not at all.
    lines = [f"{header}Age,Spend,Recency,Frequency,Category"]
    lines += [f"{'x' + str(i) + ',' if header else ''}{20 + i % 7},{i * 10}.5,{i},2,Books" for i in range(30)]
    (tmp_path / "in.csv").write_text("\n".join(lines) + "\n")
    found = catalog.segment_customer_file(spark, f"{tmp_path}/in.csv", f"{tmp_path}/out", k=3, single_file=True)
    assert found.columns == [*(["id"] if header else []), "age", "spend", "recency", "frequency", "cluster"]
    read = sinks.read_scored_csv(found, f"{tmp_path}/out/scored_customers")
    assert sorted(read.collect()) == sorted(found.collect()) and read.count() == 30
    assert len(list((tmp_path / "out/scored_customers").glob("*.csv"))) == 1
    chart = spark.read.json(f"{tmp_path}/out/chart_data").first()
    assert len(chart["scatterPlot"]) == 30


def test_summary_with_line_breaks(spark, tmp_path):
    rows = [(1, 1, 5, 30.0, 10.0, 'two\n"lines"', "Budget Conscious"), (2, 0, 3, 40.0, 20.0, None, "Regular Shoppers")]
    profile = spark.createDataFrame(
        rows, "rank int, cluster int, size bigint, avg_age double, avg_spend double, top_category string, description string")
    documents.write_summary(profile, f"{tmp_path}/summary")
    assert [r.TopCategory for r in documents.read_summary(spark, f"{tmp_path}/summary").orderBy("Size").collect()] == [None, 'two\n"lines"']
