"""Purchases and shoppers are never held whole in one task or process."""

import datetime as dt

import pytest

from segmint.operators import purchases as pu
from segmint.plans import shopper_segments


@pytest.fixture
def purchases(spark, tmp_path):
    # Made-up purchases, each delivered twice.
    first = dt.datetime(2025, 3, 1)
    rows = [(i % 40, i % 4, first, first + dt.timedelta(days=i), float(i), "Books") for i in range(80)]
    schema = "purchase_id long, shopper_id long, purchased_at timestamp_ntz, loaded_at timestamp_ntz, amount double, category string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/purchases")
    return spark.read.parquet(f"{tmp_path}/purchases")


@pytest.mark.parametrize("gather", [
    pu.dedupe_purchases, lambda p: pu.distinct_shopper_purchases(p, ("amount", "category")), pu.distinct_shopper_purchases])
def test_deliveries_meet_before_they_are_aggregated(purchases, gather):
    found = gather(purchases)
    before_shuffle = found._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]
    assert "Aggregate" not in before_shuffle
    assert sorted(r.amount for r in found.collect()) == [float(i) for i in range(40)]


def test_history_does_not_broadcast_shoppers(spark, purchases, monkeypatch):
    shoppers = spark.createDataFrame([(i, dt.date(1980, 1, 1)) for i in range(4)], "shopper_id long, birth_date date")
    saved = shopper_segments.ShopperSegmentation(
        type("Saved", (), {"fills": None, "moments": None, "fit": None}), shoppers.select("shopper_id").where("shopper_id < 3"), None)
    in_one = lambda months, *_: months.selectExpr("*", "0 AS cluster")
    monkeypatch.setattr(shopper_segments, "score_with", in_one)
    history = shopper_segments.segment_history(saved, shoppers, purchases)
    assert "Broadcast" not in history._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.shopper_id, r.from_month, r.to_month) for r in history.collect()) == [(i, dt.date(2025, 3, 1), None) for i in range(3)]
