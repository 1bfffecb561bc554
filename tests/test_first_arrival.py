"""A purchase counts as it first arrived, also where a later delivery corrects it."""

import datetime as dt

import pytest

from segmint.operators import purchases as pu


@pytest.fixture(scope="module")
def corrected(spark):
    # Made-up purchases: the first arrival of 1 names no shopper, that of 2 another amount and category.
    day = lambda d: dt.datetime(2025, 3, d)
    rows = [
        (1, None, day(1), day(2), 10.0, 1, "Books", "web"), (1, 7, day(1), day(3), 10.0, 1, "Books", "web"),
        (2, 7, day(4), day(9), 99.0, 1, "Luxury", "web"), (2, 7, day(4), day(5), 20.0, 1, "Sports", "web"),
        (3, 7, day(6), day(6), None, 1, "Sports", "web"), (3, 8, day(6), day(8), 5.0, 1, "Sports", "web"),
    ]
    return spark.createDataFrame(rows, "purchase_id long, shopper_id long, purchased_at timestamp_ntz, loaded_at timestamp_ntz, "
                                       "amount double, quantity int, category string, channel string")


def test_measures_and_favourites(spark, corrected):
    shoppers = spark.createDataFrame([(7,), (8,)], "shopper_id long")
    measures = {r[0]: r[1:] for r in pu.rfm_from_purchases(shoppers, corrected).collect()}
    assert measures == {7: (20.0, 2, 301), 8: (None, 0, None)}
    assert [tuple(r) for r in pu.shopper_top_category(corrected).collect()] == [(7, "Sports", 2)]
    assert [r[:2] for r in pu.at_risk_shoppers(corrected).collect()] == [(7, 2)]
