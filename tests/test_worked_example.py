"""The whole feature job on eleven invented sales rows, checked against rows
worked out by hand from the rules (means before clipping, lags by row, trends
from clipped lags, scored shops only)."""

import datetime as dt
from dataclasses import replace

import pytest

from retailcast.config import DEFAULT
from retailcast.plans.feature_job import build_features
from retailcast.sources.tables import RetailTables

CFG = replace(DEFAULT, city_corrections=(("!Якутск", "Якутск"),))
T0 = dt.datetime(2015, 1, 1)


def build_rows(spark, more_units_in=None):
    """Feature rows by key; units of one month may be raised."""
    shops = spark.createDataFrame([(0, "!Якутск Mall Old"), (2, "Alpha Mall North"),
                                   (9, "Beta Kiosk One"), (57, "Якутск Mall Centre")],
                                  "shop_id bigint, shop_name string")
    cats = spark.createDataFrame([(0, "Games - PC"), (1, "Books")],
                                 "item_category_id bigint, item_category_name string")
    items = spark.createDataFrame([(0, "a", 0), (1, "b", 0), (2, "c", 1)],
                                  "item_id bigint, item_name string, item_category_id bigint")
    pairs = spark.createDataFrame([(0, 57, 0), (1, 2, 1), (2, 2, 2)],
                                  "ID bigint, shop_id bigint, item_id bigint")
    sales = [(0, 0, 0, 100.0, 2.0), (0, 57, 0, 200.0, 4.0), (0, 2, 1, 50.0, 1.0),
             (1, 57, 0, 100.0, 30.0), (1, 2, 0, 100.0, 2.0), (2, 2, 1, 50.0, 3.0),
             (3, 57, 0, 120.0, 5.0), (3, 2, 1, 60.0, 6.0), (3, 9, 2, 10.0, 1.0),
             (3, 2, 0, 100.0, -1.0), (3, 2, 0, 50001.0, 1.0)]
    sales = [(m, s, i, p, c + 7 if m == more_units_in and c > 0 else c) for m, s, i, p, c in sales]
    daily = spark.createDataFrame([("15.01.2013", m, s, i, p, c, T0) for m, s, i, p, c in sales],
                                  "date string, date_block_num bigint, shop_id bigint, item_id bigint, "
                                  "item_price double, item_cnt_day double, loaded_at timestamp_ntz")
    tables = RetailTables(daily, items, cats, shops, pairs)
    return {(r.date_block_num, r.shop_id, r.item_id): r
            for r in build_features(spark, tables, CFG).collect()}


@pytest.fixture(scope="module")
def feature_rows(spark):
    return build_rows(spark)


def test_a_month_does_not_leak_into_its_own_predictors(spark, feature_rows):
    changed = build_rows(spark, more_units_in=3)
    for key, row in feature_rows.items():
        before, after = row.asDict(), changed[key].asDict()
        label = before.pop("item_cnt"), after.pop("item_cnt")
        assert (before == after) == (key[0] == 3 or key == (34, 2, 2))
        assert label[0] == label[1] or key[0] == 3
    assert changed[(3, 2, 1)].item_cnt == 13


EXPECTED = [
    # keys, item_cnt, lag1, lag2, lag3, mean_price_lag1, mean_item_lag1, trend, trend1, trend2, age, new
    ((3, 2, 0), 0, 2, 0, 0, 100, 16, 2 / 3, 0, 0, 3, False),
    ((3, 2, 1), 6, 3, 1, 0, 50, 3, 4 / 3, 3, 0, 3, False),
    ((3, 57, 0), 5, 20, 6, 0, 100, 16, 26 / 3, 10 / 3, 0, 3, False),
    ((3, 57, 1), 0, 0, 0, 0, 0, 0.5, 0, 0, 0, 3, False),
    ((34, 2, 1), 0, 6, 3, 1, 60, 3, 10 / 3, 2, 3, 34, False),
    ((34, 2, 2), 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, True),
    ((34, 57, 0), 0, 5, 20, 6, 120, 2.5, 31 / 3, 0.25, 10 / 3, 34, False),
]


def test_row_set(feature_rows):
    assert sorted(feature_rows) == sorted(e[0] for e in EXPECTED)


@pytest.mark.parametrize("row", EXPECTED, ids=lambda e: str(e[0]) if isinstance(e, tuple) and len(e) > 3 else None)
def test_row_values(feature_rows, row):
    key, cnt, l1, l2, l3, mp1, mi1, trend, t1, t2, age, new = row
    r = feature_rows[key]
    got = (r.item_cnt, r.item_cnt_lag1, r.item_cnt_lag2, r.item_cnt_lag3, r.mean_price_lag1,
           r.item_cnt_mean_item_lag1, r.item_cnt_trend, r.trend1, r.trend2)
    assert got == pytest.approx((cnt, l1, l2, l3, mp1, mi1, trend, t1, t2))
    assert (r.since_first_sale, r.new_item) == (age, new)


def test_codes(feature_rows):
    r2, r57 = feature_rows[(3, 2, 0)], feature_rows[(3, 57, 0)]
    assert (r2.shop_city, r57.shop_city) == (0, 2)
    assert {r.shop_category for r in feature_rows.values()} == {0}
    assert {r.type_code for r in feature_rows.values()} == {0}
    assert feature_rows[(34, 2, 2)].subtype_code == 1 and r2.subtype_code == 0
    assert (r2.year, r2.month) == (2013, 3)
    assert (feature_rows[(34, 2, 1)].year, feature_rows[(34, 2, 1)].month) == (2015, 10)
