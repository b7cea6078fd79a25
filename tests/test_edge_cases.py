"""Edge cases of the cleaning, token, encoding, calendar, lag and trend rules,
on small rows built here."""

import datetime as dt
import math

import pytest

from retailcast.config import DEFAULT, ForecastConfig
from retailcast.functions.calendar import period_month, period_year
from retailcast.functions.text import second_token, subtype_token
from retailcast.operators import cleaning, dimensions, features, panel

SALES_DDL = ("date string, date_block_num bigint, shop_id bigint, item_id bigint, "
             "item_price double, item_cnt_day double, loaded_at timestamp_ntz")
T0 = dt.datetime(2015, 1, 2, 3, 4, 5)


def sales_rows(spark, rows):
    return spark.createDataFrame([("01.01.2013", m, s, i, p, c, T0) for m, s, i, p, c in rows],
                                 SALES_DDL)


def test_quantity_bounds(spark):
    df = sales_rows(spark, [(0, 2, 1, 10.0, c) for c in (-1.0, 0.0, 1.0, 999.0, 1000.0, None)])
    got = sorted(r.item_cnt_day for r in cleaning.filter_quantity(df).collect())
    assert got == [1.0, 999.0]


def test_price_bounds(spark):
    df = sales_rows(spark, [(0, 2, 1, p, 1.0) for p in (0.0, 0.01, 50000.0, 50000.01, None)])
    got = sorted(r.item_price for r in cleaning.filter_price(df).collect())
    assert got == [0.01, 50000.0]


def test_shop_aliases_keep_row_count(spark):
    df = sales_rows(spark, [(0, s, 1, 1.0, 1.0) for s in (0, 1, 10, 39, 40, 57)])
    got = [r.shop_id for r in cleaning.remap_keys(df).orderBy("date_block_num").collect()]
    assert sorted(got) == [11, 40, 40, 57, 57, 58]


def test_city_correction_is_exact(spark):
    shops = spark.createDataFrame([(1, "!Ольмарск ТЦ A"), (2, "!Other ТЦ B")],
                                  "shop_id bigint, shop_name string")
    got = {r.shop_id: r.city for r in dimensions.shop_tokens(shops).collect()}
    assert got == {1: "Ольмарск", 2: "!Other"}


def test_tokens(spark):
    df = spark.createDataFrame([("A B C",), ("A - B",), ("A",), ("A B",), ("  A  ",),
                                ("Solo",), ("",), (None,)], "s string")
    got = df.select(subtype_token("s").alias("sub"), second_token("s").alias("second")).collect()
    assert [r.sub for r in got] == ["B", "-", "A", "B", "A", "Solo", None, None]
    assert [r.second for r in got][-3:] == [None, None, None]


def test_bucket_rare_and_encode(spark):
    rows = [("x", i) for i in range(5)] + [("y", 10 + i) for i in range(4)] + [(None, 20)]
    df = spark.createDataFrame([("a", i, lab) for lab, i in rows], "attribute string, id bigint, label string")
    got = {r.id: r.bucketed for r in dimensions.bucket_rare(df, 5, "other").collect()}
    assert got[0] == "x" and got[10] == "other" and got[20] == "other"
    labels = spark.createDataFrame([("a", 1, v) for v in ("other", "Z", "Якутск", "a")],
                                   "attribute string, id bigint, label string")
    codes = {r.label: r.code for r in dimensions.label_encode(labels).collect()}
    assert codes == {"other": 2, "Z": 0, "Якутск": 3, "a": 1}


def test_grid_skips_month_minus_one_and_empty_months(spark):
    df = sales_rows(spark, [(-1, 2, 1, 1.0, 1.0), (0, 2, 1, 1.0, 1.0), (0, 3, 2, 1.0, 1.0),
                            (2, 2, 2, 1.0, 1.0)])
    grid = panel.period_grid(panel.monthly_sales(df))
    got = sorted(tuple(r) for r in grid.collect())
    assert got == [(0, 2, 1), (0, 2, 2), (0, 3, 1), (0, 3, 2), (2, 2, 2)]


def test_lags_count_rows_not_months(spark):
    df = spark.createDataFrame([(0, 1, 1, 5.0), (1, 1, 1, 7.0), (3, 1, 1, 9.0)],
                               "date_block_num bigint, shop_id bigint, item_id bigint, item_cnt double")
    got = features.add_lags(df, ["item_cnt"]).orderBy("date_block_num").collect()
    assert [r.item_cnt_lag1 for r in got] == [0.0, 5.0, 7.0]
    assert [r.item_cnt_lag2 for r in got] == [0.0, 0.0, 5.0]


def test_calendar_fields(spark):
    df = spark.createDataFrame([(m,) for m in (-1, 0, 11, 12, 34)], "m bigint")
    got = [(r.y, r.mo) for r in df.select(period_year("m").alias("y"),
                                          period_month("m").alias("mo")).collect()]
    assert got == [(2012, 11), (2013, 0), (2013, 11), (2014, 0), (2015, 10)]


def test_unknown_item_keeps_row_with_null_attributes(spark):
    cfg = DEFAULT
    rows = spark.createDataFrame([(5, 2, 99, 1.0, 1, 1.0, 1.0)],
                                 "date_block_num bigint, shop_id bigint, item_id bigint, item_cnt double, "
                                 "transaction_nb bigint, transaction double, mean_price double")
    shops = spark.createDataFrame([(2, 0, 0)], "shop_id bigint, shop_category bigint, shop_city bigint")
    items = spark.createDataFrame([(1, 0, 3)], "item_id bigint, item_category_id bigint, first_sale_date bigint")
    cats = spark.createDataFrame([(0, 0, 0)], "item_category_id bigint, subtype_code bigint, type_code bigint")
    enriched = features.enrich(rows, shops, items, cats, cfg)
    out = features.panel_with_means(enriched, cfg).first()
    assert out.item_category_id is None and out.since_first_sale is None
    assert out.new_item is False and out.item_cnt_mean_shop_cat is None
    assert out.item_cnt_mean_item == 1.0


def test_first_sale_follows_item_id(spark):
    catalog = spark.createDataFrame([(100, "c", 1), (7, "a", 1), (3, "b", 2)],
                                    "item_id bigint, item_name string, item_category_id bigint")
    sold = sales_rows(spark, [(4, 2, 3, 1.0, 1.0), (2, 2, 7, 1.0, 1.0), (6, 2, 3, 1.0, 1.0)])
    got = {r.item_id: r.first_sale_date for r in panel.first_sale_period(catalog, sold).collect()}
    assert got == {100: 34, 7: 2, 3: 4}


@pytest.mark.parametrize("lo,hi", [(0.0, 20.0)])
def test_clip_counts_touches_only_cnt_columns(spark, lo, hi):
    df = spark.createDataFrame([(30.0, 30.0, 30)], "item_cnt double, mean_price double, transaction_nb bigint")
    got = features.clip_counts(df, ForecastConfig(clip_low=lo, clip_high=hi)).first()
    assert (got.item_cnt, got.mean_price, got.transaction_nb) == (20.0, 30.0, 30)


def test_label_counts_ignore_null(spark):
    shops = spark.createDataFrame([(1, "A B"), (2, "Solo")], "shop_id bigint, shop_name string")
    cats = spark.createDataFrame([(1, "T x")], "item_category_id bigint, item_category_name string")
    got = {(r.attribute, r.label): r.n for r in dimensions.label_counts(shops, cats).collect()}
    assert got == {("shop_category", "B"): 1, ("item_type", "T"): 1}


def test_filters_reach_the_scan(spark, sf_small):
    from retailcast.sources.tables import read_table
    df = cleaning.filter_price(read_table(spark, sf_small, "daily_sales")).select("item_price")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(item_price), GreaterThan(item_price,0.0)" in plan
    assert "ReadSchema: struct<item_price:double>" in plan
