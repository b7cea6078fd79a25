"""Approximate reports against exact brute-force answers computed in DuckDB."""

import pandas as pd
import pytest

from retailcast.plans import queries as q

from compare import duck_rows

CLEAN = """
WITH pairs_m AS (
  SELECT CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END AS shop_id
  FROM forecast_pairs
),
clean AS (
  SELECT date_block_num, CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END AS shop_id,
         item_id
  FROM daily_sales
  WHERE item_id IS NOT NULL AND item_cnt_day > 0 AND item_cnt_day < 1000 AND item_price > 0 AND item_price <= 50000
    AND (CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END)
        IN (SELECT shop_id FROM pairs_m)
)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_grid_size_estimate_within_three_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    exact = duck_rows(d, CLEAN + """SELECT date_block_num, count(DISTINCT shop_id) AS s,
        count(DISTINCT item_id) AS i FROM clean WHERE date_block_num >= 0 GROUP BY 1""")
    want = {int(r.date_block_num): (r.s, r.i) for r in exact.itertuples()}
    got = {r.date_block_num: r for r in q.grid_size_estimate_job(spark, d).collect()}
    assert set(got) == set(want)
    for m, (s, i) in want.items():
        assert abs(got[m].shops_est - s) <= 0.03 * s
        assert abs(got[m].items_est - i) <= 0.03 * i
        assert got[m].grid_rows_est == got[m].shops_est * got[m].items_est


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hot_items(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    exact = duck_rows(d, """SELECT item_id, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
        FROM daily_sales WHERE item_id IS NOT NULL GROUP BY item_id""")
    total = exact.n.sum()
    got = {r.item_id: r for r in q.approx_hot_items_job(spark, d).collect()}
    for r in exact.itertuples():
        if r.share >= 0.02:
            assert r.item_id in got
        if r.share < 0.01:
            assert r.item_id not in got
        if r.item_id in got:
            assert abs(got[r.item_id].rows_est - r.n) <= 0.002 * total
            assert got[r.item_id].share_est == pytest.approx(got[r.item_id].rows_est / total)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_quantile_ranks(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = duck_rows(d, """SELECT c.item_category_id, s.item_price FROM daily_sales s
        LEFT JOIN item_catalog c ON s.item_id = c.item_id
        WHERE s.item_id IS NOT NULL AND s.item_cnt_day > 0 AND s.item_cnt_day < 1000 AND s.item_price > 0""")
    groups = {}
    for r in rows.itertuples():
        key = None if pd.isna(r.item_category_id) else int(r.item_category_id)
        groups.setdefault(key, []).append(r.item_price)
    got = {r.item_category_id: r for r in q.price_quantiles_by_category_job(spark, d).collect()}
    assert set(got) == set(groups)
    for key, prices in groups.items():
        n = len(prices)
        r = got[key]
        assert r.lines == n and r.max_price == max(prices)
        for qv, value in ((0.5, r.p50), (0.95, r.p95)):
            below = sum(p < value for p in prices)
            at_or_below = sum(p <= value for p in prices)
            assert below <= qv * n + 0.01 * n
            assert at_or_below >= qv * n - 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_item_price_outliers(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = duck_rows(d, """SELECT item_id, item_price FROM daily_sales
        WHERE item_id IS NOT NULL AND item_cnt_day > 0 AND item_cnt_day < 1000 AND item_price > 0""")
    prices = {}
    for r in rows.itertuples():
        prices.setdefault(int(r.item_id), []).append(r.item_price)
    got = {r.item_id: r for r in q.item_price_outliers_job(spark, d).collect()}
    for item, ps in prices.items():
        n = len(ps)
        if item in got:
            r = got[item]
            assert r.lines == n and r.max_price == max(ps)
            assert sum(p < r.median_price for p in ps) <= 0.51 * n
            assert sum(p <= r.median_price for p in ps) >= 0.49 * n
            assert r.outlier_lines == sum(p > 3 * r.median_price for p in ps) > 0
        else:
            # The sketch median is at most the price at rank 0.51 n, so a line
            # above three times that price would have made the item reported.
            upper = sorted(ps)[min(n - 1, int(0.51 * n))]
            assert not any(p > 3 * upper for p in ps)
