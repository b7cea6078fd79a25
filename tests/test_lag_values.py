"""Attributes, group means and lags of the panel against a plain pandas version."""

import numpy as np
import pytest

from retailcast.config import DEFAULT as CFG
from retailcast.operators.features import LAGGED, lag_names
from retailcast.plans import queries as q

MEANS = {"item_cnt_mean_city": [CFG.period, CFG.item, "shop_city"], "item_cnt_mean_item": [CFG.period, CFG.item],
         "item_cnt_mean_shop_cat": [CFG.period, CFG.shop, "item_category_id"]}


@pytest.fixture(scope="module")
def enriched(spark, sf_small):
    return q.enrich_panel_job(spark, sf_small).toPandas().sort_values(CFG.keys).reset_index(drop=True)


def test_all_lags(spark, sf_small, enriched):
    rows = enriched.copy()
    for name, keys in MEANS.items():
        rows[name] = rows.groupby(keys)["item_cnt"].transform("mean")
    series = rows.groupby([CFG.shop, CFG.item])
    for col in LAGGED:
        for n, name in zip(CFG.lags, lag_names(col, CFG.lags)):
            lag = series[col].shift(n).fillna(0)
            rows[name] = lag.clip(CFG.clip_low, CFG.clip_high) if "cnt" in col else lag
    want = rows[rows[CFG.period] >= max(CFG.lags)]
    got = q.lag_matrix_job(spark, sf_small).toPandas().sort_values(CFG.keys)
    assert len(got) == len(want) and got.shape[1] == 3 + 18
    np.testing.assert_allclose(got.to_numpy(float), want[got.columns].to_numpy(float), atol=1e-9)


def test_attributes(spark, sf_small, enriched):
    assert len(enriched) == q.append_horizon_job(spark, sf_small).count()
    for key, job in ((CFG.item, q.first_sale_period_job), (CFG.shop, q.shop_dimension_job),
                     ("item_category_id", q.category_dimension_job)):
        side = job(spark, sf_small).toPandas()
        both = enriched.merge(side, on=key, how="left", suffixes=("", "_want"))
        shared = [c for c in side.columns if c != key and c in enriched.columns]
        assert shared and len(both) == len(enriched)
        for c in shared:
            np.testing.assert_array_equal(both[c].to_numpy(float), both[f"{c}_want"].to_numpy(float))
    month = enriched[CFG.period]
    assert (enriched["year"] == CFG.base_year + month // 12).all() and (enriched["month"] == month % 12).all()
    assert (enriched["new_item"] == (enriched["first_sale_date"] == month)).all()
