"""Properties of the panel: the grid is the per-month product of active shops
and items, keys are unique, zero filling keeps totals, and results do not
depend on the join strategy or the partitioning."""

import datetime as dt
from dataclasses import replace

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retailcast.config import DEFAULT
from retailcast.operators import panel
from retailcast.plans.feature_job import build_features
from retailcast.sources.tables import read_tables

from compare import assert_same_rows

SALES_DDL = ("date string, date_block_num bigint, shop_id bigint, item_id bigint, "
             "item_price double, item_cnt_day double, loaded_at timestamp_ntz")
T0 = dt.datetime(2015, 1, 1)

sale = st.tuples(st.integers(-1, 4), st.integers(0, 5), st.integers(0, 6), st.integers(1, 5))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(sale, min_size=1, max_size=25))
def test_grid_and_densify(spark, rows):
    df = spark.createDataFrame([("01.01.2015", m, s, i, 10.0, float(c), T0) for m, s, i, c in rows],
                               SALES_DDL)
    monthly = panel.monthly_sales(df)
    for cfg in (DEFAULT, replace(DEFAULT, broadcast_max_rows=0, grid_salt_buckets=3)):
        dense = panel.densify_panel(monthly, cfg).collect()
        keys = [(r.date_block_num, r.shop_id, r.item_id) for r in dense]
        assert len(keys) == len(set(keys))
        expected = set()
        for m in {r[0] for r in rows if r[0] >= 0}:
            shops = {r[1] for r in rows if r[0] == m}
            items = {r[2] for r in rows if r[0] == m}
            expected |= {(m, s, i) for s in shops for i in items}
        assert set(keys) == expected
        for m in {r[0] for r in rows if r[0] >= 0}:
            assert sum(r.item_cnt for r in dense if r.date_block_num == m) == \
                sum(r[3] for r in rows if r[0] == m)


def test_features_do_not_depend_on_join_strategy(spark, sf_small):
    tables = read_tables(spark, sf_small)
    default = build_features(spark, tables, DEFAULT)
    shuffled = build_features(spark, tables, replace(DEFAULT, broadcast_max_rows=0,
                                                     grid_salt_buckets=5))
    assert_same_rows(shuffled, default.toPandas(), default.columns)


def test_features_do_not_depend_on_partitioning(spark, sf_small):
    tables = read_tables(spark, sf_small)
    default = build_features(spark, tables).toPandas()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert_same_rows(build_features(spark, tables), default, list(default.columns))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
