"""Plan shape of the feature job: no Python UDFs, no cartesian products, one
window for all eighteen lags, and one shuffle (by item) for both item means
and the lags."""

import re

from pyspark.sql import functions as F

from retailcast.operators import panel
from retailcast.plans import queries
from retailcast.plans.feature_job import build_features
from retailcast.session import materialize
from retailcast.sources.tables import read_tables


def test_feature_plan_shape(spark, sf_small):
    df = build_features(spark, read_tables(spark, sf_small))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    lag_windows = [line for line in plan.splitlines()
                   if "Window [" in line and "lag(" in line]
    assert len(lag_windows) == 1
    assert len(re.findall(r"lag\(", lag_windows[0])) == 18
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "REPARTITION_BY_NUM" in exchanges[0]


def test_zero_fill_never_shuffles_the_grid_by_all_keys(spark, sf_small):
    from retailcast.operators import cleaning, panel
    from retailcast.session import materialize
    t = read_tables(spark, sf_small)
    monthly = materialize(panel.monthly_sales(cleaning.clean_sales(t.daily_sales, t.forecast_pairs)))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dense = panel.densify_panel(monthly)
        plan = dense._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert not any("shop_id" in e and "item_id" in e for e in exchanges)
    assert any(re.search(r"hashpartitioning\(item_id#\d+L, \d+\), ENSURE_REQUIREMENTS", e)
               for e in exchanges)


def test_grid_is_spread_over_tasks(spark, sf_small):
    monthly = queries.monthly_sales_job(spark, sf_small)
    rows = panel.period_grid(monthly).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert rows.max() < 0.5 * rows.sum()


def test_zero_fill_does_not_sort_the_grid(spark, sf_small):
    monthly = materialize(queries.monthly_sales_job(spark, sf_small))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = panel.densify_panel(monthly)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
