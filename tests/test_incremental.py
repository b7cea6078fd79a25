"""Incremental jobs against full recomputation."""

from retailcast.operators import cleaning
from retailcast.plans import queries as q
from retailcast.sources.tables import read_table

from compare import assert_same_rows


def test_refresh_equals_full_rebuild(spark, odd_dir):
    full = q.feature_table_job(spark, odd_dir)
    refreshed = q.refresh_month_features_job(spark, odd_dir)
    assert_same_rows(refreshed, full.toPandas(), full.columns)


def test_validation_splits_every_row(spark, odd_dir, scratch):
    sales = read_table(spark, odd_dir, "daily_sales")
    quarantine = q.validate_daily_sales_job(spark, odd_dir, out_dir=scratch)
    clean = spark.read.parquet(f"{scratch}/clean_sales")
    assert quarantine.count() + clean.count() == sales.count()
    expected = cleaning.clean_sales(sales, read_table(spark, odd_dir, "forecast_pairs"))
    assert_same_rows(clean.select(*expected.columns), expected.toPandas())
