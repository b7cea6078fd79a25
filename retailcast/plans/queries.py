"""Named jobs over a folder of raw tables.

Each function takes a session and the folder holding the tables
(``daily_sales.parquet``, ``item_catalog.parquet``, ...) and returns a frame.
They are the entry points a scheduler or a notebook calls; the work itself is
in :mod:`retailcast.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, ForecastConfig
from ..functions.calendar import period_month, period_year
from ..operators import cleaning, dimensions, features, panel, reports
from ..operators.joins import bounded_broadcast
from ..session import new_run_dir, passing_tables
from ..sources import feed as feed_source
from ..sources.tables import read_table, read_tables, write_csv, write_parquet
from .feature_job import (checkpointed, enriched_panel, feature_table, panel_parts,
                          refresh_feature_store, write_feature_store)


def _sales(spark, data_dir):
    return read_table(spark, data_dir, "daily_sales")


def _pairs(spark, data_dir):
    return read_table(spark, data_dir, "forecast_pairs")


def _clean(spark, data_dir, cfg=DEFAULT):
    return cleaning.clean_sales(_sales(spark, data_dir), _pairs(spark, data_dir), cfg)


# Cleaning -------------------------------------------------------------------

def filter_quantity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales with units strictly between 0 and 1000."""
    return cleaning.filter_quantity(_sales(spark, data_dir))


def filter_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales with a price above 0 and at most 50000."""
    return cleaning.filter_price(_sales(spark, data_dir))


def remap_shop_aliases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales with duplicate shop ids replaced by the shops they duplicate."""
    return cleaning.remap_keys(_sales(spark, data_dir))


def remap_forecast_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs to forecast with mapped shop ids and a flag for shared pairs."""
    return cleaning.remap_forecast_pairs(_pairs(spark, data_dir))


def scored_shops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shops that have pairs to forecast, with pair and item counts."""
    return cleaning.scored_shops(_pairs(spark, data_dir))


def restrict_to_scored_shops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales of shops with pairs to forecast (no value filter)."""
    return cleaning.restrict_to_scored_shops(_sales(spark, data_dir), _pairs(spark, data_dir))


def clean_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales rows that feed every monthly measure."""
    return _clean(spark, data_dir)


def line_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales lines with their revenue."""
    return cleaning.line_revenue(_clean(spark, data_dir))


def validate_daily_sales_job(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Split daily sales into a quarantine (each row with its first failing
    rule) and the clean rows; both are written, the quarantine is returned."""
    out_dir = out_dir or new_run_dir(spark, "validated-sales")
    # Two scans of the sales cost less than a written copy of them.
    checked = cleaning.check_daily_sales(_sales(spark, data_dir), _pairs(spark, data_dir))
    write_parquet(checked.filter(F.col("reason").isNotNull()), f"{out_dir}/quarantine")
    write_parquet(checked.filter(F.col("reason").isNull()).drop("reason")
                  .withColumn("shop_id", cleaning.mapped_key("shop_id", DEFAULT.shop_aliases)),
                  f"{out_dir}/clean_sales")
    return spark.read.parquet(f"{out_dir}/quarantine")


# Dimensions -----------------------------------------------------------------

def shop_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and format words of every shop name."""
    return dimensions.shop_tokens(read_table(spark, data_dir, "shops"))


def category_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and subtype words of every category name."""
    return dimensions.category_tokens(read_table(spark, data_dir, "item_categories"))


def label_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension rows per shop-format and category-type label."""
    return dimensions.label_counts(read_table(spark, data_dir, "shops"),
                                   read_table(spark, data_dir, "item_categories"))


def frequent_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels carried by at least the minimum number of dimension rows."""
    return dimensions.frequent_labels(read_table(spark, data_dir, "shops"),
                                      read_table(spark, data_dir, "item_categories"))


def bucket_rare_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop-format and category-type labels with rare ones replaced by 'other'."""
    return dimensions.bucket_rare_labels(read_table(spark, data_dir, "shops"),
                                         read_table(spark, data_dir, "item_categories"))


def label_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense codes of the four dimension labels in code-point order."""
    return dimensions.label_codes(read_table(spark, data_dir, "shops"),
                                  read_table(spark, data_dir, "item_categories"))


def shop_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop dimension with coded format and city."""
    return dimensions.shop_dimension(read_table(spark, data_dir, "shops"))


def category_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category dimension with coded type and subtype."""
    return dimensions.category_dimension(read_table(spark, data_dir, "item_categories"))


def first_sale_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue item's first month of clean sales, or the horizon."""
    return panel.first_sale_period(read_table(spark, data_dir, "item_catalog"),
                                   _clean(spark, data_dir))


def orphan_keys_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to shops, items and categories missing from their tables."""
    t = read_tables(spark, data_dir)
    return reports.orphan_keys_report(t.daily_sales, t.forecast_pairs, t.item_catalog,
                                      t.item_categories, t.shops)


# Panel ----------------------------------------------------------------------

def monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales per month, shop and item."""
    return panel.monthly_sales(_clean(spark, data_dir))


def active_keys_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: active shops and items, grid size, sold pairs and units."""
    return panel.active_keys_per_month(_clean(spark, data_dir))


def period_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, every active shop with every active item."""
    return panel.period_grid(panel.monthly_sales(_clean(spark, data_dir)))


def densify_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-filled monthly panel."""
    return panel.densify_panel(panel.monthly_sales(_clean(spark, data_dir)))


def append_horizon_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-filled panel plus one zero row per distinct pair in the forecast month."""
    return panel_parts(read_tables(spark, data_dir), spark=spark).with_horizon


def enrich_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel with horizon plus shop, item and category codes, calendar fields,
    new-item flag and item age."""
    return enriched_panel(read_tables(spark, data_dir), spark=spark)


def calendar_fields_job(spark: SparkSession, data_dir: str,
                        cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Year and 0-based month of every month index in the sales, plus the horizon."""
    months = _sales(spark, data_dir).select(cfg.period).distinct().unionByName(
        spark.range(1).select(F.lit(cfg.horizon).cast("bigint").alias(cfg.period))).distinct()
    return months.select(cfg.period, period_year(cfg.period, cfg.base_year).alias("year"),
                         period_month(cfg.period).alias("month"))


def horizon_item_age_job(spark: SparkSession, data_dir: str,
                         cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per distinct pair to forecast: first sale month, age and new-item flag."""
    catalog = read_table(spark, data_dir, "item_catalog")
    items = panel.first_sale_period(catalog, _clean(spark, data_dir, cfg), cfg)
    pairs = panel.horizon_pairs(_pairs(spark, data_dir), cfg)
    joined = pairs.join(bounded_broadcast(items.drop("item_category_id"), cfg.broadcast_max_rows,
                                          catalog), cfg.item, "left").withColumn(
        cfg.period, F.lit(cfg.horizon))
    return features.item_age(joined, cfg).select(cfg.shop, cfg.item, "first_sale_date",
                                                 "since_first_sale", "new_item")


def scored_items_never_sold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with pairs to forecast but no clean sale in a forecast shop."""
    t = read_tables(spark, data_dir)
    clean = cleaning.clean_sales(t.daily_sales, t.forecast_pairs)
    return reports.scored_items_never_sold(t.daily_sales, t.forecast_pairs, clean, t.item_catalog)


def grid_size_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap per-month estimate of the grid size before building it."""
    return panel.grid_size_estimate(_clean(spark, data_dir))


# Group means and lags -------------------------------------------------------

def _panel_with_horizon(spark, data_dir, cfg=DEFAULT):
    return panel_parts(read_tables(spark, data_dir), cfg, spark).with_horizon


def mean_by_shop_category_job(spark: SparkSession, data_dir: str,
                              cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Each panel row with the mean units of its shop and item category that month."""
    cats = read_table(spark, data_dir, "item_catalog").select(cfg.item, "item_category_id")
    rows = _panel_with_horizon(spark, data_dir, cfg).join(
        bounded_broadcast(cats, cfg.broadcast_max_rows), cfg.item, "left")
    return features.mean_by_shop_category(checkpointed(spark, rows), cfg).select(
        *cfg.keys, "item_category_id", "item_cnt_mean_shop_cat")


def mean_by_item_job(spark: SparkSession, data_dir: str,
                     cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Each panel row with the mean units of its item that month."""
    return features.mean_by_item(_panel_with_horizon(spark, data_dir, cfg), cfg).select(
        *cfg.keys, "item_cnt_mean_item")


def mean_by_item_city_job(spark: SparkSession, data_dir: str,
                          cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Each panel row with the mean units of its item over same-city shops that month."""
    cities = dimensions.shop_tokens(read_table(spark, data_dir, "shops"), cfg).select(
        cfg.shop, "city")
    rows = _panel_with_horizon(spark, data_dir, cfg).join(
        bounded_broadcast(cities, cfg.broadcast_max_rows), cfg.shop, "left")
    return features.mean_by_item_city(rows, "city", cfg).select(*cfg.keys, "city",
                                                                 "item_cnt_mean_city")


def lag_feature_job(spark: SparkSession, data_dir: str,
                    cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Each panel row with its units 1, 2 and 3 rows earlier in its series."""
    rows = features.add_lags(_panel_with_horizon(spark, data_dir, cfg), ["item_cnt"], cfg)
    return rows.select(*cfg.keys, "item_cnt", *features.lag_names("item_cnt", cfg.lags))


def price_lag_features_job(spark: SparkSession, data_dir: str,
                           cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Each panel row with its record count and mean price 1, 2 and 3 rows earlier."""
    rows = features.add_lags(_panel_with_horizon(spark, data_dir, cfg),
                             ["transaction_nb", "mean_price"], cfg)
    return rows.select(*cfg.keys, *features.lag_names("transaction_nb", cfg.lags),
                       *features.lag_names("mean_price", cfg.lags))


def lag_matrix_job(spark: SparkSession, data_dir: str,
                   cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The eighteen clipped lag columns of the feature table, by key."""
    enriched = checkpointed(spark, enriched_panel(read_tables(spark, data_dir), cfg, spark=spark))
    rows = features.feature_rows(enriched, cfg)
    lag_cols = [n for c in features.LAGGED for n in features.lag_names(c, cfg.lags)]
    return rows.select(*cfg.keys, *lag_cols)


def lag_gap_rows_job(spark: SparkSession, data_dir: str,
                     cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per panel month: rows, rows with an earlier row in their series, and rows
    whose previous row is more than one month back."""
    from pyspark.sql import Window
    keys = _panel_with_horizon(spark, data_dir, cfg).select(*cfg.keys)
    w = Window.partitionBy(cfg.shop, cfg.item).orderBy(cfg.period)
    prev = F.lag(cfg.period, 1).over(w)
    flagged = keys.withColumn("_prev", prev)
    return (flagged.groupBy(cfg.period)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("_prev").alias("with_previous"),
                 F.sum(F.when(F.col("_prev") < F.col(cfg.period) - 1, 1).otherwise(0))
                 .cast("bigint").alias("gap_rows")))


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole feature job, written out and read back."""
    return feature_table(spark, data_dir)


# Reports --------------------------------------------------------------------

def shop_month_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean units, revenue, lines and items per month and shop."""
    return reports.shop_month_revenue(_clean(spark, data_dir))


def category_month_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean units, revenue and items per month and item category."""
    return reports.category_month_units(_clean(spark, data_dir),
                                        read_table(spark, data_dir, "item_catalog"))


def top_items_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items with most clean units in each month."""
    return reports.top_items_per_month(_clean(spark, data_dir))


def new_items_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: items making their first clean sale and their launch units."""
    return reports.new_items_per_month(_clean(spark, data_dir))


def shop_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop: first and last month with valid sales and idle months between."""
    return reports.shop_activity(_sales(spark, data_dir))


def price_quantiles_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile price per item category."""
    return reports.price_quantiles_by_category(_sales(spark, data_dir),
                                               read_table(spark, data_dir, "item_catalog"))


def approx_hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items holding a large share of daily sales rows."""
    return reports.approx_hot_items(_sales(spark, data_dir))


def duplicate_sales_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines that occur more than once, exact copies or re-sent."""
    return reports.duplicate_sales_report(_sales(spark, data_dir))


def parse_sale_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sale date texts, parsed and checked against the month index."""
    return reports.parse_sale_dates(_sales(spark, data_dir))


# Stand-in forecasts ---------------------------------------------------------


# Upload feed ----------------------------------------------------------------

def _ingest(spark: SparkSession, data_dir: str, table_dir: str | None) -> str:
    table_dir = table_dir or new_run_dir(spark, "sales-feed")
    feed_source.ingest_feed(spark, read_table(spark, data_dir, "sales_feed"), table_dir)
    return table_dir


def ingest_sales_feed_job(spark: SparkSession, data_dir: str,
                          table_dir: str | None = None) -> DataFrame:
    """Ingest the upload feed into a sales table and return its current rows."""
    return feed_source.ingested_sales(spark, _ingest(spark, data_dir, table_dir))


def feed_quarantine_job(spark: SparkSession, data_dir: str,
                        table_dir: str | None = None) -> DataFrame:
    """Ingest the upload feed and return the rejected lines with their reason."""
    return feed_source.quarantined_lines(spark, _ingest(spark, data_dir, table_dir))


def feed_delivery_report_job(spark: SparkSession, data_dir: str,
                             table_dir: str | None = None) -> DataFrame:
    """Ingest the upload feed and return the delivery report written beside it."""
    return feed_source.latest_delivery_report(spark, _ingest(spark, data_dir, table_dir))


# Incremental jobs -----------------------------------------------------------

LATE_SALES_CUTOFF = "2015-11-01 00:00:00"


def refresh_month_features_job(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                               cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Feature store built at the previous close, then refreshed with the
    validation month now closed and the forecast month as new horizon; returns
    the refreshed feature table."""
    from dataclasses import replace
    store_dir = store_dir or new_run_dir(spark, "feature-store")
    closed = cfg.horizon - 1
    earlier = replace(cfg, horizon=closed, validation_period=closed - 1)
    tables = read_tables(spark, data_dir)
    write_feature_store(spark, tables, store_dir, earlier, through_period=closed - 1)
    with passing_tables(spark):
        return refresh_feature_store(spark, tables, store_dir, closed, cfg)


def latest_pair_rows_job(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                         cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The last three panel rows of every pair: stored at the previous close, then carried on
    by the newly closed month alone."""
    from .feature_job import add_closed_month, latest_rows, panel_state, read_latest_rows, write_latest_rows
    store_dir = store_dir or new_run_dir(spark, "latest-rows")
    tables, closed = read_tables(spark, data_dir), cfg.horizon - 1
    clean = cleaning.clean_sales(tables.daily_sales, tables.forecast_pairs, cfg)
    with passing_tables(spark):
        write_latest_rows(spark, latest_rows(panel_state(spark, tables, clean.filter(F.col(cfg.period) < closed), cfg), cfg), store_dir)
        add_closed_month(spark, panel_state(spark, tables, clean.filter(F.col(cfg.period) == closed), cfg), store_dir, cfg)
    return read_latest_rows(spark, store_dir)[0].select(
        cfg.shop, cfg.item, "rows_back", cfg.period, "item_cnt", "transaction_nb", "mean_price",
        "item_cnt_mean_item", "item_cnt_mean_shop_cat", "item_cnt_mean_city")


# Model ----------------------------------------------------------------------


def launch_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected first-month units for pairs whose item has never sold."""
    return reports.launch_forecast(_clean(spark, data_dir), _pairs(spark, data_dir), read_table(spark, data_dir, "item_catalog"))


def pair_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales history of every distinct pair to forecast: months sold, units,
    first and last month, recent mean."""
    return reports.pair_history(panel.monthly_sales(_clean(spark, data_dir)),
                                _pairs(spark, data_dir))


def seasonality_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal profile of clean units per item category and calendar month."""
    return reports.seasonality_by_category(_clean(spark, data_dir),
                                           read_table(spark, data_dir, "item_catalog"))


def shop_alias_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a duplicate shop id and the shop it maps to both sell."""
    return reports.shop_alias_overlap(_sales(spark, data_dir))


def item_price_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with lines priced above three times the item's median price."""
    return reports.item_price_outliers(_sales(spark, data_dir))
