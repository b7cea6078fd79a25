"""The feature job: five raw tables in, the month x shop x item feature table out.

Stages, in order: clean sales; monthly measures; the per-month grid, zero
filled; the forecast horizon; shop, item and category attributes; group
means; lags; clipping; trends; warm-up trim. The monthly aggregate and the
enriched panel are written as tables in the shared checkpoint folder, so the
lineage is cut where several consumers read them and a lost executor re-reads
a table instead of recomputing the grid.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ForecastConfig
from ..operators import cleaning, dimensions, features, panel
from ..session import materialize, new_run_dir, passing_tables, storage_root
from ..sources.tables import RetailTables, read_tables, write_parquet


@dataclass(frozen=True)
class PanelParts:
    clean: DataFrame
    monthly: DataFrame
    panel: DataFrame          # zero-filled, months >= 0
    with_horizon: DataFrame   # plus the forecast month


def panel_parts(tables: RetailTables, cfg: ForecastConfig = DEFAULT,
                spark: SparkSession | None = None) -> PanelParts:
    """Clean sales, monthly measures, zero-filled panel and panel with horizon.

    With a session the monthly aggregate is written once: the grid, the zero
    filling and the first-sale months all read it, and none of them rescans
    the sales.
    """
    clean = cleaning.clean_sales(tables.daily_sales, tables.forecast_pairs, cfg)
    monthly = panel.monthly_sales(clean, cfg)
    if spark is not None:
        monthly = checkpointed(spark, monthly)
    dense = panel.densify_panel(monthly, cfg)
    return PanelParts(clean, monthly, dense,
                      panel.append_horizon(dense, tables.forecast_pairs, cfg))


def item_attributes(tables: RetailTables, sold: DataFrame,
                    cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """(item_id, item_category_id, first_sale_date) for catalogue items;
    ``sold`` is the clean sales or their monthly aggregate."""
    return panel.first_sale_period(tables.item_catalog, sold, cfg)


def enrich_with_dimensions(rows: DataFrame, tables: RetailTables, sold: DataFrame,
                           cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Join shop, item and category attributes; each side's size is checked on
    the table it has one row per."""
    return features.enrich(rows,
                           dimensions.shop_dimension(tables.shops, cfg),
                           item_attributes(tables, sold, cfg),
                           dimensions.category_dimension(tables.item_categories, cfg),
                           cfg, bounds=(tables.shops, tables.item_catalog, tables.item_categories))


def enriched_panel(tables: RetailTables, cfg: ForecastConfig = DEFAULT,
                   parts: PanelParts | None = None, spark: SparkSession | None = None) -> DataFrame:
    """Panel with horizon, joined to shop, item and category attributes."""
    parts = parts or panel_parts(tables, cfg, spark)
    return enrich_with_dimensions(parts.with_horizon, tables, parts.monthly, cfg)


def checkpointed(spark: SparkSession, df: DataFrame, name: str = "stage") -> DataFrame:
    """Write the frame as a table in the shared checkpoint folder and read it back."""
    storage_root(spark)
    return materialize(df, name)


def build_features(spark: SparkSession, tables: RetailTables,
                   cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The feature table as a frame (months from the warm-up to the horizon)."""
    return features.feature_rows(checkpointed(spark, enriched_panel(tables, cfg, spark=spark)), cfg)


def write_feature_table(spark: SparkSession, tables: RetailTables, out_path: str,
                        cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Write the feature table as Parquet partitioned by month and return it,
    read back, so later filters on the month prune whole folders."""
    with passing_tables(spark):
        write_parquet(build_features(spark, tables, cfg), out_path, partition_by=[cfg.period])
    return read_feature_table(spark, out_path, cfg)


def read_feature_table(spark: SparkSession, path: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    df = spark.read.parquet(path)
    cols = features.feature_columns(cfg)
    return df.select(*[F.col(c).cast("bigint").alias(c) if c == cfg.period else F.col(c)
                       for c in cols])


def feature_table(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Run the whole feature job on the tables in ``data_dir``; the table is
    written to a fresh folder under the shared storage root."""
    out = new_run_dir(spark, "features")
    return write_feature_table(spark, read_tables(spark, data_dir), out, cfg)


# Feature store: the feature table plus the panel state its lags need ----------

STATE_COLUMNS = features.LAGGED


def _as_of(tables: RetailTables, through_period: int | None, cfg: ForecastConfig) -> RetailTables:
    if through_period is None:
        return tables
    sales = tables.daily_sales.filter(F.col(cfg.period) <= through_period)
    return RetailTables(sales, tables.item_catalog, tables.item_categories, tables.shops,
                        tables.forecast_pairs)


def write_feature_store(spark: SparkSession, tables: RetailTables, store_dir: str,
                        cfg: ForecastConfig = DEFAULT, through_period: int | None = None) -> None:
    """Build the feature store from scratch: ``features`` (the feature table)
    and ``panel`` (keys and the six lagged measures of every panel row), both
    partitioned by month, each item's first month of sale in ``first_sales`` and
    each pair's last panel rows in ``latest``. With ``through_period`` only sales of months up to
    it are used, as when the store was first built at an earlier close."""
    tables = _as_of(tables, through_period, cfg)
    with passing_tables(spark):
        parts = panel_parts(tables, cfg, spark)
        write_parquet(panel.first_sale(parts.monthly, cfg), f"{store_dir}/first_sales")
        rows = _lagged_panel(spark, enriched_panel(tables, cfg, parts), cfg)
        write_parquet(rows.select(*cfg.keys, *STATE_COLUMNS), f"{store_dir}/panel", partition_by=[cfg.period])
        write_parquet(features.features_from_lags(rows, cfg), f"{store_dir}/features", partition_by=[cfg.period])
        last = rows.filter((F.col(cfg.period) < cfg.horizon) & (F.col("_back") <= cfg.warmup))
        write_latest_rows(spark, latest_rows(last, cfg), store_dir)


def _lagged_panel(spark: SparkSession, enriched: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """The written panel with means and lags, and each row's place from the end of its
    pair's series before the horizon in ``_back``. One shuffle of the panel serves all of it."""
    series = Window.partitionBy(cfg.shop, cfg.item).orderBy(cfg.period)
    known = F.count(F.when(F.col(cfg.period) < cfg.horizon, 1)).over(
        series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    with_means = features.panel_with_means(checkpointed(spark, enriched), cfg)
    placed = with_means.withColumn("_back", known - F.row_number().over(series) + 1)
    return checkpointed(spark, features.add_lags(placed, features.LAGGED, cfg))


def read_first_sales(spark: SparkSession, store_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Each item's first month of sale. Earlier months that become known are appended."""
    return (spark.read.parquet(f"{store_dir}/first_sales").groupBy(cfg.item)
            .agg(F.min("first_sale_date").alias("first_sale_date")))


def latest_rows(state: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The last panel rows of every pair, as many as the longest lag needs; ``rows_back``
    is 1 for the latest."""
    back = F.row_number().over(Window.partitionBy(cfg.shop, cfg.item).orderBy(F.desc(cfg.period)))
    return state.select(*cfg.keys, *STATE_COLUMNS, back.cast("bigint").alias("rows_back")).filter(
        F.col("rows_back") <= cfg.warmup)


def write_latest_rows(spark: SparkSession, rows: DataFrame, store_dir: str, version: int = 1) -> None:
    """Add a version of the last panel rows to the store; readers take the newest."""
    rows.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(f"{store_dir}/latest")


def read_latest_rows(spark: SparkSession, store_dir: str) -> tuple[DataFrame, int]:
    """The last panel rows of every pair and their version."""
    stored = spark.read.parquet(f"{store_dir}/latest")
    version = stored.agg(F.max("version")).first()[0] or 0
    return stored.filter(F.col("version") == version).drop("version"), version


def add_closed_month(spark: SparkSession, state: DataFrame, store_dir: str, cfg: ForecastConfig = DEFAULT) -> None:
    """Carry the last panel rows on by the rows of a newly closed month, without reading
    older ones. A month that is there already is replaced."""
    known, version = read_latest_rows(spark, store_dir)
    months = state.select(cfg.period).distinct()
    older = known.join(F.broadcast(months), cfg.period, "left_anti").drop("rows_back")
    rows = latest_rows(older.unionByName(state.select(*cfg.keys, *STATE_COLUMNS)), cfg)
    write_latest_rows(spark, rows, store_dir, version + 1)


def panel_state(spark: SparkSession, tables: RetailTables, sold: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Keys and lagged measures of the panel rows of the months in ``sold`` (clean sales)."""
    monthly = checkpointed(spark, panel.monthly_sales(sold, cfg))
    rows = enrich_with_dimensions(panel.densify_panel(monthly, cfg), tables, monthly, cfg)
    return checkpointed(spark, features.panel_with_means(checkpointed(spark, rows), cfg).select(*cfg.keys, *STATE_COLUMNS))


def refresh_feature_store(spark: SparkSession, tables: RetailTables, store_dir: str,
                          closed_period: int, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Add the feature rows of a newly closed month and of the new horizon
    (``cfg.horizon``) to the store, without recomputing older months.

    The closed month's grid, means and attributes come from its own sales;
    lags come from the stored last rows of each pair, and ages from the stored first sales. The closed month's
    partition (which held its horizon rows) and the new horizon's partition are
    replaced; all older partitions stay as they are.
    """
    from ..operators.incremental import overwrite_months
    clean = cleaning.clean_sales(tables.daily_sales.filter(F.col(cfg.period) == closed_period), tables.forecast_pairs, cfg)
    monthly = checkpointed(spark, panel.monthly_sales(clean, cfg))
    rows = panel.append_horizon(panel.densify_panel(monthly, cfg), tables.forecast_pairs, cfg)
    known = read_first_sales(spark, store_dir, cfg)
    newly_sold = checkpointed(spark, panel.first_sale(monthly, cfg).join(known.select(cfg.item), cfg.item, "left_anti"))
    sold = known.union(newly_sold).withColumnRenamed("first_sale_date", cfg.period)
    new = checkpointed(spark, features.panel_with_means(enrich_with_dimensions(rows, tables, sold, cfg), cfg))

    recent, _ = read_latest_rows(spark, store_dir)
    history = recent.filter(F.col(cfg.period) < closed_period).drop("rows_back").join(
        new.select(cfg.shop, cfg.item).distinct(), [cfg.shop, cfg.item], "left_semi")
    combined = history.unionByName(new, allowMissingColumns=True)
    fresh = features.features_from_panel(combined, cfg).filter(F.col(cfg.period) >= closed_period)
    fresh = checkpointed(spark, fresh)
    overwrite_months(spark, fresh, f"{store_dir}/features", store_dir, cfg)
    overwrite_months(spark, new.select(*cfg.keys, *STATE_COLUMNS), f"{store_dir}/panel",
                     store_dir, cfg)
    add_closed_month(spark, new.filter(F.col(cfg.period) == closed_period), store_dir, cfg)
    newly_sold.write.mode("append").parquet(f"{store_dir}/first_sales")
    return read_feature_table(spark, f"{store_dir}/features", cfg)
