"""The monthly panel: monthly measures, the per-month shop x item grid, zero
filling, the forecast horizon and each item's first month of sale.

Scale notes. The monthly aggregate is computed with a partial (map-side)
aggregation, so a hot item or shop is pre-summed before the shuffle. The grid
is an equi-join on the month of two distinct key sets: the (month, shop) side is
bounded by months x shops and is broadcast after a size check, so the expansion
runs in as many tasks as the (month, item) side has partitions instead of one
task per month. If the shop side is too big, both sides are salted on the item
so each month is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ForecastConfig
from .cleaning import remap_keys
from .joins import fits_broadcast

MEASURES = ["item_cnt", "transaction_nb", "transaction", "mean_price"]


def monthly_sales(clean: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """One row per (month, shop, item) of clean sales: units, record count,
    revenue and the unweighted mean price. Month -1 is kept."""
    return (clean.groupBy(*cfg.keys)
            .agg(F.sum("item_cnt_day").alias("item_cnt"),
                 F.count(F.lit(1)).alias("transaction_nb"),
                 F.sum(F.col("item_cnt_day") * F.col("item_price")).alias("transaction"),
                 F.avg("item_price").alias("mean_price")))


def last_period(monthly: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The latest month in the data, as a one-row frame."""
    return monthly.agg(F.max(cfg.period).alias("last_period"))


def active_keys_per_month(clean: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per month: distinct shops and items, grid size, sold pairs, units, and the
    last month of all clean sales.

    Distinct counts are taken from a (month, shop, item) pre-aggregate, so
    repeated sales lines are combined before the shuffle.
    """
    p, s, i = cfg.keys
    per_key = clean.groupBy(p, s, i).agg(F.sum("item_cnt_day").alias("units"))
    shops = per_key.select(p, s).distinct().groupBy(p).agg(F.count(F.lit(1)).alias("shops"))
    items = per_key.select(p, i).distinct().groupBy(p).agg(F.count(F.lit(1)).alias("items"))
    pairs = per_key.groupBy(p).agg(F.count(F.lit(1)).alias("sold_pairs"),
                                   F.sum("units").alias("units"))
    out = pairs.join(shops, p).join(items, p)
    # One row per month: a whole-table window over it is tiny.
    last = F.max(p).over(Window.partitionBy())
    return out.select(p, "shops", "items", (F.col("shops") * F.col("items")).alias("grid_rows"),
                      "sold_pairs", "units", last.alias("last_period"))


def period_grid(monthly: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Every (month, shop, item) with the shop and the item both active that month.

    Only months >= 0 with sales give rows; there is no calendar spine.
    """
    p, s, i = cfg.keys
    active = monthly.filter(F.col(p) >= 0)
    month_shops = active.select(p, s).distinct()
    month_items = active.select(p, i).distinct()
    if fits_broadcast(month_shops, cfg.broadcast_max_rows):
        # The grid is born hash-partitioned by item: the zero-fill join can then
        # move only the monthly measures to it (with co-partitioning on a
        # subset of join keys allowed), and the item windows need no shuffle.
        # Its input is tiny and its output large: the partition count is given,
        # for adaptive execution would size it by the input and use one task.
        partitions = int(monthly.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Sorted, the rows of an item stay together in all that is written of the grid.
        by_item = month_items.repartition(partitions, i).sortWithinPartitions(i, p)
        return by_item.join(F.broadcast(month_shops), p).select(p, s, i)
    # Salted equi-join: each month's items are spread over `n` buckets and the
    # month's shops are copied into every bucket, so no task holds a whole month.
    n = cfg.grid_salt_buckets
    items_salted = month_items.withColumn("_salt", F.pmod(F.xxhash64(i), F.lit(n)))
    shops_salted = month_shops.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return items_salted.join(shops_salted, [p, "_salt"]).select(p, s, i)


def densify(grid: DataFrame, monthly: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Left-join the monthly measures onto the grid; all four are 0 where a pair
    did not sell.

    The measures are hashed, which leaves the much larger grid unsorted."""
    joined = grid.join(monthly.hint("shuffle_hash"), cfg.keys, "left")
    return joined.select(*cfg.keys,
                         F.coalesce("item_cnt", F.lit(0.0)).alias("item_cnt"),
                         F.coalesce("transaction_nb", F.lit(0)).cast("bigint")
                         .alias("transaction_nb"),
                         F.coalesce("transaction", F.lit(0.0)).alias("transaction"),
                         F.coalesce("mean_price", F.lit(0.0)).alias("mean_price"))


def densify_panel(monthly: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The zero-filled monthly panel."""
    return densify(period_grid(monthly, cfg), monthly, cfg)


def horizon_pairs(pairs: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Distinct mapped (shop, item) pairs to forecast."""
    return remap_keys(pairs.select("shop_id", "item_id"), cfg).distinct()


def append_horizon(panel: DataFrame, pairs: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """UNION ALL of the panel and one zero-measure row per distinct pair to
    forecast, stamped with the horizon month. Two IDs sharing a pair give one row."""
    horizon = horizon_pairs(pairs, cfg).select(
        F.lit(cfg.horizon).cast("bigint").alias(cfg.period), cfg.shop, cfg.item,
        F.lit(0.0).alias("item_cnt"), F.lit(0).cast("bigint").alias("transaction_nb"),
        F.lit(0.0).alias("transaction"), F.lit(0.0).alias("mean_price"))
    return panel.select(*cfg.keys, *MEASURES).unionByName(horizon)


def first_sale(clean: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Earliest month of clean sales per item (only items that sold)."""
    return clean.groupBy(cfg.item).agg(F.min(cfg.period).alias("first_sale_date"))


def first_sale_period(catalog: DataFrame, clean: DataFrame,
                      cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Each catalogue item's first month of clean sales, or the horizon if none.

    Joined on item id (never on row position); items sold but missing from the
    catalogue give no row. ``clean`` may be the clean sales or their monthly
    aggregate: both have the same (month, item) pairs.
    """
    first = first_sale(clean, cfg)
    return (catalog.select(cfg.item, "item_category_id").join(first, cfg.item, "left")
            .select(cfg.item, "item_category_id",
                    F.coalesce("first_sale_date", F.lit(cfg.horizon)).cast("bigint")
                    .alias("first_sale_date")))


def grid_size_estimate(clean: DataFrame, cfg: ForecastConfig = DEFAULT,
                       rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimates of distinct shops and items per month (>= 0) and
    the grid size they imply, without building the grid."""
    p, s, i = cfg.keys
    est = (clean.filter(F.col(p) >= 0).groupBy(p)
           .agg(F.approx_count_distinct(s, rsd).cast("double").alias("shops_est"),
                F.approx_count_distinct(i, rsd).cast("double").alias("items_est")))
    return est.select(p, "shops_est", "items_est",
                      (F.col("shops_est") * F.col("items_est")).alias("grid_rows_est"))


__all__ = ["MEASURES", "monthly_sales", "last_period", "active_keys_per_month", "period_grid",
           "densify", "densify_panel", "horizon_pairs", "append_horizon", "first_sale",
           "first_sale_period", "grid_size_estimate"]
