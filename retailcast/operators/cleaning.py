"""Cleaning of daily sales: value filters, shop id mapping and the restriction
to shops that have pairs to forecast.

Every filter is a plain column predicate, so it reaches the Parquet scan as a
pushed filter. A null value fails every bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, ForecastConfig
from .joins import bounded_broadcast

SALES_COLUMNS = ["date", "date_block_num", "shop_id", "item_id", "item_price",
                 "item_cnt_day", "loaded_at"]


def units_ok(cfg: ForecastConfig = DEFAULT) -> Column:
    c = F.col("item_cnt_day")
    return (c > cfg.units_low) & (c < cfg.units_high)


def price_ok(cfg: ForecastConfig = DEFAULT) -> Column:
    c = F.col("item_price")
    return (c > cfg.price_low) & (c <= cfg.price_high)


def filter_quantity(sales: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Rows with units strictly inside (low, high); returns and bulk lines go."""
    return sales.filter(units_ok(cfg))


def filter_price(sales: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Rows with a price above the low bound and at most the high bound."""
    return sales.filter(price_ok(cfg))


def mapped_key(c: Column | str, mapping: tuple[tuple[int, int], ...]) -> Column:
    """A key column with each old id replaced by the id it duplicates."""
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for old, new in mapping:
        out = F.when(col == old, F.lit(new)) if out is None else out.when(col == old, F.lit(new))
    return col if out is None else out.otherwise(col).cast("bigint")


def remap_keys(df: DataFrame, cfg: ForecastConfig = DEFAULT, column: str = "shop_id") -> DataFrame:
    """Replace duplicate shop ids in place; the row count is unchanged."""
    return df.withColumn(column, mapped_key(column, cfg.shop_aliases))


def remap_forecast_pairs(pairs: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Pairs with mapped shop ids, flagging IDs that now share a (shop, item) pair.

    The flag is a count over the pair's group, which holds one row per ID of
    that pair, so no group is large.
    """
    from pyspark.sql import Window
    mapped = remap_keys(pairs, cfg)
    w = Window.partitionBy("shop_id", "item_id")
    return mapped.select("ID", "shop_id", "item_id",
                         (F.count(F.lit(1)).over(w) > 1).alias("shared_pair"))


def scored_shop_ids(pairs: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Distinct mapped shop ids that have pairs to forecast."""
    return remap_keys(pairs.select("shop_id"), cfg).distinct()


def scored_shops(pairs: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per mapped shop: number of pairs (repeats counted) and distinct items."""
    return (remap_keys(pairs, cfg).groupBy("shop_id")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.countDistinct("item_id").alias("distinct_items")))


def restrict_to_scored_shops(sales: DataFrame, pairs: DataFrame,
                             cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Sales of shops with pairs to forecast, shop ids mapped on both sides.

    The shop set is tiny next to sales, so it is broadcast after a size check;
    the fact table is never shuffled for this semi join.
    """
    shops = bounded_broadcast(scored_shop_ids(pairs, cfg), cfg.broadcast_max_rows)
    return remap_keys(sales, cfg).join(shops, "shop_id", "left_semi").select(*sales.columns)


def clean_sales(sales: DataFrame, pairs: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The rows that feed every monthly measure.

    Item present, units and price within bounds, shop id mapped, shop among the
    forecast shops. Repeated rows stay repeated; month -1 stays.
    """
    valid = sales.filter(F.col("item_id").isNotNull() & units_ok(cfg) & price_ok(cfg))
    return restrict_to_scored_shops(valid, pairs, cfg)


def line_revenue(clean: DataFrame) -> DataFrame:
    """Revenue of each sales line: units times price."""
    return clean.select("date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day",
                        (F.col("item_cnt_day") * F.col("item_price")).alias("transaction"))


def check_daily_sales(sales: DataFrame, pairs: DataFrame,
                      cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Every daily sales row with the first rule it fails, or a null reason.

    Rules in order: null_item, bad_quantity, bad_price, unscored_shop. The
    original seven columns are kept unchanged (the shop id is not mapped).
    """
    shops = bounded_broadcast(scored_shop_ids(pairs, cfg).withColumn("_scored", F.lit(True))
                              .withColumnRenamed("shop_id", "_mapped_shop"),
                              cfg.broadcast_max_rows)
    checked = sales.withColumn("_mapped_shop", mapped_key("shop_id", cfg.shop_aliases))
    checked = checked.join(shops, "_mapped_shop", "left")
    reason = (F.when(F.col("item_id").isNull(), "null_item")
              .when(~F.coalesce(units_ok(cfg), F.lit(False)), "bad_quantity")
              .when(~F.coalesce(price_ok(cfg), F.lit(False)), "bad_price")
              .when(F.col("_scored").isNull(), "unscored_shop"))
    return checked.select(*SALES_COLUMNS, reason.alias("reason"))
