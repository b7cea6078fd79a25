"""Data-quality and business reports over daily sales and the dimensions.

Each report pre-aggregates the fact rows on its finest key first (a partial,
map-side aggregation), so hot items and shops are summed before any shuffle,
and joins dimensions only to the compact aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ForecastConfig
from ..functions.calendar import month_index_of_date, written_day
from ..functions.numeric import clip
from ..session import materialize
from .cleaning import mapped_key, price_ok, remap_keys, units_ok
from .joins import bounded_broadcast

BUSINESS_COLUMNS = ["date", "date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day"]


def shop_month_revenue(clean: DataFrame) -> DataFrame:
    """Per (month, shop): units, revenue, sale lines and distinct items."""
    per_item = (clean.groupBy("date_block_num", "shop_id", "item_id")
                .agg(F.sum("item_cnt_day").alias("units"),
                     F.sum(F.col("item_cnt_day") * F.col("item_price")).alias("revenue"),
                     F.count(F.lit(1)).alias("lines")))
    return (per_item.groupBy("date_block_num", "shop_id")
            .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
                 F.sum("lines").cast("bigint").alias("lines"),
                 F.count(F.lit(1)).alias("items")))


def category_month_units(clean: DataFrame, catalog: DataFrame,
                         cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per (month, item category): units, revenue and distinct items; items
    missing from the catalogue form one null category per month."""
    per_item = (clean.groupBy("date_block_num", "item_id")
                .agg(F.sum("item_cnt_day").alias("units"),
                     F.sum(F.col("item_cnt_day") * F.col("item_price")).alias("revenue")))
    cats = bounded_broadcast(catalog.select("item_id", "item_category_id"), cfg.broadcast_max_rows)
    return (per_item.join(cats, "item_id", "left")
            .groupBy("date_block_num", "item_category_id")
            .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
                 F.count(F.lit(1)).alias("items")))


def top_items_per_month(clean: DataFrame, k: int = 10, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The k items with most units per month, ties broken by item id, with
    their share of the month's units.

    The rank filter lets Spark keep only the top k per month in each task
    before the shuffle (a window group limit), so a month never sits whole in
    one task. The units per item are written once, for ranks and totals.
    """
    per_item = materialize(clean.groupBy("date_block_num", "item_id").agg(
        F.sum("item_cnt_day").alias("units")), "item-months")
    w = Window.partitionBy("date_block_num").orderBy(F.desc("units"), F.asc("item_id"))
    top = per_item.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    totals = per_item.groupBy("date_block_num").agg(F.sum("units").alias("_total"))
    return (top.join(bounded_broadcast(totals, cfg.broadcast_max_rows), "date_block_num")
            .select("date_block_num", F.col("rank").cast("bigint").alias("rank"), "item_id",
                    "units", (F.col("units") / F.col("_total")).alias("share")))


def new_items_per_month(clean: DataFrame) -> DataFrame:
    """Per launch month: items making their first clean sale, their units in
    that month and the distinct shops they reached."""
    per_key = (clean.groupBy("item_id", "date_block_num", "shop_id")
               .agg(F.sum("item_cnt_day").alias("units")))
    first = F.min("date_block_num").over(Window.partitionBy("item_id"))
    launch = per_key.withColumn("_first", first).filter(F.col("date_block_num") == F.col("_first"))
    return (launch.groupBy("date_block_num")
            .agg(F.countDistinct("item_id").alias("new_items"),
                 F.sum("units").alias("launch_units"),
                 F.countDistinct("shop_id").alias("shops_reached")))


def shop_activity(sales: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per mapped shop (all shops, months >= 0): first and last month with
    valid sales, active months, idle months in between, units."""
    valid = (sales.filter(F.col("item_id").isNotNull() & units_ok(cfg) & price_ok(cfg)
                          & (F.col("date_block_num") >= 0))
             .withColumn("shop_id", mapped_key("shop_id", cfg.shop_aliases)))
    per_month = valid.groupBy("shop_id", "date_block_num").agg(F.sum("item_cnt_day").alias("u"))
    out = per_month.groupBy("shop_id").agg(F.min("date_block_num").alias("first_month"),
                                           F.max("date_block_num").alias("last_month"),
                                           F.count(F.lit(1)).alias("active_months"),
                                           F.sum("u").alias("units"))
    return out.select("shop_id", "first_month", "last_month", "active_months",
                      (F.col("last_month") - F.col("first_month") + 1 - F.col("active_months"))
                      .alias("idle_months"), "units")


def price_quantiles_by_category(sales: DataFrame, catalog: DataFrame,
                                cfg: ForecastConfig = DEFAULT,
                                sketch_size: int = 2048) -> DataFrame:
    """Approximate median and 95th percentile price per item category, over
    rows with valid units and a positive price (no upper bound, all shops).

    Prices are sketched per item, so the catalogue joins one row per item and
    a hot item is one sketch; the sketches of a category are then merged.
    """
    rows = sales.filter(F.col("item_id").isNotNull() & units_ok(cfg)
                        & (F.col("item_price") > cfg.price_low))
    per_item = rows.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"), F.max("item_price").alias("max_price"),
        F.kll_sketch_agg_double("item_price", sketch_size).alias("prices"))
    cats = bounded_broadcast(catalog.select("item_id", "item_category_id"), cfg.broadcast_max_rows)
    out = (per_item.join(cats, "item_id", "left").groupBy("item_category_id")
           .agg(F.sum("lines").alias("lines"), F.max("max_price").alias("max_price"),
                F.kll_merge_agg_double("prices", sketch_size).alias("prices")))
    return out.select("item_category_id", "lines",
                      F.kll_sketch_get_quantile_double("prices", F.lit(0.5)).alias("p50"),
                      F.kll_sketch_get_quantile_double("prices", F.lit(0.95)).alias("p95"), "max_price")


def approx_hot_items(sales: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Items holding at least ``min_share`` of all daily sales rows with an item.

    Counts are summed map-side before the shuffle, so even an item with a
    third of all rows costs one partial count per task; the counts are exact,
    which is within any approximation bound. The row total is one number
    computed first and used as a literal.
    """
    rows = sales.filter(F.col("item_id").isNotNull()).select("item_id")
    n = rows.count()
    counts = rows.groupBy("item_id").agg(F.count(F.lit(1)).cast("double").alias("rows_est"))
    share = F.col("rows_est") / F.lit(float(max(n, 1)))
    return counts.select("item_id", "rows_est", share.alias("share_est")).filter(
        F.col("share_est") >= min_share)


def duplicate_sales_report(sales: DataFrame) -> DataFrame:
    """Groups of identical business columns (null equals null) with more than
    one row: copies, distinct loads and first/last load time."""
    out = (sales.groupBy(*BUSINESS_COLUMNS)
           .agg(F.count(F.lit(1)).alias("copies"),
                F.countDistinct("loaded_at").alias("loads"),
                F.min("loaded_at").alias("first_loaded_at"),
                F.max("loaded_at").alias("last_loaded_at")))
    return out.filter(F.col("copies") > 1)


def _orphans(name: str, refs: DataFrame, key: str, dim: DataFrame, dim_key: str,
             cfg: ForecastConfig) -> DataFrame:
    """Referring rows and distinct ids of ``refs.key`` absent from ``dim``."""
    per_key = (refs.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k"))
               .agg(F.count(F.lit(1)).alias("_n")))
    keys = bounded_broadcast(dim.select(F.col(dim_key).alias("_k")).distinct(),
                             cfg.broadcast_max_rows)
    missing = per_key.join(keys, "_k", "left_anti")
    return missing.agg(F.lit(name).alias("check"),
                       F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                       F.count(F.lit(1)).alias("distinct_keys"))


def orphan_keys_report(sales: DataFrame, pairs: DataFrame, catalog: DataFrame,
                       categories: DataFrame, shops: DataFrame,
                       cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Five checks of raw ids against their dimension tables."""
    parts = [
        _orphans("sales_item", sales, "item_id", catalog, "item_id", cfg),
        _orphans("pair_item", pairs, "item_id", catalog, "item_id", cfg),
        _orphans("item_category", catalog, "item_category_id", categories,
                 "item_category_id", cfg),
        _orphans("sales_shop", sales, "shop_id", shops, "shop_id", cfg),
        _orphans("pair_shop", pairs, "shop_id", shops, "shop_id", cfg),
    ]
    return reduce(DataFrame.unionByName, parts)


def parse_sale_dates(sales: DataFrame, pattern: str = "dd.MM.yyyy",
                     cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per distinct date text: the parsed day (explicit pattern; null if not a
    real day in that form), its month index, rows, and rows whose stated month
    differs or whose date does not parse."""
    per_text = sales.groupBy("date", "date_block_num").agg(F.count(F.lit(1)).alias("_n"))
    parsed = per_text.withColumn("sale_date", written_day("date", pattern)).withColumn(
        "month_index", month_index_of_date("sale_date", cfg.base_year))
    bad = F.col("sale_date").isNull() | (F.col("date_block_num") != F.col("month_index")) \
        | F.col("date_block_num").isNull()
    return (parsed.groupBy("date")
            .agg(F.first("sale_date").alias("sale_date"), F.first("month_index").alias("month_index"),
                 F.sum("_n").cast("bigint").alias("rows"),
                 F.sum(F.when(bad, F.col("_n")).otherwise(0)).cast("bigint")
                 .alias("mismatched_rows")))


def scored_items_never_sold(sales: DataFrame, pairs: DataFrame, clean: DataFrame,
                            catalog: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Items with pairs to forecast but no clean sale in any forecast shop:
    their pairs, their raw sales rows of any kind and catalogue membership."""
    pair_items = pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("pairs"))
    sold = clean.select("item_id").distinct()
    never = pair_items.join(sold, "item_id", "left_anti")
    raw = (sales.filter(F.col("item_id").isNotNull()).groupBy("item_id")
           .agg(F.count(F.lit(1)).alias("raw_rows")))
    in_cat = catalog.select("item_id").distinct().withColumn("in_catalog", F.lit(True))
    return (never.join(raw, "item_id", "left")
            .join(bounded_broadcast(in_cat, cfg.broadcast_max_rows), "item_id", "left")
            .select("item_id", "pairs", F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")))


def pair_history(monthly: DataFrame, pairs: DataFrame, cfg: ForecastConfig = DEFAULT,
                 recent_months: int = 3) -> DataFrame:
    """Per distinct mapped pair to forecast: months with clean sales, total
    units, first and last month sold, and the mean monthly units over the
    last ``recent_months`` history months (zero months included).

    The pairs join the compact monthly aggregate, not the sales lines; pairs
    that never sold keep a row with zeros and null months.
    """
    from .panel import horizon_pairs
    last = cfg.horizon - 1
    history = monthly.filter(F.col(cfg.period) >= 0).select(cfg.shop, cfg.item, cfg.period,
                                                            "item_cnt")
    per_pair = (history.groupBy(cfg.shop, cfg.item)
                .agg(F.count(F.lit(1)).alias("months_sold"),
                     F.sum("item_cnt").alias("units"),
                     F.min(cfg.period).alias("first_month"),
                     F.max(cfg.period).alias("last_month"),
                     F.sum(F.when(F.col(cfg.period) > last - recent_months, F.col("item_cnt"))
                           .otherwise(0.0)).alias("_recent")))
    out = horizon_pairs(pairs, cfg).join(per_pair, [cfg.shop, cfg.item], "left")
    return out.select(cfg.shop, cfg.item,
                      F.coalesce("months_sold", F.lit(0)).cast("bigint").alias("months_sold"),
                      F.coalesce("units", F.lit(0.0)).alias("units"),
                      "first_month", "last_month",
                      (F.coalesce("_recent", F.lit(0.0)) / F.lit(float(recent_months)))
                      .alias("recent_mean_units"))


def seasonality_by_category(clean: DataFrame, catalog: DataFrame,
                            cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Seasonal profile of units per item category and calendar month (0-11).

    units sums the clean units of the category's sales in history months
    (index >= 0) with that calendar month; periods counts the history months
    with clean sales that fall in that calendar month; mean_units = units /
    periods; seasonal_index divides it by the category's mean over its
    calendar months. Items missing from the catalogue form a null category.
    Sales are summed per (month, item) before the catalogue join.
    """
    from ..functions.calendar import period_month
    history = clean.filter(F.col(cfg.period) >= 0)
    per_item = history.groupBy(cfg.period, cfg.item).agg(F.sum("item_cnt_day").alias("units"))
    cats = bounded_broadcast(catalog.select(cfg.item, "item_category_id"), cfg.broadcast_max_rows)
    per_cat = (per_item.join(cats, cfg.item, "left")
               .withColumn("month", period_month(cfg.period))
               .groupBy("item_category_id", "month").agg(F.sum("units").alias("units")))
    periods = (per_item.select(cfg.period).distinct()
               .groupBy(period_month(cfg.period).alias("month"))
               .agg(F.count(F.lit(1)).alias("periods")))
    out = per_cat.join(F.broadcast(periods), "month").withColumn(
        "mean_units", F.col("units") / F.col("periods"))
    # At most twelve rows per category.
    level = F.avg("mean_units").over(Window.partitionBy("item_category_id"))
    return out.select("item_category_id", "month", "units", "periods", "mean_units",
                      F.coalesce(F.try_divide(F.col("mean_units"), level), F.lit(0.0))
                      .alias("seasonal_index"))


def shop_alias_overlap(sales: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Months in which a duplicate shop id and the shop it maps to both have
    sales lines (raw rows, any values), with each side's line count.

    Lines are counted per (month, shop) first; only the alias shops are kept,
    so the join is between two tiny per-month tables.
    """
    olds = [old for old, _ in cfg.shop_aliases]
    news = [new for _, new in cfg.shop_aliases]
    counts = (sales.filter(F.col("shop_id").isin(olds + news))
              .groupBy("date_block_num", "shop_id").agg(F.count(F.lit(1)).alias("lines")))
    old = counts.filter(F.col("shop_id").isin(olds)).select(
        "date_block_num", F.col("shop_id").alias("alias_shop_id"),
        mapped_key("shop_id", cfg.shop_aliases).alias("shop_id"),
        F.col("lines").alias("alias_lines"))
    new = counts.filter(F.col("shop_id").isin(news)).select(
        "date_block_num", "shop_id", F.col("lines").alias("shop_lines"))
    return old.join(new, ["date_block_num", "shop_id"]).select(
        "alias_shop_id", "shop_id", "date_block_num", "alias_lines", "shop_lines")


def item_price_outliers(sales: DataFrame, factor: float = 3.0, cfg: ForecastConfig = DEFAULT,
                        accuracy: int = 10000) -> DataFrame:
    """Items with lines priced above ``factor`` times the item's median price.

    Rows: item present, valid units, price above 0 (no upper bound, all
    shops). The per-item median is approximate (quantile sketches merged
    partially before the shuffle); the medians are written once and joined
    to the lines per item and price, by broadcast while they fit, else by a
    shuffle join. One row per item with at least one such line: its lines,
    median price, outlier lines and highest price.
    """
    rows = sales.filter(F.col("item_id").isNotNull() & units_ok(cfg)
                        & (F.col("item_price") > cfg.price_low)).select("item_id", "item_price")
    medians = materialize(rows.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("item_price", 0.5, accuracy).alias("median_price"),
        F.max("item_price").alias("max_price")), "item-medians")
    side = bounded_broadcast(medians, cfg.broadcast_max_rows)
    per_price = rows.groupBy("item_id", "item_price").agg(F.count(F.lit(1)).alias("n"))
    flagged = (per_price.join(side.select("item_id", "median_price"), "item_id")
               .filter(F.col("item_price") > F.col("median_price") * factor)
               .groupBy("item_id").agg(F.sum("n").alias("outlier_lines")))
    return (medians.join(flagged, "item_id")
            .select("item_id", "lines", "median_price", "outlier_lines", "max_price"))


def launch_forecast(clean: DataFrame, pairs: DataFrame, catalog: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Expected units of the first month for pairs whose item has never sold, from earlier
    launches in the item's category.

    A launch counts every shop that sold anything in the item's first month, with 0 units
    where the item did not sell. Months before the first with full lags are no launches: the
    data may simply begin there. Launches are summed up per category and shop, so the zero
    rows are counted and never made.
    """
    p, shop, item = cfg.keys
    monthly = clean.groupBy(*cfg.keys).agg(F.sum("item_cnt_day").alias("units"))
    first = monthly.groupBy(item).agg(F.min(p).alias(p))
    categories = catalog.select(item, "item_category_id").dropDuplicates([item])
    launched = first.where(F.col(p) >= cfg.warmup).join(categories, item).where("item_category_id is not null")
    sold = monthly.join(launched, [p, item]).groupBy("item_category_id", shop).agg(
        F.sum(clip("units", cfg.clip_low, cfg.clip_high)).alias("units"))
    launches = launched.groupBy("item_category_id", p).agg(F.count("*").alias("launches"))
    rows = launches.join(monthly.select(p, shop).distinct(), p).groupBy("item_category_id", shop).agg(F.sum("launches").alias("rows"))
    by_shop = rows.join(sold, ["item_category_id", shop], "left").select(
        "item_category_id", shop, "rows", F.coalesce("units", F.lit(0.0)).alias("units"))
    by_category = by_shop.groupBy("item_category_id").agg((F.sum("units") / F.sum("rows")).alias("category_mean")).join(
        launches.groupBy("item_category_id").agg(F.sum("launches").alias("launches")), "item_category_id")
    wanted = remap_keys(pairs.select(shop, item), cfg).distinct().join(first.select(item), item, "left_anti").join(categories, item, "left")
    return wanted.join(by_category, "item_category_id", "left").join(
        by_shop.select("item_category_id", shop, (F.col("units") / F.col("rows")).alias("shop_mean")), ["item_category_id", shop], "left").select(
        shop, item, "item_category_id", F.coalesce("launches", F.lit(0)).alias("launches"), "category_mean", "shop_mean")
