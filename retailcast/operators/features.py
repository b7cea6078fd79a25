"""Feature engineering on the monthly panel: attributes, group means, row-based
lags, clipping and trends.

Order matters and is kept: group means use unclipped units and include the
zero rows; lags are taken next; then the `_cnt` columns are clipped; trends
use the clipped lags; the warm-up months go last.

Scale notes. Every window is partitioned by keys whose groups are small: a
(shop, item) series has at most one row per month, and a (month, item) group at
most one row per active shop. The (month, shop, category) mean can have large
groups (a big category), so it is computed as a partial aggregate whose size is
bounded by months x shops x categories and joined back by broadcast after a
size check, instead of as a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ForecastConfig
from ..functions.calendar import period_month, period_year
from ..functions.numeric import clip, row_mean, safe_ratio
from ..session import materialize
from .joins import bounded_broadcast, fits_broadcast

LAGGED = ["item_cnt", "transaction_nb", "mean_price", "item_cnt_mean_city",
          "item_cnt_mean_item", "item_cnt_mean_shop_cat"]

DIMENSION_CODES = ["shop_category", "shop_city", "item_category_id", "subtype_code",
                   "type_code"]


def lag_names(col: str, lags: tuple[int, ...]) -> list[str]:
    return [f"{col}_lag{n}" for n in lags]


def feature_columns(cfg: ForecastConfig = DEFAULT) -> list[str]:
    """The feature table's columns, in output order."""
    lag_cols = [name for col in LAGGED for name in lag_names(col, cfg.lags)]
    return (cfg.keys + ["item_cnt"] + DIMENSION_CODES
            + ["year", "month", "new_item", "since_first_sale"]
            + lag_cols + ["item_cnt_trend", "trend1", "trend2"])


def calendar_fields(df: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Add year and 0-based month of year, from the month index alone."""
    return df.withColumns({"year": period_year(cfg.period, cfg.base_year),
                           "month": period_month(cfg.period)})


def item_age(df: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Add new_item (first sale in this month; false if unknown) and
    since_first_sale (months since the first sale; null if unknown)."""
    p = F.col(cfg.period)
    first = F.col("first_sale_date")
    return df.withColumns({
        "new_item": F.coalesce(first == p, F.lit(False)),
        "since_first_sale": (p - first).cast("bigint"),
    })


def enrich(panel: DataFrame, shop_dim: DataFrame, items: DataFrame, category_dim: DataFrame,
           cfg: ForecastConfig = DEFAULT, bounds: tuple | None = None) -> DataFrame:
    """Join shop codes, item category and first sale, and category codes; add
    calendar fields and item age. A key missing from a dimension keeps its row
    with null attributes.

    ``items`` is (item_id, item_category_id, first_sale_date). The shop and
    category dimensions are small and are broadcast after a size check; the
    item side grows with the catalogue and is broadcast only while it is small.
    ``bounds`` optionally gives the (shops, catalogue, categories) tables that
    the three sides have one row per, so their sizes are checked cheaply.
    """
    shops_b, items_b, cats_b = bounds or (None, None, None)
    out = panel.join(bounded_broadcast(shop_dim, cfg.broadcast_max_rows, shops_b), cfg.shop, "left")
    out = out.join(bounded_broadcast(items, cfg.broadcast_max_rows, items_b), cfg.item, "left")
    out = out.join(bounded_broadcast(category_dim, cfg.broadcast_max_rows, cats_b),
                   "item_category_id", "left")
    return item_age(calendar_fields(out, cfg), cfg)


def _mean_over(col: str, keys: list[str]) -> Column:
    """Mean of col over the rows sharing keys; null if any key is null."""
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else (not_null & cond)
    return F.when(not_null, F.avg(col).over(Window.partitionBy(*keys)))


def attach_group_mean(df: DataFrame, keys: list[str], name: str, col: str = "item_cnt",
                      max_rows: int | None = None) -> DataFrame:
    """Add ``name``: the mean of ``col`` over rows with equal ``keys``; the row
    count is unchanged, and a row with a null key gets a null mean.

    Without ``max_rows`` a window computes the means in place (for keys whose
    groups are small). With ``max_rows`` the means are aggregated partially
    before any shuffle, written once, and joined back: by broadcast if there
    are at most ``max_rows`` groups, else by a shuffle join whose skewed
    partitions adaptive execution splits.
    """
    if max_rows is None:
        return df.withColumn(name, _mean_over(col, keys))
    valid = None
    for k in keys:
        cond = F.col(k).isNotNull()
        valid = cond if valid is None else (valid & cond)
    means = materialize(df.filter(valid).groupBy(*keys).agg(F.avg(col).alias(name)),
                        "group-means")
    side = F.broadcast(means) if fits_broadcast(means, max_rows) else means
    return df.join(side, keys, "left")


def mean_by_shop_category(df: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """item_cnt_mean_shop_cat: mean units per month, shop and item category."""
    return attach_group_mean(df, [cfg.period, "item_category_id", cfg.shop],
                             "item_cnt_mean_shop_cat", max_rows=cfg.broadcast_max_rows)


def mean_by_item(df: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """item_cnt_mean_item: mean units per month and item over the active shops."""
    return attach_group_mean(df, [cfg.period, cfg.item], "item_cnt_mean_item")


def mean_by_item_city(df: DataFrame, city: str = "shop_city",
                      cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """item_cnt_mean_city: mean units per month, item and shop city."""
    return attach_group_mean(df, [cfg.period, cfg.item, city], "item_cnt_mean_city")


def add_lags(df: DataFrame, cols: list[str], cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Add ``{col}_lag{n}``: the value n rows earlier in the (shop, item) series
    in month order, or 0 if there is none or it is null.

    Lags count rows, not months: a month where the pair has no row is skipped.
    All lags share one window, so the panel is shuffled and sorted once.
    """
    w = Window.partitionBy(cfg.shop, cfg.item).orderBy(cfg.period)
    exprs = {}
    for col in cols:
        zero = F.lit(0).cast(df.schema[col].dataType)
        for n in cfg.lags:
            exprs[f"{col}_lag{n}"] = F.coalesce(F.lag(col, n).over(w), zero)
    return df.withColumns(exprs)


def clip_counts(df: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Clamp every column whose name contains the clip pattern; null stays null."""
    cols = [c for c in df.columns if cfg.clip_pattern in c]
    return df.withColumns({c: clip(c, cfg.clip_low, cfg.clip_high) for c in cols})


def add_trends(df: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """item_cnt_trend (mean of the unit lags), trend1 = lag1 / lag2 and
    trend2 = lag2 / lag3, with 0 where a divisor is 0."""
    l1, l2, l3 = lag_names("item_cnt", cfg.lags)[:3]
    return df.withColumns({"item_cnt_trend": row_mean([l1, l2, l3]),
                           "trend1": safe_ratio(l1, l2),
                           "trend2": safe_ratio(l2, l3)})


def drop_warmup(df: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Keep months from the largest lag on; earlier months only warm the lags up."""
    return df.filter(F.col(cfg.period) >= cfg.warmup)


def finish_features(df: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Drop the same-month measures and helper columns; fix the column order."""
    return df.select(*feature_columns(cfg))


def panel_with_means(enriched: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Add the three group means to the enriched panel (unclipped, zero rows included).

    The panel is hash-partitioned by item once: that placement already groups
    every (month, item), (month, item, city) and (shop, item) key, so the two
    item means and all lags run without another shuffle. A partition holds
    whole items, at most months x shops rows each. The number of partitions follows
    the rows, not their compressed size, so that a task sorts them in memory. One
    order serves both item means.
    """
    out = mean_by_shop_category(enriched, cfg).repartition(row_partitions(enriched, cfg), cfg.item)
    out = mean_by_item(out.sortWithinPartitions(cfg.period, cfg.item, "shop_city"), cfg)
    return mean_by_item_city(out, "shop_city", cfg)


def row_partitions(rows: DataFrame, cfg: ForecastConfig = DEFAULT) -> int:
    """Partitions of at most about ``cfg.partition_rows`` rows, but no fewer than the session's."""
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-rows.count() // cfg.partition_rows))


def features_from_panel(with_means: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Lags, clipping, trends and the warm-up trim of a panel with means."""
    return features_from_lags(add_lags(with_means, LAGGED, cfg), cfg)


def features_from_lags(lagged: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Clipping, trends and the warm-up trim of a panel with means and lags."""
    out = clip_counts(lagged, cfg)
    out = add_trends(out, cfg)
    return finish_features(drop_warmup(out, cfg), cfg)


def feature_rows(enriched: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Enriched panel with horizon -> the feature table (months >= warm-up)."""
    return features_from_panel(panel_with_means(enriched, cfg), cfg)
