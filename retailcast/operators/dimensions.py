"""Shop and category dimensions: name tokens, rare-label bucketing and codes.

Label counts and codes come from all dimension rows, duplicate shops
included, and are fixed before any join to the panel. The dimensions are small
(one row per shop or category), so ranking a label set in one partition per
attribute is cheap and bounded by the dimension, not by the sales.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ForecastConfig
from ..functions.text import correct_values, first_token, second_token, subtype_token


def shop_tokens(shops: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """City (first word, with exact corrections) and format (second word) per shop."""
    return shops.select(
        "shop_id",
        correct_values(first_token("shop_name"), cfg.city_corrections).alias("city"),
        second_token("shop_name").alias("shop_category"))


def category_tokens(categories: DataFrame) -> DataFrame:
    """Type (first word) and subtype (second word, else the first) per category."""
    return categories.select("item_category_id",
                             first_token("item_category_name").alias("type"),
                             subtype_token("item_category_name").alias("subtype"))


def _labelled(shops: DataFrame, categories: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """(attribute, id, label) for the two bucketed attributes."""
    s = shop_tokens(shops, cfg).select(F.lit("shop_category").alias("attribute"),
                                       F.col("shop_id").alias("id"),
                                       F.col("shop_category").alias("label"))
    c = category_tokens(categories).select(F.lit("item_type").alias("attribute"),
                                           F.col("item_category_id").alias("id"),
                                           F.col("type").alias("label"))
    return s.unionByName(c)


def value_counts(labelled: DataFrame) -> DataFrame:
    """Rows per (attribute, label), ignoring null labels."""
    return (labelled.filter(F.col("label").isNotNull())
            .groupBy("attribute", "label").agg(F.count(F.lit(1)).alias("n")))


def label_counts(shops: DataFrame, categories: DataFrame,
                 cfg: ForecastConfig = DEFAULT) -> DataFrame:
    return value_counts(_labelled(shops, categories, cfg))


def frequent_values(counts: DataFrame, min_count: int) -> DataFrame:
    """Labels carried by at least ``min_count`` rows (a HAVING filter)."""
    return counts.filter(F.col("n") >= min_count)


def frequent_labels(shops: DataFrame, categories: DataFrame,
                    cfg: ForecastConfig = DEFAULT) -> DataFrame:
    return frequent_values(label_counts(shops, categories, cfg), cfg.min_label_count)


def bucket_rare(labelled: DataFrame, min_count: int, default: str,
                part: list[str] | None = None) -> DataFrame:
    """Add ``bucketed``: the label if at least ``min_count`` rows of its group
    carry it, else ``default`` (also for a null label)."""
    part = part or ["attribute"]
    w = Window.partitionBy(*part, "label")
    n = F.when(F.col("label").isNotNull(), F.count(F.lit(1)).over(w))
    return labelled.withColumn(
        "bucketed", F.when(n >= min_count, F.col("label")).otherwise(F.lit(default)))


def bucket_rare_labels(shops: DataFrame, categories: DataFrame,
                       cfg: ForecastConfig = DEFAULT) -> DataFrame:
    return bucket_rare(_labelled(shops, categories, cfg), cfg.min_label_count, cfg.other_label)


def label_encode(labels: DataFrame, part: list[str] | None = None) -> DataFrame:
    """(attribute, label) -> code: 0..k-1 over the distinct non-null labels of
    each attribute, in ascending code-point order."""
    part = part or ["attribute"]
    distinct = labels.select(*part, "label").filter(F.col("label").isNotNull()).distinct()
    w = Window.partitionBy(*part).orderBy("label")
    return distinct.withColumn("code", (F.dense_rank().over(w) - 1).cast("bigint"))


def dimension_labels(shops: DataFrame, categories: DataFrame,
                     cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """(attribute, id, label) for the four coded attributes, after bucketing."""
    st = shop_tokens(shops, cfg)
    ct = category_tokens(categories)
    bucketed = bucket_rare(_labelled(shops, categories, cfg), cfg.min_label_count,
                           cfg.other_label)
    parts = [
        st.select(F.lit("shop_city").alias("attribute"), F.col("shop_id").alias("id"),
                  F.col("city").alias("label")),
        bucketed.select("attribute", "id", F.col("bucketed").alias("label")),
        ct.select(F.lit("item_subtype").alias("attribute"), F.col("item_category_id").alias("id"),
                  F.col("subtype").alias("label")),
    ]
    return reduce(DataFrame.unionByName, parts)


def label_codes(shops: DataFrame, categories: DataFrame,
                cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Codes of the four attributes: shop_city, shop_category, item_type, item_subtype."""
    return label_encode(dimension_labels(shops, categories, cfg))


def shop_dimension(shops: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """shop_id -> (shop_category, shop_city) codes."""
    st = shop_tokens(shops, cfg)
    bucketed = bucket_rare(st.select(F.lit("shop_category").alias("attribute"),
                                     F.col("shop_id").alias("id"),
                                     F.col("shop_category").alias("label")),
                           cfg.min_label_count, cfg.other_label)
    labels = bucketed.select("attribute", "id", F.col("bucketed").alias("label")).unionByName(
        st.select(F.lit("shop_city").alias("attribute"), F.col("shop_id").alias("id"),
                  F.col("city").alias("label")))
    coded = labels.join(label_encode(labels), ["attribute", "label"], "left")
    return (coded.groupBy(F.col("id").alias("shop_id"))
            .agg(F.max(F.when(F.col("attribute") == "shop_category", F.col("code")))
                 .alias("shop_category"),
                 F.max(F.when(F.col("attribute") == "shop_city", F.col("code")))
                 .alias("shop_city")))


def category_dimension(categories: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """item_category_id -> (subtype_code, type_code)."""
    ct = category_tokens(categories)
    bucketed = bucket_rare(ct.select(F.lit("item_type").alias("attribute"),
                                     F.col("item_category_id").alias("id"),
                                     F.col("type").alias("label")),
                           cfg.min_label_count, cfg.other_label)
    labels = bucketed.select("attribute", "id", F.col("bucketed").alias("label")).unionByName(
        ct.select(F.lit("item_subtype").alias("attribute"), F.col("item_category_id").alias("id"),
                  F.col("subtype").alias("label")))
    coded = labels.join(label_encode(labels), ["attribute", "label"], "left")
    return (coded.groupBy(F.col("id").alias("item_category_id"))
            .agg(F.max(F.when(F.col("attribute") == "item_subtype", F.col("code")))
                 .alias("subtype_code"),
                 F.max(F.when(F.col("attribute") == "item_type", F.col("code")))
                 .alias("type_code")))
