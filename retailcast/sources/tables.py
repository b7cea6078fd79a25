"""Schemas of the raw tables and readers/writers for Parquet and CSV.

Tables are read by column name, never by position, so a reordered file binds
correctly; only the declared columns are selected, so scans prune the rest.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import written_day

DAILY_SALES = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("date_block_num", T.LongType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("item_price", T.DoubleType()),
    T.StructField("item_cnt_day", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

ITEM_CATALOG = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_category_id", T.LongType()),
])

ITEM_CATEGORIES = T.StructType([
    T.StructField("item_category_id", T.LongType()),
    T.StructField("item_category_name", T.StringType()),
])

SHOPS = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("shop_name", T.StringType()),
])

FORECAST_PAIRS = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
])

SALES_FEED = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "daily_sales": DAILY_SALES,
    "item_catalog": ITEM_CATALOG,
    "item_categories": ITEM_CATEGORIES,
    "shops": SHOPS,
    "forecast_pairs": FORECAST_PAIRS,
    "sales_feed": SALES_FEED,
}

def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<data_dir>/<name>.parquet``."""
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    return conform(df, SCHEMAS[name])


@dataclass(frozen=True)
class RetailTables:
    """The five inputs of the feature job, plus the raw upload feed."""

    daily_sales: DataFrame
    item_catalog: DataFrame
    item_categories: DataFrame
    shops: DataFrame
    forecast_pairs: DataFrame


def read_tables(spark: SparkSession, data_dir: str) -> RetailTables:
    return RetailTables(*(read_table(spark, data_dir, n) for n in
                          ("daily_sales", "item_catalog", "item_categories", "shops",
                           "forecast_pairs")))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   date_format: str | None = None) -> DataFrame:
    """Read a CSV file with a header, binding columns by header name.

    The schema is reordered to the file's header before the read, and
    ``enforceSchema=False`` makes any remaining mismatch an error instead of a
    silent positional swap. Quoted fields may hold commas and doubled quotes.
    """
    header = (spark.read.option("header", False).option("encoding", "UTF-8")
              .csv(path).limit(1).collect())
    names = [str(v).strip().lstrip("﻿") for v in header[0]] if header else []
    by_name = {f.name: f for f in schema.fields}
    missing = [n for n in by_name if n not in names]
    if missing:
        raise ValueError(f"{path}: header lacks columns {missing}")
    ordered = T.StructType([by_name[n] if n in by_name
                            else T.StructField(n, T.StringType()) for n in names])
    reader = (spark.read.option("header", True).option("enforceSchema", False)
              .option("encoding", "UTF-8").option("escape", '"').option("multiLine", False)
              .schema(ordered))
    if date_format:
        reader = reader.option("dateFormat", date_format)
    return conform(reader.csv(path), schema)


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily sales from a CSV file with a header, in any column order. The date is parsed;
    a row whose date is no real day stays, without one."""
    columns = T.StructType([f for f in DAILY_SALES if f.name != "loaded_at"])
    return read_csv_table(spark, path, columns).withColumn("date", written_day("date"))


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write with a header and no row index; ordered output if asked."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
