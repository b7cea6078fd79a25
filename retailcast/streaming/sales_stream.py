"""Streaming maintenance of sales tables while daily sales arrive.

Each job is a Structured Streaming aggregation: its running totals live in the
state store, and progress and state are checkpointed, so a restart after a
stop resumes from the last committed micro-batch and neither loses nor
double-counts rows. No watermark drops late rows: a row for an old month
still updates that month.

Each micro-batch's updated rows are absolute totals (update output mode), so
writing them into the stored table is idempotent: a replayed batch writes the
same values. The stored table is partitioned by month and only the months of
updated keys are rewritten (dynamic partition overwrite from a staging
folder). State grows with the number of keys; on a cluster use the RocksDB
state store provider so it spills to local disk and checkpoints incrementally.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT, ForecastConfig
from ..functions.calendar import period_start
from ..operators import cleaning
from ..sources.tables import DAILY_SALES


def read_sales_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Daily sales Parquet files arriving in ``source_dir``, as a stream."""
    return (spark.readStream.schema(DAILY_SALES).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _upsert(spark: SparkSession, updates: DataFrame, table_dir: str, keys: list[str],
            partition: str, staging_root: str) -> None:
    """Replace the rows of ``keys`` in the partitions touched by ``updates``."""
    updates = updates.persist()
    try:
        # One row per touched partition (a month or an item bucket): tiny.
        parts = updates.select(partition).distinct()
        try:
            stored = spark.read.parquet(table_dir)
            stored = stored.withColumn(partition, F.col(partition).cast(updates.schema[partition].dataType))
            kept = (stored.join(F.broadcast(parts), partition, "left_semi")
                    .join(updates.select(*keys), keys, "left_anti")
                    .select(*updates.columns))
            rows = kept.unionByName(updates)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            rows = updates
        staging = f"{staging_root}/staging-{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy(partition).parquet(staging)
        staged = spark.read.parquet(staging)
        staged = staged.withColumn(partition, F.col(partition).cast(updates.schema[partition].dataType))
        (staged.select(*updates.columns).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(table_dir))
    finally:
        updates.unpersist()


def _start(spark: SparkSession, agg: DataFrame, table_dir: str, checkpoint_dir: str,
           keys: list[str], partition: str, staging_root: str,
           available_now: bool) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _upsert(spark, batch, table_dir, keys, partition, staging_root)

    writer = (agg.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def monthly_sales_stream(spark: SparkSession, sales: DataFrame, pairs: DataFrame,
                         table_dir: str, checkpoint_dir: str, staging_root: str,
                         cfg: ForecastConfig = DEFAULT, available_now: bool = True) -> StreamingQuery:
    """Keep (month, shop, item) clean sales totals up to date in ``table_dir``.

    ``pairs`` is static; its mapped shop set is broadcast after a size check.
    """
    clean = cleaning.clean_sales(sales, pairs, cfg)
    agg = (clean.groupBy(*cfg.keys)
           .agg(F.sum("item_cnt_day").alias("item_cnt"),
                F.count(F.lit(1)).alias("transaction_nb"),
                F.sum(F.col("item_cnt_day") * F.col("item_price")).alias("transaction"),
                F.avg("item_price").alias("mean_price")))
    return _start(spark, agg, table_dir, checkpoint_dir, cfg.keys, cfg.period, staging_root,
                  available_now)


def late_rows_stream(spark: SparkSession, sales: DataFrame, table_dir: str, checkpoint_dir: str,
                     staging_root: str, grace_days: int = 7, cfg: ForecastConfig = DEFAULT,
                     available_now: bool = True) -> StreamingQuery:
    """Per month: rows, rows loaded after the month closed plus a grace
    period, and the largest whole-day delay after the close among late rows."""
    close = period_start(F.col(cfg.period) + 1, cfg.base_year)
    late = F.col("loaded_at") >= F.timestamp_add("DAY", F.lit(grace_days), close)
    delay = F.timestamp_diff("DAY", close, F.col("loaded_at"))
    agg = (sales.select(cfg.period, late.alias("_late"), delay.alias("_delay"))
           .groupBy(cfg.period)
           .agg(F.count(F.lit(1)).alias("rows"),
                F.sum(F.when(F.col("_late"), 1).otherwise(0)).cast("bigint").alias("late_rows"),
                F.max(F.when(F.col("_late"), F.col("_delay"))).cast("bigint")
                .alias("max_delay_days")))
    return _start(spark, agg, table_dir, checkpoint_dir, [cfg.period], cfg.period, staging_root,
                  available_now)


def item_first_sale_stream(spark: SparkSession, sales: DataFrame, pairs: DataFrame,
                           table_dir: str, checkpoint_dir: str, staging_root: str,
                           buckets: int = 16, cfg: ForecastConfig = DEFAULT,
                           available_now: bool = True) -> StreamingQuery:
    """Each item's first month of clean sales and first load time; a late row
    with an earlier month lowers the stored value. The table is partitioned by
    a hash bucket of the item, so a batch rewrites only the buckets it touched."""
    clean = cleaning.clean_sales(sales, pairs, cfg)
    agg = (clean.groupBy(cfg.item)
           .agg(F.min(cfg.period).alias("first_sale_date"),
                F.min("loaded_at").alias("first_seen_at"))
           .withColumn("bucket", F.pmod(F.xxhash64(cfg.item), F.lit(buckets))))
    return _start(spark, agg, table_dir, checkpoint_dir, [cfg.item], "bucket", staging_root,
                  available_now)


def read_monthly_totals(spark: SparkSession, table_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    df = spark.read.parquet(table_dir)
    return df.select(F.col(cfg.period).cast("bigint").alias(cfg.period), cfg.shop, cfg.item,
                     "item_cnt", "transaction_nb", "transaction", "mean_price")


def read_late_rows(spark: SparkSession, table_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    df = spark.read.parquet(table_dir)
    return df.select(F.col(cfg.period).cast("bigint").alias(cfg.period), "rows", "late_rows",
                     "max_delay_days")


def read_item_first_sale(spark: SparkSession, table_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    return spark.read.parquet(table_dir).select(cfg.item, "first_sale_date", "first_seen_at")


__all__ = ["read_sales_stream", "monthly_sales_stream", "late_rows_stream",
           "item_first_sale_stream", "read_monthly_totals", "read_late_rows",
           "read_item_first_sale"]
