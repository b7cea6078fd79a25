"""Ingestion of the raw sales upload feed: CSV text lines of uploaded files.

A delivery is all lines with one (file_name, received_at); only the latest
delivery of each file name counts. Line 1 of a delivery is its header, which
names the six sale columns in any order and binds fields by name. Every other
non-blank line is parsed into a typed sale row or rejected with the first rule
it breaks.

The parse is pure column expressions (split, transform, regex checks, try
casts) and runs inside whole-stage code generation. The per-delivery tables
(latest delivery, header positions) have one row per delivery, far fewer rows
than the feed has lines; they are joined by broadcast after a size check.

:func:`ingest_feed` writes parsed rows, rejected lines, the processed
deliveries and the delivery report into a table folder under a run id, and
commits the run by writing its commit row last. Readers see only committed
runs, so a failed run leaves nothing visible, and a rerun skips deliveries that
a committed run already processed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ForecastConfig
from ..operators.joins import bounded_broadcast
from ..session import materialize

SALE_COLUMNS = ["date", "date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day"]
ID_COLUMNS = ["date_block_num", "shop_id", "item_id"]
MEASURE_COLUMNS = ["item_price", "item_cnt_day"]
DELIVERY = ["file_name", "received_at"]

DATE_TEXT = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

def strip_line_end(c: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(c, r"\r\z", "")


def header_names(line: Column) -> Column:
    """Lower-cased, trimmed header names, without a leading byte-order mark."""
    text = strip_line_end(F.regexp_replace(line, r"^\x{FEFF}", ""))
    return F.transform(F.split(text, ",", -1), lambda x: F.lower(F.trim(x)))


def _unquote(x: Column) -> Column:
    t = F.trim(x)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    return F.when(quoted, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t)


def data_fields(line: Column) -> Column:
    """Fields of a data line: split on commas, trimmed, one pair of enclosing
    double quotes removed."""
    return F.transform(F.split(strip_line_end(line), ",", -1), _unquote)


def latest_deliveries(feed: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Lines of the latest delivery of each file name."""
    latest = feed.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return feed.join(bounded_broadcast(latest, cfg.broadcast_max_rows), DELIVERY, "left_semi")


def delivery_headers(lines: DataFrame) -> DataFrame:
    """Per delivery: whether its header names exactly the six sale columns,
    and the 1-based field position of each column."""
    names = header_names(F.col("line"))
    expected = F.array(*[F.lit(c) for c in sorted(SALE_COLUMNS)])
    ok = (F.size(names) == len(SALE_COLUMNS)) & (F.array_sort(names) == expected)
    cols = {"header_ok": ok}
    for c in SALE_COLUMNS:
        cols[f"_pos_{c}"] = F.array_position(names, c).cast("int")
    return lines.filter(F.col("line_no") == 1).select(*DELIVERY, *[v.alias(k) for k, v in cols.items()])


def _field(c: str) -> Column:
    return F.get(F.col("_fields"), F.col(f"_pos_{c}") - 1)


def classify_lines(lines: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Every data line (line_no > 1) of the given deliveries with its parsed
    values and ``reason``: null if valid, else the first broken rule of
    bad_header, field_count, empty_value, bad_date, bad_number. Blank lines
    under a good header are skipped."""
    headers = bounded_broadcast(delivery_headers(lines), cfg.broadcast_max_rows)
    data = (lines.filter(F.col("line_no") > 1)
            .join(headers, DELIVERY, "left")
            .withColumn("_text", strip_line_end(F.col("line")))
            .withColumn("_fields", data_fields(F.col("line"))))
    header_ok = F.coalesce(F.col("header_ok"), F.lit(False))
    data = data.filter(~header_ok | (F.col("_text") != ""))
    date_text = _field("date")
    ids_ok = None
    for c in ID_COLUMNS:
        ok = _field(c).rlike(INTEGER_TEXT) & _field(c).try_cast("bigint").isNotNull()
        ids_ok = ok if ids_ok is None else ids_ok & ok
    nums_ok = None
    for c in MEASURE_COLUMNS:
        ok = _field(c).rlike(DECIMAL_TEXT) & _field(c).try_cast("double").isNotNull()
        nums_ok = ok if nums_ok is None else nums_ok & ok
    day = F.when(date_text.rlike(DATE_TEXT), F.try_to_date(date_text, "dd.MM.yyyy"))
    reason = (F.when(~header_ok, "bad_header")
              .when(F.size("_fields") != len(SALE_COLUMNS), "field_count")
              .when(F.exists("_fields", lambda x: x == ""), "empty_value")
              .when(day.isNull(), "bad_date")
              .when(~(ids_ok & nums_ok), "bad_number"))
    parsed = {
        "date": day,
        **{c: _field(c).try_cast("bigint") for c in ID_COLUMNS},
        **{c: _field(c).try_cast("double") for c in MEASURE_COLUMNS},
    }
    return data.select("line_id", *DELIVERY, "line_no", "line", reason.alias("reason"),
                       *[v.alias(k) for k, v in parsed.items()])


def parse_feed(feed: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Classified data lines of the counting (latest) deliveries."""
    return classify_lines(latest_deliveries(feed, cfg), cfg)


def valid_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", *SALE_COLUMNS)


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")


def delivery_report(feed: DataFrame) -> DataFrame:
    """Per delivery: lines, non-blank data lines, whether a later delivery of
    the same file replaces it, and its first and last line id."""
    blank = strip_line_end(F.col("line")) == ""
    per = (feed.groupBy(*DELIVERY)
           .agg(F.count(F.lit(1)).alias("lines"),
                F.sum(F.when((F.col("line_no") > 1) & ~blank, 1).otherwise(0)).cast("bigint")
                .alias("data_lines"),
                F.min("line_id").alias("first_line_id"), F.max("line_id").alias("last_line_id")))
    # One row per delivery: a file's deliveries are few, so this window is small.
    later = F.max("received_at").over(Window.partitionBy("file_name"))
    return per.select(*DELIVERY, "lines", "data_lines",
                      (F.col("received_at") < later).alias("superseded"),
                      "first_line_id", "last_line_id")


# Table folder with a commit log --------------------------------------------

def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


def committed_runs(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """(run_id, run_at) of every committed run."""
    return _read_or_none(spark, f"{table_dir}/commits")


def _committed(spark: SparkSession, table_dir: str, name: str) -> DataFrame | None:
    runs = committed_runs(spark, table_dir)
    rows = _read_or_none(spark, f"{table_dir}/{name}")
    if runs is None or rows is None:
        return None
    return rows.join(runs.select("run_id"), "run_id", "left_semi")


def ingest_feed(spark: SparkSession, feed: DataFrame, table_dir: str,
                cfg: ForecastConfig = DEFAULT) -> str:
    """Process the counting deliveries of ``feed`` that no committed run has
    processed yet.

    Writes parsed rows (``sales``), rejected lines (``quarantine``), the
    processed deliveries (``ledger``) and the delivery report of the whole
    feed (``deliveries``) under a new run id, then commits the run by writing
    its row in ``commits``. Returns the run id.
    """
    run_id = "r" + uuid.uuid4().hex
    part = f"run_id={run_id}"
    todo = latest_deliveries(feed, cfg)
    done = _committed(spark, table_dir, "ledger")
    if done is not None:
        todo = todo.join(bounded_broadcast(done.select(*DELIVERY).distinct(),
                                           cfg.broadcast_max_rows), DELIVERY, "left_anti")
    classified = materialize(classify_lines(todo, cfg), "feed-lines")
    (classified.filter(F.col("reason").isNull())
     .select("file_name", "received_at", "line_no", *SALE_COLUMNS)
     .write.parquet(f"{table_dir}/sales/{part}"))
    (classified.filter(F.col("reason").isNotNull())
     .select("file_name", "received_at", "line_no", "line", "reason")
     .write.parquet(f"{table_dir}/quarantine/{part}"))
    todo.select(*DELIVERY).distinct().write.parquet(f"{table_dir}/ledger/{part}")
    delivery_report(feed).write.parquet(f"{table_dir}/deliveries/{part}")
    (spark.range(1).select(F.current_timestamp().alias("run_at"))
     .write.parquet(f"{table_dir}/commits/{part}"))
    return run_id


def _current(spark: SparkSession, table_dir: str, name: str, cfg: ForecastConfig) -> DataFrame:
    """Committed rows that belong to the latest committed delivery of each file."""
    ledger = _committed(spark, table_dir, "ledger")
    rows = _committed(spark, table_dir, name)
    latest = ledger.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return rows.join(bounded_broadcast(latest, cfg.broadcast_max_rows), DELIVERY, "left_semi")


def ingested_sales(spark: SparkSession, table_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The sales table: parsed rows of each file's latest committed delivery."""
    return _current(spark, table_dir, "sales", cfg).select("file_name", "line_no", *SALE_COLUMNS)


def quarantined_lines(spark: SparkSession, table_dir: str,
                      cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Rejected lines of each file's latest committed delivery."""
    return _current(spark, table_dir, "quarantine", cfg).select("file_name", "line_no", "line",
                                                                "reason")


def latest_delivery_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """The delivery report of the latest committed run."""
    runs = committed_runs(spark, table_dir)
    newest = runs.orderBy(F.desc("run_at"), F.desc("run_id")).limit(1).select("run_id")
    reports = spark.read.parquet(f"{table_dir}/deliveries")
    return reports.join(newest, "run_id", "left_semi").drop("run_id")
