"""Upload feed parsing and ingestion on lines built here.

The file names, lines and times below are made up for the test."""

import datetime as dt

from retailcast.sources import feed

FEED_DDL = "line_id bigint, file_name string, line_no bigint, line string, received_at timestamp_ntz"
T1 = dt.datetime(2015, 3, 2, 1, 0, 0)
T2 = dt.datetime(2015, 3, 3, 1, 0, 0)


def feed_rows(spark, deliveries):
    rows, line_id = [], 0
    for name, when, lines in deliveries:
        for no, text in enumerate(lines, start=1):
            rows.append((line_id, name, no, text, when))
            line_id += 1
    return spark.createDataFrame(rows, FEED_DDL)


def test_header_binding_and_rules(spark):
    lines = ["﻿SHOP_ID,item_id,date,date_block_num,item_cnt_day,item_price\r",
             "5,100,01.03.2015,26,1.0,\"99.5\"\r",
             "",
             "5,101,31.02.2015,26,1,10",
             "5,102,2015-03-01,26,1,10",
             "5,103,01.03.2015,26,1,10,0 руб",
             "5,104,01.03.2015,26,,10",
             "5,1x5,01.03.2015,26,1,10"]
    got = feed.parse_feed(feed_rows(spark, [("up/a.csv", T1, lines)])).orderBy("line_no").collect()
    assert [r.reason for r in got] == [None, "bad_date", "bad_date", "field_count", "empty_value",
                                       "bad_number"]
    ok = got[0]
    assert (ok.shop_id, ok.item_id, ok.date_block_num, ok.item_cnt_day, ok.item_price) == \
        (5, 100, 26, 1.0, 99.5)
    assert ok.date == dt.date(2015, 3, 1)


def test_bad_header_rejects_every_line(spark):
    lines = ["date,date_block_num,shop_id,item_id,item_price", "01.03.2015,26,5,100,1.0", ""]
    got = feed.parse_feed(feed_rows(spark, [("up/b.csv", T1, lines)])).collect()
    assert sorted(r.reason for r in got) == ["bad_header", "bad_header"]


def test_later_delivery_replaces_earlier_and_rerun_is_idempotent(spark, scratch):
    header = "date,date_block_num,shop_id,item_id,item_price,item_cnt_day"
    first = feed_rows(spark, [("up/c.csv", T1, [header, "01.03.2015,26,5,1,10.0,1.0"])])
    table = f"{scratch}/feed"
    feed.ingest_feed(spark, first, table)
    feed.ingest_feed(spark, first, table)
    assert feed.ingested_sales(spark, table).count() == 1
    both = feed_rows(spark, [("up/c.csv", T1, [header, "01.03.2015,26,5,1,10.0,1.0"]),
                             ("up/c.csv", T2, [header, "01.03.2015,26,5,1,10.0,1.0",
                                               "01.03.2015,26,5,2,20.0,2.0"])])
    feed.ingest_feed(spark, both, table)
    rows = feed.ingested_sales(spark, table).orderBy("line_no").collect()
    assert [r.item_id for r in rows] == [1, 2]
    report = {r.received_at: r.superseded for r in feed.latest_delivery_report(spark, table).collect()}
    assert report == {T1: True, T2: False}


def test_delivery_report_counts(spark):
    lines = ["date,date_block_num,shop_id,item_id,item_price,item_cnt_day", "\r", "x", ""]
    got = feed.delivery_report(feed_rows(spark, [("up/d.csv", T1, lines)])).first()
    assert (got.lines, got.data_lines, got.superseded) == (4, 1, False)
