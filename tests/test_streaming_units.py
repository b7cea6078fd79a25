"""Streaming jobs on small files built here: late rows update old months,
and a restart from the checkpoint neither loses nor double-counts rows."""

import datetime as dt
import os

from retailcast.streaming import sales_stream as ss

SALES_DDL = ("date string, date_block_num bigint, shop_id bigint, item_id bigint, "
             "item_price double, item_cnt_day double, loaded_at timestamp_ntz")


def land(spark, folder, name, rows):
    """Write rows to a staging folder, then link its data files into the
    landing folder, as an upstream writer would publish finished files."""
    staging = os.path.join(os.path.dirname(folder), f"staging-{name}")
    spark.createDataFrame(rows, SALES_DDL).coalesce(1).write.parquet(staging)
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            os.link(os.path.join(staging, f), os.path.join(folder, f"{name}-{f}"))


def test_late_row_lowers_first_sale_and_restart_counts_once(spark, scratch):
    pairs = spark.createDataFrame([(1, 2, 7)], "ID bigint, shop_id bigint, item_id bigint")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    t1, t2 = dt.datetime(2014, 7, 1), dt.datetime(2014, 9, 1)
    land(spark, landing, "a", [("01.06.2014", 17, 2, 7, 10.0, 1.0, t1),
                               ("02.06.2014", 17, 2, 8, 10.0, 2.0, t1)])
    table, ckpt = os.path.join(scratch, "first"), os.path.join(scratch, "ckpt")
    monthly, mckpt = os.path.join(scratch, "monthly"), os.path.join(scratch, "mckpt")

    def run():
        ss.item_first_sale_stream(spark, ss.read_sales_stream(spark, landing), pairs, table, ckpt,
                                  scratch).awaitTermination()
        ss.monthly_sales_stream(spark, ss.read_sales_stream(spark, landing), pairs, monthly,
                                mckpt, scratch).awaitTermination()

    run()
    got = {r.item_id: r.first_sale_date for r in ss.read_item_first_sale(spark, table).collect()}
    assert got == {7: 17, 8: 17}
    # A late row for an earlier month arrives after the first run.
    land(spark, landing, "b", [("03.02.2014", 13, 2, 7, 10.0, 3.0, t2)])
    run()
    got = {r.item_id: r.first_sale_date for r in ss.read_item_first_sale(spark, table).collect()}
    assert got == {7: 13, 8: 17}
    run()
    totals = {(r.date_block_num, r.item_id): (r.item_cnt, r.transaction_nb)
              for r in ss.read_monthly_totals(spark, monthly).collect()}
    assert totals == {(17, 7): (1.0, 1), (17, 8): (2.0, 1), (13, 7): (3.0, 1)}
