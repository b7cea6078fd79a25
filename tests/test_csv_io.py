"""CSV round trips: header-bound reads of reordered files, text with commas,
quotes and Cyrillic kept intact."""

import os

from retailcast.sources.tables import ITEM_CATALOG, read_csv_table, read_sales_csv, write_csv


def test_round_trip_binds_by_header(spark, scratch):
    path = os.path.join(scratch, "items.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('item_category_id,item_id,item_name\n')
        fh.write('3,10,"Игра ""Король"", издание, PC"\n')
        fh.write('4,11,plain\n')
    df = read_csv_table(spark, path, ITEM_CATALOG)
    rows = {r.item_id: r for r in df.collect()}
    assert df.columns == ["item_id", "item_name", "item_category_id"]
    assert rows[10].item_name == 'Игра "Король", издание, PC' and rows[10].item_category_id == 3
    out = os.path.join(scratch, "out")
    write_csv(df, out, order_by=["item_id"])
    back = read_csv_table(spark, out, ITEM_CATALOG)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_sales_keep_rows_without_a_real_date(spark, scratch):
    path = os.path.join(scratch, "sales.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("item_cnt_day,shop_id,date,item_id,item_price,date_block_num\n")
        fh.write("1.0,5,02.03.2014,7,99.5,14\n-1.0,5,31.02.2014,,99.5,14\n2.0,5,2014-03-02,7,,14\n2.0,5,,7,1.25,14\n")
    rows = read_sales_csv(spark, path).collect()
    assert sorted(str(r.date) for r in rows) == ["2014-03-02", "None", "None", "None"]
    assert {(r.item_id, r.item_price, r.item_cnt_day) for r in rows} == {(7, 99.5, 1.0), (None, 99.5, -1.0), (7, None, 2.0), (7, 1.25, 2.0)}
