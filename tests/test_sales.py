"""The live sales table equals the join of the whole change feed, in any order of arrival."""

import os

import pyarrow.parquet as pq
from shoppulse.sources import tables as T
from shoppulse.streaming import sales, sources

ENTRY = ("seq long, database_name string, table_name string, entry_type string, event_type string, executed_at timestamp_ntz, "
         "rows array<struct<before: array<struct<name: string, value: string>>, after: array<struct<name: string, value: string>>>>")


def test_lines_wait_and_follow_their_order_and_buyer(spark, scratch):
    import datetime

    def entry(seq, table, event="INSERT", **image):
        pairs = [{"name": k, "value": v} for k, v in image.items()]
        return {"seq": seq, "database_name": "mall", "table_name": table, "entry_type": "ROWDATA", "event_type": event,
                "executed_at": datetime.datetime(2024, 3, 1), "rows": [{"before": [], "after": pairs}]}

    def order(seq, user="u1", province="1"):
        return entry(seq, "order_info", id="o1", user_id=user, province_id=province, total_amount="5", create_time="2024-03-01 10:00:00")

    batches = [[entry(1, "order_detail", id="d1", order_id="o1", sku_id="s", sku_num="2")], [order(2)],
               [entry(3, "user_info", id="u1", user_level="1", gender="F")], [order(4, "u2", "7")],
               [entry(5, "user_info", "UPDATE", id="u2", user_level="3", gender="M")],
               [entry(6, "order_detail", id="d1", order_id="o9", sku_id="s", sku_num="2")]]
    schema = pq.read_schema(T.table_path(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "db_changes"))
    os.makedirs(f"{scratch}/in")
    seen = []
    for k, entries in enumerate(batches):
        import pyarrow as pa
        pq.write_table(pa.Table.from_pylist(entries, schema=schema), f"{scratch}/in/part-{k}.parquet")
        sales.sale_detail_stream(sources.change_files(spark, f"{scratch}/in", 1), scratch, f"{scratch}/ck", "available_now").awaitTermination()
        seen.append([(r["province_id"], r["user_id"], r["user_level"]) for r in sales.read_sales(spark, scratch).collect()])
    assert seen == [[], [("1", "u1", None)], [("1", "u1", "1")], [("7", "u2", None)], [("7", "u2", "3")], []]
