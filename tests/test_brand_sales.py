"""Live brand revenue is corrected when lines are inserted again or delivered twice, also across a restart."""

import datetime
import os
from decimal import Decimal

from pyspark.sql import functions as F

from martline.schemas import SKU_INFO
from martline.sources.tables import read_stream_table
from martline.streaming import sales
from tests.records import envelope, records
from tests.test_orders import line

ES = 1_748_822_400_000


def test_a_line_inserted_again_takes_its_old_share_back(spark, scratch):
    products = spark.createDataFrame([(1, "A"), (2, "B")], "id long, tm_name string")
    for field in SKU_INFO:
        if field.name not in products.columns:
            products = products.withColumn(field.name, F.lit(None).cast(field.dataType))

    def insert(i, sku, day, amount, at):
        row = {**line(i, 1, f"2025-06-0{day} 10:00:00"), "sku_id": str(sku), "split_total_amount": amount}
        return envelope("order_detail", "INSERT", [row], es=ES + at)

    first, second = insert(1, 1, 2, "5.00", 0), insert(2, 1, 2, "3.00", 0)
    arrivals = [[first, second, first], [insert(1, 2, 3, "7.00", 9), first, insert(3, 99, 2, "1.00", 1)],
                [second, insert(4, 1, 4, "2.00", 2)], [insert(4, 1, 2, "2.50", 3)]]
    source, out = f"{scratch}/in", f"{scratch}/out"
    for i, values in enumerate(arrivals):
        records(spark, values, "ODS_BASE_DB_C", start_offset=10 * i).coalesce(1).write.mode("append").parquet(
            os.path.join(source, "change_records.parquet"))
        sales.start_brand_sales_stream(read_stream_table(spark, source, "change_records"), products, out,
                                       f"{out}/_checkpoint", trigger="available_now", state_partitions=2).awaitTermination()
    found = {tuple(r) for r in sales.read_brand_sales(spark, out).collect()}
    assert found == {(datetime.date(2025, 6, 2), "A", 2, 2, Decimal("5.50")),
                     (datetime.date(2025, 6, 3), "B", 1, 1, Decimal("7.00")),
                     (datetime.date(2025, 6, 2), None, 1, 1, Decimal("1.00"))}


def test_neighbouring_lines_share_a_state_entry(spark, scratch):
    lines = [envelope("order_detail", "INSERT", [line(i, 1, "2025-06-02 10:00:00")], es=ES) for i in range(1, 41)]
    records(spark, lines, "ODS_BASE_DB_C").write.parquet(os.path.join(scratch, "change_records.parquet"))
    products = spark.createDataFrame([], "id long, tm_name string")
    query = sales.start_brand_sales_stream(read_stream_table(spark, scratch, "change_records"), products, f"{scratch}/out",
                                           f"{scratch}/checkpoint", trigger="available_now", state_partitions=2)
    query.awaitTermination()
    assert sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["stateOperators"]) == 1
    assert [r["lines"] for r in sales.read_brand_sales(spark, f"{scratch}/out").collect()] == [40]


def test_versions_of_one_instant_count_at_their_first_delivery():
    def version(offset, envelope_key, cents):
        return (0, offset, 0, envelope_key, "2025-06-02", "A", 1, cents)

    es, kept = sales.revise([], sales.NO_TIME, [(5, *version(10, "x", 100)), (5, *version(20, "y", 200))])
    es, kept = sales.revise(kept, es, [(5, *version(30, "x", 100)), (4, *version(40, "z", 400))])
    assert es == 5 and max(kept)[-1] == 200 and len(kept) == 2
    es, kept = sales.revise(kept, es, [(6, *version(1, "w", 300))])
    assert es == 6 and [v[-1] for v in kept] == [300]
