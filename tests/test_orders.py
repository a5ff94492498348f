"""Typing, the 600-second join, enrichment and the wide row on hand-built orders."""

import datetime

from pyspark.sql import functions as F

from martline.functions.time import completed_years
from martline.operators import cdc, orders
from martline.schemas import BASE_PROVINCE, USER_INFO
from tests.records import envelope, records


def rows_of(spark, envelopes):
    return cdc.parse_cdc_rows(records(spark, envelopes, topic="ODS_BASE_DB_C"))


def header(i, t, user="1", province="1", total="10.00"):
    return {"id": str(i), "user_id": user, "province_id": province, "total_amount": total, "create_time": t,
            "order_status": "1001"}


def line(i, order, t, name="Red-ring string"):
    return {"id": str(i), "order_id": str(order), "sku_id": "1", "sku_name": name, "sku_num": "1",
            "order_price": "1.50", "create_time": t, "split_total_amount": "1.50"}


def test_quoted_numbers_are_read(spark):
    rows = rows_of(spark, [envelope("order_info", "INSERT", [{"id": "7", "total_amount": "1.50"}])])
    h = orders.order_headers_typed(rows).first()
    assert h["id"] == 7 and str(h["total_amount"]) == "1.50" and str(h["feight_fee"]) == "0.00"


def test_join_window_is_inclusive_at_600_seconds(spark):
    hs = [header(1, "2024-01-15 10:00:00"), header(2, "2024-01-15 10:00:00"),
          header(3, "2024-01-15 10:00:00"), header(4, "2024-01-15 10:00:00")]
    ls = [line(11, 1, "2024-01-15 10:05:00"), line(12, 2, "2024-01-15 09:55:00"),
          line(13, 3, "2024-01-15 10:10:00"), line(14, 4, "2024-01-15 10:10:01"), line(15, 99, "2024-01-15 10:00:00")]
    rows = rows_of(spark, [envelope("order_info", "INSERT", hs), envelope("order_detail", "INSERT", ls)])
    heads = orders.last_insert_per_id(orders.order_headers_typed(rows))
    lines = orders.last_insert_per_id(orders.order_lines_typed(rows))
    pairs = {r["detail_id"]: r["gap_seconds"] for r in orders.interval_pairs(heads, lines).collect()}
    assert pairs == {11: 300, 12: -300, 13: 600}
    lost = {(r["side"], r["id"]): r["reason"] for r in orders.order_join_unmatched(heads, lines).collect()}
    assert lost == {("line", 14): "out_of_window", ("line", 15): "no_partner", ("header", 4): "out_of_window"}


def test_wide_row_keeps_line_time_and_header_day(spark):
    users = spark.createDataFrame([(1, "u", None, None, None, None, None, "1", datetime.date(2000, 2, 29), "M",
                                    datetime.datetime(2020, 1, 1), None, None)], USER_INFO)
    provinces = spark.createDataFrame([(1, "North", "1", "100", "I-1", "P-1")], BASE_PROVINCE)
    rows = rows_of(spark, [envelope("order_info", "INSERT", [header(1, "2021-02-28 23:59:59"),
                                                             header(2, "2021-03-01 10:00:00", user="404",
                                                                    province="99")]),
                           envelope("order_detail", "INSERT", [line(11, 1, "2021-03-01 00:00:01"),
                                                               line(12, 2, "2021-03-01 10:00:00")])])
    wide = orders.order_wide(orders.last_insert_per_id(orders.order_headers_typed(rows)),
                             orders.last_insert_per_id(orders.order_lines_typed(rows)), users, provinces, rows)
    got = {r["detail_id"]: r for r in wide.collect()}
    first = got[11]
    assert first["create_time"] == datetime.datetime(2021, 3, 1, 0, 0, 1)
    assert (first["create_date"], first["create_hour"]) == (datetime.date(2021, 2, 28), "23")
    assert (first["user_age"], first["user_gender"], first["province_name"]) == (20, "M", "North")
    unknown = got[12]
    assert (unknown["user_age"], unknown["user_gender"], unknown["province_name"]) == (None, None, None)


def test_age_on_29_february(spark):
    df = spark.createDataFrame([(datetime.date(2000, 2, 29), datetime.date(2021, 2, 28)),
                                (datetime.date(2000, 2, 29), datetime.date(2021, 3, 1))], "b date, d date")
    assert [r[0] for r in df.select(completed_years(F.col("b"), F.col("d"))).collect()] == [20, 21]


def test_current_state_applies_deletes_and_reinserts(spark):
    rows = rows_of(spark, [envelope("order_info", "INSERT", [header(1, "2024-01-15 10:00:00")], es=1),
                           envelope("order_info", "UPDATE", [dict(header(1, "2024-01-15 10:00:00"),
                                                                  order_status="1002")], es=2),
                           envelope("order_info", "INSERT", [header(2, "2024-01-15 10:00:00")], es=1),
                           envelope("order_info", "DELETE", [header(2, "2024-01-15 10:00:00")], es=3)])
    state = {r["id"]: r["order_status"] for r in orders.order_current_state(orders.order_headers_typed(rows)).collect()}
    assert state == {1: "1002"}


def test_order_table_merges_changes_across_batches(spark, scratch):
    from martline.plans import jobs
    first = records(spark, [envelope("order_info", "INSERT", [header(1, "2024-01-15 10:00:00")], es=1),
                            envelope("order_info", "INSERT", [header(2, "2024-01-15 10:00:00")], es=1)],
                    topic="ODS_BASE_DB_C")
    second = records(spark, [envelope("order_info", "UPDATE", [dict(header(1, "2024-01-15 10:00:00"),
                                                                    order_status="1002")], es=2),
                             envelope("order_info", "DELETE", [header(2, "2024-01-15 10:00:00")], es=3)],
                     topic="ODS_BASE_DB_C", start_offset=2)
    jobs.write_order_state_batch(first, scratch, 0)
    jobs.write_order_state_batch(second, scratch, 1)
    jobs.write_order_state_batch(second, scratch, 1)
    state = {r["id"]: (r["order_status"], r["last_es"]) for r in jobs.read_order_state(spark, scratch).collect()}
    assert state == {1: ("1002", 2)}


def test_times_are_utc_whatever_the_session_zone(spark):
    # A session in another zone must read and file feed times exactly as a UTC session does.
    rows = rows_of(spark, [envelope("order_info", "INSERT", [header(1, "2024-01-15 23:30:00")])])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        h = orders.order_headers_typed(rows).select(
            F.unix_seconds("create_time").alias("s"), orders.timestamp_day(F.col("create_time")).alias("d"),
            orders.timestamp_hour(F.col("create_time")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (h["s"], h["d"], h["h"]) == (1705361400, datetime.date(2024, 1, 15), "23")
