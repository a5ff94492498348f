"""Payments, reconciliation, product figures and returning devices on hand-built rows with worked-out results."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from martline.operators import orders, payments
from martline.plans import jobs, sinks
from tests.records import envelope
from tests.test_orders import header, line, rows_of

DAY = "2025-06-02 10:00:00"
MS = 1_748_822_400_000  # 2025-06-02 00:00:00 UTC


def payment(i, order, amount="10.00"):
    """An invented payment row."""
    return {"id": str(i), "order_id": order, "user_id": "7", "total_amount": amount, "create_time": DAY,
            "callback_time": DAY, "payment_type": "1101", "payment_status": "1602"}


def test_every_payment_meets_every_line_of_its_order_and_lone_ones_stay(spark):
    rows = rows_of(spark, [
        envelope("order_detail", "INSERT", [line(11, 1, DAY), line(12, 1, "2025-06-09 10:00:00"), line(13, 2, DAY)]),
        envelope("payment_info", "INSERT", [payment(1, "1"), payment(2, "1"), payment(3, "99"), payment(4, None)])])
    heads = rows_of(spark, [envelope("order_info", "INSERT", [header(1, DAY)])])
    enriched = orders.last_insert_per_id(orders.order_headers_typed(heads)).select(
        "id", F.lit("North").alias("province_name"), F.lit(30).alias("user_age"), F.lit("F").alias("user_gender"))
    out = payments.payment_wide(orders.last_insert_per_id(payments.payments_typed(rows)),
                                orders.last_insert_per_id(orders.order_lines_typed(rows)), enriched)
    found = {(r["payment_id"], r["detail_id"], r["order_id"], r["province_name"]) for r in out.collect()}
    assert found == {(1, 11, 1, "North"), (1, 12, 1, "North"), (2, 11, 1, "North"), (2, 12, 1, "North"),
                     (3, None, 99, None), (4, None, None, None)}
    assert out.count() == 6


def test_a_later_batch_replaces_all_rows_of_its_payments(spark, scratch):
    def write(batch, rows):
        kinds = "payment_id long, detail_id long, payment_date date"
        frame = spark.createDataFrame(rows, kinds)
        for name in payments.PAYMENT_COLUMNS:
            if name not in frame.columns:
                frame = frame.withColumn(name, F.lit(None).cast("string"))
        sinks.write_batch(frame.drop("payment_date").withColumns(
            {c: F.col(c).cast(t) for c, t in (("order_id", "long"), ("user_id", "long"), ("sku_id", "long"),
             ("sku_num", "long"), ("user_age", "int"), ("payment_amount", "decimal(16,2)"),
             ("split_total_amount", "decimal(16,2)"), ("payment_time", "timestamp"), ("callback_time", "timestamp"))})
            .withColumn("payment_date", F.lit(datetime.date(2025, 6, batch + 1))), f"{scratch}/payment_wide", batch,
            ["payment_date"])

    write(0, [(1, None, None), (2, 21, None)])
    write(1, [(1, 11, None), (1, 12, None)])
    write(1, [(1, 11, None), (1, 12, None)])
    found = sorted((r["payment_id"], r["detail_id"]) for r in jobs.read_payment_wide(spark, scratch).collect())
    assert found == [(1, 11), (1, 12), (2, 21)]


def test_orders_whose_money_differs(spark):
    def head(i, goods, total):
        return {**header(i, DAY, total=total), "original_total_amount": goods}

    rows = rows_of(spark, [
        envelope("order_info", "INSERT", [head(1, "3.00", "3.00"), head(2, "9.00", "5.00"), head(3, "0.00", "8.00")]),
        # Two lines of 1.50 each for order 1, one for order 2, one of a lost order and one without an order.
        envelope("order_detail", "INSERT", [line(11, 1, DAY), line(12, 1, DAY), line(13, 2, DAY), line(14, 4, DAY),
                                            {**line(15, 0, DAY), "order_id": None}]),
        envelope("payment_info", "INSERT", [payment(1, "1", "1.00"), payment(2, "1", "2.00"), payment(3, "2", "4.99"),
                                            payment(4, "5", "6.00"), payment(5, None, "1.00")])])
    found = {tuple(r) for r in payments.order_problems(rows).collect()}
    assert found == {(2, "lines", Decimal("9.00"), Decimal("1.50")), (2, "payment", Decimal("5.00"), Decimal("4.99")),
                     (4, "no_header", None, Decimal("1.50")), (5, "no_header", None, Decimal("0.00")),
                     (None, "no_header", None, Decimal("1.50"))}
