"""Payments: typing, the order lines they pay for, and the reconciliation of orders, lines and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.functions.keys import integer_text, money_text
from martline.functions.time import datetime_text
from martline.operators.cdc import change_order

LINE_COLUMNS = ("detail_id", "sku_id", "sku_name", "sku_num", "split_total_amount")
ORDER_COLUMNS = ("province_name", "user_age", "user_gender")
PAYMENT_COLUMNS = ["payment_id", "detail_id", "order_id", "user_id", "payment_type", "payment_status",
                   "payment_amount", "payment_time", "callback_time", "sku_id", "sku_name", "sku_num",
                   "split_total_amount", "province_name", "user_age", "user_gender"]


def payments_typed(change_rows: DataFrame) -> DataFrame:
    """Typed ``payment_info`` change rows of every operation."""
    row = F.col("row")
    return (change_rows.where(F.col("table") == "payment_info")
            .select("partition", "offset", "position", "type", "es", F.col("pk").alias("id"),
                    integer_text(row["order_id"]).alias("order_id"), integer_text(row["user_id"]).alias("user_id"),
                    row["payment_type"].alias("payment_type"), row["payment_status"].alias("payment_status"),
                    money_text(row["total_amount"]).alias("total_amount"),
                    datetime_text(row["create_time"]).alias("create_time"),
                    datetime_text(row["callback_time"]).alias("callback_time")))


def payment_wide(payments: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every payment with each line of its order, whatever the time between them.

    ``orders`` has the enriched headers (``id`` and the order columns). A payment
    whose order has no lines stays as one row, as does one without an order id;
    these don't enter the joins, where they would all meet in one partition.
    Adaptive execution splits an order with very many lines or payments.
    """
    paid = payments.select(
        F.col("id").alias("payment_id"), "order_id", "user_id", "payment_type", "payment_status",
        F.col("total_amount").alias("payment_amount"), F.col("create_time").alias("payment_time"), "callback_time")
    bought = lines.where("order_id IS NOT NULL").select(
        F.col("id").alias("detail_id"), "order_id", "sku_id", "sku_name", "sku_num", "split_total_amount")
    headers = orders.select(F.col("id").alias("order_id"), *ORDER_COLUMNS)
    joined = (paid.where("order_id IS NOT NULL").join(headers, "order_id", "left").join(bought, "order_id", "left")
              .select(*PAYMENT_COLUMNS))
    absent = {c: F.lit(None).cast(joined.schema[c].dataType) for c in (*LINE_COLUMNS, *ORDER_COLUMNS)}
    return joined.unionByName(paid.where("order_id IS NULL").withColumns(absent))


def order_problems(change_rows: DataFrame) -> DataFrame:
    """Orders whose header is lost, or whose money differs between header, lines and payments.

    The last INSERT of every header, line and payment is brought into one shape
    and summed per order, so neither table is joined to another. Rows without an
    order id form one order of their own. Returns order_id, problem, expected, found:

    * ``no_header``: lines or payments without a header; found is the worth of the lines.
    * ``lines``: the header's original total against the worth of its lines.
    * ``payment``: the header's total against the sum of its payments, if it has any.
    """
    row, table = F.col("row"), F.col("table")
    worth = money_text(row["order_price"]) * F.coalesce(integer_text(row["sku_num"]), F.lit(0))
    inserted = (change_rows
                .where(table.isin("order_info", "order_detail", "payment_info") & (F.col("type") == "INSERT"))
                .select("table", "pk", change_order().alias("at"), F.struct(
                    F.when(table == "order_info", F.col("pk")).otherwise(integer_text(row["order_id"])).alias("order_id"),
                    F.when(table == "order_info", money_text(row["original_total_amount"])).alias("goods"),
                    F.when(table != "order_detail", money_text(row["total_amount"])).alias("total"),
                    F.when(table == "order_detail", worth).alias("worth")).alias("r")))
    last = inserted.groupBy("table", "pk").agg(F.max_by("r", "at").alias("r")).select("table", "r.*")
    header, payment = table == "order_info", table == "payment_info"
    orders = last.groupBy("order_id").agg(
        F.max("goods").alias("goods"),  # there is one header at most
        F.max(F.when(header, F.col("total"))).alias("total"),
        F.sum(F.when(payment, F.col("total"))).alias("paid"),
        F.coalesce(F.sum("worth"), F.lit(0)).alias("worth"))
    lost = F.col("total").isNull()

    def problem(name: str, when, expected, found):
        return F.when(when, F.struct(F.lit(name).alias("problem"), expected.cast("decimal(38,2)").alias("expected"),
                                     found.cast("decimal(38,2)").alias("found")))

    problems = F.array(
        problem("no_header", lost, F.lit(None), F.col("worth")),
        problem("lines", F.col("goods") != F.col("worth"), F.col("goods"), F.col("worth")),
        problem("payment", F.col("total") != F.col("paid"), F.col("total"), F.col("paid")))
    return orders.select("order_id", F.inline(F.array_compact(problems)))
