"""Sales and user reports over the last 1, 7 or 30 days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martline.functions.time import (check_day, datetime_text, day_range, timestamp_day, timestamp_hour,
                                     utc_midnight)


def _in_range(ts_col: str, as_of: str, days: int):
    start, end = day_range(as_of, days)
    return timestamp_day(F.col(ts_col)).between(start, end)


def registered_users(users: DataFrame, as_of: str) -> DataFrame:
    """Users created before ``as_of`` (UTC midnight)."""
    return users.where(F.col("create_time") < utc_midnight(as_of))


def paying_users(users: DataFrame, payment_rows: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Registered users who paid in the range, and the others."""
    registered = registered_users(users, as_of).select("id")
    payments = (payment_rows.where(F.col("type") == "INSERT")
                .select(F.col("row")["user_id"].try_cast("bigint").alias("id"),
                        datetime_text(F.col("row")["create_time"]).alias("create_time"))
                .where(_in_range("create_time", as_of, days))
                .select("id").distinct())
    flagged = registered.join(payments.withColumn("paid", F.lit(True)), "id", "left")
    counts = flagged.agg(F.count_if(F.col("paid").isNotNull()).alias("paid"),
                         F.count_if(F.col("paid").isNull()).alias("unpaid"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("paid").alias("name"), F.col("paid").alias("value")),
        F.struct(F.lit("unpaid").alias("name"), F.col("unpaid").alias("value")))).alias("r")).select("r.*")


def user_total(users: DataFrame, headers: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Registered and new users, buyers and new buyers, and spend per buyer."""
    registered = registered_users(users, as_of)
    user_counts = registered.agg(F.count(F.lit(1)).alias("user_total"),
                                 F.count_if(_in_range("create_time", as_of, days)).alias("new_user_count"))
    orders = headers.where(_in_range("create_time", as_of, days))
    buyers = orders.agg(F.count_distinct("user_id").alias("order_user_total"),
                        F.sum("total_amount").alias("amount"))
    first_order = (headers.where(F.col("user_id").isNotNull())
                   .groupBy("user_id").agg(F.min("create_time").alias("first_time")))
    new_buyers = first_order.where(_in_range("first_time", as_of, days)).agg(F.count(F.lit(1)))
    b = buyers.select("order_user_total", "amount")
    return user_counts.select(
        "user_total", b.select("order_user_total").scalar().alias("order_user_total"), "new_user_count",
        new_buyers.scalar().alias("new_order_user_count"),
        F.when(b.select("order_user_total").scalar() > 0,
               F.round(b.select("amount").scalar() / b.select("order_user_total").scalar(), 2))
        .cast("decimal(16,2)").alias("pct"))


def order_total(headers: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Orders created in the range, their gross amount and distinct buyers; each header once."""
    orders = headers.where(_in_range("create_time", as_of, days))
    return orders.agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(26,2)").alias("order_amount"),
        F.count_distinct("user_id").alias("order_user"))


def orders_by_area(headers: DataFrame, provinces: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Orders per province name; unknown provinces form the null group.

    No broadcast hint: adaptive execution broadcasts the provinces once their
    runtime size is known to be small, and shuffles them otherwise.
    """
    orders = headers.where(_in_range("create_time", as_of, days)).select("province_id")
    named = orders.join(provinces.select(F.col("id").alias("province_id"), "name"), "province_id", "left")
    return named.groupBy("name").agg(F.count(F.lit(1)).alias("value"))


def _ranked_products(lines: DataFrame, skus: DataFrame, key: str, as_of: str, days: int) -> DataFrame:
    in_range = lines.where(_in_range("create_time", as_of, days)).select("order_id", "sku_id")
    named = in_range.join(skus.select(F.col("id").alias("sku_id"), F.col(key).alias("name")), "sku_id", "inner")
    return named


def top_by_orders(lines: DataFrame, skus: DataFrame, key: str, as_of: str, days: int = 7,
                  num: int = 7) -> DataFrame:
    """The ``num`` product groups (``key`` of the catalog) with most distinct orders."""
    named = _ranked_products(lines, skus, key, as_of, days)
    counts = named.groupBy("name").agg(F.count_distinct("order_id").alias("value"))
    return counts.orderBy(F.desc("value"), F.asc("name")).limit(num)


def orders_by_category(lines: DataFrame, skus: DataFrame, as_of: str, days: int = 7,
                       num: int = 7) -> DataFrame:
    """Top categories by distinct orders, plus "other" for the distinct orders of the rest."""
    named = _ranked_products(lines, skus, "category_name", as_of, days)
    counts = named.groupBy("name").agg(F.count_distinct("order_id").alias("value"))
    # One row per category reaches this window.
    ranked = counts.withColumn("_rank", F.row_number().over(Window.orderBy(F.desc("value"), F.asc("name"))))
    top = ranked.where(F.col("_rank") <= num).select("name", "value")
    # At most ``num`` names are broadcast.
    rest = named.join(F.broadcast(top.select("name")), "name", "left_anti")
    other = (rest.agg(F.count_distinct("order_id").alias("value"), F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > 0).select(F.lit("other").alias("name"), "value"))
    return top.unionByName(other)


def hourly_orders(headers: DataFrame, day: str) -> DataFrame:
    """Orders and gross amount per UTC hour of ``day``; all 24 hours, empty hours zero."""
    day = check_day(day)
    orders = headers.where(timestamp_day(F.col("create_time")) == F.lit(day).cast("date"))
    counts = orders.groupBy(timestamp_hour(F.col("create_time")).alias("hr")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount"))
    hours = headers.sparkSession.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hr"))
    return (hours.join(F.broadcast(counts), "hr", "left")
            .select("hr", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("amount", F.lit(0)).cast("decimal(26,2)").alias("amount")))


def payment_rate(headers: DataFrame, payment_rows: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Per day of the range: orders created, those with a payment row, and the paid share."""
    start, end = day_range(as_of, days)
    orders = (headers.where(_in_range("create_time", as_of, days))
              .select("id", timestamp_day(F.col("create_time")).alias("dt")))
    paid_ids = (payment_rows.where(F.col("type") == "INSERT")
                .select(F.col("row")["order_id"].try_cast("bigint").alias("id"))
                .where(F.col("id").isNotNull()).distinct())
    flagged = orders.join(paid_ids.withColumn("paid", F.lit(True)), "id", "left")
    per_day = flagged.groupBy("dt").agg(F.count(F.lit(1)).alias("orders"),
                                        F.count_if(F.col("paid").isNotNull()).alias("paid"))
    days_df = headers.sparkSession.range(1).select(F.explode(F.sequence(start, end)).alias("dt"))
    out = days_df.join(F.broadcast(per_day), "dt", "left").select(
        "dt", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("paid", F.lit(0)).cast("bigint").alias("paid"))
    return out.withColumn("rate", F.when(F.col("orders") > 0, F.col("paid") / F.col("orders")))


# Order status codes in the status log: paid and shipped.
PAID_STATUS = "1002"
SHIPPED_STATUS = "1004"


def order_status_durations(headers: DataFrame, status_rows: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Per creation day of the range: orders, how many were paid and shipped, and the mean minutes to each.

    An order's payment and shipping times are the first status-log entries
    with those codes; minutes count from the header's create_time.
    """
    start, end = day_range(as_of, days)
    orders = (headers.where(_in_range("create_time", as_of, days))
              .select("id", "create_time", timestamp_day(F.col("create_time")).alias("dt")))
    log = (status_rows.where(F.col("type") == "INSERT")
           .select(F.col("row")["order_id"].try_cast("bigint").alias("id"),
                   F.col("row")["order_status"].alias("status"),
                   datetime_text(F.col("row")["operate_time"]).alias("at")))
    firsts = log.groupBy("id").agg(
        F.min(F.when(F.col("status") == PAID_STATUS, F.col("at"))).alias("paid_at"),
        F.min(F.when(F.col("status") == SHIPPED_STATUS, F.col("at"))).alias("shipped_at"))
    created = F.unix_seconds(F.col("create_time"))
    joined = orders.join(firsts, "id", "left").select(
        "dt", (F.unix_seconds(F.col("paid_at")) - created).alias("to_pay"),
        (F.unix_seconds(F.col("shipped_at")) - created).alias("to_ship"))
    per_day = joined.groupBy("dt").agg(
        F.count(F.lit(1)).alias("orders"), F.count("to_pay").alias("paid"),
        F.round(F.avg("to_pay") / 60.0, 4).alias("avg_minutes_to_pay"),
        F.count("to_ship").alias("shipped"), F.round(F.avg("to_ship") / 60.0, 4).alias("avg_minutes_to_ship"))
    days_df = headers.sparkSession.range(1).select(F.explode(F.sequence(start, end)).alias("dt"))
    return (days_df.join(F.broadcast(per_day), "dt", "left")
            .select("dt", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("paid", F.lit(0)).cast("bigint").alias("paid"), "avg_minutes_to_pay",
                    F.coalesce("shipped", F.lit(0)).cast("bigint").alias("shipped"), "avg_minutes_to_ship"))
