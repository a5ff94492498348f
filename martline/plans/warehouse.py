"""Derived frames shared by the jobs and reports, built from the tables under ``base``.

Each builder reads the raw tables, so every report's work grows with them.
The change feed is decoded once per plan for all tables a report needs;
identical decoding subplans are shared by Spark's exchange reuse.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.time import check_day, timestamp_day
from martline.operators.cdc import parse_cdc_rows
from martline.operators.dims import dim_province_current, dim_user_current
from martline.operators.orders import (last_insert_per_id, order_headers_typed, order_lines_typed,
                                       order_wide)
from martline.sources.tables import read_table

ORDER_TABLES = ("order_info", "order_detail", "user_info", "base_province")


def log_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "log_records")


def change_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "change_records")


def change_rows(spark: SparkSession, base: str, tables: Iterable[str] | None = None) -> DataFrame:
    return parse_cdc_rows(change_records(spark, base), tables)


def insert_headers(rows: DataFrame) -> DataFrame:
    return last_insert_per_id(order_headers_typed(rows))


def insert_lines(rows: DataFrame) -> DataFrame:
    return last_insert_per_id(order_lines_typed(rows))


def wide_orders(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    """Wide order rows computed from the raw feed and snapshots.

    With ``day``, headers are cut to that create date before the dimension
    lookups, so a one-day report never enriches the rest of the history.
    """
    rows = change_rows(spark, base, ORDER_TABLES)
    headers = insert_headers(rows)
    if day is not None:
        headers = headers.where(timestamp_day(F.col("create_time")) == F.lit(check_day(day)).cast("date"))
    return order_wide(headers, insert_lines(rows), read_table(spark, base, "user_info"),
                      read_table(spark, base, "base_province"), rows)


def _until(as_of_ms: int | None) -> Column | None:
    return None if as_of_ms is None else F.lit(as_of_ms)


def users_current(spark: SparkSession, base: str, apply_deletes: bool = False, as_of_ms: int | None = None) -> DataFrame:
    return dim_user_current(read_table(spark, base, "user_info"), change_rows(spark, base, ("user_info",)),
                            apply_deletes, _until(as_of_ms))


def provinces_current(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    return dim_province_current(read_table(spark, base, "base_province"),
                                change_rows(spark, base, ("base_province",)), as_of_ms=_until(as_of_ms))
