"""Order headers and lines from the change feed: typing, state, joins and enrichment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.functions.keys import integer_text, money_text
from martline.functions.time import (completed_years, date_text, datetime_text, timestamp_day,
                                     timestamp_hour)
from martline.operators.cdc import change_order
from martline.operators.dims import PROVINCE_COLUMNS, as_of_join, as_of_lookup, dimension_versions

HEADER_MONEY = ("total_amount", "activity_reduce_amount", "coupon_reduce_amount",
                "original_total_amount", "feight_fee", "feight_fee_reduce")
HEADER_TIMES = ("create_time", "operate_time", "expire_time", "refundable_time")
LINE_MONEY = ("order_price", "split_total_amount", "split_activity_amount", "split_coupon_amount")

# Header columns that a wide row needs.
HEADER_FOR_WIDE = ("id", "province_id", "order_status", "user_id", *HEADER_MONEY,
                   "expire_time", "refundable_time", "operate_time", "create_time")

# Largest distance between a line's and its header's create times that still pairs them.
JOIN_WINDOW_SECONDS = 600

WIDE_COLUMNS = [
    "detail_id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "create_time",
    "split_total_amount", "split_activity_amount", "split_coupon_amount", "province_id",
    "order_status", "user_id", "total_amount", "activity_reduce_amount", "coupon_reduce_amount",
    "original_total_amount", "feight_fee", "feight_fee_reduce", "expire_time", "refundable_time",
    "operate_time", "create_date", "create_hour", "province_name", "province_area_code",
    "province_3166_2_code", "province_iso_code", "user_age", "user_gender",
]


def _carried(change_rows: DataFrame) -> list[Column]:
    """Columns passed on where the rows have them. ``version`` tells one INSERT of an id from another,
    and is the same for an envelope delivered again."""
    found = [F.col(c) for c in ("env_key", "record_time") if c in change_rows.columns]
    return found + ([F.xxhash64("env_key", "position").alias("version")] if "env_key" in change_rows.columns else [])


def order_headers_typed(change_rows: DataFrame) -> DataFrame:
    """Typed ``order_info`` change rows of every operation."""
    row = F.col("row")
    return (change_rows.where(F.col("table") == "order_info")
            .select("partition", "offset", "position", "type", "es", F.col("pk").alias("id"),
                    integer_text(row["province_id"]).alias("province_id"),
                    integer_text(row["user_id"]).alias("user_id"),
                    row["order_status"].alias("order_status"),
                    *[money_text(row[c]).alias(c) for c in HEADER_MONEY],
                    *[datetime_text(row[c]).alias(c) for c in HEADER_TIMES], *_carried(change_rows)))


def order_lines_typed(change_rows: DataFrame) -> DataFrame:
    """Typed ``order_detail`` change rows of every operation; missing split amounts are 0."""
    row = F.col("row")
    return (change_rows.where(F.col("table") == "order_detail")
            .select("partition", "offset", "position", "type", "es", F.col("pk").alias("id"),
                    integer_text(row["order_id"]).alias("order_id"),
                    integer_text(row["sku_id"]).alias("sku_id"),
                    integer_text(row["sku_num"]).alias("sku_num"),
                    row["sku_name"].alias("sku_name"),
                    *[money_text(row[c]).alias(c) for c in LINE_MONEY],
                    datetime_text(row["create_time"]).alias("create_time"), *_carried(change_rows)))


def last_insert_per_id(typed: DataFrame) -> DataFrame:
    """The last INSERT of each id in change order; combined map-side per id."""
    payload = [c for c in typed.columns if c != "id"]
    latest = (typed.where(F.col("type") == "INSERT")
              .groupBy("id")
              .agg(F.max_by(F.struct(*payload), change_order()).alias("r")))
    return latest.select("id", "r.*")


def order_current_state(headers_typed: DataFrame) -> DataFrame:
    """Apply every header change in order: the last change per id decides; a DELETE removes it."""
    latest = (headers_typed.groupBy("id")
              .agg(F.max_by(F.struct("type", "order_status", "user_id", "province_id", "total_amount",
                                     "create_time", "operate_time", "es"), change_order()).alias("r")))
    return (latest.where(F.col("r.type") != "DELETE")
            .select("id", "r.order_status", "r.user_id", "r.province_id", "r.total_amount",
                    "r.create_time", "r.operate_time", F.col("r.es").alias("last_es")))


def _pair_condition(headers: DataFrame, lines: DataFrame, seconds: int | None):
    cond = lines["order_id"] == headers["id"]
    if seconds is not None:
        gap = F.unix_seconds(lines["create_time"]) - F.unix_seconds(headers["create_time"])
        cond = cond & (F.abs(gap) <= seconds)
    return cond


def order_interval_join(headers: DataFrame, lines: DataFrame,
                        seconds: int | None = JOIN_WINDOW_SECONDS) -> DataFrame:
    """Pairs of line and header whose create times are at most ``seconds`` apart.

    An equi-join on the order id with a range filter: each line meets only the
    one header of its order, so no pair explosion; a hot order is split by
    adaptive skew-join handling. ``seconds=None`` pairs regardless of time.
    """
    h = headers.alias("h")
    l_ = lines.alias("l")
    return h.join(l_, _pair_condition(h, l_, seconds), "inner")


def interval_pairs(headers: DataFrame, lines: DataFrame) -> DataFrame:
    pairs = order_interval_join(headers, lines)
    return pairs.select(F.col("l.id").alias("detail_id"), F.col("l.order_id").alias("order_id"),
                        F.col("h.create_time").alias("header_time"), F.col("l.create_time").alias("line_time"),
                        (F.unix_seconds(F.col("l.create_time")) - F.unix_seconds(F.col("h.create_time")))
                        .alias("gap_seconds"))


def order_batch_pairing(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders found on either side, with whether a header exists and how many lines."""
    line_counts = (lines.where(F.col("order_id").isNotNull())
                   .groupBy(F.col("order_id")).agg(F.count(F.lit(1)).alias("lines")))
    heads = headers.select(F.col("id").alias("order_id"), F.lit(True).alias("has_header"))
    both = heads.join(line_counts, "order_id", "full_outer")
    return both.select(
        "order_id", F.coalesce("has_header", F.lit(False)).alias("has_header"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.when(F.col("has_header") & F.col("lines").isNotNull(), "matched")
        .when(F.col("has_header"), "header_only").otherwise("line_only").alias("status"))


def order_join_unmatched(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers and lines the time-bounded join leaves without a partner, with the reason."""
    pairs = interval_pairs(headers, lines)
    paired_lines = pairs.select(F.col("detail_id").alias("id"))
    paired_orders = pairs.select(F.col("order_id").alias("id")).distinct()
    order_ids_with_lines = lines.select(F.col("order_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    lone_lines = (lines.join(paired_lines, "id", "left_anti")
                  .join(headers.select(F.col("id").alias("order_id"), F.lit(True).alias("_h")), "order_id", "left")
                  .select(F.lit("line").alias("side"), "id", "order_id", "create_time",
                          F.when(F.col("_h").isNull(), "no_partner").otherwise("out_of_window").alias("reason")))
    lone_headers = (headers.join(paired_orders, "id", "left_anti")
                    .join(order_ids_with_lines.withColumn("_l", F.lit(True)), "id", "left")
                    .select(F.lit("header").alias("side"), "id", F.col("id").alias("order_id"), "create_time",
                            F.when(F.col("_l").isNull(), "no_partner").otherwise("out_of_window").alias("reason")))
    return lone_lines.unionByName(lone_headers)


def _user_fields(joined: DataFrame) -> DataFrame:
    return (joined
            .withColumn("user_gender", F.col("_dim_gender"))
            .withColumn("user_age", completed_years(date_text(F.col("_dim_birthday")),
                                                    timestamp_day(F.col("create_time"))))
            .drop("_dim_gender", "_dim_birthday"))


def _province_fields(joined: DataFrame) -> DataFrame:
    return (joined
            .withColumnRenamed("_dim_name", "province_name")
            .withColumnRenamed("_dim_area_code", "province_area_code")
            .withColumnRenamed("_dim_iso_3166_2", "province_3166_2_code")
            .withColumnRenamed("_dim_iso_code", "province_iso_code")
            .drop("_dim_region_id"))


def enrich_user(headers: DataFrame, user_versions: DataFrame) -> DataFrame:
    """Add the buyer's gender and age from given user versions (e.g. the current rows)."""
    return _user_fields(as_of_join(headers, "user_id", F.unix_millis(F.col("create_time")), user_versions,
                                   ("gender", "birthday")))


def enrich_province(headers: DataFrame, province_versions: DataFrame) -> DataFrame:
    """Add province name and codes from given province versions; unknown provinces give nulls.

    No broadcast hint: adaptive execution broadcasts the versions when their
    runtime size is below its threshold, and shuffles them otherwise.
    """
    return _province_fields(as_of_join(headers, "province_id", F.unix_millis(F.col("create_time")),
                                       province_versions, PROVINCE_COLUMNS))


def enrich_user_as_of(headers: DataFrame, users: DataFrame, change_rows: DataFrame) -> DataFrame:
    """Add the buyer's gender and age at the header's create time; unknown users give nulls."""
    return _user_fields(as_of_lookup(headers, "user_id", F.unix_millis(F.col("create_time")), users,
                                     change_rows, "user_info", ("gender", "birthday")))


def enrich_province_as_of(headers: DataFrame, provinces: DataFrame, change_rows: DataFrame) -> DataFrame:
    """Add province name and codes as of the header's create time; unknown provinces give nulls.

    Provinces are a short list: their versions (state after each change) are
    joined on the id and time range, and adaptive execution broadcasts them at
    run time, so the headers are never shuffled for this join and no hot
    province can overload a task.
    """
    versions = dimension_versions(provinces, change_rows, "base_province", PROVINCE_COLUMNS)
    return enrich_province(headers, versions)


def _side(alias: str):
    def column(name: str):
        return F.col(f"{alias}.{name}")
    return column


def wide_rows(pairs: DataFrame, *more: Column) -> DataFrame:
    """Merge a joined (h, l) pair into the 30-column wide order row.

    The line's create_time is kept; create_date and create_hour come from the
    header's create_time. ``more`` columns follow.
    """
    h = _side("h")
    l_ = _side("l")
    return pairs.select(
        l_("id").alias("detail_id"), l_("order_id"), l_("sku_id"), l_("order_price"), l_("sku_num"),
        l_("sku_name"), l_("create_time"), l_("split_total_amount"), l_("split_activity_amount"),
        l_("split_coupon_amount"), h("province_id"), h("order_status"), h("user_id"), h("total_amount"),
        h("activity_reduce_amount"), h("coupon_reduce_amount"), h("original_total_amount"),
        h("feight_fee"), h("feight_fee_reduce"), h("expire_time"), h("refundable_time"),
        h("operate_time"),
        timestamp_day(h("create_time")).alias("create_date"),
        timestamp_hour(h("create_time")).alias("create_hour"),
        h("province_name"), h("province_area_code"), h("province_3166_2_code"), h("province_iso_code"),
        h("user_age"), h("user_gender"), *more)


def _version(rows: DataFrame) -> list[str]:
    return [c for c in ("version",) if c in rows.columns]


def header_columns_for_wide(headers: DataFrame) -> DataFrame:
    return headers.select(*HEADER_FOR_WIDE, *_version(headers))


def current_inserts(inserts: DataFrame, side: str) -> DataFrame:
    """(id, version) of the last INSERT of each header or line among stored ``inserts``.

    An envelope delivered again counts at its first position.
    """
    first = inserts.where(F.col("side") == side).groupBy("id", "version").agg(F.min("at").alias("at"))
    return first.groupBy("id").agg(F.max_by("version", "at").alias("version"))


def insert_versions(typed: DataFrame, side: str) -> DataFrame:
    """(side, id, version, at) of typed INSERT rows, by which readers tell pairs that no longer hold."""
    return typed.select(F.lit(side).alias("side"), "id", "version", change_order().alias("at"))


def order_wide_from(enriched: DataFrame, lines: DataFrame, seconds: int | None = JOIN_WINDOW_SECONDS) -> DataFrame:
    """Pair enriched headers (one row per order) with lines into wide rows."""
    line_cols = lines.select("id", "order_id", "sku_id", *LINE_MONEY, "sku_num", "sku_name", "create_time", *_version(lines))
    versions = [F.col(f"{side}.version").alias(name) for side, name in (("l", "line_version"), ("h", "header_version"))
                if _version(lines) and _version(enriched)]
    return wide_rows(order_interval_join(enriched, line_cols, seconds), *versions)


def order_wide(headers: DataFrame, lines: DataFrame, users: DataFrame, provinces: DataFrame,
               change_rows: DataFrame, seconds: int | None = JOIN_WINDOW_SECONDS) -> DataFrame:
    """Wide order rows: enrich headers as of their time (one row per order), then pair them with lines.

    Enriching before the pairing looks the dimensions up once per order
    rather than once per line.
    """
    enriched = enrich_province_as_of(enrich_user_as_of(header_columns_for_wide(headers), users, change_rows),
                                     provinces, change_rows)
    return order_wide_from(enriched, lines, seconds)
