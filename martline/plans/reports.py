"""Reports and lookups of the dashboard, one function of ``(spark, base)`` each.

Parameters default to the dashboard's opening view (``plans.defaults``);
callers pass their own day, range, keyword or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.text import tokens
from martline.operators import activity, cdc, dims, orders, pagelog, recommend, sales, search, traffic
from martline.functions.time import day_range
from martline.plans import defaults as D
from martline.plans import sinks
from martline.plans import warehouse as W
from martline.session import run_dir
from martline.sources import offsets
from martline.sources.tables import read_table

# ------------------------------------------------------------ page logs


def parse_page_log(spark: SparkSession, base: str) -> DataFrame:
    return pagelog.parse_page_log(W.log_records(spark, base))


def log_rejects(spark: SparkSession, base: str) -> DataFrame:
    return pagelog.log_rejects(W.log_records(spark, base))


def session_entries(spark: SparkSession, base: str) -> DataFrame:
    return pagelog.session_entries(W.log_records(spark, base))


def dau_rows(spark: SparkSession, base: str) -> DataFrame:
    return activity.first_visits(W.log_records(spark, base))


def dau_by_day(spark: SparkSession, base: str) -> DataFrame:
    return activity.dau_by_day(dau_rows(spark, base))


def dau_total(spark: SparkSession, base: str, day: str = D.DAY) -> DataFrame:
    return activity.dau_total(dau_rows(spark, base), day)


def dau_by_hour(spark: SparkSession, base: str, day: str = D.DAY) -> DataFrame:
    return activity.dau_by_hour(dau_rows(spark, base), day)


def dau_realtime(spark: SparkSession, base: str, day: str = D.DAY) -> DataFrame:
    return activity.dau_realtime(dau_rows(spark, base), day)


def dau_hours_dense(spark: SparkSession, base: str, day: str = D.DAY) -> DataFrame:
    return activity.dau_hours_dense(dau_rows(spark, base), day)


def device_retention(spark: SparkSession, base: str) -> DataFrame:
    entries = pagelog.valid_logs(W.log_records(spark, base).select("value")).where(pagelog.is_session_entry())
    return activity.device_retention(entries.select("dt", "mid"))


def uv_by_day_approx(spark: SparkSession, base: str) -> DataFrame:
    return activity.uv_by_day_approx(W.log_records(spark, base))


def pv_by_day(spark: SparkSession, base: str, as_of: str = D.AS_OF, days: int = D.DAYS) -> DataFrame:
    return traffic.pv_by_day(W.log_records(spark, base), as_of, days)


def uv_by_day(spark: SparkSession, base: str, as_of: str = D.AS_OF, days: int = D.DAYS) -> DataFrame:
    return traffic.uv_by_day(W.log_records(spark, base), as_of, days)


def visit_total(spark: SparkSession, base: str, as_of: str = D.AS_OF, days: int = D.DAYS) -> DataFrame:
    return traffic.visit_total(W.log_records(spark, base), as_of, days)


def channel_pv(spark: SparkSession, base: str, as_of: str = D.AS_OF, days: int = D.DAYS) -> DataFrame:
    return traffic.channel_pv(W.log_records(spark, base), as_of, days)


def _sessions(spark: SparkSession, base: str, as_of: str, days: int) -> DataFrame:
    """Session-assigned page views from the range's first day, written once to the shared folder."""
    start, _ = day_range(as_of, days)
    views = traffic.session_views(W.log_records(spark, base), from_day=start)
    return sinks.materialize(views, run_dir(spark, "sessions"))


def channel_bounce_rate(spark: SparkSession, base: str, as_of: str = D.AS_OF, days: int = D.DAYS) -> DataFrame:
    return traffic.channel_bounce_rate(W.log_records(spark, base), as_of, days,
                                       assigned=_sessions(spark, base, as_of, days))


def new_vs_returning(spark: SparkSession, base: str, as_of: str = D.AS_OF, days: int = D.DAYS) -> DataFrame:
    return traffic.new_vs_returning(W.log_records(spark, base), as_of, days,
                                    assigned=_sessions(spark, base, as_of, days))


def page_path(spark: SparkSession, base: str, as_of: str = D.AS_OF, days: int = D.DAYS) -> DataFrame:
    return traffic.page_path(W.log_records(spark, base), as_of, days,
                             assigned=_sessions(spark, base, as_of, days))


def conversion_funnel(spark: SparkSession, base: str, as_of: str = D.AS_OF, days: int = D.DAYS) -> DataFrame:
    return traffic.conversion_funnel(W.log_records(spark, base), as_of, days)


# ------------------------------------------------------------ streams


def offset_ledger(spark: SparkSession, base: str) -> DataFrame:
    return offsets.offset_ledger(W.log_records(spark, base).unionByName(W.change_records(spark, base)))


def stream_replay_from_offsets(spark: SparkSession, base: str, start: dict[int, int] | None = None) -> DataFrame:
    return offsets.replay_from_offsets(W.log_records(spark, base), D.REPLAY_START if start is None else start)


def stream_from_latest(spark: SparkSession, base: str) -> DataFrame:
    return offsets.latest_positions(W.log_records(spark, base).unionByName(W.change_records(spark, base)))


# ------------------------------------------------------------ change feed


def parse_cdc_rows(spark: SparkSession, base: str) -> DataFrame:
    return W.change_rows(spark, base)


def cdc_rejects(spark: SparkSession, base: str) -> DataFrame:
    return cdc.cdc_rejects(W.change_records(spark, base))


def fact_topic_counts(spark: SparkSession, base: str) -> DataFrame:
    return cdc.fact_topic_counts(W.change_rows(spark, base, cdc.FACT_TABLES))


def dim_user_current(spark: SparkSession, base: str, apply_deletes: bool = False,
                     as_of_ms: int | None = None) -> DataFrame:
    """Every user as of now, or after the changes up to ``as_of_ms`` (epoch milliseconds)."""
    return W.users_current(spark, base, apply_deletes, as_of_ms)


def dim_province_current(spark: SparkSession, base: str, as_of_ms: int | None = None) -> DataFrame:
    """Every province as of now, or after the changes up to ``as_of_ms`` (epoch milliseconds)."""
    return W.provinces_current(spark, base, as_of_ms)


def dim_cells(spark: SparkSession, base: str) -> DataFrame:
    snapshots = [dims.snapshot_rows(read_table(spark, base, "user_info"), "user_info"),
                 dims.snapshot_rows(read_table(spark, base, "base_province"), "base_province")]
    return dims.dim_cells(snapshots, W.change_rows(spark, base, cdc.DIM_TABLES), cdc.DIM_TABLES)


def dim_row_keys(spark: SparkSession, base: str) -> DataFrame:
    return dims.dim_row_keys(W.users_current(spark, base).select("id"),
                             W.provinces_current(spark, base).select("id"))


# ------------------------------------------------------------ orders


def order_headers_typed(spark: SparkSession, base: str) -> DataFrame:
    return orders.order_headers_typed(W.change_rows(spark, base, ("order_info",)))


def order_lines_typed(spark: SparkSession, base: str) -> DataFrame:
    return orders.order_lines_typed(W.change_rows(spark, base, ("order_detail",)))


def order_current_state(spark: SparkSession, base: str) -> DataFrame:
    return orders.order_current_state(order_headers_typed(spark, base))


def _headers_and_lines(spark: SparkSession, base: str):
    rows = W.change_rows(spark, base, ("order_info", "order_detail"))
    return W.insert_headers(rows), W.insert_lines(rows)


def order_interval_join(spark: SparkSession, base: str) -> DataFrame:
    headers, lines = _headers_and_lines(spark, base)
    return orders.interval_pairs(headers, lines)


def order_batch_pairing(spark: SparkSession, base: str) -> DataFrame:
    headers, lines = _headers_and_lines(spark, base)
    return orders.order_batch_pairing(headers, lines)


def order_join_unmatched(spark: SparkSession, base: str) -> DataFrame:
    headers, lines = _headers_and_lines(spark, base)
    return orders.order_join_unmatched(headers, lines)


def order_enrich_user(spark: SparkSession, base: str) -> DataFrame:
    rows = W.change_rows(spark, base, ("order_info", "user_info"))
    headers = W.insert_headers(rows).select("id", "user_id", "create_time")
    return orders.enrich_user_as_of(headers, read_table(spark, base, "user_info"), rows).select(
        "id", "user_id", "create_time", "user_gender", "user_age")


def order_enrich_province(spark: SparkSession, base: str) -> DataFrame:
    rows = W.change_rows(spark, base, ("order_info", "base_province"))
    headers = W.insert_headers(rows).select("id", "province_id", "create_time")
    return orders.enrich_province_as_of(headers, read_table(spark, base, "base_province"), rows).select(
        "id", "province_id", "province_name", "province_area_code", "province_3166_2_code",
        "province_iso_code")


def order_total(spark: SparkSession, base: str, as_of: str = D.AS_OF, days: int = D.DAYS) -> DataFrame:
    headers = W.insert_headers(W.change_rows(spark, base, ("order_info",)))
    return sales.order_total(headers, as_of, days)


def orders_by_area(spark: SparkSession, base: str, as_of: str = D.AS_OF, days: int = D.DAYS) -> DataFrame:
    rows = W.change_rows(spark, base, ("order_info", "base_province"))
    provinces = dims.dim_province_current(read_table(spark, base, "base_province"), rows)
    return sales.orders_by_area(W.insert_headers(rows), provinces, as_of, days)


def _lines_and_skus(spark: SparkSession, base: str):
    return W.insert_lines(W.change_rows(spark, base, ("order_detail",))), read_table(spark, base, "sku_info")


def orders_by_category(spark: SparkSession, base: str, as_of: str = D.AS_OF, days: int = D.DAYS,
                       num: int = D.NUM) -> DataFrame:
    lines, skus = _lines_and_skus(spark, base)
    return sales.orders_by_category(lines, skus, as_of, days, num)


def top_products(spark: SparkSession, base: str, as_of: str = D.AS_OF, days: int = D.DAYS,
                 num: int = D.NUM) -> DataFrame:
    lines, skus = _lines_and_skus(spark, base)
    return sales.top_by_orders(lines, skus, "spu_name", as_of, days, num)


def top_brands(spark: SparkSession, base: str, as_of: str = D.AS_OF, days: int = D.DAYS,
               num: int = D.NUM) -> DataFrame:
    lines, skus = _lines_and_skus(spark, base)
    return sales.top_by_orders(lines, skus, "tm_name", as_of, days, num)


def paying_users(spark: SparkSession, base: str, as_of: str = D.AS_OF, days: int = D.DAYS) -> DataFrame:
    rows = W.change_rows(spark, base, ("user_info", "payment_info"))
    users = dims.dim_user_current(read_table(spark, base, "user_info"), rows)
    return sales.paying_users(users, rows.where(F.col("table") == "payment_info"), as_of, days)


def user_total(spark: SparkSession, base: str, as_of: str = D.AS_OF, days: int = D.DAYS) -> DataFrame:
    rows = W.change_rows(spark, base, ("user_info", "order_info"))
    users = dims.dim_user_current(read_table(spark, base, "user_info"), rows)
    return sales.user_total(users, W.insert_headers(rows), as_of, days)


# ------------------------------------------------------------ search


def sku_name_tokens(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sku_info").select("id", tokens(F.col("sku_name")).alias("tokens"))


def _day_rows(spark: SparkSession, base: str, day: str) -> DataFrame:
    return search.day_rows(W.wide_orders(spark, base, day), day)


def item_match(spark: SparkSession, base: str, keyword: str = D.KEYWORD, day: str = D.DAY) -> DataFrame:
    return search.item_match(_day_rows(spark, base, day), keyword).select("detail_id", "sku_name")


def item_match_any(spark: SparkSession, base: str, keyword: str = D.KEYWORD, day: str = D.DAY) -> DataFrame:
    return search.item_match(_day_rows(spark, base, day), keyword, any_token=True).select("detail_id", "sku_name")


def item_match_total(spark: SparkSession, base: str, keyword: str = D.KEYWORD, day: str = D.DAY) -> DataFrame:
    return search.item_match_total(search.item_match(_day_rows(spark, base, day), keyword))


def item_stats_by_gender(spark: SparkSession, base: str, keyword: str = D.KEYWORD, day: str = D.DAY) -> DataFrame:
    return search.item_stats_by_gender(search.item_match(_day_rows(spark, base, day), keyword))


def item_stats_by_age(spark: SparkSession, base: str, keyword: str = D.KEYWORD, day: str = D.DAY) -> DataFrame:
    return search.item_stats_by_age(search.item_match(_day_rows(spark, base, day), keyword))


def item_stats_by_age_band(spark: SparkSession, base: str, keyword: str = D.KEYWORD, day: str = D.DAY) -> DataFrame:
    return search.item_stats_by_age_band(search.item_match(_day_rows(spark, base, day), keyword))


def _day_rows_written(spark: SparkSession, base: str, day: str) -> DataFrame:
    """The day's wide rows written once to the shared folder, for reports that read them twice."""
    return sinks.materialize(_day_rows(spark, base, day), run_dir(spark, "day_rows"))


def item_relevance_rank(spark: SparkSession, base: str, keyword: str = D.KEYWORD, day: str = D.DAY) -> DataFrame:
    return search.item_relevance_rank(_day_rows_written(spark, base, day), keyword,
                                      run_dir(spark, "item_relevance_rank"))


def item_highlight(spark: SparkSession, base: str, keyword: str = D.KEYWORD, day: str = D.DAY) -> DataFrame:
    return search.item_highlight(search.item_match(_day_rows(spark, base, day), keyword), keyword)


def item_detail_page(spark: SparkSession, base: str, keyword: str = D.KEYWORD, day: str = D.DAY,
                     page_no: int = D.PAGE_NO, page_size: int = D.PAGE_SIZE) -> DataFrame:
    return search.item_detail_page(_day_rows_written(spark, base, day), keyword, page_no, page_size,
                                   run_dir(spark, "ranking"))


def snapshot_scan(spark: SparkSession, base: str) -> DataFrame:
    """The user snapshot as exported from the source database, with its declared schema."""
    return read_table(spark, base, "user_info")


def hourly_orders(spark: SparkSession, base: str, day: str = D.DAY) -> DataFrame:
    headers = W.insert_headers(W.change_rows(spark, base, ("order_info",)))
    return sales.hourly_orders(headers, day)


def payment_rate(spark: SparkSession, base: str, as_of: str = D.AS_OF, days: int = D.DAYS) -> DataFrame:
    rows = W.change_rows(spark, base, ("order_info", "payment_info"))
    return sales.payment_rate(W.insert_headers(rows), rows.where(F.col("table") == "payment_info"), as_of, days)


def dau_by_area(spark: SparkSession, base: str, day: str = D.DAY) -> DataFrame:
    return activity.dau_by_area(dau_rows(spark, base), W.provinces_current(spark, base), day)


def order_status_durations(spark: SparkSession, base: str, as_of: str = D.AS_OF, days: int = D.DAYS) -> DataFrame:
    rows = W.change_rows(spark, base, ("order_info", "order_status_log"))
    return sales.order_status_durations(W.insert_headers(rows), rows.where(F.col("table") == "order_status_log"),
                                        as_of, days)


def cart_abandonment(spark: SparkSession, base: str, as_of: str = D.AS_OF, days: int = D.DAYS) -> DataFrame:
    return traffic.cart_abandonment(W.log_records(spark, base), as_of, days,
                                    assigned=_sessions(spark, base, as_of, days))


def search_keywords(spark: SparkSession, base: str, as_of: str = D.AS_OF, days: int = D.DAYS,
                    num: int = 10) -> DataFrame:
    return traffic.search_keywords(W.log_records(spark, base), as_of, days, num)


# ------------------------------------------------------------ recommendations


def product_recommendations(spark: SparkSession, base: str, as_of: str = D.AS_OF, n: int = 10) -> DataFrame:
    """``n`` products for each known user, learned from what happened before ``as_of``.

    Purchases and views are written once to the shared folder, since learning and ranking both use them.
    """
    folder = run_dir(spark, "recommendations")
    rows = W.change_rows(spark, base, ("order_info", "order_detail"))
    bought = sinks.materialize(recommend.purchases(rows, as_of), f"{folder}/purchases")
    views = sinks.materialize(recommend.product_views(W.log_records(spark, base), as_of), f"{folder}/views")
    return recommend.recommend(bought, views, read_table(spark, base, "sku_info"), as_of, n)
