"""Traffic reports over the last 1, 7 or 30 days: views, visitors, channels and sessions.

A page view is a distinct valid log with a page object. A session starts at a
session entry and holds the device's following page views, in (ts, text)
order, up to its next entry; views before a device's first entry belong to no
session. A session's day and channel are its entry's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.functions.time import HOUR_MS, day_range
from martline.operators.pagelog import distinct_page_views, valid_logs

# Pages of the conversion funnel, in step order.
FUNNEL_PAGES = ("home", "good_detail", "cart", "trade", "payment")


def _range_days(spark, start: Column, end: Column) -> DataFrame:
    """One row per day of the report range (at most 30 rows)."""
    return spark.range(1).select(F.explode(F.sequence(start, end)).alias("dt"))


def pv_by_day(records: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    start, end = day_range(as_of, days)
    views = distinct_page_views(records, "dt").where(F.col("dt").between(start, end))
    counts = views.groupBy("dt").agg(F.count(F.lit(1)).alias("pv"))
    return (_range_days(records.sparkSession, start, end)
            .join(F.broadcast(counts), "dt", "left")
            .select("dt", F.coalesce("pv", F.lit(0)).cast("bigint").alias("pv")))


def uv_by_day(records: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Distinct devices per day; copies of a log cannot change a distinct count."""
    start, end = day_range(as_of, days)
    views = valid_logs(records.select("value")).where(F.col("has_page") & F.col("dt").between(start, end))
    counts = views.groupBy("dt").agg(F.count_distinct("mid").alias("uv"))
    return (_range_days(records.sparkSession, start, end)
            .join(F.broadcast(counts), "dt", "left")
            .select("dt", F.coalesce("uv", F.lit(0)).cast("bigint").alias("uv")))


def first_view_days(records: DataFrame) -> DataFrame:
    """Each device's earliest page-view day in the whole table."""
    views = valid_logs(records.select("value")).where(F.col("has_page"))
    return views.groupBy("mid").agg(F.min("dt").alias("first_dt"))


def visit_total(records: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Page views, devices and new devices of the range, from one row per device."""
    start, end = day_range(as_of, days)
    devices = distinct_page_views(records, "dt", "mid").groupBy("mid").agg(
        F.min("dt").alias("first_dt"), F.count_if(F.col("dt").between(start, end)).alias("pv"))
    return devices.agg(F.coalesce(F.sum("pv"), F.lit(0)).alias("pv"), F.count_if(F.col("pv") > 0).alias("uv"),
                       F.count_if(F.col("first_dt").between(start, end)).alias("new_count"))


def channel_pv(records: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    start, end = day_range(as_of, days)
    views = distinct_page_views(records, "dt", "ch").where(F.col("dt").between(start, end))
    return views.groupBy("ch").agg(F.count(F.lit(1)).alias("pv"))


def conversion_funnel(records: DataFrame, as_of: str, days: int = 7,
                      pages: tuple[str, ...] = FUNNEL_PAGES) -> DataFrame:
    """Devices with a view of each funnel page in the range; steps counted independently."""
    start, end = day_range(as_of, days)
    spark = records.sparkSession
    views = valid_logs(records.select("value")).where(
        F.col("has_page") & F.col("dt").between(start, end) & F.col("page_id").isin(*pages))
    devices = views.groupBy("page_id").agg(F.count_distinct("mid").alias("devices"))
    steps = spark.createDataFrame([(i + 1, p) for i, p in enumerate(pages)], "step int, page_id string")
    funnel = (steps.join(F.broadcast(devices), "page_id", "left")
              .select("step", "page_id", F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices")))
    first = F.max(F.when(F.col("step") == 1, F.col("devices"))).over(Window.partitionBy())
    return funnel.select("step", "page_id", "devices",
                         F.when(first > 0, F.col("devices") / first).alias("rate"))


# ---------------------------------------------------------------- sessions

def session_views(records: DataFrame, from_day: Column | None = None,
                  bucket_ms: int = HOUR_MS) -> DataFrame:
    """Assign every distinct page view to its session.

    The ordering work is split by (device, time bucket) rather than by device,
    so one very active device is spread over many tasks:

    1. within a bucket, a running count of entries gives a local session number;
    2. per device, a running sum of the per-bucket entry counts (one row per
       bucket) turns it into the device-wide session number.

    Restricting to views from ``from_day`` on is exact for sessions whose entry
    day is on or after it: an earlier view belongs to an earlier entry.
    Returns mid, session_no (from 1), bucket, pos (order within the bucket),
    ts, is_entry, dt, ch, page_id, during_time.
    """
    views = distinct_page_views(records, "mid", "ts", "value", "dt", "ch", "page_id",
                                "during_time", "last_page_id")
    if from_day is not None:
        views = views.where(F.col("dt") >= from_day)
    views = (views.withColumn("is_entry", F.col("last_page_id").isNull())
             .withColumn("bucket", F.floor(F.col("ts") / F.lit(bucket_ms))))
    local = Window.partitionBy("mid", "bucket").orderBy("ts", "value")
    views = (views.withColumn("local_no", F.sum(F.col("is_entry").cast("int")).over(
                 local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("pos", F.row_number().over(local)))
    per_bucket = views.groupBy("mid", "bucket").agg(F.sum(F.col("is_entry").cast("int")).alias("n_entries"))
    before = Window.partitionBy("mid").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("entries_before", F.coalesce(F.sum("n_entries").over(before), F.lit(0)))
    assigned = (views.join(per_bucket.select("mid", "bucket", "entries_before"), ["mid", "bucket"])
                .withColumn("session_no", (F.col("entries_before") + F.col("local_no")).cast("bigint")))
    return (assigned.where(F.col("session_no") > 0)
            .select("mid", "session_no", "bucket", "pos", "ts", "is_entry", "dt", "ch", "page_id",
                    "during_time"))


def session_summary(assigned: DataFrame) -> DataFrame:
    """One row per session: its entry's day and channel, page views and summed duration."""
    return (assigned.groupBy("mid", "session_no")
            .agg(F.max(F.when(F.col("is_entry"), F.struct("dt", "ch"))).alias("entry"),
                 F.count(F.lit(1)).alias("pages"),
                 F.sum(F.coalesce("during_time", F.lit(0))).alias("during_ms"))
            .select("mid", "session_no", F.col("entry.dt").alias("dt"), F.col("entry.ch").alias("ch"),
                    "pages", "during_ms"))


def channel_bounce_rate(records: DataFrame, as_of: str, days: int = 7,
                        assigned: DataFrame | None = None) -> DataFrame:
    """One-page sessions per channel; ``assigned`` may pass precomputed ``session_views``."""
    start, end = day_range(as_of, days)
    if assigned is None:
        assigned = session_views(records, from_day=start)
    sessions = session_summary(assigned).where(F.col("dt").between(start, end))
    out = sessions.groupBy("ch").agg(F.count(F.lit(1)).alias("sessions"),
                                    F.count_if(F.col("pages") == 1).alias("bounces"))
    return out.withColumn("bounce_rate", F.lit(100.0) * F.col("bounces") / F.col("sessions"))


def new_vs_returning(records: DataFrame, as_of: str, days: int = 7,
                     assigned: DataFrame | None = None) -> DataFrame:
    """New devices (first page view ever in the range) against returning ones.

    Views and sessions are reduced per device before they meet the per-device
    new/old flag, so the join moves one row per device.
    """
    start, end = day_range(as_of, days)
    spark = records.sparkSession
    flags = first_view_days(records).select(
        "mid", F.col("first_dt").between(start, end).alias("is_new"))
    views = distinct_page_views(records, "dt", "mid").where(F.col("dt").between(start, end))
    per_device_views = views.groupBy("mid").agg(F.count(F.lit(1)).alias("pv"))
    if assigned is None:
        assigned = session_views(records, from_day=start)
    sessions = session_summary(assigned).where(F.col("dt").between(start, end))
    per_device_sessions = sessions.groupBy("mid").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("pages") == 1).alias("bounces"),
        F.sum("during_ms").alias("during_ms"), F.sum("pages").alias("pages"))
    per_device = (per_device_views.join(per_device_sessions, "mid", "full_outer")
                  .join(flags, "mid", "inner"))
    groups = per_device.groupBy("is_new").agg(
        F.sum("pv").alias("pv"), F.count_if(F.col("pv") > 0).alias("uv"),
        F.sum("sessions").alias("sessions"), F.sum("bounces").alias("bounces"),
        F.sum("during_ms").alias("during_ms"), F.sum("pages").alias("pages"))
    labels = spark.createDataFrame([("new", True), ("old", False)], "visitor string, is_new boolean")
    g = labels.join(F.broadcast(groups), "is_new", "left")
    has_sessions = F.coalesce(F.col("sessions"), F.lit(0)) > 0
    return g.select(
        "visitor",
        F.coalesce("pv", F.lit(0)).cast("bigint").alias("pv"),
        F.coalesce("uv", F.lit(0)).cast("bigint").alias("uv"),
        F.when(has_sessions, F.lit(100.0) * F.col("bounces") / F.col("sessions")).otherwise(0.0).alias("bounce_rate"),
        F.when(has_sessions, F.col("during_ms") / F.col("sessions")).otherwise(0.0).alias("avg_during_ms"),
        F.when(has_sessions, F.col("pages") / F.col("sessions")).otherwise(0.0).alias("avg_pages"))


def page_path(records: DataFrame, as_of: str, days: int = 7,
              assigned: DataFrame | None = None) -> DataFrame:
    """Moves from view k to view k + 1 of each session in the range, counted by step.

    A session's views may span time buckets. Within a bucket, the next view is
    found with ``lead``; the move out of a bucket segment comes from the
    segment summaries (one row per session and bucket), whose running sums
    also give every view its step number.
    """
    start, end = day_range(as_of, days)
    if assigned is None:
        assigned = session_views(records, from_day=start)
    in_range = (session_summary(assigned).where(F.col("dt").between(start, end))
                .select("mid", "session_no"))
    segments = (assigned.groupBy("mid", "session_no", "bucket")
                .agg(F.count(F.lit(1)).alias("seg_n"), F.min("pos").alias("first_pos"),
                     F.min_by("page_id", "pos").alias("first_page"),
                     F.max_by("page_id", "pos").alias("last_page")))
    seg_order = Window.partitionBy("mid", "session_no").orderBy("bucket")
    segments = (segments
                .withColumn("seg_start", F.coalesce(F.sum("seg_n").over(
                    seg_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                .withColumn("next_first_page", F.lead("first_page").over(seg_order))
                .withColumn("has_next", F.lead("bucket").over(seg_order).isNotNull()))
    within = Window.partitionBy("mid", "bucket").orderBy("pos")
    inner = (assigned
             .withColumn("next_page", F.lead("page_id").over(within))
             .withColumn("next_session", F.lead("session_no").over(within))
             .where(F.col("next_session") == F.col("session_no"))
             .join(segments.select("mid", "session_no", "bucket", "seg_start", "first_pos"),
                   ["mid", "session_no", "bucket"])
             .select("mid", "session_no",
                     (F.col("seg_start") + F.col("pos") - F.col("first_pos") + 1).alias("step"),
                     F.col("page_id").alias("source"), F.col("next_page").alias("target")))
    across = (segments.where(F.col("has_next"))
              .select("mid", "session_no", (F.col("seg_start") + F.col("seg_n")).alias("step"),
                      F.col("last_page").alias("source"), F.col("next_first_page").alias("target")))
    moves = inner.unionByName(across).join(in_range, ["mid", "session_no"], "left_semi")
    return (moves.groupBy("step", "source", "target")
            .agg(F.count(F.lit(1)).alias("value"))
            .select(F.col("step").cast("int").alias("step"), "source", "target", "value"))


def cart_abandonment(records: DataFrame, as_of: str, days: int = 7,
                     assigned: DataFrame | None = None) -> DataFrame:
    """Per channel, sessions of the range that viewed the cart, and those with no trade page.

    A session abandons its cart when it has a cart view and no trade view;
    ``abandon_rate`` is their share of the cart sessions.
    """
    start, end = day_range(as_of, days)
    if assigned is None:
        assigned = session_views(records, from_day=start)
    flags = (assigned.groupBy("mid", "session_no")
             .agg(F.max(F.when(F.col("is_entry"), F.struct("dt", "ch"))).alias("entry"),
                  F.max((F.col("page_id") == "cart").cast("int")).alias("cart"),
                  F.max((F.col("page_id") == "trade").cast("int")).alias("trade"))
             .where(F.col("entry.dt").between(start, end) & (F.col("cart") == 1)))
    out = flags.groupBy(F.col("entry.ch").alias("ch")).agg(
        F.count(F.lit(1)).alias("cart_sessions"),
        F.count_if(F.coalesce(F.col("trade"), F.lit(0)) == 0).alias("abandoned"))
    return out.withColumn("abandon_rate", F.col("abandoned") / F.col("cart_sessions"))


def search_keywords(records: DataFrame, as_of: str, days: int = 7, num: int = 10) -> DataFrame:
    """Per day of the range, the ``num`` keywords searched most often (ties by keyword).

    Searches are distinct page views whose item is a keyword. Counts are
    aggregated per (day, keyword) before ranking, so the ranking window holds
    one row per keyword of a day.
    """
    start, end = day_range(as_of, days)
    views = (distinct_page_views(records, "dt", "item", "item_type")
             .where(F.col("dt").between(start, end) & (F.col("item_type") == "keyword") & F.col("item").isNotNull()))
    counts = views.groupBy("dt", F.col("item").alias("keyword")).agg(F.count(F.lit(1)).alias("searches"))
    rank = F.row_number().over(Window.partitionBy("dt").orderBy(F.desc("searches"), F.asc("keyword")))
    return (counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= num)
            .select("dt", "rank", "keyword", "searches"))
