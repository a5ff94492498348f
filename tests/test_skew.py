"""Algorithms that split hot keys by time bucket give the same answers as whole-key computations."""

from collections import Counter

from pyspark.sql import functions as F

from martline.operators import dims, orders, traffic
from martline.plans import warehouse as W
from martline.sources.tables import read_table
from tests.conftest import data_dir

BASE = data_dir("sf0.001")


def brute_force_sessions(views):
    """Sessions by scanning each device's views in (ts, text) order."""
    by_device = {}
    for v in views:
        by_device.setdefault(v["mid"], []).append(v)
    sessions, moves = {}, Counter()
    for mid, rows in by_device.items():
        rows.sort(key=lambda r: (r["ts"], r["value"]))
        current = None
        for r in rows:
            if r["last_page_id"] is None:
                current = [r]
                sessions[(mid, r["ts"], r["value"])] = current
            elif current is not None:
                current.append(r)
    for views_of in sessions.values():
        for k in range(len(views_of) - 1):
            moves[(k + 1, views_of[k]["page_id"], views_of[k + 1]["page_id"])] += 1
    summary = Counter((s[0]["dt"], s[0]["ch"], len(s)) for s in sessions.values())
    return summary, moves


def test_sessions_split_into_one_second_buckets_match_a_whole_device_scan(spark):
    records = read_table(spark, BASE, "log_records")
    views = traffic.distinct_page_views(records, "mid", "ts", "value", "dt", "ch", "page_id",
                                        "last_page_id").collect()
    summary, moves = brute_force_sessions(views)
    assigned = traffic.session_views(records, bucket_ms=1000)
    got = Counter((r["dt"], r["ch"], r["pages"]) for r in traffic.session_summary(assigned).collect())
    assert got == summary
    # A 30-day range ending after the table's last day holds every session of it.
    assert max(v["dt"] for v in views).isoformat() < "2025-07-01"
    path = traffic.page_path(records, "2025-07-02", 30, assigned=assigned)
    assert Counter({(r["step"], r["source"], r["target"]): r["value"] for r in path.collect()}) == moves


def test_bucketed_lookup_equals_the_versions_join(spark):
    rows = W.change_rows(spark, BASE, W.ORDER_TABLES)
    headers = W.insert_headers(rows).select("id", "user_id", "create_time")
    users = read_table(spark, BASE, "user_info")
    at = F.unix_millis(F.col("create_time"))
    bucketed = dims.as_of_lookup(headers, "user_id", at, users, rows, "user_info", ("gender", "birthday"),
                                 bucket_ms=60_000)
    versions = dims.dimension_versions(users, rows, "user_info", ("gender", "birthday"))
    joined = dims.as_of_join(headers, "user_id", at, versions, ("gender", "birthday"))
    key = ["id", "_dim_gender", "_dim_birthday"]
    assert sorted(map(tuple, bucketed.select(*key).collect()), key=repr) == \
        sorted(map(tuple, joined.select(*key).collect()), key=repr)
    assert bucketed.count() == headers.count()
    assert orders.enrich_user_as_of(headers, users, rows).count() == headers.count()
