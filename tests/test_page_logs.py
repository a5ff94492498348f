"""Decoding, quarantine, session entries and daily activity on hand-built logs."""

import datetime

from martline.operators import pagelog
from tests.records import page_log, records

DAY_MS = 86_400_000
# 2024-01-15 00:00:00 UTC in epoch milliseconds.
JAN15 = 1_705_276_800_000


def test_rejects_get_one_reason_each_and_quoted_ts_is_valid(spark):
    values = [None, "{bad", "[1, 2]", {"common": {"mid": ""}, "ts": 1},
              {"common": {"mid": 7}, "ts": 1}, {"common": {"mid": "m"}},
              {"common": {"mid": "m"}, "ts": "12x"}, {"common": {"mid": "m"}, "ts": 1.5},
              {"common": {"mid": "m"}, "ts": "1749000000000"}]
    got = {r["offset"]: r["reason"] for r in pagelog.log_rejects(records(spark, values)).collect()}
    assert got == {0: "null_value", 1: "bad_json", 2: "bad_json", 3: "no_mid", 4: "no_mid",
                   5: "bad_ts", 6: "bad_ts", 7: "bad_ts"}


def test_copies_give_one_reject_but_redeliveries_two(spark):
    recs = records(spark, ["{bad", "{bad"])
    copies = recs.unionByName(recs.where("offset = 0"))
    assert pagelog.log_rejects(copies).count() == 2


def test_session_entry_rules(spark):
    values = [page_log("a", JAN15, {}),                                  # empty page: entry
              page_log("b", JAN15, {"last_page_id": None, "page_id": "home"}),  # JSON null: entry
              page_log("c", JAN15, {"last_page_id": "", "page_id": "home"}),    # "" is not
              page_log("d", JAN15)]                                     # no page: not
    got = sorted(r["mid"] for r in pagelog.session_entries(records(spark, values)).collect())
    assert got == ["a", "b"]


def test_text_fields_keep_digits_and_exact_text(spark):
    values = [{"common": {"mid": " M1 ", "uid": 42, "ch": "Web"}, "page": {"page_id": "home", "during_time": 7},
               "ts": JAN15}]
    row = pagelog.parse_page_log(records(spark, values)).first()
    assert (row["mid"], row["uid"], row["ch"], row["during_time"]) == (" M1 ", "42", "Web", 7)
    assert (row["dt"], row["hr"]) == (datetime.date(2024, 1, 15), "00")


def test_approximate_visitors_within_five_percent(spark):
    from pyspark.sql import functions as F

    from martline.plans import reports
    from tests.conftest import data_dir
    base = data_dir("sf0.01")
    approx = {r["dt"]: r["uv_estimate"] for r in reports.uv_by_day_approx(spark, base).collect()}
    views = pagelog.valid_logs(reports.W.log_records(spark, base).select("value")).where(F.col("has_page"))
    exact = {r["dt"]: r["uv"] for r in views.groupBy("dt").agg(F.count_distinct("mid").alias("uv")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
