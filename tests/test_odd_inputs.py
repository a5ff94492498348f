"""Inputs that leave a table empty, lack a time or carry an impossible one."""

from martline.operators import pagelog
from martline.operators.dims import dimension_versions
from martline.schemas import BASE_PROVINCE
from tests.records import envelope, page_log, records
from tests.test_orders import rows_of

JAN15 = 1_705_276_800_000


def test_a_time_beyond_all_dates_rejects_only_its_own_log(spark):
    logs = records(spark, [page_log("a", JAN15 * 1_000_000, {}), page_log("b", JAN15, {})])
    assert [(r["offset"], r["reason"]) for r in pagelog.log_rejects(logs).collect()] == [(0, "bad_ts")]
    assert [r["mid"] for r in pagelog.session_entries(logs).collect()] == ["b"]


def test_a_province_change_without_time_adds_no_version(spark):
    snapshot = spark.createDataFrame([(1, "North", "1", "110000", "CN-11", "CN-BJ")], BASE_PROVINCE)
    changes = rows_of(spark, [envelope("base_province", "UPDATE", [{"id": "1", "name": "South"}], es=None),
                              envelope("base_province", "UPDATE", [{"id": "1", "name": "West"}], es=JAN15)])
    got = dimension_versions(snapshot, changes, "base_province", ["name"]).collect()
    assert sorted((r["valid_from"] or 0, r["valid_to"], r["name"]) for r in got) == [(0, JAN15, "North"), (JAN15, None, "West")]
