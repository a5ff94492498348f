"""Change-feed decoding, routing and dimensions on hand-built envelopes."""

import datetime

from pyspark.sql import functions as F

from martline.functions.keys import spread_key
from martline.operators import cdc, dims
from martline.plans import jobs, reports, sinks
from martline.schemas import BASE_PROVINCE, USER_INFO
from tests.records import envelope, records


def feed(spark, envelopes, start_offset=0):
    return records(spark, envelopes, topic="ODS_BASE_DB_C", start_offset=start_offset)


def test_every_row_of_a_multi_row_envelope_counts(spark):
    env = envelope("order_detail", "INSERT", [{"id": "1", "order_id": "9"}, {"id": 2, "order_id": "9"}])
    rows = cdc.parse_cdc_rows(feed(spark, [env])).orderBy("position").collect()
    assert [(r["position"], r["pk"]) for r in rows] == [(0, 1), (1, 2)]
    assert rows[1]["row"]["id"] == "2"


def test_redelivered_envelope_is_placed_at_its_first_occurrence(spark):
    env = envelope("order_info", "INSERT", [{"id": "5"}])
    rows = cdc.parse_cdc_rows(feed(spark, [env, {"table": "x"}, env], start_offset=10)).collect()
    assert [(r["offset"], r["pk"]) for r in rows] == [(10, 5)]


def test_rejects_and_reasons(spark):
    values = [None, "{trunc", {"data": None, "table": "t", "type": "ALTER", "pkNames": None, "isDdl": True},
              {"data": [{"id": "1"}], "table": "", "type": "INSERT", "pkNames": ["id"]},
              {"data": [{"id": "1"}], "table": "t", "type": "INSERT", "pkNames": []},
              envelope("t", "INSERT", [{"id": "1"}, {"id": "x"}, {"name": "no key"}])]
    got = sorted((r["offset"], r["position"] if r["position"] is not None else -1, r["reason"])
                 for r in cdc.cdc_rejects(feed(spark, values)).collect())
    assert got == [(0, -1, "null_value"), (1, -1, "bad_json"), (2, -1, "no_data"), (3, -1, "no_table"),
                   (4, -1, "no_key"), (5, 1, "bad_key"), (5, 2, "bad_key")]


def test_routes_and_dropped_tables(spark):
    values = [envelope("order_info", "INSERT", [{"id": "1", "note": None}]),
              envelope("order_info", "UPDATE", [{"id": "1"}]),
              envelope("order_info", "DELETE", [{"id": "1"}]),
              envelope("sku_info", "INSERT", [{"id": "1"}])]
    facts = cdc.fact_rows(cdc.parse_cdc_rows(feed(spark, values))).collect()
    assert sorted(r["topic"] for r in facts) == ["DWD_ORDER_INFO_D", "DWD_ORDER_INFO_I", "DWD_ORDER_INFO_U"]
    assert all("note" not in r["row"] for r in facts)


def test_cells_last_write_wins_and_null_writes_empty(spark):
    values = [envelope("user_info", "INSERT", [{"id": "1", "gender": "M", "birthday": "1990-01-01"}], es=1),
              envelope("user_info", "UPDATE", [{"id": "1", "gender": None}], es=2)]
    rows = cdc.parse_cdc_rows(feed(spark, values))
    cells = {r["column"]: r["value"] for r in dims.dim_cells([], rows, cdc.DIM_TABLES).collect()}
    assert cells == {"id": "1", "gender": "", "birthday": "1990-01-01"}


def test_deletes_keep_the_row_unless_asked(spark):
    users = spark.createDataFrame([(1, "a", None, None, None, None, None, "1", None, "F",
                                    datetime.datetime(2024, 1, 1), None, None)], USER_INFO)
    rows = cdc.parse_cdc_rows(feed(spark, [envelope("user_info", "DELETE", [{"id": "1", "gender": "F"}], es=5)]))
    assert dims.dim_user_current(users, rows).count() == 1
    assert dims.dim_user_current(users, rows, apply_deletes=True).count() == 0


def test_dimension_as_of_a_time(spark):
    provinces = spark.createDataFrame([(1, "Old", "1", "100", "I-1", "P-1")], BASE_PROVINCE)
    rows = cdc.parse_cdc_rows(feed(spark, [envelope("base_province", "UPDATE", [{"id": "1", "name": "New"}], es=100)]))
    versions = dims.dimension_versions(provinces, rows, "base_province", dims.PROVINCE_COLUMNS)
    facts = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "fact long, province_id long")
    got = {r["fact"]: r["_dim_name"] for r in
           dims.as_of_join(facts, "province_id", F.col("fact") + 98, versions, dims.PROVINCE_COLUMNS).collect()}
    assert got == {1: "Old", 2: "New", 3: "New"}


def test_province_report_as_of_a_time(spark, scratch):
    spark.createDataFrame([(1, "Old", "1", "100", "I-1", "P-1")], BASE_PROVINCE).write.parquet(f"{scratch}/base_province.parquet")
    feed(spark, [envelope("base_province", "UPDATE", [{"id": "1", "name": "New"}], es=100),
                 envelope("base_province", "UPDATE", [{"id": "1", "name": "Newest"}], es=200)]
         ).write.parquet(f"{scratch}/change_records.parquet")
    names = [reports.dim_province_current(spark, scratch, at).first()["name"] for at in (99, 100, 199, None)]
    assert names == ["Old", "New", "New", "Newest"]


def test_spread_keys(spark):
    got = spark.createDataFrame([(105,), (12345678901,)], "id long").select(spread_key(F.col("id")).alias("k"))
    assert [r["k"] for r in got.collect()] == ["5010000000", "10987654321"]


def test_stored_dimension_reads_back_as_typed_rows(spark, scratch):
    from tests.conftest import data_dir
    base = data_dir("sf0.001")
    jobs.cdc_route_job(spark, base, scratch)
    users = jobs.read_dimension(spark, scratch, "DIM_USER_INFO")
    current = dims.dim_user_current(jobs.read_table(spark, base, "user_info"),
                                    cdc.parse_cdc_rows(jobs.W.change_records(spark, base)))
    key = ["id", "gender", "birthday", "login_name"]
    assert sorted(map(tuple, users.select(*key).collect()), key=repr) == \
        sorted(map(tuple, current.select(*key).collect()), key=repr)


def test_fact_records_are_json_without_null_cells(spark):
    import json
    facts = cdc.fact_rows(cdc.parse_cdc_rows(feed(spark, [envelope("order_info", "INSERT", [{"id": "1", "note": None}])])))
    rec = cdc.fact_records(facts).first()
    assert (rec["topic"], rec["key"], json.loads(rec["value"])) == ("DWD_ORDER_INFO_I", "1", {"id": "1"})


def test_bucketed_lookup_carries_state_across_buckets(spark):
    provinces = spark.createDataFrame([(1, "Old", "1", "100", "I-1", "P-1")], BASE_PROVINCE)
    changes = [envelope("base_province", "UPDATE", [{"id": "1", "name": "Mid"}], es=5_000),
               envelope("base_province", "UPDATE", [{"id": "1", "area_code": None}], es=9_000),
               envelope("base_province", "UPDATE", [{"id": "1", "name": "New"}], es=9_000),
               envelope("base_province", "INSERT", [{"id": "2", "name": "Late"}], es=20_000)]
    rows = cdc.parse_cdc_rows(feed(spark, changes))
    facts = spark.createDataFrame([(1, 1, 4_999), (2, 1, 5_000), (3, 1, 8_999), (4, 1, 9_000), (5, 1, 50_000),
                                   (6, 2, 19_999), (7, 2, 20_000), (8, None, 9_000), (9, 1, None)],
                                  "fact long, province_id long, at long")
    got = {r["fact"]: (r["_dim_name"], r["_dim_area_code"]) for r in
           dims.as_of_lookup(facts, "province_id", F.col("at"), provinces, rows, "base_province",
                             dims.PROVINCE_COLUMNS, bucket_ms=1_000).collect()}
    assert got == {1: ("Old", "100"), 2: ("Mid", "100"), 3: ("Mid", "100"), 4: ("New", None),
                   5: ("New", None), 6: (None, None), 7: ("Late", None), 8: (None, None), 9: (None, None)}


def test_bare_numbers_keep_their_literal_text(spark):
    text = ('{"data":[{"id":1,"price":39.870,"big": 12345678901234567890.10,"low":-1.50e2,"n":12345678901234567890123,'
            '"note":": 1.50, \\"x\\": 2.50"}],"table":"t","type":"INSERT","pkNames":["id"],"es":5}')
    row = cdc.parse_cdc_rows(feed(spark, [text])).first()
    assert (row["pk"], row["es"]) == (1, 5)
    assert row["row"] == {"id": "1", "price": "39.870", "big": "12345678901234567890.10", "low": "-1.50e2",
                          "n": "12345678901234567890123", "note": ': 1.50, "x": 2.50'}


def test_text_after_the_object_is_no_valid_record(spark):
    good = '{"data":[{"id":"1"}],"table":"t","type":"INSERT","pkNames":["id"],"es":5}'
    values = [f" {good} ", good + '{"b":2}', good + ',{"b":2}', good + "]", good + ",1]", good + "}", good + " x"]
    assert [r["offset"] for r in cdc.parse_cdc_rows(feed(spark, values)).collect()] == [0]
    assert {r["reason"] for r in cdc.cdc_rejects(feed(spark, values)).collect()} == {"bad_json"}


def test_a_redelivery_in_a_later_batch_does_not_undo_a_change_of_the_same_instant(spark, scratch):
    first = envelope("user_info", "UPDATE", [{"id": "1", "gender": "F"}], es=5)
    second = envelope("user_info", "UPDATE", [{"id": "1", "gender": "M"}], es=5)
    paid = [envelope("order_info", "UPDATE", [{"id": "7", "order_status": s}], es=5) for s in ("1001", "1002")]
    batches = [feed(spark, [first, second, *paid]), feed(spark, [first, paid[0]], start_offset=10)]

    for i, batch in enumerate(batches):
        jobs.write_route_batch(batch, scratch, i)
    cells = jobs.read_dim_cells(spark, scratch)
    assert [r["value"] for r in cells.where("column = 'gender'").collect()] == ["M"]
    for i, batch in enumerate(batches):
        jobs.write_order_state_batch(batch, scratch, i)
    assert [(r["id"], r["order_status"]) for r in jobs.read_order_state(spark, scratch).collect()] == [(7, "1002")]


def test_a_feed_read_in_few_pieces_is_kept_in_many(spark, scratch, monkeypatch):
    kept, write = [], sinks.write_batch

    def watched(*args):
        write(*args)
        kept.extend(r.getNumPartitions() for r in spark.sparkContext._jsc.getPersistentRDDs().values())

    monkeypatch.setattr(sinks, "write_batch", watched)
    feed = records(spark, [envelope("order_info", "INSERT", [{"id": str(i)}]) for i in range(40)] + ["{", "{", None],
                   "ODS_BASE_DB_C").repartition(2)
    jobs.write_route_batch(feed, scratch, 0)
    assert kept and min(kept) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert jobs.read_facts(spark, scratch).count() == 40
    assert {tuple(r) for r in jobs.read_cdc_rejects(spark, scratch).select("offset", "reason").collect()} == {
        (40, "bad_json"), (41, "bad_json"), (42, "null_value")}
