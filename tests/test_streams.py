"""Streams equal their batch jobs whatever the batch boundaries, stops and restarts."""

import datetime
import json
import os

from pyspark.sql import functions as F
from martline.plans import jobs
from martline.sources.tables import read_table
from tests.conftest import data_dir
from tests.helpers import norm
from tests.records import envelope, records

SOURCE = data_dir("sf0.001")


def split_table(spark, name, target, parts):
    """Write a table into ``parts`` files of consecutive offsets per partition, in order."""
    table = read_table(spark, SOURCE, name)
    bounds = table.agg(F.max("offset")).first()[0] + 1
    folder = os.path.join(target, f"{name}.parquet")
    for i in range(parts):
        lo, hi = bounds * i // parts, bounds * (i + 1) // parts
        table.where((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1) \
            .write.mode("append").parquet(folder)
        yield folder


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_replayed_batch_changes_nothing(spark, scratch):
    records = read_table(spark, SOURCE, "log_records")
    jobs.write_dau_batch(records, scratch, 7)
    before = rows(jobs.read_dau(spark, scratch))
    files_before = sorted(os.listdir(scratch))
    jobs.write_dau_batch(records, scratch, 7)
    assert rows(jobs.read_dau(spark, scratch)) == before
    assert sorted(os.listdir(scratch)) == files_before


def test_a_stream_batch_sees_the_province_as_it_is_then(spark, scratch):
    dims_dir, named = os.path.join(scratch, "dims"), []
    ids = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    for i, name in enumerate(["North", "South"]):
        change = records(spark, [envelope("base_province", "UPDATE", [{"id": "1", "name": name}, {"id": "2", "name": "x"}], es=i)],
                         "ODS", start_offset=i)
        jobs.write_route_batch(change, dims_dir, i)
        named.append([tuple(r) for r in jobs.read_dimension_rows(spark, dims_dir, "DIM_BASE_PROVINCE", ["name"], ids).collect()])
    assert named == [[(1, "North")], [(1, "South")]]
