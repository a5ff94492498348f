"""Physical plans: pruning, single parse, no Python in the hot path, runtime broadcasts."""

import pytest
from pyspark.sql import functions as F

from martline.operators import pagelog
from martline.plans import jobs, reports
from martline.sources.tables import read_table
from tests.conftest import data_dir

BASE = data_dir("sf0.001")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["dau_realtime", "page_path", "new_vs_returning", "item_detail_page",
                                  "orders_by_category", "user_total", "dim_cells", "order_enrich_user"])
def test_no_python_in_report_plans(spark, name):
    text = plan(getattr(reports, name)(spark, BASE))
    assert not any(node in text for node in PYTHON_NODES)


def test_log_scan_reads_only_the_value_column(spark):
    text = plan(reports.dau_realtime(spark, BASE))
    assert "ReadSchema: struct<value:string>" in spark_formatted(reports.dau_realtime(spark, BASE))
    assert "from_json" in text


def spark_formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_logs_are_parsed_once_per_row(spark):
    valid = pagelog.valid_logs(read_table(spark, BASE, "log_records").select("value"))
    optimized = valid._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json(") == 1


def test_day_reads_of_written_tables_prune_partitions(spark, scratch):
    jobs.dau_job(spark, BASE, scratch)
    dau_day = jobs.read_dau(spark, scratch).where(F.col("dt") == F.lit("2025-06-15").cast("date"))
    assert "PartitionFilters: [isnotnull(dt" in spark_formatted(dau_day)
    jobs.order_wide_job(spark, BASE, scratch)
    wide_day = jobs.read_wide(spark, scratch).where(F.col("create_date") == F.lit("2025-06-15").cast("date"))
    assert "PartitionFilters: [isnotnull(create_date" in spark_formatted(wide_day)


def test_provinces_are_broadcast_at_run_time(spark):
    text = final_plan(reports.order_enrich_province(spark, BASE))
    assert "isFinalPlan=true" in text and "BroadcastHashJoin" in text


def test_serving_queries_read_only_their_days(spark, scratch):
    from martline.plans import serving
    jobs.dau_job(spark, BASE, scratch)
    jobs.order_wide_job(spark, BASE, scratch)
    day = "2025-06-15"
    assert "PartitionFilters: [dt#" in spark_formatted(serving.dau_realtime(spark, scratch, day))
    page = serving.item_detail_page(spark, scratch, "Red", day)
    assert "PartitionFilters: [isnotnull(create_date" in spark_formatted(page)
    from tests.helpers import norm
    same = sorted(map(tuple, serving.dau_realtime(spark, scratch, day).collect()))
    assert same == sorted(map(tuple, reports.dau_realtime(spark, BASE, day).collect()))
    got = [tuple(norm(v) for v in r) for r in page.orderBy("rank").collect()]
    want = [tuple(norm(v) for v in r) for r in reports.item_detail_page(spark, BASE, "Red", day).orderBy("rank").collect()]
    assert got == want
