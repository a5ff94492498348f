"""Dashboard queries over the written tables: the read path of a running warehouse.

The registered reports rebuild everything from the raw streams. A running
warehouse instead keeps the DAU table and the wide-order table up to date
with the jobs or streams, and the dashboard reads them: a day filter prunes
each read to that day's folders, so a query touches one or two days however
long the history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.time import check_day
from martline.operators import activity, search
from martline.plans import jobs
from martline.session import run_dir


def _two_days(spark: SparkSession, dau_dir: str, day: str) -> DataFrame:
    day = check_day(day)
    td = F.lit(day).cast("date")
    return jobs.read_dau(spark, dau_dir).where(F.col("dt").isin(td, F.date_sub(td, 1)))


def dau_total(spark: SparkSession, dau_dir: str, day: str) -> DataFrame:
    return activity.dau_total(jobs.read_dau_day(spark, dau_dir, check_day(day)), day)


def dau_by_hour(spark: SparkSession, dau_dir: str, day: str) -> DataFrame:
    return activity.dau_by_hour(jobs.read_dau_day(spark, dau_dir, check_day(day)), day)


def dau_realtime(spark: SparkSession, dau_dir: str, day: str) -> DataFrame:
    return activity.dau_realtime(_two_days(spark, dau_dir, day), day)


def dau_hours_dense(spark: SparkSession, dau_dir: str, day: str) -> DataFrame:
    return activity.dau_hours_dense(_two_days(spark, dau_dir, day), day)


def item_stats(spark: SparkSession, wide_dir: str, keyword: str, day: str, dimension: str) -> DataFrame:
    rows = jobs.read_wide_day(spark, wide_dir, check_day(day))
    return search.item_stats(search.item_match(rows, keyword), dimension)


def item_detail_page(spark: SparkSession, wide_dir: str, keyword: str, day: str, page_no: int = 1,
                     page_size: int = 20) -> DataFrame:
    rows = jobs.read_wide_day(spark, wide_dir, check_day(day))
    return search.item_detail_page(rows, keyword, page_no, page_size, run_dir(spark, "ranking"))
