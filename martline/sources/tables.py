"""Batch and streaming readers for the warehouse's Parquet tables.

Each table lives at ``<base>/<name>.parquet`` (a file or a folder of files)
and is always read with its declared schema.
"""

from __future__ import annotations

from pyspark.errors import PySparkAttributeError
from pyspark.sql import DataFrame, SparkSession

from martline.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


# Tables holding raw stream records, whose decoding is the expensive step.
STREAM_TABLES = ("log_records", "change_records")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    A stream archive stored in fewer splits than the cluster has cores (one
    large row group, say) is spread over all cores before decoding; archives
    of many files are left as they are.
    """
    df = spark.read.schema(TABLES[name]).parquet(table_path(base, name))
    return spread(df) if name in STREAM_TABLES else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when it has fewer partitions than cores.

    Remote sessions, which have no ``sparkContext``, are left as they are.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
    except (AttributeError, PySparkAttributeError):
        return df
    partitions = df.rdd.getNumPartitions()
    return df.repartition(cores) if partitions < cores else df


def read_stream_table(spark: SparkSession, base: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream: every file that lands in it becomes input.

    Files are taken oldest first, so archives split into files in offset
    order replay in that order.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A one-character class makes the path a glob matching exactly the table,
    # so a table stored as a single file streams as well as a folder does.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
