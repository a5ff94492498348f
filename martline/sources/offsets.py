"""Stream positions: the ledger of offsets seen, replay from stored offsets, latest positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def offset_ledger(records: DataFrame) -> DataFrame:
    """Per (topic, partition): first offset, next offset to read, and distinct offsets seen.

    Exact copies of a record share its offset and count once; null values count.
    """
    return (records.groupBy("topic", "partition")
            .agg(F.min("offset").alias("first_offset"),
                 (F.max("offset") + 1).alias("next_offset"),
                 F.count_distinct("offset").alias("records")))


def replay_from_offsets(records: DataFrame, start: dict[int, int]) -> DataFrame:
    """Records of the partitions in ``start`` from their stored offset on, unchanged.

    Partitions missing from ``start`` have no stored position, so a reader
    starts after their newest record and returns nothing from the archive.
    The positions are a filter of literals, which reaches the scan.
    """
    wanted = F.lit(False)
    for partition, offset in start.items():
        wanted |= (F.col("partition") == int(partition)) & (F.col("offset") >= int(offset))
    kept = records.where(wanted)
    return kept.select("topic", "partition", "offset", "record_time", "key", "value")


def latest_positions(records: DataFrame) -> DataFrame:
    """Where a reader with no stored position starts: after the newest record of each partition."""
    return (records.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("start_offset")))
