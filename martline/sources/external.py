"""Readers for live systems: a source database over JDBC and message topics over Kafka.

Both return the same columns as the archived tables, so every operator runs
unchanged on live input. They need the JDBC driver or the Kafka connector on
the cluster's classpath.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.schemas import TABLES


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def snapshot_scan_jdbc(spark: SparkSession, url: str, table: str, lower: int, upper: int,
                       partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a snapshot table in ``partitions`` parallel id ranges with its declared schema.

    Spark's JDBC ranges are open at both ends: ids below ``lower`` (and null
    ids) go to the first range and ids above ``upper`` to the last, so no row
    is lost at a boundary. Column types come from the declared schema, never
    from the database.
    """
    schema = TABLES[table]
    reader = (spark.read.format("jdbc")
              .option("url", url).option("dbtable", table)
              .option("partitionColumn", "id").option("lowerBound", str(lower))
              .option("upperBound", str(upper)).option("numPartitions", str(partitions))
              .option("customSchema", _ddl(schema)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def subscribe(spark: SparkSession, servers: str, topic: str,
              start: dict[int, int] | None = None) -> DataFrame:
    """Subscribe to a topic as a stream of (topic, partition, offset, record_time, key, value).

    With no stored position the stream starts after the newest record present
    at start time; with ``start`` each listed partition starts at its offset.
    After the first run the query's checkpoint decides where to resume.
    """
    starting = "latest" if not start else json.dumps({topic: {str(p): int(o) for p, o in start.items()}})
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting)
           .option("failOnDataLoss", "true")
           .load())
    return raw.select("topic", "partition", "offset", F.col("timestamp").alias("record_time"),
                      F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def publish(df: DataFrame, servers: str, checkpoint: str, topic_col: str = "topic"):
    """Send a stream of (topic, key, value) rows to the topic named on each row."""
    return (df.select(F.col(topic_col).alias("topic"), F.col("key").cast("string"), F.col("value").cast("string"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("checkpointLocation", checkpoint)
            .start())
