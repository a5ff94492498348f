"""Idempotent table writes on plain Parquet, resolved on read.

Each batch (or backfill run) writes its rows under ``<day>=.../batch=<id>``
with dynamic partition overwrite, so writing the same batch again replaces
only its own folders. Readers resolve a key's rows across batches: the
earliest event wins for daily activity, the latest batch for upserted rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.plans.stored import read_stored


def write_batch(df: DataFrame, path: str, batch: int, partition_cols: Sequence[str] = ()) -> None:
    """Write one batch of rows; a replayed batch replaces itself and nothing else.

    Rows are gathered by the partition columns first, so a day gets as many
    files as its size needs, however many tasks the rows come from.
    """
    if partition_cols:
        df = df.hint("rebalance", *[F.col(c) for c in partition_cols])
    (df.withColumn("batch", F.lit(int(batch)).cast("bigint"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols, "batch")
     .parquet(path))


def read_restated(spark: SparkSession, path: str, keys: Sequence[str] = ()) -> DataFrame:
    """Rows of each key's latest batch: a batch states all rows of the keys it holds anew.

    Without ``keys``, the latest batch states the whole table.
    """
    stored = read_stored(spark, path)
    latest = stored.groupBy(*keys).agg(F.max("batch").alias("batch")).alias("last")
    same = [F.col(f"now.{c}").eqNullSafe(F.col(f"last.{c}")) for c in (*keys, "batch")]
    return stored.alias("now").join(latest, reduce(and_, same), "left_semi").drop("batch")


def read_earliest(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """Per key, the row that sorts first by ``order`` across all batches."""
    stored = read_stored(spark, path)
    payload = [c for c in columns if c not in keys and c not in order]
    best = stored.groupBy(*keys).agg(F.min(F.struct(*order, *payload)).alias("r"))
    return best.select(*keys, "r.*").select(*columns)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` (a new folder on shared storage) and read it back.

    Cuts the lineage of an intermediate that later steps use several times,
    so it is computed once and a lost executor re-reads files instead of
    recomputing the whole chain.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
