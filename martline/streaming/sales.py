"""Live revenue per day and brand, kept correct while lines are inserted again or delivered twice.

For every order line, the stream's state remembers what the line last added to
which group. A new version of the line takes that back and adds its own share,
so each micro-batch only writes small corrections, and the sum of all
corrections is the revenue of the lines as they are now. Lines with neighbouring
ids, which mostly arrive together, share one state entry, so a batch calls Python
once for each such block and not once for each line.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from martline.functions.time import timestamp_day
from martline.operators import cdc, orders
from martline.plans import sinks
from martline.plans.stored import read_stored
from martline.streaming.jobs import TRIGGER_INTERVAL, start

GROUP = ["dt", "tm_name"]
FIGURES = ["lines", "sku_num", "cents"]
# A version's place in change order, which envelope it came in, and what it adds to which group.
PLACE = ["partition", "offset", "position"]
VERSION = [*PLACE, "env_key", *GROUP, "sku_num", "cents"]
# 256 neighbouring ids form a block; its state is a row (id, es, *version) for each version kept.
BLOCK_BITS = 8
STATE = ("versions array<struct<id:bigint,es:bigint,partition:int,offset:bigint,position:int,env_key:string,"
         "dt:string,tm_name:string,sku_num:bigint,cents:bigint>>")
NO_TIME = -(2 ** 63)


def line_versions(change_stream: DataFrame, products: DataFrame) -> DataFrame:
    """Inserted order lines with their day and brand, free of null numbers and with the amount in cents."""
    rows = cdc.change_rows_per_record(change_stream, ("order_detail",)).where(F.col("type") == "INSERT")
    brands = products.select(F.col("id").alias("sku_id"), "tm_name")
    lines = orders.order_lines_typed(rows).join(brands, "sku_id", "left")
    return lines.select(
        "id", F.coalesce("es", F.lit(NO_TIME)).alias("es"), *PLACE, F.hex("env_key").alias("env_key"),
        timestamp_day(F.col("create_time")).cast("string").alias("dt"), "tm_name",
        F.coalesce("sku_num", F.lit(0)).alias("sku_num"), (F.col("split_total_amount") * 100).cast("bigint").alias("cents"))


def revise(versions: list[tuple], es: int, batch: Iterable[tuple]) -> tuple[int, list[tuple]]:
    """The versions of a line that tie on its latest ``es``, after ``batch`` of (es, *version).

    An envelope delivered again counts at its first position, which matters
    only among versions of the same instant; so these are all kept.
    """
    kept = {(v[3], v[2]): v for v in versions}
    for at, *version in batch:
        if at > es or not kept:
            es, kept = at, {}
        if at == es:
            same = (version[3], version[2])
            kept[same] = min(kept.get(same, tuple(version)), tuple(version), key=lambda v: v[:3])
    return es, list(kept.values())


def _share(versions: list[tuple]) -> tuple | None:
    """What a line adds to which group: its last version in change order."""
    return max(versions, key=lambda v: v[:3])[4:] if versions else None


def _corrections(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the new versions of a block's lines change: each old share taken back, each new one added."""
    lines: dict[int, tuple[int, list[tuple]]] = {}
    for line, es, *version in state.get[0] if state.exists else ():
        lines.setdefault(line, (es, []))[1].append(tuple(version))
    arrived = defaultdict(list)
    for batch in batches:
        for line, *row in zip(*[batch[c].tolist() for c in ("id", "es", *VERSION)], strict=True):
            arrived[line].append(row)
    shares = []
    for line, rows in arrived.items():
        es, before = lines.get(line, (NO_TIME, []))
        lines[line] = revise(before, es, rows)
        old, new = _share(before), _share(lines[line][1])
        if old != new:
            shares += [(*share[:2], sign, sign * share[2], sign * share[3]) for share, sign in ((old, -1), (new, 1)) if share]
    state.update(([(line, es, *version) for line, (es, versions) in lines.items() for version in versions],))
    if shares:
        yield pd.DataFrame(shares, columns=[*GROUP, *FIGURES])


def start_brand_sales_stream(change_stream: DataFrame, products: DataFrame, out: str, checkpoint: str,
                             trigger: str = TRIGGER_INTERVAL, state_partitions: int | None = None) -> StreamingQuery:
    """Keep the corrections of every micro-batch; a batch replayed after a failure replaces its own.

    A line may be inserted again at any time, so its state is never dropped; it
    is one short row for each line. ``state_partitions`` is fixed by the first start.
    """
    versions = line_versions(change_stream, products).withColumn("block", F.shiftright("id", BLOCK_BITS))
    corrections = (versions.groupBy("block").applyInPandasWithState(
        _corrections, "dt string, tm_name string, lines bigint, sku_num bigint, cents bigint", STATE, "append",
        GroupStateTimeout.NoTimeout))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(F.col("dt").cast("date").alias("dt"), "tm_name").agg(
            F.sum("lines").alias("lines"), F.sum("sku_num").alias("sku_num"),
            (F.sum(F.col("cents").cast("decimal(28,0)")) / 100).cast("decimal(38,2)").alias("amount"))
        sinks.write_batch(sums.where("lines <> 0 OR sku_num <> 0 OR amount <> 0"), f"{out}/brand_sales", batch_id, ["dt"])

    return start(corrections, handle, checkpoint, trigger, shuffle_partitions=state_partitions)


def read_brand_sales(spark: SparkSession, out: str) -> DataFrame:
    """Revenue per day and brand: the sum of all corrections, without groups that lost their last line."""
    return (read_stored(spark, f"{out}/brand_sales").groupBy(*GROUP)
            .agg(F.sum("lines").alias("lines"), F.sum("sku_num").alias("sku_num"),
                 F.sum("amount").cast("decimal(26,2)").alias("amount"))
            .where(F.col("lines") > 0))
