"""Connected components of a graph given as a table of links.

Each round points every node at the smallest node it knows (a star contraction over larger,
then over smaller neighbours), so the number of rounds grows with the logarithm of a
component's size. A round is written to the shared folder, which cuts the lineage. Minimum
neighbours are aggregated before the shuffle, and nothing gathers a component in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.plans.sinks import materialize


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _round(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    larger = (both.join(_smallest(both), "a").where("b > a")
              .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
    smaller = larger.join(_smallest(larger), "a")
    return (smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(smaller.select("a", F.col("least").alias("b"))).distinct())


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``a`` and the smallest node ``b`` reachable from it, for every node but the smallest ones.

    ``links`` has columns a and b, in either order and with repetitions; links of a node to
    itself have no effect.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, step = materialize(links, f"{folder}/links-0"), 0
    before = state(current)
    while before[0]:
        step += 1
        current = materialize(_round(current), f"{folder}/links-{step}")
        after = state(current)
        if after == before:
            break
        before = after
    return current
