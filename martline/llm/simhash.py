"""Near-duplicate documents by SimHash fingerprints at a small bit distance.

Candidates come from the pigeonring principle. The 64 bits form a ring of segments. If two
fingerprints differ in at most ``distance`` bits, then from some segment on every chain of
consecutive segments keeps its differences within its proportional share of that budget. The
first segments' share is below one bit, so they are equal and serve as a join key; the longer
chains are checked in the join, before the whole distance.

Thousands of variants of one text can share a key. Such keys are not joined with themselves:
two values at most two bits apart have a value in common that is at most one bit from each, and
at most 65 values lie within one bit of any. Grouping by such midpoints finds the same links in
time linear in the number of fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.llm.components import connected_components
from martline.plans.sinks import materialize
from martline.session import run_dir

BITS = 64
#: Keys with more fingerprints than this are linked by midpoints.
PAIRWISE = 32


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """Bits set in over half of the shingles' XXH64 values; zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in runs], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of each row; a null text has no words."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([simhash(t, shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": values})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def ring(distance: int, segments: int) -> list[list[tuple[int, int]]]:
    """For each segment, the chains that start there: the mask of their bits and the differences allowed."""
    bounds = [BITS * i // segments for i in range(segments + 1)]
    masks = [(1 << bounds[i + 1]) - (1 << bounds[i]) for i in range(segments)]
    return [[(_signed(sum(masks[(i + k) % segments] for k in range(n))), distance * n // segments)
             for n in range(1, segments + 1)] for i in range(segments)]


def _far(a: str, b: str, mask: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)).bitwiseAND(F.lit(mask)))


def near_links(values: DataFrame, distance: int = 2, segments: int = 5, pairwise: int = PAIRWISE) -> DataFrame:
    """Links a, b between the distinct fingerprints ``f`` whose components are those of all pairs within ``distance``.

    Keys of at most ``pairwise`` fingerprints give every near pair; larger ones give, for each
    midpoint, a link of each value to the smallest. ``distance`` is at most 2 bits.
    """
    if not 0 < distance <= 2 or segments <= distance:
        raise ValueError("the distance is 1 or 2 bits, with more segments than that")
    chains = ring(distance, segments)
    heads = [[mask for mask, allowed in chain if not allowed][-1] for chain in chains]
    keys = F.array(*(F.struct(F.lit(i).alias("i"), F.col("f").bitwiseAND(F.lit(m)).alias("k"))
                     for i, m in enumerate(heads)))
    keyed = values.select("f", F.explode(keys).alias("key")).select("f", "key.i", "key.k")
    sizes = keyed.groupBy("i", "k").agg(F.count("*").alias("n")).where("n > 1")
    keyed = keyed.join(sizes, ["i", "k"])

    few = keyed.where(F.col("n") <= pairwise).drop("n")
    left, right = few.withColumnRenamed("f", "a"), few.withColumnRenamed("f", "b")
    within = F.lit(False)
    for i, chain in enumerate(chains):
        fits = F.col("i") == i
        for mask, allowed in chain:
            if mask != heads[i]:
                fits &= _far("a", "b", mask) <= allowed
        within |= fits
    joined = left.join(right.withColumnsRenamed({"i": "j", "k": "l"}),
                       (F.col("i") == F.col("j")) & (F.col("k") == F.col("l")) & (F.col("a") < F.col("b")) & within)

    flips = F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << b)) for b in range(BITS)))
    if distance == 1:  # the smaller of two neighbours is itself the value in common
        raise_to = F.transform(flips, lambda x: F.col("f").bitwiseXOR(x))
        midpoints = F.filter(raise_to, lambda m: m <= F.col("f"))
    else:
        midpoints = F.transform(flips, lambda x: F.col("f").bitwiseXOR(x))
    many = keyed.where(F.col("n") > pairwise).select("f").distinct().select("f", F.explode(midpoints).alias("m"))
    groups = many.groupBy("m").agg(F.collect_list("f").alias("fs"))
    if distance == 1:
        groups = groups.where(F.array_contains("fs", F.col("m")))
    starred = groups.where(F.size("fs") > 1).select(F.array_min("fs").alias("a"), F.explode("fs").alias("b"))
    return joined.select("a", "b").unionByName(starred.where("a <> b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, segments: int = 5) -> DataFrame:
    """doc_id, fingerprint (hex) and component_id, the smallest doc_id reachable over near fingerprints.

    Texts without words have fingerprint zero and link like any other. Rows without doc_id take
    part; their component_id is null only if no document reachable has an id. One row comes
    back for each row given.
    """
    folder = run_dir(docs.sparkSession, "simhash")
    prints = materialize(fingerprints(docs, shingle), f"{folder}/fingerprints")
    values = prints.groupBy(F.col("fingerprint").alias("f")).agg(F.min("doc_id").alias("first"))
    values = materialize(values, f"{folder}/values")
    roots = connected_components(near_links(values.select("f"), distance, segments), folder)
    rooted = values.join(roots.withColumnRenamed("a", "f"), "f", "left").withColumn("root", F.coalesce("b", "f"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    ids = rooted.select("f", "root").join(firsts, "root").select(F.col("f").alias("fingerprint"), "component_id")
    return prints.join(ids, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
