"""A hash tree over a corpus, and a proof for every document that it belongs to the tree's root.

The documents of each source form a tree, in order of their ids, and the roots of these trees
form another. Every node first knows its siblings on the way to its parent. Joined with the
node it points to, it knows the way to its parent's parent, joined again the way four levels
up, and so on: each join doubles the distance and strings the siblings together, until every
document's way reaches the root. Blocks of leaves are hashed in tasks of their own, so no
source is ever held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martline.plans.sinks import materialize

#: Nodes that share a parent, and levels that one task hashes at once (2,187 leaves).
WIDTH = 3
LEVELS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree whose leaves are the roots of all sources.
TOP = -1


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields as ``<bytes>:<value>``, or ``-`` for null, so that no two rows read alike."""
    texts = [F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")) for f in fields]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(t, F.lit("-")) for t in texts]), 256))


def digest(parts: list[bytes]) -> bytes:
    """The digest of digests, which are read as hexadecimal text."""
    return sha256(b"".join(parts).hex().encode()).digest()


def _climb(level: int):
    """Hash one block of a tree's nodes up to ``LEVELS`` levels.

    Returns every node met with its siblings, and the highest one, still without siblings, with its digest.
    """
    def climb(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        now, first, size = block["digest"].to_pylist(), block["place"][0].as_py(), block["size"][0].as_py()
        levels, places, sizes, steps = [], [], [], []
        for at in range(level, level + LEVELS):
            if size == 1:
                break
            above = []
            for i in range(0, len(now), WIDTH):
                run = now[i:i + WIDTH]
                above.append(digest(run))
                # Siblings before and after in one byte, then their digests.
                steps += [bytes([16 * k + len(run) - 1 - k]) + b"".join(run[:k] + run[k + 1:]) for k in range(len(run))]
            levels += [at] * len(now)
            places += range(first, first + len(now))
            sizes += [size] * len(now)
            now, first, size = above, first // WIDTH, -(-size // WIDTH)
        if not steps and level == 0:  # a source's only document is its root
            levels, places, sizes, steps = [0], [first], [1], [b""]
        own = block.num_rows if steps else 0
        tree = block["tree"][0].as_py()
        nodes = pa.table({
            "tree": pa.array([tree] * (len(steps) + 1), pa.int64()),
            "level": pa.array([*levels, level + LEVELS], pa.int32()), "place": pa.array([*places, first], pa.int64()),
            "size": pa.array([*sizes, size], pa.int64()), "way": pa.array([*steps, None], pa.binary()),
            "digest": pa.array([*block["digest"].to_pylist()[:own], *[None] * (len(steps) - own), now[0]], pa.binary())})
        rest = len(steps) + 1 - own
        return nodes.append_column("doc", pa.chunked_array([*block["doc"].slice(0, own).chunks, pa.nulls(rest, block["doc"].type)]))

    return climb


def _grow(nodes: DataFrame, base: int, largest: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """All nodes below the roots of the given trees, and the roots. ``base`` is the leaves' level."""
    kinds = f"tree long, level int, place long, size long, way binary, digest binary, doc {nodes.schema['doc'].dataType.simpleString()}"
    below = roots = None
    level = 0
    while True:
        block = F.expr(f"place div {WIDTH ** LEVELS}")
        grown = materialize(nodes.groupBy("tree", block.alias("block")).applyInArrow(_climb(level), kinds), f"{folder}/level-{level}")
        met, tops = grown.where("way IS NOT NULL"), grown.where("way IS NULL")
        below = met if below is None else below.unionByName(met)
        roots = tops.where("size = 1") if roots is None else roots.unionByName(tops.where("size = 1"))
        level, largest = level + LEVELS, -(-largest // WIDTH ** LEVELS)
        if largest == 1:
            return below.withColumn("level", F.col("level") + base), roots
        nodes = tops.where("size > 1")


def _sorted(rows: DataFrame, keys: list[str], folder: str) -> DataFrame:
    """Rows written in order of ``keys``, with their file's number ``part`` and an ascending ``at``."""
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return materialize(ordered.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), folder)


def _same(a: DataFrame, b: DataFrame, *names: str) -> Column:
    same = F.lit(True)
    for name in names:
        same = same & a[name].eqNullSafe(b[name])
    return same


def _placed(leaves: DataFrame, folder: str) -> DataFrame:
    """Leaves with their source's number ``tree``, their ``place`` in it and its ``size``.

    Places are counted per file and source, so a source of any size is counted in many tasks.
    """
    rows = _sorted(leaves, ["source", "doc_id", "digest"], f"{folder}/leaves")
    runs = rows.groupBy("part", "source").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    files = Window.partitionBy("source")  # a row for each file that the source reaches into
    runs = runs.select("part", "source", F.sum("n").over(files).alias("size"),
                       (F.sum("n").over(files.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    names = _sorted(runs.select("source").distinct(), ["source"], f"{folder}/sources")
    counts = names.groupBy("part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    counts = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    trees = names.join(counts, "part").select("source", (F.col("at") + F.col("shift")).alias("tree"))
    runs = runs.join(trees, _same(runs, trees, "source")).select("part", runs["source"], "size", "shift", "tree")
    return (rows.join(runs, _same(rows, runs, "part", "source"))
            .select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "digest", "doc"))


def _upward(nodes: DataFrame, top_level: int) -> DataFrame:
    """Nodes with ``up``, the parent they point to. A source's root is a leaf of the tree above."""
    node = "struct(tree, level, place)"
    above = f"struct(tree, level + 1 AS level, place div {WIDTH} AS place)"
    source_root = f"struct({TOP}L AS tree, {top_level} AS level, tree AS place)"
    return nodes.withColumns({"node": F.expr(node), "up": F.expr(
        f"CASE WHEN tree <> {TOP} AND size <= {WIDTH} THEN {source_root} ELSE {above} END")})


def _jump(nodes: DataFrame, targets: DataFrame) -> DataFrame:
    """Nodes that point as far as the node they pointed to, with both ways strung together."""
    ahead = targets.select(F.col("node").alias("up"), F.col("up").alias("further"), F.col("way").alias("rest"))
    return (nodes.join(ahead, "up", "left")
            .withColumns({"up": F.coalesce("further", "up"), "way": F.concat("way", F.coalesce("rest", F.lit(b""))) })
            .drop("further", "rest"))


def height(size: int) -> int:
    """Levels between the leaves and the root of a tree."""
    levels = 0
    while size > 1:
        size, levels = -(-size // WIDTH), levels + 1
    return levels


def fold(leaf: bytes, way: bytes, levels: int | None = None) -> bytes:
    """The digest that ``leaf`` leads to along ``way``, or along its first ``levels`` steps."""
    at = 0
    while at < len(way) and levels != 0:
        before, after = divmod(way[at], 16)
        middle = at + 1 + 32 * before
        leaf = digest([way[at + 1:middle], leaf, way[middle:middle + 32 * after]])
        at, levels = middle + 32 * after, None if levels is None else levels - 1
    return leaf


def siblings(way: bytes) -> bytes:
    """The digests along a way, without the counts between them."""
    found, at = [], 0
    while at < len(way):
        end = at + 1 + 32 * sum(divmod(way[at], 16))
        found.append(way[at + 1:end])
        at = end
    return b"".join(found)


def prove(leaves: DataFrame, folder: str) -> tuple[DataFrame, bytes | None]:
    """A way to the root for each of ``leaves``, and the root.

    ``leaves`` has source, doc_id, digest and ``doc``, a struct that is passed on. Returned are
    doc, digest, way and size (the documents of the source); for a table without rows the root
    is None. Rows without a source form a source of their own, those without doc_id come first,
    and repeated rows each have their place.
    """
    placed = _placed(leaves, folder)
    largest, trees = placed.agg(F.max("size"), F.max("tree") + 1).first()
    if largest is None:
        return placed.select("doc", "digest", F.lit(b"").alias("way"), "size"), None
    top_level = height(largest)
    below, roots = _grow(placed, 0, largest, f"{folder}/trees")
    heads = roots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"),
                         F.lit(trees).cast("long").alias("size"), "digest", "doc")
    above, root = _grow(heads, top_level, trees, f"{folder}/top")
    ways = _upward(below.where("level = 0"), top_level).select("doc", "digest", "size", "up", "way")
    inner = _upward(below.where("level > 0").unionByName(above.where("length(way) > 0")), top_level).select("node", "up", "way")
    reach = 1
    while reach < top_level + height(trees):
        # What lies ``reach`` levels above a leaf is on that level at least; lower nodes are done with.
        ways = _jump(ways, inner)
        reach *= 2
        inner = materialize(_jump(inner.where(F.col("node.level") >= reach), inner), f"{folder}/jump-{reach}")
    return ways.select("doc", "digest", "way", "size"), bytes(root.first()["digest"])


def check_received(spark: SparkSession, docs: DataFrame, folder: str, received: str = "received") -> DataFrame:
    """Whether each document's text as received still belongs to the tree of the recorded documents.

    ``docs`` has the recorded ``FIELDS`` and the text received; other columns are left aside. Per
    row: doc_id, leaf, subroot (of its source), root, proof_sha256 (of the siblings on its way),
    folded_root (what the text received leads to along that way) and verified. Digests are
    hexadecimal. Null values differ from empty ones; an empty table gives no rows.
    """
    now = [F.col(received if f == "text" else f) for f in FIELDS]
    doc = F.struct(F.col("doc_id").cast("long").alias("doc_id"), leaf_digest(*now).alias("received"))
    leaves = docs.select("source", F.col("doc_id").cast("long").alias("doc_id"),
                         leaf_digest(*[F.col(f) for f in FIELDS]).alias("digest"), doc.alias("doc"))
    ways, root = prove(materialize(leaves, f"{folder}/digests"), folder)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, new, way, size = (batch[c].to_pylist() for c in ("digest", "received", "way", "size"))
            ends = [fold(n, w) for n, w in zip(new, way, strict=True)]
            heads = [fold(d, w, height(s)) for d, w, s in zip(leaf, way, size, strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "leaf": [d.hex() for d in leaf], "subroot": [h.hex() for h in heads],
                "root": [root.hex()] * len(leaf), "proof_sha256": [digest([siblings(w)]).hex() for w in way],
                "folded_root": [e.hex() for e in ends], "verified": [e == root for e in ends]})

    return ways.select("doc.*", "digest", "way", "size").mapInArrow(
        follow, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
