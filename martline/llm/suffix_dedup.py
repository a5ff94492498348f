"""Remove every passage of a given length that also stands elsewhere, whatever the corpus size.

Each window of ``length`` bytes is named by its anchor: the place in it whose next ``ANCHOR``
bytes have the least hash. Equal windows have equal anchors, and neighbouring windows mostly
share theirs, so a text is cut into few runs of windows by anchor, without reading any other
text. Runs whose anchor occurs once can't repeat. Runs that are equal as a whole repeat in
full; this settles copies of any number by counting digests. What remains are different runs
with the same anchor. Their bytes go to one shard for each anchor, where all their suffixes are
sorted by external induction (``induced_sort``); a window repeats if it shares at least its
length with a neighbour in that order.

A passage that very many texts share in different surroundings gives its anchors as many runs.
Their windows are then divided by how far they start before the anchor. All windows of such a
class share more bytes than the anchor, which name smaller shards in its place: where the
surroundings differ, most of these hold one run and can't repeat. This goes on until every shard
is small enough, at the latest when each class is a single window. So a shard's size is bounded,
however often a passage occurs. The queues of its sort go to disk beyond a limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.llm.induced_sort import sort_suffixes
from martline.plans.sinks import materialize
from martline.session import run_dir

ANCHOR = 48
MIX = np.uint64(0xBF58476D1CE4E5B9)
#: An odd factor and its inverse modulo 2**64, whose powers weigh the bytes of a hash.
FACTOR = 0x5851F42D4C957F2D
INVERSE = pow(FACTOR, -1, 1 << 64)
BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
#: About how many bytes of runs are sorted together, if an anchor has fewer.
SHARD = 1 << 19
#: Different runs of one anchor that are sorted in one shard; anchors with more are split.
MOST = 1 << 13
#: Into how many classes a run is split at a time.
SPLIT = 5


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Hasher:
    """Hashes of substrings from running sums; the tables of powers grow with the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def sums(self, raw: np.ndarray) -> np.ndarray:
        if len(raw) >= len(self.up):
            self.up, self.down = _powers(FACTOR, 2 * len(raw) + 1), _powers(INVERSE, 2 * len(raw) + 1)
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTES[raw] * self.up[:len(raw)])))

    def hashes(self, sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """A hash of raw[start:end] for each pair."""
        found = (sums[ends] - sums[starts]) * self.down[:len(sums)][starts]
        found = (found ^ (found >> np.uint64(31))) * MIX
        return found ^ (found >> np.uint64(29))


def anchored_runs(raw: np.ndarray, length: int, hasher: Hasher) -> tuple[np.ndarray, ...]:
    """Runs of window starts with the same anchor: first start, number, anchor hash, hash of all bytes they cover."""
    windows = len(raw) - length + 1
    if windows < 1:
        return (np.zeros(0, np.int64),) * 4
    sums = hasher.sums(raw)
    grams = hasher.hashes(sums, slice(0, len(raw) - ANCHOR + 1), slice(ANCHOR, len(raw) + 1))
    span, least, reach = length - ANCHOR + 1, grams, 1
    while reach * 2 <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:windows], least[span - reach:span - reach + windows])
    left = grams[:windows - 1] == least[:-1]  # the anchor leaves the window, if only for an equal one further on
    starts = np.flatnonzero(np.concatenate(([True], left | (least[1:] != least[:-1]))))
    counts = np.diff(np.append(starts, windows))
    whole = hasher.hashes(sums, starts, starts + counts + length - 1) + counts.astype(np.uint64) * MIX
    return starts, counts, least[starts].view(np.int64), whole.view(np.int64)


def repeated_windows(runs: list[bytes], length: int) -> list[np.ndarray]:
    """For each byte string, the starts in it of windows that also start elsewhere in any of them."""
    sizes = np.array([len(r) for r in runs])
    text = np.concatenate([np.append(np.frombuffer(r, np.uint8).astype(np.int32) + 2, 1) for r in runs] + [np.zeros(1, np.int32)])
    first = np.cumsum(sizes + 1) - sizes - 1
    order, common = sort_suffixes(text)
    alike = common >= length
    alike[:-1] |= alike[1:]
    found = np.sort(order[alike])
    run = np.searchsorted(first, found, side="right") - 1
    inside = found + length <= first[run] + sizes[run]  # otherwise the prefix runs into the next string
    found, run = found[inside], run[inside]
    return np.split(found - first[run], np.searchsorted(run, np.arange(1, len(runs))))


def _spans(starts: np.ndarray, counts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes that windows starting at starts[i] up to starts[i] + counts[i] cover."""
    order = np.argsort(starts, kind="stable")
    begin, end = starts[order], (starts + counts + length - 1)[order]
    reach = np.maximum.accumulate(end)
    new = np.concatenate(([True], begin[1:] > reach[:-1]))
    return list(zip(begin[new].tolist(), reach[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)].tolist(), strict=True))


def _row_key() -> list[Column]:
    """What tells texts apart: equal rows may share their spans, as equal texts have the same ones."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("row"), F.xxhash64("text").alias("tie")]


def narrower_runs(raw: np.ndarray, length: int, width: int, starts: np.ndarray, counts: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, ...]:
    """Split runs by how far each window starts before the anchor, in classes of ``width`` places.

    All windows of a class share the bytes between the last start and the first end it allows.
    The hash of those takes the anchor's place, so equal windows still meet. Returns the
    number of the run, first start, number of windows, that hash, and a hash of all bytes covered.
    """
    sums, span = hasher.sums(raw), length - ANCHOR + 1
    anchors = np.array([s + np.argmin(hasher.hashes(sums, slice(s, s + span), slice(s + ANCHOR, s + ANCHOR + span)))
                        for s in starts], np.int64)
    last = starts + counts - 1
    least = (anchors - last) // width
    classes = (anchors - starts) // width - least + 1
    run = np.repeat(np.arange(len(starts)), classes)
    near = width * (least[run] + np.arange(len(run)) - np.repeat(np.cumsum(classes) - classes, classes))
    far = np.minimum(near + width, span) - 1
    begin, end = np.maximum(starts[run], anchors[run] - far), np.minimum(last[run], anchors[run] - near) + 1
    core = hasher.hashes(sums, anchors[run] - near, anchors[run] - far + length) + near.astype(np.uint64) * MIX
    whole = hasher.hashes(sums, begin, end + length - 1) + (end - begin).astype(np.uint64) * MIX
    return run, begin, end - begin, core.view(np.int64), whole.view(np.int64)


def _texts_with_runs(texts: DataFrame, kinds: DataFrame) -> DataFrame:
    """The texts that hold the first run of each kind, with those runs as a list."""
    wanted = (kinds.select("first.row", "first.tie", F.struct("first.start", "first.n", "anchor", "times").alias("run"))
              .groupBy("row", "tie").agg(F.collect_list("run").alias("runs")))
    return texts.join(wanted, ["row", "tie"]).select("row", "tie", "text", "runs")


def _split_runs(texts: DataFrame, kinds: DataFrame, length: int, width: int) -> DataFrame:
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for batch in batches:
            for row, tie, text, runs in batch.itertuples(index=False):
                starts, counts, times = (np.array([r[name] for r in runs], np.int64) for name in ("start", "n", "times"))
                run, *found = narrower_runs(np.frombuffer(text.encode(), np.uint8), length, width, starts, counts, hasher)
                yield pd.DataFrame({"row": row, "tie": tie} | dict(zip(("start", "n", "anchor", "digest"), found, strict=True))
                                   | {"times": times[run]})

    return _texts_with_runs(texts, kinds).mapInPandas(
        split, "row long, tie long, start int, n int, anchor long, digest long, times long")


def shards(runs: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Runs ordered by anchor, in parts of about ``SHARD`` bytes that keep each anchor whole."""
    if runs.empty:
        return
    anchors, sizes = runs["anchor"].to_numpy(), runs["bytes"].map(len).to_numpy()
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    part = (np.cumsum(sizes) - sizes)[first] // SHARD
    cuts = first[1:][part[1:] != part[:-1]].tolist()
    for start, end in zip([0, *cuts], [*cuts, len(runs)], strict=True):
        yield runs.iloc[start:end]


def _sorted_matches(texts: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """Windows of runs that occur once which also start in another run of the same anchor."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row, tie, text, runs in batch.itertuples(index=False):
                raw = text.encode()
                rows += [(row, tie, r["start"], r["anchor"], r["times"], raw[r["start"]:r["start"] + r["n"] + length - 1]) for r in runs]
            yield pd.DataFrame(rows, columns=["row", "tie", "start", "anchor", "times", "bytes"])

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def matches(held: pd.DataFrame) -> pd.DataFrame:
            found = repeated_windows(held["bytes"].tolist(), length)
            rare = held["times"].to_numpy() == 1  # the others repeat in full
            sizes = np.where(rare, [len(f) for f in found], 0)
            starts = np.concatenate([np.zeros(0, np.int64), *(f for f, r in zip(found, rare, strict=True) if r)])
            return pd.DataFrame({"row": np.repeat(held["row"].to_numpy(), sizes), "tie": np.repeat(held["tie"].to_numpy(), sizes),
                                 "start": np.repeat(held["start"].to_numpy(), sizes) + starts, "n": 1})

        held = None
        for batch in batches:
            held = batch if held is None else pd.concat((held, batch), ignore_index=True)
            if held["bytes"].map(len).sum() >= SHARD:  # all but the last anchor are complete
                done = (held["anchor"] != held["anchor"].iloc[-1]).to_numpy()
                yield from map(matches, shards(held[done]))
                held = held[~done]
        if held is not None:
            yield from map(matches, shards(held))

    pieces = _texts_with_runs(texts, kinds).mapInPandas(
        read, "row long, tie long, start int, anchor long, times long, bytes binary").dropDuplicates(["row", "tie", "start", "anchor"])
    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(sort, "row long, tie long, start int, n int")


def repeated_runs(docs: DataFrame, length: int, folder: str, most: int = MOST) -> DataFrame:
    """row, tie, start and n: windows from ``start`` on, ``n`` in number, that also start elsewhere.

    Anchors with more than ``most`` different runs are split until none has.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for batch in batches:
            parts = [anchored_runs(np.frombuffer(t.encode(), np.uint8), length, hasher) for t in batch["text"]]
            sizes = [len(p[0]) for p in parts]
            yield pd.DataFrame({"row": np.repeat(batch["row"].to_numpy(), sizes), "tie": np.repeat(batch["tie"].to_numpy(), sizes)} | {
                name: np.concatenate([p[k] for p in parts]) for k, name in enumerate(("start", "n", "anchor", "digest"))})

    texts = docs.where(F.octet_length("text") >= length).select(*_row_key(), "text")
    runs = texts.mapInPandas(cut, "row long, tie long, start int, n int, anchor long, digest long").withColumn("times", F.lit(1).cast("long"))
    found, width, step = [], length - ANCHOR + 1, 0
    while True:
        anchors = runs.groupBy("anchor").agg(F.count("*").alias("rows")).where("rows > 1").select("anchor")
        shared = materialize(runs.join(anchors, "anchor"), f"{folder}/shared-{step}")
        kinds = shared.groupBy("anchor", "digest").agg(
            F.sum("times").alias("times"), F.min(F.struct("row", "tie", "start", "n")).alias("first"))
        kinds = materialize(kinds, f"{folder}/kinds-{step}")
        copies = shared.where("times = 1").join(kinds.where("times > 1").select("anchor", "digest"), ["anchor", "digest"])
        found.append(copies.select("row", "tie", "start", "n"))

        mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("times").alias("rarest"))
        mixed = materialize(mixed.where("kinds > 1 AND rarest = 1"), f"{folder}/mixed-{step}")
        fits = F.lit(width == 1) | (F.col("kinds") <= most)
        found.append(_sorted_matches(texts, kinds.join(mixed.where(fits), "anchor"), length))
        hot = mixed.where(~fits)
        if hot.isEmpty():
            return reduce(DataFrame.unionByName, found)
        width, step = -(-width // SPLIT), step + 1
        runs = _split_runs(texts, kinds.join(hot, "anchor"), length, width)


def runs_by_text(found: DataFrame) -> DataFrame:
    """row, tie and the list of runs; equal rows share a key and each bring all their runs, which are listed once."""
    return found.groupBy("row", "tie").agg(F.collect_set(F.struct("start", "n")).alias("runs"))


def _cut_repeats(docs: DataFrame, length: int, as_text: bool = False) -> DataFrame:
    """``docs`` with a struct ``_cut`` of what is left, n_bytes, n_removed and n_spans.

    What is left are bytes or, ``as_text``, whole characters, then null where nothing was cut.
    """
    folder = run_dir(docs.sparkSession, "repeats")
    found = runs_by_text(repeated_runs(docs, length, folder))
    found = found.select(F.col("row").alias("_row"), F.col("tie").alias("_tie"), F.col("runs").alias("_runs"))

    @F.pandas_udf(f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, runs, strict=True):
            raw = (text or "").encode()
            kept, at, spans = [], 0, []
            if own is not None and len(own):
                spans = _spans(np.array([r["start"] for r in own]), np.array([r["n"] for r in own]), length)
            for start, end in spans:
                kept.append(raw[at:start])
                at = end
            left = b"".join((*kept, raw[at:]))
            sizes = len(raw), len(raw) - len(left), len(spans)
            if as_text:
                left = left.decode("utf-8", "ignore") if spans else None
            rows.append((left, *sizes))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    row, tie = _row_key()
    joined = docs.join(found, (row == F.col("_row")) & (tie == F.col("_tie")), "left")
    return joined.withColumn("_cut", cut("text", "_runs")).drop("_row", "_tie", "_runs")


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` added for each row.

    A byte goes if a string of ``length`` bytes over it also starts anywhere else, in the same
    text or another, overlaps included; all is judged on the texts as given. Null texts count as
    empty, and texts under ``length`` bytes stay whole. Repeated rows lose their texts in all
    places alike. Columns of ``docs`` named like the added ones are replaced.
    """
    names = ("kept", "n_bytes", "n_removed", "n_spans")
    return _cut_repeats(docs, length).withColumns({n: F.col("_cut")[n] for n in names}).drop("_cut")


def kept_digest(docs: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the SHA-256 of what is left of each text."""
    found = remove_repeats(docs.select("doc_id", "text"), length)
    return found.select(F.col("doc_id").cast("long"), "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; null texts stay null, other columns as they are.

    A character that is cut through goes as a whole. Of a passage that stands in several places
    no copy is left.
    """
    found = _cut_repeats(docs, length, as_text=True)
    text = F.when(F.col("_cut.n_removed") == 0, F.col("text")).otherwise(F.col("_cut.kept"))
    return found.withColumn("text", text).select(docs.columns)
