"""Pack tokenized documents into training sequences by best fit over their length histogram.

The plan is made from counts of lengths, never from documents: at most ``capacity``
distinct lengths exist, whatever the corpus size. The longest open length starts a
sequence, the longest that still fits follows, and the same pattern is repeated for as
many sequences as the counts allow. Each piece then finds its planned slot by its rank
among the pieces of equal length. Ranks come from counters kept while tokenizing and a
running total per (length, task), so no length's pieces meet in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martline.llm.tokenize import byte_bpe_encoder
from martline.plans.sinks import materialize
from martline.session import run_dir

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long")
RANK_BITS = 44


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` ids, each document closed by ``end_id``.

    A document over the capacity is cut so that only its first piece may be shorter. A null
    text counts as empty: a single piece with the end id. ``task_rank`` numbers the pieces
    of a length within the writing task.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, task = byte_bpe_encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"], encoder.encode(batch["text"]), strict=True):
                ids += end
                n = len(ids) // 4
                stop, start, piece = (n - 1) % capacity + 1, 0, 0
                while start < n:
                    length = stop - start
                    rows.append((doc, piece, start, length, zlib.crc32(ids[4 * start:4 * stop]), task, seen[length]))
                    seen[length] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank"])
            yield out.astype({"doc_id": "Int64"})
        encoder.forget()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def plan_slots(counts: dict[int, int], capacity: int = 2048) -> pd.DataFrame:
    """Slots for pieces of each length: ranks from ``first`` on go to ``sequence_id`` on, at ``offset``.

    ``counts`` maps a length (1 to ``capacity``) to its number of pieces. Every rank of every
    length gets exactly one slot. The result has one row for each slot of a pattern.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    given, slots, sequence = np.zeros(capacity + 1, np.int64), [], 0
    lengths = np.flatnonzero(left)
    while len(lengths):
        room, pattern = capacity, {}
        for length in lengths[::-1]:  # the longest that fits, then the next
            fits = min(room // length, left[length])
            if fits:
                pattern[length] = int(fits)
                room -= fits * length
            if not room:
                break
        times = int(min(left[length] // n for length, n in pattern.items()))
        offset = 0
        for length, n in pattern.items():
            for _ in range(n):
                slots.append((length, given[length], sequence, offset))
                given[length] += times
                offset += length
            left[length] -= n * times
        sequence += times
        lengths = lengths[left[lengths] > 0]
    out = pd.DataFrame(slots, columns=["length", "first", "sequence_id", "offset"], dtype="int64")
    return out.sort_values(["length", "first"], ignore_index=True)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every piece of every document: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Repeated rows are packed as often as they occur; rows with a null doc_id are packed under
    a null doc_id. An empty table gives no rows. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, tokenizer, capacity, end_id), f"{run_dir(spark, 'pack')}/pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    # At most ``capacity`` rows: one for each length.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = plan_slots(counts, capacity)
    keys = (slots["length"].to_numpy() << RANK_BITS) + slots["first"].to_numpy()
    first, sequences, offsets = (slots[c].to_numpy() for c in ("first", "sequence_id", "offset"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rank = (b["task_rank"] + b["before"]).to_numpy()
            at = np.searchsorted(keys, (b["length"].to_numpy() << RANK_BITS) + rank, side="right") - 1
            yield b.drop(columns=["task_rank", "before"]).assign(
                doc_id=b["doc_id"].astype("Int64"), sequence_id=sequences[at] + rank - first[at], offset=offsets[at])

    ranked = pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "task_rank", "before")
    return ranked.mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
