"""Write a corpus as binary token files in document order, and read them back.

A file is a sequence of groups of whole documents, each group a header followed by its
documents' ids and lengths and the Simple-8b words of all their tokens with the offset of
every block. Files follow each other in ascending doc_id order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martline.llm import simple8b
from martline.llm.files import committed, open_file
from martline.llm.tokenize import byte_bpe_encoder
from martline.plans.sinks import materialize

#: Mark, documents, ids, words, blocks.
HEADER = struct.Struct("<4sQQQQ")
MARK = b"TOK1"
GROUP_IDS = 2_000_000
NO_DOC = np.iinfo(np.int64).min


def _group(docs: list, parts: list[bytes]) -> bytes:
    ids = np.frombuffer(b"".join(parts), "<u4")
    words, blocks = simple8b.encode(ids.astype(np.uint64))
    lengths = np.array([len(p) // 4 for p in parts], "<u8")
    names = np.array([NO_DOC if pd.isna(d) else d for d in docs], "<i8")
    return b"".join((HEADER.pack(MARK, len(docs), len(ids), len(words), len(blocks)), names.tobytes(),
                     lengths.tobytes(), blocks.astype("<u4").tobytes(), words.astype("<u8").tobytes()))


def read_groups(stream) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The document ids, lengths and token ids of each group of a file."""
    while head := stream.read(HEADER.size):
        mark, docs, n, words, blocks = HEADER.unpack(head)
        if mark != MARK:
            raise ValueError("not a token file")
        names = np.frombuffer(stream.read(8 * docs), "<i8")
        lengths = np.frombuffer(stream.read(8 * docs), "<u8").astype(np.int64)
        offsets = np.frombuffer(stream.read(4 * blocks), "<u4")
        yield names, lengths, simple8b.decode(np.frombuffer(stream.read(8 * words), "<u8"), offsets, n)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write the ids of all documents, each closed by ``end_id``; returns the manifest.

    The manifest has a row for each file: file, position, n_docs, n_ids. Texts that are null
    count as empty. Rows with equal doc_id follow each other by a hash of their text, repeated
    rows are all written, and rows without doc_id come first.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, position = byte_bpe_encoder(tokenizer), TaskContext.get().partitionId()
        end, name = np.array([end_id], "<u4").tobytes(), f"tokens-{position:06d}.bin"
        n_docs = n_ids = size = 0
        with committed(folder, name) as out:
            held, parts = [], []
            for batch in batches:
                for doc, ids in zip(batch["doc_id"], encoder.encode(batch["text"]), strict=True):
                    held.append(doc)
                    parts.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= GROUP_IDS:
                        out.write(_group(held, parts))
                        n_docs, n_ids, size, held, parts = n_docs + len(held), n_ids + size, 0, [], []
            if held:
                out.write(_group(held, parts))
        encoder.forget()
        if n_docs + len(held):
            yield pd.DataFrame({"file": [name], "position": [position], "n_docs": [n_docs + len(held)],
                                "n_ids": [n_ids + size]})

    ordered = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text"))
    files = ordered.mapInPandas(write, "file string, position int, n_docs long, n_ids long")
    return materialize(files, f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per written document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    earlier = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    placed = manifest.select("file", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"], strict=True):
                with open_file(folder, name) as stream:
                    for docs, lengths, ids in read_groups(stream):
                        ends = np.cumsum(lengths)
                        raw = memoryview(ids.astype("<u4").tobytes())
                        sums = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends, lengths, strict=True)]
                        yield pd.DataFrame({
                            "doc_id": pd.Series(docs, dtype="Int64").mask(docs == NO_DOC),
                            "start": start + ends - lengths, "n_tokens": lengths, "ids_crc32": sums})
                        start += int(ends[-1])

    files = max(1, manifest.count())
    return (placed.repartition(files, "file")
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
