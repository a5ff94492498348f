"""Byte-level BPE by a sentencepiece model that is written straight from a rank file.

Each vocabulary entry becomes a piece spelled with one printable character for each byte and
scored by its negative rank, so the best-scored merge is the one of lowest rank. The model
normalises nothing. Texts are cut into pre-tokens first, as merges never cross them.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.llm.chunks import ChunkEncoder

#: Contractions, then letters, digits or other signs with at most one space before, then white space.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A character for each byte, all of them letters that no normalisation or space handling touches.
BYTE_CHARS = {b: chr(0x4E00 + b) for b in range(256)}
NORMAL, UNKNOWN, BPE = 1, 2, 2


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a rank file, by rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return [base64.b64decode(token) for token, _ in sorted(pairs, key=lambda p: int(p[1]))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """A protocol-buffer field: varint, 32-bit float or length-delimited."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def serialize_model(vocabulary: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks, with the unknown piece after them."""
    def piece(text: str, score: float, kind: int) -> bytes:
        return _field(1, _field(1, text.encode()) + _field(2, score) + _field(3, kind))

    pieces = [piece("".join(map(BYTE_CHARS.__getitem__, token)), -float(rank), NORMAL)
              for rank, token in enumerate(vocabulary)]
    trainer = _field(3, BPE) + _field(4, len(pieces) + 1) + _field(40, len(pieces))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join((*pieces, piece("<unk>", 0.0, UNKNOWN), _field(2, trainer), _field(3, normalizer)))


@cache
def byte_bpe_codec(path: str) -> tuple[ChunkEncoder, list[bytes]]:
    """This worker process's encoder and the bytes of each id."""
    vocabulary = read_ranks(path)
    model = sentencepiece.SentencePieceProcessor(model_proto=serialize_model(vocabulary))
    cut, whole = regex.compile(PRE_TOKENS), {token: rank for rank, token in enumerate(vocabulary)}
    spelled = [BYTE_CHARS[b] for b in range(256)]

    def encode_batch(texts: list[str]) -> Iterator[bytes]:
        split = [cut.findall(text) for text in texts]
        words = list({w for ws in split for w in ws})
        raw = [w.encode() for w in words]
        ids = model.encode(["".join([spelled[b] for b in r]) for r in raw], num_threads=1)
        known = {w: np.array([whole[r]] if r in whole else i, "<u4").tobytes()
                 for w, r, i in zip(words, raw, ids, strict=True)}
        for ws in split:
            yield b"".join([known[w] for w in ws])

    return ChunkEncoder(encode_batch), vocabulary


def encode_texts(texts: Iterable[str | None], ranks: str) -> Iterator[np.ndarray]:
    """Token ids of each text; a null text has none."""
    for ids in byte_bpe_codec(ranks)[0].encode(texts):
        yield np.frombuffer(ids, "<u4")


def decode_ids(ids: np.ndarray, ranks: str) -> bytes:
    """The bytes that the ids stand for."""
    return b"".join(map(byte_bpe_codec(ranks)[1].__getitem__, ids.tolist()))


def encode_decode(docs: DataFrame, ranks: str) -> DataFrame:
    """Round trip of every document: doc_id, n_tokens, ids_sha256, decoded_sha256.

    ``ids_sha256`` is over the decimal ids joined by single spaces. One row comes back for each
    row given, repeated or without doc_id alike; a null text counts as empty.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [str(i) for i in range(len(byte_bpe_codec(ranks)[1]))]
        for batch in batches:
            rows = []
            for ids in encode_texts(batch["text"], ranks):
                listed = " ".join(map(names.__getitem__, ids.tolist()))
                rows.append((len(ids), hashlib.sha256(listed.encode()).hexdigest(),
                             hashlib.sha256(decode_ids(ids, ranks)).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))
