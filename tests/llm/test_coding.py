"""Sorting and coding without Spark, against plain versions of the same."""

import os

import numpy as np
import pandas as pd
import pytest
import tiktoken
from tokenizers import Tokenizer

from martline.llm import packing, piece_model, simple8b, suffix_dedup
from martline.llm.chunks import ChunkEncoder
from martline.llm.classifier import fit
from martline.llm.induced_sort import sort_suffixes
from martline.llm.tokenize import byte_bpe_encoder, tokenizer_path

TEXTS = ["", None, "one two  three\n\nfour\t five ", "<|endoftext|> don't 'S \U0001F600 12345", "a\0b", "\n", " ", "x \n y",
         "The cat sat.\nThe cat sat on the mat, then left."]


@pytest.mark.parametrize("limit, direct", [(1 << 20, 1 << 20), (64, 2)])  # in memory; queues on disk and recursion
def test_suffixes_are_sorted_with_their_common_prefixes(limit, direct):
    draw = np.random.default_rng(3)
    for size in range(1, 50):
        text = np.append(draw.integers(1, 4, size), 0)
        order, common = sort_suffixes(text, limit, direct)
        listed = text.tolist()
        want = sorted(range(len(listed)), key=lambda i: listed[i:])
        assert order.tolist() == want
        pairs = zip(want, want[1:])
        assert common.tolist() == [0, *(len(os.path.commonprefix([listed[a:], listed[b:]])) for a, b in pairs)]


def test_word_aligned_coding_round_trip():
    draw = np.random.default_rng(1)
    mixed = (2 ** (draw.random(5000) * 63.9)).astype(np.uint64)
    for values in (mixed[:0], np.array([2**64 - 1, 5, 2**60 - 1, 2**60, 15 << 60, 1], np.uint64), mixed, mixed % np.uint64(50)):
        assert (simple8b.decode(*simple8b.encode(values), len(values)) == values).all()


def test_piece_model_gives_the_ids_of_the_rank_file():
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    ranks = {token: rank for rank, token in enumerate(piece_model.read_ranks(path))}
    plain = tiktoken.Encoding("plain", pat_str=piece_model.PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    for text, ids in zip(TEXTS, piece_model.encode_texts(TEXTS, path), strict=True):
        assert ids.tolist() == plain.encode_ordinary(text or "")
        assert piece_model.decode_ids(ids, path) == (text or "").encode()


def test_chunks_encode_like_whole_texts():
    path = tokenizer_path("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    for text, ids in zip(TEXTS, byte_bpe_encoder(path).encode(TEXTS), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_words_keep_their_ids_whatever_follows_them():
    path = tokenizer_path("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    # Made-up words, with other characters before, in and behind them.
    texts = ["a cat cats wor 9 \u00e9t\u00e9 it's", "a cat, cats. wor53, 9. \u00e9t\u00e9, it's. 's 'same x.y $5.00## <|endoftext|>, ,a a1b2 --x-- \u01191, x\u00d7.",
             "cat,. cat!? (cat) cat\u2019, \u0416. cat; it's; ...", "cat.\ncat,"]
    encoder = byte_bpe_encoder(path)
    encoder.forget()
    for text in texts:
        assert np.frombuffer(next(encoder.encode([text])), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_new_chunks_of_many_texts_are_encoded_together():
    calls = []

    def encode_batch(chunks):
        calls.append(sorted(chunks))
        return [c.encode() for c in chunks]

    encoder = ChunkEncoder(encode_batch)
    assert list(encoder.encode(["a b", None, "a c\nb"])) == [b"a b", b"", b"a c\nb"]
    assert calls == [["\n", " b", " c", "a", "b"]]


def test_anchors_are_sorted_in_small_shards(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHARD", 10)
    runs = pd.DataFrame({"anchor": [1, 1, 2, 3, 3, 3, 4], "bytes": [b"12345"] * 7})
    assert [s["anchor"].tolist() for s in suffix_dedup.shards(runs)] == [[1, 1], [2, 3, 3, 3], [4]]
    assert not list(suffix_dedup.shards(runs[:0]))


def test_every_piece_gets_one_place_and_sequences_are_full():
    counts = {2048: 3, 1500: 4, 548: 4, 700: 2, 1: 5}
    slots, taken = packing.plan_slots(counts), []
    for length, n in counts.items():
        own = slots[slots["length"] == length]
        for rank in range(n):
            slot = own[own["first"] <= rank].iloc[-1]
            taken += [(slot["sequence_id"] + rank - slot["first"], slot["offset"] + i) for i in range(length)]
    assert len(set(taken)) == len(taken) == sum(k * n for k, n in counts.items())
    assert len({s for s, _ in taken}) == 8 and max(at for _, at in taken) < 2048


def test_classifier_on_texts_it_has_not_seen():
    draw = np.random.default_rng(5)
    words = ["".join(draw.choice(list("aeiorstn"), 5)) for _ in range(200)]
    texts = [" ".join(draw.choice(words, 40)) for _ in range(120)]
    labels = [i % 2 for i in range(120)]
    texts = [t if good else t.upper() for t, good in zip(texts, labels, strict=True)]  # made-up junk: capitals
    model = fit(texts[:80], labels[:80])
    assert np.mean([(model.score(t) >= 0.5) == good for t, good in zip(texts[80:], labels[80:], strict=True)]) > 0.95
    assert 0 <= model.score(None) == model.score("") <= 1
