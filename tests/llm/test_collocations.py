"""Phrases equal those counted one by one in memory."""

import random
import re
from collections import Counter, defaultdict

import pytest

from martline.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, longest, least, share, limit):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, longest + 1):
                for i in range(len(words) - n + 1):
                    counts[lang or "und"][tuple(words[i:i + n])] += 1
    for lang, f in counts.items():
        strong = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in strong.items():
            longer = [b for q, b in strong.items() if len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if not any(100 * b >= share * a for b in longer):
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(c for p, c in f.items() if len(p) == 1)
        for rank, (score, a, phrase, l_, r) in enumerate(sorted(ranked)[:limit], 1):
            yield (lang, rank, phrase.decode(), -a, l_, r, n, -score)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_equal_plain_counting(spark, scratch, longest, monkeypatch):
    monkeypatch.setattr(collocations, "SLICE", 500)  # texts meet in Spark, not within a slice
    draw = random.Random(longest)
    words = ["New", "york", "city", "the", "of", "été", "\xa0x", "a-b", "THE", "İ"]
    rows = [(draw.choice(["en", "fr", None]), "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ". ", ",", "\n"])
                                                       for _ in range(draw.randrange(60)))) for _ in range(120)]
    rows += [("en", None), ("en", ""), ("de", " .. "), ("en", "new york city " * 400), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, f int, phrase string")
    out = collocations.collocations(docs, scratch, longest, least=4, share=50, limit=15)
    assert sorted(tuple(r) for r in out.collect()) == sorted(expected(rows, longest, 4, 50, 15))


def test_no_text_gives_no_phrase(spark, scratch):
    docs = spark.createDataFrame([("en", None)], "lang string, text string")
    assert collocations.collocations(docs, f"{scratch}/null").count() == 0
    assert collocations.collocations(docs.limit(0), f"{scratch}/none").count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    big = 4_000_000_000_000
    counts = spark.createDataFrame([("en", [1, 2], big - 1), ("en", [1], big), ("en", [2], big + 1)],
                                   "lang string, words array<long>, f long")
    row = collocations._scored(counts).first()
    assert row["score"] == 1_000_000 * (big - 1) ** 2 // (big * (big + 1))
