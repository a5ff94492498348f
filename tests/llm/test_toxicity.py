"""Toxicity is learned from labels of whole documents and found in the sentence that causes it."""

import random
import zlib

from martline.llm import toxicity

HARMLESS = ["river", "stone", "garden", "window", "letter", "morning", "paper", "bridge", "winter", "market", "été"]


def invented(draw, toxic):
    """An invented text; toxic ones have a sentence with an invented insult."""
    texts = [" ".join(draw.choices(HARMLESS, k=draw.randrange(3, 9))).capitalize() + draw.choice(".!?\n") for _ in range(6)]
    if toxic:
        texts[draw.randrange(6)] = f"You are a {draw.choice(['zorgling', 'zorgface', 'blaxhead'])} {draw.choice(HARMLESS)}."
    return " ".join(texts)


def test_held_out_documents_and_offending_sentences(spark):
    draw = random.Random(3)
    rows = [(i, invented(draw, i % 4 == 0), "x") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    docs = spark.createDataFrame([*rows, (2 ** 60 + 1, "", "x"), (None, None, "x"), rows[0]], "doc_id long, text string, score string")
    model = toxicity.learn_toxicity(docs, labels)
    found = toxicity.score_documents(docs, model).collect()
    assert len(found) == 603 and {r["doc_id"] for r in found} >= {2 ** 60 + 1, None}
    for r in found:
        if r["doc_id"] is None or r["doc_id"] > 600:
            assert r["score"] == 0 and not r["offending"]
            continue
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        text = rows[r["doc_id"]][1]
        assert r["predicted"] == int(r["doc_id"] % 4 == 0)
        if r["predicted"]:
            assert all("You are a" in text[s["start"]:s["end"]] for s in r["offending"]) and r["offending"]
    assert toxicity.score_documents(docs.limit(0), model).count() == 0


def test_sentences_cover_the_text():
    text = "Été one. Two!three\n\nlast word"
    found = toxicity.sentences(text)
    ends = [text.encode()[:e + 1].decode() for e in found.ends]
    assert ends == ["Été one.", "Été one. Two!", "Été one. Two!three\n", "Été one. Two!three\n\n", text]
    assert found.owners.max() == 4 and len(found.features) == len(found.owners)
    assert len(toxicity.sentences(None).ends) == 0
