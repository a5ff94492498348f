"""Hash-tree proofs equal a plain tree built in memory, and find every text that changed."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from martline.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, digest string, received string"


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    fields = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return hashed(*["-" if v is None else f"{len(v.encode())}:{v}" for v in fields])


def tree(leaves):
    """The root, and for each leaf its siblings before and after on every level."""
    ways, nodes = [[] for _ in leaves], [(h, [i]) for i, h in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for k, (_, members) in enumerate(run):
                for i in members:
                    ways[i].append(([h for h, _ in run[:k]], [h for h, _ in run[k + 1:]]))
        nodes = [(hashed(*[h for h, _ in run]), [i for _, m in run for i in m]) for run in runs]
    return nodes[0][0], ways


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5]))) for s in sources]
    trees = [tree([leaf(*r[:5]) for r in g]) for g in groups]
    root, above = tree([t[0] for t in trees])
    for group, (subroot, ways), rest in zip(groups, trees, above, strict=True):
        for row, way in zip(group, ways, strict=True):
            end = leaf(*row[:4], row[6])
            for before, after in way + rest:
                end = hashed(*before, end, *after)
            siblings = hashed(*[h for before, after in way + rest for h in before + after])
            yield (row[0], leaf(*row[:5]), subroot, root, siblings, end, end == root)


def test_proofs_equal_a_tree_in_memory(spark, scratch, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", 2)  # several blocks and passes for few rows
    rows = [(i, f"s{i % 4}" if i % 7 else None, "en", i, f"text {i}\n", "x", f"text {i}\n" if i % 3 else f"text {i}")
            for i in range(60)]
    rows += [(2 ** 60 + 1, "alone", None, None, None, None, None), (2 ** 60 + 3, "alone too", "de", 0, "", "x", None),
             (None, "s1", "en", 1, "no id", "x", "no id"), (5, "s1", "en", 5, "text 5\n", "x", "text 5\n")]
    out = merkle.check_received(spark, spark.createDataFrame(rows, SCHEMA), scratch)
    found = sorted((tuple(r) for r in out.collect()), key=repr)
    assert found == sorted(expected(rows), key=repr)
    assert not next(r for r in found if r[0] == 2 ** 60 + 3)[-1]  # an empty text isn't a missing one


def test_one_document_is_its_own_root_and_no_document_gives_no_row(spark, scratch):
    one = spark.createDataFrame([(1, "a", "en", 1, "x", "", "x")], SCHEMA)
    row = merkle.check_received(spark, one, f"{scratch}/one").first()
    assert row["leaf"] == row["root"] == row["folded_root"] and row["proof_sha256"] == sha256(b"").hexdigest()
    assert merkle.check_received(spark, one.limit(0), f"{scratch}/none").count() == 0


@pytest.mark.parametrize("size, levels", [(1, 0), (2, 1), (3, 1), (4, 2), (9, 2), (10, 3)])
def test_height(size, levels):
    assert merkle.height(size) == levels


def test_leaf_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", ""), ("a", "-")], "x string, y string")
    assert rows.select(merkle.leaf_digest(F.col("x"), F.col("y"))).distinct().count() == 4
