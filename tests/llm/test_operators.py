"""Each corpus operator over a few odd rows: null and empty texts, ties, repeated rows, clashing columns, no rows."""

import base64
import collections
import hashlib
import os
import random
import string

import pytest
from pyspark.sql import functions as F

from martline.llm import (classifier, fingerprints, packing, piece_model, quality_rules, secrets, simhash, suffix_dedup,
                          token_files, warc)
from martline.llm.tokenize import byte_bpe_encoder, tokenizer_path
from martline.session import run_dir

DRAW = random.Random(4)
WORDS = ["".join(DRAW.choice("abdeghilmnorstu") for _ in range(DRAW.randint(2, 8))) for _ in range(500)]


def prose(n):
    return " ".join(DRAW.choice(WORDS) + DRAW.choice(["", "", "", "."]) for _ in range(n))


PASSAGE = prose(60)
#: Credentials made up for the test.
KEY = base64.b64encode(random.Random(9).randbytes(60)).decode()
TEXTS = [None, "", prose(100), prose(90) + " " + PASSAGE, PASSAGE + " " + prose(80), "ab" * 300,
         prose(40) + ' password = "hunter2hunter2" ' + KEY + " end", "ÄÖ€" * 90, prose(3000)]
ROWS = [(i, t, "x", 1) for i, t in enumerate([*TEXTS, TEXTS[2]])] + [(2, TEXTS[2], "x", 1), (None, prose(30), None, None)]
COLUMNS = "doc_id long, text string, row string, length int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, COLUMNS).repartition(3).cache()


def test_only_strings_that_start_elsewhere_are_removed(docs):
    size, seen, want = 200, collections.Counter(), []
    raw = [(i, (t or "").encode()) for i, t, *_ in ROWS]
    for _, text in raw:
        seen.update(text[k:k + size] for k in range(len(text) - size + 1))
    for i, text in raw:
        gone = set()
        for k in range(len(text) - size + 1):
            if seen[text[k:k + size]] > 1:
                gone.update(range(k, k + size))
        left = bytes(b for k, b in enumerate(text) if k not in gone)
        want.append((i, len(text), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(left).hexdigest()))
    assert sorted(map(tuple, suffix_dedup.kept_digest(docs).collect()), key=str) == sorted(want, key=str)


def test_near_fingerprints_link_and_hot_keys_give_the_same_groups(spark, docs):
    values = [DRAW.getrandbits(63) for _ in range(20)]
    values = sorted({v ^ (1 << DRAW.randrange(63)) ^ (1 << DRAW.randrange(63)) for v in values for _ in range(12)})
    table = spark.createDataFrame([(v,) for v in values], "f long")
    group = {v: v for v in values}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v

    for k, a in enumerate(values):
        for b in values[k + 1:]:
            if (a ^ b).bit_count() <= 2:
                x, y = sorted((root(a), root(b)))
                group[y] = x
    want = {v: root(v) for v in values if root(v) != v}
    for pairwise in (1000, 1):
        links = simhash.near_links(table, pairwise=pairwise)
        found = simhash.connected_components(links, run_dir(spark, "test"))
        assert {r["a"]: r["b"] for r in found.collect()} == want
    groups = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert {(0, 0), (1, 0), (9, 2), (2, 2), (3, 3)} <= groups


def test_secrets_by_form_and_by_randomness(docs):
    found = {r["doc_id"]: r for r in secrets.scan(docs).collect()}
    text, spans = TEXTS[6], [s.split(":") for s in found[6]["spans"].split(",")]
    assert [(kind, text[int(a):int(b)]) for kind, a, b in spans] == [
        ("assign", 'password = "hunter2hunter2'), ("random", KEY.rstrip("="))]
    assert found[5]["spans"] == "hex:0:600"  # "ab" over and over is hexadecimal in form
    assert all(r["spans"] == "" for i, r in found.items() if i not in (5, 6))
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs).collect()}
    assert masked[6].count("[secret]") == 2 and "hunter2" not in masked[6] and KEY[:20] not in masked[6]
    assert masked[0] is None and masked[3] == TEXTS[3]


def test_random_keys_of_every_alphabet_are_found_among_ordinary_names(spark):
    lower, upper, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    alphabets = [lower, upper, lower + upper, lower + digits, upper + digits, lower + "234567", upper + "234567",
                 lower + upper + digits, lower + upper + digits + "+/"]
    draw = random.Random(5)  # the keys and names are made up for the test
    keys = [(k, n, "".join(draw.choices(a, k=n))) for k, a in enumerate(alphabets) for n in (24, 64) for _ in range(20)]
    names = [(-1, 0, "-".join(draw.choices(WORDS, k=draw.randint(8, 16)))) for _ in range(800)]
    rows = [(i, f"see {word} there") for i, (*_, word) in enumerate(keys + names)]
    found = {r["doc_id"]: r["spans"] for r in secrets.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    missed = collections.Counter((k, n) for i, (k, n, word) in enumerate(keys) if found[i] != f"random:4:{4 + len(word)}")
    assert max(missed.values(), default=0) <= 4, missed
    assert sum(found[i] != "" for i in range(len(keys), len(rows))) < 8


def test_fingerprints_follow_the_text(docs):
    rows = fingerprints.compare_versions(docs).collect()
    assert len(rows) == len(ROWS)
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[2]["fingerprint"] == by_id[9]["fingerprint"] != by_id[3]["fingerprint"]
    assert by_id[8]["near_edited"] > 0.4 > by_id[8]["near_next"] and by_id[0]["near_next"] == 1.0
    text, after = TEXTS[3], TEXTS[4]
    edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
    assert by_id[3]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def test_scattered_edits_leave_long_texts_alike(spark):
    draw, rows = random.Random(6), []
    for n in (40, 200, 2000, 8000):
        words = prose(n).split(" ")
        edited = ["changed" if draw.random() < 0.01 else w for w in words]
        rows.append((" ".join(words), " ".join(edited), prose(n)))
    table = spark.createDataFrame(rows, "a string, b string, c string")
    table = table.select(*(x for c in "abc" for x in (fingerprints.digests(F.col(c)).alias(c), fingerprints.sketch(F.col(c)).alias(f"own_{c}"))))
    for r in table.select("*", fingerprints.likeness(F.col("own_a"), F.col("own_b")).alias("near"),
                          fingerprints.likeness(F.col("own_a"), F.col("own_c")).alias("far")).collect():
        assert r["near"] > 0.85 and r["far"] < 0.2
        assert r["near"] == pytest.approx(1 - len(set(r["a"]) ^ set(r["b"])) / (len(r["a"]) + len(r["b"])), abs=0.01)


def test_likeness_follows_from_the_written_fingerprints_alone(docs):
    rows = fingerprints.compare_versions(docs).cache()
    texts = rows.select("near_edited", fingerprints.read(F.col("fingerprint")).alias("a"), fingerprints.read(F.col("edited_fingerprint")).alias("b"))
    for r in texts.select("near_edited", fingerprints.likeness(F.col("a"), F.col("b")).alias("again")).collect():
        assert r["again"] == r["near_edited"]


def test_each_text_meets_the_next_across_ranges(spark):
    rows = [(i * 7 % 50, f"text {i * 7 % 50}") for i in range(50)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = fingerprints.with_next(table, ["text"], range_bytes=60).collect()
    assert sorted((r["doc_id"], r["next_text"]) for r in found) == [(i, f"text {(i + 1) % 50}") for i in range(50)]


def test_rules_keep_ordinary_texts(docs):
    found = {r["doc_id"]: r for r in quality_rules.judge(docs).collect()}
    assert found[2]["kept"] and found[8]["kept"] and not found[0]["kept"] and not found[1]["kept"]
    assert (found[3]["n_words"], found[3]["n_repeat_words"]) == (150, 0)


def test_packed_and_written_tokens_cover_every_row(spark, docs):
    path = tokenizer_path("byte_bpe_50k.json")
    packed = packing.pack_documents(docs, path).collect()
    folder = run_dir(spark, "tokens")
    token_files.write_token_files(docs, folder, path)
    written = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    assert len(written) == len(ROWS) and sum(r["n_tokens"] for r in written) == sum(r["length"] for r in packed)
    assert [r["doc_id"] for r in written] == [None, 0, 1, 2, 2, *range(3, 10)]
    trip = piece_model.encode_decode(docs, tokenizer_path("byte_bpe_50k.tiktoken")).collect()
    want = {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t, *_ in ROWS}
    assert all(r["decoded_sha256"] == want[r["doc_id"]] for r in trip)


@pytest.mark.parametrize("most", [2, 1 << 14])
def test_a_passage_in_many_surroundings_is_found_whole_when_its_anchors_are_split(spark, most):
    tails = [prose(12) for _ in range(3)]
    texts = [prose(i % 7) + PASSAGE + tails[i % 3] + prose(i % 11) for i in range(30)] + ["ab" * 150, PASSAGE, PASSAGE]
    length = 200
    places = collections.defaultdict(set)
    for doc, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            places[text[at:at + length]].add((doc, at))
    want = set().union(*(found for found in places.values() if len(found) > 1))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = suffix_dedup.repeated_runs(docs, length, run_dir(spark, "repeats"), most).collect()
    assert {(r["row"], r["start"] + k) for r in runs for k in range(r["n"])} == want


def test_equal_rows_list_their_runs_once(spark):
    docs = spark.createDataFrame([(None, PASSAGE)] * 20 + [(1, PASSAGE)] * 20, "doc_id long, text string").repartition(4)
    runs = suffix_dedup.repeated_runs(docs, 200, run_dir(spark, "repeats")).cache()
    lists = suffix_dedup.runs_by_text(runs).collect()
    assert len(lists) == 2 and sum(len(r["runs"]) for r in lists) == runs.distinct().count() < runs.count()


def test_copies_do_not_crowd_other_texts_out_of_the_sample(spark, monkeypatch):
    texts = [prose(20) for _ in range(6)]
    docs = spark.createDataFrame([(i, texts[i % 6]) for i in range(180)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    monkeypatch.setattr(classifier, "fit", lambda texts, labels: texts)
    found = classifier.learn_quality(docs, labels, max_rows=5)
    assert len(found) == len(set(found)) == 5


def test_archives_hold_each_payload_once(spark):
    pages = spark.createDataFrame([(1, "http://a", "same"), (5, "http://b c\n", "same"), (3, None, "ünique"), (4, "u", None),
                                   (None, "v", "same")], "page_id long, url string, html string")
    folder = run_dir(spark, "warc")
    manifest = warc.write_warc(pages, folder, roll_bytes=1)
    assert manifest.agg(F.sum("n_records")).first()[0] == 5 and manifest.count() == 5
    got = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.read_warc(spark, folder).collect()}
    assert got == {1: (4, "revisit", 5), 5: (4, "response", None), 3: (7, "response", None), 4: (0, "response", None),
                   None: (4, "revisit", 5)}


def test_empty_tables_give_no_rows(spark):
    none, path = spark.createDataFrame([], COLUMNS), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for operator in (suffix_dedup.kept_digest, simhash.near_duplicates, secrets.scan, quality_rules.judge,
                     fingerprints.compare_versions, lambda d: packing.pack_documents(d, path)):
        assert operator(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert classifier.score_documents(none, classifier.learn_quality(none, labels)).count() == 0
    folder = run_dir(spark, "tokens")
    token_files.write_token_files(none, folder, path)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_cutting_repeats_leaves_columns_of_the_same_names_alone(spark):
    rows = [(1, "start " + PASSAGE, 7, "a"), (2, PASSAGE + " end", 8, "b"), (3, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_bytes int, kept string")
    found = suffix_dedup.without_repeats(table).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["n_bytes"], r["kept"]) for r in found] == [(1, 7, "a"), (2, 8, "b"), (3, None, None)]
    assert len(found[0]["text"]) < 20 and found[2]["text"] is None


def test_many_secrets_in_one_text_are_all_found_in_place(spark):
    # Hashes and keys made up for the test.
    draw = random.Random(8)
    words = [f"{draw.getrandbits(128):032x}" if i % 2 else "token=" + "abc-def_" * 4 for i in range(4000)]
    text = " ".join(words)
    row = secrets.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    starts = [0]
    for w in words:
        starts.append(starts[-1] + len(w) + 1)
    spans = {(s["kind"], s["start"], s["end"]) for s in row["base_list"]}
    assert spans == {("hex" if i % 2 else "assign", starts[i], starts[i] + len(w)) for i, w in enumerate(words)}
    assert row["spans"] == row["base"]


def test_workers_free_their_chunks_after_packing(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    docs = spark.range(64).selectExpr("id AS doc_id", "concat('word', id, ' and others') AS text").repartition(4)
    packing.token_pieces(docs, path).collect()

    def kept(batches):
        for batch in batches:
            yield batch.assign(id=len(byte_bpe_encoder(path).known))

    assert {r["id"] for r in spark.range(0, 8, 1, 8).mapInPandas(kept, "id long").collect()} == {0}


def test_repeats_are_cut_from_texts_in_one_python_step(spark):
    table = spark.createDataFrame([(1, "\u00e9" * 150), (2, "x" + "\u00e9" * 150), (3, None)], "doc_id long, text string")
    found = suffix_dedup.without_repeats(table)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {1: "", 2: "x", 3: None}
