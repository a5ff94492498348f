"""Keyword matching, statistics, relevance, highlighting and pages on hand-built rows."""

import datetime
import math

import pytest

from martline.operators import search

DAY = datetime.date(2024, 1, 15)
COLUMNS = ("detail_id long, sku_name string, create_date date, create_time timestamp, order_price decimal(16,2), "
           "province_name string, sku_num long, total_amount decimal(16,2), user_age int, user_gender string")


def wide(spark, names, ages=None, genders=None):
    rows = []
    for i, name in enumerate(names):
        age = ages[i] if ages else 30
        gender = genders[i] if genders else "F"
        rows.append((i + 1, name, DAY, datetime.datetime(2024, 1, 15, 10), None, "North", 1, None, age, gender))
    return spark.createDataFrame(rows, COLUMNS)


def test_whole_tokens_any_case(spark):
    rows = wide(spark, ["Red-ring string", "string red", "小米10 Pro 手机", "RING red"])
    assert sorted(r["detail_id"] for r in search.item_match(rows, "ring RED").collect()) == [1, 4]
    assert [r["detail_id"] for r in search.item_match(rows, "小米手机").collect()] == [3]
    assert search.item_match(rows, "  !! ").count() == 0
    assert search.item_match(rows, "", any_token=True).count() == 0
    assert sorted(r["detail_id"] for r in search.item_match(rows, "ring", any_token=True).collect()) == [1, 4]


def test_highlight_keeps_original_characters(spark):
    rows = wide(spark, ["Red-ring string", "小米10 Pro 手机"])
    got = {r["detail_id"]: r["highlighted"] for r in
           search.item_highlight(search.item_match(rows, "ring RED"), "ring RED").collect()}
    assert got == {1: "<em>Red</em>-<em>ring</em> string"}
    han = search.item_highlight(search.item_match(rows, "小米手机"), "小米手机").first()["highlighted"]
    assert han == "<em>小</em><em>米</em>10 Pro <em>手</em><em>机</em>"


def test_top_two_ages_and_bands(spark):
    rows = wide(spark, ["red"] * 5, ages=[25, 25, 31, 40, None])
    assert [tuple(r) for r in search.item_stats_by_age(search.item_match(rows, "red")).collect()] == [("25", 2), ("31", 1)]
    bands = {r["name"]: r["value"] for r in search.item_stats_by_age_band(search.item_match(rows, "red")).collect()}
    assert bands == {"20岁以下": 0, "20岁至29岁": 2, "30岁以上": 2}


def test_gender_labels_skip_nulls(spark):
    rows = wide(spark, ["red"] * 4, genders=["M", "M", "F", None])
    assert [tuple(r) for r in search.item_stats_by_gender(search.item_match(rows, "red")).collect()] == \
        [("男", 2), ("女", 1)]


def test_bm25_against_a_direct_computation(spark, scratch):
    names = ["red ring", "red red ring gear", "blue gear", "red", "blue ring ring"]
    rows = wide(spark, names)
    scores = {r["detail_id"]: r["score"] for r in search.item_relevance_rank(rows, "red ring", scratch).collect()}
    docs = [n.split() for n in names]
    avgdl = sum(map(len, docs)) / len(docs)

    def bm25(doc):
        total = 0.0
        for t in ("red", "ring"):
            n = sum(t in d for d in docs)
            idf = math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
            tf = doc.count(t)
            total += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(doc) / avgdl))
        return total
    expected = {i + 1: bm25(d) for i, d in enumerate(docs) if "red" in d and "ring" in d}
    assert scores.keys() == expected.keys()
    assert all(abs(scores[k] - expected[k]) < 1e-9 for k in expected)


def test_pages_cover_all_matches_once(spark):
    rows = wide(spark, ["red ring"] * 45)
    sizes = [search.item_detail_page(rows, "red", page, 20).count() for page in (1, 2, 3, 4)]
    assert sizes == [20, 20, 5, 0]
    ids = set()
    for page in (1, 2, 3):
        ids |= {r["detail_id"] for r in search.item_detail_page(rows, "red", page, 20).collect()}
    assert ids == set(range(1, 46))
    assert search.item_detail_page(rows, "red", 3, 20).first()["total"] == 45
    with pytest.raises(ValueError):
        search.item_detail_page(rows, "red", 0, 20)


def test_a_deep_page_is_read_from_its_stretch_of_the_ranking(spark, scratch, monkeypatch):
    rows = wide(spark, [f"red {'ring ' * (i % 7)}" for i in range(400)])
    pages = [[tuple(r) for r in search.item_detail_page(rows, "red", page, 20).orderBy("rank").collect()] for page in (1, 11, 20)]
    monkeypatch.setattr(search, "TOP_ROWS", 0)
    for page, want in zip((1, 11, 20), pages, strict=True):
        found = search.item_detail_page(rows, "red", page, 20, f"{scratch}/{page}")
        assert [tuple(r) for r in found.orderBy("rank").collect()] == want and len(want) == 20
        assert len({f.split("part=")[1].split("/")[0] for f in found.inputFiles() if "part=" in f}) <= 4
    assert search.item_detail_page(rows, "red", 21, 20, f"{scratch}/21").count() == 0


def test_global_rank_is_dense_and_ordered(spark, scratch):
    rows = wide(spark, [f"red {'ring ' * (i % 4)}" for i in range(200)])
    ranked = sorted(search.item_relevance_rank(rows, "red", scratch).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, 201))
    keys = [(-r["score"], r["detail_id"]) for r in ranked]
    assert keys == sorted(keys)


def test_stats_dimension_must_be_gender_or_age(spark):
    rows = wide(spark, ["red"] * 3, ages=[20, 20, 30])
    assert [tuple(r) for r in search.item_stats(search.item_match(rows, "red"), "age").collect()] == [("20", 2), ("30", 1)]
    with pytest.raises(ValueError):
        search.item_stats(rows, "province")
