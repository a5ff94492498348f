"""Recommendations keep to products not yet ordered, learn from the past alone, and value views that led to orders."""

from martline.operators import recommend
from martline.functions.time import DAY_MS
from tests.records import envelope, page_log, records
from tests.test_orders import header, line, rows_of

AS_OF = "2025-06-10"
AS_OF_MS = 1_749_513_600_000
PAIR = "user_id long, sku_id long, at long"


def lists(spark, bought, views, products=range(1, 7), n=3):
    out = recommend.recommend(spark.createDataFrame(bought, PAIR), spark.createDataFrame(views, PAIR),
                              spark.createDataFrame([(i,) for i in products], "id long"), AS_OF, n)
    found = {}
    for r in out.orderBy("user_id", "rank").collect():
        found.setdefault(r["user_id"], []).append(r["sku_id"])
        assert r["rank"] == len(found[r["user_id"]])
    return found


def test_best_sellers_that_the_user_has_not_ordered(spark):
    old = AS_OF_MS - 9 * DAY_MS
    bought = [(1, 1, old), (2, 1, old), (3, 1, old), (1, 2, old), (2, 2, old), (1, 3, old), (4, None, old)]
    found = lists(spark, bought, [(9, None, old), (9, 77, old)])
    assert found == {1: [4, 5, 6], 2: [3, 4, 5], 3: [2, 3, 4], 4: [1, 2, 3], 9: [1, 2, 3]}
    assert lists(spark, bought, [], products=[1, 2, 3, 4])[1] == [4]


def test_views_count_by_the_orders_they_led_to(spark):
    """100 invented users each saw a product of their own and ordered it later; user 1 saw product 5."""
    early, late = AS_OF_MS - 6 * DAY_MS, AS_OF_MS - DAY_MS
    users = range(10, 110)
    views = [(u, 100 + u, early) for u in users] + [(1, 150, late)]
    bought = [(u, 100 + u, late) for u in users] + [(u, 1, early) for u in range(10, 12)]
    assert lists(spark, bought, views, products=[1, 2, *(100 + u for u in users)], n=1)[1] == [150]


def test_nothing_dated_later_counts(spark):
    rows = rows_of(spark, [
        envelope("order_info", "INSERT", [header(1, "2025-06-09 23:59:59", user="7"), header(2, "2025-06-10 00:00:00")]),
        envelope("order_detail", "INSERT", [line(1, 1, "2025-06-09 23:59:59"), line(2, 2, "2025-06-10 00:00:00")]),
        envelope("order_detail", "INSERT", [line(1, 2, "2025-06-11 00:00:00")], es=1_849_000_000_000)])
    assert [r[:2] for r in recommend.purchases(rows, AS_OF).collect()] == [(7, 1)]
    page = {"page_id": "good_detail", "item": "5", "item_type": "sku_id"}
    logs = records(spark, [page_log("m", AS_OF_MS - 1, page, uid="7"), page_log("m", AS_OF_MS, page, uid="8"),
                           page_log("m", 1, page), page_log("m", 170_000_000_000_000_000, page, uid="9")])
    assert [tuple(r) for r in recommend.product_views(logs, AS_OF).collect()] == [(7, 5, AS_OF_MS - 1)]
