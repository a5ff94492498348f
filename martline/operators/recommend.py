"""Products to recommend: how well a product sells, times what the user's own views say about it.

A product's base chance is its share of all order lines. What views add is
learned from the days before the lists' date: for users who had looked at a
product so many times, how many ordered it afterwards, compared with how many
would have by its share alone. Where views tell nothing, the lists fall back to
what sells best.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martline.functions.keys import integer_text
from martline.functions.time import DAY_MS, utc_midnight
from martline.operators.orders import last_insert_per_id, order_headers_typed, order_lines_typed
from martline.operators.pagelog import distinct_page_views

# Views of a product by one user that count alike from this number on.
MOST_VIEWS = 3
# Days before the lists' date whose orders show what earlier views were worth.
LEARN_DAYS = 4
# Orders expected by share that a number of views must outweigh before it counts much.
CAUTION = 20.0
# A list of best sellers up to this length is sent to every task.
BROADCAST_ROWS = 100_000


def purchases(change_rows: DataFrame, as_of: str) -> DataFrame:
    """(user_id, sku_id, at) of the order lines dated before ``as_of``; ``at`` in epoch milliseconds.

    Later lines are left out before the last INSERT of each is found, so that none of them can
    take the place of an earlier one.
    """
    lines = last_insert_per_id(order_lines_typed(change_rows).where(F.col("create_time") < utc_midnight(as_of)))
    buyers = last_insert_per_id(order_headers_typed(change_rows)).select(F.col("id").alias("order_id"), "user_id")
    return (lines.where("order_id IS NOT NULL").join(buyers.where("user_id IS NOT NULL"), "order_id")
            .select("user_id", "sku_id", F.unix_millis("create_time").alias("at")))


def product_views(records: DataFrame, as_of: str) -> DataFrame:
    """(user_id, sku_id, at) of the product pages that known users saw before ``as_of``."""
    views = distinct_page_views(records, "uid", "item", "item_type", "ts")
    return (views.where((F.col("item_type") == "sku_id") & (F.col("ts") < F.unix_millis(utc_midnight(as_of))))
            .select(integer_text(F.col("uid")).alias("user_id"), integer_text(F.col("item")).alias("sku_id"),
                    F.col("ts").alias("at"))
            .where("user_id IS NOT NULL"))


def _viewed(views: DataFrame) -> DataFrame:
    """How often each user saw each product, up to ``MOST_VIEWS``."""
    seen = views.where("sku_id IS NOT NULL").groupBy("user_id", "sku_id").agg(F.count(F.lit(1)).alias("n"))
    return seen.select("user_id", "sku_id", F.least("n", F.lit(MOST_VIEWS)).alias("n_views"))


def _shares(bought: DataFrame) -> DataFrame:
    """Each product's share of the order lines."""
    per_product = bought.where("sku_id IS NOT NULL").groupBy("sku_id").agg(F.count(F.lit(1)).alias("sold"))
    # One row per product reaches this window.
    return per_product.select("sku_id", (F.col("sold") / F.sum("sold").over(Window.partitionBy())).alias("share"))


def learn_view_lift(bought: DataFrame, views: DataFrame, as_of: str) -> dict[int, float]:
    """By number of views: how many times likelier than its share alone a viewed product is ordered.

    Orders of the last ``LEARN_DAYS`` are compared with the views before them.
    Never below 1, so that a list without evidence is the list of best sellers.
    """
    cut = F.unix_millis(utc_midnight(as_of)) - LEARN_DAYS * DAY_MS
    seen, later = _viewed(views.where(F.col("at") < cut)), bought.where(F.col("at") >= cut)
    buys = later.groupBy("user_id").agg(F.count(F.lit(1)).alias("lines"))
    expected = (seen.join(buys, "user_id").join(_shares(bought), "sku_id")
                .groupBy("n_views").agg(F.sum(F.col("lines") * F.col("share")).alias("expected")))
    found = later.join(seen, ["user_id", "sku_id"]).groupBy("n_views").agg(F.count(F.lit(1)).alias("found"))
    rows = expected.join(found, "n_views", "left").fillna(0).collect()  # MOST_VIEWS rows at most
    return {r["n_views"]: max(1.0, (r["found"] + CAUTION) / (r["expected"] + CAUTION)) for r in rows}


def recommend(bought: DataFrame, views: DataFrame, products: DataFrame, as_of: str, n: int = 10) -> DataFrame:
    """The ``n`` best products for each user of ``bought`` and ``views``, none ordered before.

    A user needs no more than the best ``n`` sellers plus one for each product
    already ordered, and the products seen; nobody is paired with the whole catalog.
    Returns user_id, rank, sku_id and score.
    """
    lift = learn_view_lift(bought, views, as_of)
    owned = bought.where("sku_id IS NOT NULL").select("user_id", "sku_id").distinct()
    known = bought.select("user_id").unionByName(views.select("user_id")).distinct()
    counts = owned.groupBy("user_id").agg(F.count(F.lit(1)).alias("owned"))
    users = known.join(counts, "user_id", "left").fillna(0, ["owned"])
    depth = n + (counts.agg(F.max("owned")).first()[0] or 0)
    catalog = (products.select(F.col("id").alias("sku_id")).join(_shares(bought), "sku_id", "left")
               .fillna(0.0, ["share"]))
    # The best sellers are ranked among ``depth`` rows; products that never sold follow by id.
    best = (catalog.orderBy(F.desc("share"), "sku_id").limit(depth)
            .withColumn("place", F.row_number().over(Window.orderBy(F.desc("share"), "sku_id"))))
    sellers = (users.select("user_id", F.explode(F.sequence(F.lit(1), (F.col("owned") + n).cast("int"))).alias("place"))
               .join(F.broadcast(best) if depth <= BROADCAST_ROWS else best, "place")
               .select("user_id", "sku_id", F.col("share").alias("score")))
    worth = F.coalesce(*[F.when(F.col("n_views") == k, x) for k, x in lift.items()], F.lit(1.0))
    seen = _viewed(views).join(catalog, "sku_id").select("user_id", "sku_id", (F.col("share") * worth).alias("score"))
    offers = (sellers.unionByName(seen).groupBy("user_id", "sku_id").agg(F.max("score").alias("score"))
              .join(owned, ["user_id", "sku_id"], "left_anti"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "sku_id"))
    return offers.withColumn("rank", rank).where(F.col("rank") <= n).select("user_id", "rank", "sku_id", "score")
