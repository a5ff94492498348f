"""Keyword search over a day's wide order rows: match, statistics, relevance, highlight, pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.functions.keys import AGE_BANDS, gender_label
from martline.functions.text import contains_all, contains_any, highlight, keyword_tokens, tokens
from martline.functions.time import check_day

# Result pages that end within so many matches are found without ranking them all.
TOP_ROWS = 10_000

# BM25 parameters (Robertson and Zaragoza): term-frequency saturation and length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75


def day_rows(wide: DataFrame, day: str) -> DataFrame:
    """Wide rows of one create_date (pruned to that day's partition when stored by day)."""
    return wide.where(F.col("create_date") == F.lit(check_day(day)).cast("date"))


def item_match(rows: DataFrame, keyword: str, any_token: bool = False) -> DataFrame:
    """Rows whose sku_name holds every keyword token (or, with ``any_token``, at least one)."""
    q = keyword_tokens(keyword)
    test = contains_any if any_token else contains_all
    return rows.where(test(tokens(F.col("sku_name")), q))


def top_groups(matches: DataFrame, key: str, n: int = 2) -> DataFrame:
    """The ``n`` largest non-null groups: count descending, key ascending."""
    counts = (matches.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("value")))
    return counts.orderBy(F.desc("value"), F.asc(key)).limit(n)


def item_stats_by_gender(matches: DataFrame, n: int = 2) -> DataFrame:
    return top_groups(matches, "user_gender", n).select(
        gender_label(F.col("user_gender")).alias("name"), "value")


def item_stats_by_age(matches: DataFrame, n: int = 2) -> DataFrame:
    return top_groups(matches, "user_age", n).select(F.col("user_age").cast("string").alias("name"), "value")


def item_stats_by_age_band(matches: DataFrame) -> DataFrame:
    """Matching lines in the three buyer age bands; always three rows."""
    age = F.col("user_age")
    band = F.when(age < 20, AGE_BANDS[0]).when(age < 30, AGE_BANDS[1]).otherwise(AGE_BANDS[2])
    counts = matches.where(age.isNotNull()).groupBy(band.alias("name")).agg(F.count(F.lit(1)).alias("value"))
    bands = matches.sparkSession.createDataFrame([(b,) for b in AGE_BANDS], "name string")
    return (bands.join(F.broadcast(counts), "name", "left")
            .select("name", F.coalesce("value", F.lit(0)).cast("bigint").alias("value")))


# Statistics dimensions the item reports accept, and the wide-row column each groups by.
STATS_DIMENSIONS = {"gender": "user_gender", "age": "user_age"}


def item_stats(matches: DataFrame, dimension: str, n: int = 2) -> DataFrame:
    """Top ``n`` groups of matching lines by ``dimension`` ("gender" or "age"); others are errors."""
    if dimension not in STATS_DIMENSIONS:
        raise ValueError(f"unknown statistics dimension {dimension!r}; expected one of {sorted(STATS_DIMENSIONS)}")
    return item_stats_by_gender(matches, n) if dimension == "gender" else item_stats_by_age(matches, n)


def item_match_total(matches: DataFrame) -> DataFrame:
    return matches.agg(F.count(F.lit(1)).alias("total"))


def _keyword_token_list(spark, keyword: str) -> list[str]:
    """The keyword's distinct tokens, cut by the same expression as the names.

    The expression is a constant, so this evaluates on the driver without
    reading any table.
    """
    return list(spark.range(1).select(keyword_tokens(keyword).alias("q")).first()["q"])


def collection_stats(rows: DataFrame, keyword: str) -> DataFrame:
    """One row of BM25 collection statistics, and the match count, in a single pass.

    ``_n_docs`` rows, ``_avgdl`` mean token count, ``_df`` a map from each
    keyword token to the rows containing it, ``_total`` the all-token matches.
    """
    terms = _keyword_token_list(rows.sparkSession, keyword)
    tok = tokens(F.col("sku_name"))
    docs = rows.select(tok.alias("tok"))
    per_term = [F.count_if(F.array_contains("tok", t)).alias(f"_n{i}") for i, t in enumerate(terms)]
    matched = contains_all(F.col("tok"), keyword_tokens(keyword))
    stats = docs.agg(F.count(F.lit(1)).cast("double").alias("_n_docs"),
                     F.avg(F.size("tok")).cast("double").alias("_avgdl"),
                     F.count_if(matched).alias("_total"), *per_term)
    df_map = (F.map_from_arrays(F.array(*[F.lit(t) for t in terms]), F.array(*[F.col(f"_n{i}") for i in range(len(terms))]))
              if terms else F.create_map().cast("map<string,bigint>"))
    return stats.select("_n_docs", "_avgdl", "_total", df_map.alias("_df"))


def bm25_scores(stats: DataFrame, matches: DataFrame, keyword: str) -> DataFrame:
    """BM25 score of each match, given the one-row collection statistics.

    The statistics row is broadcast to the matches on a constant key.
    """
    q = keyword_tokens(keyword)

    def term(acc: Column, t: Column) -> Column:
        tok = F.col("_tok")
        n = F.coalesce(F.element_at(F.col("_df"), t), F.lit(0)).cast("double")
        idf = F.log(F.lit(1.0) + (F.col("_n_docs") - n + F.lit(0.5)) / (n + F.lit(0.5)))
        tf = F.size(F.filter(tok, lambda x: x == t)).cast("double")
        norm = F.lit(BM25_K1) * (F.lit(1 - BM25_B) + F.lit(BM25_B) * F.size(tok) / F.col("_avgdl"))
        return acc + idf * tf * F.lit(BM25_K1 + 1) / (tf + norm)

    scored = (matches.withColumn("_tok", tokens(F.col("sku_name"))).withColumn("_k", F.lit(1))
              .join(F.broadcast(stats.withColumn("_k", F.lit(1))), "_k", "inner"))
    return (scored.withColumn("score", F.aggregate(q, F.lit(0.0), term))
            .drop("_tok", "_k", "_n_docs", "_avgdl", "_df"))


def in_rank_order(scored: DataFrame, workdir: str) -> DataFrame:
    """The scored rows written in order of relevance: score descending, then detail_id ascending.

    The rows are first written to ``workdir`` (a new folder of the shared storage), so the passes
    below read fixed files. They are then range-partitioned and sorted; each partition, a folder
    ``part``, is one stretch of the ranking, and ``at`` ascends within it.
    """
    spark = scored.sparkSession
    scored.write.mode("errorifexists").parquet(f"{workdir}/scored")
    ordered = (spark.read.parquet(f"{workdir}/scored")
               .orderBy(F.desc("score"), F.asc("detail_id"))
               .withColumn("part", F.spark_partition_id())
               .withColumn("at", F.monotonically_increasing_id() - F.shiftleft(F.col("part").cast("bigint"), 33) + 1))
    ordered.write.mode("errorifexists").partitionBy("part").parquet(f"{workdir}/ordered")
    schema = ordered.schema
    return spark.read.schema(schema).parquet(f"{workdir}/ordered")


def global_rank(scored: DataFrame, workdir: str, rank_col: str = "rank") -> DataFrame:
    """1-based position in the ranking, without one big task: places are counted from the stretches before."""
    ordered = in_rank_order(scored, workdir)
    sizes = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    # One row per partition reaches this window.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return (ordered.join(F.broadcast(offsets), "part")
            .withColumn(rank_col, (F.col("offset") + F.col("at")).cast("int"))
            .drop("part", "at", "offset"))


def rank_range(ordered: DataFrame, first: int, last: int) -> DataFrame:
    """Ranks ``first`` to ``last`` of rows in rank order; only the folders that hold them are read."""
    offset, wanted = 0, None
    for row in ordered.groupBy("part").count().orderBy("part").collect():  # one row per partition
        if offset < last and offset + row["count"] >= first:
            rank = (F.lit(offset) + F.col("at")).cast("int")
            rows = ordered.where(F.col("part") == row["part"]).withColumn("rank", rank)
            wanted = rows if wanted is None else wanted.unionByName(rows)
        offset += row["count"]
    if wanted is None:
        wanted = ordered.where(F.lit(False)).withColumn("rank", F.lit(0))
    return wanted.where(F.col("rank").between(first, last)).drop("part", "at")


def item_relevance_rank(rows: DataFrame, keyword: str, workdir: str) -> DataFrame:
    """Every match with its BM25 score and 1-based rank; ``workdir`` holds the ranking's files."""
    stats = collection_stats(rows, keyword).drop("_total")
    scored = bm25_scores(stats, item_match(rows, keyword), keyword)
    ranked = global_rank(scored.select("detail_id", "score"), workdir)
    # Ranks use the exact scores; the reported score is rounded to 9 places.
    return ranked.select("detail_id", F.round("score", 9).alias("score"), "rank")


def item_highlight(matches: DataFrame, keyword: str) -> DataFrame:
    return matches.select("detail_id", highlight(F.col("sku_name"), keyword_tokens(keyword)).alias("highlighted"))


def item_detail_page(rows: DataFrame, keyword: str, page_no: int = 1, page_size: int = 20,
                     workdir: str | None = None) -> DataFrame:
    """One page of matches in relevance order, highlighted and labelled, with the total.

    Pages that end within the first ``TOP_ROWS`` matches are cut from a top-k. For a page further
    down, the ranking is written to ``workdir`` and only the stretch that holds the page is read.
    """
    if page_no < 1 or page_size < 1:
        raise ValueError("page_no and page_size must be at least 1")
    stats = collection_stats(rows, keyword)
    scored = bm25_scores(stats, item_match(rows, keyword), keyword)
    first, last = (page_no - 1) * page_size + 1, page_no * page_size
    if last <= TOP_ROWS or workdir is None:
        # At most ``last`` rows reach this window.
        rank = F.row_number().over(Window.orderBy(F.desc("score"), F.asc("detail_id"))).cast("int")
        top = scored.orderBy(F.desc("score"), F.asc("detail_id")).limit(last).withColumn("rank", rank)
        page = top.where(F.col("rank") >= first)
    else:
        page = rank_range(in_rank_order(scored, workdir), first, last)
    return page.select(
        "rank", "detail_id", highlight(F.col("sku_name"), keyword_tokens(keyword)).alias("sku_name"),
        "create_time", "order_price", "province_name", "sku_num", "total_amount", "user_age",
        gender_label(F.col("user_gender")).alias("user_gender"), F.col("_total").alias("total"))
