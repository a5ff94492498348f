"""Judge documents by rules that vote, weighted by how right each rule appears to be.

Each rule looks at one measure of a text and votes for good, votes for bad or abstains. No
labels are needed: expectation-maximisation over the counts of vote patterns estimates how
often each rule's votes are right, and how common good documents are. A document stays if its
posterior probability of being good reaches one half, instead of having to pass every rule.

Everything on documents is done by column expressions. The estimates are made from the vote
patterns, of which there are at most ``3 ** len(RULES)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.llm.columns import let
from martline.plans.sinks import materialize
from martline.session import run_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Name, measure x, and the conditions for a vote against and a vote for a document. A text that
#: merely lacks a fault is no better for it, so most rules then abstain.
RULES = (
    ("length", "n_words", "x < 10", "x >= 50"),
    ("word_length", "word_chars / n_words", "x < 2.5 OR x > 12", "x BETWEEN 3.5 AND 9"),
    ("symbols", "n_symbols / word_chars", "x > 0.05", "false"),
    ("marked_words", "n_marks / n_words", "x > 0.2", "false"),
    ("capitals", "n_capitals / word_chars", "x > 0.3", "false"),
    ("exclamations", "n_exclamations / n_words", "x > 0.3", "false"),
    ("repeated_lines", "n_dup_lines / n_lines", "x > 0.2", "false"),
    ("repeated_words", "n_repeat_words / n_words", "x > 0.2", "false"),
)

def _removed(text: Column, signs: str) -> Column:
    """How many of the text's characters are among ``signs``."""
    rest = text
    for sign in signs:
        rest = F.replace(rest, F.lit(sign), F.lit(""))
    return F.length(text) - F.length(rest)


def _repeated(words: Column) -> Column:
    """Words that lie in a window which occurs twice or more in the text."""
    size = F.size(words)
    windows = F.when(size > WINDOW, F.transform(
        F.sequence(F.lit(1), F.greatest(size - WINDOW + 1, F.lit(1))),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(-1, WINDOW - 1)))))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(found: Column) -> Column:
            twice = F.filter(found, lambda x, k: (F.get(found, k - 1)["h"] == x["h"])
                             | (F.get(found, k + 1)["h"] == x["h"]) | F.lit(False))
            places = F.sort_array(F.transform(twice, lambda x: x["i"]))
            return let(places, lambda p: F.aggregate(
                F.transform(p, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW)))),
                F.lit(0), lambda total, n: total + n))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(ordered, again))

    return F.coalesce(let(windows, covered), F.lit(0))


def measures(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that the rules use, for each row given; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, WHITE_SPACE, -1), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.trim(F.translate(line, "\t\v\f\r", "    ")) != "")
    of_words = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                             F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                                             _repeated(w).cast("long").alias("n_repeat_words")))
    of_lines = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                             (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup")))
    counted = docs.select(
        F.col("doc_id").cast("long"), of_words.alias("w"), of_lines.alias("l"),
        _removed(text, SYMBOLS).cast("long").alias("n_symbols"), _removed(text, "!").cast("long").alias("n_exclamations"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]+")).cast("long").alias("n_marks"),
        (F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).cast("long").alias("n_capitals"))
    return counted.select("doc_id", "w.n_words", "w.word_chars", "n_symbols", F.col("l.n_dup").alias("n_dup_lines"),
                          "w.n_repeat_words", "l.n_lines", "n_exclamations", "n_capitals", "n_marks")


def votes() -> list[Column]:
    """Each rule's vote: 1 for good, -1 for bad, 0 if it abstains or its measure is undefined."""
    return [F.expr(f"CASE WHEN n_words = 0 THEN {-1 if name == 'length' else 0} WHEN {bad.replace('x', f'({measure})')}"
                   f" THEN -1 WHEN {good.replace('x', f'({measure})')} THEN 1 ELSE 0 END").alias(name)
            for name, measure, bad, good in RULES]


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of good documents, and those that each vote of each rule adds: for, none, against.

    ``patterns`` has each combination of votes and its number of documents. The estimates start
    from rules that are mostly right, with the weight of ``imagined`` documents, and no vote may
    count against itself, which settles which of the two classes is the good one.
    """
    imagined, prior = 10, 0.85
    start = {1: (0.6, 0.4), 0: (0.39, 0.3), -1: (0.01, 0.3)}  # the share of good and of bad documents that get a vote
    shares = [dict(start) for _ in RULES]

    def weights() -> list[dict[int, float]]:
        raw = [{v: math.log(good / bad) for v, (good, bad) in of.items()} for of in shares]
        return [{1: max(0.0, w[1]), 0: w[0], -1: min(0.0, w[-1])} for w in raw]

    for _ in range(rounds if patterns else 0):
        w, good = weights(), []
        for cast, n in patterns:
            odds = math.log(prior / (1 - prior)) + sum(x[v] for x, v in zip(w, cast, strict=True))
            good.append(n / (1 + math.exp(-odds)))
        total, all_good = sum(n for _, n in patterns), sum(good)
        prior = (all_good + 0.85 * imagined) / (total + imagined)
        for k in range(len(RULES)):
            for vote, (first_good, first_bad) in start.items():
                mine = [(g, n - g) for (v, n), g in zip(patterns, good, strict=True) if v[k] == vote]
                shares[k][vote] = ((sum(g for g, _ in mine) + first_good * imagined) / (all_good + imagined),
                                   (sum(b for _, b in mine) + first_bad * imagined) / (total - all_good + imagined))
    return math.log(prior / (1 - prior)), weights()


def judge(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, the counts, base_failed, p_good and kept.

    ``base_failed`` documents (under 10 words, or over a fifth of the words in repeated
    windows) are never kept. Repeated rows get a row each; an empty table gives none.
    """
    found = materialize(measures(docs), f"{run_dir(docs.sparkSession, 'rules')}/measures")
    counts = found.select(*votes()).groupBy(*(r[0] for r in RULES)).agg(F.count("*").alias("n")).collect()
    prior, weights = estimate(sorted((tuple(r[:-1]), r["n"]) for r in counts))
    odds = F.lit(prior)
    for vote, weight in zip(votes(), weights, strict=True):
        odds += F.when(vote > 0, weight[1]).when(vote < 0, weight[-1]).otherwise(weight[0])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = found.withColumns({"base_failed": failed, "p_good": 1 / (1 + F.exp(-odds))})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))
