"""Phrases whose words stand together far more often than their frequency explains.

Only windows of the longest length are counted, one for each word and those that follow it,
padded where a piece of text ends. Their beginnings are the shorter phrases: summing the counts
over the last word gives the phrases one word shorter, and a rollup sums those on, down to the
single word and the language, so the text is never taken apart again for another length.

Words are counted by 64-bit hashes and looked up again for the phrases that may be reported.
(Among a billion different words, any two share a hash with a chance of 3 %.)
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martline.plans.sinks import materialize

PIECE_ENDS = r"[.,;:!?\x0A-\x0D]"
BLANKS = r"[\x20\x09]"
#: What a score of 1 is reported as: words that never occur without each other.
SCALE = 1_000_000
#: Bytes of text whose windows are counted at once, before Spark adds the counts up.
SLICE = 8_000_000
#: Parts that a language's phrases are ranked in before the best of all parts meet.
PARTS = 512


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words of the texts in turn, the piece that each stands in, and a hash of each distinct word."""
    pieces = pc.split_pattern_regex(pc.ascii_lower(texts), PIECE_ENDS).flatten()
    split = pc.split_pattern_regex(pieces, BLANKS)
    words, piece = split.flatten(), pc.list_parent_indices(split)
    there = pc.greater(pc.binary_length(words), 0)
    words, piece = words.filter(there).dictionary_encode(), piece.filter(there).to_numpy()
    hashes = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return words, piece, np.where(hashes == 0, 1, hashes).astype(np.int64)


def count_windows(texts: pa.Array, longest: int) -> list[np.ndarray]:
    """The distinct windows of ``longest`` words, a column of hashes for each place, and how often each occurs.

    Places past the end of a piece are 0. Windows are sorted, so neighbours share their beginnings.
    """
    words, piece, hashes = _words(texts)
    code, kinds = words.indices.to_numpy().astype(np.int64) + 1, len(hashes) + 1
    places, key, bound = [code], code, kinds
    for ahead in range(1, longest):
        following = np.zeros_like(code)
        if ahead < len(code):
            following[:-ahead] = np.where(piece[ahead:] == piece[:-ahead], code[ahead:], 0)
        places.append(following)
        if bound * kinds > 1 << 62:  # number the beginnings anew before the key outgrows 64 bits
            met, key = np.unique(key, return_inverse=True)
            bound = len(met)
        key, bound = key * kinds + following, bound * kinds
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    hashes = np.append(0, hashes)
    return [*(hashes[p[first]] for p in places), counts]


def _by_slice(docs: DataFrame, use: Callable[[pa.Array], list], columns: str) -> DataFrame:
    """``use`` of each language's texts, in runs of about ``SLICE`` bytes; a longer text is a run of its own."""
    names = ["lang", *[c.split()[0] for c in columns.split(", ")]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // SLICE
                cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(texts)]
                for a, b in zip(cuts, cuts[1:], strict=False):
                    found = [pa.array(c) for c in use(texts.slice(a, b - a))]
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(found[0])), *found], names)

    known = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return known.mapInArrow(run, f"lang string, {columns}")


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, words, f) of every phrase of up to ``longest`` words that occurs ``least`` times or more.

    ``words`` holds the words' hashes. The row without words counts all words of the language.
    """
    names = [f"w{k + 1}" for k in range(longest)]
    windows = _by_slice(docs, lambda texts: count_windows(texts, longest), ", ".join(f"{w} long" for w in [*names, "f"]))
    # Slices have added up what repeats, so the windows are dealt out as they are, once for both sums. In ranges,
    # phrases of equal beginning stay together, and those of a very common one still spread over tasks.
    dealt = windows.repartitionByRange("lang", *names)
    counted = dealt.groupBy("lang", *names).agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    shorter = dealt.groupBy("lang", *names[:-1]).agg(F.sum("f").alias("f"))
    rolled = shorter.rollup("lang", *names[:-2]).agg(F.sum("f").alias("f"), F.grouping_id().alias("g"))

    def phrases(rows: DataFrame, columns: list[str], length) -> DataFrame:
        """Those whose last word isn't padding.

        The condition reads the count, so it stays above the sum, and all lengths share one shuffle of the windows.
        """
        words = F.filter(F.array(*columns), lambda w: w != 0) if columns else F.array().cast("array<bigint>")
        return (rows.select("lang", words.alias("words"), "f")
                .where(F.when(F.col("f") > 0, F.size("words")) == length))

    # ``g`` is 2^k - 1 where the last k columns are summed over.
    shortest = [phrases(rolled.where(F.col("g") == (1 << (longest - 2 - k)) - 1), names[:k], k) for k in range(longest - 1)]
    found = phrases(counted, names, longest).unionByName(phrases(shorter, names[:-1], longest - 1))
    for rows in shortest:
        found = found.unionByName(rows)
    return found.where((F.col("f") >= least) | (F.size("words") == 0))


def _scored(counts: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut: lang, words, a, l, r, score.

    Cutting a phrase gives two parts, which occur l and r times; the score is a * a / (l * r), in
    millionths, rounded down. A product of counts may pass 64 bits.
    """
    def part(name: str, size: str) -> DataFrame:
        return counts.select("lang", F.col("words").alias(name), F.col("f").cast("decimal(16,0)").alias(size))

    cuts = (counts.where(F.size("words") > 1)
            .select("lang", "words", F.col("f").cast("decimal(16,0)").alias("a"),
                    F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .withColumns({"head": F.slice("words", F.lit(1), F.col("k")),
                          "rest": F.slice("words", F.col("k") + 1, F.size("words"))}))
    score = F.expr(f"cast({SCALE} as decimal(7,0)) * (a * a) div (l * r)")
    return (cuts.join(part("head", "l"), ["lang", "head"]).join(part("rest", "r"), ["lang", "rest"])
            .groupBy("lang", "words", F.col("a").cast("long").alias("a"))
            .agg(F.min(F.struct(score.alias("score"), "k", F.col("l").cast("long").alias("l"), F.col("r").cast("long").alias("r")))
                 .alias("weakest"))
            .select("lang", "words", "a", "weakest.l", "weakest.r", "weakest.score"))


def _standing_alone(phrases: DataFrame, share: int) -> DataFrame:
    """Phrases that don't mostly occur inside one longer phrase: in less than ``share`` percent of cases."""
    size = F.size("words")
    inside = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("words", at, n))))
    longer = (phrases.where(size > 2).select("lang", F.explode(inside).alias("words"), "a")
              .groupBy("lang", "words").agg(F.max("a").alias("most")))
    return (phrases.join(longer, ["lang", "words"], "left")
            .where(F.col("most").isNull() | (F.col("most") * 100 < F.col("a") * share)).drop("most"))


def _best(phrases: DataFrame, limit: int, rank: Callable, *more: str) -> DataFrame:
    """The first ``limit`` of each part of a language's phrases."""
    part = F.pmod(F.xxhash64("words"), F.lit(PARTS))
    order = Window.partitionBy("lang", part).orderBy(F.desc("score"), F.desc("a"), *more)
    return phrases.withColumn("rank", rank().over(order)).where(F.col("rank") <= limit).drop("rank")


def _spelled(phrases: DataFrame, docs: DataFrame) -> DataFrame:
    """Adds ``phrase``, the words of each phrase as text."""
    placed = phrases.select("lang", "words", F.posexplode("words").alias("k", "hash"))

    def distinct(texts: pa.Array) -> list:
        words, _, hashes = _words(texts)
        return [hashes, words.dictionary]

    known = (_by_slice(docs, distinct, "hash long, word string")
             .join(placed.select("hash").distinct(), "hash", "left_semi").groupBy("hash").agg(F.min("word").alias("word")))
    text = (placed.join(known, "hash").groupBy("lang", "words")
            .agg(F.array_sort(F.collect_list(F.struct("k", "word"))).alias("found"))
            .select("lang", "words", F.array_join(F.col("found.word"), " ").alias("phrase")))
    return phrases.join(text, ["lang", "words"])


def collocations(docs: DataFrame, folder: str, longest: int = 3, least: int = 10, share: int = 50,
                 limit: int = 2000) -> DataFrame:
    """The ``limit`` strongest phrases of 2 to ``longest`` words in each language.

    ``docs`` has ``text`` and ``lang``; other columns are left aside. Phrases occur ``least``
    times or more, and less than ``share`` percent of their occurrences lie within one longer phrase.
    Columns: lang, rank, phrase, a (occurrences), l and r (of the two parts at the weakest cut), n (words
    of the language) and score. Case is ignored for A to Z. Texts without a language form the
    language ``und``, null and empty texts have no words, repeated rows count each time, and an
    empty table gives no rows.
    """
    counts = materialize(phrase_counts(docs, longest, least), f"{folder}/counts")
    strong = materialize(_best(_standing_alone(_scored(counts), share), limit, F.rank), f"{folder}/strong")
    named = _best(_spelled(strong, docs), limit, F.row_number, "phrase")  # ties are cut by their text
    total = counts.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    # Each part has left ``limit`` rows at most.
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= limit)
            .join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
