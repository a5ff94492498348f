"""Find credentials in texts by their form, and other secrets by how random they look.

Three patterns find assigned passwords, access keys and long hexadecimal strings. Any other
long string of letters and digits is put to a battery of tests that ask whether it could be
drawn at random from the alphabet of its encoding: the chi-squared statistic of its
characters, the share of letters that are common in words, the number of runs above and below
the alphabet's middle, and the correlation of each character with the next. Ordinary names,
paths and words fail them.

Whether a failure counts depends on all strings of similar length in the corpus: the
false-discovery rate among rejected strings is held at ``RATE`` for each length class, so at
most that share of what is passed over is random. Short strings, on which the tests have less
power, thus don't loosen the threshold of long ones. What isn't rejected is reported.

All of it is column expressions; thresholds come from a histogram of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.llm.columns import let
from martline.plans.sinks import materialize
from martline.session import run_dir

#: Kind, pattern, the group whose length counts, and the least length. A match that is too short still ends where it ends.
PATTERNS = (
    ("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}"
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Encodings from the narrowest alphabet on, each as the characters in order of value. A random string that happens to
#: fit a narrower alphabet is random in that one too.
ALPHABETS = (
    DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER, UPPER, LOWER + "234567", UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER,
    UPPER + LOWER, UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_",
)
#: Letters that make up about two thirds of English, French, German and Spanish words.
COMMON = "aeinorstAEINORST"
RATE = 0.05
#: Lower ends of the length classes.
CLASSES = (24, 32, 48, 96)
MASK = "[secret]"


def _powers(values: Column) -> Column:
    """1, 2, 4 and so on, up to the number of values at least."""
    return F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int")),
                       lambda i: F.call_function("shiftleft", F.lit(1), i))


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each value joined with all before it, by joining neighbours at doubling distances."""
    return F.aggregate(_powers(values), values, lambda held, step: F.transform(
        held, lambda v, i: F.coalesce(join(v, F.get(held, i - step)), v)))


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """start, end, counted length and text of each match, leftmost first; positions in characters."""
    hits, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    sizes = hits if not group else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.zip_with(F.zip_with(hits, gaps, lambda h, g: F.struct(F.length(g).alias("gap"), h.alias("hit"))),
                       sizes, lambda p, s: F.struct(p["gap"].alias("gap"), p["hit"].alias("hit"), F.length(s).alias("n")))
    return let(F.filter(parts, lambda p: p["hit"].isNotNull()), lambda found: F.zip_with(
        found, _running(F.transform(found, lambda p: p["gap"] + F.length(p["hit"])), lambda x, y: x + y),
        lambda p, end: F.struct((end - F.length(p["hit"])).alias("start"), end.alias("end"), p["n"].alias("n"), p["hit"].alias("word"))))


def _kind_spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    def span(m: Column) -> Column:
        return F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end"))

    found = F.when(text.rlike(pattern), F.filter(_matches(text, pattern, group), lambda m: m["n"] >= least))
    return F.coalesce(F.transform(found, span), F.array())


def base_spans(text: Column) -> Column:
    """Spans that the three patterns find: start, rank of the kind, kind, end, in this order."""
    return F.sort_array(F.concat(*(_kind_spans(text, rank, *row) for rank, row in enumerate(PATTERNS))))


def _tail(z: Column) -> Column:
    """About the probability that a standard normal value exceeds ``z``."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(700.0))))


def randomness(word: Column) -> Column:
    """The battery's p-value for ``word`` being random in its encoding; near 0 for ordinary text.

    It is four times the least of the tests' values, so that it holds for the four together.
    """
    def total(xs: Column) -> Column:
        return F.aggregate(xs, F.lit(0.0), lambda s, x: s + x)

    def common(text: Column) -> Column:
        return (F.length(text) - F.length(F.translate(text, COMMON, ""))).cast("double")

    def battery(values: Column, word: Column, alphabet: Column) -> Column:
        size = F.length(alphabet)
        n, k = F.size(values).cast("double"), size.cast("double")
        squares = total(F.transform(F.array_distinct(values), lambda v: F.pow(F.size(F.filter(values, lambda x: x == v)), F.lit(2.0))))
        uniform = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        share = common(alphabet) / k
        wordlike = (common(word) - 0.5 - n * share) / F.sqrt(n * share * (1 - share))
        high = F.transform(values, lambda v: (v * 2 > size).cast("double"))
        above = total(high)
        expected = 1 + 2 * above * (n - above) / n
        spread = F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.01))
        changes = total(F.transform(high, lambda h, i: F.coalesce((F.get(high, i - 1) != h).cast("double"), F.lit(1.0))))
        runs = F.abs(changes - expected) / F.sqrt(spread)
        mean = total(F.transform(values, lambda v: v.cast("double"))) / n
        variance = total(F.transform(values, lambda v: F.pow(v - mean, F.lit(2.0))))
        serial = F.abs(total(F.transform(values, lambda v, i: F.coalesce((F.get(values, i - 1) - mean) * (v - mean), F.lit(0.0))))
                       / F.greatest(variance, F.lit(0.01))) * F.sqrt(n)
        return F.least(F.lit(1.0), 4 * F.least(_tail(uniform), _tail(wordlike), 2 * _tail(runs), 2 * _tail(serial)))

    def tested(word: Column) -> Column:
        alphabet = F.coalesce(*(F.when(F.translate(word, a, "") == "", F.lit(a)) for a in ALPHABETS),
                              F.lit(ALPHABETS[-1] + "+/"))
        return let(alphabet, lambda a: let(
            F.transform(F.filter(F.split(word, ""), lambda c: c != ""), lambda c: F.instr(a, c)), lambda v: battery(v, word, a)))

    return let(word, tested)


def candidates(text: Column, base: Column) -> Column:
    """Other long strings, clear of the spans in ``base``: start, end, p-value, length class."""
    def clear_of(reach: Column) -> Column:
        def met(m: Column) -> Column:
            """Does a span that starts before the match's end reach beyond its start? ``base`` is in order of start."""
            before = F.aggregate(F.reverse(_powers(base)), F.lit(0), lambda n, step: F.when(
                F.get(base, n + step - 1)["start"] < m["end"], n + step).otherwise(n))
            return F.coalesce(F.get(reach, before - 1) > m["start"], F.lit(False))

        return F.filter(_matches(text, CANDIDATE), lambda m: ~met(m))

    clear = let(_running(F.transform(base, lambda b: b["end"]), F.greatest), clear_of)
    tested = F.transform(clear, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"),
        randomness(m["word"]).alias("p"),
        sum((m["n"] >= at).cast("int") for at in CLASSES).alias("length_class")))
    return F.when(text.rlike(CANDIDATE), tested)


def thresholds(found: DataFrame) -> dict[int, float]:
    """For each length class, the p-value up to which a candidate is taken for ordinary text.

    ``found`` has a row for each candidate with p and length_class. The step-up rule runs over
    a histogram of the p-values' logarithms, so its size doesn't grow with the corpus.
    """
    step = 20
    bins = (found.withColumn("bin", F.ceil(step * F.log(F.greatest("p", F.lit(1e-12)))))
            .groupBy("length_class", "bin").agg(F.count("*").alias("n")))
    up = Window.partitionBy("length_class")
    ranked = bins.select("length_class", F.exp(F.col("bin") / step).alias("p"),
                         F.sum("n").over(up.orderBy("bin")).alias("rank"), F.sum("n").over(up).alias("total"))
    passed = ranked.where(F.col("p") * F.col("total") <= RATE * F.col("rank")).groupBy("length_class").agg(F.max("p"))
    return {r[0]: r[1] for r in passed.collect()}


def _random(found: Column, limits: dict[int, float]) -> Column:
    """The candidates above their class's threshold, as spans."""
    def limit(c: Column) -> Column:
        return F.coalesce(*(F.when(c["length_class"] == k, v) for k, v in limits.items()), F.lit(0.0))

    return F.coalesce(F.transform(F.filter(found, lambda c: c["p"] > limit(c)), lambda c: F.struct(
        c["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), F.lit("random").alias("kind"), c["end"].alias("end"))),
        F.array())


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, spans found by form (``base``) and all spans (``spans``), as text and as arrays.

    A span is kind:start:end in characters, end exclusive. Null and empty texts have none.
    Repeated rows get a row each, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(F.col("doc_id").cast("long"), let(base_spans(text), lambda b: F.struct(
        b.alias("base"), candidates(text, b).alias("others"))).alias("x")).select("doc_id", "x.*")
    found = materialize(found, f"{run_dir(docs.sparkSession, 'secrets')}/found")
    limits = thresholds(found.select(F.explode("others").alias("c")).select("c.*"))
    spans = F.sort_array(F.concat("base", _random(F.col("others"), limits)))
    return found.select("doc_id", F.col("base").alias("base_list"), spans.alias("span_list"),
                        _listed(F.col("base")).alias("base"), _listed(spans).alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; all other columns stay as they are.

    Null texts stay null. Overlapping spans get one mark. Texts are only read, not moved: the
    thresholds are found in a first pass over them, and the second replaces.
    """
    text = F.col("text")
    found = docs.select(F.explode(let(base_spans(text), lambda b: candidates(text, b))).alias("c")).select("c.*")
    limits = thresholds(found)

    def cleaned(spans: Column) -> Column:
        return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda s, x: F.struct(
            F.greatest(s["at"], x["end"]).alias("at"),
            F.when(x["start"] < s["at"], s["out"])
            .otherwise(F.concat(s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(MASK))).alias("out")),
            lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))

    spans = let(base_spans(text), lambda b: F.sort_array(F.concat(b, _random(candidates(text, b), limits))))
    return docs.withColumn("text", F.when(text.isNotNull(), let(spans, lambda s: F.when(F.size(s) > 0, cleaned(s)).otherwise(text))))
