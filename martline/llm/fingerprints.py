"""Document fingerprints that reveal how much two versions differ: invertible Bloom lookup tables.

A text is cut into short paragraphs by its own content, at the ends of clauses, so their size
doesn't depend on the text's length. An edit changes the paragraphs it touches and no others.
The digests are dealt to as many small tables as their number needs, and each is added to three
cells of its table. Subtracting the tables of two fingerprints cancels all common digests, and
peeling the cells that hold a single one recovers the rest.

Tables can be added up in pairs, which halves their number. A comparison starts with as few as
the difference is likely to need, and tries twice as many where peeling gets stuck. The least
digests of each text, which are a fair sample, tell how large the difference is; where it is
beyond what the tables can give back, as between unrelated texts, they also give the result.

Fingerprints are made and compared by column expressions, in the row of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.llm.columns import let

#: White space after a punctuation mark, line breaks, and between words some spaces that their letters pick.
CLAUSE_END = r"(?=\s)(?:(?<=\p{P})\s+|\n+|(?<=[dnrst])\x20(?=[a-e]))"
#: A third of a table's cells, and all of them as the bits of a number.
WIDTH = 8
CELLS = 3 * WIDTH
#: Digests dealt to a table on average, at most.
FILL = 24
#: How many differing digests a table nearly always gives back, and how many it hardly ever does.
SURE, HOPELESS = 7, 15
#: How often the number of tables is doubled at most.
DEPTH = 22
#: The sample holds this many digests, or this share of a long text's.
SAMPLE, SHARE = 32, 8
ROUNDS = 10
#: The low bits of a cell count its digests; the others are the exclusive or of them.
COUNT = 0xFFFF
#: Bytes of text that one task puts in order.
RANGE_BYTES = 1 << 23


def _shift(direction: str, value: Column, by: Column | int) -> Column:
    return F.call_function(f"shift{direction}", value, F.lit(by).cast("int"))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest).bitwiseAND(F.lit(COUNT))


def digests(text: Column) -> Column:
    """The distinct digests of the text's paragraphs: 32 bits of a hash, then 16 that check them."""
    parts = F.array_remove(F.split(F.coalesce(text, F.lit("")), CLAUSE_END, -1), "")
    hashes = F.array_distinct(F.transform(parts, lambda c: F.xxhash64(c).bitwiseAND(F.lit(0xFFFFFFFF))))
    return F.transform(hashes, lambda h: _shift("left", h, 16).bitwiseOR(_check(h)))


def _bits() -> Column:
    return F.array(*(F.lit(1 << i) for i in range(CELLS)))


def _entry(cell: Column) -> Column:
    """A cell that holds one digest, with the three places where it belongs as the bits of a number."""
    bits = [_shift("left", F.lit(1), F.pmod(_shift("right", cell, 32 + 3 * third), F.lit(WIDTH)) + third * WIDTH)
            for third in range(3)]
    return F.struct(cell.alias("cell"), bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).alias("at"))


def _joined(x: Column, y: Column, sign: int = 1) -> Column:
    """The cell with the contents of both, or of ``x`` without ``y``."""
    count = (x.bitwiseAND(F.lit(COUNT)) + sign * y.bitwiseAND(F.lit(COUNT))).bitwiseAND(F.lit(COUNT))
    return x.bitwiseXOR(y).bitwiseAND(F.lit(~COUNT)).bitwiseOR(count)


def _times(n: Column) -> Column:
    """0, 1 and so on, ``n`` numbers."""
    return F.slice(F.array(*map(F.lit, range(DEPTH))), F.lit(1), n)


def _doublings(n: Column, each: int) -> Column:
    """How often one table is doubled until none has more than ``each`` of ``n``."""
    return F.least(F.lit(DEPTH), F.greatest(F.lit(0), F.ceil(F.log2(n / each)))).cast("int")


def tables(found: Column) -> Column:
    """The cells of all tables for these digests, table by table."""
    def half(parts: Column, depth: Column, bit: int) -> Column:
        return F.transform(parts, lambda p: F.filter(p, lambda e: _shift("right", e["cell"], 41 + depth).bitwiseAND(F.lit(1)) == bit))

    def cell(part: Column, bit: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda s, e: F.when(
            e["at"].bitwiseAND(bit) == 0, s).otherwise(s.bitwiseXOR(e["cell"]) + 1))

    entries = F.transform(found, lambda d: _entry(_shift("left", d, 16)))
    parts = F.aggregate(_times(_doublings(F.size(found), FILL)), F.array(entries),
                        lambda parts, depth: F.concat(half(parts, depth, 0), half(parts, depth, 1)))
    return F.flatten(F.transform(parts, lambda p: F.transform(_bits(), lambda bit: cell(p, bit))))


def _sample_size(n: Column) -> Column:
    return F.least(n, F.greatest(F.lit(SAMPLE), (n / SHARE).cast("int")))


def sketch(text: Column) -> Column:
    """A text's fingerprint: the number of its digests, the least ones, and the cells of its tables."""
    return let(digests(text), lambda d: F.struct(
        F.size(d).alias("n"), F.slice(F.sort_array(d), F.lit(1), _sample_size(F.size(d))).alias("least"), tables(d).alias("cells")))


def written(found: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    def digits(values: Column, width: int) -> Column:
        return F.array_join(F.transform(values, lambda v: F.lpad(F.hex(v), width, "0")), "")

    return F.lower(F.concat(F.lpad(F.hex(found["n"]), 8, "0"), digits(found["least"], 12), digits(found["cells"], 16)))


def read(text: Column) -> Column:
    """The fingerprint that ``written`` gave as text."""
    def numbers(part: Column, width: int) -> Column:
        return F.transform(F.regexp_extract_all(part, F.lit(f".{{{width}}}"), F.lit(0)), lambda x: F.conv(x, 16, -10).cast("long"))

    n = F.conv(F.substring(text, 1, 8), 16, 10).cast("int")
    least = 12 * _sample_size(n)
    return F.struct(n.alias("n"), numbers(F.substring(text, F.lit(9), least), 12).alias("least"),
                    numbers(F.substring(text, 9 + least, F.length(text)), 16).alias("cells"))


def _level(cells: Column) -> Column:
    return F.round(F.log2(F.size(cells) / CELLS)).cast("int")


def _folded(cells: Column, times: Column) -> Column:
    """The tables added up in pairs, so many times."""
    def halved(c: Column, _: Column) -> Column:
        half = (F.size(c) / 2).cast("int")
        return F.zip_with(F.slice(c, F.lit(1), half), F.slice(c, half + 1, half), lambda x, y: _joined(x, y))

    return F.aggregate(_times(times), cells, halved)


def peeled(table: Column) -> Column:
    """How many digests a difference table holds (``n``), and whether peeling got stuck.

    Those left in a stuck table are estimated by the squares of its cells' counts.
    """
    def single(cell: Column) -> Column:
        digest = _shift("rightunsigned", cell, 16)
        return cell.bitwiseAND(F.lit(COUNT)).isin(1, COUNT) & (_check(_shift("right", digest, 16)) == digest.bitwiseAND(F.lit(COUNT)))

    def peel(state: Column, _: Column) -> Column:
        def without(cell: Column, bit: Column, found: Column) -> Column:
            return F.aggregate(found, cell, lambda s, e: F.when(
                e["at"].bitwiseAND(bit) == 0, s).otherwise(_joined(s, e["cell"], -1)))

        singles = F.transform(F.array_distinct(F.filter(state["t"], single)), _entry)
        return F.when(state["done"], state).otherwise(let(singles, lambda found: F.struct(
            F.zip_with(state["t"], _bits(), lambda cell, bit: without(cell, bit, found)).alias("t"),
            (state["n"] + F.size(found)).alias("n"), (F.size(found) == 0).alias("done"))))

    def square(cell: Column) -> Column:
        count = cell.bitwiseAND(F.lit(COUNT))
        return F.pow(F.least(count, COUNT + 1 - count), F.lit(2.0))

    return F.aggregate(
        F.array(*map(F.lit, range(ROUNDS))), F.struct(table.alias("t"), F.lit(0).alias("n"), F.lit(False).alias("done")), peel,
        lambda s: F.struct((s["n"] + F.aggregate(s["t"], F.lit(0.0), lambda n, c: n + square(c)) / 3).alias("n"),
                           F.exists(s["t"], lambda c: c != 0).alias("stuck")))


def apart(a: Column, b: Column) -> Column:
    """How many digests only one of two fingerprints has."""
    def sampled() -> Column:
        union = F.sort_array(F.array_union(a["least"], b["least"]))
        known = F.least(*(F.when(x["n"] > F.size(x["least"]), F.size(x["least"])) for x in (a, b)))  # null: all of both
        seen = let(union, lambda u: F.slice(u, F.lit(1), F.coalesce(known, F.size(u))))
        alike = let(seen, lambda s: F.size(F.array_intersect(F.array_intersect(a["least"], b["least"]), s)) / F.size(s))
        return let(alike, lambda j: (a["n"] + b["n"]) * (1 - j) / (1 + j))

    def by_tables(guess: Column, most: Column) -> Column:
        rest = F.zip_with(_folded(a["cells"], _level(a["cells"]) - most), _folded(b["cells"], _level(b["cells"]) - most),
                          lambda x, y: _joined(x, y, -1))

        def attempt(cells: Column) -> Column:
            each = F.transform(F.sequence(F.lit(0), (F.size(cells) / CELLS).cast("int") - 1),
                               lambda i: peeled(F.slice(cells, i * CELLS + 1, F.lit(CELLS))))
            return F.aggregate(each, F.struct(F.lit(0.0).alias("n"), F.lit(False).alias("stuck")), lambda s, t: F.struct(
                (s["n"] + t["n"]).alias("n"), (s["stuck"] | t["stuck"]).alias("stuck")))

        first = F.least(most, _doublings(guess, SURE))
        return let(rest, lambda r: F.aggregate(
            F.sequence(first, most), F.struct(F.lit(0.0).alias("n"), F.lit(True).alias("stuck")),
            lambda s, level: F.when(s["stuck"], let(_folded(r, most - level), attempt)).otherwise(s), lambda s: s["n"]))

    return let(sampled(), lambda guess: let(F.least(_level(a["cells"]), _level(b["cells"])), lambda most: F.when(
        guess > HOPELESS * F.pow(F.lit(2.0), most), guess).otherwise(by_tables(guess, most))))


def likeness(a: Column, b: Column) -> Column:
    """The share of paragraphs that two fingerprints have in common, from 0 to 1. Two texts without any are alike."""
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - apart(a, b) / (a["n"] + b["n"])))


def with_next(docs: DataFrame, columns: list[str], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row that follows in doc_id order; the first follows the last.

    The rows go to ranges of doc_id with about ``range_bytes`` of text each. The first rows of
    each range also go to the end of the range before, so no row needs another task. Equal ids
    are ordered by text.
    """
    parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // range_bytes
    marks = [i / parts for i in range(1, parts)]
    row = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", marks, max(10_000, 20 * parts)) if marks else F.array()).first()
    starts = sorted({x for x in (row[0], *(row[1] or ())) if x is not None})
    held = F.array(*map(F.lit, starts)).cast("array<bigint>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(starts).bit_length()))))
    before_or_at = F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(held, n + step - 1) <= F.col("doc_id"), n + step).otherwise(n))
    part = F.greatest(F.lit(1), before_or_at)
    before = F.when(part == 1, F.lit(max(1, len(starts)))).otherwise(part - 1)
    first = F.col("doc_id").isNull() | F.array_contains(held, F.col("doc_id"))
    places = F.when(first, F.array(F.struct(part.alias("part"), F.lit(0).alias("guest")),
                                   F.struct(before.alias("part"), F.lit(1).alias("guest")))).otherwise(
        F.array(F.struct(part.alias("part"), F.lit(0).alias("guest"))))
    spread = docs.select("*", F.inline(places))
    order = Window.partitionBy("part").orderBy("guest", "doc_id", "text")
    found = spread.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return found.where("guest = 0").drop("part", "guest")


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and a version whose last quarter is replaced by the start of the next text.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next for each row given. Both likenesses follow from the fingerprints alone. Null texts
    count as empty, rows without doc_id come first, and a single row is followed by itself.
    Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts.withColumn("own", sketch(F.col("text"))), ["text", "own"])
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", 1, n - quarter), F.substring("next_text", 1, quarter))
    rows = rows.select("doc_id", "own", "next_own", n.cast("long").alias("n_chars"),
                       let(edited, lambda e: F.struct(F.sha2(e, 256).alias("sha256"), sketch(e).alias("own"))).alias("edited"))
    return rows.select("doc_id", "n_chars", F.col("edited.sha256").alias("edited_sha256"),
                       written(F.col("own")).alias("fingerprint"),
                       written(F.col("edited.own")).alias("edited_fingerprint"),
                       likeness(F.col("own"), F.col("edited.own")).alias("near_edited"),
                       likeness(F.col("own"), F.col("next_own")).alias("near_next"))
