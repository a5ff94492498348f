"""Search tokens, keyword matching and highlighting for product names.

A name is lower-cased and cut into tokens: each Han character is a token,
each maximal run of other letters and digits is a token, and every other
character only separates tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions: one token, and one piece of a name (a token or a
# run of separator characters), so pieces joined together give the name back.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"
PIECE_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+|[^\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Search tokens of a text column, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def keyword_tokens(keyword: str) -> Column:
    """Distinct tokens of a keyword, as a constant array column."""
    return F.array_distinct(tokens(F.lit(keyword if keyword is not None else "")))


def contains_all(name_tokens: Column, query: Column) -> Column:
    """True when the query has a token and every query token is a name token."""
    return (F.size(query) > 0) & F.forall(query, lambda t: F.array_contains(name_tokens, t))


def contains_any(name_tokens: Column, query: Column) -> Column:
    """True when at least one query token is a name token."""
    return (F.size(query) > 0) & F.exists(query, lambda t: F.array_contains(name_tokens, t))


def highlight(text: Column, query: Column) -> Column:
    """Wrap every token of ``text`` whose lower-case form is a query token in <em> tags."""
    pieces = F.regexp_extract_all(text, F.lit(PIECE_PATTERN), 0)
    marked = F.transform(
        pieces,
        lambda p: F.when(F.array_contains(query, F.lower(p)), F.concat(F.lit("<em>"), p, F.lit("</em>")))
        .otherwise(p),
    )
    return F.array_join(marked, "")
