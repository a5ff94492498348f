"""Routing names, storage keys, labels and content keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Display labels of the stored gender codes: male, female.
GENDER_LABELS = {"M": "男", "F": "女"}

# Buyer age bands of the age chart: under 20, 20 to 29, 30 and over.
AGE_BANDS = ("20岁以下", "20岁至29岁", "30岁以上")


def fact_topic(table: Column, op_type: Column) -> Column:
    """``DWD_<TABLE>_<first letter of the operation>``, e.g. DWD_ORDER_INFO_I."""
    return F.concat(F.lit("DWD_"), F.upper(table), F.lit("_"), F.upper(F.substring(op_type, 1, 1)))


def dim_topic(table: Column) -> Column:
    """``DIM_<TABLE>``, e.g. DIM_USER_INFO."""
    return F.concat(F.lit("DIM_"), F.upper(table))


def spread_key(id_col: Column) -> Column:
    """Zero-pad an id to at least ten digits and reverse it.

    Sequential ids then spread over storage regions; longer ids are not cut.
    """
    text = id_col.cast("string")
    return F.reverse(F.lpad(text, F.greatest(F.lit(10), F.length(text)), "0"))


def gender_label(code: Column) -> Column:
    """Display label of a gender code; other codes give null."""
    label = None
    for key, value in GENDER_LABELS.items():
        label = (F.when(code == key, value) if label is None else label.when(code == key, value))
    return label


def content_key(text: Column) -> Column:
    """A 32-byte SHA-256 digest standing for a whole text.

    Deduplicating on it shuffles 32 bytes per record instead of the text.
    """
    return F.unhex(F.sha2(text, 256))


def with_parsed(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Add ``parsed`` (e.g. a ``from_json``) as column ``name``, evaluated once per row.

    Filters on fields of a projected parse are normally rewritten by the
    optimizer into the parse itself, once per reference. A generator over a
    one-element array is a boundary they cannot cross, so the parse runs once.
    """
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(name)))))


def integer_text(text: Column) -> Column:
    """Integer text as bigint; null when absent, null or not an integer."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def money_text(text: Column) -> Column:
    """Money text as decimal(16,2); absent, null or unreadable gives 0."""
    return F.coalesce(text.try_cast("decimal(16,2)"), F.lit(0).cast("decimal(16,2)"))
