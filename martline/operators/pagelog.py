"""Decode the page-log stream, quarantine what cannot be decoded, find session entries.

A log is valid when its text is a JSON object whose ``common.mid`` is a
non-empty string and whose ``ts`` is a JSON integer or a string of decimal
digits (epoch milliseconds). Everything else is a reject with one reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.functions.keys import content_key, integer_text, with_parsed
from martline.functions.time import utc_day, utc_hour
from martline.schemas import PAGE_LOG_JSON, PRODUCT_LOG_JSON

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Output columns of one decoded log.
LOG_COLUMNS = ["value", "mid", "uid", "ar", "ch", "vc", "has_page", "page_id", "last_page_id",
               "item", "item_type", "during_time", "ts", "dt", "hr"]


def is_bad_json(value: Column, parsed: Column) -> Column:
    """True when ``value`` is not one JSON object.

    The parser flags both malformed text and fields of an unexpected type;
    only flagged rows are checked a second time for being an object at all.
    It stops after the first object, so what may follow is found by counting:
    put into an array, a single value is its only element, and the first of
    two when another is added.
    """
    flagged = parsed.isNull() | parsed["_corrupt_record"].isNotNull()
    alone = ((F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1)
             & (F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == 2))
    return F.when(flagged & F.json_object_keys(value).isNull(), True).otherwise(~F.coalesce(alone, F.lit(False)))


def _variant_text(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _variant_epoch_ms(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    return (F.when(kind.isin(*_INTEGER_KINDS), F.try_variant_get(v, "$", "bigint"))
            .when((kind == "STRING") & text.rlike("^[0-9]+$"), text.try_cast("bigint")))


def decode_logs(records: DataFrame, with_events: bool = False) -> DataFrame:
    """Decode every stream record; adds the log columns and ``reason`` (null when valid).

    ``with_events`` adds the log's lists ``displays`` and ``actions``, null where absent.
    """
    schema = PRODUCT_LOG_JSON if with_events else PAGE_LOG_JSON
    j = F.col("_log")
    mid = _variant_text(j["common"]["mid"])
    ts = _variant_epoch_ms(j["ts"])
    parsed = with_parsed(records, F.from_json("value", schema,
                                              {"columnNameOfCorruptRecord": "_corrupt_record"}), "_log")
    decoded = (parsed
               .withColumn("mid", mid)
               .withColumn("ts", ts))
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(is_bad_json(F.col("value"), j), "bad_json")
              .when(F.col("mid").isNull() | (F.col("mid") == ""), "no_mid")
              .when(utc_day(F.col("ts")).isNull(), "bad_ts"))
    page = j["page"]
    return (decoded
            .withColumn("reason", reason)
            .withColumn("uid", j["common"]["uid"])
            .withColumn("ar", j["common"]["ar"])
            .withColumn("ch", j["common"]["ch"])
            .withColumn("vc", j["common"]["vc"])
            .withColumn("has_page", page.isNotNull())
            .withColumn("page_id", page["page_id"])
            .withColumn("last_page_id", page["last_page_id"])
            .withColumn("item", page["item"])
            .withColumn("item_type", page["item_type"])
            .withColumn("during_time", integer_text(page["during_time"]))
            .withColumn("dt", utc_day(F.col("ts")))
            .withColumn("hr", utc_hour(F.col("ts")))
            .withColumns({c: j[c] for c in ("displays", "actions") if with_events})
            .drop("_log"))


def valid_logs(records: DataFrame) -> DataFrame:
    """Decoded valid logs, one row per record (copies and redeliveries not yet merged)."""
    return decode_logs(records).where(F.col("reason").isNull())


def parse_page_log(records: DataFrame) -> DataFrame:
    """One typed row per distinct valid log text.

    Distinct texts are found before decoding, so the shuffle carries only the
    text, and filters on decoded columns run before it.
    """
    texts = records.select("value").where(F.col("value").isNotNull()).distinct()
    return valid_logs(texts).select(*LOG_COLUMNS)


def rejects_of(decoded: DataFrame) -> DataFrame:
    """One row per distinct (partition, offset) of decoded records that are not valid logs."""
    rejected = (decoded.where(F.col("reason").isNotNull())
                .select("partition", "offset", "reason",
                        F.when(F.col("reason") != "null_value", F.col("value")).alias("value")))
    return rejected.dropDuplicates(["partition", "offset"])


def log_rejects(records: DataFrame) -> DataFrame:
    """One row per distinct (partition, offset) whose value is not a valid log."""
    return rejects_of(decode_logs(records.select("partition", "offset", "value")))


def is_session_entry() -> Column:
    """A page object whose last_page_id is absent or JSON null."""
    return F.col("has_page") & F.col("last_page_id").isNull()


def session_entries(records: DataFrame) -> DataFrame:
    """Distinct valid logs that start a session.

    Logs are decoded and filtered before the deduplication, so only entries
    reach the shuffle; every output column is a function of the text, so
    grouping on all of them merges exactly the repeated texts.
    """
    entries = valid_logs(records.select("value")).where(is_session_entry())
    return entries.select("value", "mid", "uid", "ch", "page_id", "ts", "dt", "hr").distinct()


def distinct_page_views(records: DataFrame, *columns: str) -> DataFrame:
    """Distinct page views (valid logs with a page object), keeping ``columns``.

    Views are merged on a digest of their text, so the shuffle moves 32 bytes
    plus the requested columns instead of the whole log.
    """
    views = valid_logs(records.select("value")).where(F.col("has_page"))
    return (views.select(content_key(F.col("value")).alias("log_key"), *columns)
            .dropDuplicates(["log_key"]))
