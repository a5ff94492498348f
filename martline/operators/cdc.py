"""Decode the database change feed into change rows, quarantine the rest, route facts.

An envelope is a distinct non-null record text, placed at its first
occurrence (smallest partition, then offset). A valid envelope is a JSON
object with non-empty ``table`` and ``type``, a non-empty ``pkNames`` and a
non-empty ``data`` array of objects; each element of ``data`` is a change row
keyed by its value under ``pkNames[0]``. Change order is (es, partition,
offset, position).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.functions.keys import content_key, fact_topic, with_parsed
from martline.operators.pagelog import is_bad_json
from martline.schemas import CHANGE_ENVELOPE_JSON

# Tables whose rows are facts, and tables whose rows update dimensions.
FACT_TABLES = ("order_info", "order_detail", "payment_info")
DIM_TABLES = ("user_info", "base_province")

# A bare number with a fraction or exponent, and everything before it: whole strings, whole integers, other signs.
_HAS_DECIMAL = r":\s*-?[0-9]+[.eE]"
_DECIMAL = (r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|-?[0-9]++(?![.eE]))*+)'
            r"(-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)")

CHANGE_ROW_COLUMNS = ["partition", "offset", "position", "table", "type", "es", "pk", "row"]


def _envelope_reason(value: Column, j: Column) -> Column:
    data = j["data"]
    no_data = data.isNull() | (F.size(data) == 0) | F.exists(data, lambda r: r.isNull())
    no_table = (j["table"].isNull() | (j["table"] == "") | j["type"].isNull() | (j["type"] == ""))
    no_key = j["pkNames"].isNull() | (F.size(j["pkNames"]) == 0)
    return (F.when(value.isNull(), "null_value")
            .when(is_bad_json(value, j), "bad_json")
            .when(no_data, "no_data")
            .when(no_table, "no_table")
            .when(no_key, "no_key"))


def _quoted_decimals(value: Column) -> Column:
    """``value`` with bare decimals as strings, since the parser would drop their trailing zeros and far digits."""
    return F.when(value.rlike(_HAS_DECIMAL), F.regexp_replace(value, _DECIMAL, '$1"$2"')).otherwise(value)


def decode_records(records: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """Every record decoded on its own, with its reject reason (null when valid).

    Columns: partition, offset, env_key (digest of the text), table, type, es,
    pk_names, data, reason, and those of the record named in ``carry``. A null
    value gives reason "null_value".
    """
    j = F.from_json(_quoted_decimals(F.col("value")), CHANGE_ENVELOPE_JSON, {"columnNameOfCorruptRecord": "_corrupt_record"})
    return (with_parsed(records.select("partition", "offset", "value", *carry), j, "j")
            .select("partition", "offset",
                    content_key(F.col("value")).alias("env_key"),
                    F.col("j.table").alias("table"), F.col("j.type").alias("type"),
                    F.col("j.es").alias("es"), F.col("j.pkNames").alias("pk_names"),
                    F.col("j.data").alias("data"),
                    _envelope_reason(F.col("value"), F.col("j")).alias("reason"), *carry))


def dedupe_envelopes(decoded: DataFrame, tables: Iterable[str] | None = None) -> DataFrame:
    """Distinct envelopes at their first occurrence (smallest partition, then offset).

    Envelopes are merged on the digest of their text, so only decoded fields
    travel, and a table filter (``tables``) drops other tables before the shuffle.
    """
    decoded = decoded.where(F.col("env_key").isNotNull())
    if tables is not None:
        decoded = decoded.where(F.col("table").isin(*tables))
    # The envelope travels as one struct, so every consumer needs the same
    # aggregate and the deduplication shuffle is shared between them.
    fields = ("table", "type", "es", "pk_names", "data", "reason")
    return (decoded.groupBy("env_key")
            .agg(F.min(F.struct("partition", "offset")).alias("at"),
                 F.any_value(F.struct(*fields)).alias("env"))
            .select(F.col("at.partition").alias("partition"), F.col("at.offset").alias("offset"),
                    "env_key", *[F.col("env")[c].alias(c) for c in fields]))


def settle_records(decoded: DataFrame) -> DataFrame:
    """Each valid envelope once, at its first occurrence, beside every rejected record at its own place.

    One shuffle serves the routed rows and the quarantine, so records need not be kept as they were read,
    in as few and large pieces as their files have. Rejected records travel without their data.
    """
    valid = F.col("reason").isNull()
    fields = ("table", "type", "es", "pk_names", "data", "reason")
    env = F.struct("table", "type", "es", *[F.when(valid, F.col(c)).alias(c) for c in ("pk_names", "data")], "reason")
    return (decoded.groupBy("env_key", F.when(~valid, F.struct("partition", "offset")).alias("rejected_at"))
            .agg(F.min(F.struct("partition", "offset")).alias("at"), F.any_value(env).alias("env"))
            .select(F.col("at.partition").alias("partition"), F.col("at.offset").alias("offset"),
                    "env_key", *[F.col("env")[c].alias(c) for c in fields]))


def decode_envelopes(records: DataFrame, tables: Iterable[str] | None = None) -> DataFrame:
    return dedupe_envelopes(decode_records(records), tables)


def change_rows_per_record(records: DataFrame, tables: Iterable[str] | None = None) -> DataFrame:
    """Change rows of each record on its own, without merging copies or redeliveries.

    Stateless, so it runs on a stream ahead of a stream-stream join; readers
    of its output resolve repeated rows by key. ``record_time`` and the digest
    of the envelope, ``env_key``, are kept.
    """
    decoded = decode_records(records, ["record_time"])
    if tables is not None:
        decoded = decoded.where(F.col("table").isin(*tables))
    return exploded_rows(decoded, ["record_time"]).where(F.col("pk").isNotNull()).select(
        *CHANGE_ROW_COLUMNS, "record_time", "env_key")


def exploded_rows(envelopes: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """Every element of each valid envelope, with its position and key (null when unreadable)."""
    rows = (envelopes.where(F.col("reason").isNull())
            .select("partition", "offset", "env_key", "table", "type", "es", "pk_names",
                    *carry, F.posexplode("data").alias("position", "row")))
    key_text = F.try_element_at(F.col("row"), F.get(F.col("pk_names"), 0))
    return rows.withColumn("pk", F.when(key_text.rlike(r"^-?[0-9]+$"), key_text.try_cast("bigint")))


def parse_cdc_rows(records: DataFrame, tables: Iterable[str] | None = None,
                   keep_envelope_key: bool = False) -> DataFrame:
    """One row per changed database row of a valid envelope: every element of ``data``.

    ``keep_envelope_key`` adds ``env_key``, the digest of the envelope text, so
    writers can drop an envelope met again in a later batch.
    """
    extra = ["env_key"] if keep_envelope_key else []
    return (exploded_rows(decode_envelopes(records, tables))
            .where(F.col("pk").isNotNull())
            .select(*CHANGE_ROW_COLUMNS, *extra))


def rejects_from(decoded: DataFrame, exploded: DataFrame) -> DataFrame:
    """Rejected records (position null, one per location) and unkeyed rows of valid envelopes."""
    records = (decoded.where(F.col("reason").isNotNull())
               .select("partition", "offset", F.lit(None).cast("int").alias("position"),
                       F.when(F.col("table") != "", F.col("table")).alias("table"), "reason")
               .dropDuplicates(["partition", "offset"]))
    rows = (exploded.where(F.col("pk").isNull())
            .select("partition", "offset", "position", "table", F.lit("bad_key").alias("reason")))
    return records.unionByName(rows)


def cdc_rejects(records: DataFrame) -> DataFrame:
    """Rejected records (position null) and rejected rows of valid envelopes (their position)."""
    decoded = decode_records(records)
    return rejects_from(decoded, exploded_rows(dedupe_envelopes(decoded)))


def change_order() -> Column:
    """Sort key of a change row: es, then partition, offset and position."""
    return F.struct("es", "partition", "offset", "position")


def fact_rows(change_rows: DataFrame, fact_tables: Iterable[str] = FACT_TABLES) -> DataFrame:
    """Fact rows with their topic; null cells are left out of the row."""
    facts = change_rows.where(F.col("table").isin(*fact_tables))
    extra = ["env_key"] if "env_key" in change_rows.columns else []
    return facts.select(fact_topic(F.col("table"), F.col("type")).alias("topic"),
                        "partition", "offset", "position", "pk",
                        F.map_filter("row", lambda k, v: v.isNotNull()).alias("row"), *extra)


def fact_topic_counts(change_rows: DataFrame, fact_tables: Iterable[str] = FACT_TABLES) -> DataFrame:
    facts = change_rows.where(F.col("table").isin(*fact_tables))
    return (facts.groupBy(fact_topic(F.col("table"), F.col("type")).alias("topic"))
            .agg(F.count(F.lit(1)).alias("rows")))


def fact_records(facts: DataFrame) -> DataFrame:
    """Facts encoded for a topic sink: (topic, key, value) with the row as JSON, null cells left out.

    ``key`` is the row's key as text, so a keyed sink keeps one key's changes
    in one partition.
    """
    return facts.select("topic", F.col("pk").cast("string").alias("key"), F.to_json("row").alias("value"))
