"""Current-state dimensions from snapshots plus the change feed.

A dimension is stored as text cells, one per (table, id, column): the
snapshot writes its non-null columns, then every change row of the table --
of any operation, deletes included -- writes each field it carries, a JSON
null writing "". The last write wins per cell, in change order.

For enrichment, a dimension is also kept as versions: the state after each
change, valid from that change's ``es`` until the next one, so a fact can be
joined to the row as it was at the fact's own time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.functions.keys import dim_topic, spread_key
from martline.functions.time import date_text, timestamp_text

USER_COLUMNS = ("login_name", "nick_name", "name", "phone_num", "email", "user_level", "gender",
                "birthday", "create_time", "operate_time")
PROVINCE_COLUMNS = ("name", "region_id", "area_code", "iso_code", "iso_3166_2")


def utc_text(ts: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """UTC wall-clock text of a timestamp, whatever the session time zone."""
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")), pattern)


def cell_text(df: DataFrame, name: str, exact: bool = False) -> Column:
    """Text of one snapshot column as a dimension stores it.

    Integers in decimal, decimals with their scale, dates ``yyyy-MM-dd``,
    timestamps ``yyyy-MM-dd HH:mm:ss`` in UTC (``exact`` keeps milliseconds).
    """
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.TimestampType):
        return utc_text(col, "yyyy-MM-dd HH:mm:ss.SSS" if exact else "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("string")


def snapshot_rows(df: DataFrame, table: str, exact: bool = False) -> DataFrame:
    """Snapshot rows as (table, pk, row): non-null columns as text, nulls left out."""
    pairs = []
    for name in df.columns:
        pairs += [F.lit(name), cell_text(df, name, exact)]
    row = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())
    return df.select(F.lit(table).alias("table"), F.lit("INSERT").alias("type"),
                     F.col("id").alias("pk"), row.alias("row"))


def dimension_writes(snapshots: Sequence[DataFrame], change_rows: DataFrame | None,
                     tables: Sequence[str]) -> DataFrame:
    """Whole rows written to the dimensions: dim_table, id, ``row`` as text, its place ``seq`` and env_key.

    Snapshot rows come first, then the feed in change order, where a JSON null is kept as "".
    """
    boot = None
    for rows in snapshots:
        at = F.struct(F.lit(0).alias("src"), F.lit(None).cast("bigint").alias("es"),
                      F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
                      F.lit(None).cast("int").alias("position"))
        rows = rows.select("table", "pk", "row", at.alias("seq"), F.lit(None).cast("binary").alias("env_key"))
        boot = rows if boot is None else boot.unionByName(rows)
    writes = boot
    if change_rows is not None:
        key = F.col("env_key") if "env_key" in change_rows.columns else F.lit(None).cast("binary")
        feed = (change_rows.where(F.col("table").isin(*tables))
                .select("table", "pk", F.transform_values("row", lambda _, v: F.coalesce(v, F.lit(""))).alias("row"),
                        F.struct(F.lit(1).alias("src"), "es", "partition", "offset", "position").alias("seq"),
                        key.alias("env_key")))
        writes = feed if boot is None else boot.unionByName(feed)
    return writes.select(dim_topic(F.col("table")).alias("dim_table"), F.col("pk").alias("id"), "row", "seq", "env_key")


def first_deliveries(writes: DataFrame) -> DataFrame:
    """Rows written, with an envelope that was delivered again placed at its first position only."""
    return (writes.groupBy("dim_table", "id", "env_key", F.col("seq.position").alias("position"))
            .agg(F.min_by("row", "seq").alias("row"), F.min("seq").alias("seq")))


def resolve_cells(writes: DataFrame) -> DataFrame:
    """Last value written per (dim_table, id, column); combined map-side."""
    cells = writes.select("dim_table", "id", "seq", F.explode("row").alias("column", "value"))
    return cells.groupBy("dim_table", "id", "column").agg(F.max_by("value", "seq").alias("value"))


def dim_cells(snapshots: Sequence[DataFrame], change_rows: DataFrame,
              tables: Sequence[str]) -> DataFrame:
    """Values after the snapshots and then the whole feed: (dim_table, id, column, value)."""
    return resolve_cells(dimension_writes(snapshots, change_rows, tables))


def _latest_changes(change_rows: DataFrame, table: str, columns: Sequence[str],
                    as_of_ms: Column | None) -> DataFrame:
    """Per id: the last carried text of each column ("" for JSON null) and the last operation."""
    rows = change_rows.where(F.col("table") == table)
    if as_of_ms is not None:
        rows = rows.where(F.col("es") <= as_of_ms)
    seq = F.struct("es", "partition", "offset", "position")
    aggs = [F.max_by(F.coalesce(F.col("row")[c], F.lit("")),
                     F.when(F.map_contains_key("row", c), seq)).alias(c) for c in columns]
    return rows.groupBy(F.col("pk").alias("id")).agg(F.max_by("type", seq).alias("last_type"), *aggs)


def _blank_as_null(c: Column) -> Column:
    return F.when(c != "", c)


def current_dimension(snapshot: DataFrame, change_rows: DataFrame, table: str,
                      columns: Sequence[str], apply_deletes: bool = False,
                      as_of_ms: Column | None = None) -> DataFrame:
    """Latest text per id and column: snapshot text unless a change carried the column.

    Returns id plus the columns as text ("" read as null) and ``last_type``.
    """
    snap = snapshot.select("id", *[cell_text(snapshot, c, exact=True).alias(f"s_{c}") for c in columns])
    changes = _latest_changes(change_rows, table, columns, as_of_ms)
    merged = snap.join(changes, "id", "full_outer")
    out = merged.select("id", "last_type",
                        *[_blank_as_null(F.coalesce(F.col(c), F.col(f"s_{c}"))).alias(c) for c in columns])
    if apply_deletes:
        out = out.where(F.col("last_type").isNull() | (F.col("last_type") != "DELETE"))
    return out


def dim_user_current(user_info: DataFrame, change_rows: DataFrame, apply_deletes: bool = False,
                     as_of_ms: Column | None = None) -> DataFrame:
    cur = current_dimension(user_info, change_rows, "user_info", USER_COLUMNS, apply_deletes, as_of_ms)
    return cur.select(
        "id", "login_name", "nick_name", "name", "phone_num", "email", "user_level", "gender",
        date_text(F.col("birthday")).alias("birthday"),
        timestamp_text(F.col("create_time")).alias("create_time"),
        timestamp_text(F.col("operate_time")).alias("operate_time"))


def dim_province_current(base_province: DataFrame, change_rows: DataFrame,
                         as_of_ms: Column | None = None) -> DataFrame:
    cur = current_dimension(base_province, change_rows, "base_province", PROVINCE_COLUMNS, False, as_of_ms)
    return cur.select("id", *PROVINCE_COLUMNS)


def dimension_versions(snapshot: DataFrame, change_rows: DataFrame, table: str,
                       columns: Sequence[str]) -> DataFrame:
    """States of each row over time: (id, valid_from, valid_to, columns as text).

    Version 0 is the snapshot (valid from the beginning); each change row adds
    the state after it, valid from its ``es`` up to the next change's ``es``.
    A column no change has carried keeps its snapshot text. Changes without
    ``es`` have no place in time, and are left out.
    """
    snap = snapshot.select(
        "id", F.lit(0).alias("src"), F.lit(None).cast("bigint").alias("es"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("int").alias("position"),
        *[cell_text(snapshot, c, exact=True).alias(c) for c in columns])
    feed = change_rows.where((F.col("table") == table) & F.col("es").isNotNull()).select(
        F.col("pk").alias("id"), F.lit(1).alias("src"), "es", "partition", "offset", "position",
        *[F.when(F.map_contains_key("row", c), F.coalesce(F.col("row")[c], F.lit(""))).alias(c)
          for c in columns])
    events = snap.unionByName(feed)
    order = Window.partitionBy("id").orderBy("src", "es", "partition", "offset", "position")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.select(
        "id", F.col("es").alias("valid_from"), F.lead("es").over(order).alias("valid_to"),
        *[_blank_as_null(F.last(c, ignorenulls=True).over(running)).alias(c) for c in columns])


def as_of_join(facts: DataFrame, key: str, at_ms: Column, versions: DataFrame,
               columns: Sequence[str]) -> DataFrame:
    """Left-join each fact to the version of its dimension row valid at ``at_ms``.

    A version from ``es`` applies to facts at or after ``es`` (changes with
    ``es`` up to that instant) and before the next version's ``es``.
    """
    v = versions.select(F.col("id").alias("_dim_id"), "valid_from", "valid_to",
                        *[F.col(c).alias(f"_dim_{c}") for c in columns])
    facts = facts.withColumn("_at", at_ms)
    cond = ((F.col(key) == F.col("_dim_id"))
            & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("_at")))
            & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to")))
            & F.col("_at").isNotNull())
    joined = facts.join(v, cond, "left")
    return joined.drop("_dim_id", "valid_from", "valid_to", "_at")


def dim_row_keys(user_ids: DataFrame, province_ids: DataFrame) -> DataFrame:
    """Spread storage key of every dimension row."""
    users = user_ids.select(F.lit("DIM_USER_INFO").alias("dim_table"), "id")
    provinces = province_ids.select(F.lit("DIM_BASE_PROVINCE").alias("dim_table"), "id")
    return users.unionByName(provinces).select("dim_table", "id", spread_key(F.col("id")).alias("row_key"))


def cell_rows(cells: DataFrame, dim_table: str, columns: Sequence[str]) -> DataFrame:
    """Rows of one stored dimension from its cells: id plus ``columns`` as text ("" read as null)."""
    rows = (cells.where(F.col("dim_table") == dim_table)
            .groupBy("id").agg(*[F.max(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in columns]))
    return rows.select("id", *[_blank_as_null(F.col(c)).alias(c) for c in columns])


def typed_user_rows(cells: DataFrame) -> DataFrame:
    """The stored user dimension with typed columns, as read by enrichment and reports."""
    rows = cell_rows(cells, "DIM_USER_INFO", USER_COLUMNS)
    return rows.select("id", "login_name", "nick_name", "name", "phone_num", "email", "user_level", "gender",
                       date_text(F.col("birthday")).alias("birthday"),
                       timestamp_text(F.col("create_time")).alias("create_time"),
                       timestamp_text(F.col("operate_time")).alias("operate_time"))


def typed_province_rows(cells: DataFrame) -> DataFrame:
    return cell_rows(cells, "DIM_BASE_PROVINCE", PROVINCE_COLUMNS)


def as_of_lookup(facts: DataFrame, key: str, at_ms: Column, snapshot: DataFrame, change_rows: DataFrame,
                 table: str, columns: Sequence[str], bucket_ms: int = 3_600_000) -> DataFrame:
    """Add ``_dim_<column>``: each fact's dimension row as of ``at_ms`` (changes with es <= it).

    Facts and changes are ordered per (key, time bucket), never per key, so
    neither a key with very many facts nor one with a very long change history
    lands in one task:

    1. per (key, bucket), the last value each column was given in the bucket
       (one row per bucket with changes; the snapshot is the earliest bucket);
    2. per key, over the buckets of its snapshot, facts and changes in time
       order, the last value given before each bucket -- the state a bucket
       starts from;
    3. within (key, bucket), facts and changes in time order (changes first on
       a tie); a fact takes the last value given so far in its bucket, else
       the state its bucket started from.

    A fact with a null key or time gets nulls. "" (a JSON null) reads as null.
    """
    carried = [F.when(F.map_contains_key("row", c), F.coalesce(F.col("row")[c], F.lit(""))).alias(c)
               for c in columns]
    changes = (change_rows.where(F.col("table") == table)
               .select(F.col("pk").alias("_key"), F.col("es").alias("_t"), F.lit(0).alias("_kind"),
                       F.struct("es", "partition", "offset", "position").alias("_seq"),
                       F.struct(*carried).alias("_chg"))
               .where(F.col("_t").isNotNull())
               .withColumn("_fact", F.lit(None).cast(T.StructType(facts.schema.fields))))
    lookups = (facts.select(F.col(key).cast("bigint").alias("_key"), at_ms.alias("_t"), F.lit(1).alias("_kind"),
                            F.lit(None).cast(changes.schema["_seq"].dataType).alias("_seq"),
                            F.lit(None).cast(changes.schema["_chg"].dataType).alias("_chg"),
                            F.struct(*facts.columns).alias("_fact")))
    misses = lookups.where(F.col("_key").isNull() | F.col("_t").isNull())
    events = (lookups.where(F.col("_key").isNotNull() & F.col("_t").isNotNull()).unionByName(changes)
              .withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_ms))))

    first_bucket = F.lit(-(2 ** 62))
    snap = snapshot.select(F.col("id").cast("bigint").alias("_key"), first_bucket.alias("_bucket"),
                           *[cell_text(snapshot, c, exact=True).alias(c) for c in columns])
    per_bucket = (changes.withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_ms)))
                  .groupBy("_key", "_bucket")
                  .agg(*[F.max_by(F.col("_chg")[c], F.when(F.col("_chg")[c].isNotNull(), F.col("_seq"))).alias(c)
                         for c in columns]))
    fact_buckets = (events.where(F.col("_kind") == 1).select("_key", "_bucket").distinct()
                    .select("_key", "_bucket", *[F.lit(None).cast("string").alias(c) for c in columns]))
    before = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (snap.unionByName(per_bucket).unionByName(fact_buckets)
              .groupBy("_key", "_bucket").agg(*[F.max(c).alias(c) for c in columns])
              .select("_key", "_bucket", *[F.last(c, ignorenulls=True).over(before).alias(f"_start_{c}")
                                           for c in columns]))

    in_bucket = (Window.partitionBy("_key", "_bucket").orderBy("_t", "_kind", "_seq")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (events.select("_key", "_bucket", "_kind", "_fact",
                           *[F.last(F.col("_chg")[c], ignorenulls=True).over(in_bucket).alias(f"_run_{c}")
                             for c in columns])
             .where(F.col("_kind") == 1)
             .join(starts, ["_key", "_bucket"], "left"))
    resolved = found.select(
        "_fact", *[_blank_as_null(F.coalesce(f"_run_{c}", f"_start_{c}")).alias(f"_dim_{c}") for c in columns])
    missed = misses.select("_fact", *[F.lit(None).cast("string").alias(f"_dim_{c}") for c in columns])
    out = resolved.unionByName(missed)
    return out.select("_fact.*", *[f"_dim_{c}" for c in columns])
