"""Batch jobs that write the warehouse tables: routing, bootstrap, daily activity, wide orders.

Every job writes below an output folder it is given (on a cluster, a folder
of the shared ``spark.checkpoint.dir``) and returns the table it wrote, read
back. Writes are idempotent: running a job again on the same input with the
same ``batch`` replaces its own files and leaves the tables unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martline.functions.time import timestamp_day
from martline.operators import activity, cdc, dims, orders, pagelog, payments, products
from martline.operators.pagelog import is_session_entry
from martline.plans import sinks
from martline.plans import warehouse as W
from martline.plans.stored import read_stored
from martline.sources import offsets
from martline.sources.tables import read_table

FACT_COLUMNS = ["topic", "partition", "offset", "position", "pk", "row"]
DAU_STORED = activity.DAU_COLUMNS + ["entry_text"]


# ------------------------------------------------------------------ DAU


def candidates_of(entries: DataFrame) -> DataFrame:
    """Earliest entry per (dt, mid), with its text kept as the tie-breaker."""
    best = (entries.groupBy("dt", "mid")
            .agg(F.min(F.struct("ts", F.col("value").alias("entry_text"), "uid", "ar", "ch", "vc", "hr"))
                 .alias("e")))
    return best.select("e.*", "dt", "mid").select(*DAU_STORED)


def write_dau_batch(records: DataFrame, out: str, batch: int) -> None:
    """Quarantine undecodable logs and file each device-day candidate under its own day.

    Logs are decoded once; only rejects and session entries -- what the two
    sinks need -- are kept (memory, spilling to disk) while both are written.
    """
    decoded = pagelog.decode_logs(records.select("partition", "offset", "value"))
    useful = (decoded.where(F.col("reason").isNotNull() | is_session_entry())
              .select("partition", "offset", "value", "reason", "mid", "uid", "ar", "ch", "vc", "ts", "dt", "hr")
              .persist())
    try:
        sinks.write_batch(pagelog.rejects_of(useful), f"{out}/log_rejects", batch)
        sinks.write_batch(candidates_of(useful.where(F.col("reason").isNull())), f"{out}/dau", batch, ["dt"])
    finally:
        useful.unpersist()


def read_dau(spark: SparkSession, out: str) -> DataFrame:
    """The DAU table: per (dt, mid) the earliest ts, then the smallest entry text, over all batches."""
    return sinks.read_earliest(spark, f"{out}/dau", ["dt", "mid"], ["ts", "entry_text"],
                               DAU_STORED).select(*activity.DAU_COLUMNS)


def read_log_rejects(spark: SparkSession, out: str) -> DataFrame:
    return (read_stored(spark, f"{out}/log_rejects").drop("batch")
            .dropDuplicates(["partition", "offset"]))


def dau_job(spark: SparkSession, base: str, out: str, batch: int = 0) -> DataFrame:
    write_dau_batch(W.log_records(spark, base), out, batch)
    return read_dau(spark, out)


# ------------------------------------------------------------------ change feed


def write_snapshot_cells(snapshots: Sequence[DataFrame], out: str,
                         dim_tables: Sequence[str] = cdc.DIM_TABLES) -> None:
    """Seed the dimension cells from snapshots; stored as batch -1, before any feed batch."""
    sinks.write_batch(dims.dimension_writes(snapshots, None, dim_tables), f"{out}/dims", -1, ["dim_table"])


def write_route_batch(records: DataFrame, out: str, batch: int,
                      fact_tables: Sequence[str] = cdc.FACT_TABLES,
                      dim_tables: Sequence[str] = cdc.DIM_TABLES) -> None:
    """Route one batch of change records: facts per topic, dimension cell writes, rejects.

    Records are decoded once; the envelopes and rejects they settle into are persisted, in as many
    parts as the session shuffles into, while the three sinks are written. Facts keep their envelope
    digest and cells their change order, so readers resolve redeliveries and cell order across batches exactly.
    """
    settled = cdc.settle_records(cdc.decode_records(records)).persist()
    exploded = cdc.exploded_rows(settled)
    try:
        rows = exploded.where(F.col("pk").isNotNull()).select(*cdc.CHANGE_ROW_COLUMNS, "env_key")
        sinks.write_batch(cdc.fact_rows(rows, fact_tables), f"{out}/facts", batch, ["topic"])
        sinks.write_batch(dims.dimension_writes([], rows, dim_tables), f"{out}/dims", batch, ["dim_table"])
        sinks.write_batch(cdc.rejects_from(settled, exploded), f"{out}/cdc_rejects", batch)
    finally:
        settled.unpersist()


def read_facts(spark: SparkSession, out: str) -> DataFrame:
    """Facts, each change row once: an envelope met again later keeps its first position."""
    facts = read_stored(spark, f"{out}/facts")
    first = facts.groupBy("env_key", "position").agg(
        F.min_by(F.struct("topic", "partition", "offset", "pk", "row"),
                 F.struct("partition", "offset")).alias("r"))
    return first.select("r.topic", "r.partition", "r.offset", "position", "r.pk", "r.row")


def read_dim_cells(spark: SparkSession, out: str) -> DataFrame:
    """Dimension values: per column the last write in change order, over all batches."""
    return dims.resolve_cells(dims.first_deliveries(read_stored(spark, f"{out}/dims")))


def read_dimension_rows(spark: SparkSession, out: str, dim_table: str, columns: Sequence[str],
                        ids: DataFrame) -> DataFrame:
    """The current rows of the dimension that ``ids`` (a column ``id``) names; only their writes are resolved."""
    writes = read_stored(spark, f"{out}/dims").where(F.col("dim_table") == dim_table)
    wanted = writes.join(ids.where("id IS NOT NULL").distinct(), "id", "left_semi")
    return dims.cell_rows(dims.resolve_cells(dims.first_deliveries(wanted)), dim_table, columns)


def read_cdc_rejects(spark: SparkSession, out: str) -> DataFrame:
    return (read_stored(spark, f"{out}/cdc_rejects").drop("batch")
            .dropDuplicates(["partition", "offset", "position"]))


def cdc_route_job(spark: SparkSession, base: str, out: str, batch: int = 0,
                  fact_tables: Sequence[str] = cdc.FACT_TABLES,
                  dim_tables: Sequence[str] = cdc.DIM_TABLES) -> DataFrame:
    """Split the feed into fact topics and current-state dimensions, then store the position."""
    records = W.change_records(spark, base)
    snapshots = [dims.snapshot_rows(read_table(spark, base, t), t) for t in dim_tables
                 if t in ("user_info", "base_province")]
    write_snapshot_cells(snapshots, out, dim_tables)
    write_route_batch(records, out, batch, fact_tables, dim_tables)
    # The position is stored only after every output of the batch is written.
    sinks.write_batch(offsets.offset_ledger(records), f"{out}/position", batch)
    return read_facts(spark, out)


# ------------------------------------------------------------------ bootstrap


def bootstrap_rows(spark: SparkSession, base: str,
                   tables: Sequence[str] = ("base_province", "user_info", "sku_info")) -> DataFrame:
    """Snapshot rows of each table as INSERT change rows: (table, type, pk, row)."""
    out = None
    for t in tables:
        rows = dims.snapshot_rows(read_table(spark, base, t), t)
        out = rows if out is None else out.unionByName(rows)
    return out


def bootstrap_envelopes(rows: DataFrame, topic: str = "ODS_BASE_DB_C") -> DataFrame:
    """Encode bootstrap rows as change-feed records, one INSERT envelope per row.

    Offsets are unique (not dense) numbers, since the records get their real
    positions when published to the feed.
    """
    envelope = F.to_json(F.struct(
        F.array(F.col("row")).alias("data"), F.col("table"), F.col("type"),
        F.array(F.lit("id")).alias("pkNames"), F.lit(False).alias("isDdl")))
    return rows.select(F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
                       F.monotonically_increasing_id().alias("offset"),
                       F.lit(None).cast("timestamp").alias("record_time"),
                       F.lit(None).cast("string").alias("key"), envelope.alias("value"))


def dim_bootstrap_job(spark: SparkSession, base: str, out: str,
                      tables: Sequence[str] = ("base_province", "user_info", "sku_info")) -> DataFrame:
    """Publish the snapshots as INSERT envelopes, then route them like any feed batch.

    The router keeps the user and province rows as dimension cells and drops
    the product rows, as it drops every table outside its lists.
    """
    rows = bootstrap_rows(spark, base, tables)
    sinks.write_batch(bootstrap_envelopes(rows), f"{out}/ODS_BASE_DB_C", -1)
    published = spark.read.parquet(f"{out}/ODS_BASE_DB_C").where(F.col("batch") == -1).drop("batch")
    write_route_batch(published, out, -1)
    return rows


# ------------------------------------------------------------------ order state


ORDER_STATE_COLUMNS = ["id", "order_status", "user_id", "province_id", "total_amount", "create_time",
                       "operate_time", "last_es"]


def write_order_state_batch(records: DataFrame, out: str, batch: int) -> None:
    """File each order's last change of the batch, and those that tie with it on ``es``, into the order table."""
    headers = orders.order_headers_typed(cdc.parse_cdc_rows(records, ("order_info",), keep_envelope_key=True))
    newest = F.rank().over(Window.partitionBy("id").orderBy(F.desc("es")))
    latest = (headers.withColumn("_rank", newest).where("_rank = 1")
              .select("id", "es", "partition", "offset", "position", "type", "order_status", "user_id",
                      "province_id", "total_amount", "create_time", "operate_time", "env_key"))
    sinks.write_batch(latest, f"{out}/order_state", batch)


def read_order_state(spark: SparkSession, out: str) -> DataFrame:
    """Current orders: per id the last change in change order over all batches; a DELETE removes it.

    An envelope delivered again in a later batch counts at its first position.
    """
    stored = read_stored(spark, f"{out}/order_state").drop("batch")
    order = ["es", "partition", "offset", "position"]
    row = F.struct(*order, *[c for c in stored.columns if c not in ("id", "env_key", *order)])
    once = stored.groupBy("id", "env_key", "position").agg(F.min_by(row, cdc.change_order()).alias("r"))
    last = once.groupBy("id").agg(F.max_by("r", F.struct(*[F.col("r")[c] for c in order])).alias("r"))
    return (last.where(F.col("r.type") != "DELETE")
            .select("id", "r.order_status", "r.user_id", "r.province_id", "r.total_amount", "r.create_time",
                    "r.operate_time", F.col("r.es").alias("last_es")))


def order_state_job(spark: SparkSession, base: str, out: str, batch: int = 0) -> DataFrame:
    """Merge the feed's order changes into the order table keyed by id."""
    write_order_state_batch(W.change_records(spark, base), out, batch)
    return read_order_state(spark, out)


# ------------------------------------------------------------------ wide orders


def write_wide_batch(wide: DataFrame, inserts: DataFrame, out: str, batch: int) -> None:
    """File wide rows under their day, and which header and line INSERTs the batch held.

    ``inserts`` comes from ``orders.insert_versions``.
    """
    sinks.write_batch(inserts, f"{out}/order_inserts", batch, ["side"])
    sinks.write_batch(wide, f"{out}/order_wide", batch, ["create_date"])


def read_wide(spark: SparkSession, out: str) -> DataFrame:
    """One wide row per detail_id: pairs of the last INSERT of a line with the last INSERT of its header.

    If either is inserted again, the pairs it formed before are gone, whether or not it finds a
    partner anew, and also if the order moves to another day. A day filter prunes to that day's folders.
    """
    inserts = read_stored(spark, f"{out}/order_inserts")
    rows = read_stored(spark, f"{out}/order_wide")
    for side, key in (("line", "detail_id"), ("header", "order_id")):
        current = orders.current_inserts(inserts, side).select(F.col("id").alias(key), F.col("version").alias(f"{side}_version"))
        rows = rows.join(current, [key, f"{side}_version"], "left_semi")
    # The same pair may have been written by several batches.
    keys = ["create_date", "detail_id"]
    payload = [c for c in orders.WIDE_COLUMNS if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*payload), "batch").alias("r"))
    return latest.select(*keys, "r.*").select(*orders.WIDE_COLUMNS)


def read_wide_day(spark: SparkSession, out: str, day: str) -> DataFrame:
    """One day of the wide table; the day filter prunes to that day's folders."""
    return read_wide(spark, out).where(F.col("create_date") == F.lit(day).cast("date"))


def read_dau_day(spark: SparkSession, out: str, day: str) -> DataFrame:
    """One day of the DAU table; the day filter prunes to that day's folders."""
    return read_dau(spark, out).where(F.col("dt") == F.lit(day).cast("date"))


def read_dimension(spark: SparkSession, out: str, dim_table: str) -> DataFrame:
    """A stored dimension (``DIM_USER_INFO`` or ``DIM_BASE_PROVINCE``) as typed rows."""
    cells = read_dim_cells(spark, out)
    return dims.typed_user_rows(cells) if dim_table == "DIM_USER_INFO" else dims.typed_province_rows(cells)


def order_wide_job(spark: SparkSession, base: str, out: str, batch: int = 0) -> DataFrame:
    """Pair INSERT headers and lines within 600 s, enrich, and file each row under its day.

    Rows no pair reaches are written to a side table.
    """
    rows = cdc.parse_cdc_rows(W.change_records(spark, base), W.ORDER_TABLES, keep_envelope_key=True).persist()
    try:
        headers, lines = W.insert_headers(rows), W.insert_lines(rows)
        wide = orders.order_wide(headers, lines, read_table(spark, base, "user_info"),
                                 read_table(spark, base, "base_province"), rows)
        inserts = orders.insert_versions(headers, "header").unionByName(orders.insert_versions(lines, "line"))
        write_wide_batch(wide, inserts, out, batch)
        sinks.write_batch(orders.order_join_unmatched(headers, lines), f"{out}/order_unpaired", batch)
    finally:
        rows.unpersist()
    return read_wide(spark, out)


# ------------------------------------------------------------------ payments and products


def payment_wide_job(spark: SparkSession, base: str, out: str, batch: int = 0) -> DataFrame:
    """Join payments to the lines they pay for, and file each payment under its day."""
    rows = W.change_rows(spark, base, (*W.ORDER_TABLES, "payment_info")).persist()
    try:
        headers = W.insert_headers(rows).select("id", "user_id", "province_id", "create_time")
        enriched = orders.enrich_province_as_of(
            orders.enrich_user_as_of(headers, read_table(spark, base, "user_info"), rows),
            read_table(spark, base, "base_province"), rows)
        paid = payments.payment_wide(orders.last_insert_per_id(payments.payments_typed(rows)),
                                     W.insert_lines(rows), enriched)
        sinks.write_batch(paid.withColumn("payment_date", timestamp_day(F.col("payment_time"))),
                          f"{out}/payment_wide", batch, ["payment_date"])
    finally:
        rows.unpersist()
    return read_payment_wide(spark, out)


def read_payment_wide(spark: SparkSession, out: str) -> DataFrame:
    """Paid lines; a later batch replaces all rows of the payments it holds, also on another day."""
    return sinks.read_restated(spark, f"{out}/payment_wide", ["payment_id"]).select(*payments.PAYMENT_COLUMNS)


def product_stats_job(spark: SparkSession, base: str, out: str, batch: int = 0) -> DataFrame:
    """Count each product's events and sales by day, a day's rows in its own folder."""
    lines = W.insert_lines(W.change_rows(spark, base, ("order_detail",)))
    sinks.write_batch(products.product_stats(W.log_records(spark, base), lines), f"{out}/product_stats", batch, ["dt"])
    return read_product_stats(spark, out)


def read_product_stats(spark: SparkSession, out: str) -> DataFrame:
    """Product figures; a later batch replaces the days it holds. A day filter prunes to that day's folders."""
    return (sinks.read_restated(spark, f"{out}/product_stats", ["dt"])
            .select("dt", "sku_id", *products.EVENTS, *products.SALES))


def order_reconcile_job(spark: SparkSession, base: str, out: str, batch: int = 0) -> DataFrame:
    """Write the orders whose header is lost or whose money differs to a side table."""
    rows = W.change_rows(spark, base, cdc.FACT_TABLES)
    sinks.write_batch(payments.order_problems(rows), f"{out}/order_problems", batch)
    return sinks.read_restated(spark, f"{out}/order_problems")
