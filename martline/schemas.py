"""Declared schemas. Nothing in the package infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

# One archived stream record: topic, partition, offset and arrival time of a
# message, with its key and text payload.
STREAM_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_time", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

USER_INFO = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("login_name", T.StringType()),
    T.StructField("nick_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("phone_num", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("head_img", T.StringType()),
    T.StructField("user_level", T.StringType()),
    T.StructField("birthday", T.DateType()),
    T.StructField("gender", T.StringType()),
    T.StructField("create_time", T.TimestampType()),
    T.StructField("operate_time", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

BASE_PROVINCE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("region_id", T.StringType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("iso_code", T.StringType()),
    T.StructField("iso_3166_2", T.StringType()),
])

SKU_INFO = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("spu_id", T.LongType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("sku_name", T.StringType()),
    T.StructField("sku_desc", T.StringType()),
    T.StructField("weight", T.DecimalType(10, 2)),
    T.StructField("tm_id", T.LongType()),
    T.StructField("category3_id", T.LongType()),
    T.StructField("sku_default_img", T.StringType()),
    T.StructField("is_sale", T.IntegerType()),
    T.StructField("create_time", T.TimestampType()),
    T.StructField("spu_name", T.StringType()),
    T.StructField("tm_name", T.StringType()),
    T.StructField("category_name", T.StringType()),
])

TABLES = {
    "log_records": STREAM_RECORD,
    "change_records": STREAM_RECORD,
    "user_info": USER_INFO,
    "base_province": BASE_PROVINCE,
    "sku_info": SKU_INFO,
}

# Page-log JSON. ``mid`` and ``ts`` are read as variants so their JSON type
# can be checked (a device id must be text; a time must be an integer or a
# digit string). Other text fields take a number's digits as their text.
PAGE_LOG_JSON = T.StructType([
    T.StructField("common", T.StructType([
        T.StructField("mid", T.VariantType()),
        T.StructField("uid", T.StringType()),
        T.StructField("ar", T.StringType()),
        T.StructField("ch", T.StringType()),
        T.StructField("vc", T.StringType()),
    ])),
    T.StructField("page", T.StructType([
        T.StructField("page_id", T.StringType()),
        T.StructField("last_page_id", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("item_type", T.StringType()),
        T.StructField("during_time", T.StringType()),
    ])),
    T.StructField("ts", T.VariantType()),
    T.StructField("_corrupt_record", T.StringType()),
])

# The same log with its product events. Their elements are variants, so one of an unexpected
# kind costs only itself, not the whole list.
PRODUCT_LOG_JSON = T.StructType(PAGE_LOG_JSON.fields + [
    T.StructField("displays", T.ArrayType(T.VariantType())),
    T.StructField("actions", T.ArrayType(T.VariantType())),
])

# Change envelope. Row cells are text: numbers keep their literal digits and
# JSON null stays null.
CHANGE_ENVELOPE_JSON = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("es", T.LongType()),
    T.StructField("pkNames", T.ArrayType(T.StringType())),
    T.StructField("data", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    T.StructField("_corrupt_record", T.StringType()),
])

MONEY = T.DecimalType(16, 2)
