"""Schemas of the tables that jobs write, so that a table without rows can be read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_MONEY = "decimal(16,2)"
_AT = "struct<es:bigint,partition:int,offset:bigint,position:int>"
SCHEMAS = {
    "log_rejects": "partition int, offset bigint, reason string, value string, batch bigint",
    "dau": "mid string, uid string, ar string, ch string, vc string, dt date, hr string, ts bigint, "
           "entry_text string, batch bigint",
    "dau_by_hour": "dt date, hr string, dau bigint",
    "facts": "topic string, partition int, offset bigint, position int, pk bigint, row map<string,string>, "
             "env_key binary, batch bigint",
    "dims": "dim_table string, id bigint, row map<string,string>, "
            "seq struct<src:int,es:bigint,partition:int,offset:bigint,position:int>, "
            "env_key binary, batch bigint",
    "cdc_rejects": "partition int, offset bigint, position int, table string, reason string, batch bigint",
    "order_state": "id bigint, es bigint, partition int, offset bigint, position int, type string, "
                   f"order_status string, user_id bigint, province_id bigint, total_amount {_MONEY}, "
                   "create_time timestamp, operate_time timestamp, env_key binary, batch bigint",
    "order_wide": f"detail_id bigint, order_id bigint, sku_id bigint, order_price {_MONEY}, sku_num bigint, "
                  f"sku_name string, create_time timestamp, split_total_amount {_MONEY}, "
                  f"split_activity_amount {_MONEY}, split_coupon_amount {_MONEY}, province_id bigint, "
                  f"order_status string, user_id bigint, total_amount {_MONEY}, activity_reduce_amount {_MONEY}, "
                  f"coupon_reduce_amount {_MONEY}, original_total_amount {_MONEY}, feight_fee {_MONEY}, "
                  f"feight_fee_reduce {_MONEY}, expire_time timestamp, refundable_time timestamp, "
                  "operate_time timestamp, create_date date, create_hour string, province_name string, "
                  "province_area_code string, province_3166_2_code string, province_iso_code string, "
                  "user_age int, user_gender string, line_version bigint, header_version bigint, batch bigint",
    "order_inserts": f"side string, id bigint, version bigint, at {_AT}, batch bigint",
    "order_unpaired": "side string, id bigint, order_id bigint, create_time timestamp, reason string, batch bigint",
    "order_problems": "order_id bigint, problem string, expected decimal(38,2), found decimal(38,2), batch bigint",
    "payment_wide": "payment_id bigint, detail_id bigint, order_id bigint, user_id bigint, payment_type string, "
                    f"payment_status string, payment_amount {_MONEY}, payment_time timestamp, "
                    f"callback_time timestamp, sku_id bigint, sku_name string, sku_num bigint, "
                    f"split_total_amount {_MONEY}, province_name string, user_age int, user_gender string, "
                    "payment_date date, batch bigint",
    "product_stats": "dt date, sku_id bigint, displays bigint, detail_views bigint, cart_adds bigint, "
                     "favor_adds bigint, orders bigint, sku_num bigint, amount decimal(26,2), batch bigint",
    "brand_sales": "dt date, tm_name string, lines bigint, sku_num bigint, amount decimal(38,2), batch bigint",
}


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The table written to ``path``; its last folder names its schema."""
    return spark.read.schema(SCHEMAS[path.rstrip("/").rpartition("/")[2]]).parquet(path)
