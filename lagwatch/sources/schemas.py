"""Declared schemas of the input tables.

Reading with a declared schema avoids footer-based inference on every job and
fixes the types that partition discovery would otherwise guess (``ds`` stays a
string, wall-clock times stay ``timestamp_ntz``).
"""

from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()

FULFILLMENT_SCHEMA = T.StructType(
    [
        T.StructField("tracking_reference", T.StringType()),
        T.StructField("market_code", T.StringType()),
        T.StructField("buyer_account_id", T.LongType()),
        T.StructField("order_reference", T.LongType()),
        T.StructField("fulfillment_date", _NTZ),
        T.StructField("terminal_delivery_status", T.StringType()),
        T.StructField("payment_method_type", T.StringType()),
        T.StructField("buyer_risk_segment", T.StringType()),
        T.StructField("category_level2_name", T.StringType()),
        T.StructField("sla_performance_flag", T.StringType()),
        T.StructField("order_to_rts_days", T.IntegerType()),
        T.StructField("ds", T.StringType()),
    ]
)

LOGISTICS_SCHEMA = T.StructType(
    [
        T.StructField("tracking_reference", T.StringType()),
        T.StructField("market_code", T.StringType()),
        T.StructField("buyer_account_id", T.LongType()),
        T.StructField("stage1_rts_ts", _NTZ),
        T.StructField("stage1_rts_updated_ts", _NTZ),
        T.StructField("stage1_tts_ts", _NTZ),
        T.StructField("stage1_tts_updated_ts", _NTZ),
        T.StructField("stage1_delivery_failed_ts", _NTZ),
        T.StructField("stage1_delivery_failed_updated_ts", _NTZ),
        T.StructField("stage1_delivered_ts", _NTZ),
        T.StructField("stage2_delivered_ts", _NTZ),
        T.StructField("stage3_delivered_ts", _NTZ),
        T.StructField("stage1_delivered_updated_ts", _NTZ),
        T.StructField("is_tts_on_time", T.BooleanType()),
        T.StructField("is_rts_on_time", T.BooleanType()),
        T.StructField("backlog_aging_days_from_handover", T.IntegerType()),
        T.StructField("handover_timestamp", _NTZ),
        T.StructField("ds", T.StringType()),
    ]
)

TRACKING_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("tracking_reference", T.StringType()),
        T.StructField("market_code", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("event_ts", _NTZ),
        T.StructField("received_ts", _NTZ),
    ]
)

BLOCK_LIST_SCHEMA = T.StructType(
    [
        T.StructField("buyer_account_id", T.LongType()),
        T.StructField("market_code", T.StringType()),
        T.StructField("rule_code", T.StringType()),
        T.StructField("listed_at", _NTZ),
        T.StructField("note", T.StringType()),
    ]
)

SCHEMAS = {
    "fulfillment_core": FULFILLMENT_SCHEMA,
    "logistics_detail": LOGISTICS_SCHEMA,
    "tracking_updates": TRACKING_SCHEMA,
    "cod_block_list": BLOCK_LIST_SCHEMA,
}
