"""Schemas for the records and tables shared between jobs."""

from aislepulse.rules import EVENT_KEY

EXPORT_FIELDS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)
RAW_FIELDS = tuple(name for name in EXPORT_FIELDS if name not in ("brand", "price"))
REQUIRED_FIELDS = ("event_time", "event_type", "product_id", "category_id", "user_id")
DATE_PARTS = ("year", "month", "day")
REFINED_FIELDS = (*RAW_FIELDS, *DATE_PARTS, "event_weight")
EVENT_DETAILS = tuple(name for name in REFINED_FIELDS if name not in EVENT_KEY)
MESSAGE_ID = ("partition_id", "msg_offset")

EXPORT_LINES = "file_name string, line_no bigint, line_text string"
EXPORT_REJECTS = "file_name string, line_no bigint, reason string, line_text string"
MESSAGES = (
    "partition_id bigint, msg_offset bigint, received_at timestamp, payload binary"
)
REFINED_EVENTS = (
    "event_time timestamp, event_type string, product_id string, category_id string, "
    "category_code string, user_id string, user_session string, "
    "year int, month int, day int, event_weight int"
)
USER_SCORE_LOG = (
    "user_id string, category_code string, total_score bigint, event_time timestamp, "
    "batch_id bigint, written_at timestamp"
)
PRODUCT_SCORE_LOG = (
    "category_code string, product_id string, pop_score bigint, event_time timestamp, "
    "batch_id bigint, written_at timestamp"
)
USER_HISTORY = (
    "user_id string, category_code string, final_score double, written_at timestamp"
)
PRODUCT_RANKS = (
    "category_code string, product_id string, daily_score bigint, written_at timestamp"
)
STATUS_OBJECTS = "object_key string, modified_at timestamp"
