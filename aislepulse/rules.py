"""The shop's business rules. Every job takes its defaults from here."""

from datetime import timedelta
from types import MappingProxyType

# Interest score weight for each event type. Any other type has weight 0.
EVENT_WEIGHTS = MappingProxyType(
    {"view": 1, "cart": 3, "purchase": 10, "remove_from_cart": -3}
)

# Time decay applied to events from one, two and three days before the run date.
DECAY_FACTORS = (1.0, 0.7, 0.4)

# Category for events without a category code, and the menu shown when no unexpired ranking exists.
DEFAULT_CATEGORY = "accessories"
FALLBACK_CATEGORIES = ("electronics", "appliances")

# Deduplication key: messages that match on these fields represent the same event.
EVENT_KEY = ("event_time", "user_id", "product_id", "event_type")

# Hours at the start of each exported day that are published to the topic.
PUBLISHED_HOURS = 3

# Watermark delay: how far an event may lag the latest one. A day closes this long after midnight.
ALLOWED_LATENESS = timedelta(minutes=10)

# Object key template for the marker that signals a day is closed.
MARKER_KEY = "status/streaming_done_%s.done"

# Offset from the start of the run date to its scheduled nightly run: 02:00 UTC the next day.
NIGHTLY_DELAY = timedelta(days=1, hours=2)

# TTL of a store key, measured from its last write.
RUNNING_LIFETIME = timedelta(hours=24)
NIGHTLY_LIFETIME = timedelta(hours=48)

# Sizes of the top-N lists shown to shoppers.
TOP_CATEGORIES = 3
TOP_PRODUCTS = 5
