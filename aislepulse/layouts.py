"""Schemas, key columns and TTLs of the four score stores."""

from datetime import timedelta
from typing import NamedTuple

from aislepulse import schemas
from aislepulse.rules import NIGHTLY_LIFETIME, RUNNING_LIFETIME


class StoreLayout(NamedTuple):
    """Layout of a store that holds one `score` per (`key`, `member`) pair.

    All three are column names in `schema`, which also includes `written_at`. `lifetime` is a
    key's TTL, measured from its last write.
    """

    schema: str
    key: str
    member: str
    score: str
    lifetime: timedelta

    @property
    def entry(self) -> list[str]:
        """The columns that identify an entry: the user or product, then the category."""
        return sorted([self.key, self.member], key=lambda name: name == "category_code")

    @property
    def has_small_keys(self) -> bool:
        """Whether a key's members are top-level categories, which have low cardinality."""
        return self.member == "category_code"


USER_SCORES = StoreLayout(
    schemas.USER_SCORE_LOG, "user_id", "category_code", "total_score", RUNNING_LIFETIME
)
PRODUCT_SCORES = StoreLayout(
    schemas.PRODUCT_SCORE_LOG,
    "category_code",
    "product_id",
    "pop_score",
    RUNNING_LIFETIME,
)
USER_HISTORY = StoreLayout(
    schemas.USER_HISTORY, "user_id", "category_code", "final_score", NIGHTLY_LIFETIME
)
PRODUCT_RANKS = StoreLayout(
    schemas.PRODUCT_RANKS,
    "category_code",
    "product_id",
    "daily_score",
    NIGHTLY_LIFETIME,
)
