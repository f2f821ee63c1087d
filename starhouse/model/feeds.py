"""Schemas and validation rules for the raw feeds.

A feed has string columns plus ``feed_pos``, a unique sequence number that increases in arrival order.
Deduplication (keeping the first row per key), similar rules and all surrogate keys are based on it,
so results are deterministic regardless of how the feed is split into files or partitions.
"""

from dataclasses import dataclass, replace
from enum import Enum, auto

POSITION = "feed_pos"

# Feeds read from CSV have these two extra columns, which are null unless a record is malformed.
RECORD_FAULT = "record_fault"
RECORD_TEXT = "record_text"


class FieldKind(Enum):
    """The logical data type of a raw string field."""

    TEXT = auto()
    DATE = auto()
    TIMESTAMP = auto()
    MONEY = auto()


@dataclass(frozen=True)
class Field:
    """A feed column definition.

    Attributes:
        header: The column name in the source CSV.
        max_length: The maximum length of the warehouse column, in code points.
        required: Whether a missing or malformed value causes the row to be rejected.
        fills_dimension: Whether the value is loaded into a dimension even if its row is rejected.
    """

    name: str
    header: str
    kind: FieldKind = FieldKind.TEXT
    max_length: int | None = None
    required: bool = False
    fills_dimension: bool = False


@dataclass(frozen=True)
class Feed:
    """A raw feed definition.

    Attributes:
        csv_stem: The name of the source CSV file or directory, without extension.
        key: The field to deduplicate on, if any.
    """

    name: str
    csv_stem: str
    fields: tuple[Field, ...]
    key: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(
            [f"{POSITION} bigint", *(f"{name} string" for name in self.columns)]
        )

    def fields_of(self, *kinds: FieldKind) -> list[Field]:
        """Return the fields of the given kinds, in schema order."""
        return [field for field in self.fields if field.kind in kinds]


MEMBER_FEED = Feed(
    "member_feed",
    csv_stem="members",
    key="member_id",
    fields=(
        Field("member_id", "Id", max_length=50, required=True),
        Field("member_name", "Name", max_length=100),
        Field("membership_type", "MembershipType", max_length=50),
        Field("join_date", "JoinDate", FieldKind.DATE, required=True),
        Field("expiration_date", "ExpirationDate", FieldKind.DATE, required=True),
    ),
)

PREFERENCE_FEED = Feed(
    "preference_feed",
    csv_stem="preferences",
    fields=(
        Field("member_id", "MemberID", max_length=50, required=True),
        Field("preference", "Preference", max_length=255, required=True),
    ),
)

MARKETING_FEED = Feed(
    "marketing_feed",
    csv_stem="marketing",
    key="campaign_id",
    fields=(
        Field("campaign_id", "CampaignID", max_length=50, required=True),
        Field("target_audience", "TargetAudience", max_length=100),
        Field("store_id", "StoreID", max_length=50),
        Field(
            "campaign_start_date", "CampaignStartDate", FieldKind.DATE, required=True
        ),
        Field("campaign_end_date", "CampaignEndDate", FieldKind.DATE, required=True),
    ),
)

ORDER_FEED = Feed(
    "order_feed",
    csv_stem="order",
    key="order_id",
    fields=(
        Field("order_id", "OrderID", max_length=50, required=True),
        Field("member_id", "MemberID", max_length=50),
        Field("store_id", "StoreID", max_length=50, fills_dimension=True),
        Field("campaign_id", "CampaignID", max_length=50),
        Field("order_date", "OrderDate", FieldKind.DATE, required=True),
        Field("subtotal", "SubTotal", FieldKind.MONEY),
        Field("total", "Total", FieldKind.MONEY),
    ),
)

ORDER_ITEM_FEED = Feed(
    "order_item_feed",
    csv_stem="order_items",
    fields=(
        Field("order_id", "OrderID", max_length=50, required=True),
        Field(
            "item_name", "ItemName", max_length=100, required=True, fills_dimension=True
        ),
        Field("price", "Price", FieldKind.MONEY),
    ),
)

ORDER_STATUS_FEED = Feed(
    "order_status_feed",
    csv_stem="order_status",
    fields=(
        Field("order_id", "OrderID", max_length=50, required=True),
        Field("status", "Status", max_length=50, required=True),
        Field(
            "status_timestamp", "StatusTimestamp", FieldKind.TIMESTAMP, required=True
        ),
    ),
)

FEEDS = (
    MEMBER_FEED,
    PREFERENCE_FEED,
    MARKETING_FEED,
    ORDER_FEED,
    ORDER_ITEM_FEED,
    ORDER_STATUS_FEED,
)
KEYED_FEEDS = tuple(feed for feed in FEEDS if feed.key)

# Incremental (delta) feeds have the same schema as their base feeds.
MEMBER_DELTA_FEED = replace(MEMBER_FEED, name="member_delta_feed")
ORDER_DELTA_FEED = replace(ORDER_FEED, name="order_delta_feed")
ORDER_ITEM_DELTA_FEED = replace(ORDER_ITEM_FEED, name="order_item_delta_feed")
ORDER_STATUS_DELTA_FEED = replace(ORDER_STATUS_FEED, name="order_status_delta_feed")
DELTA_FEEDS = {
    MEMBER_FEED: MEMBER_DELTA_FEED,
    ORDER_FEED: ORDER_DELTA_FEED,
    ORDER_ITEM_FEED: ORDER_ITEM_DELTA_FEED,
    ORDER_STATUS_FEED: ORDER_STATUS_DELTA_FEED,
}
