"""The star schema: six dimensions, three facts and the nine foreign keys between them."""

from __future__ import annotations

from dataclasses import dataclass

from starhouse.model import feeds

# Key of the default store and campaign, used for orders that do not specify one.
DEFAULT_KEY = "NONE"

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"

DIMENSION_AUDIT_COLUMNS = ("created_at", "updated_at")
FACT_AUDIT_COLUMNS = ("created_at",)


@dataclass(frozen=True)
class Attribute:
    """A column definition.

    Attributes:
        sql_type: Column type in a relational database.
        optional: Whether the column is nullable.
        parent: The referenced table, if the column is a foreign key.
        indexed: Whether a relational database should index this non-key column.
        formula: SQL expression for a column that is derived at write time.
    """

    name: str
    sql_type: str
    optional: bool = False
    parent: Table | None = None
    indexed: bool = False
    formula: str | None = None

    @property
    def spark_type(self) -> str:
        if self.sql_type.startswith("varchar"):
            return "string"
        return "timestamp_ntz" if self.sql_type == "timestamp" else self.sql_type


@dataclass(frozen=True)
class Table:
    """A table definition. In the nine star schema tables, the first attribute is the primary key.

    Attributes:
        feed: The source feed.
        unique: Additional columns with a unique constraint.
        audit: Audit columns holding load timestamps.
        derived: Derived columns that are stored only for the physical layout.
        partition_by: Partition columns.
        sort_by: Sort columns within each file, which let selective lookups skip most pages.
    """

    name: str
    attributes: tuple[Attribute, ...]
    feed: feeds.Feed | None = None
    unique: tuple[str, ...] = ()
    audit: tuple[str, ...] = ()
    derived: tuple[Attribute, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.attributes[0].name

    @property
    def is_numbered(self) -> bool:
        """Whether the primary key is a sequential surrogate key."""
        return self.attributes[0].sql_type == "bigint"

    @property
    def columns(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]

    @property
    def foreign_keys(self) -> list[Attribute]:
        return [attribute for attribute in self.attributes if attribute.parent]

    @property
    def audited_attributes(self) -> list[Attribute]:
        return [
            *self.attributes,
            *(Attribute(name, "timestamp") for name in self.audit),
        ]

    @property
    def stored_attributes(self) -> list[Attribute]:
        return [*self.audited_attributes, *self.derived]

    @property
    def stored_schema(self) -> str:
        return ", ".join(
            f"{attribute.name} {attribute.spark_type}"
            for attribute in self.stored_attributes
        )


DIM_DATES = Table(
    "dim_dates",
    (
        Attribute("date_id", "date"),
        Attribute("day_of_week", "int"),
        Attribute("day_name", "varchar(10)"),
        Attribute("month", "int"),
        Attribute("month_name", "varchar(10)"),
        Attribute("quarter", "int"),
        Attribute("year", "int"),
        Attribute("is_weekend", "boolean"),
    ),
)

DIM_STORES = Table(
    "dim_stores",
    (Attribute("store_id", "varchar(50)"), Attribute("store_name", "varchar(100)")),
    feed=feeds.ORDER_FEED,
    audit=DIMENSION_AUDIT_COLUMNS,
)

DIM_MEMBERS = Table(
    "dim_members",
    (
        Attribute("member_id", "varchar(50)"),
        Attribute("member_name", "varchar(100)", optional=True),
        Attribute("membership_type", "varchar(50)", optional=True),
        Attribute("join_date", "date"),
        Attribute("expiration_date", "date"),
    ),
    feed=feeds.MEMBER_FEED,
    audit=DIMENSION_AUDIT_COLUMNS,
)

DIM_CAMPAIGNS = Table(
    "dim_campaigns",
    (
        Attribute("campaign_id", "varchar(50)"),
        Attribute("target_audience", "varchar(100)", optional=True),
        Attribute("store_id", "varchar(50)", optional=True, parent=DIM_STORES),
        Attribute("campaign_start_date", "date"),
        Attribute("campaign_end_date", "date"),
    ),
    feed=feeds.MARKETING_FEED,
    audit=DIMENSION_AUDIT_COLUMNS,
)

DIM_ITEMS = Table(
    "dim_items",
    (Attribute("item_id", "bigint"), Attribute("item_name", "varchar(100)")),
    feed=feeds.ORDER_ITEM_FEED,
    unique=("item_name",),
    audit=DIMENSION_AUDIT_COLUMNS,
)

DIM_MEMBER_PREFERENCES = Table(
    "dim_member_preferences",
    (
        Attribute("preference_id", "bigint"),
        Attribute("member_id", "varchar(50)", parent=DIM_MEMBERS),
        Attribute("preference_description", "varchar(255)"),
    ),
    feed=feeds.PREFERENCE_FEED,
    audit=DIMENSION_AUDIT_COLUMNS,
)

FACT_ORDERS = Table(
    "fact_orders",
    (
        Attribute("order_id", "varchar(50)"),
        Attribute("member_id", "varchar(50)", optional=True, parent=DIM_MEMBERS),
        Attribute("store_id", "varchar(50)", parent=DIM_STORES),
        Attribute("campaign_id", "varchar(50)", parent=DIM_CAMPAIGNS),
        Attribute("order_date", "date", parent=DIM_DATES),
        Attribute("subtotal", MONEY, optional=True),
        Attribute("total", MONEY, optional=True),
    ),
    feed=feeds.ORDER_FEED,
    audit=FACT_AUDIT_COLUMNS,
    derived=(Attribute("order_month", "date", formula="trunc(order_date, 'month')"),),
    partition_by=("order_month",),
    sort_by=("order_id",),
)

FACT_ORDER_ITEMS = Table(
    "fact_order_items",
    (
        Attribute("order_item_id", "bigint"),
        Attribute("order_id", "varchar(50)", parent=FACT_ORDERS),
        Attribute("item_id", "bigint", parent=DIM_ITEMS),
        Attribute("price", MONEY, optional=True),
    ),
    feed=feeds.ORDER_ITEM_FEED,
    audit=FACT_AUDIT_COLUMNS,
)

FACT_ORDER_STATUS = Table(
    "fact_order_status",
    (
        Attribute("status_id", "bigint"),
        Attribute("order_id", "varchar(50)", parent=FACT_ORDERS),
        Attribute("status", "varchar(50)", indexed=True),
        Attribute("status_timestamp", "timestamp", indexed=True),
    ),
    feed=feeds.ORDER_STATUS_FEED,
    audit=FACT_AUDIT_COLUMNS,
)

# Foreign keys only reference earlier layers, so the tables in a layer can be written in parallel.
LOAD_LAYERS = (
    (DIM_DATES, DIM_STORES, DIM_MEMBERS, DIM_ITEMS),
    (DIM_CAMPAIGNS, DIM_MEMBER_PREFERENCES),
    (FACT_ORDERS,),
    (FACT_ORDER_ITEMS, FACT_ORDER_STATUS),
)
TABLES = tuple(table for layer in LOAD_LAYERS for table in layer)
FACTS = (FACT_ORDERS, FACT_ORDER_ITEMS, FACT_ORDER_STATUS)
DIMENSIONS = tuple(table for table in TABLES if table not in FACTS)

# The amount column used to reconcile each fact table.
AMOUNT_COLUMNS = {FACT_ORDERS: "total", FACT_ORDER_ITEMS: "price"}
