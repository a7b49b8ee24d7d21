"""Declared shapes of the shop's source tables and of their decoded forms.

A :class:`TableSpec` says which fields a change image carries for one source table, how each
field is typed once decoded, what the decoded key column is called and how the decoded table is
laid out. The generic decoder in :mod:`tidemark.operators.decode` is driven entirely by these
specs, so adding a table to the feed is configuration rather than code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Kinds of decoded fields: 'long' and 'int' are JSON numbers, 'text' is kept exactly as sent,
# 'money' is decimal text with two places, 'ts' is ISO-8601 text with Z or an offset.
LONG, INT, TEXT, MONEY, TS = "long", "int", "text", "money", "ts"

# Log position the source database gives every row of its initial snapshot; the table exports
# (customer_accounts, product_catalog) were taken at this position and instant.
SNAPSHOT_VERSION = 80000000000000
SNAPSHOT_TIME = "2026-10-18T00:00:00Z"

# Topic names are '<server>.<schema>.<table>'.
TOPIC_PREFIX = "shop.public."

# Statuses counted as paid in revenue queries.
PAID_STATES = ("paid", "shipped", "delivered")


@dataclass(frozen=True)
class TableSpec:
    """One source table of the change feed."""

    table: str  # source table name, as in the topic
    fields: tuple[tuple[str, str], ...]  # declared image fields (name, kind), 'id' first
    key: str  # name of the decoded key column (the image's 'id')
    target: str  # name of the decoded table
    drop: tuple[str, ...] = ()  # declared fields the decoded table does not keep
    versioned: bool = True  # False: append-only ledger without version or delete flag
    partition_by: str | None = None  # timestamp column whose month partitions the stored table
    extra: tuple[str, ...] = field(default=())  # derived columns added by the decoder

    @property
    def field_names(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.fields)

    @property
    def data_columns(self) -> tuple[str, ...]:
        """Decoded data columns, key first, in table order."""
        cols = [self.key]
        cols += [n for n, _ in self.fields if n != "id" and n not in self.drop]
        cols += list(self.extra)
        return tuple(cols)


CUSTOMERS = TableSpec(
    table="customers",
    fields=(("id", LONG), ("email", TEXT), ("full_name", TEXT), ("country", TEXT),
            ("created_at", TS), ("updated_at", TS)),
    key="id",
    target="dim_customers",
)

PRODUCTS = TableSpec(
    table="products",
    fields=(("id", LONG), ("sku", TEXT), ("name", TEXT), ("category", TEXT), ("price", MONEY),
            ("stock_qty", INT), ("created_at", TS), ("updated_at", TS)),
    key="id",
    target="dim_products",
    drop=("created_at",),
)

ORDERS = TableSpec(
    table="orders",
    fields=(("id", LONG), ("customer_id", LONG), ("status", TEXT), ("total_amount", MONEY),
            ("created_at", TS), ("updated_at", TS)),
    key="order_id",
    target="fact_orders",
    partition_by="created_at",
)

ORDER_ITEMS = TableSpec(
    table="order_items",
    fields=(("id", LONG), ("order_id", LONG), ("product_id", LONG), ("quantity", INT),
            ("unit_price", MONEY)),
    key="order_item_id",
    target="fact_order_items",
    extra=("revenue",),
)

PAYMENTS = TableSpec(
    table="payments",
    fields=(("id", LONG), ("order_id", LONG), ("method", TEXT), ("status", TEXT),
            ("amount", MONEY), ("created_at", TS), ("updated_at", TS)),
    key="payment_id",
    target="fact_payments",
    partition_by="created_at",
)

INVENTORY_EVENTS = TableSpec(
    table="inventory_events",
    fields=(("id", LONG), ("product_id", LONG), ("change_qty", INT), ("reason", TEXT),
            ("created_at", TS)),
    key="event_id",
    target="fact_inventory_events",
    versioned=False,
    partition_by="created_at",
)

SHOP_TABLES: dict[str, TableSpec] = {
    s.table: s for s in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS, INVENTORY_EVENTS)
}

DEFAULT_INCLUDE: tuple[str, ...] = tuple(SHOP_TABLES)

# Every field any shop table declares, in a fixed order; the decoder reads images with this
# union so that one JSON parse serves all tables.
IMAGE_FIELDS: tuple[str, ...] = tuple(
    dict.fromkeys(name for spec in SHOP_TABLES.values() for name in spec.field_names)
)
