"""Declared schemas of the raw input tables.

Column names and status values are Portuguese and part of the input format. Every column is
nullable: the raw layer keeps rows exactly as delivered.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("nome", StringType()),
    ("email", StringType()),
    ("cidade", StringType()),
    ("estado", StringType()),
    ("signup_date", TimestampNTZType()),
    ("is_active", BooleanType()),
)

RAW_PRODUCTS = _schema(
    ("product_id", LongType()),
    ("nome", StringType()),
    ("categoria", StringType()),
    ("preco", DoubleType()),
)

RAW_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("status", StringType()),
    ("total", DoubleType()),
    ("created_at", TimestampNTZType()),
)

RAW_ORDER_ITEMS = _schema(
    ("item_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantidade", LongType()),
    ("preco_unit", DoubleType()),
    ("subtotal", DoubleType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_orders": RAW_ORDERS,
    "raw_order_items": RAW_ORDER_ITEMS,
}

# The key column of each raw table (its first column).
RAW_KEYS: dict[str, str] = {
    "raw_customers": "customer_id",
    "raw_products": "product_id",
    "raw_orders": "order_id",
    "raw_order_items": "item_id",
}

# Order status values as the source system spells them: delivered, cancelled, processing, returned.
DELIVERED = "entregue"
CANCELLED = "cancelado"
PROCESSING = "processando"
RETURNED = "devolvido"
KNOWN_STATUSES = (DELIVERED, CANCELLED, PROCESSING, RETURNED)
