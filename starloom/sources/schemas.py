"""Explicit table schemas. No schema is inferred from data, and all columns are nullable."""

from __future__ import annotations

from collections.abc import Mapping

# The six raw tables, with columns in CSV field order. Zip prefixes are strings to preserve
# leading zeros, and "lenght" matches the spelling in the source system.
RAW_COLUMNS = {
    "orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_approved_at": "timestamp_ntz",
        "order_delivered_carrier_date": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
        "order_estimated_delivery_date": "timestamp_ntz",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp_ntz",
        "price": "double",
        "freight_value": "double",
    },
    "customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "double",
        "product_description_lenght": "double",
        "product_photos_qty": "double",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    "payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "double",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
}
RAW_TABLES = tuple(RAW_COLUMNS)

# Lineage of a loaded row. Ordered by these columns, the latest version sorts last.
LINEAGE_COLUMNS = {
    "staged_at": "timestamp_ntz",
    "file_name": "string",
    "line_no": "bigint",
}

# Schema of one line of a staged CSV file.
LINE_COLUMNS = {**LINEAGE_COLUMNS, "target_table": "string", "line_text": "string"}


def ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def key_column(table: str) -> str:
    """Return the key column of a raw table, which is always its first column."""
    return next(iter(RAW_COLUMNS[table]))
