"""Staging layer: drop raw rows with null keys, then select and rename columns for the marts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.sources.definitions import View
from starloom.sources.schemas import key_column

UNKNOWN_CATEGORY = "unknown"


@dataclass(frozen=True)
class StagingRule:
    """A staging transformation shared by batch DataFrames, streams and persistent views."""

    table: str
    columns: tuple[str, ...]
    distinct: bool = False

    @property
    def name(self) -> str:
        """The qualified name of the view in the warehouse."""
        return f"staging.stg_{self.table}"

    def project(self, raw_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Drop null keys and select the staging columns plus ``extra_cols``, keeping duplicates."""
        return raw_df.filter(self._has_key).selectExpr(*self.columns, *extra_cols)

    def apply(self, raw_df: DataFrame) -> DataFrame:
        """Apply the view's logic to ``raw_df``, deduplicating if ``distinct`` is set."""
        return (
            self.project(raw_df).distinct() if self.distinct else self.project(raw_df)
        )

    def view(self) -> View:
        """Return the persistent view definition over the warehouse's raw table."""
        select = "SELECT DISTINCT" if self.distinct else "SELECT"
        columns = ", ".join(self.columns)
        return View(
            f"{select} {columns} FROM {{raw}}.{self.table} WHERE {self._has_key}"
        )

    @property
    def _has_key(self) -> str:
        return f"{key_column(self.table)} IS NOT NULL"


ORDERS = StagingRule(
    "orders",
    (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp AS purchase_ts",
        "order_approved_at AS approved_ts",
        "order_delivered_customer_date AS delivered_ts",
        "order_estimated_delivery_date AS estimated_delivery_ts",
        # Two-argument datediff counts calendar days, not elapsed 24-hour periods.
        "datediff(order_delivered_customer_date, order_purchase_timestamp) AS delivery_days",
    ),
)
ORDER_ITEMS = StagingRule(
    "order_items",
    ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"),
)
CUSTOMERS = StagingRule(
    "customers",
    ("customer_id", "customer_unique_id", "customer_city", "customer_state"),
    distinct=True,
)
PRODUCTS = StagingRule(
    "products",
    (
        "product_id",
        f"coalesce(product_category_name, '{UNKNOWN_CATEGORY}') AS product_category_name",
    ),
    distinct=True,
)
PAYMENTS = StagingRule(
    "payments",
    ("order_id", "payment_type", "payment_installments", "payment_value"),
)
VIEWS = (ORDERS, ORDER_ITEMS, CUSTOMERS, PRODUCTS, PAYMENTS)
