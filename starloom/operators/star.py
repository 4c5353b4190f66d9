"""Star schema used by reports, either computed on the fly from raw tables or read from marts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import marts, staging
from starloom.operators.frames import union_all
from starloom.operators.joins import skew_join
from starloom.operators.parsing import parse_valid_rows
from starloom.sources.exports import read_raw
from starloom.sources.schemas import RAW_COLUMNS, key_column
from starloom.sources.warehouse import Warehouse


class StarSchema:
    """Fact and dimension tables derived from raw tables, exposed as lazy DataFrames.

    A dimension may have several rows per id. The ``with_*`` methods join on the minimum non-null
    value per id instead, avoiding fan-out in reports that must count each fact exactly once.
    """

    def __init__(
        self, spark: SparkSession, raw_reader: Callable[[str], DataFrame]
    ) -> None:
        """``raw_reader`` takes a table name, such as 'orders', and returns that raw table."""
        self.spark = spark
        self.raw = cache(raw_reader)

    @staticmethod
    def from_folder(spark: SparkSession, data_dir: str) -> StarSchema:
        """Create a star schema from the raw tables in ``data_dir``."""
        return StarSchema(spark, partial(read_raw, spark, data_dir))

    @staticmethod
    def from_raw(warehouse: Warehouse) -> StarSchema:
        """Create the star schema that a refresh would build from the warehouse's raw tables."""
        return StarSchema(warehouse.spark, partial(_read_raw_snapshot, warehouse))

    def after_loading(self, lines: DataFrame) -> StarSchema:
        """Return a star schema with staged lines appended. Only the new raw rows have lineage."""

        def read_with_staged_rows(table: str) -> DataFrame:
            return union_all([self.raw(table), parse_valid_rows(lines, table)])

        return StarSchema(self.spark, read_with_staged_rows)

    @cached_property
    def fact(self) -> DataFrame:
        """The order fact table, with one row per unit sold."""
        return marts.fact_from_raw(self.raw("orders"), self.raw("order_items"))

    @cached_property
    def order_sales(self) -> DataFrame:
        """Facts without product and seller, where each row represents ``item_count`` fact rows."""
        return marts.order_sales(
            self.staged(staging.ORDERS), self.staged(staging.ORDER_ITEMS)
        )

    @cached_property
    def dim_customer(self) -> DataFrame:
        """The customer dimension: distinct customer rows."""
        return self.staged(staging.CUSTOMERS)

    @cached_property
    def dim_product(self) -> DataFrame:
        """The product dimension: distinct (product, category) pairs."""
        return self.staged(staging.PRODUCTS)

    @cached_property
    def calendar_span(self) -> tuple[date, date]:
        """The first and last dates of the date dimension."""
        return marts.CALENDAR_START, marts.CALENDAR_END

    @cached_property
    def dim_date(self) -> DataFrame:
        """The date dimension. At one row per day, it is safe for an unpartitioned window."""
        return marts.dim_date(self.spark, *self.calendar_span)

    def staged(self, rule: staging.StagingRule) -> DataFrame:
        """Apply a staging rule to its raw table."""
        return rule.apply(self.raw(rule.table))

    def with_customer_state(self, df: DataFrame) -> DataFrame:
        """Add ``customer_state``, which is null for unknown customers."""
        states = self.one_per_id("customers", "customer_state")
        return skew_join(df, states, "customer_id", "left")

    def with_seller_state(self, df: DataFrame) -> DataFrame:
        """Add ``seller_state``, which is null for unknown sellers."""
        states = self.one_per_id("sellers", "seller_state")
        return skew_join(df, states, "seller_id", "left")

    def with_category(self, df: DataFrame) -> DataFrame:
        """Add ``product_category_name``: 'unknown' if uncategorized, null if no product matches."""
        categories = self.one_per_id("products", "product_category_name")
        categories = categories.fillna(
            {"product_category_name": staging.UNKNOWN_CATEGORY}
        )
        return skew_join(df, categories, "product_id", "left")

    def with_buyer(self, df: DataFrame) -> DataFrame:
        """Add the buyer's account, ``customer_unique_id``, and drop the rows that have none."""
        buyers = self.one_per_id("customers", "customer_unique_id")
        return skew_join(
            df, buyers.filter("customer_unique_id IS NOT NULL"), "customer_id"
        )

    def one_per_id(self, table: str, *columns: str) -> DataFrame:
        """Deduplicate a raw table by id, taking the minimum non-null value of each column."""
        key = key_column(table)
        min_exprs = [F.min(column).alias(column) for column in columns]
        return self.raw(table).filter(f"{key} IS NOT NULL").groupBy(key).agg(*min_exprs)


class StoredStarSchema(StarSchema):
    """A snapshot of the warehouse's marts, unaffected by later refreshes."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, partial(_read_raw_snapshot, warehouse))
        self.fact = warehouse.snapshot(marts.FACT)
        self.order_sales = self.fact.selectExpr("*", "1L AS item_count")
        self.dim_customer = staging.CUSTOMERS.project(
            warehouse.snapshot(marts.DIM_CUSTOMER)
        )
        self.dim_product = warehouse.snapshot(marts.DIM_PRODUCT)
        self._warehouse = warehouse

    @cached_property
    def calendar_span(self) -> tuple[date, date]:
        """The first and last dates of the stored date dimension, or the defaults if absent."""
        if not self._warehouse.definition(marts.DIM_DATE):
            return super().calendar_span
        dim_date = self._warehouse.snapshot(marts.DIM_DATE)
        return tuple(dim_date.agg(F.min("date_day"), F.max("date_day")).first())


def _read_raw_snapshot(warehouse: Warehouse, table: str) -> DataFrame:
    return warehouse.snapshot(f"raw.{table}").selectExpr(*RAW_COLUMNS[table])


# DuckDB equivalent of the star schema, as a WITH clause prepended to the reports' test queries.
# ``described`` is the fact table joined to dimension attributes deduplicated by id.

STAR_SQL = f"""
WITH facts AS ({marts.FACT_ORDERS_SQL}),
dim_customer AS ({marts.DIM_CUSTOMER_SQL}),
dim_product AS ({marts.DIM_PRODUCT_SQL}),
calendar AS ({marts.CALENDAR_SQL}),
one_customer AS (
    SELECT customer_id, min(customer_state) AS customer_state,
           min(customer_unique_id) AS customer_unique_id
    FROM raw_customers GROUP BY 1),
one_product AS (
    SELECT product_id, ifnull(min(product_category_name), 'unknown') AS product_category_name
    FROM raw_products GROUP BY 1),
one_seller AS (SELECT seller_id, min(seller_state) AS seller_state FROM raw_sellers GROUP BY 1),
described AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month_start
    FROM facts LEFT JOIN one_customer USING (customer_id) LEFT JOIN one_product USING (product_id))
"""
