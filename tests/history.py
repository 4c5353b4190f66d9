"""Seed a warehouse with a large history, to test that small incremental updates stay cheap."""

from starloom.sources.warehouse import Warehouse
from tests.samples import customer, load_raw_tables, item, order, product

HISTORY_ORDERS = 3000


def populate_history(warehouse: Warehouse, items_each: int = 1) -> None:
    """Load orders 'o0', 'o1', ..., each with its own customer and product. Only 'o0' is in June."""
    indices = range(HISTORY_ORDERS)
    older_orders = [
        order(f"o{i}", f"c{i}", bought="2017-01-10 12:00:00") for i in indices[1:]
    ]
    load_raw_tables(
        warehouse,
        orders=[order("o0", "c0"), *older_orders],
        order_items=[
            item(f"o{i}", f"p{i}") for i in indices for _ in range(items_each)
        ],
        customers=[customer(f"c{i}") for i in indices],
        products=[product(f"p{i}") for i in indices],
    )
