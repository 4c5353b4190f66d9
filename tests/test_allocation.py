"""Tests for allocating payments to products, with hand-computed expected values."""

from starloom.plans.allocation import FACT_PAYMENTS, rebuild_fact_payments
from tests.compare import rows
from tests.samples import JULY, load_raw_tables, item, order, payment


def test_allocations_are_proportional_to_charges_and_sum_to_payments(warehouse):
    items = [
        item("mixed", "p1", price=25.0, freight=5.0),
        item("mixed", None, price=-4.0, freight=10.0),
        *[item("free", "p1", price=None, freight=0.0)] * 3,
        item("free", "p2", price=0.0, freight=-1.0),
        item("unpaid"),
    ]
    payments = [
        *[payment("mixed", 40.0)] * 2,
        payment("mixed", None, kind=None),
        payment("free", 8.0),
        payment("bare", 7.0),
        payment(None),
    ]
    orders = [
        order("mixed", "c2"),
        order("mixed", "c1", bought=JULY),
        order("mixed", None),
    ]
    load_raw_tables(warehouse, orders=orders, order_items=items, payments=payments)
    rebuild_fact_payments(warehouse)
    allocations_df = warehouse.table(FACT_PAYMENTS).selectExpr(
        "order_id",
        "payment_type",
        "product_id",
        "customer_id",
        "month(order_date)",
        "paid",
    )
    assert rows(allocations_df) == [
        ("bare", "card", None, None, None, 7.0),
        ("free", "card", "p1", None, None, 6.0),
        ("free", "card", "p2", None, None, 2.0),
        ("mixed", None, None, "c1", 6, 0.0),
        ("mixed", None, "p1", "c1", 6, 0.0),
        ("mixed", "card", None, "c1", 6, 20.0),
        ("mixed", "card", "p1", "c1", 6, 60.0),
    ]
