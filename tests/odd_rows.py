"""Synthetic, deliberately dirty rows covering every data quality issue the source may have."""

from starloom.sources.schemas import RAW_COLUMNS
from tests.samples import (
    FIRST,
    JULY,
    SECOND,
    THIRD,
    customer,
    item,
    order,
    payment,
    product,
    seller,
    staged,
)

_ROWS = {
    "orders": [
        order("night", bought="2017-06-30 23:59:59", delivered="2017-07-01 00:00:01"),
        order(
            "clock-change", bought="2018-03-11 01:30:00", approved="2018-03-11 02:30:00"
        ),
        order(
            "backwards", delivered="2017-06-01 00:00:00", promised="2017-05-01 00:00:00"
        ),
        order("undated", bought=None, status="delivered", promised=JULY),
        order("ancient", bought="1969-12-31 23:00:00", promised="1970-01-05 00:00:00"),
        order("eve", bought="2015-12-31 23:59:59"),
        order("last-day", bought="2021-06-22 23:59:59"),
        order("beyond", bought="2021-06-23 00:00:00"),
        *[order("twice", "two-homes")] * 2,
        order("scattered", "c1", status="canceled"),
        order("scattered", "two-homes", bought=JULY, delivered="2017-07-20 08:00:00"),
        order("scattered", None, bought=None, status=None),
        order("stranger", "nobody"),
        order("shouted", "C1 "),
        order("no-items"),
        order("", ""),
        order(None),
    ],
    "order_items": [
        *(
            item(name)
            for name in (
                "night",
                "clock-change",
                "ancient",
                "eve",
                "last-day",
                "beyond",
            )
        ),
        item("backwards", price=-0.125, freight=0.375),
        item("undated", None, None, None, None, None),
        *[item("twice", "two-kinds", position=None)] * 2,
        item("scattered", "p1"),
        item("scattered", "blank", position=2),
        item("scattered", "unlisted", position=3, seller="unlisted"),
        item("stranger", "no-kind", price=0.0),
        item("shouted", " P1", seller="S1"),
        item("no-order"),
        item("", "", seller=""),
        item(None),
    ],
    "customers": [
        customer("c1"),
        customer("c1", zip_prefix="99999"),
        customer("two-homes", "a2", "Birch", "BB"),
        customer("two-homes", "a1", "birch ", "BB"),
        customer("two-homes", None, None, None),
        customer("a1", "c1", "Café"),
        customer("no-account", None, "Café"),
        customer("", "", "", ""),
        customer(None, "a2"),
    ],
    "products": [
        product("p1"),
        product("p1", measure=0.0),
        product("two-kinds", "toys"),
        product("two-kinds", "TOYS"),
        product("no-kind", None, None),
        product("no-kind", "unknown", -1.0),
        product("blank", ""),
        product(None),
    ],
    "payments": [
        *[payment("night", 5.5)] * 2,
        payment("undated", None, None, None),
        payment("ancient", 0.0, " CARD", 0),
        payment("no-order-either"),
        payment(None),
    ],
    "sellers": [seller("s1"), seller("s1", "BB"), seller("s1", None), seller(None)],
}

EDGE_CASE_ROWS = {
    table: [*rows, (None,) * len(RAW_COLUMNS[table])] for table, rows in _ROWS.items()
}

EDGE_CASE_LINES = [
    *staged(
        "orders",
        order("twice", bought=JULY),
        order("no-order"),
        order(None),
        "",
        "cut,short",
    ),
    *staged(
        "orders",
        order("twice", None, None, None),
        order("late"),
        order("late"),
        at=SECOND,
    ),
    *staged(
        "orders",
        order("late", status="shipped"),
        at=SECOND,
        name="zé 100% +new=yes.csv",
    ),
    *staged("orders", order("night", bought="2017-02-30 00:00:00"), at=THIRD),
    *staged(
        "order_items", item("late", "new"), item("twice", position=None), item("night")
    ),
    *staged(
        "order_items", item("late", "new", 7.5), item("eve", position="1.0"), at=THIRD
    ),
    *staged(
        "customers", customer("c1"), customer("two-homes", city='"The", Pines'), ",,,,"
    ),
    *staged(
        "customers",
        customer("new"),
        customer("no-account", None),
        "a;b;c;d;e",
        at=SECOND,
    ),
    *staged(
        "products", product("p1", "games"), product("p1", "books"), product("new", None)
    ),
    *staged(
        "products", product("p1", "books"), product("new", "toys", "12 cm"), at=SECOND
    ),
    *staged("products", product("p1", "toys"), at=THIRD),
    *staged("payments"),
    *staged("sellers", seller("s2", city="São Brum"), "s3,1,x,AA,extra", " "),
    *staged("reviews", "not,a,raw,table"),
    (FIRST, "blank_header.csv", 1, "sellers", ""),
    (FIRST, "no_header.csv", 2, "sellers", "s4,01234,Alder,AA"),
]
