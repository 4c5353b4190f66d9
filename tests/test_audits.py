"""Tests for audits and reports on small synthetic inputs, with hand-computed expected results."""

import unicodedata
from datetime import date, datetime, timedelta

import pytest

from starloom.operators.history import build_product_history
from starloom.operators.marts import CALENDAR_END, DIM_DATE
from starloom.operators.star import StarSchema
from starloom.plans import build
from starloom.quality import arrivals, prices, spellings
from starloom.reports import fulfilment, restatement
from tests.compare import rows
from tests.samples import (
    JULY,
    SECOND,
    customer,
    load_raw_tables,
    item,
    create_lines_df,
    order,
    product,
    seller,
    staged,
    create_star_schema,
)


def test_flags_per_product_outliers_and_non_positive_prices(spark):
    prices_by_product = {
        "common": [10.0, 10.0, 10.0, 100.0],
        "fair": [10.0, 40.0, None],
        "rare": [0.0],
    }
    prices_by_product |= {"single": [7.0], None: [-1.0, 5.0]}
    items = [
        item("o1", product_id, price)
        for product_id, values in prices_by_product.items()
        for price in values
    ]
    outliers_df = prices.price_outlier_check(
        create_star_schema(spark, order_items=items)
    )
    assert rows(outliers_df.select("product_id", "price", "usual_price")) == [
        (None, -1.0, None),
        ("common", 100.0, pytest.approx(10.0)),
        ("rare", 0.0, None),
    ]


def test_reports_all_non_positive_prices(spark, data_root):
    star = StarSchema.from_folder(spark, str(data_root / "sf0.1"))
    price_filter = "price <= 0"
    expected = (
        star.raw("order_items")
        .filter(f"order_id IS NOT NULL AND {price_filter}")
        .count()
    )
    assert prices.price_outlier_check(star).filter(price_filter).count() == expected > 0


def test_label_matching_ignores_case_whitespace_and_unicode_form_but_not_accents(spark):
    canonical = "São Roque"
    variants = [
        unicodedata.normalize("NFD", canonical),
        canonical.upper(),
        "\tSão\xa0Roque ",
    ]
    cities = [canonical, canonical, *variants, "Sao Roque"]
    star = create_star_schema(
        spark, customers=[customer("c1", city=city) for city in cities]
    )
    expected = [
        ("customer_city", variant, canonical, 1) for variant in sorted(variants)
    ]
    assert rows(spellings.label_variants(star)) == expected


def test_orphan_key_repair_requires_unique_match(spark):
    star = create_star_schema(
        spark,
        orders=[order("o1")],
        order_items=[
            item("o1", " P1\t", 3.0),
            item("o1", " P1\t", 4.0),
            item("o1", "aB"),
        ],
        customers=[customer("c1")],
        products=[product("p1"), product("p1", "books"), product("ab"), product("AB")],
        sellers=[seller("s1")],
    )
    assert rows(spellings.orphan_key_repairs(star)) == [
        ("product", " P1\t", "p1", 2, 7.0)
    ]


def test_volume_check_flags_missing_and_doubled_days_and_skips_future_dates(spark):
    days = [date(2016, 1, 1) + timedelta(days=offset) for offset in range(70)]
    volumes = dict.fromkeys(days, 40) | {days[60]: 0, days[65]: 80}
    orders = [
        order("o", bought=f"{day} 10:00:00")
        for day in days
        for _ in range(volumes[day])
    ]
    result_df = arrivals.daily_volume_check(
        create_star_schema(spark, orders=orders), as_of=days[-1]
    )
    outcomes = dict(result_df.select("date_day", "outcome").collect())
    expected = dict.fromkeys(days, "normal") | dict.fromkeys(days[:7], "no_history")
    expected |= {days[60]: "low", days[65]: "high"}
    assert {day: outcomes.pop(day) for day in days} == expected
    assert set(outcomes.values()) == {"not_due"}


def test_late_arrivals_are_profiled_by_delivery_and_order_month(spark):
    late_order = order("late", bought="2019-07-31 23:00:00")
    first_file = staged("orders", late_order, late_order, order("known"))
    second_file = staged("orders", late_order, at=SECOND)
    star = create_star_schema(spark, orders=[order("known")])
    lines_df = create_lines_df(spark, first_file, second_file)
    assert rows(arrivals.profile_late_arrivals(star, lines_df)) == [
        (datetime(2019, 8, 15, 3), date(2017, 6, 1), 0, 1, 796),
        (datetime(2019, 8, 15, 3), date(2019, 7, 1), 1, 0, 15),
        (datetime(2019, 9, 15, 3), date(2019, 7, 1), 0, 1, 46),
    ]


def test_funnel_counts_milestones_and_averages_hours_between_them(spark):
    milestones = {"approved": "2017-06-10 14:00:00", "shipped": "2017-06-11 14:00:00"}
    orders = [
        order("done", **milestones, delivered="2017-06-13 14:00:00"),
        order("waiting", approved="2017-06-10 18:00:00"),
        order("new"),
    ]
    funnel_df = fulfilment.fulfilment_funnel(create_star_schema(spark, orders=orders))
    assert rows(funnel_df) == [(date(2017, 6, 1), 3, 2, 4.0, 1, 24.0, 1, 48.0)]


def test_revenue_is_attributed_to_category_as_of_sale_date(spark):
    star = create_star_schema(
        spark,
        orders=[
            order("before", bought=JULY),
            order("after", bought="2019-08-15 01:00:00"),
        ],
        order_items=[
            item("before", price=1.0),
            item("after", price=2.0),
            item("after", "none"),
        ],
        products=[product("p1", "toys")],
    )
    updated_star = star.after_loading(
        create_lines_df(spark, staged("products", product("p1", "books")))
    )
    history_df = build_product_history(updated_star.raw("products"))
    assert rows(restatement.category_revenue_as_sold(star.fact, history_df)) == [
        (None, None, 1, 10.0),
        ("books", "books", 1, 2.0),
        ("toys", "books", 1, 1.0),
    ]


def test_dim_date_extends_to_earliest_order_date(warehouse):
    load_raw_tables(
        warehouse,
        orders=[order("old", bought="2015-12-30 23:59:59"), order("none", bought=None)],
    )
    build.cover_order_dates(warehouse)
    days = rows(warehouse.table(DIM_DATE))
    assert (len(days), days[-1][0]) == (2002, CALENDAR_END)
    assert days[0] == (date(2015, 12, 30), 2015, 12, 30, "Wed", "Dec", 4)
