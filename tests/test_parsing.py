"""Line-level CSV parsing rules. Inputs are synthetic, and many are intentionally malformed."""

import csv
import io
import random
from datetime import datetime

import pytest

from starloom.operators.parsing import check_headers, parse_valid_rows, parse_lines
from starloom.sources.schemas import RAW_COLUMNS
from tests.compare import rows
from tests.samples import FIRST, create_lines_df, staged

REJECTED = "rejected"

# Per typed order_items column: (line template, valid inputs with parsed values, invalid inputs).
PARSING_CASES = {
    "order_item_id": (
        "o,{},p,s,,,",
        {
            "7": 7,
            "+7": 7,
            "-007": -7,
            '"7"': 7,
            "2147483647": 2**31 - 1,
            "": None,
            '""': None,
        },
        ["1.0", " 1", "1 ", "x", "+", "2147483648", "1L", "٣"],
    ),
    "price": (
        "o,1,p,s,,{},",
        {"12": 12.0, "-3.50": -3.5, ".5": 0.5, '"1.25"': 1.25, "": None},
        ['"12,50"', "12,50", "$5", "12d", "0x1p3", "1.2.3", "."],
    ),
    "shipping_limit_date": (
        "o,1,p,s,{},,",
        {
            "2020-02-29 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
            "2018-03-11 02:30:00": datetime(2018, 3, 11, 2, 30),
        },
        [
            "2019-02-29 00:00:00",
            "2019-01-01 24:00:00",
            "2019-01-01 00:00:60",
            "2019-01-01",
            "2019-1-1 00:00:00",
            "2019-01-01T00:00:00",
            "2019-01-01 00:00:00.5",
        ],
    ),
}


@pytest.mark.parametrize("column", PARSING_CASES)
def test_parses_valid_values_and_rejects_invalid_rows(spark, column):
    template, valid_cases, invalid_inputs = PARSING_CASES[column]
    expected = valid_cases | dict.fromkeys(invalid_inputs, REJECTED)
    lines = create_lines_df(
        spark, staged("order_items", *map(template.format, expected))
    )
    parsed = parse_lines(lines, "order_items").orderBy("line_no").collect()
    assert [REJECTED if row.reason else row[column] for row in parsed] == list(
        expected.values()
    )


def test_rejected_rows_include_reason(spark):
    lines = create_lines_df(
        spark, staged("payments", "o,1,card", "o,1,c,1,2,3", "o,1,c,x,2", 'o,1,"c')
    )
    assert rows(parse_lines(lines, "payments").select("line_no", "reason")) == [
        (2, "expected 5 fields, found 3"),
        (3, "expected 5 fields, found 6"),
        (4, "payment_installments is not a valid int"),
        (5, "a quoted field does not end with its closing quote"),
    ]


def test_only_first_line_is_header_and_empty_lines_are_skipped(spark):
    header = ",".join(RAW_COLUMNS["sellers"])
    lines = create_lines_df(
        spark, staged("sellers", "", header, ",,,"), staged("reviews", "a,b,c,d")
    )
    assert rows(
        parse_lines(lines, "sellers").select("line_no", "seller_id", "reason")
    ) == [
        (3, "seller_id", None),
        (4, None, None),
    ]


def test_column_pruning_does_not_affect_rejected_rows(spark):
    lines = create_lines_df(
        spark, staged("payments", "good,1,card,1,2", "bad,1,card,1,$2")
    )
    valid_df = parse_valid_rows(lines, "payments")
    assert valid_df.count() == 1
    assert rows(valid_df.select("order_id")) == [("good",)]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_round_trip_preserves_arbitrary_text(spark, quoting):
    rng = random.Random(quoting)
    texts = [
        "".join(rng.choices('",\\ \t;0aé😀', k=rng.randrange(6))) for _ in range(2000)
    ]
    records = [tuple(texts[i : i + 4]) for i in range(0, len(texts), 4)]
    records.append(("long", "007", 'a", ' * 100_000, ""))
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = create_lines_df(spark, staged("sellers", *buffer.getvalue().splitlines()))
    parsed = parse_valid_rows(lines, "sellers").orderBy("line_no").collect()
    assert [row[:4] for row in parsed] == [
        tuple(v or None for v in row) for row in records
    ]


def test_header_check_ignores_case_but_not_whitespace(spark):
    headers = {
        '"SELLER_ID",seller_zip_code_prefix,Seller_City,seller_state': (4, "match"),
        "seller_id, seller_zip_code_prefix,seller_city,seller_state": (4, "renamed"),
        "seller_id,,seller_city,seller_state": (4, "renamed"),
        'seller_id,"zip,city",seller_state': (3, "wrong_count"),
        "": (1, "wrong_count"),
    }
    lines = create_lines_df(
        spark, [(FIRST, header, 1, "sellers", header) for header in headers]
    )
    results = check_headers(lines).collect()
    assert {
        row.file_name: (row.header_fields, row.outcome) for row in results
    } == headers
