"""Test money, date and CSV functions against Python's decimal, datetime and csv modules, using synthetic data."""

import csv
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from tests import made_up
from tillhouse.functions.csv_fields import is_simple_record, split_fields, unescape
from tillhouse.functions.dates import day_name, try_parse_date
from tillhouse.functions.money import (
    divide_to_cents,
    exact,
    finite_or_null,
    multiply_to_cents,
    sale_value_as_double,
    sum_prices,
    sum_sale_values,
)
from tillhouse.ingest.lines import parse_records
from tillhouse.sources.tables import create_local_dataframe

CENT = Decimal("0.01")


def test_sale_value_is_decimal_price_times_quantity(spark):
    rng = random.Random(0)
    prices = [
        0.001,
        0.005,
        1.005,
        2.675,
        0.1 + 0.2,
        0.004999999999,
        1e10 + 0.01,
        9e12,
        1e15,
        123456.785,
    ]
    prices += [
        rng.randrange(1, 10**8) / 10**scale for scale in (2, 3, 5) for _ in range(100)
    ]
    sales_df = create_local_dataframe(
        spark, product(prices, [1, 3, 40, 10**9]), "price double, quantity bigint"
    )
    factors = col("price"), col("quantity")
    decimal_price = exact(col("price"))
    result_df = sales_df.select(
        "*",
        decimal_price,
        multiply_to_cents(decimal_price, col("quantity")),
        sale_value_as_double(*factors),
    )
    for price, quantity, exact_price, value, double_value in result_df.collect():
        assert exact_price == Decimal(repr(price))
        assert value == (Decimal(repr(price)) * quantity).quantize(CENT, ROUND_HALF_UP)
        assert double_value == float(value)


@pytest.mark.parametrize(
    "prices",
    [
        [0.1, 0.2, 9999.99, 10000.0],
        [0.001, 1.005, 0.1 + 0.2],
        [0.01, 2.675, 1e15],
        [9e12] * 20_000,
    ],
    ids=["whole cents", "finer than cents", "mixed", "beyond 64 bits"],
)
def test_monetary_sums_are_exact(spark, prices):
    rows = list(product(prices, [1, 7, 20_000]))
    sales_df = create_local_dataframe(
        spark, rows, "price double, quantity bigint"
    ).repartition(3)
    agg_exprs = sum_sale_values(col("price"), col("quantity")).alias("a"), sum_prices(
        col("price")
    ).alias("b")
    value_sum, price_sum = sales_df.agg(*agg_exprs).first()
    with localcontext(prec=50, rounding=ROUND_HALF_UP):
        assert value_sum == (
            sum(
                (Decimal(repr(price)) * quantity).quantize(CENT)
                for price, quantity in rows
            ),
            0,
        )
        assert price_sum == (sum(Decimal(repr(price)) for price, _ in rows), 0)


@pytest.mark.parametrize(
    "price, quantity",
    [(1e15, 10**9), (9.9e18, 1000), (1e19, 1), (0.5, 2**63 - 1), (1e300, 40)],
)
def test_sums_do_not_overflow_on_extreme_values(spark, price, quantity):
    sales_df = create_local_dataframe(
        spark, [(price, quantity)] * 5000, "price double, quantity bigint"
    )
    mean_price = sum_prices(col("price")).divided_by(F.count("*")).double()
    actual = sales_df.agg(
        sum_sale_values(col("price"), col("quantity")).double(), mean_price
    ).first()
    assert tuple(actual) == pytest.approx((5000 * price * quantity, price), rel=1e-12)


def test_divide_to_cents_rounds_once_half_away_from_zero(spark):
    totals = map(
        Decimal,
        [
            "0.01",
            "0.03",
            "-0.03",
            "0.0099999999999999",
            "0.014999999999999999",
            "1000000000.05",
        ],
    )
    cases_df = create_local_dataframe(
        spark,
        product(totals, [1, 2, 3, 10, 10**12]),
        "total decimal(38,18), count bigint",
    )
    for total, count, quotient in cases_df.select(
        "*", divide_to_cents(col("total"), col("count"))
    ).collect():
        cents = int(abs(Fraction(total)) / count * 100 + Fraction(1, 2))
        assert quotient == (cents * CENT).copy_sign(total)


def test_non_finite_numbers_become_null(spark):
    numbers_df = create_local_dataframe(
        spark,
        zip([made_up.NAN, made_up.INFINITY, -made_up.INFINITY, None, -1.5]),
        "number double",
    )
    assert [
        row[0] for row in numbers_df.select(finite_or_null(col("number"))).collect()
    ] == [None, None, None, None, -1.5]


def test_try_parse_date_accepts_only_valid_iso_dates(spark):
    valid_dates = ["0001-01-01", "1582-10-10", "2024-02-29", "9999-12-31"]
    invalid_dates = [
        None,
        "",
        "2025",
        "0000-01-01",
        "2025-02-29",
        "2025-13-01",
        "2025-1-5",
        "2025-01-5 ",
        "2025-01-05\n",
    ]
    invalid_dates += [
        "+025-01-05",
        "2025-01-05T",
        "2025/01/05",
        "２０２５-01-05",
        "12025-01-05",
    ]
    parsed_df = create_local_dataframe(
        spark, zip(valid_dates + invalid_dates), "text string"
    ).select(try_parse_date("text").alias("day"))
    actual = parsed_df.select(col("day").cast("string"), day_name("day")).collect()
    assert actual == [
        (text, date.fromisoformat(text).strftime("%A")) for text in valid_dates
    ] + [(None, None)] * len(invalid_dates)


def test_split_fields_matches_strict_csv_parsing_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    fields = transform(split_fields(col("line")), unescape)
    field_pattern = '("([^"]|"")*"|[^",]*)'
    for line, actual in (
        create_local_dataframe(spark, zip(lines), "line string")
        .select("line", fields)
        .collect()
    ):
        assert actual == (
            next(csv.reader([line]))
            if re.fullmatch(f"{field_pattern}(,{field_pattern})*", line)
            else None
        ), line


def test_very_long_quoted_field_is_not_truncated(spark):
    text = 'say "hello", ' * 100_000
    line = '1,"' + text.replace('"', '""') + '"'
    fields_df = create_local_dataframe(spark, [(line,)], "line string").select(
        transform(split_fields(col("line")), unescape)
    )
    assert fields_df.first()[0] == ["1", text]


def test_is_simple_record_rejects_malformed_records(spark):
    rng = random.Random(0)
    fields = [
        "",
        "7",
        "7",
        "7",
        "7",
        "9" * 18,
        "9" * 19,
        "1.5",
        "1.",
        ".",
        "x",
        '"7"',
        '"a,b"',
        '"',
        'a"b',
        " ",
    ]
    lines = [
        ",".join(rng.choices(fields, k=rng.choice([6, 7, 7, 7, 8])))
        for _ in range(5000)
    ]
    simple_records_df = create_local_dataframe(
        spark, zip(lines), "line_text string"
    ).filter(is_simple_record(col("line_text")))
    reasons = [row.reason for row in parse_records(simple_records_df).collect()]
    assert len(reasons) > 20
    assert set(reasons) == {None}
