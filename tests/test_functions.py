"""Edge-case tests for parsing, masking and money arithmetic. All input strings are synthetic."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product as combinations
from random import Random

from pyspark.sql.functions import col, when

from tallyhouse.functions import money
from tallyhouse.functions.masking import (
    mask_email,
    mask_text,
    register_masking_functions,
)
from tallyhouse.functions.parsing import (
    is_number,
    needs_rounding,
    parse_money,
    parse_time,
)
from tallyhouse.functions.times import micros_between, timestamp_literal
from tests.compare import assert_same_rows
from tests.row_by_row import product
from tests.tables import make_df

VALID_TIMES = {
    "03-07-2019 12:30:05": "2019-07-03 12:30:05",
    "3-7-2019 0:0:0": "2019-07-03",
    "  01-01-9999 ": "9999-01-01",
    "2019-7-3 1:2:3": "2019-07-03 01:02:03",
    "29-02-2020": "2020-02-29",
    "1-1-0001": "0001-01-01",
    "10-10-1582": "1582-10-10",
    "04-11-2018 00:30:00": "2018-11-04 00:30:00",
    "3-7-2019 1:2:3.499999": "2019-07-03 01:02:03",
    "31-12-2019 23:59:59.5": "2020-01-01",
    "31-12-9999 23:59:59.4": "9999-12-31 23:59:59",
}
INVALID_TIMES = [
    *("", " ", "29-02-2019", "07-23-2019", "0-1-2019", "1-1-0000"),
    *("1-1-19", "003-07-2019", "12019-07-03", "03/07/2019"),
    *(
        "3-7-2019 24:00:00",
        "3-7-2019 1:60:00",
        "3-7-2019 1:1:60",
        "3-7-2019 1:1",
        "3-7-2019  1:1:1",
        "3-7-2019 1:1:1.",
    ),
    *(
        "3-7-2019 1:1:1.1234567",
        "2019-07-03T01:01:01",
        "2019-07-03 01:01:01Z",
        "3-7-2019\n",
        "\t3-7-2019",
        "٣-7-2019",
    ),
    "31-12-9999 23:59:59.5",
]
MASKS = {
    None: None,
    "": "",
    "a": "*",
    "abcd": "****",
    "abcde": "ab*de",
    " A  b ": " A**b ",
    "𝒜𝒞𝒟𝒢𝒥𝒦": "𝒜𝒞**𝒥𝒦",
}
EMAIL_MASKS = {
    None: None,
    "": "",
    "@x.test": "@x.test",
    "abcd@x.test": "****@x.test",
    "Abcdef@x@y.test": "Ab**ef@x@y.test",
    "nobody.test": "no*******st",
}


def test_parse_time_handles_valid_and_invalid_input(spark):
    expected = [
        (text, datetime.fromisoformat(iso_time))
        for text, iso_time in VALID_TIMES.items()
    ]
    expected += [(text, None) for text in (None, *INVALID_TIMES)]
    df = make_df(spark, "text string", [row[:1] for row in expected])
    assert_same_rows(df.select("text", parse_time(col("text"))), expected)


def test_durations_ignore_daylight_saving(spark):
    duration = micros_between(
        timestamp_literal("2018-11-03 23:00:00"),
        timestamp_literal("2018-11-04 01:00:00.000001"),
    )
    assert spark.range(1).select(duration).first()[0] == 7_200_000_001


def test_number_parsing_matches_python_decimal(spark):
    mantissas = [
        "",
        ".",
        "0",
        "0.000",
        ".5",
        "3.",
        "007",
        "1.2.3",
        "1,5",
        "1 0",
        "NaN",
        "Infinity",
        "1d",
        "0x1",
        "١",
    ]
    mantissas += [
        "999.9999999999994",
        "999.9999999999995",
        "0.0000000000005",
        "0.00000000000049",
        "1.5" + "0" * 60,
    ]
    mantissas += [
        "0.0123456789014" + "9" * 50,
        "7" * 50,
        "0" * 50 + "1",
        "0." + "0" * 49 + "25",
        "1" + "0" * 50,
    ]
    exponents = ["", "e0", "E+2", "e3", "e-04", "e-12", "e-13", "e29", "e50", "e-50"]
    exponents += ["e-0000000000002", "e-9999", "e", "\n"]
    inputs = [
        "".join(parts)
        for parts in combinations(
            ["", "-", " +", "--"], mantissas, exponents, ["", " "]
        )
    ]

    def build_expected_row(text):
        if not re.fullmatch(
            r" *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *", text, re.ASCII
        ):
            return text, False, None, None
        rounded = Context(prec=200, rounding=ROUND_HALF_UP).quantize(
            Decimal(text), Decimal("1e-12")
        )
        return (
            (text, True, rounded, rounded != Decimal(text))
            if abs(rounded) < 1000
            else (text, True, None, None)
        )

    text = col("text")
    is_rounded = when(parse_money(text).isNotNull(), needs_rounding(text))
    parsed_df = make_df(spark, "text string", zip(inputs)).select(
        text, is_number(text), parse_money(text), is_rounded
    )
    assert_same_rows(parsed_df, map(build_expected_row, inputs))


def test_extreme_exponents_are_not_expanded(spark):
    expected = [
        ("1e-999999999", 0),
        ("1e-" + "9" * 400, 0),
        ("0e" + "9" * 30, 0),
        ("1e999999999", None),
    ]
    df = make_df(spark, "text string", [row[:1] for row in expected])
    assert_same_rows(df.select("text", parse_money(col("text"))), expected)


def test_masking_in_python_and_sql(spark):
    register_masking_functions(spark)
    for mask_fn, expected in ((mask_text, MASKS), (mask_email, EMAIL_MASKS)):
        df = make_df(spark, "text string", zip(expected))
        assert_same_rows(df.select("text", mask_fn("text")), expected.items())
        assert_same_rows(
            spark.sql(f"SELECT text, {mask_fn.__name__}(text) FROM {{t}}", t=df),
            expected.items(),
        )


def test_order_amounts_match_exact_decimal_arithmetic(spark):
    rng = Random(1)
    amounts = [
        Decimal(text)
        for text in ("999.999999999999", "0.000000000001", "0.5", "0.499999999999")
    ]
    amounts += [Decimal(rng.randrange(10**15)).scaleb(-12) for _ in range(12)]
    orders = list(
        combinations(
            ["BUY", "SELL"], amounts, amounts, [0.0, 0.145, 0.00005, 0.03755, 99.9999]
        )
    )

    def compute_expected_funds(side, amount, price, fee_rate):
        factor = (
            1 + Decimal(repr(fee_rate)).quantize(Decimal("1e-4"), ROUND_HALF_UP) / 100
        )
        paid, received = (price, 1) if side == "BUY" else (1, price)
        return (
            product(amount, factor, paid),
            product(product(amount, factor), paid),
            product(amount, received),
        )

    schema = "order_type_code string, order_amt decimal(15,12), price_rate decimal(15,12), fee_rate double"
    orders_df = make_df(spark, schema, orders)
    is_buy = col("order_type_code") == "BUY"
    actual_df = orders_df.withColumn("fee_share", money.fee_share("fee_rate")).select(
        *orders_df.columns,
        money.required_funds(),
        money.released_funds(is_buy),
        money.credited_funds(is_buy),
    )
    assert_same_rows(
        actual_df, [(*order, *compute_expected_funds(*order)) for order in orders]
    )


def test_multiply_by_price_preserves_precision_for_large_amounts(spark):
    amounts = [
        Decimal(text)
        for text in (
            "9876543210.987654321098",
            "-9876543210.500000000001",
            "0.5",
            "-0.5",
        )
    ]
    pairs = list(
        combinations(amounts, [Decimal("999.999999999999"), Decimal("0.000000000007")])
    )
    df = make_df(spark, "amount decimal(38,12), price decimal(15,12)", pairs)
    expected = [
        (amount, price, Context(prec=60).multiply(amount, price))
        for amount, price in pairs
    ]
    assert_same_rows(
        df.select("*", money.multiply_by_price("amount", "price")), expected
    )
