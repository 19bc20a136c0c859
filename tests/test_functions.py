"""Test column expressions against Python reference implementations and on edge cases."""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybook.functions import json_text, parsing, periods, ratios, text, versions


def evaluate_expression(spark, expression, values):
    df = spark.createDataFrame(pa.table({"x": list(values)}))
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def assert_expression_results(spark, expression, expected):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected)))
        == expected
    )


@pytest.mark.parametrize(
    ("period", "first", "last"),
    [
        (periods.yesterday(date(2024, 3, 1)), "2024-02-29", "2024-02-29"),
        (periods.last_n_days(date(2025, 1, 2), 3), "2024-12-30", "2025-01-01"),
        (periods.month_to_date(date(2024, 12, 16)), "2024-12-01", "2024-12-15"),
        (periods.month_to_date(date(2024, 12, 1)), "2024-12-01", "2024-11-30"),
        (periods.calendar_month(date(2024, 4, 30), 2), "2024-02-01", "2024-02-29"),
        (periods.calendar_month(date(2025, 1, 31), 2), "2024-11-01", "2024-11-30"),
        (periods.calendar_month(date(2024, 12, 5)), "2024-12-01", "2024-12-31"),
    ],
)
def test_period_bounds(period, first, last):
    assert (str(period.first), str(period.last)) == (first, last)


def test_business_day_starts_at_local_midnight(spark):
    day = periods.yesterday(date(2024, 12, 16))
    offset = timedelta(hours=5, minutes=30)
    times = ["14 18:29:59.999999", "14 18:30:00", "15 18:29:59.999999", "15 18:30:00"]
    timestamps = [datetime.fromisoformat(f"2024-12-{time}") for time in times]
    df = spark.createDataFrame(pa.table({"at": timestamps}), "at timestamp_ntz")
    in_period = [row[0] for row in df.select(day.holds_time("at", offset)).collect()]
    assert in_period == [False, True, True, False]
    assert day.utc_days(offset) == periods.Period(
        date(2024, 12, 14), date(2024, 12, 15)
    )


def test_percentage_rounding_matches_exact_fractions(spark):
    pairs = [
        (part, total) for total in (0, 3, 8, 40, 160, 200, 800) for part in range(300)
    ]
    df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*pairs)))))
    percent_funcs = (
        ratios.whole_percent,
        ratios.percent_text,
        ratios.two_decimal_percent,
    )

    def compute_expected(part, total):
        if total == 0:
            return None, None, None
        exact = Fraction(100 * part, total)
        half = Fraction(1, 2)
        return (
            round(exact),
            f"{math.floor(exact + half)}%",
            math.floor(exact * 100 + half) / 100,
        )

    rows = df.select(*(func("a", "b") for func in percent_funcs)).collect()
    assert [tuple(row) for row in rows] == [compute_expected(*pair) for pair in pairs]


def test_money_division_rounds_half_even_exactly(spark):
    rng = random.Random(0)
    pairs = [
        (Decimal(rng.randint(-3000, 3000)) / 1000, rng.randint(-4, 4))
        for _ in range(3000)
    ]
    near_ties = ["0.025000000000001", "0.034999999999999", "9999999999.995"]
    pairs += [(Decimal(amount), 1) for amount in near_ties]
    df = spark.createDataFrame(pairs, f"amount {parsing.MONEY_TYPE}, count bigint")
    rows = df.select(ratios.divide_half_even(F.col("amount"), F.col("count"))).collect()
    expected = [
        round(Fraction(amount) * 100 / n) / 100 if n else None for amount, n in pairs
    ]
    assert [row[0] for row in rows] == expected


def test_versions_sort_numerically(spark):
    ascending = [
        "0.0.0",
        "0.0.9999",
        "2.4.1",
        "2.5.2",
        "2.10.0",
        "10.0.0",
        "9999.9999.9999",
    ]
    ranks = evaluate_expression(spark, versions.version_rank, ascending)
    assert ranks == sorted(set(ranks))


def test_malformed_versions_have_null_rank(spark):
    malformed = [
        "",
        "2.5",
        "2.5.2.1",
        " 2.5.1",
        "2.5.2\n",
        "2.05.0",
        "2.5.2-beta",
        "1.10000.0",
        "٢.٥.٢",
    ]
    assert set(
        evaluate_expression(spark, versions.version_rank, [*malformed, None])
    ) == {None}


def test_number_parsing(spark):
    assert_expression_results(
        spark,
        parsing.whole_number,
        {"12": 12, "-3": -3, "1.0": None, " 1": None, "9" * 20: None},
    )
    assert_expression_results(
        spark,
        parsing.plain_decimal,
        {"1200.5": 1200.5, "1e3": None, "1,200": None, "": None},
    )
    assert_expression_results(
        spark, parsing.number, {"1.0E-5": 1e-5, "NaN": None, "1d": None, "n/a": None}
    )
    assert_expression_results(
        spark, parsing.first_digits, {"urn:x:042:7": "042", "urn:other": None}
    )


def test_date_parsing_requires_valid_values_in_exact_format(spark):
    leap_day = date(2024, 2, 29)
    assert_expression_results(
        spark,
        parsing.month_first_date,
        {
            "02/29/2024": leap_day,
            "02/29/2023": None,
            "2/9/2024": None,
            "01/01/0000": None,
        },
    )
    assert_expression_results(
        spark, parsing.iso_date, {"2024-02-29": leap_day, "2024-02": None, "N/A": None}
    )
    assert_expression_results(
        spark,
        parsing.iso_timestamp,
        {
            "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
            "2024-03-10 24:00:00": None,
        },
    )


def test_epoch_millis_parse_as_utc_or_null_when_out_of_range(spark):
    assert_expression_results(
        spark,
        parsing.from_epoch_millis,
        {
            1710037800123: datetime(2024, 3, 10, 2, 30, 0, 123000),
            2**62: None,
            -(2**62): None,
        },
    )


def test_blank_detection_and_ascii_case_insensitive_matching(spark):
    assert_expression_results(
        spark, text.is_blank, {"": True, " \t 　": True, None: True, " x": False}
    )
    assert_expression_results(
        spark,
        lambda role: text.contains_ignoring_case(role, "user"),
        {"the USER": True, "uſer": False, "use": False},
    )


def test_only_one_complete_json_object_is_accepted(spark):
    accepted = ["{}", '{"a": 1, "a": 2}', ' \n{"a": [1, {"b": null}]}\r\n']
    rejected = ["", "[]", "1", "{", "{} x", "{}{}", "{},{}", "{}]"]
    rejected += [
        '{"a":1,"a":2} x',
        '{"a":tru}',
        '{"a":"\t"}',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    assert_expression_results(
        spark,
        lambda body: json_text.parse_json_object(body, "a string").isNotNull(),
        {**dict.fromkeys(accepted, True), **dict.fromkeys([*rejected, None], False)},
    )


def test_json_validation_matches_python_on_fuzzed_input(spark):
    rng = random.Random(0)
    valid_json = '{"a": [1, -2.5e3, {"b": null, "b": true}], "c": "x\\"y", "d": {}}'

    # Fuzz the valid JSON by randomly deleting, inserting or replacing characters.
    def mutate_json():
        body = rng.choice([valid_json, valid_json.replace('"b": null, ', "")])
        start = rng.randrange(len(body) + 1)
        end = start + rng.choice([0, 1, 1, 5, 100])
        return body[:start] + rng.choice(["", *'{}[],:"\\ 0x']) + body[end:]

    def is_json_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    assert_expression_results(
        spark,
        lambda body: json_text.parse_json_object(body, "a array<string>").isNotNull(),
        {body: is_json_object(body) for body in (mutate_json() for _ in range(6000))},
    )


def test_dict_text_allows_mixed_quotes(spark):
    accepted = ["{}", """{'note': "it's 5", "b": 'say "hi"'}""", "{'a': 1, 'a': 2}"]
    rejected = [
        "nan",
        "{'a': None}",
        "{'a': 1} x",
        "{'a': 1},{}",
        "{a: 1}",
        "[{}]",
        "{'a': 01}",
    ]
    assert_expression_results(
        spark,
        json_text.is_dict_text,
        {**dict.fromkeys(accepted, True), **dict.fromkeys([*rejected, None], False)},
    )


def test_dict_parsing_preserves_number_formatting(spark):
    long_note = "1 \\' " * 20_000
    assert_expression_results(
        spark,
        lambda dict_text: json_text.parse_dict_fields(dict_text, "amount string")[
            "amount"
        ],
        {
            "{'amount': 12345678.90}": "12345678.90",
            "{'ok': true, 'amount': -1e3}": "-1e3",
            """{'note': "it's 5", 'amount': '7'}""": "7",
            f"{{'note': '{long_note}', 'amount': 2}}": "2",
        },
    )
