"""Tests for column expressions against known expected values."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from estate_analytics.functions import dates, people, words
from estate_analytics.functions.money import annuity_payment
from estate_analytics.functions.numeric import round_to_hundredths
from estate_analytics.functions.parsing import parse_value
from estate_analytics.sources.schemas import DATE, DOUBLE, LOCAL_TIME, LONG


@pytest.fixture
def apply(spark):
    """Return a helper that maps each input (a scalar or tuple) to an expression's result."""

    def evaluate(expression, schema, inputs):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        results = spark.createDataFrame(rows, schema).select(expression).collect()
        return {value: result for value, (result,) in zip(inputs, results)}

    return evaluate


def test_amount_in_words(apply):
    expected = {
        0.0: "ноль рублей",
        -0.4: "ноль рублей",
        2.5: "два рубля",
        111.0: "сто одиннадцать рублей",
        12_021.0: "двенадцать тысяч двадцать один рубль",
        22_000.0: "двадцать две тысячи рублей",
        1_001_000.0: "один миллион одна тысяча рублей",
        2_000_000_004.0: "два миллиарда четыре рубля",
        **dict.fromkeys([-1.0, 2_147_483_647.5, float("inf"), None]),
    }
    expression = words.amount_in_words(words.round_to_roubles(F.col("cost")))
    assert apply(expression, "cost double", expected) == expected


def test_amount_in_legacy_words(apply):
    expected = {
        0: "рублей",
        11_000: "одиннадцать тысяча рублей",
        1_305_001: "один  миллион триста пять тысяч один рубль",
        2_002_000: "два  миллион а два тысячи рублей",
        2_000_000_000: "два тысячи  миллион ов рублей",
    }
    assert (
        apply(words.amount_in_legacy_words(F.col("n")), "n long", expected) == expected
    )


def test_whole_months_and_age_at_month_end(apply):
    expected = {
        (date(2023, 1, 31), date(2023, 2, 28)): (0, 28),
        (date(2023, 1, 31), date(2023, 3, 1)): (1, 31),
        (date(2023, 1, 10), date(2023, 4, 10)): (3, 90),
        (date(2020, 2, 29), date(2021, 2, 28)): (11, 358),
        (date(2023, 6, 9), date(2023, 1, 10)): (-4, -150),
        (date(2023, 6, 9), None): (None, None),
    }
    bounds = (F.col("start"), F.col("end"))
    expression = F.struct(
        dates.whole_months_between(*bounds), dates.calendar_age_days(*bounds)
    )
    assert apply(expression, "start date, end date", expected) == expected


def test_local_times_ignore_dst_gap(apply, settings):
    settings({"spark.sql.session.timeZone": "Europe/Berlin"})
    expected = {
        datetime(2023, 3, 26, 2, 30, 0, 7): (
            9_000_000_007,
            "02:30:00",
            date(2023, 3, 20),
        ),
        datetime(1969, 12, 29, 23, 59, 59, 999_999): (
            86_399_999_999,
            "23:59:59",
            date(1969, 12, 29),
        ),
    }
    ts = F.col("ts")
    expression = F.struct(
        dates.micros_since_midnight(ts),
        dates.format_time_of_day(ts),
        dates.week_start(ts),
    )
    assert apply(expression, "ts timestamp_ntz", expected) == expected


def test_rounding_to_hundredths_matches_decimal_arithmetic(apply):
    rng = random.Random(2)
    near_ties = [
        rng.randrange(-(10**9), 10**9) / 200 + rng.choice([0, 1e-11, -1e-11, -2e-9])
        for _ in range(3000)
    ]
    values = [
        0.625,
        1.005,
        -0.001,
        7e15,
        *near_ties,
        *[rng.uniform(-1e6, 1e6) for _ in range(3000)],
    ]

    def round_with_decimal(value):
        normalized = Decimal(str(value)).quantize(Decimal("1e-9"), ROUND_HALF_UP)
        return float(normalized.quantize(Decimal("0.01"), ROUND_HALF_UP))

    assert apply(round_to_hundredths(F.col("x")), "x double", values) == {
        value: round_with_decimal(value) for value in values
    }


def test_annuity_repays_the_loan(apply):
    for percent in (0, 4):
        payment = apply(annuity_payment(F.col("x"), percent, 12), "x double", [1e6])[
            1e6
        ]
        balance = 1e6
        for _ in range(12):
            balance = balance * (1 + percent / 1200) - payment
        assert balance == pytest.approx(0, abs=1e-4)


def test_name_validation_and_initials(apply):
    # The names are synthetic.
    expected = {
        ("Ёлкина", "Ия", "Львовна"): (True, "Ёлкина И. Л."),
        ("Ёлкина", "Ия Львовна", None): (True, "Ёлкина И."),
        ("Ёлкина", "Ия", "Львовна\n"): (False, "Ёлкина И. Л."),
        (None, "", "львовна"): (False, ". л."),
        (None, None, None): (False, ""),
    }
    expression = F.struct(people.name_is_valid(), people.name_with_initials())
    assert (
        apply(expression, "s_name string, f_name string, t_name string", expected)
        == expected
    )


def test_phone_formatting_is_idempotent(apply):
    # The phone numbers are synthetic.
    expected = {
        "70001112233999": "+7 (000) 111 22 33 ",
        "700": "+7 (00)    ",
        None: "+ ()    ",
    }
    formatted_twice = people.format_phone_idempotent(
        people.format_phone(F.col("contacts"))
    )
    assert apply(formatted_twice, "contacts string", expected) == expected


# The unparseable inputs are intentionally malformed.
@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (LONG, {"-007": -7}, [" 1", "+1", "1.0", "1\n", "9" * 19]),
        (DOUBLE, {"12.50": 12.5}, ["12,5", "1e3", "1.", "NaN"]),
        (
            DATE,
            dict.fromkeys(["7.3.2019", "2019-03-07"], date(2019, 3, 7)),
            ["29.2.2019", "2019"],
        ),
        (
            LOCAL_TIME,
            {"2023-06-05,9:04:00": datetime(2023, 6, 5, 9, 4)},
            ["2023-06-05 24:00:00"],
        ),
    ],
)
def test_strict_parsing(apply, data_type, readable, unreadable):
    expected = readable | dict.fromkeys(unreadable)
    assert (
        apply(parse_value(F.col("text"), data_type), "text string", expected)
        == expected
    )
