"""Unit tests for column expressions. The malformed strings are synthetic."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ratewake.functions import display, figures, lookups, prices, text, times
from tests import plain
from tests.compare import collect_rows


@pytest.fixture(scope="module")
def check(spark):
    """Assert that a function maps each key (a value or argument tuple) to its expected value."""

    def assert_cases(function, cases, data_type="STRING"):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        columns = [f"argument_{i}" for i in range(len(rows[0]))]
        input_df = spark.createDataFrame(
            rows, ", ".join(f"{name} {data_type}" for name in columns)
        )
        results = collect_rows(
            input_df.select(function(*map(F.col, columns)).alias("result"))
        )
        assert dict(zip(cases, [row["result"] for row in results])) == cases

    return assert_cases


def generate_random_strings(*tokens, longest=8):
    rng = random.Random(0)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, longest))) for _ in range(5000)
    ]


def test_repair_payload(check):
    cases = {
        "var x = {jan1: feb2, a: undefined};": '{"jan1": "feb2", a: null}',
        '{"a": "undefined"}': '{"a": "null"}',
        '{"a": "Note: Q4 data"}': '{"a": "Note: "Q4" data"}',
        "{jan1\xa0 : 1, éjan1: jan1é, b: jan1x}": '{"jan1": 1, éjan1: jan1é, b: jan1x}',
        "} reversed {": "",
        "no braces": "no braces",
        None: None,
    }
    check(text.repair_payload, cases)


def test_repair_payload_on_random_text(check):
    cases = generate_random_strings(*'{}:: \na_1é"', "b2", "undefined", longest=14)
    check(text.repair_payload, {case: plain.repair_json(case) for case in cases})


def test_drop_trailing_commas(check):
    cases = {
        "[1, 2,\n]": "[1, 2\n]",
        "{a: 1, /* it's */ // last\n}": "{a: 1 /* it's */ // last\n}",
        """["a,]", 'b\\',}',]""": """["a,]", 'b\\',}']""",
        "[1, /* a */ 2 /* b */]": "[1, /* a */ 2 /* b */]",
    }
    check(text.drop_trailing_commas, cases)


def test_strip_markup(check):
    cases = {
        None: "",
        "\xa0 CPI m/m\t\u3000": "CPI m/m",
        "<span class='better'>3.4%</span>": "3.4%",
        "<b>S&amp;P</b> ": "S&P ",
        "S&amp;P": "S&amp;P",
        "<0.1%": "<0.1%",
        "<i>&lt;b&gt; &amp;lt; R&D &; &made_up; &amp</i>": "<b> &lt; R&D &; &made_up; &",
        "<i>&#39;&#x1F600;&euro;&apos;&#0;&#99999999999999999999;</i>": "'😀€'��",
    }
    check(text.strip_markup, cases)


def test_strip_markup_on_cp1252_codes_and_entities_without_semicolons(check):
    numeric_entities = [f"&#{code};&#x{code:x} " for code in range(128, 160)]
    named_tokens = [
        "&",
        "&nbsp",
        "&not",
        "in",
        "&amp",
        "&lt",
        "&frac12",
        "&euro",
        ";",
        "5.2",
        "x",
        " ",
    ]
    cases = [
        f"<b>{case}</b>"
        for case in generate_random_strings(*numeric_entities, *named_tokens * 4)
    ]
    check(text.strip_markup, {case: plain.strip_html(case) for case in cases})


def test_parse_number(check):
    valid = {
        "50%": 0.5,
        "-12.5 %": -0.125,
        "1,234.5": 1234.5,
        "\xa05.25 ": 5.25,
        "1e3": 1000.0,
    }
    invalid = (
        None,
        "",
        "nan",
        "inf",
        "216K",
        "<0.1%",
        "2-0-7",
        "1.5d",
        "2F",
        "+-1",
        "1e999",
    )
    check(figures.parse_number, valid | dict.fromkeys(invalid))


def test_parse_number_with_magnitude_suffixes(check):
    cases = generate_random_strings(
        "1", "25", ".", ",", "%", "-", "+", "e-", "K", "B", "k", " ", longest=5
    )
    check(
        lambda column: figures.parse_number(column, scale_suffixes=True),
        {
            case: plain.parse_numeric_value(case, scaled=True)
            for case in [*cases, "216.5K", "-2M", "1T"]
        },
    )


def test_event_times(check):
    midnight = datetime(2024, 1, 5, 5)
    cases = {
        ("Jan 5, 2024", "8:30am"): datetime(2024, 1, 5, 13, 30),
        ("JUL  05, 2024", "08:30AM"): datetime(2024, 7, 5, 12, 30),
        ("Jan 31, 2024", "9:30pm"): datetime(2024, 2, 1, 2, 30),
        ("Jan 5, 2024", "12:15pm"): datetime(2024, 1, 5, 17, 15),
        ("Mar 10, 2024", "2:30am"): datetime(2024, 3, 10, 7, 30),
        ("Mar 10, 2024", "3:00am"): datetime(2024, 3, 10, 7),
        ("Nov 3, 2024", "12:59am"): datetime(2024, 11, 3, 4, 59),
        ("Nov 3, 2024", "1:30am"): datetime(2024, 11, 3, 6, 30),
        **{("Jan 5, 2024", label): midnight for label in (None, *times.UNTIMED_LABELS)},
        **{
            ("Jan 5, 2024", label): None
            for label in ("Day 3", "all day", "8:30 am", "13:30pm")
        },
        **{
            (date, "8:30am"): None
            for date in ("Feb 30, 2024", "2024-01-05", "Foo 5, 2024", None)
        },
    }
    check(
        lambda date, label: times.eastern_to_utc(times.parse_event_time(date, label)),
        cases,
    )


def test_bar_times(check):
    valid = ("2024-01-05 13:00:00", "2024-01-05T13:00:00Z", "2024-01-05 15:00:00+02:00")
    invalid = ("2024-01-05", "2024-02-30 13:00:00", "2024-01-05 24:00:00", "now", None)
    cases = dict.fromkeys(valid, datetime(2024, 1, 5, 13)) | dict.fromkeys(invalid)
    check(times.to_utc_instant, cases)


def test_impact_labels(check):
    labels = (
        "High Impact Expected",
        "HIGH",
        " high ",
        "medium",
        "Low to Medium",
        "low",
        None,
    )
    check(lookups.encode_impact, dict(zip(labels, (0, 2, 0, 1, 0, 0, 0))))
    check(lookups.encode_impact_title, dict(zip(labels, (2, 0, 0, 0, 0, 0, 0))))
    check(lookups.is_significant, dict(zip(labels, [True] * 5 + [False] * 2)))


def test_country_to_currency(check):
    cases = {"Euro Zone": "EUR", "China": "CNY", "japan": "Unknown", None: "Unknown"}
    check(lookups.country_to_currency, cases)


def test_pair_currencies(check):
    check(prices.pair_currencies, {"EURUSDm": ["EUR", "USD"], "USDUSD": ["USD"]})


def test_trend_direction(check):
    check(
        display.trend_direction,
        {0.1: "Bullish", 0.0: "Bearish", -0.1: "Bearish"},
        "DOUBLE",
    )


def test_format_move_rounds_from_exact_binary_value(check):
    near_ties = [
        sign * (step + 0.5) / 10_000 for step in range(2000) for sign in (1, -1)
    ]
    moves = [0.0, 0.03125, 0.09375, -1e-9, 1234567.89, 1e15, *near_ties]
    check(display.format_move, {move: f"{move:.4f}" for move in moves}, "DOUBLE")
