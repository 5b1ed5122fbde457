"""Tests for the cell parsing, text, money and date column expressions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException

from feeledger.functions import cells, money, months, text
from tests.support.tables import make_df, session_settings

IDEOGRAPHIC_SPACE = text.IDEOGRAPHIC_SPACE
MAX_LONG = 2**63 - 1


def assert_maps(spark, expression, cases, data_type="string"):
    result_df = make_df(spark, f"cell {data_type}", [(cell,) for cell in cases]).select(
        expression
    )
    assert dict(zip(cases, (row[0] for row in result_df.collect()))) == cases


def test_parse_integer_parses_valid_values_and_defaults_to_zero(spark):
    valid = {
        " 12\t": 12,
        "\v+5\f": 5,
        "-3\r\n": -3,
        "0" * 30 + "7": 7,
        f"{-MAX_LONG - 1}": -MAX_LONG - 1,
    }
    invalid = [
        None,
        "",
        " ",
        "5.0",
        "1,000",
        "1E+15",
        "１２",
        f"5{IDEOGRAPHIC_SPACE}",
        "\x015",
        f"{MAX_LONG + 1}",
    ]
    assert_maps(
        spark, cells.parse_integer("cell"), {**valid, **dict.fromkeys(invalid, 0)}
    )
    assert_maps(
        spark,
        cells.parse_integer("cell", "int"),
        {f"{2**31}": 0, "2147483647": 2**31 - 1},
    )


def test_integer_parse_errors_distinguish_format_from_overflow(spark):
    cases = {
        None: None,
        "": None,
        "1": None,
        " ": "format",
        "1.5": "format",
        "9" * 10: "overflow",
    }
    assert_maps(spark, cells.get_integer_parse_error("cell", "int"), cases)


def test_parses_boolean_flags(spark):
    cases = {
        " TRUE\t": True,
        "true": True,
        "yes": False,
        "1": False,
        "": False,
        None: False,
    }
    assert_maps(spark, cells.flag("cell"), cases)


def test_zero_pads_codes(spark):
    cases = {"1": "000001", "1234567": "1234567", "𠮷": "00000𠮷", "0000000": "0000000"}
    assert_maps(
        spark,
        cells.zero_pad_code("cell", 6),
        {**cases, "0": None, "": None, None: None},
    )


def test_parse_enum_ignores_only_ascii_case(spark):
    enum_values = {"keep": 1}
    cases = {"KEEP": 1, "": 0, None: 0, "keep ": None, "\N{KELVIN SIGN}eep": None}
    assert_maps(spark, cells.parse_enum("cell", enum_values), cases)
    with pytest.raises(PySparkException, match="Unknown name 'hold'"):
        assert_maps(
            spark, cells.parse_enum("cell", enum_values, strict=True), {"hold": None}
        )


def test_removes_only_ascii_and_ideographic_spaces(spark):
    cases = {
        f" a{IDEOGRAPHIC_SPACE}b ": "ab",
        "a\tb": "a\tb",
        f" {IDEOGRAPHIC_SPACE}": None,
        None: None,
    }
    assert_maps(spark, text.remove_spaces("cell"), cases)


def test_char_ngrams_use_unicode_code_points(spark):
    cases = {"𠮷田𠮷田": ["𠮷田", "田𠮷"], "a\n": ["a\n"], "𠮷": [], "a𠮷": ["a𠮷"]}
    assert_maps(spark, text.extract_char_ngrams("cell", 2), cases)


def test_valid_month_requires_exactly_six_ascii_digits(spark):
    invalid = ["201313", "201300", "201305\n", " 201305", "20130501", "２０１３０５"]
    assert_maps(
        spark,
        months.is_valid_month("cell"),
        {"201305": True, **dict.fromkeys(invalid, False)},
    )


def test_to_utc_date_ignores_session_time_zone(spark):
    cases = {
        datetime(2013, 3, 31, 23, 59, 59, 999999, UTC): date(2013, 3, 31),
        datetime(1969, 12, 31, 12, tzinfo=UTC): date(1969, 12, 31),
    }
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_maps(spark, months.to_utc_date("cell"), cases, "timestamp")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_total_is_exact_or_raises_on_overflow(spark, ansi):
    def sum_amounts(*amounts):
        df = make_df(spark, "amount bigint", [(amount,) for amount in amounts])
        return df.coalesce(1).agg(money.total("amount")).first()[0]

    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert sum_amounts(MAX_LONG, MAX_LONG, -MAX_LONG) == MAX_LONG
        assert sum_amounts() == 0
        with pytest.raises(PySparkException, match="64 bits"):
            sum_amounts(MAX_LONG, 1)
