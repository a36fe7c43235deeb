from datetime import date, datetime
from decimal import Decimal
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from siltworks.functions import dates, keys, text
from siltworks.functions.casts import (
    SHORT_DATE,
    lenient_cast,
    is_uncastable,
    strict_cast,
)
from siltworks.functions.json_text import string_items
from siltworks.session import session_settings
from tests.support import make_df


def evaluate_expression(spark, expression, inputs, data_type="string"):
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return dict(zip(inputs, df.select(expression).toArrow().column(0).to_pylist()))


CAST_CASES = {
    "int": {
        "7": 7,
        " -007 ": -7,
        "+1": 1,
        "2147483647": 2147483647,
        **dict.fromkeys(
            ["2147483648", "1.0", "1e2", "", " ", "\t1", "1\n", "1,000", "٣", None]
        ),
    },
    "bigint": {"-9223372036854775808": -(2**63), "9223372036854775808": None},
    "double": {
        "1.5": 1.5,
        " -2E3 ": -2000.0,
        **dict.fromkeys(["NaN", "Infinity", "0x1p3", "1d", "$5", "1e", ".", "< 10%"]),
    },
    "decimal(38,0)": {
        "100.5": Decimal(101),
        "-12.5": Decimal(-13),
        "120.49": Decimal(120),
        " 1.23456789E7 ": Decimal(12345679),
        "9" * 38: Decimal("9" * 38),
        "0e50": Decimal(0),
        "1e-999999999": Decimal(0),
        **dict.fromkeys(["1e38", "1e999999999999", "(12.00)", "N/A"]),
    },
    SHORT_DATE: {
        "1/2/24": date(2024, 1, 2),
        "01/02/24": date(2024, 1, 2),
        "12/31/69": date(2069, 12, 31),
        "1/1/70": date(1970, 1, 1),
        "2/29/00": date(2000, 2, 29),
        **dict.fromkeys(
            ["2/29/23", "13/1/24", "0/1/24", "1/2/2024", "1/2/4", " 1/2/24", ""]
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("to", CAST_CASES)
def test_lenient_casts(spark, to, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate_expression(spark, lenient_cast("x", to), CAST_CASES[to])
            == CAST_CASES[to]
        )


def test_strict_cast_allows_nulls_and_reports_invalid_value(spark):
    assert evaluate_expression(spark, strict_cast("x", "bigint"), ["3", None]) == {
        "3": 3,
        None: None,
    }
    with pytest.raises(Exception, match="x does not fit bigint: 3.0"):
        evaluate_expression(spark, strict_cast("x", "bigint"), ["3", "3.0"])


def test_is_uncastable_flags_only_invalid_non_null_values(spark):
    expected = {"1": False, "": True, None: False}
    assert evaluate_expression(spark, is_uncastable("x", "int"), expected) == expected


def test_unsupported_cast_type_is_rejected():
    with pytest.raises(ValueError, match="boolean"):
        lenient_cast("x", "boolean")


def test_load_time_rounds_half_up_and_ignores_session_time_zone(spark):
    expected = {
        "2024-03-29 14:00:59.999700": "2024-03-29 14:01:00.000",
        "2024-03-31 02:30:00.0005": "2024-03-31 02:30:00.001",
        "2024-03-31 02:30:00.120449": "2024-03-31 02:30:00.120",
        "2024-03-28 10:00:03": "2024-03-28 10:00:03.000",
        "2024-03-28 10:00:03.1234567": None,
        **dict.fromkeys(
            ["2024-02-30 10:00:00", "2024-03-28 24:00:00", "2024-03-28 23:59:60"]
        ),
        **dict.fromkeys(["2024-03-28T10:00:03", "2024-03-28", "restored", "", None]),
    }
    assert (
        evaluate_expression(
            spark, dates.format_timestamp_millis(dates.load_time(F.col("x"))), expected
        )
        == expected
    )


def test_truncate_to_hour_in_daylight_saving_gap(spark):
    expected = {datetime(2024, 3, 31, 2, 59, 59, 999999): datetime(2024, 3, 31, 2)}
    assert (
        evaluate_expression(
            spark, dates.truncate_to_hour(F.col("x")), expected, "timestamp_ntz"
        )
        == expected
    )


def test_parse_iso_date_requires_exact_format(spark):
    expected = {"2024-02-29": date(2024, 2, 29)}
    expected |= dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024-02-29 ", "2024-02-29T00:00", "2024"]
    )
    assert (
        evaluate_expression(spark, dates.parse_iso_date(F.col("x")), expected)
        == expected
    )


def test_lookback_ends_yesterday_and_can_be_empty(spark):
    today = date(2024, 1, 31)
    days = evaluate_expression(
        spark, dates.lookback_days(F.col("x"), 90), [today], "date"
    )[today]
    assert (len(days), days[0], days[-1]) == (90, date(2023, 11, 2), date(2024, 1, 30))
    assert (
        evaluate_expression(spark, dates.lookback_days(F.col("x"), 0), [today], "date")[
            today
        ]
        == []
    )
    with pytest.raises(ValueError):
        dates.lookback_days(F.col("x"), -1)


def test_key_functions_handle_nulls_differently(spark):
    assert evaluate_expression(
        spark, keys.concat_key(F.col("x"), F.lit("b")), [None]
    ) == {None: None}
    digests = evaluate_expression(
        spark, keys.surrogate_key(F.col("x"), F.lit("b")), [None, ""]
    ).values()
    assert len(set(digests) - {None}) == 2
    hashed = evaluate_expression(spark, keys.hash_identifier("x"), ["u1"])
    assert hashed == {"u1": "e4774cdda0793f86414e8b9140bb6db4"}


def test_percent_encoding_matches_standard_library(spark):
    inputs = ["urn:li:share:1", "a b+c*~/%2F%7E", "é🚀", "".join(map(chr, range(128)))]
    assert evaluate_expression(spark, text.percent_encode(F.col("x")), inputs) == {
        x: quote(x) for x in inputs
    }


def test_parent_folder_at_any_depth(spark):
    expected = {"s://a/b/c/d": "c", "c/d": "c", "/d": "", "c//d": "", "d": None}
    assert (
        evaluate_expression(spark, text.parent_folder(F.col("x")), expected) == expected
    )


def test_string_items_skips_non_string_elements(spark):
    expected = {
        '["a",1,"1",null,["b"],"","q\\":"]': ["a", "1", "", 'q":'],
        '"a"': None,
        "{}": None,
    }
    assert evaluate_expression(spark, string_items("x"), expected) == expected
