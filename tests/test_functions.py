import math
import random

import pytest
from pyspark.sql.functions import col, format_string

from tallyweir.functions import json_fields, numbers, text, thermistor, times
from tests.helpers import timestamp_at, create_df, collect_sorted_rows


def evaluate_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, enumerate(values), f"number int, value {data_type}")
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("number", function(col("value")))
        )
    ]


def assert_function_results(spark, function, expected, data_type="string"):
    assert (
        dict(
            zip(
                expected, evaluate_column_function(spark, function, expected, data_type)
            )
        )
        == expected
    )


@pytest.mark.parametrize("places", [0, 2, 5])
def test_round_exact_matches_python_on_ties_and_adjacent_floats(spark, places):
    rng = random.Random(places)
    ties = [
        (rng.randrange(-(10**digits), 10**digits) + 0.5) / 10**places
        for digits in range(1, 18)
        for _ in range(200)
    ]
    values = [
        value
        for tie in ties
        for value in (
            tie,
            math.nextafter(tie, math.inf),
            math.nextafter(tie, -math.inf),
        )
    ]
    values += [0.0, 5e-324, 1e308, math.inf, -math.inf]
    rounded = evaluate_column_function(
        spark, lambda value: numbers.round_exact(value, places), values, "double"
    )
    assert rounded == [round(value, places) for value in values]


def test_parse_double_accepts_only_decimals_infinity_and_nan(spark):
    valid_cases = {
        " 470 ": 470.0,
        "4.7E+02": 470.0,
        "-.5": -0.5,
        "5.": 5.0,
        "+inf": math.inf,
        "-INFINITY": -math.inf,
    }
    assert_function_results(
        spark,
        numbers.parse_double,
        {
            **valid_cases,
            **dict.fromkeys(["470f", "0x1p3", "1,5", "", ".", "5\n", "\t5", None]),
        },
    )
    assert all(
        map(
            math.isnan,
            evaluate_column_function(spark, numbers.parse_double, ["NaN", "-nan"]),
        )
    )


def test_parse_whole_part_truncates_and_rejects_int32_overflow(spark):
    valid_cases = {
        "3.7": 3,
        "-3.7": -3,
        " +5 ": 5,
        "5.": 5,
        "00000000000007": 7,
        "-2147483648": -(2**31),
    }
    assert_function_results(
        spark,
        numbers.parse_whole_part,
        {**valid_cases, **dict.fromkeys([".5", "1e1", "2147483648", "ten", "", None])},
    )


def test_parse_time_accepts_only_valid_naive_iso_timestamps(spark):
    valid_cases = {
        "2025-01-01T00:12:00": timestamp_at(12),
        "2025-01-01 00:00:00.1234567891": timestamp_at(microseconds=123456),
    }
    invalid_inputs = [
        "2025-02-29T00:00:00",
        "2025-01-01T24:00:00",
        "2025-01-01",
        "2025-01-01T00:00:00Z",
        "2025-1-1 0:0:0",
    ]
    assert_function_results(
        spark, times.parse_time, {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


def test_resistances_convert_to_known_temperatures(spark):
    expected = {
        1.0: 612.473497,
        10.0: 325.899524,
        500.0: 110.699699,
        2000.0: 66.153972,
        20000.0: 9.898611,
    }
    assert evaluate_column_function(
        spark, thermistor.celsius, expected, "double"
    ) == pytest.approx(list(expected.values()), abs=1e-6)


def test_status_bands_include_lower_bound(spark):
    expected = {
        19.999: "TEMPERATURE_TOO_LOW",
        20.0: "OK",
        100.0: "TEMPERATURE_TOO_HIGH",
        250.0: "TEMPERATURE_CRITICAL",
    }
    assert_function_results(
        spark, thermistor.status_of, {**expected, None: None, math.nan: None}, "double"
    )


def test_in_range_includes_both_bounds(spark):
    assert_function_results(
        spark,
        thermistor.in_range,
        {1.0: True, 20000.0: True, 0.999: False, 20000.001: False, math.nan: False},
        "double",
    )


def test_snake_case_splits_before_every_capital(spark):
    expected = {
        "YearsCodePro": "years_code_pro",
        "AISelect": "a_i_select",
        "plain": "plain",
    }
    assert_function_results(spark, text.snake_case, expected)
    assert {name: text.snake_name(name) for name in expected} == expected


def test_flatten_lines_removes_line_breaks_and_trims_only_outer_whitespace(spark):
    long_text = "a" + " " * 200_000 + "b"
    assert_function_results(
        spark,
        text.flatten_lines,
        {
            "  a\tb\r\n  c \n": "ab  c",
            " \t": "",
            None: None,
            f"{long_text} ": long_text,
        },
    )


def test_parse_object_requires_single_complete_json_object(spark):
    expected = {"{}": True, ' {"a": 1, "a": 2} ': True, '{"b": [{"a": {}}]}': True}
    expected |= dict.fromkeys(
        [
            "",
            "null",
            "[{}]",
            '{"a": 1',
            "{} x",
            "{}{}",
            "{},{}",
            "{}]",
            "{'a': 1}",
            '{"a": NaN}',
        ],
        False,
    )
    expected |= {
        '{"a": 1},{"_end_of_body":true}]': False,
        '{"_end_of_body": "x"}': True,
    }
    assert_function_results(
        spark,
        lambda body: json_fields.parse_object(body, "a variant").isNotNull(),
        expected,
    )


@pytest.mark.parametrize(
    ("accessor", "values"),
    [
        (
            json_fields.as_string,
            {'"1\\u00d8"': "1Ø", "1": None, "null": None, "true": None},
        ),
        (
            json_fields.as_number,
            {
                "1": 1.0,
                "0.1": 0.1,
                "1e2": 100.0,
                '"1"': None,
                "true": None,
                "[1]": None,
            },
        ),
        (
            json_fields.as_strings,
            {'["a", 1, null, ["b"], ""]': ["a", ""], "[]": [], '"a"': None},
        ),
    ],
)
def test_json_accessors_do_not_coerce_types(spark, accessor, values):
    assert_function_results(
        spark,
        lambda value: accessor(
            json_fields.parse_object(format_string('{"a": %s}', value), "a variant").a
        ),
        values,
    )


def test_extract_identifier_accepts_strings_and_integers_of_any_length(spark):
    def parse_identifier(value):
        body = format_string('{"a": %s}', value)
        return json_fields.extract_identifier(
            json_fields.parse_object(body, "a variant"), "a", body
        )

    integer_cases = {digits: digits for digits in ("-7", "9" * 25, "1" * 40)}
    invalid_cases = dict.fromkeys(
        ["7.0", "1e2", "10000000000000000000.0", "true", "[1]"]
    )
    assert_function_results(
        spark, parse_identifier, {'"020"': "020", **integer_cases, **invalid_cases}
    )
