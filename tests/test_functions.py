"""Edge-case tests for column expressions. Malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import records, override_spark_conf
from wardflow.functions import (
    constants,
    csv_text,
    json_values,
    text,
    times,
    urls,
    vectors,
)
from wardflow.session import create_literal_df


def evaluate(spark, values, *exprs, data_type="string"):
    df = create_literal_df(spark, ({"x": value} for value in values), f"x {data_type}")
    for expr in exprs:
        df = df.select(expr.alias("x"))
    return [row["x"] for row in records(df)]


def assert_cases(spark, cases, *exprs):
    assert dict(zip(cases, evaluate(spark, cases, *exprs), strict=True)) == cases


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=UTC)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_timestamps_use_utc_regardless_of_session_timezone(spark, zone):
    unparseable = [
        "",
        " ",
        "2024",
        "10:30",
        "now",
        "2023-02-29",
        "2024-1-1",
        "0000-01-01",
        None,
    ]
    unparseable += [
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01 10:00",
        "2024-01-01Z",
    ]
    unparseable += [
        "2024-01-01\n",
        "\t2024-01-01",
        "2024-01-01 10:00:00+24:00",
        "２０２４-01-01 10:00:00",
    ]
    cases = dict.fromkeys(unparseable) | {
        "2024-02-29": utc_datetime(2024, 2, 29),
        "2021-03-14 02:27:00": utc_datetime(2021, 3, 14, 2, 27),
        "2021-11-07T01:30:00Z": utc_datetime(2021, 11, 7, 1, 30),
        "  2024-01-01T10:00:00.1234569Z ": utc_datetime(2024, 1, 1, 10, 0, 0, 123456),
        "2024-01-01 10:00:00+05:30": utc_datetime(2024, 1, 1, 4, 30),
        "2024-01-01 10:00:00-00:30": utc_datetime(2024, 1, 1, 10, 30),
        "1969-12-31 23:59:59.5": utc_datetime(1969, 12, 31, 23, 59, 59, 500000),
        "1500-03-01 00:00:00": utc_datetime(1500, 3, 1),
    }
    with override_spark_conf(spark, {"spark.sql.session.timeZone": zone}):
        assert_cases(spark, cases, times.parse_timestamp("x"))
        format_cases = {
            "2021-03-14 02:27:00": "2021-03-14 02:27:00",
            "1969-12-31T23:59:59.5": "1969-12-31 23:59:59",
        }
        assert_cases(
            spark,
            format_cases,
            times.parse_timestamp("x"),
            times.format_utc_timestamp("x"),
        )
        assert_cases(
            spark,
            {"2024-01-01 00:30:00": "2024-01"},
            times.parse_timestamp("x"),
            times.utc_month("x"),
        )


def test_split_lines_handles_lf_and_crlf_and_skips_blank_lines(spark):
    assert_cases(
        spark,
        {"a\r\n\n  \nb\rc\n\t\n": ["a", "b\rc", "\t"], "": [], None: None},
        csv_text.split_lines("x"),
    )


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('ab ,"é\\', max_size=5), min_size=2, max_size=4),
        min_size=10,
        max_size=30,
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        evaluate(spark, buffer.getvalue().splitlines(), csv_text.split_fields("x"))
        == rows
    )


def test_split_fields_preserves_long_quoted_field(spark):
    field = 'say "a,b" ' * 20_000
    assert evaluate(
        spark, ['1,"' + field.replace('"', '""') + '"'], csv_text.split_fields("x")
    ) == [["1", field]]


def test_is_integer_requires_integer_literal_in_bigint_range(spark):
    cases = {
        "+7": True,
        "007": True,
        str(2**63 - 1): True,
        str(2**63): False,
        " 7": False,
        "7.0": False,
    }
    assert_cases(spark, cases, csv_text.is_integer("x"))


def test_parse_object_requires_single_strict_json_object(spark):
    invalid_inputs = [
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},0]",
        "[{}]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        "",
        "7",
        None,
    ]
    cases = dict.fromkeys(invalid_inputs, False) | {"{}": True, ' \n{"a": [1]}\t': True}
    assert_cases(spark, cases, F.expr(json_values.parse_object("x")).isNotNull())


def test_json_integers_preserve_precision_and_use_last_duplicate_key(spark):
    literals = {
        "7": 7,
        "700.00": 700,
        "1e3": 1000,
        "9007199254740993.0": 2**53 + 1,
        '1, "a": 2': 2,
    }
    literals |= {
        "9007199254740993e0": 2**53 + 1,
        "1e17": 10**17,
        "-0.25E+2": -25,
        "700e-2": 7,
        "0e99999999999": 0,
    }
    literals |= dict.fromkeys(["7." + "0" * 50 + "1", "1e99999999999", "1e-1", "1e19"])
    literals |= dict.fromkeys(["7.5", '"7"', "true", "null", "[7]", str(2**63), "1e30"])
    cases = {f'{{"a": {literal}}}': expected for literal, expected in literals.items()}
    parsed = F.expr(json_values.parse_object("x"))
    assert_cases(
        spark,
        cases,
        parsed,
        F.expr(json_values.member("x", "a")),
        F.expr(json_values.as_whole_number("x")),
    )


def test_json_validation_and_extraction_match_strict_parser(spark):
    rng = random.Random(0)
    nested_json = '[{"k]":' * 9 + '"}"' + "}]" * 9
    valid_json = f' {{"a": 1, "x\\"": [true, null, -0.10e+3], "\\u0061" : {{"s": "\\\\,:é", "d": {nested_json}}}, "z": {{}}}}\n'
    documents = [valid_json]
    for _ in range(1500):
        pos = rng.randrange(len(valid_json))
        documents.append(
            valid_json[:pos]
            + rng.choice(["", *'"\\{}[],:0e.\t\x01 '])
            + valid_json[pos + rng.randrange(2) :]
        )

    def get_expected_member(document):
        try:
            parsed = json.loads(document, parse_float=str)
        except ValueError:
            return None
        return [parsed.get("a")]

    member_expr = F.expr(
        f"if(x IS NULL, NULL, array({json_values.as_json(json_values.member('x', 'a'))}))"
    )
    actual = evaluate(
        spark, documents, F.expr(json_values.parse_object("x")), member_expr
    )
    for document, value in zip(documents, actual, strict=True):
        assert (
            value and [json.loads(value[0] or "null", parse_float=str)]
        ) == get_expected_member(document), document


def test_tokenization_builds_bigrams_across_punctuation(spark):
    cases = {
        "Öl, a B_2. 入院!": ["öl", "b_2", "入院", "öl b_2", "b_2 入院"],
        "one": ["one"],
        "?!": [],
    }
    assert_cases(spark, cases, text.words("x"), text.with_bigrams("x"))


def test_is_blank_handles_unicode_whitespace(spark):
    assert_cases(
        spark, {None: True, "": True, " 　\n": True, " ? ": False}, text.is_blank("x")
    )


def test_url_origin_preserves_host_case_and_port(spark):
    assert_cases(
        spark,
        {"HTTPS://Host:443/a?b": "https://Host:443", "/next": None},
        urls.url_origin("x"),
    )
    cases = {
        "https://h": True,
        "HTTPS://h/a@b": True,
        "http://h": False,
        "https://u@h": False,
        "https:///": False,
    }
    assert_cases(spark, cases, urls.is_plain_https("x"))


def test_l2_norm_is_null_for_zero_or_invalid_vectors(spark):
    input_vectors = [
        [3.0, 4.0],
        [0.0, 0.0],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        None,
    ]
    norms = evaluate(
        spark, input_vectors, vectors.l2_norm_or_null("x", 2), data_type="array<float>"
    )
    assert norms == [5.0, *[None] * 6]


@pytest.mark.parametrize("size", [0, 3, 500])
def test_lookup_constant_handles_small_and_large_mappings(spark, size):
    mapping = {f"é'\"{i}": i / 7 for i in range(size)} | {"long" * 15_000: 0.5}
    assert_cases(
        spark,
        mapping | {"other": None, None: None},
        constants.lookup_constant(F.col("x"), mapping, "double"),
    )
