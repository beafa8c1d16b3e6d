"""Edge-case tests for column expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from pageledger.functions import dates, maps, money, tags, urls
from tests.support.builders import make_df_from_tuples


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression for each value of column ``x``."""

    def evaluate_expression(expression: Column, data_type: str, values: list) -> list:
        df = make_df_from_tuples(spark, enumerate(values), f"place int, x {data_type}")
        return [row[1] for row in sorted(df.select("place", expression).collect())]

    return evaluate_expression


TAG_ARRAYS = [None, [], [None], [""], ["b", None, "a", "b"], ["a", "A", "a "]]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (tags.tag_set, [[], [], [], [""], ["b", "a"], ["a", "A", "a "]]),
        (tags.is_untagged, [True, True, True, False, False, False]),
        (tags.tag_list, ["", "", "", "", "a|b", "A|a|a "]),
        (
            lambda column: tags.has_tag("A", column),
            [False, False, False, False, False, True],
        ),
        (
            lambda column: tags.add_tag("a", column),
            [["a"], ["a"], ["a"], ["", "a"], ["b", "a"], ["a", "A", "a "]],
        ),
    ],
    ids=["tag_set", "is_untagged", "tag_list", "has_tag", "add_tag"],
)
def test_tag_functions_use_set_semantics_and_exact_matching(
    evaluate, expression, expected
):
    assert evaluate(expression("x"), "array<string>", TAG_ARRAYS) == expected


def test_normalize_tag_only_lowercases_ascii_and_trims_spaces(evaluate):
    assert evaluate(tags.normalize_tag("x"), "string", ["  A b ", "ÄZ", "\tA"]) == [
        "a b",
        "Äz",
        "\ta",
    ]


def test_apply_map_updates_sets_removes_and_preserves_keys(evaluate):
    updates = F.create_map(F.lit("set"), F.lit(2.0), F.lit("gone"), F.lit(None))
    input_maps = [None, {}, {"set": 1.0, "gone": 1.0, "kept": 1.0, "absent": None}]
    assert evaluate(
        maps.apply_map_updates("x", updates), "map<string,double>", input_maps
    ) == [
        {"set": 2.0},
        {"set": 2.0},
        {"set": 2.0, "kept": 1.0},
    ]


def test_sum_amounts_adds_in_key_order_regardless_of_storage_order(evaluate):
    input_maps = [
        {"a": 1e16, "b": -1e16, "c": 1.0},
        {"c": 1.0, "b": -1e16, "a": 1e16},
        {"a": None},
        {},
        None,
    ]
    assert evaluate(maps.sum_amounts("x"), "map<string,double>", input_maps) == [
        1.0,
        1.0,
        0.0,
        0.0,
        0.0,
    ]


def test_sum_counts_supports_int64_values(evaluate):
    input_maps = [{"a": 2**40, "b": 1, "c": None}, None]
    assert evaluate(maps.sum_counts("x"), "map<string,bigint>", input_maps) == [
        2**40 + 1,
        0,
    ]


def test_to_fixed_point_rounds_half_toward_positive_infinity(evaluate):
    assert evaluate(
        money.to_fixed_point(F.col("x"), 2), "double", [1.25, -1.25, -1.3, 0.2]
    ) == [3, -2, -3, 0]


def test_to_micros_supports_int64_results(evaluate):
    assert evaluate(money.to_micros(F.col("x")), "double", [2147.483648, 5e6]) == [
        2**31,
        5 * 10**12,
    ]


def test_url_functions_handle_irregular_urls(evaluate):
    expected = {
        "https://A.example/News/x": ("a.example", "News", "a.example/news/x"),
        "http://a.example/news": ("a.example", "", "a.example/news"),
        "http://a.example/news?from=/x/": ("a.example", "", "a.example/news?from=/x/"),
        "https://a.example#/x/y/": ("a.example", "", "a.example"),
        "HTTP://a.example/news/x ": ("", "", "a.example/news/x"),
        "/news/x": ("", "", "/news/x"),
    }
    url_parts = F.struct(urls.host("x"), urls.section("x"), urls.canonicalize_url("x"))
    assert evaluate(url_parts, "string", list(expected)) == list(expected.values())


def test_week_starts_on_monday(evaluate):
    sunday = dt.date(2015, 10, 11)
    monday = dt.date(2015, 10, 12)
    assert evaluate(dates.week_start("x"), "date", [sunday, monday]) == [
        dt.date(2015, 10, 5),
        monday,
    ]


def test_days_between_excludes_end_date():
    assert dates.days_between("2015-09-30", dt.date(2015, 10, 2)) == [
        dt.date(2015, 9, 30),
        dt.date(2015, 10, 1),
    ]
    with pytest.raises(ValueError, match="holds no day"):
        dates.days_between("2015-10-02", "2015-10-02")


@pytest.mark.parametrize(
    "day", ["2015-02-30", "8.10.2015", "", None, 20151008, dt.datetime(2015, 10, 8)]
)
def test_as_date_rejects_invalid_input(day):
    with pytest.raises(ValueError):
        dates.as_date(day)
