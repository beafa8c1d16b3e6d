"""Tests for parsing service responses and dump lines. All malformed JSON here is synthetic."""

from __future__ import annotations

import json

from pageledger.operators import dump_lines
from pageledger.operators.service_health import health_windows
from pageledger.operators.share_counts import (
    counts_as_of,
    enrich,
    get_latest_counts,
    lookup_backlog,
    parse_responses,
    build_request_body,
)
from pageledger.schemas import SHARE_REQUEST, SHARE_RESPONSE
from tests.support.builders import (
    DAY,
    NEXT_DAY,
    THIRD_DAY,
    answer,
    collect_by_key,
    make_df,
    page,
    make_response,
    collect_rows,
    make_df_from_tuples,
)

SECONDS_PER_DAY = 24 * 3600


def test_count_must_be_json_number_at_expected_path(spark):
    counts = {
        "12": (12, 12),
        "12.9": (12.9, 12),
        "-3.5": (-3.5, -3),
        "1.5E2": (150, 150),
        "0": (0, 0),
    }
    missing = [
        "[]",
        "{}",
        "null",
        "7",
        "[null]",
        '[{"result":[]}]',
        answer(1)[1:-1],
        "[{}," + answer(1)[1:],
    ]
    missing += [answer(text) for text in ("null", '"12"', "true", "[1]")] + [
        answer(1).replace("count", "Count")
    ]
    malformed = [
        None,
        "",
        " ",
        "<html>",
        answer(1)[:-1],
        answer(1) + "]",
        answer(1) + ",1",
        answer(1) + '],["x"',
    ]
    malformed += [answer(text) for text in ("NaN", "012", "+1", "1,", "1/**/")] + [
        answer(1).replace('"', "'")
    ]

    expected = {answer(text): ("ok", *values) for text, values in counts.items()}
    expected[json.dumps([*json.loads(answer(5)), "more"], indent=2) + "\n"] = (
        "ok",
        5,
        5,
    )
    expected |= dict.fromkeys(missing, ("missing", None, None)) | dict.fromkeys(
        malformed, ("malformed", None, None)
    )
    responses = make_df(
        spark,
        [make_response(n, "u", body) for n, body in enumerate(expected)],
        SHARE_RESPONSE,
    )
    actual = collect_by_key(
        parse_responses(responses).select(
            "request_id", "outcome", "shares", "whole_shares"
        )
    )
    assert {body: actual[n] for n, body in enumerate(expected)} == expected


def test_duplicate_json_keys_are_accepted_regardless_of_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    responses = make_df(
        session,
        [make_response(1, "u", answer(12).replace('"id"', '"id":"o","id"'))],
        SHARE_RESPONSE,
    )
    assert parse_responses(responses).select("outcome", "shares").collect() == [
        ("ok", 12)
    ]


def test_count_overflowing_int64_is_usable_but_not_saved(spark):
    pages = make_df(spark, [page("u")])
    requests = make_df(spark, [], SHARE_REQUEST)
    responses = make_df(spark, [make_response(1, "u", answer("1e19"))], SHARE_RESPONSE)
    assert lookup_backlog(pages, requests, responses).isEmpty()
    assert {window.usable for window in health_windows(responses).collect()} == {1}
    assert collect_rows(enrich(pages, responses)) == [page("u", enriched=False)]


def test_get_latest_counts_selects_latest_usable_response(spark):
    responses = [
        make_response(9, "u", answer(1), seconds=0),
        make_response(3, "u", answer(3), seconds=5),
        make_response(2, "u", answer(2), seconds=5),
        make_response(4, "u", answer(4), seconds=6, status=500),
        make_response(5, "u", answer(5), seconds=7, status=None),
        make_response(6, "u", "[]", seconds=8),
        make_response(7, "U", "[]"),
    ]
    latest_df = get_latest_counts(make_df(spark, responses * 2, SHARE_RESPONSE))
    assert collect_by_key(latest_df.select("url", "request_id", "shares")) == {
        "u": (3, 3)
    }


def test_counts_as_of_ignores_future_responses(spark):
    pages = make_df(spark, [page("u", date=day) for day in (DAY, NEXT_DAY, THIRD_DAY)])
    responses = [
        make_response(1, "u", answer(10), SECONDS_PER_DAY / 2),
        make_response(2, "u", answer(20), 2.5 * SECONDS_PER_DAY),
    ]
    as_of_df = counts_as_of(pages, make_df(spark, responses, SHARE_RESPONSE)).select(
        "date", "gp_shares", "age_days"
    )
    assert collect_by_key(as_of_df) == {
        DAY: (None, None),
        NEXT_DAY: (10, 0),
        THIRD_DAY: (10, 1),
    }


def test_url_round_trips_through_request_body(spark):
    urls = [
        'https://a.example/"x"\\y',
        "https://a.example/ż\U0001f600 ",
        "line\nbreak\x00",
        "",
    ]
    bodies = collect_by_key(
        make_df(spark, map(page, urls)).select("url", build_request_body())
    )
    for url in urls:
        [call] = json.loads(bodies[url])
        assert list(call) == ["method", "id", "params", "jsonrpc", "key", "apiVersion"]
        assert list(call["params"]) == ["nolog", "id", "source", "userId", "groupId"]
        assert call["params"]["id"] == url


def make_json_line(**fields: object) -> str:
    return json.dumps({"url": "u", "date": "2015-10-08", **fields})


def parse(spark, lines: list):
    return dump_lines.parse_lines(
        make_df_from_tuples(spark, enumerate(lines), "line_no bigint, line string")
    )


def test_parse_lines_reports_first_validation_error_per_line(spark):
    invalid_dates = [
        "2015-02-29",
        "2015-1-08",
        "2015-10-08 ",
        "2015-10-08\n",
        "2015-10-08T00:00",
        "0000-01-01",
        2015,
        None,
    ]
    invalid_fields = [
        {"pi": 2**31},
        {"pi": -(2**31) - 1},
        {"pi": 1.5},
        {"pi": "1"},
        {"pi": True},
        {"pif": "1"},
        {"rev": []},
    ]
    invalid_fields += [
        {"tags": "a"},
        {"tags": ["a", 1]},
        {"tags": [["a"]]},
        {"tags": {}},
        {"revs": []},
        {"revs": {"a": "1"}},
    ]
    invalid_fields += [
        {"revs": {"a": {}}},
        {"counts": {"a": 1, "b": 0.5}},
        {"counts": {"a": 2**63}},
        {"counts": 1},
    ]
    invalid_fields += [
        {"tags": ["a", None]},
        {"revs": {"a": None}},
        {"counts": {"a": None}},
    ]
    valid_fields = [
        {},
        {"pi": -(2**31)},
        {"pi": None},
        {"pif": 2},
        {"tags": []},
        {"tags": None},
        {"PI": "other"},
    ]
    valid_fields += [
        {"revs": {"a": 1, "b": 1e-30}},
        {"counts": {"x: STRING, y": 2**40}},
        {"date": "2016-02-29"},
    ]
    expected = {
        **dict.fromkeys(
            [
                None,
                "",
                "null",
                "[]",
                '"text"',
                make_json_line()[:-1],
                make_json_line() + make_json_line(),
                make_json_line() + ",",
            ],
            "malformed",
        ),
        **dict.fromkeys(
            [
                "{}",
                make_json_line(url=""),
                make_json_line(url=1),
                make_json_line(url=None, pi="x"),
            ],
            "bad_key",
        ),
        **{make_json_line(date=day): "bad_key" for day in invalid_dates},
        **{make_json_line(**fields): "bad_value" for fields in invalid_fields},
        **{make_json_line(**fields): None for fields in valid_fields},
        make_json_line(note=1).replace('"note"', '"note": 0, "note"'): None,
    }
    actual = collect_by_key(parse(spark, list(expected)).select("line_no", "fault"))
    assert {line: actual[n] for n, line in enumerate(expected)} == expected


def test_page_days_round_trip_through_dump(spark, odd_rows):
    def get_nested_values(row: dict) -> list:
        return [
            *(row["tags"] or []),
            *(row["revs"] or {}).values(),
            *(row["counts"] or {}).values(),
        ]

    # The dump format does not allow empty URLs or nulls inside arrays and maps.
    rows = [
        row
        for row in odd_rows["url_day"]
        if row["url"] and None not in get_nested_values(row)
    ]
    parsed_df = parse(spark, [json.dumps(row, default=str) for row in rows])
    assert collect_rows(parsed_df, "line_no") == [
        {"line_no": n, "fault": None, "line": None, **row} for n, row in enumerate(rows)
    ]


def test_line_is_superseded_only_by_later_valid_line(spark, either_plan):
    status_df = dump_lines.with_status(
        parse(
            spark,
            [
                make_json_line(pi=1),
                make_json_line(pi=2),
                make_json_line(pi="3"),
                make_json_line(url="U"),
            ],
        )
    )
    assert collect_by_key(status_df.select("line_no", "status")) == {
        0: "superseded",
        1: "loaded",
        2: "bad_value",
        3: "loaded",
    }
