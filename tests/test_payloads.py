"""Tests for response parsing and validation. All bodies, including the deliberately malformed ones, are synthetic."""

import json
from datetime import datetime

from starwake.operators import collection, payloads
from starwake.sources.schemas import API_RESPONSES, WATCHLIST
from tests.builders import (
    make_release_body,
    make_repo_body,
    response,
    values,
    make_visit,
)


def collect_parsed_releases(table, elements: list, *columns: str) -> list[tuple]:
    df = payloads.read_release_payloads(
        table(API_RESPONSES, [response("o/a", "releases", elements)])
    )
    return values(df.orderBy("position"), *columns)


def test_defaults_apply_to_missing_keys_but_not_to_nulls(table):
    elements = [
        make_release_body(),
        make_release_body(body=None, prerelease=None),
        make_release_body(body=7, prerelease="no"),
    ]
    assert collect_parsed_releases(table, elements, "body_length", "is_prerelease") == [
        (0, False),
        (0, None),
        (None, None),
    ]
    responses = table(
        API_RESPONSES, [response("o/a", "contributors", [{}, {"contributions": None}])]
    )
    contributors = payloads.read_contributor_payloads(responses).orderBy("position")
    assert values(contributors, "repo_id", "username", "contributions") == [
        (None, None, 0),
        (None, None, None),
    ]


def test_body_length_counts_code_points_without_truncation(table):
    elements = [
        make_release_body(body="a\U0001f680é\r\n "),
        make_release_body(body="x" * 300_000),
    ]
    assert collect_parsed_releases(table, elements, "body_length") == [(6,), (300_000,)]


def test_page_limit_is_applied_before_filtering_drafts(table):
    drafts = [
        {"tag_name": "v0"},
        make_release_body(published_at=None),
        make_release_body(published_at=""),
        None,
    ]
    assert collect_parsed_releases(
        table, drafts + [make_release_body()] * 30, "position"
    ) == [(n,) for n in range(5, 31)]


def test_timestamp_parsing_preserves_wall_clock_time(table):
    cases = {
        "2024-01-01T23:30:00Z": datetime(2024, 1, 1, 23, 30),
        "2024-01-01T23:30:00.25-0700": datetime(2024, 1, 1, 23, 30, 0, 250_000),
        "2024-01-01 23:30+09": datetime(2024, 1, 1, 23, 30),
        "20240101T233000,5Z": datetime(2024, 1, 1, 23, 30, 0, 500_000),
        "2024-02-29": datetime(2024, 2, 29),
        "20240101T1030Z": datetime(2024, 1, 1, 10, 30),
        "2024-W01-1T10:00:00Z": datetime(2024, 1, 1, 10),
        "2020W537T10": datetime(2021, 1, 3, 10),
        "2024-001T10:00:00Z": datetime(2024, 1, 1, 10),
        "2024-366T10.5": datetime(2024, 12, 31, 10, 30),
        "2016-12-31T23:59:60Z": datetime(2017, 1, 1),
        "2024-01-01T24:00:00+01:00": datetime(2024, 1, 2),
        "2024-01-01T10:00:00.9999999": datetime(2024, 1, 1, 10, 0, 0, 999_999),
        "2024-01-01 10": None,
        "2024-W53-1T10:00:00Z": None,
        "2023-366T10:00:00Z": None,
        "2024-01-01T24:00:01Z": None,
        "2024-01-01T10:30:60Z": None,
        "2024-01-01T1030": None,
        "2023-02-29T00:00:00Z": None,
        "2024-1-1T1:2:3": None,
        "2024-01-01T23:30:00+25:00": None,
        "2024-01-01T23:30:00Z\n": None,
        "now": None,
    }
    parsed = collect_parsed_releases(
        table, [make_release_body(published_at=text) for text in cases], "published_at"
    )
    assert parsed == [(expected,) for expected in cases.values()]


def test_repo_body_must_be_single_valid_json_object(table):
    repo_json = json.dumps(make_repo_body(1))
    valid = [repo_json, f" \n{repo_json}\r\n", "{}"]
    invalid = [
        repo_json[:-1],
        f"{repo_json}x",
        f"{repo_json},{repo_json}",
        f"{repo_json}]",
        f"[{repo_json}]",
        "{'id': 1}",
        '{"id": 1,}',
    ]
    invalid += ['{"id": NaN}', '{"id": 01}', "null", "", "<html></html>"]
    responses = table(
        API_RESPONSES, [response(body, "repo", body) for body in valid + invalid]
    )
    parsed = payloads.read_repo_payloads(responses, table(WATCHLIST, []))
    assert sorted(values(parsed, "requested_name")) == sorted((body,) for body in valid)


def test_duplicate_json_key_uses_last_value(table):
    responses = table(
        API_RESPONSES, [response("o/a", "repo", '{"id": 1, "\\u0069d": 2, "ID": 3}')]
    )
    assert values(
        payloads.read_repo_payloads(responses, table(WATCHLIST, [])), "repo_id"
    ) == [(2,)]


def test_each_violation_reports_first_failed_rule(table):
    body = make_repo_body(
        2**63,
        name=None,
        full_name="n" * 256,
        language="l" * 100,
        created_at="soon",
        description=1,
    )
    body |= {"stargazers_count": 2**31, "forks_count": "1", "open_issues_count": 1.0}
    del body["watchers_count"]
    violations = payloads.column_violations(
        table(API_RESPONSES, [response("o/a", "repo", body)] * 2)
    )
    assert sorted(values(violations, "json_key", "rule")) == [
        ("created_at", "bad_timestamp"),
        ("description", "wrong_type"),
        ("forks_count", "wrong_type"),
        ("full_name", "too_long"),
        ("id", "out_of_range"),
        ("name", "null"),
        ("open_issues_count", "wrong_type"),
        ("stargazers_count", "out_of_range"),
        ("watchers_count", "missing"),
    ]


def test_failed_stage_blocks_only_later_stages_of_same_visit(table):
    visits = {
        "sound": ({}, 4),
        "no releases yet": ({"releases": []}, 4),
        "bad draft": ({"releases": [{"tag_name": "t" * 101}]}, 4),
        "bad beyond the page": ({"contributors": [{}] * 50 + [None]}, 4),
        "no repo response": ({"repo": None}, 0),
        "text for a counter": ({"repo": make_repo_body(1, forks_count="1.2k")}, 1),
        "long tag": (
            {"releases": [make_release_body(), make_release_body("t" * 101)]},
            2,
        ),
        "null release": ({"releases": [None]}, 2),
        "empty body": ({"contributors": ""}, 3),
    }
    rows = [
        row
        for name, (bodies, _) in visits.items()
        for row in make_visit(name, 1, **bodies)
    ] + make_visit("Sound", 1)
    watchlist = table(WATCHLIST, [{"requested_name": name} for name in visits])
    validated = collection.validate_visits(table(API_RESPONSES, rows), watchlist)
    assert dict(values(validated, "requested_name", "stages_passed")) == {
        name: n for name, (_, n) in visits.items()
    }


def test_arbitrarily_large_integers_are_reported_as_out_of_range(table):
    counters = {
        "stargazers_count": 10**38,
        "forks_count": -(10**400),
        "watchers_count": 7.5,
    }
    responses = table(
        API_RESPONSES, [response("o/a", "repo", make_repo_body(10**37, **counters))]
    )
    assert dict(values(payloads.column_violations(responses), "json_key", "rule")) == {
        **dict.fromkeys(["id", "stargazers_count", "forks_count"], "out_of_range"),
        "watchers_count": "wrong_type",
    }


def test_failures_are_classified_by_reason(table):
    invalid_releases = [
        make_release_body(),
        make_release_body(tag=5, name=5),
        make_release_body(body=5),
    ]
    rows = [
        *make_visit("fine", 1),
        *make_visit("no releases", 1, releases=None),
        response("timeout", "repo", make_repo_body(1), status=None),
        response("gone", "repo", "<html>", status=404),
        *make_visit("cut off", 1, contributors='[{"login"'),
        *make_visit("null", 1, releases="null"),
        *make_visit("no object", 1, contributors=[{"login": 5}, 7]),
        *make_visit("two rules", 1, repo=make_repo_body(1, name=None, forks_count="x")),
        *make_visit("counter", 1, repo=make_repo_body(1, forks_count="x")),
        *make_visit("items", 1, releases=invalid_releases),
    ]
    watchlist = table(WATCHLIST, [*rows, {"requested_name": "never asked"}])
    reasons = collection.failure_reasons(
        table(API_RESPONSES, rows * 2), watchlist
    ).drop("collected_at")
    assert {
        name: tuple(value for value in rest if value is not None)
        for name, *rest in values(reasons)
    } == {
        "never asked": ("repo", "missing"),
        "no releases": ("releases", "missing"),
        "timeout": ("repo", "timeout"),
        "gone": ("repo", "http_status", 404),
        "cut off": ("contributors", "invalid_json", 200),
        "null": ("releases", "wrong_shape", 200),
        "no object": ("contributors", "wrong_shape", 200),
        "two rules": ("repo", "column_rule", 200, 0, "name", "null"),
        "counter": ("snapshot", "column_rule", 200, 0, "forks_count", "wrong_type"),
        "items": ("releases", "column_rule", 200, 2, "name", "wrong_type"),
    }
