"""Small tables covering the edge cases the schemas allow. All names, notes and malformed bodies are synthetic.

They include hot keys, ties, nulls, extreme counter values, text outside the Basic Multilingual Plane, and timestamps
that fall in a DST gap in some time zones.
"""

import json
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparison import INPUT_TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

DAYS = [date(2025, 1, 20) + timedelta(days=n) for n in range(52)]
REPO_IDS = [-7, 0, *range(1, 57), 2**40, 2**62]
UNKNOWN_IDS = [900, 901]
NAMES = ["a/b", "A/b", "a/b ", "no-slash", "/rootless", "z/￿", "z/\U0001f680", "é/x/y"]
LANGUAGES = ["Go", "Go", "Go", "go", "C++", "", None]
TAGS = [
    "v1.0.0",
    "1.2.0",
    "core/v0.00.1",
    "1.2.0-rc.1",
    "2.0.0\n",
    "v.1.0.00",
    "a1.2.3.4",
    "١.٢.٣",
    "",
    None,
]
NOTES = [
    "",
    "## Fixes\r\n- mend the cache\r\n* mend the parser\r\n\r\nhttps://code.example/1 HTTP://no http://yes",
    "#nospace\n####### seven\n  ###   \n\t# padded\n- \n-x\n   * inner\rsame line - same line\n\x0b",
    "BREAKING: the cache moved \U0001f680",
    "breaKing news about the parser",
]
TIMES = [
    "2025-03-09T02:30:00Z",
    "2025-03-01T23:30:00.123456-07:00",
    "2025-02-27T01:02:03+09:00",
    "2025-02-20",
]
INVALID_TIMES = [
    "soon",
    "2025-02-30T00:00:00Z",
    "2025",
    " 2025-03-01T00:00:00Z",
    "2025-03-01T25:00:00Z",
    17,
    False,
]
RUNS = [
    datetime(2025, 2, 10, 6),
    datetime(2025, 3, 9, 1, 45),
    datetime(2025, 3, 11, 6),
    datetime(2025, 3, 11, 23, 50),
    datetime(2025, 3, 12, 6, 0, 0, 250),
    datetime(2025, 3, 13, 6),
]
ABSENT = object()


def write_tables(output_dir: Path, rows: dict[str, list[tuple]]) -> str:
    """Write each input table to ``output_dir`` as Parquet. Tables missing from ``rows`` are written empty."""
    for spec in INPUT_TABLES:
        schema = pa.schema(
            [(name, ARROW_TYPES[sql_type]) for name, sql_type in spec.columns.items()]
        )
        records = [
            dict(zip(spec.columns, row, strict=True)) for row in rows.get(spec.name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{spec.name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    requested = [*NAMES, *(f"asked/{n}" for n in range(30))]
    rows = {
        "repositories": [_generate_repository(rng, repo_id) for repo_id in REPO_IDS],
        "repo_snapshots": [
            row
            for repo_id in REPO_IDS[:-3] + UNKNOWN_IDS
            for row in _generate_snapshots(rng, repo_id)
        ],
        "releases": _generate_releases(rng),
        "contributors": _generate_contributors(rng),
        "api_responses": [
            row
            for run in RUNS
            for name in requested
            for row in _generate_visit(rng, run, name, requested)
        ],
        "watchlist": [
            (name,) for name in [*requested[1:], *requested[1:4], "never/asked"]
        ],
        "trend_selections": list(
            enumerate(
                [None, [], ["crowd/ed", "a/b", "a/b"], [None, "A/B"], NAMES, None]
            )
        ),
    }
    for table_rows in rows.values():
        rng.shuffle(table_rows)
    return rows


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object, share: float = 0.06
) -> object:
    return rng.choice(edge_cases or [None]) if rng.random() < share else default


def _generate_repository(rng: random.Random, repo_id: int) -> tuple:
    full_name = "crowd/ed" if 18 <= repo_id < 54 else rng.choice(NAMES)
    description = rng.choice(
        [None, "", " ", "!!!", "a fast cache", "a slow parser", "工具 \U0001f680"]
    )
    created_at = _maybe_edge_case(
        rng, datetime(rng.choice([2019, 2020]), 12, 31, 23, 59)
    )
    return (
        repo_id,
        "name",
        full_name,
        description,
        rng.choice(LANGUAGES),
        created_at,
        _maybe_edge_case(rng, RUNS[-1]),
    )


def _generate_snapshots(rng: random.Random, repo_id: int) -> list[tuple]:
    stars = rng.choice([0, 0, 3, 90, 990, 9_990])
    rows = []
    for day in DAYS[rng.choice([0, 0, 0, 20, 51]) : rng.choice([52, 52, 52, 52, 30])]:
        stars += rng.choice([0, 0, 0, 1, 2, -1]) + _maybe_edge_case(rng, 0, 60, -45)
        in_gap = repo_id % 9 == 4 and DAYS[3] < day < DAYS[45]
        if not in_gap and day not in DAYS[21:23] and rng.random() < 0.9:
            reported_stars = (
                rng.choice([2**31 - 1, -(2**31)])
                if repo_id == 5
                else _maybe_edge_case(rng, stars, None, 0)
            )
            forks = _maybe_edge_case(rng, rng.choice([0, 3, 6]))
            issues = _maybe_edge_case(rng, rng.randrange(repo_id % 3 + 1))
            rows.append((repo_id, day, reported_stars, forks, issues, 7))
    return rows


def _generate_releases(rng: random.Random) -> list[tuple]:
    release_keys = [
        (rng.choice([*REPO_IDS, *UNKNOWN_IDS, None]), rng.choice(TAGS))
        for _ in range(200)
    ]
    release_keys += [(3, f"nightly-{n}") for n in range(90)]
    rows = []
    for index, (repo_id, tag) in enumerate(release_keys):
        published_at = datetime.combine(
            rng.choice(DAYS),
            rng.choice([time(0), time(2, 30), time(23, 59, 59, 999_999)]),
        )
        length = rng.choice([0, -1, 1, 100, 101, 101, 40_000, 2**31 - 1])
        is_prerelease = rng.random() < 0.15
        for _ in range(400 if index == 0 else rng.randrange(1, 5)):
            values = (
                _maybe_edge_case(rng, published_at),
                _maybe_edge_case(rng, length, None, 55),
                _maybe_edge_case(rng, is_prerelease, None, False),
            )
            rows.append(
                (
                    repo_id,
                    tag,
                    rng.choice(["", "named", None]),
                    *values,
                    _maybe_edge_case(rng, RUNS[0]),
                )
            )
    ids = rng.sample(range(-50, 10**12), len(rows))
    return [(row_id, *row) for row_id, row in zip(ids, rows)]


def _generate_contributors(rng: random.Random) -> list[tuple]:
    users_by_repo = {
        repo_id: {f"solo{repo_id}", "ci[bot]"}
        for repo_id in [*REPO_IDS[:-1], *UNKNOWN_IDS, None]
    }
    for repo_id in range(1, 18):
        users_by_repo[repo_id].add(f"chain{repo_id}")
        users_by_repo[repo_id + 1 if repo_id != 11 else 900].add(f"chain{repo_id}")
    for repo_id in range(18, 46):
        users_by_repo[repo_id] |= {
            "hub",
            *rng.sample(["Hub", "", "x[BOT]", "￿", "\U0001f680", "h5", "h6", "h7"], 5),
        }
    for repo_id in range(46, 54):
        users_by_repo[repo_id] = {"m1", "m2", "m3", *(["m4"] if repo_id > 51 else [])}
    users_by_repo[20] |= {f"crowd{n}" for n in range(70)}
    rows = []
    for repo_id, usernames in users_by_repo.items():
        snapshot_dates = [day for day in DAYS if rng.random() < 0.85]
        for username in [*sorted(usernames), None]:
            total = rng.choice([0, 5, 5, 2**31 - 200])
            for day in snapshot_dates[rng.choice([0, 0, 5, 20, 40]) :]:
                total += rng.choice([0, 0, 0, 0, 0, 0, 0, 1, 3, -1])
                for _ in range(_maybe_edge_case(rng, 1, 0, 0, 2)):
                    rows.append(
                        (
                            repo_id,
                            username,
                            _maybe_edge_case(rng, total, None, total - 1),
                            _maybe_edge_case(rng, day),
                        )
                    )
    return rows


def _make_json_object(**fields: object) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}


def _generate_repo_body(rng: random.Random, repo_id: int) -> dict:
    def generate_count() -> object:
        edge_cases = (None, ABSENT, 2**31, -(2**31) - 1, "7", 7.0, True)
        return _maybe_edge_case(
            rng, rng.choice([7, 7, 2**31 - 1]), *edge_cases, share=0.03
        )

    return _make_json_object(
        owner={"id": 1, "name": "nested"},
        id=_maybe_edge_case(rng, repo_id, None, ABSENT, "3", 2**63, 10**30, 1.5),
        name=_maybe_edge_case(
            rng, "name", None, ABSENT, "\U0001f680" * 255, "n" * 256, 5
        ),
        full_name=_maybe_edge_case(
            rng, rng.choice(["a/b", "a/b", "new/name"]), None, ABSENT, ["a/b"]
        ),
        description=_maybe_edge_case(
            rng, "same", None, ABSENT, "", ' "quoted"\n', {"a": 1}, share=0.3
        ),
        language=_maybe_edge_case(
            rng, "Go", None, ABSENT, "l" * 100, "l" * 101, share=0.15
        ),
        created_at=_maybe_edge_case(
            rng, rng.choice(TIMES), None, ABSENT, "", *INVALID_TIMES
        ),
        stargazers_count=generate_count(),
        forks_count=generate_count(),
        open_issues_count=_maybe_edge_case(rng, 1),
        watchers_count=7,
        **{
            rng.choice(["ID", "a.b", "", "é\"'"]): rng.choice(
                [1, 2.5, 1e300, None, False, [], "x"]
            )
        },
    )


def _generate_release_body(rng: random.Random, share: float) -> dict:
    return _make_json_object(
        tag_name=_maybe_edge_case(
            rng, rng.choice([*TAGS, ABSENT, "t" * 100]), "t" * 101, 12, share=share
        ),
        name=_maybe_edge_case(
            rng, rng.choice(["named", None, ABSENT]), "n" * 256, share=share
        ),
        published_at=_maybe_edge_case(
            rng,
            rng.choice([*TIMES, *TIMES, None, ABSENT, ""]),
            *INVALID_TIMES,
            share=share,
        ),
        body=_maybe_edge_case(
            rng, rng.choice([*NOTES, None, ABSENT]), 3, [], share=share
        ),
        prerelease=_maybe_edge_case(
            rng, rng.choice([False, True, None, ABSENT]), "false", 0, share=share
        ),
    )


def _generate_contributor_body(rng: random.Random, share: float) -> dict:
    return _make_json_object(
        login=_maybe_edge_case(
            rng,
            rng.choice(["hub", "Hub", "ci[bot]", "new", "", None, ABSENT]),
            "u" * 256,
            9,
            share=share,
        ),
        contributions=_maybe_edge_case(
            rng, rng.choice([rng.randrange(99), None, ABSENT]), 2**31, "1", share=share
        ),
    )


def _generate_visit(
    rng: random.Random, run: datetime, name: str, requested_names: list[str]
) -> list[tuple]:
    def generate_page(make_item, size: int) -> list:
        if rng.random() < 0.05:
            return [make_item(rng, 0) for _ in range(size)] + [
                make_item(rng, 1),
                None,
                make_item(rng, 0),
            ]
        return [
            _maybe_edge_case(rng, make_item(rng, 0.015), None, 4, [], share=0.015)
            for _ in range(rng.randrange(5))
        ]

    index = requested_names.index(name)
    payloads = {
        "repo": _generate_repo_body(
            rng, 20 if index % 3 == 0 else index if index < 28 else 1_000 + index % 4
        ),
        "releases": generate_page(_generate_release_body, 30),
        "contributors": generate_page(_generate_contributor_body, 50),
    }
    rows = []
    for endpoint, payload in payloads.items():
        text = json.dumps(
            payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        body = _maybe_edge_case(
            rng,
            text,
            text[:-1],
            text + "]",
            text + text,
            "",
            "<html>",
            "null",
            "{}",
            "[{}]",
            None,
        )
        status = _maybe_edge_case(
            rng,
            200,
            304,
            400,
            403,
            429,
            500,
            None,
            share=0.7 if index % 10 == 1 else 0.05,
        )
        day = run.date() + timedelta(days=run.hour == 23 and rng.random() < 0.5)
        delay = timedelta(minutes=rng.choice([0, 10, 25, 60, 60.000001, 3_000, 45_000]))
        rows += [
            (run, day, name, endpoint, status, body, run + delay)
        ] * _maybe_edge_case(rng, 1, 0, 2, 9, share=0.1)
    return rows
