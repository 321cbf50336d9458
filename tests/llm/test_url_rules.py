import random
import re
from collections import Counter

from starwake.llm import frames
from starwake.llm.queries import URL_RULES
from starwake.llm.url_rules import (
    filter_allowed_pages,
    apply_url_rules,
    create_rule_table,
)
from tests.llm.corpus import with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string"
LONG_HOST = "a." * 5_000 + "com"
LONG_PATH = "/de/" + "b" * 50_000
# Synthetic URLs mapped to the expected (host, path, rule, verdict).
CASES = {
    "https://A.Example.ORG/en/123?x=/y#z": (
        "a.example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "https://example.org": ("example.org", "", None, "allow"),
    "https://example.org?/es/": ("example.org", "", None, "allow"),
    "https://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "x://É.com/de/\nhttp://a.org/": (
        "É.com",
        "/de/\nhttp://a.org/",
        "com/de/",
        "block",
    ),
    f"http://{LONG_HOST}{LONG_PATH}": (LONG_HOST, LONG_PATH, "com/de/", "block"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_url_cases_match_expected_results(spark):
    rows = [*enumerate(CASES), (0, next(iter(CASES))), (None, next(iter(CASES)))]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "host", "page"
    )
    result = apply_url_rules(pages, create_rule_table(spark, URL_RULES))
    actual = Counter(
        (row.page_id, row.page, row.host, row.path, row.rule, row.verdict)
        for row in result.collect()
    )
    assert actual == Counter((page_id, "mine", *CASES[url]) for page_id, url in rows)
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop",
        result._jdf.queryExecution().executedPlan().toString(),
    )
    allowed = filter_allowed_pages(
        pages, create_rule_table(spark, URL_RULES), default="block"
    )
    assert allowed.columns == pages.columns and sorted(
        row.page_id for row in allowed.collect()
    ) == [1, 2, 3]


def test_prefix_collisions_and_overlapping_rules_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(0)

    def generate_host_and_path(num_labels: int) -> tuple[str, str]:
        return ".".join(rng.choices("abcdef", k=num_labels)), "/" + "".join(
            rng.choices("xy/", k=rng.randrange(4))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(rng.randint(2, 3)))
        for _ in range(200)
    ]
    urls = [generate_host_and_path(rng.randint(1, 4)) for _ in range(300)]
    invalid_rules = [
        ("block", None, "/"),
        ("maybe", "a", "/"),
        (None, "b", "/"),
        ("block", "c/", "x"),
    ]
    rules_df = spark.createDataFrame(
        rules + invalid_rules, "verdict string, host string, path string"
    )
    pages = spark.createDataFrame(
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(urls)],
        PAGE_SCHEMA,
    )

    def match_rule(host: str, path: str) -> tuple:
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        return (best[1] + best[2], best[0]) if best else (None, "allow")

    actual = {
        row.page_id: (row.rule, row.verdict)
        for row in apply_url_rules(pages, rules_df, prefix_bytes=1).collect()
    }
    assert actual == {n: match_rule(*url_parts) for n, url_parts in enumerate(urls)}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], PAGE_SCHEMA)
    rules = create_rule_table(spark, URL_RULES)
    assert apply_url_rules(pages.limit(0), rules).count() == 0
    assert apply_url_rules(pages, rules.limit(0)).first()[-2:] == (None, "allow")
