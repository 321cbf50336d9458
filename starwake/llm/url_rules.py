"""Allow or block URLs by host and path, using only DataFrame functions.

To avoid comparing every URL with every rule, each URL is expanded into the few host-suffix and path-prefix expressions
that could match a rule. These are joined to the rules on a prefix of their SHA-256, which keeps the join key short.
Each match is then verified against the full digest, and the rule with the highest precedence is applied.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    flatten,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from starwake.llm.frames import lookup_join, null_to_empty, pack_columns, unpack_columns
from starwake.operators import skew
from starwake.operators.grids import create_literal_df
from starwake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small, non-empty list of ``(verdict, host, path)`` rules. Read large lists from a file."""
    columns = dict.fromkeys(("verdict", "host", "path"), "string")
    return create_literal_df(
        spark, (dict(zip(columns, rule)) for rule in rules), columns
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add ``host``, ``path``, the applied ``rule`` (null if none matches) and ``verdict`` to every row.

    ``rules`` has any number of rows of ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. Precedence is by longest rule, then longest host, then block over allow.
    A rule with a null path matches every path; rules with a missing host or an unknown verdict are ignored.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, and is ASCII-lowercased. A URL that is null or has no
    ``://`` has an empty host and path and gets the ``default``. Duplicate rows and null ids are evaluated normally.
    Other columns pass through unless their names collide with an output column. Empty input returns an empty result.
    """
    output_columns = {name: col(name) for name in ("host", "path", "rule", "verdict")}
    return unpack_columns(
        _evaluate_rules(pages, rules, default, id_column, url_column, prefix_bytes),
        **output_columns
    )


def filter_allowed_pages(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return the rows that ``apply_url_rules`` allows, unchanged."""
    evaluated = _evaluate_rules(
        pages, rules, default, id_column, url_column, prefix_bytes
    )
    return unpack_columns(evaluated.filter(col("verdict") == ALLOW))


def _evaluate_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str,
    id_column: str,
    url_column: str,
    prefix_bytes: int,
) -> DataFrame:
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "The default must be allow or block, and a hash prefix 1 to 7 bytes long."
        )
    host, path = (
        regexp_extract(null_to_empty(url_column), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    # Include the id in the join key so that a URL shared by many pages doesn't become a hot key.
    urls = pack_columns(pages, id=col(id_column), host=_lower_ascii(host), path=path)
    urls = urls.withColumn("page", struct("id", "host", "path"))

    rule_index = materialize(_build_rule_index(rules, prefix_bytes))
    label_counts, path_lengths = rule_index.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()
    expanded = urls.select(
        "page",
        explode(_url_lookup_expressions(label_counts, path_lengths)).alias(
            "expression"
        ),
    )
    lookup_keys = expanded.withColumn(
        "prefix", _hash_prefix(col("expression"), prefix_bytes)
    )
    prefix_matches = lookup_join(
        lookup_keys, rule_index.select("prefix", "digest", "decision"), ["prefix"]
    )
    verified_decision = when(
        _digest(col("expression")) == col("digest"), col("decision")
    )
    decisions = prefix_matches.groupBy("page").agg(
        F.max(verified_decision).alias("decision")
    )
    verdict = coalesce("decision.verdict", lit(default))
    with_decisions = skew.split_join(urls, decisions, ["page"], "left")
    return with_decisions.withColumns(
        {"rule": col("decision.rule"), "verdict": verdict}
    )


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return each rule's hashes, host label count, path length and ``decision``, a struct that sorts by precedence."""
    host = _lower_ascii(col("host"))
    path = null_to_empty("path")
    rule = concat(host, path)
    precedence = [
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        "verdict",
    ]
    # A URL's path is empty or begins at the first slash, so a rule of any other form can never match.
    is_valid = host.rlike("^[^/]+$") & ((path == "") | path.startswith("/"))
    rule_index = rules.filter(is_valid & col("verdict").isin(ALLOW, BLOCK)).select(
        _hash_prefix(rule, prefix_bytes).alias("prefix"),
        _digest(rule).alias("digest"),
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        struct(*precedence, rule.alias("rule")).alias("decision"),
    )
    return rule_index.distinct()


def _url_lookup_expressions(
    label_counts: Sequence[int], path_lengths: Sequence[int]
) -> Column:
    """Return all host-suffix and path-prefix combinations, limited to the sizes that occur in the rules."""
    counts, lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in (label_counts, path_lengths)
    )
    suffixes = transform(
        counts,
        lambda count: call_function("substring_index", col("host"), lit("."), -count),
    )
    prefixes = array_distinct(transform(lengths, lambda length: left("path", length)))
    return flatten(
        transform(
            array_distinct(suffixes),
            lambda suffix: transform(prefixes, lambda prefix: concat(suffix, prefix)),
        )
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _hash_prefix(expression: Column, prefix_bytes: int) -> Column:
    return conv(substring(sha2(expression, 256), 1, 2 * prefix_bytes), 16, 10).cast(
        "long"
    )
