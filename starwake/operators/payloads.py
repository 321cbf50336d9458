"""Parse raw responses into typed, validated values.

A *visit* is the three API calls made for one requested name in one collection run. A single aggregation combines
a visit's responses, so releases and contributors get their repository id without a join. It also deduplicates
redelivered responses. Bodies are repartitioned based on their measured size before sorting and parsing, so each
is parsed once and per-task work and memory are bounded regardless of the files' compression ratio.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    flatten,
    inline,
    lit,
    octet_length,
    struct,
    transform,
    when,
    xxhash64,
)

from starwake.functions.json_values import Field, LengthField, is_blank, let, parse_as
from starwake.functions.nulls import known
from starwake.sources.schemas import RESPONSE_KEY, VISIT_KEY

# Target uncompressed size of each partition of responses.
PARTITION_BYTES = 64 * 2**20
# Minimum partition size when spreading a small input across cores.
_MIN_PARTITION_BYTES = 2**20
# Deduplicate a response before the shuffle if its duplicates would add more than this to a single task.
DEDUP_THRESHOLD_BYTES = 4 * 2**20
_ROW_OVERHEAD_BYTES = 128
_REPARTITION_COLUMN = "_gathered"
# Putting the name first lets a join by name reuse the sort from the visit aggregation.
_NAME_FIRST_VISIT_KEY = VISIT_KEY[::-1]

REPOSITORY_FIELDS = (
    Field("id", "repo_id", "bigint", required=True, nullable=False),
    Field("name", "name", "string", max_length=255, required=True, nullable=False),
    Field(
        "full_name",
        "full_name",
        "string",
        max_length=255,
        required=True,
        nullable=False,
    ),
    Field("description", "description", "string"),
    Field("language", "language", "string", max_length=100),
    Field("created_at", "created_at", "timestamp_ntz", required=True),
)
COUNTER_FIELDS = (
    Field("stargazers_count", "stars", "int", required=True),
    Field("forks_count", "forks", "int", required=True),
    Field("open_issues_count", "open_issues", "int", required=True),
    Field("watchers_count", "watchers", "int", required=True),
)
RELEASE_FIELDS = (
    Field("tag_name", "release_tag", "string", max_length=100),
    Field("name", "release_name", "string", max_length=255),
    Field("published_at", "published_at", "timestamp_ntz"),
    LengthField("body", "body_length", "string"),
    Field("prerelease", "is_prerelease", "boolean", if_absent=False),
)
CONTRIBUTOR_FIELDS = (
    Field("login", "username", "string", max_length=255),
    Field("contributions", "contributions", "int", if_absent=0),
)


@dataclass(frozen=True)
class Endpoint:
    """An endpoint's response schema: a single object, or an array of objects if ``page_size`` is set.

    An object whose ``draft_key`` is absent, null or empty is a draft, and is skipped.
    """

    name: str
    fields: tuple[Field, ...]
    page_size: int | None = None
    draft_key: str | None = None

    def elements(self, schema: str | None = None) -> str:
        """Return SQL that parses a raw visit's full body as an array of ``schema``, by default one variant per field.

        Non-object elements are null. The array itself is null if the response is not usable.
        """
        body = f"{self.name}_body"
        schema = (
            schema
            or "struct<"
            + ", ".join(f"{field.key}: variant" for field in self.fields)
            + ">"
        )
        if self.page_size is None:
            return let(
                "single",
                parse_as(body, schema),
                "IF(single IS NULL, NULL, array(single))",
            )
        return parse_as(body, f"array<{schema}>")

    def items(self) -> Column:
        """Return the position, column values and violations of each non-draft element on the first page."""
        conversion_exprs = []
        column_exprs = []
        violation_exprs = []
        for field in self.fields:
            value_refs = (f"read.element.{field.key}", f"read.{field.key}")
            conversion_exprs.append(
                f"{field.convert(f'element.{field.key}')} AS {field.key}"
            )
            column_exprs.append(f"{field.stored(*value_refs)} AS {field.column}")
            violation_exprs.append(
                f"struct('{field.key}' AS json_key, {field.violation(*value_refs)} AS rule)"
            )

        page = f"slice({self.elements()}, 1, {self.page_size or 1})"
        position = "index + 1" if self.page_size else "0"
        parsed_items = f"""transform({page}, (element, index) -> struct(
            {position} AS position, element AS element, {", ".join(conversion_exprs)}
        ))"""
        if self.draft_key:
            is_draft = f"read.{self.draft_key} IS NULL AND {is_blank(f'read.element.{self.draft_key}')}"
            parsed_items = f"filter({parsed_items}, read -> read.element IS NULL OR NOT ({is_draft}))"
        return expr(f"""transform({parsed_items}, read -> struct(
            read.position AS position,
            read.element IS NOT NULL AS is_object,
            {", ".join(column_exprs)},
            filter(array({", ".join(violation_exprs)}), violation -> violation.rule IS NOT NULL) AS violations
        ))""")


REPO_ENDPOINT = Endpoint("repo", REPOSITORY_FIELDS + COUNTER_FIELDS)
RELEASES_ENDPOINT = Endpoint(
    "releases", RELEASE_FIELDS, page_size=30, draft_key="published_at"
)
CONTRIBUTORS_ENDPOINT = Endpoint("contributors", CONTRIBUTOR_FIELDS, page_size=50)
ENDPOINTS = (REPO_ENDPOINT, RELEASES_ENDPOINT, CONTRIBUTORS_ENDPOINT)
# For queries that need only the id from the repo response.
REPO_ID_ENDPOINT = Endpoint("repo", REPOSITORY_FIELDS[:1])


def is_successful_response() -> Column:
    """Return whether the response has a non-error status; false for a timeout."""
    return coalesce(col("status") < 400, lit(False))


def has_required_keys() -> Column:
    """Return whether a row's response key and snapshot date are non-null. Other rows are treated as not ingested."""
    return known(*RESPONSE_KEY, "snapshot_date")


def repartition_by_visit(
    responses: DataFrame,
    wanted: DataFrame | None = None,
    by: Sequence[str] = _NAME_FIRST_VISIT_KEY,
) -> DataFrame:
    """Return the responses of the ``wanted`` visits, partitioned so that grouping by visit needs no further shuffle.

    Aggregating strings requires a sort. Before a shuffle, that would sort all the bodies in a file split, which
    can be many times its size on disk. Measuring ``responses`` costs an extra scan. Some duplicates may be dropped.
    A marker column prevents the result from being repartitioned again. ``by`` is the visit key or a subset of it.
    """
    if wanted is None and _REPARTITION_COLUMN in responses.columns:
        return responses
    partition_keys = [
        column for column in by if wanted is None or column in wanted.columns
    ]
    responses, num_partitions = deduplicate_and_estimate_partitions(
        responses, estimate_row_sizes(responses)
    )
    partitioned = responses.repartition(num_partitions, *partition_keys)
    if wanted is not None:
        # Spark pushes a semi join below an aggregation only if it can be broadcast. Otherwise both sides are
        # already co-partitioned. Either way, the bodies are not shuffled again.
        deduplicated = partitioned.dropDuplicates([*_NAME_FIRST_VISIT_KEY, "endpoint"])
        partitioned = deduplicated.join(
            wanted.repartition(num_partitions, *partition_keys),
            partition_keys,
            "left_semi",
        )
    return partitioned.withColumn(_REPARTITION_COLUMN, lit(True))


def estimate_row_sizes(responses: DataFrame) -> DataFrame:
    """Return each row's key, date and estimated in-memory size in ``bytes``."""
    size = coalesce(octet_length("body"), lit(0)) + _ROW_OVERHEAD_BYTES
    return responses.select(*RESPONSE_KEY, "snapshot_date", size.alias("bytes"))


def deduplicate_and_estimate_partitions(
    responses: DataFrame, sizes: DataFrame
) -> tuple[DataFrame, int]:
    """Deduplicate heavily duplicated responses and return the result with a partition count based on ``sizes``.

    Adaptive query execution would coalesce partitions by compressed size, which is a poor estimate of body size.
    """
    key_hash = xxhash64(*RESPONSE_KEY)
    size_stats = sizes.groupBy(key_hash.alias("response")).agg(
        F.sum("bytes").alias("total"),
        (F.sum("bytes") - F.max("bytes") > DEDUP_THRESHOLD_BYTES).alias("is_flood"),
    )
    total_bytes, hot_keys = size_stats.agg(
        F.sum("total"), collect_list(when(col("is_flood"), col("response")))
    ).first()
    if hot_keys:
        # Including the body in the key makes this a hash aggregation that holds one copy of each response.
        deduplicated = responses.filter(key_hash.isin(hot_keys)).dropDuplicates(
            [*RESPONSE_KEY, "body"]
        )
        responses = responses.filter(~key_hash.isin(hot_keys)).unionByName(deduplicated)

    min_partitions, max_partitions = (
        math.ceil((total_bytes or 1) / size)
        for size in (PARTITION_BYTES, _MIN_PARTITION_BYTES)
    )
    return responses, max(
        min_partitions,
        min(max_partitions, responses.sparkSession.sparkContext.defaultParallelism),
    )


def combine_visits(partial_visits: DataFrame) -> DataFrame:
    """Merge partial visits into one row per visit. Repeated responses are exact duplicates, so any one can be kept."""
    value_columns = [
        column for column in partial_visits.columns if column not in VISIT_KEY
    ]
    aggregates = [
        first(column, ignorenulls=True).alias(column) for column in value_columns
    ]
    return (
        partial_visits.groupBy(*_NAME_FIRST_VISIT_KEY)
        .agg(*aggregates)
        .select(*VISIT_KEY, *value_columns)
    )


def _matches_endpoints(endpoints: Sequence[Endpoint]) -> Column:
    return (
        col("endpoint").isin([endpoint.name for endpoint in endpoints])
        & has_required_keys()
    )


def to_partial_visits(
    responses: DataFrame, endpoints: Sequence[Endpoint] = ENDPOINTS
) -> DataFrame:
    """Convert each response to a partial visit with three columns per endpoint, populated only for its own endpoint.

    The columns are ``<endpoint>_date``, ``<endpoint>_status`` and ``<endpoint>_body`` (null if the request failed).
    """
    names = [endpoint.name for endpoint in endpoints]
    columns = []
    for name in names:
        is_endpoint = col("endpoint") == name
        columns.append(when(is_endpoint, col("snapshot_date")).alias(f"{name}_date"))
        columns.append(when(is_endpoint, col("status")).alias(f"{name}_status"))
        columns.append(
            when(is_endpoint & is_successful_response(), col("body")).alias(
                f"{name}_body"
            )
        )
    return responses.filter(_matches_endpoints(endpoints)).select(*VISIT_KEY, *columns)


def build_raw_visits(
    responses: DataFrame,
    endpoints: Sequence[Endpoint] = ENDPOINTS,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Return one row per run and requested name, with the columns from ``to_partial_visits``.

    ``wanted`` lists the visits to keep, by ``requested_name`` and optionally ``collected_at``. Regardless of its
    size, the bodies are shuffled only once.
    """
    return combine_visits(
        to_partial_visits(
            repartition_by_visit(
                responses.filter(_matches_endpoints(endpoints)), wanted
            ),
            endpoints,
        )
    )


def build_raw_visits_by_name(
    responses: DataFrame, endpoints: Sequence[Endpoint]
) -> DataFrame:
    """Build raw visits partitioned by requested name, so a name's runs can be compared without another shuffle."""
    return build_raw_visits(
        repartition_by_visit(
            responses.filter(_matches_endpoints(endpoints)), by=["requested_name"]
        ),
        endpoints,
    )


def read_visits(
    responses: DataFrame,
    endpoints: Sequence[Endpoint] = ENDPOINTS,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Build raw visits and parse each body into an ``<endpoint>`` column holding an item or an array of items.

    That column is null if the response is missing or not usable. The page sizes limit the size of each row.
    """
    date_columns = [f"{endpoint.name}_date" for endpoint in endpoints]
    return build_raw_visits(responses, endpoints, wanted).select(
        *VISIT_KEY, *date_columns, parse_bodies(endpoints)
    )


def parse_bodies(endpoints: Sequence[Endpoint] = ENDPOINTS) -> Column:
    """Parse the bodies of raw visits into one column per endpoint, as described in ``read_visits``."""
    parsed = [
        (endpoint.items() if endpoint.page_size else endpoint.items()[0]).alias(
            endpoint.name
        )
        for endpoint in endpoints
    ]
    return with_pushdown_barrier(*parsed)


def with_pushdown_barrier(*columns: Column) -> Column:
    """Wrap the columns in a generator so that Catalyst can't inline their expressions into downstream filters."""
    return inline(array(struct(*columns)))


def get_field_paths(struct_column: str, fields: Sequence[Field]) -> list[str]:
    return [f"{struct_column}.{field.column}" for field in fields]


def explode_items(visits: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Explode an endpoint's array into one row per object, with the id from the same visit's repo response."""
    return (
        visits.withColumn("item", explode(endpoint.name))
        .filter("item.is_object")
        .select(
            *VISIT_KEY,
            "item.position",
            col(f"{endpoint.name}_date").alias("snapshot_date"),
            "repo.repo_id",
            *get_field_paths("item", endpoint.fields),
        )
    )


def read_repo_payloads(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return typed metadata and counters for every usable repo response. Invalid values become null."""
    watched_names = watchlist.select(
        "requested_name", lit(True).alias("listed")
    ).distinct()
    return (
        read_visits(responses, [REPO_ENDPOINT])
        .filter(known("repo"))
        .join(watched_names, "requested_name", "left")
        .select(
            *VISIT_KEY,
            col("repo_date").alias("snapshot_date"),
            known("listed").alias("watched"),
            *get_field_paths("repo", REPO_ENDPOINT.fields),
        )
    )


def read_release_payloads(
    responses: DataFrame, endpoint: Endpoint = RELEASES_ENDPOINT
) -> DataFrame:
    """Return typed rows for the published releases on the first page of every usable releases response."""
    return explode_items(
        read_visits(responses, [REPO_ID_ENDPOINT, endpoint]), endpoint
    ).drop("snapshot_date")


def read_contributor_payloads(
    responses: DataFrame, endpoint: Endpoint = CONTRIBUTORS_ENDPOINT
) -> DataFrame:
    """Return typed rows for the accounts on the first page of every usable contributors response."""
    return explode_items(read_visits(responses, [REPO_ID_ENDPOINT, endpoint]), endpoint)


def column_violations(responses: DataFrame) -> DataFrame:
    """Return one row per value in a usable response that violates a target column constraint, with the rule violated."""

    def get_item_violations(endpoint: Endpoint) -> Column:
        objects = F.filter(endpoint.items(), lambda item: item.is_object)
        name = lit(endpoint.name).alias("endpoint")
        return transform(
            objects, lambda item: struct(name, item.position, item.violations)
        )

    return (
        build_raw_visits(responses)
        .select(
            *VISIT_KEY,
            inline(flatten(array_compact(array(*map(get_item_violations, ENDPOINTS))))),
        )
        .select(*VISIT_KEY, "endpoint", "position", inline("violations"))
    )
