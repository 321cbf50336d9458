"""Audits of raw responses for what the stored tables don't capture: renames, stale names and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    map_entries,
    max_by,
    min_by,
    row_number,
    schema_of_variant,
    size,
    struct,
    when,
)

from starwake.functions.json_values import json_type
from starwake.functions.nulls import known
from starwake.operators import payloads, skew
from starwake.sources.scratch import materialize


def valid_repo_observations(responses: DataFrame, *columns: str) -> DataFrame:
    """Return parsed repo responses whose id, full name and given columns all pass validation."""
    selected_columns = {"repo_id", "full_name", *columns}
    fields = tuple(
        field
        for field in payloads.REPOSITORY_FIELDS
        if field.column in selected_columns
    )
    return (
        payloads.read_visits(responses, [payloads.Endpoint("repo", fields)])
        .filter(known("repo") & (size("repo.violations") == 0))
        .select(*payloads.VISIT_KEY, *payloads.get_field_paths("repo", fields))
    )


def repository_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each repository's name, description and language."""
    state = struct("full_name", "description", "language")
    history_window = Window.partitionBy("repo_id").orderBy("collected_at")
    return (
        valid_repo_observations(responses, "description", "language")
        .groupBy("repo_id", "collected_at")
        .agg(min_by(state, "requested_name").alias("state"))
        .withColumn(
            "is_repeat", col("state").eqNullSafe(lag("state").over(history_window))
        )
        .filter(~col("is_repeat"))
        .select(
            "repo_id",
            row_number().over(history_window).alias("version"),
            "state.*",
            col("collected_at").alias("valid_from"),
            lead("collected_at").over(history_window).alias("valid_to"),
        )
    )


def repository_name_conflicts(
    repositories: DataFrame, responses: DataFrame
) -> DataFrame:
    """Find stored repositories that were renamed, share a name, or are collected under several names."""
    observed_names = (
        valid_repo_observations(responses)
        .groupBy("repo_id", "requested_name")
        .agg(F.max(struct("collected_at", "requested_name", "full_name")).alias("last"))
        .groupBy("repo_id")
        .agg(
            F.max("last").full_name.alias("current_name"),
            count("*").alias("requested_names"),
        )
    )
    stored_names = repositories.select("repo_id", col("full_name").alias("stored_name"))
    return (
        skew.with_group_stats(
            stored_names, ["stored_name"], "repo_id", ids_with_name=count("*")
        )
        .join(observed_names, "repo_id", "left")
        .select(
            "repo_id",
            "stored_name",
            "current_name",
            coalesce(col("current_name") != col("stored_name"), lit(False)).alias(
                "renamed"
            ),
            "ids_with_name",
            coalesce("requested_names", lit(0)).alias("requested_names"),
        )
        .filter(
            col("renamed") | (col("ids_with_name") > 1) | (col("requested_names") > 1)
        )
    )


def watchlist_coverage(
    watchlist: DataFrame, responses: DataFrame, repositories: DataFrame
) -> DataFrame:
    """Return occurrence counts and the latest status for every watched, requested or stored name."""
    name = col("requested_name").alias("name")
    repo_run = when(col("endpoint") == "repo", col("collected_at"))
    request_stats = (
        responses.groupBy(name, "collected_at")
        .agg(
            F.max(repo_run).alias("repo_run"),
            max_by("status", repo_run).alias("status"),
        )
        .groupBy("name")
        .agg(
            count("*").alias("runs_requested"),
            count_if(payloads.is_successful_response()).alias("runs_answered"),
            max_by("status", "repo_run").alias("last_status"),
        )
    )
    watchlist_counts = watchlist.groupBy(name).agg(
        count("*").alias("watchlist_entries")
    )
    stored_counts = repositories.groupBy(col("full_name").alias("name")).agg(
        count("*").alias("stored_ids")
    )
    count_columns = [
        "watchlist_entries",
        "stored_ids",
        "runs_requested",
        "runs_answered",
    ]
    return (
        watchlist_counts.unionByName(stored_counts, allowMissingColumns=True)
        .unionByName(request_stats, allowMissingColumns=True)
        .groupBy("name")
        .agg(
            *(F.max(column).alias(column) for column in [*count_columns, "last_status"])
        )
        .fillna(0, subset=count_columns)
    )


def payload_schema_drift(responses: DataFrame) -> DataFrame:
    """Report the frequency and first and last occurrence of each top-level key and JSON type in usable responses."""
    bodies = [
        struct(
            lit(spec.name).alias("endpoint"),
            expr(spec.elements("map<string, variant>")).alias("objects"),
        )
        for spec in payloads.ENDPOINTS
    ]
    # Append a null sentinel entry to each object so that the same aggregation also counts the objects.
    entries = array_append(
        map_entries("object"), lit(None).cast("struct<key: string, value: variant>")
    )
    counts = materialize(
        payloads.build_raw_visits(responses)
        .select("collected_at", inline(array(*bodies)))
        .select("collected_at", "endpoint", explode("objects").alias("object"))
        .select("collected_at", "endpoint", inline(entries).alias("json_key", "value"))
        .withColumn("kind", schema_of_variant("value"))
        .withColumn("json_type", expr(json_type("kind")))
        .groupBy("endpoint", "json_key", "json_type")
        .agg(
            count("*").alias("objects"),
            F.min("collected_at").alias("first_seen"),
            F.max("collected_at").alias("last_seen"),
        )
    )
    share = (col("objects") / col("all_objects")).alias("share")
    return (
        skew.with_group_stats(
            counts, ["endpoint"], "json_key", all_objects=F.max("objects")
        )
        .filter(known("json_key"))
        .select(
            "endpoint",
            "json_key",
            "json_type",
            "objects",
            share,
            "first_seen",
            "last_seen",
        )
    )
