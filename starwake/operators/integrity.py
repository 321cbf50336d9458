"""Data quality checks for the stored tables. File storage enforces no key constraints, so these detect violations."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    inline,
    lag,
    lead,
    lit,
    sequence,
    size,
    struct,
)

from starwake.functions.nulls import known
from starwake.operators.merges import CONTRIBUTOR_KEY, COUNTER_COLUMNS, SNAPSHOT_KEY
from starwake.operators.releases import RELEASE_KEY
from starwake.operators.snapshots import snapshot_window, latest_date

NATURAL_KEYS = {
    "repositories": ["repo_id"],
    "repo_snapshots": SNAPSHOT_KEY,
    "releases": RELEASE_KEY,
    "contributors": CONTRIBUTOR_KEY,
}


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and null count for every column of each table, scanning each table once."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(name).alias("object_name"),
                lit(column).alias("column_name"),
                count("*").alias("row_count"),
                (count("*") - count(column)).alias("null_count"),
            )
            for column in table.columns
        ]
        return table.agg(array(*column_stats).alias("entries")).select(
            inline("entries")
        )

    return _union_by_name(profile_table(name, table) for name, table in tables.items())


def count_rows_per_repository(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each repository's rows in the child tables, for reconciliation between loads."""
    count_columns = ["snapshot_rows", "release_rows", "contributor_rows"]
    snapshot_stats = (
        tables["repo_snapshots"]
        .groupBy("repo_id")
        .agg(
            count("*").alias("snapshot_rows"),
            F.max("snapshot_date").alias("last_snapshot_date"),
            F.sum("stars").alias("star_sum"),
        )
    )
    release_counts = (
        tables["releases"].groupBy("repo_id").agg(count("*").alias("release_rows"))
    )
    contributor_counts = (
        tables["contributors"]
        .groupBy("repo_id")
        .agg(count("*").alias("contributor_rows"))
    )
    return (
        tables["repositories"]
        .join(snapshot_stats, "repo_id", "left")
        .join(release_counts, "repo_id", "left")
        .join(contributor_counts, "repo_id", "left")
        .fillna(0, subset=count_columns)
        .select(
            "repo_id",
            "full_name",
            "description",
            "language",
            *count_columns,
            "last_snapshot_date",
            "star_sum"
        )
    )


def find_orphan_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return referenced ids missing from ``repositories``, with row counts per table. Null ids are allowed."""
    references = _union_by_name(
        table.filter(known("repo_id")).select(lit(name).alias("table_name"), "repo_id")
        for name, table in tables.items()
        if name != "repositories"
    )
    return (
        references.groupBy("table_name", "repo_id")
        .agg(count("*").alias("row_count"))
        .join(tables["repositories"], "repo_id", "left_anti")
        .select("table_name", "repo_id", "row_count")
    )


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the natural keys that appear in more than one row. Keys containing a null are ignored."""
    key_counts = _union_by_name(
        tables[name]
        .filter(known(*key))
        .groupBy(lit(name).alias("table_name"), *key)
        .agg(count("*").alias("row_count"))
        .withColumnsRenamed({"username": "member", "release_tag": "member"})
        for name, key in NATURAL_KEYS.items()
    )
    duplicates = key_counts.filter(col("row_count") > 1)
    return duplicates.select(
        "table_name", "repo_id", "member", "snapshot_date", "row_count"
    )


def snapshot_gaps(snapshots: DataFrame) -> DataFrame:
    """Find missing date ranges between each repository's first snapshot and the table's latest date.

    ``outage_days`` counts the days in a gap on which no repository was collected.
    """
    date_col = col("snapshot_date")
    # The array has at most one entry per calendar day, regardless of table size.
    outage_dates = (
        snapshots.select(date_col)
        .distinct()
        .agg(
            array_except(
                sequence(F.min(date_col), F.max(date_col)), collect_list(date_col)
            )
        )
        .scalar()
    )
    gaps = (
        snapshots.select(
            "repo_id",
            date_col,
            lead(date_col).over(snapshot_window()).alias("resumed_on"),
        )
        .withColumn("gap_start", date_add(date_col, 1))
        .withColumn(
            "gap_end", coalesce(date_sub("resumed_on", 1), latest_date(snapshots))
        )
        .filter(col("gap_start") <= col("gap_end"))
        .withColumn("outages", outage_dates)
    )
    outages_in_gap = F.filter(
        "outages", lambda day: day.between(col("gap_start"), col("gap_end"))
    )
    return gaps.select(
        "repo_id",
        "gap_start",
        "gap_end",
        (datediff("gap_end", "gap_start") + 1).alias("missing_days"),
        col("resumed_on").isNull().alias("still_open"),
        size(outages_in_gap).alias("outage_days"),
    )


def find_counter_glitches(snapshots: DataFrame, threshold: int = 10) -> DataFrame:
    """Find counters that are 0 in one snapshot but at least ``threshold`` in both the previous and the next."""
    window = snapshot_window()
    counter_structs = [
        struct(
            lit(counter).alias("counter"),
            lag(counter).over(window).alias("value_before"),
            col(counter).alias("value"),
            lead(counter).over(window).alias("value_after"),
        )
        for counter in COUNTER_COLUMNS
    ]
    return (
        snapshots.withColumn("readings", array(*counter_structs))
        .select(*SNAPSHOT_KEY, inline("readings"))
        .filter(
            (col("value") == 0)
            & (col("value_before") >= threshold)
            & (col("value_after") >= threshold)
        )
        .drop("value")
    )
