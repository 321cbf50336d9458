"""Window specs and shared transformations for the daily snapshots.

A repository has at most one snapshot per day, so a ``repo_id`` window partition is bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, max_by, unix_date

from starwake.functions.nulls import known


def snapshot_window() -> WindowSpec:
    """Return a window partitioned by repository and ordered by date, for row-based offsets and frames."""
    return Window.partitionBy("repo_id").orderBy("snapshot_date")


def date_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-repository range window from ``start`` to ``end`` days relative to the current snapshot."""
    return (
        Window.partitionBy("repo_id")
        .orderBy(unix_date("snapshot_date"))
        .rangeBetween(start, end)
    )


def lag_by_days(column: str, days: int) -> Column:
    """Return the repository's value exactly ``days`` days earlier, or null if it has no row on that date."""
    return F.max(column).over(date_range_window(-days, -days))


def change(column: str, window: WindowSpec) -> Column:
    """Return the difference from the previous row, computed as a long to avoid overflow."""
    return col(column).cast("long") - lag(column).over(window)


def with_totals_as_of(
    snapshots: DataFrame, event_dfs: Sequence[DataFrame], **totals: Column
) -> DataFrame:
    """Add running ``totals`` of each repository's events as of the snapshot date, including events with a null date.

    Each DataFrame in ``event_dfs`` must have at most one row per ``repo_id`` and ``snapshot_date``.
    """
    timeline = snapshots.withColumn("_is_snapshot", lit(True))
    for event_df in event_dfs:
        timeline = timeline.unionByName(event_df, allowMissingColumns=True)
    running_totals = {
        name: total.over(snapshot_window()) for name, total in totals.items()
    }
    return (
        timeline.withColumns(running_totals)
        .filter("_is_snapshot")
        .select(*snapshots.columns, *totals)
    )


def latest_date(df: DataFrame) -> Column:
    """Return the table's latest ``snapshot_date`` as a scalar subquery that allows partition pruning."""
    return df.agg(F.max("snapshot_date")).scalar()


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots on the table's latest date. Repositories with no snapshot on that date are omitted."""
    return snapshots.filter(col("snapshot_date") == latest_date(snapshots))


def last_known(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return each repository's latest snapshot in which all the given columns are non-null."""
    return (
        snapshots.filter(known(*columns))
        .groupBy("repo_id")
        .agg(
            F.max("snapshot_date").alias("snapshot_date"),
            *(max_by(column, "snapshot_date").alias(column) for column in columns),
        )
    )


def join_repositories(df: DataFrame, repositories: DataFrame) -> DataFrame:
    """Add ``full_name`` and ``language`` to per-snapshot rows, dropping rows with no matching repository."""
    return df.join(repositories.select("repo_id", "full_name", "language"), "repo_id")
