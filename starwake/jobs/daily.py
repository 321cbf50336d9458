"""End-to-end daily jobs."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from starwake.jobs import load, publish, setup, upkeep
from starwake.operators.grids import create_literal_df
from starwake.session import run_concurrently
from starwake.sources import files, scratch
from starwake.sources.tables import Tables
from starwake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableChange:
    """Load metrics for one table: the number of visits applied and the row counts before and after the load."""

    table_name: str
    applied: int
    rows_before: int
    rows_after: int


def collect_and_rank(
    warehouse: Warehouse,
    responses: DataFrame,
    watchlist: DataFrame,
    output_dir: str,
    database: str | None = None,
    steps: Sequence[load.Step] = load.ALL_STEPS,
) -> DataFrame:
    """Create missing tables, load the responses, and publish the load report and the ``leaderboard``.

    Returns the published leaderboard. To recover from an interruption, rerun with the same arguments.
    """
    files.require_location(output_dir, "the output")
    setup.create_tables(warehouse)
    with scratch.scope():
        load_result = load.load_responses(warehouse, responses, watchlist, steps)
        tables = Tables(warehouse.spark, warehouse.location)
        leaderboard, *_ = run_concurrently(
            warehouse.spark,
            [
                lambda: publish.publish_section(tables, output_dir, "leaderboard"),
                lambda: publish.publish(load_result.outcomes, output_dir, "outcomes"),
                lambda: report_rejected(load_result, output_dir),
                lambda: setup.create_tables(warehouse, database),
            ],
        )
    return leaderboard


def load_and_compact(
    warehouse: Warehouse, responses: DataFrame, watchlist: DataFrame, output_dir: str
) -> DataFrame:
    """Incrementally load new responses from the landing directory, then compact the release log in place.

    Returns one ``TableChange`` row per table, measured before compaction, and publishes them as ``load_report``.
    To recover from an interruption, rerun with the same arguments.
    """
    files.require_location(output_dir, "the output")
    setup.create_tables(warehouse)
    with scratch.scope():
        counts_before = _count_table_rows(warehouse)
        load_result = load.load_responses(warehouse, responses, watchlist)
        changes = list(
            map(
                TableChange,
                warehouse.tables,
                load_result.applied(),
                counts_before,
                _count_table_rows(warehouse),
            )
        )
        report_df = _changes_to_dataframe(warehouse.spark, changes)
        run_concurrently(
            warehouse.spark,
            [
                lambda: upkeep.compact_releases(
                    Tables(warehouse.spark, warehouse.location), warehouse.location
                ),
                lambda: publish.publish(report_df, output_dir, "load_report"),
                lambda: report_rejected(load_result, output_dir),
            ],
        )
    return report_df


def report_rejected(load_result: load.LoadResult, output_dir: str | None) -> None:
    """Warn about rows missing a run, name, endpoint or date, and optionally publish them as ``rejected``."""
    rejected_df = (
        publish.publish(load_result.rejected, output_dir, "rejected")
        if output_dir
        else load_result.rejected
    )
    if rejected_count := rejected_df.count():
        logger.warning(
            "%d landed rows lack their run, name, endpoint or date, and were not loaded.",
            rejected_count,
        )


def _count_table_rows(warehouse: Warehouse) -> list[int]:
    return run_concurrently(
        warehouse.spark, (table.read().count for table in warehouse.tables.values())
    )


def _changes_to_dataframe(
    spark: SparkSession, changes: Sequence[TableChange]
) -> DataFrame:
    column_types = {
        "table_name": "string",
        "applied": "bigint",
        "rows_before": "bigint",
        "rows_after": "bigint",
    }
    return create_literal_df(spark, map(asdict, changes), column_types)
