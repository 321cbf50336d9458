"""Helpers for joining DataFrames with small, fixed lists of literal values."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct


def cross_join_values(
    df: DataFrame, column_name: str, values: Iterable[object]
) -> DataFrame:
    """Cross join ``df`` with ``values``, adding each value as ``column_name``.

    Unlike ``explode``, this scales the optimizer's size estimate, so the broadcast threshold check accounts
    for the replicated rows.
    """
    literals = [lit(value).alias(f"_{index}") for index, value in enumerate(values)]
    return df.unpivot(df.columns, literals, "_copy", column_name).drop("_copy")


def create_literal_df(
    spark: SparkSession,
    rows: Iterable[Mapping[str, object]],
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create a DataFrame from a small, non-empty list of rows. Column types missing from ``types`` are inferred."""

    def to_literal(name: str, value: object) -> Column:
        return (
            lit(value).cast(types[name]) if name in (types or {}) else lit(value)
        ).alias(name)

    return spark.tvf.inline(
        array(*(struct(*(to_literal(*entry) for entry in row.items())) for row in rows))
    )


def left_join_to_grid(
    results: DataFrame, grid: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Left join ``grid`` with ``results`` on their shared columns, leaving nulls for unmatched grid entries."""
    grid_df = create_literal_df(results.sparkSession, grid)
    return grid_df.join(
        results, [name for name in grid_df.columns if name in results.columns], "left"
    )
