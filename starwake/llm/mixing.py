"""Mix sources according to target weights, using only DataFrame functions.

A source whose target exceeds its size is first repeated for full epochs. Its remaining budget is filled by weighted
sampling without replacement (Efraimidis and Spirakis, 2006): each document gets an exponentially distributed key
divided by its quality, and documents are selected in key order until their total size fills the remaining budget.

Only sizes and keys are sorted. This yields one cutoff key per source, which is then used to select the documents.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    nanvl,
    shiftrightunsigned,
    size,
    try_divide,
    when,
    xxhash64,
)

from starwake.llm.frames import lookup_join, pack_columns, unpack_columns, split_words
from starwake.operators import ordering
from starwake.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame that has one row per ``source`` with its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_LEAST_QUALITY, _GREATEST_QUALITY = 1e-100, 1e100


@dataclass(frozen=True)
class MixConfig:
    """Settings to split ``budget`` times the corpus size among sources by weight, capping each at ``max_epochs``."""

    weighting: Weighting
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "A mix needs a budget of 0 or more and a positive number of epochs."
            )


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. Unlisted sources and the null source get ``default_weight``."""
    weight_map = create_map(
        *(
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return lambda sources_df: sources_df.withColumn(
        "weight", coalesce(weight_map[col("source")], lit(default_weight))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, with the null source last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        weight = lit([float(value) for value in weights])[
            ((col("position") - 1) % len(weights)).cast("int")
        ]
        return ordering.with_global_row_number(
            sources_df, [asc_nulls_last("source")]
        ).withColumn("weight", weight)

    return assign_weights


def lexical_diversity(text: Column) -> Column:
    """Compute Herdan's log type-token ratio, a model-free quality score between 0 and 1."""
    return try_divide(
        log1p(size(array_distinct(split_words(text)))), log1p(size(split_words(text)))
    )


def allocate_copies(
    documents_df: DataFrame,
    config: MixConfig,
    quality: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns the id, ``source``, ``size`` in words, ``source_size``, the source's ``target``, ``copies``, and the number
    of words ``taken``. Each source deviates from its target by at most half the size of the document at its cutoff.

    Null text has size 0, null is treated as its own source, and rows with null, NaN or non-positive quality are
    sampled last. Sources without a positive weight get no copies. Sampling keys are derived from id and text, so
    results are deterministic. Duplicate rows are all counted, and are included or excluded together. Other columns
    are ignored, and empty input yields empty output.
    """
    sampling_columns = _sampling_columns(
        config, quality, id_column, text_column, source_column
    )
    keyed_df = materialize(
        pack_columns(documents_df, id=col(id_column), **sampling_columns).drop("row")
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return _with_copy_counts(keyed_df, _compute_quotas(keyed_df, config)).select(
        col("id").alias(id_column),
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        sampled_words,
    )


def mix_documents(
    documents_df: DataFrame,
    config: MixConfig,
    quality: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Build the mixed corpus, repeating each row with all its columns as determined by ``allocate_copies``."""
    packed_df = pack_columns(
        documents_df,
        **_sampling_columns(config, quality, id_column, text_column, source_column)
    )
    quotas_df = _compute_quotas(materialize(packed_df.drop("row")), config)
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return unpack_columns(
        _with_copy_counts(packed_df, quotas_df).select("row", exploded_copies)
    )


def compute_source_targets(
    sources_df: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column to a materialized DataFrame of sources with ``source_size`` and ``weight``.

    Budget that a source cannot supply is redistributed to the others by weight until no target exceeds its cap. If
    every source is capped, the mix stays below the budget.
    """
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    max_words = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_words
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", least(weight * words_per_weight, max_words)
            )
        words_per_weight = next_words_per_weight


def _sampling_columns(
    config: MixConfig,
    quality: Column | None,
    id_column: str,
    text_column: str,
    source_column: str,
) -> dict[str, Column]:
    uniform = (
        shiftrightunsigned(xxhash64(lit(config.seed), id_column, text_column), 12) + 0.5
    ) / 2.0**52
    rate = lit(1.0) if quality is None else nanvl(quality.cast("double"), lit(0.0))
    return {
        "source": col(source_column),
        "size": size(split_words(col(text_column))).cast("long"),
        "key": -log(uniform)
        / least(greatest(rate, lit(_LEAST_QUALITY)), lit(_GREATEST_QUALITY)),
    }


def _compute_quotas(keyed_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, number of full ``epochs``, and ``last_key`` cutoff for the partial epoch."""
    source_sizes_df = materialize(
        keyed_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets_df = compute_source_targets(
        materialize(config.weighting(source_sizes_df)), config.budget, config.max_epochs
    )
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    quotas_df = targets_df.select(
        "source", "source_size", "target", full_epochs.alias("epochs")
    )

    # Range-partition the keys so that the prefix sums of a large source are distributed across many tasks.
    key_sizes_df = ordering.range_partition(
        keyed_df.groupBy("source", "key").agg(F.sum("size").alias("size")),
        ["source", "key"],
    )
    prefix_sums_df = ordering.with_running(
        key_sizes_df, ["source"], "key", col("_range"), size=ordering.Fold.sum("size")
    )
    remaining_budget = col("target") - col("epochs") * col("source_size")
    cutoff_key = F.max(
        when(col("size_before") + col("size") / 2 < remaining_budget, col("key"))
    )
    return materialize(
        lookup_join(prefix_sums_df, quotas_df, ["source"])
        .groupBy(*quotas_df.columns)
        .agg(cutoff_key.alias("last_key"))
    )


def _with_copy_counts(keyed_df: DataFrame, quotas_df: DataFrame) -> DataFrame:
    extra_copy = when(col("key") <= col("last_key"), 1).otherwise(0)
    return lookup_join(keyed_df, quotas_df, ["source"]).withColumn(
        "copies", col("epochs") + extra_copy
    )
