"""Forecast a repository's stars from its recent growth rate.

By default the last days of history are held out, so that predictions can be compared with actual values.
Pass the latest date as ``cutoff`` to forecast future dates.
"""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    sort_array,
    when,
)

from starwake.functions.nulls import known
from starwake.functions.statistics import asinh, median_of_sorted
from starwake.models.fitting import (
    STABLE_PLACES,
    Backtest,
    at_age,
    cutoff_date,
    fit_probability,
    within,
)
from starwake.operators.snapshots import snapshot_window, change

GROWTH_RATE_WINDOWS = (7, 14, 28)
# Candidate fractions of the recent growth rate that a repository is expected to sustain.
DAMPING_FACTORS = (1.0, 0.9, 0.8)
BREAKOUT_MIN_GAIN = 20
BREAKOUT_MIN_SHARE_DIVISOR = 5


def _growth_examples(snapshots: DataFrame, backtest: Backtest) -> DataFrame:
    """Return ``stars``, the cleaned level and growth rates, and ``later_stars`` per repository and forecast origin.

    The source occasionally reports a spurious 0 for a day. These values are replaced with the previous observation.
    """
    stars, window = col("stars"), snapshot_window()
    level = when(stars == 0, coalesce(lag(stars).over(window), stars)).otherwise(stars)
    deltas = (
        backtest.visible(snapshots.filter(known("stars")))
        .withColumn("level", level)
        .withColumn("gain", change("level", window))
        .withColumn(
            "days", datediff("snapshot_date", lag("snapshot_date").over(window))
        )
    )
    rates = {}
    for days in GROWTH_RATE_WINDOWS:
        gain = within(days, col("gain"))
        elapsed = within(days, col("days"))
        rates[f"median_{days}"] = median_of_sorted(
            sort_array(collect_list(gain / elapsed))
        )
        rates[f"mean_{days}"] = F.sum(gain) / F.sum(elapsed)
    return (
        backtest.at_origins(deltas)
        .groupBy("repo_id", "origin")
        .agg(
            at_age("stars", 0).alias("stars"),
            at_age("level", 0).cast("long").alias("level"),
            at_age("stars", -backtest.horizon_days).alias("later_stars"),
            *(coalesce(rate, lit(0.0)).alias(name) for name, rate in rates.items()),
        )
        .filter(known("stars"))
    )


def star_forecast(
    snapshots: DataFrame, horizon_days: int = 7, cutoff: date | None = None
) -> DataFrame:
    """Forecast each repository's stars for every day of the horizon, using the growth rate that backtested best."""
    backtest = Backtest(cutoff or cutoff_date(snapshots, horizon_days), horizon_days)
    train_df, test_df = backtest.split(_growth_examples(snapshots, backtest))
    predicted = _extrapolate(
        _select_best_growth_rate(train_df, horizon_days), col("days_ahead")
    )
    actual = snapshots.filter(col("snapshot_date") > backtest.cutoff).select(
        "repo_id",
        col("snapshot_date").alias("forecast_date"),
        col("stars").alias("actual_stars"),
    )
    return (
        test_df.withColumn("days_ahead", explode(sequence(lit(1), lit(horizon_days))))
        .select(
            "repo_id",
            date_add("origin", "days_ahead").alias("forecast_date"),
            col("stars").alias("cutoff_stars"),
            predicted.alias("predicted_stars"),
        )
        .join(actual, ["repo_id", "forecast_date"], "left")
    )


def _extrapolate(rate: Column, days: Column | int) -> Column:
    return greatest(col("level") + rate * days, lit(0.0))


def _select_best_growth_rate(train_df: DataFrame, horizon_days: int) -> Column:
    """Return the candidate rate with the lowest mean absolute error at earlier origins, or the first if there are none."""
    rates = [
        col(f"{statistic}_{days}")
        for statistic in ("median", "mean")
        for days in GROWTH_RATE_WINDOWS
    ]
    mean_rate = sum(rates) / len(rates)
    candidates = [
        rate * damping
        for damping, rate in product(DAMPING_FACTORS, [mean_rate, *rates])
    ]
    errors = train_df.agg(
        *(
            avg(F.abs(_extrapolate(rate, horizon_days) - col("later_stars")))
            for rate in candidates
        )
    ).first()
    best_index = min(
        range(len(candidates)),
        key=lambda index: round(errors[index] or 0.0, STABLE_PLACES),
    )
    return candidates[best_index]


def breakout_prediction(
    snapshots: DataFrame, horizon_days: int = 14, cutoff: date | None = None
) -> DataFrame:
    """Predict each repository's probability of growing by at least 20 stars and at least 20% over the horizon."""
    backtest = Backtest(cutoff or cutoff_date(snapshots, horizon_days), horizon_days)
    train_df, test_df = backtest.split(_growth_examples(snapshots, backtest))

    min_gain = greatest(
        col("stars") / BREAKOUT_MIN_SHARE_DIVISOR, lit(BREAKOUT_MIN_GAIN)
    )
    broke_out = col("later_stars").cast("long") - col("stars") >= min_gain
    features = {
        "size": asinh("stars"),
        "rebound": asinh((col("level") - col("stars")) / min_gain),
        **{
            name: asinh(col(name) * horizon_days / min_gain)
            for name in ("mean_7", "median_14", "mean_28")
        },
    }
    outcomes = snapshots.filter(col("snapshot_date") == backtest.outcome_date).select(
        "repo_id", col("stars").alias("later_stars")
    )
    probability = fit_probability(train_df, features, broke_out)
    with_outcomes = test_df.drop("later_stars").join(outcomes, "repo_id", "left")
    return with_outcomes.select(
        "repo_id", probability.alias("probability"), broke_out.alias("broke_out")
    )
