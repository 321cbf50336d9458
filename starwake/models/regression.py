"""Regression of star gain on release note length, controlling for repository size and prior growth."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    inline,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
)

from starwake.functions.nulls import known
from starwake.functions.statistics import asinh
from starwake.operators.experiment import (
    DEFAULT_DESIGN,
    ExperimentDesign,
    distinct_observations,
)
from starwake.operators.releases import with_stars_at_offset
from starwake.sources.scratch import materialize

PREDICTORS = ("note_length", "size", "prior_gain")
# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
_DEPENDENCE_TOLERANCE = 1e-10


def release_gain_regression(
    releases: DataFrame, snapshots: DataFrame, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Return OLS coefficients and classical standard errors, one row per term.

    Gains and stars are transformed with asinh, which is logarithmic for large values but also defined for zero and
    negative values. The fit takes two passes over the observations: one for covariances and one for residuals.
    """
    observations = distinct_observations(releases, snapshots, design)
    training_df = materialize(
        with_stars_at_offset(
            observations, snapshots, "stars_earlier", -design.horizon_days
        )
        .filter(known("stars_earlier"))
        .select(
            asinh("stars_gained").alias("gain"),
            log("body_length").alias("note_length"),
            asinh("stars_before").alias("size"),
            asinh(col("stars_before").cast("long") - col("stars_earlier")).alias(
                "prior_gain"
            ),
        )
    )
    terms = ("intercept", *PREDICTORS)
    nulls = [None] * len(terms)
    coefficients, variance_factors = _solve_least_squares(
        training_df, design.min_observations
    ) or (nulls, nulls)
    coefficients = [lit(value).cast("double") for value in coefficients]

    fitted = sum(
        (col(name) * value for name, value in zip(PREDICTORS, coefficients[1:])),
        coefficients[0],
    )
    residual_variance = try_divide(
        F.sum(F.pow(col("gain") - fitted, 2)), count("*") - len(terms)
    )
    term_structs = [
        struct(
            lit(term).alias("term"),
            count("*").alias("observations"),
            coefficient.alias("coefficient"),
            sqrt(residual_variance * lit(factor)).alias("std_error"),
        )
        for term, coefficient, factor in zip(terms, coefficients, variance_factors)
    ]
    return training_df.agg(array(*term_structs).alias("terms")).select(inline("terms"))


def _solve_least_squares(
    training_df: DataFrame, min_observations: int
) -> tuple[list[float], list[float]] | None:
    """Return the coefficients and the diagonal of the inverse Gram matrix.

    Return None if there are too few observations or the predictors are constant or collinear.
    """
    n, has_variance, means, covariances = training_df.agg(
        count("*"),
        array(*(F.min(name) < F.max(name) for name in PREDICTORS)),
        array(*(avg(name) for name in (*PREDICTORS, "gain"))),
        array(
            *(
                array(*(covar_pop(a, b) for b in (*PREDICTORS, "gain")))
                for a in PREDICTORS
            )
        ),
    ).first()
    if n < min_observations or not all(has_variance):
        return None
    predictor_cov = np.array(covariances)[:, :-1]
    target_cov = np.array(covariances)[:, -1]
    stddevs = np.sqrt(np.diag(predictor_cov))
    if (
        np.linalg.eigvalsh(predictor_cov / np.outer(stddevs, stddevs)).min()
        < _DEPENDENCE_TOLERANCE
    ):
        return None

    inverse_cov = np.linalg.inv(predictor_cov)
    predictor_means = np.array(means[:-1])
    slopes = inverse_cov @ target_cov
    coefficients = np.r_[means[-1] - predictor_means @ slopes, slopes]
    variance_factors = (
        np.r_[1 + predictor_means @ inverse_cov @ predictor_means, np.diag(inverse_cov)]
        / n
    )
    return coefficients.tolist(), variance_factors.tolist()
