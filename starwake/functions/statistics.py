"""Summary statistics and two-sample tests as column expressions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    get,
    least,
    lit,
    reflect,
    rint,
    signum,
    size,
    sqrt,
    try_divide,
    try_mod,
    when,
)

# Apache Commons Math ships with every Spark distribution.
_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"
# Above this many degrees of freedom, the t distribution is effectively normal and the beta function loses precision.
_NORMAL_APPROXIMATION_DOF = 1e8


@dataclass(frozen=True)
class Sample:
    """Size, mean and sample variance of one group. The variance is null for fewer than two values."""

    n: Column
    mean: Column
    variance: Column

    @classmethod
    def of_integers(cls, value: Column, weight: Column) -> "Sample":
        """Build aggregate expressions over non-null values, using ``weight`` as a frequency weight.

        Sums are computed as exact decimals and centred before casting to double, so the result is independent
        of partitioning and the variance of identical values is exactly 0.
        """
        decimal_value = value.cast("decimal(19, 0)")
        n = coalesce(F.sum(when(value.isNotNull(), weight)), lit(0))
        total = F.sum(decimal_value * weight)
        sum_of_squares = F.sum(decimal_value * decimal_value * weight)
        remainder = try_mod(total, n)
        integer_mean = try_divide(total - remainder, n).cast("decimal(19, 0)")
        shifted_sum_of_squares = (
            sum_of_squares - integer_mean * (total + remainder)
        ).cast("double")
        centred_sum_of_squares = shifted_sum_of_squares - try_divide(
            F.pow(remainder, 2), n
        )
        return cls(
            n,
            try_divide(total.cast("double"), n),
            when(n > 1, centred_sum_of_squares / (n - 1)),
        )

    @classmethod
    def in_columns(cls, prefix: str) -> "Sample":
        """Build a sample from the columns produced by ``as_columns(prefix)``."""
        return cls(col(f"{prefix}_n"), col(f"{prefix}_mean"), col(f"{prefix}_variance"))

    def as_columns(self, prefix: str) -> list[Column]:
        return [
            self.n.alias(f"{prefix}_n"),
            self.mean.alias(f"{prefix}_mean"),
            self.variance.alias(f"{prefix}_variance"),
        ]

    @property
    def squared_deviations(self) -> Column:
        return coalesce(self.variance * (self.n - 1), lit(0.0))


def student_t(a: Sample, b: Sample) -> tuple[Column, Column]:
    """Return the pooled-variance t-statistic for ``a`` minus ``b`` and its degrees of freedom.

    With zero variance, the statistic is infinite if the means differ and null otherwise.
    """
    dof = (a.n + b.n - 2).cast("double")
    pooled_variance = try_divide(a.squared_deviations + b.squared_deviations, dof)
    standard_error = sqrt(
        try_divide(pooled_variance, a.n) + try_divide(pooled_variance, b.n)
    )
    mean_diff = a.mean - b.mean
    infinite_t = when(
        (standard_error == 0) & (mean_diff != 0), signum(mean_diff) * float("inf")
    )
    return coalesce(try_divide(mean_diff, standard_error), infinite_t), dof


def welch_t(a: Sample, b: Sample) -> tuple[Column, Column]:
    """Return the unequal-variance t-statistic for ``a`` minus ``b`` and its Welch-Satterthwaite degrees of freedom.

    Both are null if either group has fewer than two values or both groups have zero variance.
    """
    squared_se_a = try_divide(a.variance, a.n)
    squared_se_b = try_divide(b.variance, b.n)
    squared_se = squared_se_a + squared_se_b
    dof_denominator = try_divide(F.pow(squared_se_a, 2), a.n - 1) + try_divide(
        F.pow(squared_se_b, 2), b.n - 1
    )
    return try_divide(a.mean - b.mean, sqrt(squared_se)), try_divide(
        F.pow(squared_se, 2), dof_denominator
    )


def t_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value for Student's t distribution, using the incomplete beta function."""
    dof = least(dof, lit(_NORMAL_APPROXIMATION_DOF))
    x = try_divide(dof, dof + t * t)
    return _call_special_function("Beta", "regularizedBeta", x, dof / 2, lit(0.5))


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value for the standard normal distribution."""
    return _call_special_function("Erf", "erfc", F.abs(z) / 2**0.5)


def is_significant(p_value: Column, alpha: float) -> Column:
    """Check whether ``p_value`` is strictly below ``alpha``. A null p-value yields false."""
    return coalesce(p_value < alpha, lit(False))


def asinh(value: Column | str) -> Column:
    """Compute the inverse hyperbolic sine via the absolute value, as Spark's loses precision on negative inputs."""
    return signum(value) * F.asinh(
        signum(value) * (col(value) if isinstance(value, str) else value)
    )


def median_of_sorted(values: Column) -> Column:
    """Return the median of a short, sorted array, or null if empty. Even lengths average the two middle values."""
    midpoint = (size(values) - 1) / 2
    return (
        get(values, floor(midpoint).cast("int"))
        + get(values, ceil(midpoint).cast("int"))
    ) / 2


def round_half_even(value: Column, places: int) -> Column:
    """Round half to even by scaling the double, avoiding the decimal string conversion in ``bround``."""
    scale = 10.0**places
    return rint(value * scale) / scale


def _call_special_function(
    class_name: str, method: str, value: Column, *parameters: Column
) -> Column:
    arguments = [argument.cast("double") for argument in (value, *parameters)]
    result = reflect(
        lit(f"{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"), lit(method), *arguments
    )
    return when(value.isNotNull(), result.cast("double"))
