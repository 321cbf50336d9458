"""The adoption score: a weighted sum of stars and forks."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col


@dataclass(frozen=True)
class ScoreWeights:
    """Integer weights with a common divisor, so that floating-point error cannot break ties."""

    stars: int = 6
    forks: int = 4
    divisor: int = 10

    def points(self) -> Column:
        """Return the weighted sum of ``stars`` and ``forks`` before division. Use this for ranking and summing."""
        return (
            col("stars").cast("long") * self.stars
            + col("forks").cast("long") * self.forks
        )

    def score(self) -> Column:
        """Return the ``penetration_score`` column, which is null if ``stars`` or ``forks`` is null."""
        return (self.points() / self.divisor).alias("penetration_score")


DEFAULT_WEIGHTS = ScoreWeights()
