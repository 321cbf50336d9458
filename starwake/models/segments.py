"""K-means clustering of repositories by stars, forks, open issues and growth rate."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    datediff,
    get,
    lit,
    max_by,
    min_by,
    stddev_pop,
    struct,
    try_divide,
)

from starwake.functions.nulls import known
from starwake.functions.statistics import asinh
from starwake.models.fitting import STABLE_PLACES, cached_in_order
from starwake.session import run_concurrently
from starwake.sources.scratch import materialize

COUNTERS = ("stars", "forks", "open_issues")
MEASURES = (*COUNTERS, "stars_per_day")
POINTS_PER_PARTITION = 100_000


def adoption_profiles(snapshots: DataFrame) -> DataFrame:
    """Return the latest counters and overall stars per day of each repository with at least two complete snapshots."""
    stars_gained = max_by("stars", "snapshot_date").cast("long") - min_by(
        "stars", "snapshot_date"
    )
    elapsed_days = datediff(F.max("snapshot_date"), F.min("snapshot_date"))
    return (
        snapshots.filter(known(*COUNTERS))
        .groupBy("repo_id")
        .agg(
            *(max_by(counter, "snapshot_date").alias(counter) for counter in COUNTERS),
            try_divide(stars_gained, elapsed_days).alias("stars_per_day"),
        )
        .filter(known("stars_per_day"))
    )


def adoption_segments(snapshots: DataFrame, k: int = 5, restarts: int = 4) -> DataFrame:
    """Assign each adoption profile to a k-means ``segment``. Segments are numbered in ascending order of stars."""
    profiles = materialize(adoption_profiles(snapshots))
    count = profiles.count()
    if count == 0:
        return profiles.withColumn("segment", lit(0))

    scaled_df = _standardise_features(profiles)
    with cached_in_order(
        scaled_df.select("repo_id", "features"),
        count // POINTS_PER_PARTITION,
        "repo_id",
    ) as cached:
        # The block solver fails if there are fewer distinct points than clusters.
        estimators = [
            KMeans(k=k, seed=seed, maxIter=100, tol=2e-3, solver="row")
            for seed in range(restarts)
        ]
        models = run_concurrently(
            snapshots.sparkSession,
            (partial(estimator.fit, cached) for estimator in estimators),
        )
    best_model: KMeansModel = min(
        models,
        key=lambda model: round(model.summary.trainingCost / count, STABLE_PLACES),
    )

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(scaled_df).select(
        *profiles.columns, get(segment_ids, "prediction").alias("segment")
    )


def _standardise_features(profiles: DataFrame) -> DataFrame:
    """Add a ``features`` vector with the z-score of each asinh-transformed measure, or 0 for a constant measure."""
    values = [asinh(measure) for measure in MEASURES]
    feature_stats = profiles.agg(
        *(
            struct(avg(value), stddev_pop(value), F.min(value) < F.max(value))
            for value in values
        )
    ).first()
    scaled = [
        (value - mean) / stddev if has_variance else lit(0.0)
        for value, (mean, stddev, has_variance) in zip(values, feature_stats)
    ]
    return profiles.withColumn("features", array_to_vector(array(*scaled)))
