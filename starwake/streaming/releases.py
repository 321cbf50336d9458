"""Streaming jobs over the release log. Micro-batches must arrive in ``id`` order."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    lit,
    max_by,
    struct,
    trunc,
    when,
)

from starwake.functions.nulls import known
from starwake.operators import ordering
from starwake.operators.grids import cross_join_values
from starwake.operators.releases import (
    HORIZON_DAYS,
    RELEASE_KEY,
    eligible_releases,
    first_copies,
    with_star_gain,
)
from starwake.session import run_concurrently
from starwake.sources import schemas
from starwake.sources.schemas import TableSpec
from starwake.sources.scratch import materialize
from starwake.streaming.base import BatchLog, StreamJob

RELEASE_EVENTS = TableSpec(
    "release_events",
    {
        "id": "bigint",
        "repo_id": "bigint",
        "release_tag": "string",
        "event_type": "string",
        "body_length": "int",
        "is_prerelease": "boolean",
    },
)

RELEASE_GAINS = TableSpec(
    "release_gains",
    {
        "id": "bigint",
        "repo_id": "bigint",
        "release_date": "date",
        "body_length": "int",
        "stars_gained": "bigint",
    },
)

_TRACKED_COLUMNS = ("body_length", "is_prerelease")

RELEASE_STATE = replace(
    schemas.RELEASES.only(*RELEASE_KEY, "id", *_TRACKED_COLUMNS),
    name="last_known",
    bucket_by=(*RELEASE_KEY,),
)
# ReleaseImpact's three state tables are append-only. Each row's batch_id determines which batches can see it.
SEEN_RELEASES = replace(
    RELEASE_STATE.only(*RELEASE_KEY).extended(batch_id="bigint"), name="seen_releases"
)
ELIGIBLE_RELEASES = replace(
    RELEASE_GAINS.only("id", "repo_id", "release_date", "body_length").extended(
        batch_id="bigint", month="date"
    ),
    name="eligible_releases",
    partition_by="month",
    sort_by=("release_date",),
)
STAR_SNAPSHOTS = schemas.REPO_SNAPSHOTS.only(
    "repo_id", "snapshot_date", "stars"
).extended(batch_id="bigint")


class ReleaseChanges(StreamJob):
    """Appends an event when a release is 'new', is 'promoted' from a prerelease, or is otherwise 'edited'.

    The state table has one row per release with its latest non-null values. That row is ordered before the batch's
    records for the release. Records are compared in range partitions to handle skew, as one release may have many.
    """

    inputs = (schemas.RELEASES,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._last_known = self.state_table(RELEASE_STATE)
        self._events = BatchLog(spark, folder, RELEASE_EVENTS)

    def prepare(self, releases: DataFrame) -> DataFrame:
        return releases.filter(known("repo_id")).select(*RELEASE_STATE.columns)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        prior_state = _join_on_release_key(
            self._last_known.read_touched(batch), batch, "left_semi"
        )
        records = batch.withColumn("just_landed", lit(True)).unionByName(
            prior_state, allowMissingColumns=True
        )
        self._events.append(_events(records).filter("just_landed"), batch_id)
        self._last_known.merge(batch, _last_known)

    def result(self) -> DataFrame:
        return self._events.read()


def _join_on_release_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Perform a null-safe semi or anti join on the release key, so that null tags match."""
    join_key = struct(*RELEASE_KEY).alias("release")
    distinct_keys = right.select(RELEASE_KEY).distinct()
    return (
        left.select("*", join_key)
        .join(distinct_keys.select(join_key), "release", how)
        .drop("release")
    )


def _last_known(stored: DataFrame, copies: DataFrame) -> DataFrame:
    latest_values = (
        max_by(column, when(known(column), col("id"))).alias(column)
        for column in _TRACKED_COLUMNS
    )
    return (
        stored.unionByName(copies)
        .groupBy(*RELEASE_KEY)
        .agg(F.max("id").alias("id"), *latest_values)
    )


def _events(copies: DataFrame) -> DataFrame:
    def latest_non_null(column: str) -> ordering.Fold:
        return ordering.Fold.max(
            when(known(column), struct("id", col(column).alias("value")))
        )

    def has_changed(column: str) -> Column:
        return col(column) != col(f"{column}_before.value")

    with_prior_values = ordering.with_running(
        ordering.range_partition(copies, [*RELEASE_KEY, "id"]),
        RELEASE_KEY,
        order="id",
        block=col("_range"),
        id=ordering.Fold.max("id"),
        **{column: latest_non_null(column) for column in _TRACKED_COLUMNS},
    )
    event_type = (
        when(col("id_before").isNull(), "new")
        .when(has_changed("is_prerelease") & ~col("is_prerelease"), "promoted")
        .when(has_changed("is_prerelease") | has_changed("body_length"), "edited")
    )
    return with_prior_values.withColumn("event_type", event_type).filter(
        known("event_type")
    )


class ReleaseImpact(StreamJob):
    """Appends each release's star gain in the first batch in which the release and both its snapshots are available.

    Either stream may lag the other by any amount, so a watermark cannot bound the state of a stream-stream join.
    Both are stored in narrow, append-only tables partitioned by date, and a batch reads only the affected partitions.
    """

    inputs = (schemas.RELEASES, schemas.REPO_SNAPSHOTS)

    def __init__(
        self, spark: SparkSession, folder: str, horizon_days: int = HORIZON_DAYS
    ):
        super().__init__(spark, folder)
        self.horizon_days = horizon_days
        self._seen = self.state_table(SEEN_RELEASES)
        self._eligible = self.state_table(ELIGIBLE_RELEASES)
        self._readings = self.state_table(STAR_SNAPSHOTS)
        self._gains = BatchLog(spark, folder, RELEASE_GAINS)

    def prepare(self, releases: DataFrame, snapshots: DataFrame) -> DataFrame:
        return releases.select(
            "id", *RELEASE_KEY, "published_at", *_TRACKED_COLUMNS
        ).unionByName(
            snapshots.select("repo_id", "snapshot_date", "stars"),
            allowMissingColumns=True,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_id_col = lit(batch_id).cast("long")
        is_prior_batch = col("batch_id") < batch_id
        release_records = batch.filter(known("id"))
        unseen = _join_on_release_key(
            first_copies(release_records),
            self._seen.read_touched(release_records).filter(is_prior_batch),
            "left_anti",
        )
        new_releases = materialize(unseen).withColumn("batch_id", batch_id_col)
        new_eligible = _with_release_month(eligible_releases(new_releases)).select(
            *ELIGIBLE_RELEASES.columns
        )
        new_snapshots = (
            batch.filter(known("snapshot_date"))
            .withColumn("batch_id", batch_id_col)
            .select(*STAR_SNAPSHOTS.columns)
        )

        affected_dates = self._dates_around(
            new_snapshots, "snapshot_date", -self.horizon_days, "release_date"
        )
        prior_eligible = self._eligible.read_touched(
            _with_release_month(affected_dates)
        ).filter(is_prior_batch)
        prior_candidates = materialize(
            prior_eligible.join(
                broadcast(affected_dates), "release_date", "left_semi"
            ).distinct()
        )
        candidates = prior_candidates.unionByName(new_eligible)
        snapshot_dates = self._dates_around(
            candidates, "release_date", self.horizon_days, "snapshot_date"
        )
        prior_snapshots = self._readings.read_touched(snapshot_dates).filter(
            is_prior_batch
        )
        all_gains = with_star_gain(
            candidates, prior_snapshots.unionByName(new_snapshots), self.horizon_days
        )
        new_gains = all_gains.join(
            with_star_gain(prior_candidates, prior_snapshots, self.horizon_days),
            "id",
            "left_anti",
        ).dropDuplicates(["id"])
        run_concurrently(
            self.spark,
            [
                lambda: self._gains.append(new_gains, batch_id),
                lambda: self._seen.append(new_releases.select(*SEEN_RELEASES.columns)),
                lambda: self._eligible.append(new_eligible),
                lambda: self._readings.append(new_snapshots),
            ],
        )

    @staticmethod
    def _dates_around(
        df: DataFrame, date_column: str, offset_days: int, output_column: str
    ) -> DataFrame:
        """Return each distinct date and that date plus ``offset_days``. Output size is bounded by the date range."""
        date_offsets = cross_join_values(
            df.select(date_column).distinct(), "days", [0, offset_days]
        )
        return date_offsets.select(date_add(date_column, "days").alias(output_column))

    def result(self) -> DataFrame:
        return self._gains.read()


def _with_release_month(df: DataFrame) -> DataFrame:
    return df.filter(known("release_date")).withColumn(
        "month", trunc("release_date", "month")
    )
