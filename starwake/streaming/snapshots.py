"""Streaming jobs over repository snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, when

from starwake.operators.leaderboards import language_leaders
from starwake.operators.snapshots import snapshot_window, last_known
from starwake.operators.trends import MOMENTUM_ROWS, with_star_trend
from starwake.session import run_concurrently
from starwake.sources.parquet_table import ParquetTable, upsert_by_key
from starwake.sources.schemas import REPO_SNAPSHOTS, STAR_TRENDS, TableSpec
from starwake.sources.scratch import materialize
from starwake.streaming.base import BatchLog, StreamJob

LANGUAGE_LEADERS = TableSpec(
    "language_leaders",
    {
        "language": "string",
        "position": "int",
        "repo_id": "bigint",
        "full_name": "string",
        "snapshot_date": "date",
        "penetration_score": "double",
    },
)
RECENT_STARS = TableSpec(
    "recent_stars",
    REPO_SNAPSHOTS.only("repo_id", "snapshot_date", "stars").columns,
    bucket_by=("repo_id",),
)


class LiveLeaderboard(StreamJob):
    """Maintains the top ten repositories per language. Snapshots may arrive out of order.

    Scores can decrease, so any repository may enter the top ten. The state therefore holds the latest counters for
    all repositories, and each batch recomputes the ranking.
    """

    inputs = (REPO_SNAPSHOTS,)
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, repositories: DataFrame):
        super().__init__(spark, folder)
        self.repositories = repositories
        self._leaders = ParquetTable(spark, folder, LANGUAGE_LEADERS).open()

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        return last_known(snapshots, "stars", "forks")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._leaders.overwrite(language_leaders(batch, self.repositories))

    def result(self) -> DataFrame:
        return self._leaders.read()


class StarMomentum(StreamJob):
    """Appends growth and momentum for each snapshot, keeping only each repository's recent snapshots as state.

    A late, corrected or duplicate snapshot would change rows already in the append-only output. It is routed to the
    ``late`` table instead, where ``refresh_trends`` can pick it up.
    """

    inputs = (REPO_SNAPSHOTS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._recent = self.state_table(RECENT_STARS)
        self._trends = BatchLog(spark, folder, STAR_TRENDS)
        self.late = BatchLog(
            spark, folder, TableSpec("late_snapshots", RECENT_STARS.columns)
        )

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        return snapshots.select(*RECENT_STARS.columns)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        stored = self._recent.read_touched(batch).join(batch, "repo_id", "left_semi")
        is_new = col("is_new")
        date = col("snapshot_date")
        snapshots = batch.withColumn("is_new", lit(True)).unionByName(
            stored.withColumn("is_new", lit(False))
        )
        window = Window.partitionBy("repo_id").orderBy(date, is_new, "stars")
        last_emitted_date = F.max(when(~is_new, date)).over(
            Window.partitionBy("repo_id")
        )
        is_late = is_new & coalesce(
            (date <= last_emitted_date) | (date == lag(date).over(window)), lit(False)
        )
        flagged = materialize(snapshots.withColumn("is_late", is_late))
        accepted = flagged.filter(~col("is_late"))
        run_concurrently(
            self.spark,
            [
                lambda: self._trends.append(
                    with_star_trend(accepted).filter(is_new), batch_id
                ),
                lambda: self.late.append(flagged.filter("is_late"), batch_id),
            ],
        )
        is_recent = lead(date, MOMENTUM_ROWS).over(snapshot_window()).isNull()
        new_state = (
            accepted.withColumn("is_recent", is_recent)
            .filter("is_recent")
            .select(*RECENT_STARS.columns)
        )
        self._recent.merge(new_state, upsert_by_key(["repo_id"]))

    def result(self) -> DataFrame:
        return self._trends.read()
