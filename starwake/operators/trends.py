"""How each repository's counters move over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    regr_slope,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from starwake.functions.dates import week_start
from starwake.functions.nulls import known
from starwake.functions.scores import DEFAULT_WEIGHTS, ScoreWeights
from starwake.functions.statistics import median_of_sorted
from starwake.operators import ordering, skew
from starwake.operators.releases import get_dates_near_releases
from starwake.operators.snapshots import (
    snapshot_window,
    change,
    date_range_window,
    join_repositories,
)
from starwake.sources.scratch import materialize

MOMENTUM_ROWS = 7
DEFAULT_SELECTION_SIZE = 3
# 100, 500, 1,000, 5,000 and so on, as far as a counter goes.
STAR_MILESTONES = (
    *(digit * 10**zeros for zeros in range(2, 9) for digit in (1, 5)),
    10**9,
)
# A name with more ids than this has too long a history for one task.
MAX_IDS_PER_WINDOW = 32

GROWTH_VIEW = "weekly_growth"
GROWTH_VIEW_DEFINITION = """
SELECT full_name, snapshot_date, stars, forks, prev_stars, CAST(stars AS BIGINT) - prev_stars AS stars_growth
FROM (
    SELECT *, lag(stars) OVER (PARTITION BY repo_id ORDER BY snapshot_date) AS prev_stars FROM {snapshots}
)
JOIN {repositories} USING (repo_id)
"""


def momentum(window: WindowSpec, rows: int = MOMENTUM_ROWS) -> Column:
    """The mean non-null ``daily_star_growth`` of the last ``rows`` rows, this one included."""
    return avg("daily_star_growth").over(
        window.rowsBetween(1 - rows, Window.currentRow)
    )


def with_growth(snapshots: DataFrame, window: WindowSpec | None = None) -> DataFrame:
    """Add the change in stars and forks since the repository's previous snapshot, however old."""
    window = window or snapshot_window()
    return snapshots.withColumns(
        {
            "daily_star_growth": change("stars", window),
            "daily_fork_growth": change("forks", window),
        }
    )


def with_star_trend(
    snapshots: DataFrame, momentum_rows: int = MOMENTUM_ROWS
) -> DataFrame:
    """Add ``daily_star_growth`` and ``star_momentum``, both per ``repo_id``."""
    growth = snapshots.withColumn(
        "daily_star_growth", change("stars", snapshot_window())
    )
    return growth.withColumn(
        "star_momentum", momentum(snapshot_window(), momentum_rows)
    )


def adoption_metrics(
    snapshots: DataFrame,
    repositories: DataFrame,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
    momentum_rows: int = MOMENTUM_ROWS,
) -> DataFrame:
    """Growth, score and momentum for every snapshot of a known repository, ordered by name and date.

    Growth is per ``repo_id``. Momentum is per ``full_name``, the unit that the charts draw, so ids that
    share a name share its window.
    """
    return (
        _compute_trends_with_skew_handling(snapshots, repositories, momentum_rows)
        .select(
            "repo_id",
            "full_name",
            "language",
            "snapshot_date",
            "stars",
            "forks",
            "open_issues",
            "daily_star_growth",
            "daily_fork_growth",
            weights.score(),
            "star_momentum",
        )
        .orderBy("full_name", "snapshot_date", "repo_id")
    )


def _compute_trends_with_skew_handling(
    snapshots: DataFrame, repositories: DataFrame, momentum_rows: int
) -> DataFrame:
    """Send names with few ids through plain windows, and any others through windows cut into blocks."""
    crowded = (
        repositories.groupBy("full_name")
        .count()
        .filter(col("count") > MAX_IDS_PER_WINDOW)
    )
    if crowded.isEmpty():
        return _compute_trends_by_name(
            join_repositories(snapshots, repositories), momentum_rows
        )
    few_ids, many_ids = (
        join_repositories(
            snapshots,
            skew.salted_join(repositories, crowded, ["full_name"], "repo_id", how),
        )
        for how in ("left_anti", "left_semi")
    )
    return _compute_trends_by_name(few_ids, momentum_rows).unionByName(
        _compute_trends_by_block(many_ids, momentum_rows)
    )


def _compute_trends_by_name(named: DataFrame, momentum_rows: int) -> DataFrame:
    """One range shuffle on the name serves both windows and a final sort by name."""
    by_id = Window.partitionBy("full_name", "repo_id").orderBy("snapshot_date")
    by_name = Window.partitionBy("full_name").orderBy("snapshot_date", "repo_id")
    growth = with_growth(named.repartitionByRange("full_name"), by_id)
    return growth.withColumn("star_momentum", momentum(by_name, momentum_rows))


def _compute_trends_by_block(named: DataFrame, momentum_rows: int) -> DataFrame:
    return ordering.with_lookback_window(
        with_growth(named),
        keys=["full_name"],
        order=["snapshot_date", "repo_id"],
        reach=momentum_rows - 1,
        columns=lambda window: {"star_momentum": momentum(window, momentum_rows)},
    )


def weekly_growth(snapshots: DataFrame, repositories: DataFrame) -> DataFrame:
    """The rows of the growth view: each snapshot beside the previous one's stars, with no weekly buckets."""
    return snapshots.sparkSession.sql(
        GROWTH_VIEW_DEFINITION, snapshots=snapshots, repositories=repositories
    )


def selectable_names(snapshots: DataFrame, repositories: DataFrame) -> DataFrame:
    """The distinct names that have a trend to draw."""
    observed = snapshots.select("repo_id").distinct()
    return (
        repositories.join(observed, "repo_id", "left_semi")
        .select("full_name")
        .distinct()
    )


def default_selection(
    snapshots: DataFrame, repositories: DataFrame, size: int = DEFAULT_SELECTION_SIZE
) -> DataFrame:
    """The names charted for a viewer who has chosen nothing: the first in name order, not the best."""
    return selectable_names(snapshots, repositories).orderBy("full_name").limit(size)


def selected_trends(
    selections: DataFrame, snapshots: DataFrame, repositories: DataFrame
) -> DataFrame:
    """Star and momentum series for each selection's ``full_names``; a null list means the default.

    The repositories are narrowed first, so only the history of chosen names is shuffled.
    """
    default = (
        default_selection(snapshots, repositories)
        .agg(collect_list("full_name"))
        .scalar()
    )
    picks = materialize(
        selections.withColumn("full_names", coalesce("full_names", default)).select(
            "selection_id", explode(array_distinct("full_names")).alias("full_name")
        )
    )
    chosen = picks.select("full_name").distinct()
    narrowed = skew.split_join(repositories, chosen, ["full_name"], "left_semi")
    series = _compute_trends_with_skew_handling(snapshots, narrowed, MOMENTUM_ROWS)
    return skew.salted_many_to_many_join(
        picks, series, ["full_name"], ("selection_id", "repo_id")
    ).select(
        "selection_id",
        "repo_id",
        "full_name",
        "snapshot_date",
        "stars",
        "star_momentum",
    )


def calendar_week_growth(snapshots: DataFrame, repositories: DataFrame) -> DataFrame:
    """Closing stars per repository and Monday-to-Sunday week, and the growth over the week just before."""
    weeks = (
        snapshots.filter(known("stars"))
        .repartition("repo_id")
        .groupBy("repo_id", week_start("snapshot_date").alias("week_start"))
        .agg(
            count("*").cast("int").alias("days_observed"),
            max_by("stars", "snapshot_date").alias("closing_stars"),
        )
    )
    week_before = (
        Window.partitionBy("repo_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    opened = weeks.withColumn("opening_stars", F.max("closing_stars").over(week_before))
    growth = col("closing_stars").cast("long") - col("opening_stars")
    return join_repositories(opened, repositories).select(
        "repo_id",
        "week_start",
        "full_name",
        "days_observed",
        "closing_stars",
        growth.alias("star_growth"),
        try_divide(growth, col("opening_stars")).alias("growth_rate"),
    )


def calendar_momentum(snapshots: DataFrame, days: int = MOMENTUM_ROWS) -> DataFrame:
    """A gap-free daily star series, carrying the last value forward, with momentum over calendar days."""
    next_date = lead("snapshot_date").over(snapshot_window())
    daily = (
        snapshots.filter(known("stars"))
        .withColumn(
            "days_valid", coalesce(datediff(next_date, "snapshot_date"), lit(1))
        )
        .withColumn("age", explode(sequence(lit(0), col("days_valid") - 1)))
        .select(
            "repo_id",
            date_add("snapshot_date", "age").alias("snapshot_date"),
            "stars",
            (col("age") > 0).alias("is_filled"),
        )
    )
    return with_star_trend(daily, days)


def star_spikes(
    snapshots: DataFrame,
    releases: DataFrame,
    baseline_days: int = 14,
    min_baseline_changes: int = 7,
    min_deviation: int = 20,
    min_ratio: int = 5,
    release_lead_days: int = 3,
) -> DataFrame:
    """Day-to-day star changes far from the repository's recent median, and whether a release led up to them.

    A spike is at least ``min_deviation`` stars, and ``min_ratio`` times the baseline, away from the baseline.
    """
    follows_directly = (
        datediff("snapshot_date", lag("snapshot_date").over(snapshot_window())) == 1
    )
    recent = collect_list("star_change").over(date_range_window(-baseline_days, -1))
    deviation = col("star_change") - col("baseline")
    spikes = (
        snapshots.withColumn(
            "star_change", when(follows_directly, change("stars", snapshot_window()))
        )
        .withColumn("recent", sort_array(recent))
        .filter(F.size("recent") >= min_baseline_changes)
        .withColumn("baseline", median_of_sorted(col("recent")))
        .filter(
            F.abs(deviation)
            >= greatest(lit(min_deviation), F.abs("baseline") * min_ratio)
        )
    )
    led = get_dates_near_releases(releases, 0, release_lead_days).withColumn(
        "led", lit(True)
    )
    return spikes.join(led, ["repo_id", "snapshot_date"], "left").select(
        "repo_id",
        "snapshot_date",
        "star_change",
        "baseline",
        when(deviation > 0, "up").otherwise("down").alias("direction"),
        col("led").isNotNull().alias("after_release"),
    )


def star_milestones(
    snapshots: DataFrame, milestones: Sequence[int] = STAR_MILESTONES
) -> DataFrame:
    """The first date on which each repository reached each milestone that it was below when tracking began.

    Tracking begins with the first known reading, unless that is a lone 0, which may be a glitch.
    """
    window = snapshot_window()
    is_lone_zero = (
        (row_number().over(window) == 1)
        & (col("stars") == 0)
        & (lead("stars", 1, 0).over(window) > 0)
    )
    reached = [
        struct(
            lit(milestone).alias("milestone"),
            F.min(when(col("stars") >= milestone, col("snapshot_date"))).alias(
                "reached_on"
            ),
        )
        for milestone in milestones
    ]
    return (
        snapshots.filter(known("stars"))
        .withColumn("is_lone_zero", is_lone_zero)
        .filter(~col("is_lone_zero"))
        .groupBy("repo_id")
        .agg(
            F.min("snapshot_date").alias("tracked_since"),
            array(*reached).alias("reached"),
        )
        .select("repo_id", "tracked_since", inline("reached"))
        .filter(col("reached_on") > col("tracked_since"))
        .select(
            "repo_id",
            "milestone",
            "reached_on",
            datediff("reached_on", "tracked_since").alias("days_tracked"),
        )
    )


def issue_backlog_trend(snapshots: DataFrame) -> DataFrame:
    """Each repository's open issues: the latest level, the peak, the daily slope and the size per star."""
    day = unix_date("snapshot_date")
    # One long that orders by most issues, then earliest date, keeps this a hash aggregation.
    peak_order = shiftleft(col("open_issues").cast("long"), 24) - day
    slope = regr_slope("open_issues", day)
    latest_issues = max_by("open_issues", "snapshot_date")
    return (
        snapshots.filter(known("open_issues"))
        .groupBy("repo_id")
        .agg(
            count("*").alias("days_observed"),
            latest_issues.alias("open_issues"),
            F.max("open_issues").alias("peak_issues"),
            max_by("snapshot_date", peak_order).alias("peak_date"),
            when(F.abs(slope) < 1e-9, 0.0).otherwise(slope).alias("issues_per_day"),
            try_divide(latest_issues * 1000.0, max_by("stars", "snapshot_date")).alias(
                "issues_per_1000_stars"
            ),
        )
    )
