"""Who works on each repository, how much, and for how long.

The contributor table is the largest, and one account or one repository may fill much of it. Every operator
starts with a map-side aggregation. Windows run over one user in one repository, or over one row per date, so
the calendar bounds them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_count,
    bit_get,
    bit_or,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    shiftleft,
    struct,
    trunc,
    unix_date,
    when,
)

from starwake.functions import bits
from starwake.functions.dates import week_start
from starwake.functions.nulls import known
from starwake.functions.text import is_bot
from starwake.operators import ordering, skew
from starwake.operators.snapshots import snapshot_window, last_known
from starwake.sources.scratch import materialize

MEMBER_KEY = ["repo_id", "username"]
TOP_CONTRIBUTORS = 50
ACTIVITY_WINDOWS = (1, 7, 28)


def members(contributors: DataFrame) -> DataFrame:
    """The distinct pairs of repository and named account ever recorded, bots included."""
    return contributors.select(*MEMBER_KEY).filter(known(*MEMBER_KEY)).distinct()


def people(contributors: DataFrame) -> DataFrame:
    """``members`` without the bots."""
    return members(contributors.filter(~is_bot()))


def with_contributor_count(
    repositories: DataFrame, contributors: DataFrame
) -> DataFrame:
    """Add, to one row per repository, the number of named accounts ever recorded for it."""
    counts = (
        members(contributors)
        .groupBy("repo_id")
        .agg(count("*").alias("contributor_count"))
    )
    return repositories.join(counts, "repo_id", "left").fillna(
        0, subset="contributor_count"
    )


def with_member_rows(
    repositories: DataFrame, contributors: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """The given rows, plus one row per member that holds only its ``username`` and its repository's labels.

    Grouping this by the labels counts distinct members without multiplying the repositories' own values, and
    keeps repositories that have no members.
    """
    lookup = repositories.select("repo_id", *labels)
    labelled = skew.salted_join(
        members(contributors), lookup, ["repo_id"], "username"
    ).drop("repo_id")
    return repositories.unionByName(labelled, allowMissingColumns=True)


def daily_totals(contributors: DataFrame) -> DataFrame:
    """Complete rows only, and of a repeated repository, user and date the highest total."""
    return (
        _drop_incomplete_rows(contributors)
        .groupBy(*MEMBER_KEY, "snapshot_date")
        .agg(F.max("contributions").alias("contributions"))
    )


def with_previous_total(contributors: DataFrame) -> DataFrame:
    """``daily_totals`` with the user's ``previous`` total in that repository, which is null at first.

    A week's totals travel in one row, which leaves a seventh of the rows to shuffle and sort for the window.
    """
    totals = [f"total_{weekday}" for weekday in range(7)]
    earlier_weeks = Window.partitionBy(*MEMBER_KEY).orderBy("week_start")
    weeks = (
        _drop_incomplete_rows(contributors)
        .groupBy(*MEMBER_KEY, week_start("snapshot_date").alias("week_start"))
        .agg(
            *(
                F.max(
                    when(F.weekday("snapshot_date") == weekday, col("contributions"))
                ).alias(total)
                for weekday, total in enumerate(totals)
            )
        )
        .withColumn(
            "opening", lag(coalesce(*reversed(totals)).cast("long")).over(earlier_weeks)
        )
    )
    days = [
        struct(
            date_add("week_start", weekday).alias("snapshot_date"),
            col(total).alias("contributions"),
            coalesce(*reversed(totals[:weekday]), "opening").alias("previous"),
        )
        for weekday, total in enumerate(totals)
    ]
    return weeks.select(*MEMBER_KEY, inline(array(*days))).filter(
        known("contributions")
    )


def daily_increases(contributors: DataFrame) -> DataFrame:
    """``daily_totals`` with the ``increase`` over the user's previous total: 0 at first and after a fall."""
    increase = greatest(col("contributions") - col("previous"), lit(0))
    return (
        with_previous_total(contributors)
        .withColumn("increase", increase)
        .drop("previous")
    )


def latest_totals(contributors: DataFrame) -> DataFrame:
    """Each member's first and last date in a repository, and their highest total on the last."""
    # One long that orders by date, then total, keeps this a hash aggregation.
    recency = shiftleft(unix_date("snapshot_date").cast("long"), 32) + col(
        "contributions"
    )
    return (
        _drop_incomplete_rows(contributors)
        .groupBy(*MEMBER_KEY)
        .agg(
            max_by("contributions", recency).alias("contributions"),
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
        )
    )


def contributor_growth(contributors: DataFrame) -> DataFrame:
    """Accounts seen for the first time on each observed date of a repository, and their running total."""
    arrivals = (
        contributors.filter(known(*MEMBER_KEY, "snapshot_date"))
        .groupBy(*MEMBER_KEY)
        .agg(F.min("snapshot_date").alias("snapshot_date"))
    )
    observed = (
        contributors.select("repo_id", "snapshot_date")
        .filter(known("repo_id", "snapshot_date"))
        .distinct()
    )
    return (
        arrivals.unionByName(observed, allowMissingColumns=True)
        .groupBy("repo_id", "snapshot_date")
        .agg(count("username").alias("new_contributors"))
        .withColumn(
            "total_contributors", F.sum("new_contributors").over(snapshot_window())
        )
    )


def top_contributors(
    contributors: DataFrame, limit: int = TOP_CONTRIBUTORS
) -> DataFrame:
    """Each repository's most active accounts among everyone ever recorded, by their latest totals."""
    order = [desc("contributions"), "username"]
    top = ordering.top_n_per_group(
        latest_totals(contributors), ["repo_id"], order, limit
    )
    return top.select("repo_id", "position", "username", "contributions", "last_seen")


def contributor_activity(contributors: DataFrame) -> DataFrame:
    """Contributions made per repository and week by people and by bots, and the people who made any."""
    increase = col("increase")
    return (
        daily_increases(contributors)
        .groupBy(*MEMBER_KEY, week_start("snapshot_date").alias("week_start"))
        .agg(F.sum(increase).alias("increase"))
        .groupBy("repo_id", "week_start")
        .agg(
            F.sum(when(is_bot(), 0).otherwise(increase)).alias("people_contributions"),
            F.sum(when(is_bot(), increase).otherwise(0)).alias("bot_contributions"),
            count_if(~is_bot() & (increase > 0)).alias("active_people"),
        )
    )


def contributor_retention(contributors: DataFrame) -> DataFrame:
    """Of the people who joined a repository in one week, the share who contributed in each later week.

    People listed on a repository's first date were there before tracking began, so they don't count as joining.
    """
    active_week = when(col("increase") > 0, week_start("snapshot_date"))
    careers = materialize(
        daily_increases(contributors)
        .groupBy(*MEMBER_KEY)
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
            collect_set(active_week).alias("active_weeks"),
        )
    )
    last_date = careers.agg(F.max("last_seen")).scalar()
    week = date_add("cohort_week", col("weeks_since") * 7)
    return (
        skew.with_group_stats(
            careers, ["repo_id"], "username", tracked_since=F.min("first_seen")
        )
        .filter(~is_bot() & (col("first_seen") > col("tracked_since")))
        .withColumn("cohort_week", week_start("first_seen"))
        .withColumn("weeks", floor(datediff(last_date, "cohort_week") / 7).cast("int"))
        .filter(col("weeks") > 0)
        .withColumn("weeks_since", explode(sequence(lit(1), "weeks")))
        .groupBy("cohort_week", "weeks_since")
        .agg(
            count("*").alias("cohort_size"),
            count_if(array_contains("active_weeks", week)).alias("active"),
        )
        .withColumn("retention", col("active") / col("cohort_size"))
    )


def contributor_concentration(contributors: DataFrame) -> DataFrame:
    """How much of each repository's work its top person holds, and how few people hold half of it.

    People with equal totals are counted together, so the running sum is over distinct totals only.
    """
    totals = materialize(latest_totals(contributors))
    tiers = materialize(
        skew.with_group_stats(
            totals, ["repo_id"], "username", snapshot_date=F.max("last_seen")
        )
        .filter(
            (col("last_seen") == col("snapshot_date"))
            & ~is_bot()
            & (col("contributions") > 0)
        )
        .groupBy("repo_id", "snapshot_date", "contributions")
        .agg(count("*").alias("rows"), F.min("username").alias("first_username"))
        .withColumn("descending", -col("contributions"))
    )
    work = ordering.Fold.sum(col("rows") * col("contributions"))
    still_needed = ceil(
        (col("work_total") / 2 - col("work_before")) / col("contributions")
    )
    bus_factor = when(
        still_needed.between(1, col("rows")), col("rows_before") + still_needed
    )
    return (
        ordering.with_cumulative_counts(tiers, ["repo_id"], "descending", work=work)
        .groupBy("repo_id", "snapshot_date")
        .agg(
            F.sum("rows").alias("people"),
            F.max("work_total").alias("total_contributions"),
            max_by("first_username", "contributions").alias("top_username"),
            (F.max("contributions") / F.max("work_total")).alias("top_share"),
            F.min(bus_factor).cast("int").alias("bus_factor"),
        )
    )


def contributor_reach(
    contributors: DataFrame, repositories: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """One profile per account: its repositories and languages, its work, and the stars that work reaches."""
    facts = repositories.select("repo_id", "language").join(
        last_known(snapshots, "stars").select("repo_id", "stars"), "repo_id", "full"
    )
    most_work_first = struct(-col("contributions").cast("long"), "repo_id")
    profiles = (
        skew.salted_join(
            latest_totals(contributors), facts, ["repo_id"], "username", "left"
        )
        .groupBy("username")
        .agg(
            count("*").alias("repos"),
            count_distinct("language").alias("languages"),
            F.sum("contributions").alias("total_contributions"),
            min_by("repo_id", most_work_first).alias("main_repo_id"),
            coalesce(F.sum("stars"), lit(0)).alias("stars_reached"),
            F.min("first_seen").alias("first_seen"),
        )
    )
    days = (
        _monthly_presence_bitmaps(_drop_incomplete_rows(contributors), "username")
        .groupBy("username")
        .agg(F.sum(bit_count("listed")).alias("days_seen"))
    )
    return profiles.join(days, "username")


def contributor_spells(contributors: DataFrame) -> DataFrame:
    """Each unbroken run of a repository's observed dates that list an account, and when it ended.

    A month's dates are the bits of one number, so the join and the windows see one row per account and month.
    """
    listings = materialize(
        _monthly_presence_bitmaps(
            contributors.filter(known("repo_id", "snapshot_date")), *MEMBER_KEY
        )
    )
    offset = col("offset")
    listed = col("listed")
    observed = col("observed")
    next_month_starts = lead(date_add("month", bits.lowest(observed))).over(
        _month_ordered_window("repo_id")
    )
    calendar = (
        listings.groupBy("repo_id", "month")
        .agg(bit_or(listed).alias("observed"))
        .withColumns(
            {
                "observed_earlier": _count_prior_days(observed, "repo_id"),
                "resumes_on": next_month_starts,
            }
        )
    )
    days = (
        skew.split_join(
            listings.filter(known("username")), calendar, ["repo_id", "month"]
        )
        .withColumn("listed_earlier", _count_prior_days(listed, *MEMBER_KEY))
        .withColumn("offset", explode(sequence(lit(0), lit(30))))
        .filter(bit_get(listed, offset) == 1)
        .withColumn(
            "listed_before",
            col("listed_earlier") + bits.count_bits_below(listed, offset),
        )
        .withColumn(
            "observed_before",
            col("observed_earlier") + bits.count_bits_below(observed, offset),
        )
    )
    date = date_add("month", offset)
    next_date = coalesce(
        date_add("month", bits.lowest(bits.bits_above(observed, offset))), "resumes_on"
    )
    # The number of observed dates that an account has missed so far stays the same throughout a spell.
    return (
        days.groupBy(
            *MEMBER_KEY,
            (col("observed_before") - col("listed_before")).alias("dates_missed"),
        )
        .agg(
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            count("*").alias("dates_listed"),
            max_by(next_date, date).alias("dropped_on"),
            (F.min("listed_before") > 0).alias("is_return"),
        )
        .drop("dates_missed")
    )


def _monthly_presence_bitmaps(contributors: DataFrame, *keys: str) -> DataFrame:
    """One row per key and ``month``, with the set of days on which it is ``listed``, counted from 0."""
    months = contributors.groupBy(*keys, trunc("snapshot_date", "month").alias("month"))
    return months.agg(
        bit_or(bits.single(dayofmonth("snapshot_date") - 1)).alias("listed")
    )


def _month_ordered_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("month")


def _count_prior_days(days: Column, *keys: str) -> Column:
    """The number of days in the sets of all earlier months."""
    return F.sum(bit_count(days)).over(_month_ordered_window(*keys)) - bit_count(days)


def rolling_active_contributors(
    contributors: DataFrame,
    repositories: DataFrame,
    windows: Sequence[int] = ACTIVITY_WINDOWS,
) -> DataFrame:
    """Exact distinct people active in each language over trailing windows of calendar days.

    An active day adds 1 to a window's count, and takes it back when it expires or the same person's next
    active day takes over. A running sum of those steps replaces a distinct count per window.
    """
    languages = repositories.select("repo_id", "language")
    increases = daily_increases(contributors.filter(~is_bot()))
    days = (
        skew.salted_join(increases, languages, ["repo_id"], "username")
        .select(
            "language",
            "snapshot_date",
            when(col("increase") > 0, col("username")).alias("active_user"),
        )
        .distinct()
    )
    next_active = lead("snapshot_date").over(
        Window.partitionBy("language", "active_user").orderBy("snapshot_date")
    )
    # Span 0 stands for the day itself; every other span for the day on which it leaves that window.
    span = col("span")
    is_active = col("active_user").isNotNull()
    steps = (
        days.withColumn("next_active", next_active)
        .withColumn("span", explode(lit([0, *windows])))
        .groupBy(
            "language",
            least(date_add("snapshot_date", span), "next_active").alias(
                "snapshot_date"
            ),
        )
        .agg(
            bool_or(span == 0).alias("is_observed"),
            *(
                (
                    count_if(is_active & (span == 0))
                    - count_if(is_active & (span == n))
                ).alias(f"step_{n}")
                for n in windows
            ),
        )
    )
    so_far = Window.partitionBy("language").orderBy("snapshot_date")
    counts = [F.sum(f"step_{n}").over(so_far).alias(f"active_{n}d") for n in windows]
    return (
        steps.select("language", "snapshot_date", "is_observed", *counts)
        .filter("is_observed")
        .drop("is_observed")
    )


def _drop_incomplete_rows(contributors: DataFrame) -> DataFrame:
    return contributors.filter(known(*MEMBER_KEY, "contributions", "snapshot_date"))
