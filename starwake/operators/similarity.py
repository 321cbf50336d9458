"""Repository similarity, measured by the Jaccard index of their teams (contributor sets).

A naive self-join on username is quadratic in the highest contributor degree (``reach``, the repository count).
Both searches here prune most pairs using bounds that produce no false negatives, so their results are exact.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starwake.operators import ordering, skew
from starwake.operators.contributors import people
from starwake.operators.graph import with_degrees
from starwake.sources.scratch import materialize

# Contributors to more than this many repositories are treated as hubs.
MAX_ORDINARY_REACH = 64
# Number of highest-degree hubs per repository to match by subset enumeration; n hubs yield 2**n - 1 subsets.
WIDEST_HUBS = 10

_PAIR_COLUMNS = ["repo_id", "team_size", "other_id", "other_size"]


def _jaccard() -> Column:
    return col("shared_people") / (
        col("team_size") + col("other_size") - col("shared_people")
    )


def _alias_as_other(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.select(
        col("repo_id").alias("other_id"), col("team_size").alias("other_size"), *columns
    )


def _team_fingerprint() -> Column:
    """Return an aggregate that fingerprints a set of usernames by its size and two independent 64-bit hashes."""
    hashes = (
        bit_xor(xxhash64(lit(seed), "username")).alias(f"hash_{seed}")
        for seed in range(2)
    )
    return struct(count("*").alias("size"), *hashes)


def _count_shared(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Count each pair's shared contributors in ``links`` by probing the larger team with the smaller one."""
    is_smaller = col("team_size") <= col("other_size")
    oriented_pairs = materialize(pairs).withColumns(
        {
            "smaller": when(is_smaller, col("repo_id")).otherwise(col("other_id")),
            "larger": when(is_smaller, col("other_id")).otherwise(col("repo_id")),
        }
    )
    members = links.select("repo_id", "username")
    probes = skew.salted_many_to_many_join(
        oriented_pairs,
        members.toDF("smaller", "username"),
        ["smaller"],
        ("larger", "username"),
    )
    matches = probes.join(
        members.toDF("larger", "username"), ["larger", "username"], "left_semi"
    )
    return matches.groupBy(*_PAIR_COLUMNS).agg(count("*").alias("shared_people"))


def related_repositories(contributors: DataFrame, limit: int = 5) -> DataFrame:
    """Return the ``limit`` nearest neighbors of each repository by Jaccard index."""
    return find_nearest_teams(with_degrees(materialize(people(contributors))), limit)


def find_nearest_teams(links: DataFrame, limit: int) -> DataFrame:
    """Compute ``related_repositories`` from ``links`` with precomputed degrees.

    Ties are broken by most shared contributors, then lowest id. A non-hub link joins to at most
    ``MAX_ORDINARY_REACH`` others, so those overlaps are counted with a self-join. Shared hubs are then counted
    for these pairs, and for the few hub-only pairs that can still rank in the top ``limit``.
    """
    is_hub = col("reach") > MAX_ORDINARY_REACH
    non_hub_links = links.filter(~is_hub)
    hub_links = links.filter(is_hub)
    overlaps = (
        non_hub_links.join(_alias_as_other(non_hub_links, "username"), "username")
        .filter(col("repo_id") != col("other_id"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("shared_people"))
    )
    if not hub_links.isEmpty():
        overlaps = _add_hub_overlaps(materialize(overlaps), hub_links, limit)
    return _top_n_by_jaccard(overlaps, limit).select(
        "repo_id",
        "position",
        col("other_id").alias("related_repo_id"),
        "shared_people",
        "jaccard",
    )


def _top_n_by_jaccard(overlaps: DataFrame, limit: int) -> DataFrame:
    order = [desc("jaccard"), desc("shared_people"), "other_id"]
    return ordering.top_n_per_group(
        overlaps.withColumn("jaccard", _jaccard()), ["repo_id"], order, limit
    )


def _add_hub_overlaps(
    overlaps: DataFrame, hub_links: DataFrame, limit: int
) -> DataFrame:
    """Add shared hubs to the non-hub ``overlaps``. The result includes each repository's top ``limit`` pairs."""
    hub_order = ["repo_id", -col("reach"), "username"]
    hub_counts = ordering.with_running(
        ordering.range_partition(hub_links, hub_order),
        ["repo_id"],
        struct(*hub_order),
        col("_range"),
        hubs=ordering.Fold.sum(lit(1)),
    )
    ranked_hubs = materialize(
        hub_counts.select(
            "repo_id", "team_size", "username", (col("hubs_before") + 1).alias("rank")
        )
    )

    candidates = (
        overlaps.select(_PAIR_COLUMNS)
        .unionByName(_find_hub_subset_candidates(ranked_hubs, limit))
        .distinct()
    )
    partial_overlaps = overlaps.unionByName(_count_shared(candidates, hub_links))
    overlaps = partial_overlaps.groupBy(*_PAIR_COLUMNS).agg(
        F.sum("shared_people").alias("shared_people")
    )
    if ranked_hubs.filter(col("rank") > WIDEST_HUBS).isEmpty():
        return overlaps
    overlaps = materialize(overlaps)
    thresholds = (
        _top_n_by_jaccard(overlaps, limit)
        .filter(col("position") == limit)
        .select("repo_id", col("jaccard").alias("bar"))
    )
    new_candidates = _find_hub_join_candidates(ranked_hubs, thresholds, limit).join(
        overlaps, _PAIR_COLUMNS, "left_anti"
    )
    return overlaps.unionByName(_count_shared(new_candidates, hub_links))


def _prune_candidates(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """For each hub set, keep the repositories that can be a top match for one sharing only that set.

    For a fixed overlap, smaller teams rank higher, then lower ids. Keeps ``limit`` + 1 to allow for a self-match.
    """
    return ordering.top_n_per_group(
        rows, [key], ["team_size", "repo_id"], limit + 1
    ).drop("position")


def _find_hub_subset_candidates(ranked_hubs: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` candidates per repository by enumerating subsets of its highest-degree hubs.

    Each subset is joined to its pruned candidates. A pair's largest matching subset is a lower bound on its overlap.
    The bound is exact for top matches that share only hubs in both sides' top ``WIDEST_HUBS``, so all of those
    are included. The cost is linear in the number of repositories.
    """
    top_hubs = ranked_hubs.filter(col("rank") <= WIDEST_HUBS).groupBy(
        "repo_id", "team_size"
    )
    masks = sequence(lit(1), F.pow(2, F.size("hubs")).cast("int") - 1)
    selected_hubs = F.filter("hubs", lambda _, index: bit_get("mask", index) == 1)
    fingerprint = struct(
        F.size("hubs").alias("size"),
        *(xxhash64(lit(seed), "hubs") for seed in range(2)),
    )
    subsets = (
        top_hubs.agg(sort_array(collect_list("username")).alias("hubs"))
        .withColumn("mask", explode(masks))
        .withColumn("hubs", selected_hubs)
        .select("repo_id", "team_size", fingerprint.alias("subset"))
    )
    # Force a sort-merge join: Spark would estimate the broadcast size from the row count before the explode.
    candidates = _alias_as_other(
        _prune_candidates(subsets, "subset", limit), "subset"
    ).hint("merge")
    matches = skew.split_join(subsets, candidates, ["subset"]).filter(
        col("repo_id") != col("other_id")
    )
    return _top_n_by_jaccard(
        matches.groupBy(*_PAIR_COLUMNS).agg(
            F.max("subset.size").alias("shared_people")
        ),
        limit,
    ).select(_PAIR_COLUMNS)


def _find_hub_join_candidates(
    ranked_hubs: DataFrame, thresholds: DataFrame, limit: int
) -> DataFrame:
    """Return pairs that share a hub outside one side's top ``WIDEST_HUBS`` and can meet the Jaccard ``thresholds``.

    The ``rank`` of the lowest-degree shared hub in either team is an upper bound on the number of shared hubs.
    """
    size = col("team_size")
    rank = col("rank")
    threshold = coalesce("bar", lit(0.0))
    probes = skew.salted_join(
        ranked_hubs, thresholds, ["repo_id"], "username", "left"
    ).filter(rank / size >= threshold)
    hub_sets = ranked_hubs.groupBy("repo_id", "team_size").agg(
        _team_fingerprint().alias("hubs")
    )
    candidate_ids = materialize(
        _prune_candidates(hub_sets, "hubs", limit).select("repo_id")
    )
    candidate_links = skew.salted_join(
        ranked_hubs, candidate_ids, ["repo_id"], "username", "left_semi"
    )
    targets = _alias_as_other(
        candidate_links.withColumnRenamed("rank", "other_rank"),
        "username",
        "other_rank",
    )

    low_degree_targets = targets.filter(col("other_rank") > WIDEST_HUBS)
    matches = skew.salted_join(
        probes.filter(rank > WIDEST_HUBS), targets, ["username"], "repo_id"
    ).unionByName(
        skew.salted_join(
            probes.filter(rank <= WIDEST_HUBS),
            low_degree_targets,
            ["username"],
            "repo_id",
        )
    )
    upper_bounds = matches.withColumn("shared_people", least("rank", "other_rank"))
    return (
        upper_bounds.filter(
            (col("repo_id") != col("other_id")) & (_jaccard() >= threshold)
        )
        .select(_PAIR_COLUMNS)
        .distinct()
    )


def similar_repositories(
    contributors: DataFrame, threshold: float = 0.7, min_team_size: int = 3
) -> DataFrame:
    """Return all repository pairs with a Jaccard index of at least ``threshold``, lower id first.

    Identical teams are deduplicated before the search and expanded back to repositories in the result.
    """
    links = materialize(people(contributors))
    teams = (
        links.groupBy("repo_id")
        .agg(_team_fingerprint().alias("team"))
        .filter(col("team.size") >= min_team_size)
    )
    teams = materialize(
        skew.with_group_stats(
            materialize(teams), ["team"], "repo_id", team_id=F.min("repo_id")
        ).select("repo_id", "team_id", col("team.size").alias("team_size"))
    )
    distinct_teams = teams.filter(col("repo_id") == col("team_id")).drop("team_id")
    team_links = materialize(
        skew.salted_join(links, distinct_teams, ["repo_id"], "username")
    )

    candidates = _find_prefix_candidates(team_links, Fraction(str(threshold)))
    similar_pairs = _count_shared(candidates, team_links).filter(
        _jaccard() >= threshold
    )
    duplicate_teams = (
        teams.filter(col("repo_id") != col("team_id"))
        .select("team_id", "team_size")
        .distinct()
    )
    identical_pairs = duplicate_teams.select("*", "*", "team_size").toDF(
        *_PAIR_COLUMNS, "shared_people"
    )
    team_pairs = similar_pairs.unionByName(identical_pairs).withColumn(
        "jaccard", _jaccard()
    )

    team_repos = teams.select("team_id", "repo_id")
    left_expanded = materialize(
        skew.salted_join(
            team_repos.toDF("repo_id", "first"), team_pairs, ["repo_id"], "first"
        )
    )
    return (
        skew.salted_many_to_many_join(
            left_expanded,
            team_repos.toDF("other_id", "second"),
            ["other_id"],
            ("first", "second"),
        )
        .filter((col("repo_id") != col("other_id")) | (col("first") < col("second")))
        .select(
            least("first", "second").alias("repo_id_a"),
            greatest("first", "second").alias("repo_id_b"),
            "shared_people",
            "jaccard",
        )
    )


def _find_prefix_candidates(links: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs that can meet the threshold, using the prefix and positional filters of Xiao et al. (2008).

    Each team is sorted by ascending contributor degree. A pair's overlap is bounded by the shorter suffix starting at
    its first shared contributor, so that contributor must be in both prefixes, which rarely contain hubs.
    """
    order = ["reach", "username"]
    with_reach = skew.with_group_stats(links, ["username"], "repo_id", reach=count("*"))
    # Contributors in only one team sort first and can't match, so they are safe to drop.
    shared_links = ordering.range_partition(
        with_reach.filter(col("reach") > 1), ["repo_id", *order]
    )
    suffix_lengths = ordering.with_running(
        shared_links,
        ["repo_id"],
        struct(*order),
        col("_range"),
        links=ordering.Fold.sum(lit(1)),
    ).select(
        "repo_id",
        "team_size",
        "username",
        (col("links_total") - col("links_before")).alias("left"),
    )

    numerator = threshold.numerator
    denominator = threshold.denominator
    size = col("team_size")
    other_size = col("other_size")
    probe_prefixes = materialize(
        suffix_lengths.filter(col("left") * denominator >= size * numerator)
    )
    index_prefixes = probe_prefixes.filter(
        col("left") * (denominator + numerator) >= size * 2 * numerator
    )
    targets = _alias_as_other(
        index_prefixes.withColumnRenamed("left", "other_left"), "username", "other_left"
    )
    return (
        skew.salted_join(probe_prefixes, targets, ["username"], "repo_id")
        .filter(
            (other_size < size)
            | ((other_size == size) & (col("other_id") < col("repo_id")))
        )
        .filter(
            least("left", "other_left") * (denominator + numerator)
            >= (size + other_size) * numerator
        )
        .select(_PAIR_COLUMNS)
        .distinct()
    )
