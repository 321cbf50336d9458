"""SQL expressions and common table expressions (CTEs) shared across queries."""

SCORE_EXPR = "(0.6 * stars + 0.4 * forks)"

LATEST_DATE_SUBQUERY = "(SELECT max(snapshot_date) FROM repo_snapshots)"

DEDUPED_RELEASES_CTE = """
first_copies AS (
    SELECT * FROM releases WHERE repo_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id, release_tag ORDER BY id) = 1
)"""

DAILY_TOTALS_CTE = """
totals AS (
    SELECT repo_id, username, snapshot_date, max(contributions) AS contributions,
           ends_with(username, '[bot]') AS is_bot
    FROM contributors WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
),
increases AS (
    SELECT *, greatest(contributions::BIGINT - lag(contributions) OVER member, 0) AS increase,
           lead(snapshot_date) OVER member IS NULL AS is_latest
    FROM totals WINDOW member AS (PARTITION BY repo_id, username ORDER BY snapshot_date)
)"""

PEOPLE_CTE = """
people AS (
    SELECT DISTINCT repo_id, username FROM contributors
    WHERE repo_id IS NOT NULL AND NOT ends_with(username, '[bot]')
)"""

# ``elements`` has one row per repo object or array element of a usable response.
ELEMENTS_CTE = """
usable AS (
    SELECT * FROM (
        SELECT DISTINCT collected_at, requested_name, endpoint, snapshot_date,
               CASE WHEN status < 400 AND json_valid(body) THEN body::JSON END AS document
        FROM api_responses
    ) WHERE json_type(document) = if(endpoint = 'repo', 'OBJECT', 'ARRAY')
),
elements AS (
    SELECT * EXCLUDE (document), coalesce(json_type(element) = 'OBJECT', false) AS is_object,
           is_object AND endpoint = 'releases' AND coalesce(element ->> 'published_at', '') = '' AS is_draft
    FROM (
        SELECT *, document AS element, 0 AS position FROM usable WHERE endpoint = 'repo'
        UNION ALL
        SELECT *, unnest(json_extract(document, '$[*]')), unnest(range(json_array_length(document)::INT)) + 1
        FROM usable WHERE endpoint <> 'repo'
    )
)"""

# ``cells`` has one row per validated element and JSON key. The three ``*_items`` CTEs for repos, releases and
# contributors have one typed row per element.
ITEMS_CTE = rf"""{ELEMENTS_CTE},
rules(endpoint, json_key, kind, size, required, nullable) AS (VALUES
    ('repo', 'id', 'integer', 64, true, false),
    ('repo', 'name', 'text', 255, true, false),
    ('repo', 'full_name', 'text', 255, true, false),
    ('repo', 'description', 'text', NULL, false, true),
    ('repo', 'language', 'text', 100, false, true),
    ('repo', 'created_at', 'time', NULL, true, true),
    ('repo', 'stargazers_count', 'integer', 32, true, true),
    ('repo', 'forks_count', 'integer', 32, true, true),
    ('repo', 'open_issues_count', 'integer', 32, true, true),
    ('repo', 'watchers_count', 'integer', 32, true, true),
    ('releases', 'tag_name', 'text', 100, false, true),
    ('releases', 'name', 'text', 255, false, true),
    ('releases', 'published_at', 'time', NULL, false, true),
    ('releases', 'body', 'text', NULL, false, true),
    ('releases', 'prerelease', 'flag', NULL, false, true),
    ('contributors', 'login', 'text', 255, false, true),
    ('contributors', 'contributions', 'integer', 32, false, true)
),
given AS (
    SELECT * EXCLUDE (element), json_type(element, '$.' || json_key) AS given_type, element ->> json_key AS text,
           CASE WHEN kind = 'time' THEN try_cast(regexp_extract(
               text, '^(\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?)(Z|[+-]\d\d(:?\d\d)?)?$', 1
           ) AS TIMESTAMP) END AS clock_time
    FROM elements JOIN rules USING (endpoint)
    WHERE position <= if(endpoint = 'releases', 30, 50) AND NOT is_draft
),
cells AS (
    SELECT *, CASE
        WHEN given_type IS NULL THEN if(required, 'missing', NULL)
        WHEN given_type = 'NULL' THEN if(nullable, NULL, 'null')
        WHEN kind = 'integer' AND (given_type = 'VARCHAR' OR NOT regexp_full_match(text, '-?\d+'))
            THEN 'wrong_type'
        WHEN kind <> 'integer' AND given_type <> if(kind = 'flag', 'BOOLEAN', 'VARCHAR') THEN 'wrong_type'
        WHEN kind = 'text' AND length(text) > size THEN 'too_long'
        WHEN kind = 'integer' AND if(size = 32, try_cast(text AS INT), try_cast(text AS BIGINT)) IS NULL
            THEN 'out_of_range'
        WHEN kind = 'time' AND clock_time IS NULL THEN 'bad_timestamp'
    END AS rule
    FROM given
),
items AS (
    SELECT collected_at, requested_name, endpoint, snapshot_date, position::INT AS position, is_object,
           is_object AND count(rule) = 0 AS is_clean,
           coalesce(list(json_key) FILTER (rule IS NOT NULL), []) AS bad_keys,
           map_from_entries(list((json_key, CASE
               WHEN rule IS NOT NULL THEN NULL
               WHEN json_key = 'body' THEN length(coalesce(text, ''))::TEXT
               WHEN json_key IN ('prerelease', 'contributions') AND given_type IS NULL THEN '0'
               ELSE coalesce(clock_time::TEXT, text)
           END))) AS v
    FROM cells GROUP BY collected_at, requested_name, endpoint, snapshot_date, position, is_object
),
repo_items AS (
    SELECT * EXCLUDE (v), v['id']::BIGINT AS repo_id, v['name'] AS name, v['full_name'] AS full_name,
           v['description'] AS description, v['language'] AS language, v['created_at']::TIMESTAMP AS created_at,
           v['stargazers_count']::INT AS stars, v['forks_count']::INT AS forks,
           v['open_issues_count']::INT AS open_issues, v['watchers_count']::INT AS watchers
    FROM items WHERE endpoint = 'repo'
),
array_items AS (
    SELECT items.*, repo_id FROM items LEFT JOIN repo_items USING (collected_at, requested_name)
),
release_items AS (
    SELECT * EXCLUDE (v), v['tag_name'] AS release_tag, v['name'] AS release_name,
           v['published_at']::TIMESTAMP AS published_at, v['body']::INT AS body_length,
           v['prerelease']::BOOLEAN AS is_prerelease
    FROM array_items WHERE endpoint = 'releases'
),
contributor_items AS (
    SELECT * EXCLUDE (v), v['login'] AS username, v['contributions']::INT AS contributions
    FROM array_items WHERE endpoint = 'contributors'
)"""

# ``outcomes`` has one row per run and watchlist name. The four ``*_writes`` CTEs hold the items that a load accepts.
WRITES_CTE = f"""{ITEMS_CTE},
sound AS (
    SELECT collected_at, requested_name, list(endpoint) AS sound_endpoints
    FROM usable ANTI JOIN (FROM items WHERE NOT is_clean) USING (collected_at, requested_name, endpoint)
    GROUP BY ALL
),
outcomes AS (
    SELECT collected_at, requested_name, stars, forks, CASE
        WHEN repo_id IS NULL OR len(list_filter(bad_keys, lambda k: NOT ends_with(k, '_count'))) > 0 THEN 'repo'
        WHEN NOT is_clean THEN 'snapshot'
        WHEN NOT list_contains(sound_endpoints, 'releases') THEN 'releases'
        WHEN NOT list_contains(sound_endpoints, 'contributors') THEN 'contributors'
    END AS failed_stage
    FROM (
        SELECT DISTINCT unnest((SELECT list(DISTINCT collected_at) FROM api_responses)) AS collected_at,
               requested_name
        FROM watchlist
    )
    LEFT JOIN repo_items USING (collected_at, requested_name)
    LEFT JOIN sound USING (collected_at, requested_name)
),
progress AS (
    SELECT collected_at, requested_name,
           coalesce(list_position(['repo', 'snapshot', 'releases', 'contributors'], failed_stage), 5) AS reached
    FROM outcomes
),
repository_writes AS (FROM repo_items JOIN progress USING (collected_at, requested_name) WHERE reached > 1),
snapshot_writes AS (FROM repository_writes WHERE reached > 2),
release_writes AS (FROM release_items JOIN progress USING (collected_at, requested_name) WHERE reached > 3),
contributor_writes AS (
    FROM contributor_items JOIN progress USING (collected_at, requested_name) WHERE reached > 4
)"""

RELEASE_COLUMNS = "repo_id, release_tag, release_name, published_at, body_length, is_prerelease, collected_at"

# The four ``loaded_*`` CTEs represent the stored tables after all responses are loaded.
LOADED_TABLES_CTE = f"""{WRITES_CTE},
loaded_repositories AS (
    SELECT repo_id, name, full_name, last_value(description) OVER history AS description,
           last_value(language) OVER history AS language, created_at, collected_at
    FROM (FROM repositories UNION ALL BY NAME FROM repository_writes)
    WINDOW history AS (
        PARTITION BY repo_id ORDER BY requested_name IS NOT NULL, collected_at, requested_name
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
    QUALIFY row_number() OVER history = 1
),
loaded_snapshots AS (
    SELECT repo_id, snapshot_date, stars, forks, open_issues, watchers
    FROM (FROM repo_snapshots UNION ALL BY NAME FROM snapshot_writes)
    QUALIFY row_number() OVER (
        PARTITION BY repo_id, snapshot_date ORDER BY collected_at DESC NULLS LAST, requested_name DESC
    ) = 1
),
loaded_releases AS (
    SELECT {RELEASE_COLUMNS} FROM releases UNION ALL SELECT {RELEASE_COLUMNS} FROM release_writes
),
loaded_contributors AS (
    FROM contributors ANTI JOIN contributor_writes USING (repo_id, username, snapshot_date)
    UNION ALL BY NAME
    SELECT repo_id, username, contributions, snapshot_date FROM contributor_writes
    QUALIFY username IS NULL OR row_number() OVER (
        PARTITION BY repo_id, username, snapshot_date
        ORDER BY collected_at DESC, requested_name DESC, position DESC
    ) = 1
)"""


def gains(releases: str, days: str = "7") -> str:
    """Build a star-gain subquery for eligible ``releases`` with snapshots on the release date and ``days`` later."""
    return f"""(
    SELECT r.*, published_at::DATE AS release_date, baseline.stars AS stars_before, later.stars AS stars_after,
           later.stars::BIGINT - baseline.stars AS stars_gained
    FROM {releases} r
    JOIN repo_snapshots baseline ON baseline.repo_id = r.repo_id AND baseline.snapshot_date = published_at::DATE
    JOIN repo_snapshots later ON later.repo_id = r.repo_id AND later.snapshot_date = published_at::DATE + {days}
    WHERE NOT is_prerelease AND body_length > 0
)"""


DISTINCT_OBSERVATIONS_CTE = f"""{DEDUPED_RELEASES_CTE},
observed AS (FROM {gains("first_copies")} WHERE stars_gained IS NOT NULL)"""


def assign_cohorts(observations: str, partition_key: str = "NULL") -> str:
    """Build a subquery that splits ``observations`` into cohorts at the median note length per ``partition_key``."""
    return f"""(
    SELECT *, median(body_length::DOUBLE) OVER (PARTITION BY {partition_key}) AS median_length,
           if(body_length < median_length, 'A', 'B') AS cohort
    FROM {observations}
)"""


# Aggregates over the output of ``assign_cohorts``, followed by Student's and Welch's t-test statistics.
T_STATISTICS = """
    count(*) AS observations, max(median_length) AS median_length,
    count(stars_gained) FILTER (cohort = 'A') AS group_a_n,
    count(stars_gained) FILTER (cohort = 'B') AS group_b_n,
    avg(stars_gained) FILTER (cohort = 'A') AS group_a_mean,
    avg(stars_gained) FILTER (cohort = 'B') AS group_b_mean,
    var_samp(stars_gained) FILTER (cohort = 'A') AS group_a_variance,
    var_samp(stars_gained) FILTER (cohort = 'B') AS group_b_variance,
    (group_a_n + group_b_n - 2)::DOUBLE AS student_freedom,
    (coalesce(group_a_variance * (group_a_n - 1), 0) + coalesce(group_b_variance * (group_b_n - 1), 0))
        / student_freedom AS pooled,
    nullif((group_a_mean - group_b_mean) / pow(pooled / group_a_n + pooled / group_b_n, 0.5), 'nan') AS student_t,
    nullif(group_a_variance / group_a_n + group_b_variance / group_b_n, 0) AS spread,
    (group_a_mean - group_b_mean) / sqrt(spread) AS welch_t,
    spread ^ 2 / (
        (group_a_variance / group_a_n) ^ 2 / (group_a_n - 1) + (group_b_variance / group_b_n) ^ 2 / (group_b_n - 1)
    ) AS welch_freedom"""


def rounded(value: str, places: int) -> str:
    """Build an expression that rounds ``value`` to ``places`` decimals: scale, round half to even, scale back."""
    return f"round_even(({value}) * 1e{places}, 0) / 1e{places}"


def _simpson_integral(integrand: str, upper: str) -> str:
    """Build an expression that integrates ``integrand`` over ``x`` from 0 to ``upper`` using Simpson's rule."""
    weight = "CASE WHEN i IN (0, 4000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END"
    integrand_at_step = integrand.format(x=f"({upper} * i / 4000)")
    return f"{upper} / 12000 * list_sum(list_transform(range(4001), lambda i: {weight} * {integrand_at_step}))"


def t_p_value(t: str, dof: str) -> str:
    """Build a two-sided p-value expression for Student's t-distribution by integrating its density over an angle."""
    scale = f"exp(lgamma(({dof} + 1) / 2) - lgamma({dof} / 2)) / sqrt(pi())"
    area = _simpson_integral(
        f"pow(cos({{x}}), {dof} - 1)", f"atan(abs({t}) / sqrt({dof}))"
    )
    return f"CASE WHEN {t} IS NOT NULL THEN greatest(1 - 2 * {scale} * {area}, 0) END"


def normal_p_value(z: str) -> str:
    """Build a two-sided p-value expression for the standard normal distribution."""
    return f"1 - sqrt(2 / pi()) * {_simpson_integral('exp(-pow({x}, 2) / 2)', f'abs({z})')}"


def star_trend(snapshots: str) -> str:
    """Build a subquery for star growth and momentum (its seven-row moving average) per ``repo_id``."""
    return f"""(
    SELECT *, avg(daily_star_growth) OVER (
        PARTITION BY repo_id ORDER BY snapshot_date ROWS 6 PRECEDING
    ) AS star_momentum
    FROM (
        SELECT repo_id, snapshot_date, stars,
               stars::BIGINT - lag(stars) OVER (PARTITION BY repo_id ORDER BY snapshot_date) AS daily_star_growth
        FROM {snapshots}
    )
)"""


def leaderboard(repositories: str, snapshots: str, contributors: str) -> str:
    """Build a subquery for the leaderboard on the latest date in ``snapshots``."""
    return f"""(
    SELECT full_name, language, stars, forks, open_issues,
           len(list_distinct(flatten(list(coalesce(usernames, []))))) AS contributor_count,
           {SCORE_EXPR}::DOUBLE AS penetration_score
    FROM (FROM {snapshots} QUALIFY snapshot_date = max(snapshot_date) OVER ())
    JOIN {repositories} USING (repo_id)
    LEFT JOIN (SELECT repo_id, list(DISTINCT username) AS usernames FROM {contributors} GROUP BY ALL)
        USING (repo_id)
    GROUP BY ALL
)"""
