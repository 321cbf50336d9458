"""Table definitions. Schemas are never inferred. Timestamps are timezone-naive values in UTC."""

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class TableSpec:
    """A table's name, its columns with their Spark SQL types, and its storage layout.

    The table is partitioned by the ``partition_by`` column or by a hash of the ``bucket_by`` columns. ``sort_by``
    orders rows within each file to improve compression and let filters skip row groups.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def on_disk(self) -> "TableSpec":
        """The physical table spec, in which the bucket is a regular partition column."""
        return (
            replace(self.extended(bucket="int"), partition_by="bucket", bucket_by=())
            if self.bucket_by
            else self
        )

    def extended(self, **columns: str) -> "TableSpec":
        return replace(self, columns={**self.columns, **columns})

    def only(self, *columns: str) -> "TableSpec":
        return replace(self, columns={name: self.columns[name] for name in columns})


REPOSITORIES = TableSpec(
    "repositories",
    {
        "repo_id": "bigint",
        "name": "string",
        "full_name": "string",
        "description": "string",
        "language": "string",
        "created_at": "timestamp_ntz",
        "collected_at": "timestamp_ntz",
    },
)

REPO_SNAPSHOTS = TableSpec(
    "repo_snapshots",
    {
        "repo_id": "bigint",
        "snapshot_date": "date",
        "stars": "int",
        "forks": "int",
        "open_issues": "int",
        "watchers": "int",
    },
    partition_by="snapshot_date",
    sort_by=("repo_id",),
)

RELEASES = TableSpec(
    "releases",
    {
        "id": "bigint",
        "repo_id": "bigint",
        "release_tag": "string",
        "release_name": "string",
        "published_at": "timestamp_ntz",
        "body_length": "int",
        "is_prerelease": "boolean",
        "collected_at": "timestamp_ntz",
    },
)

CONTRIBUTORS = TableSpec(
    "contributors",
    {
        "repo_id": "bigint",
        "username": "string",
        "contributions": "int",
        "snapshot_date": "date",
    },
    partition_by="snapshot_date",
    sort_by=("repo_id",),
)

STORED_TABLES = (REPOSITORIES, REPO_SNAPSHOTS, RELEASES, CONTRIBUTORS)

API_RESPONSES = TableSpec(
    "api_responses",
    {
        "collected_at": "timestamp_ntz",
        "snapshot_date": "date",
        "requested_name": "string",
        "endpoint": "string",
        "status": "int",
        "body": "string",
        "landed_at": "timestamp_ntz",
    },
    partition_by="snapshot_date",
    sort_by=("endpoint", "requested_name"),
)

# A visit is one run's API calls for one repository name. Rows with the same visit and endpoint are duplicates.
VISIT_KEY = ["collected_at", "requested_name"]
RESPONSE_KEY = [*VISIT_KEY, "endpoint"]

WATCHLIST = TableSpec("watchlist", {"requested_name": "string"})

TREND_SELECTIONS = TableSpec(
    "trend_selections", {"selection_id": "bigint", "full_names": "array<string>"}
)

# Derived from repo_snapshots and maintained by a batch or streaming job.
STAR_TRENDS = TableSpec(
    "star_trends",
    {
        "repo_id": "bigint",
        "snapshot_date": "date",
        "stars": "int",
        "daily_star_growth": "bigint",
        "star_momentum": "double",
    },
    partition_by="snapshot_date",
)
