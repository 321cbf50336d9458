"""The command line: one subcommand for each job. Run ``python -m starwake --help`` for the list."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from starwake.jobs import daily, load, publish, setup, upkeep
from starwake.operators import collection, trends
from starwake.operators.grids import create_literal_df
from starwake.plans import discover_queries
from starwake.session import build_session
from starwake.sources import files, landing, schemas, scratch
from starwake.sources.parquet_table import ParquetTable
from starwake.sources.tables import Tables
from starwake.sources.warehouse import Warehouse
from starwake.streaming import ingest, monitoring, releases, snapshots
from starwake.streaming.base import StreamJob

# Each streaming job, made from the stored tables and the job's own folder.
STREAMS: dict[str, Callable[[Tables, str], StreamJob]] = {
    "leaderboard": lambda tables, folder: snapshots.LiveLeaderboard(
        tables.spark, folder, tables.repositories
    ),
    "star-momentum": lambda tables, folder: snapshots.StarMomentum(
        tables.spark, folder
    ),
    "release-changes": lambda tables, folder: releases.ReleaseChanges(
        tables.spark, folder
    ),
    "release-impact": lambda tables, folder: releases.ReleaseImpact(
        tables.spark, folder
    ),
    "new-contributors": lambda tables, folder: ingest.NewContributors(
        tables.spark, folder, tables.contributors
    ),
    "collection-health": lambda tables, folder: monitoring.CollectionHealth(
        tables.spark, folder
    ),
    "failure-streaks": lambda tables, folder: monitoring.FailureStreaks(
        tables.spark, folder
    ),
}

OPTIONS = {
    "tables": {"help": "folder of the stored tables"},
    "responses": {"help": "file or folder of landed responses"},
    "watchlist": {
        "help": "names to collect: Parquet, or a .txt file with one on each line"
    },
    "output": {"help": "folder for the results"},
    "format": {
        "choices": ["parquet", "json"],
        "default": "parquet",
        "help": "format of the landed files",
    },
    "database": {
        "help": "also declare the tables and the growth view in this catalog database"
    },
    "history": {
        "help": "folder of existing rows to import, as <table>.parquet, .json or .csv"
    },
    "new-releases-only": {
        "action": "store_true",
        "help": "skip releases that are stored already",
    },
    "since": {
        "type": date.fromisoformat,
        "help": "earliest date whose snapshots changed (default: rebuild all)",
    },
    "landing": {
        "help": "folder with a subfolder of landed files for each table that the job reads"
    },
    "folder": {"help": "the stream's own folder, for its progress, state and result"},
    "interval": {
        "help": "keep running with a batch this often, such as '5 minutes' (default: stop when done)"
    },
    "max-files": {
        "type": int,
        "help": "most files in one batch (default: all that have landed)",
    },
    "rows": {"type": int, "default": 20, "help": "rows to print"},
}


def run_setup(spark: SparkSession, args: Namespace) -> None:
    """Create the stored tables where they are absent, and import existing history into empty ones."""
    warehouse = Warehouse(spark, args.tables)
    if args.history:
        imported = setup.import_history(
            warehouse, landing.read_exports(spark, args.history)
        )
        print(
            "Imported:", ", ".join(imported) or "nothing; the tables hold rows already"
        )
    setup.create_tables(warehouse, args.database)


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Load landed responses into the stored tables, and report how each run went."""
    responses, watchlist = _read_landing_inputs(spark, args)
    done = load.load_responses(
        Warehouse(spark, args.tables), responses, watchlist, _select_load_steps(args)
    )
    daily.report_rejected(done, args.output)
    if args.output:
        publish.publish(done.outcomes, args.output, "outcomes")
    _show(
        collection.run_summary(done.standing, watchlist, responses).orderBy(
            desc("collected_at")
        ),
        args,
    )


def run_load_and_compact(spark: SparkSession, args: Namespace) -> None:
    """Load what is new in the landing folder, compact the release log in place, and report what changed."""
    _show(
        daily.load_and_compact(
            Warehouse(spark, args.tables),
            *_read_landing_inputs(spark, args),
            args.output,
        ),
        args,
    )


def run_failures(spark: SparkSession, args: Namespace) -> None:
    """Say why each watched name failed in each run of the landed responses."""
    _publish_or_show(
        collection.failure_reasons(*_read_landing_inputs(spark, args)),
        "failure_reasons",
        args,
    )


def run_daily(spark: SparkSession, args: Namespace) -> None:
    """Set up, load, and publish the outcomes and the fresh leaderboard."""
    warehouse = Warehouse(spark, args.tables)
    daily.collect_and_rank(
        warehouse,
        *_read_landing_inputs(spark, args),
        args.output,
        args.database,
        _select_load_steps(args),
    )


def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Load responses as a stream, which takes each landed file once."""
    watchlist = landing.read_watchlist(spark, args.watchlist)
    job = ingest.IncrementalIngest(
        Warehouse(spark, args.tables), args.folder, watchlist, _select_load_steps(args)
    )
    responses = landing.stream_landing_files(
        spark, args.responses, schemas.API_RESPONSES, args.format, args.max_files
    )
    job.start(responses, interval=args.interval).awaitTermination()


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run one of the streaming reports."""
    job = STREAMS[args.job](Tables(spark, args.tables), args.folder)
    streams = [
        landing.stream_landing_files(
            spark, files.join(args.landing, s.name), s, args.format
        )
        for s in job.inputs
    ]
    job.start(*streams, interval=args.interval).awaitTermination()
    _show(job.result(), args)


def run_dashboard(spark: SparkSession, args: Namespace) -> int:
    """Publish the leaderboard, the trends, the experiment and the headlines. Exits with 1 if any section failed."""
    refresh = publish.refresh_dashboard(spark, args.tables, args.output)
    refresh.headlines.show(truncate=False)
    for section, error in refresh.failures.items():
        print(f"{section} failed: {error}", file=sys.stderr)
    return 1 if refresh.failures else 0


def run_overviews(spark: SparkSession, args: Namespace) -> None:
    """Publish the flagged leaderboard and the headline figures as they stood on every date."""
    _show(
        publish.publish_daily_overviews(spark, args.tables, args.output).orderBy(
            desc("snapshot_date")
        ),
        args,
    )


def run_facts(spark: SparkSession, args: Namespace) -> None:
    """Publish the wide table of each repository's counters, releases and contributors as of every snapshot."""
    publish.publish_daily_facts(spark, args.tables, args.output)


def run_series(spark: SparkSession, args: Namespace) -> None:
    """Show or write the star and momentum series of the given names, or of the default three."""
    tables = Tables(spark, args.tables)
    choice = {"selection_id": 1, "full_names": args.names or None}
    selection = create_literal_df(spark, [choice], schemas.TREND_SELECTIONS.columns)
    series = trends.selected_trends(
        selection, tables.snapshots, tables.repositories
    ).drop("selection_id")
    _publish_or_show(series.orderBy("full_name", "snapshot_date"), "series", args)


def run_archive(spark: SparkSession, args: Namespace) -> None:
    """Add landed responses to an archive in folders by date, each response once."""
    landed = landing.read_landing_files(
        spark, args.responses, schemas.API_RESPONSES, args.format
    )
    upkeep.archive_responses(
        landed, ParquetTable(spark, args.output, schemas.API_RESPONSES)
    )


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Write the release log without its copies. Give the tables' own folder as the output to replace the log."""
    upkeep.compact_releases(Tables(spark, args.tables), args.output)


def run_trends(spark: SparkSession, args: Namespace) -> None:
    """Write the star trend table, or update it with the snapshots from a date on."""
    table = ParquetTable(spark, args.output, schemas.STAR_TRENDS)
    stored = Tables(spark, args.tables).snapshots
    if args.since is None:
        upkeep.build_trends(table, stored)
    else:
        _show(
            upkeep.refresh_trends(
                table, stored.filter(col("snapshot_date") >= args.since)
            ),
            args,
        )


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and print its first rows or write them all."""
    _publish_or_show(
        discover_queries()[args.name].run(spark, args.tables), args.name, args
    )


def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query over the four stored tables and the view weekly_growth."""
    tables = Tables(spark, args.tables)
    views = {
        **tables.stored(),
        trends.GROWTH_VIEW: trends.weekly_growth(tables.snapshots, tables.repositories),
    }
    for name, rows in views.items():
        rows.createOrReplaceTempView(name)
    _publish_or_show(spark.sql(args.statement), "result", args)


def _read_landing_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    responses = landing.read_landing_files(
        spark, args.responses, schemas.API_RESPONSES, args.format
    )
    return responses, landing.read_watchlist(spark, args.watchlist)


def _select_load_steps(args: Namespace) -> Sequence[load.Step]:
    return load.STEPS_WITH_RELEASE_DEDUP if args.new_releases_only else load.ALL_STEPS


def _show(result: DataFrame, args: Namespace) -> None:
    result.show(args.rows, truncate=False)


def _publish_or_show(result: DataFrame, name: str, args: Namespace) -> None:
    if args.output:
        publish.publish(result, args.output, name)
    else:
        _show(result, args)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starwake", description="Adoption analytics for software repositories."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the named queries.").set_defaults(run=None)

    def command(run: Callable, required: str, optional: str = "") -> ArgumentParser:
        name = run.__name__.removeprefix("run_").replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        for option in [*required.split(), *optional.split()]:
            subparser.add_argument(
                f"--{option}", required=option in required.split(), **OPTIONS[option]
            )
        subparser.set_defaults(run=run)
        return subparser

    command(run_query, "tables", "output rows").add_argument(
        "name", choices=discover_queries(), metavar="name"
    )
    command(run_sql, "tables", "output rows").add_argument("statement")
    command(run_setup, "tables", "history database")
    command(
        run_load, "tables responses watchlist", "format new-releases-only output rows"
    )
    command(
        run_daily,
        "tables responses watchlist output",
        "format new-releases-only database",
    )
    command(run_load_and_compact, "tables responses watchlist output", "format rows")
    command(run_failures, "responses watchlist", "format output rows")
    command(
        run_ingest,
        "tables responses watchlist folder",
        "format new-releases-only interval max-files",
    )
    command(run_stream, "tables landing folder", "format interval rows").add_argument(
        "job", choices=STREAMS
    )
    command(run_dashboard, "tables output")
    command(run_overviews, "tables output", "rows")
    command(run_facts, "tables output")
    command(run_series, "tables", "output rows").add_argument(
        "names", nargs="*", metavar="owner/name"
    )
    command(run_archive, "responses output", "format")
    command(run_compact, "tables output")
    command(run_trends, "tables output", "since rows")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.run is None:
        lines = [
            f"{query.area:13} {name:29} {query.summary}\n"
            for name, query in discover_queries().items()
        ]
        sys.stdout.write("".join(lines))
        return 0
    with scratch.scope():
        return args.run(build_session(), args) or 0
