"""Set up, fill, query and maintain a store of engagement events."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from watchtide import schema
from watchtide.functions.times import utc_now
from watchtide.operators import corrections, loading, maintenance, reports
from watchtide.operators.dashboard import (
    PANELS,
    dashboard_summary,
    estimates_summary,
    refresh_dashboard,
)
from watchtide.plans.catalog import all_plans
from watchtide.session import open_session
from watchtide.sources.store import DEFAULT_NAMESPACE, HourlyRollup, Store
from watchtide.sources.table import ParquetTable
from watchtide.sources.topics import open_topic
from watchtide.streaming import totals
from watchtide.streaming.batches import Run
from watchtide.streaming.consumer_groups import (
    group_progress,
    ledger,
    start_group_ingest,
    start_group_member,
)
from watchtide.streaming.ingest import (
    run_ingest_with_kpis,
    start_ingest,
    start_live_dashboard,
)
from watchtide.streaming.kpis import WATERMARK_DELAY_SECS, start_kpis
from watchtide.streaming.pairs import pair_table, pairing_history, start_pairs
from watchtide.streaming.publish import publish_events
from watchtide.streaming.sessions import USER_SESSIONS
from watchtide.streaming.trending import start_trending_chart, step_table

log = logging.getLogger(__name__)

TOTALS = {
    "sessions": USER_SESSIONS,
    "counters": totals.CONTENT_COUNTERS,
    "last-seen": totals.USER_LAST_SEEN,
    "health": totals.INGEST_HEALTH,
    "reach": totals.DAILY_REACH,
    "summaries": totals.HOURLY_SUMMARIES,
}
STREAMING_JOBS = {
    "ingest": start_ingest,
    "ingest-new": partial(start_ingest, only_new=True),
    "ingest-dashboard": start_live_dashboard,
    "kpis": start_kpis,
    "trending": start_trending_chart,
    "pairs": start_pairs,
} | {name: kept.start for name, kept in TOTALS.items()}
AS_OF_REPORTS = {name: panel.report for name, panel in PANELS.items()} | {
    "top_content_by_like_rate": reports.top_content_by_like_rate,
    "hourly_unique_users": reports.hourly_unique_users,
}
REPORTS = [*AS_OF_REPORTS, "action_counts"]


def setup(spark: SparkSession, args: Namespace) -> None:
    """Create the namespace and its tables where absent."""
    Store(spark, args.store, args.namespace).create()


def load(spark: SparkSession, args: Namespace) -> None:
    """Insert events from a Parquet table, from JSON-lines files or from all that a topic holds now."""
    store = Store(spark, args.store, hourly_rollup=args.rollup)
    if args.events:
        insert = loading.insert_new_events if args.only_new else loading.insert_events
        insert(store, loading.conform_events(spark.read.parquet(args.events)), args.id)
    elif args.json_lines:
        loading.load_event_files(
            store, args.json_lines, args.id, only_new=args.only_new
        )
    else:
        loading.load_messages(
            store, open_topic(spark, args.topic).read(), args.id, only_new=args.only_new
        )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Send the events in a Parquet folder to a topic. With --progress, only files that are new since last time."""
    if args.every and not args.progress:
        raise SystemExit("watchtide: publishing with --every needs --progress")
    reader = spark.readStream if args.progress else spark.read
    events = reader.schema(schema.to_ddl(schema.EVENT_FIELDS)).parquet(args.events)
    publish_events(
        events,
        open_topic(spark, args.topic),
        args.progress and Run(args.progress, args.every),
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job from a topic into the store."""
    store = Store(spark, args.store, hourly_rollup=args.rollup)
    # The kinds of ingest fill the same table, so changing between them must not start the topic over.
    progress = args.progress or store.progress(
        "ingest" if args.job.startswith("ingest") else args.job
    )
    start = STREAMING_JOBS[args.job]
    if start is start_kpis:
        start = partial(
            start_kpis, delay_secs=args.disorder, max_lead_secs=args.max_clock_lead
        )
    start(
        open_topic(spark, args.topic).stream(), store, Run(progress, args.every)
    ).awaitTermination()


def process(spark: SparkSession, args: Namespace) -> None:
    """Run ingest, the hourly rollup and the KPI windows as one application."""
    store = Store(spark, args.store, hourly_rollup=args.rollup)
    messages = open_topic(spark, args.topic).stream()
    run = Run(args.progress or store.progress(), args.every)
    run_ingest_with_kpis(
        messages,
        store,
        run,
        delay_secs=args.disorder,
        max_lead_secs=args.max_clock_lead,
    )


def consume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest as a named consumer group, from its commits in the store or else from the end of the topic."""
    store = Store(spark, args.store, hourly_rollup=args.rollup)
    run = Run(args.progress or store.progress("ingest"), args.every)
    start_group_member(
        open_topic(spark, args.topic), store, run, args.group
    ).awaitTermination()
    return group_progress(store, args.group).orderBy(
        "topic_partition", "committed_offset"
    )


def take_over(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest a topic from where a consumer group's commits say that it got."""
    store = Store(spark, args.store, hourly_rollup=args.rollup)
    topic = open_topic(spark, args.topic)
    commits = spark.read.schema(schema.to_ddl(schema.OFFSET_COMMITS)).parquet(
        args.commits
    )
    run = Run(args.progress or store.progress("ingest"), args.every)
    start_group_ingest(
        topic, store, run, commits, args.group, args.start_time
    ).awaitTermination()
    return group_progress(store, args.group).orderBy("topic_partition")


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute one report from the store."""
    return _build_report(_open_existing_store(spark, args.store), args.name, args.as_of)


def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the seven report tables in the store's dashboard folder."""
    store = _open_existing_store(spark, args.store)
    refresh_dashboard(store, args.as_of, exact=not args.approximate)
    return (estimates_summary if args.approximate else dashboard_summary)(
        store
    ).orderBy("report", "position")


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the running totals that a streaming job keeps."""
    return TOTALS[args.job].read(Store(spark, args.store))


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the store's namespace. Each report can be used as a view of its name."""
    store = _open_existing_store(spark, args.store, args.namespace)
    store.create()
    named = [name for name in REPORTS if name in args.statement.lower()]
    for name in named:
        _build_report(store, name, args.as_of).createTempView(name)
    try:
        return spark.sql(args.statement)
    finally:
        for name in named:
            spark.catalog.dropTempView(name)


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Compute the hourly rollup and the one-minute KPIs anew from the stored events, but for expired days."""
    corrections.rebuild_rollups(
        _open_existing_store(spark, args.store),
        args.since,
        args.before - timedelta(days=1),
    )


def purge(spark: SparkSession, args: Namespace) -> None:
    """Take all events of some accounts out of the event table and the rollups."""
    store = _open_existing_store(spark, args.store)
    corrections.purge_accounts(store, spark.read.parquet(args.accounts))
    _warn_about_retired_files(store.events, store.members)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of finished days, and fold the running totals."""
    store = _open_existing_store(spark, args.store)
    tables = [
        *store.main_tables.values(),
        store.members,
        store.digests,
        store.increments,
        store.quarantine,
    ]
    tables += [
        table(store) for table in (pair_table, pairing_history, step_table, ledger)
    ]
    for table in tables:
        maintenance.compact_days(table, args.before)
    for kept in TOTALS.values():
        kept.fold(store)
    _warn_about_retired_files(*tables)


def expire(spark: SparkSession, args: Namespace) -> None:
    """Move old days out of the event table, keeping their hourly counts."""
    store = _open_existing_store(spark, args.store)
    maintenance.expire_days(store.events, store.increments, args.before)
    _warn_about_retired_files(store.events)


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the complete jobs over a dataset folder or a store."""
    plan = all_plans()[args.plan]
    if "as_of" in inspect.signature(plan).parameters:
        return plan(spark, args.data, as_of=args.as_of or utc_now())
    if args.as_of is not None:
        raise SystemExit(f"watchtide: {args.plan} takes no --as-of")
    return plan(spark, args.data)


def _warn_about_retired_files(*tables: ParquetTable) -> None:
    for table in tables:
        if size := table.retired_bytes():
            folder = table.folder.path("_retired")
            log.warning(
                "%s keeps %d bytes that nothing reads; delete it to be rid of them",
                folder,
                size,
            )


def _build_report(store: Store, name: str, as_of: datetime) -> DataFrame:
    if name in AS_OF_REPORTS:
        return AS_OF_REPORTS[name](
            store.events.covering_since(reports.lookback_start_date(as_of)), as_of
        )
    return reports.action_counts(store.events.read())


def _open_existing_store(
    spark: SparkSession, location: str, namespace: str | None = None
) -> Store:
    store = Store(spark, location, namespace)
    if not store.events.folder.exists():
        raise SystemExit(f"watchtide: there is no store at {location}")
    return store


def build_parser() -> ArgumentParser:
    """The commands and their arguments."""
    store, namespace, rollup, streaming, windows, clock, result = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    store.add_argument("--store", required=True, help="the store's location")
    namespace.add_argument(
        "--namespace", default=DEFAULT_NAMESPACE, help="its name in Spark's catalog"
    )
    rollup.add_argument(
        "--rollup",
        type=HourlyRollup,
        default="exact",
        help="the hourly one: exact, summing or off",
    )
    streaming.add_argument(
        "--topic", required=True, help="a folder, or kafka://host:port/name"
    )
    streaming.add_argument(
        "--progress", help="the folder in which the job records how far it got"
    )
    streaming.add_argument(
        "--every",
        help="keep running, and look for input this often, such as '10 seconds'",
    )
    windows.add_argument(
        "--disorder",
        type=int,
        default=WATERMARK_DELAY_SECS,
        help="KPIs: the seconds that a window waits",
    )
    windows.add_argument(
        "--max-clock-lead",
        type=int,
        help="KPIs: ignore events so many seconds ahead of arrival",
    )
    clock.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="the clock; default: now, UTC",
    )
    result.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    result.add_argument(
        "--rows", type=int, default=200, help="without --output, how many rows to print"
    )

    parser = ArgumentParser(prog="watchtide", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *shared: ArgumentParser) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        added = commands.add_parser(
            name, parents=shared, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        return added

    command(setup, store, namespace)
    loader = command(load, store, rollup)
    source = loader.add_mutually_exclusive_group(required=True)
    source.add_argument("--events", help="a Parquet table of events")
    source.add_argument(
        "--json-lines", help="a folder of files with one message per line"
    )
    source.add_argument("--topic", help="a folder, or kafka://host:port/name")
    loader.add_argument(
        "--only-new",
        action="store_true",
        help="leave out events that are stored already",
    )
    loader.add_argument(
        "--id", help="a name for this load, which makes it safe to repeat"
    )
    command(publish, streaming).add_argument("--events", required=True)
    command(stream, store, rollup, streaming, windows).add_argument(
        "job", choices=STREAMING_JOBS
    )
    command(process, store, rollup, streaming, windows)
    command(consume, store, rollup, streaming, result).add_argument(
        "--group", required=True
    )
    successor = command(take_over, store, rollup, streaming, result)
    successor.add_argument(
        "--commits", required=True, help="a Parquet table of offset commits"
    )
    successor.add_argument("--group", required=True)
    successor.add_argument(
        "--start-time",
        type=datetime.fromisoformat,
        required=True,
        help="where there is no commit",
    )
    command(report, store, clock, result).add_argument("name", choices=REPORTS)
    refresher = command(dashboard, store, clock, result)
    refresher.add_argument(
        "--approximate", action="store_true", help="estimate the distinct counts"
    )
    command(show, store, result).add_argument("job", choices=TOTALS)
    command(sql, store, namespace, clock, result).add_argument("statement")
    rebuilder = command(rebuild, store)
    rebuilder.add_argument(
        "--since", type=date.fromisoformat, required=True, help="the first day"
    )
    for finished_days in (rebuilder, command(compact, store)):
        finished_days.add_argument(
            "--before",
            type=date.fromisoformat,
            default=utc_now().date(),
            help="default: today",
        )
    command(expire, store).add_argument(
        "--before", type=date.fromisoformat, required=True, help="the first day kept"
    )
    command(purge, store).add_argument(
        "--accounts", required=True, help="a Parquet table with a column user_id"
    )
    runner = command(run, result)
    runner.add_argument(
        "plan", choices=all_plans(), metavar="plan", help="see the command 'plans'"
    )
    runner.add_argument(
        "--data",
        required=True,
        help="the folder with user_events.parquet and the other tables",
    )
    runner.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the clock, if it has one; default: now, UTC",
    )
    commands.add_parser("plans", help="List the complete jobs.").set_defaults(
        action=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    if args.action is None:
        for name, plan in all_plans().items():
            print(f"{name:36}{inspect.getdoc(plan).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("watchtide").setLevel(logging.INFO)
    result = args.action(SparkSession.getActiveSession() or open_session(), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
