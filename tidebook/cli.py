"""The command line: `python -m tidebook <command> --data <landed tables> --out <store>`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import fields
from datetime import date, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidebook.goals.access import register_secured_goal_views
from tidebook.goals.change_log import goal_change_log
from tidebook.gold import net_flow_merge
from tidebook.ingest.export_folder import FILES_PER_BATCH, ExportFolder
from tidebook.jobs import all_jobs
from tidebook.plans import drop_zone, goals
from tidebook.plans.daily import refresh_loaded
from tidebook.plans.incremental import refresh_changes
from tidebook.plans.retention import Periods, retention_run
from tidebook.plans.warehouse import RefreshFailed, close_refresh, warehouse_refresh
from tidebook.quality.digest_tree import Version, compare_versions
from tidebook.quality.staleness import check_live_staleness
from tidebook.scorecard import validation
from tidebook.scorecard.card import CLOSING_MONTH, scorecard
from tidebook.scorecard.close import PUBLISHED_CARD, scorecard_close
from tidebook.scorecard.history import read_published_as_of
from tidebook.scorecard.secured import VIEW_ACCESS, register_secured_views
from tidebook.session import build_session
from tidebook.sources.csv_export import export_csv, export_folder
from tidebook.sources.exports import ENCODINGS
from tidebook.sources.scratch import checkpoint
from tidebook.sources.store import Store, UnknownTable
from tidebook.streaming.drop_zone import start_drop_zone_stream
from tidebook.streaming.exports import ExportWatcher

MAX_DISPLAY_ROWS = 50
MERGED_TABLES = {
    "adviser": net_flow_merge.ADVISER_MERGE,
    "client": net_flow_merge.CLIENT_MERGE,
}

logger = logging.getLogger(__name__)


def _build_export_folder(args: argparse.Namespace) -> ExportFolder:
    return ExportFolder(
        args.exports,
        args.delimiter,
        args.encoding,
        args.files_per_batch,
        args.drop_empty_columns,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load new dropped files. Exit code 1 if any was refused."""
    store = Store(spark, args.out)
    if args.exports:
        audit = drop_zone.load_exports(store, _build_export_folder(args), args.data)
    elif args.zone:
        audit = drop_zone.load_zone(store, args.zone, args.data)
    else:
        audit = drop_zone.load_archive(store, args.data)
    audit.groupBy("handler", "status").count().orderBy("handler", "status").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    return drop_zone.exit_code(audit)


def _daily(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load new dropped files, then refresh what they change. Exit code 1 if a file was refused or a step failed."""
    code = _ingest(spark, args)
    (refresh_loaded if args.full else refresh_changes)(
        Store(spark, args.out), args.data
    )
    return code


def _follow(spark: SparkSession, args: argparse.Namespace) -> int:
    """Keep loading the files that arrive in a folder, until interrupted."""
    store = Store(spark, args.out)
    every = timedelta(seconds=args.every)
    with suppress(KeyboardInterrupt):
        if args.exports:
            ExportWatcher(
                store, _build_export_folder(args), args.data, settled_for=every
            ).follow(every)
        else:
            start_drop_zone_stream(
                store, args.zone, args.data, every
            ).awaitTermination()
    return 0


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild the trusted and reporting tables, or resume doing so. Exit code 1 if any step failed."""
    if args.start_over:
        close_refresh(Store(spark, args.out))
    warehouse_refresh(spark, args.data, args.out).show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _retain(spark: SparkSession, args: argparse.Namespace) -> int:
    """Move the rows that have outlived their layer's period to the archive tables."""
    periods = Periods(*(getattr(args, period.name) for period in fields(Periods)))
    counts = retention_run(spark, args.data, args.out, args.run_date, periods).groupBy(
        "layer", "table_name", "cutoff"
    )
    counts.sum("kept_rows", "archived_rows").orderBy("layer", "table_name").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    return 0


def _diff(spark: SparkSession, args: argparse.Namespace) -> int:
    """Name the keys in which a table differs from its copy in another store or version. Exit code 1 if any does."""
    copy = Version(Store(spark, args.copy or args.out, args.version), args.table)
    differences, agreed, read = compare_versions(
        copy, Version(Store(spark, args.out), args.table), args.key
    )
    differences.orderBy("key_values").show(MAX_DISPLAY_ROWS, truncate=False)
    print(f"{agreed} parts agreed, {read} were read")
    return 1 if read else 0


def _merge(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge a window of net flow into its stored table."""
    run = net_flow_merge.MergeRun(args.run_date, args.mode, args.start, args.end)
    net_flow_merge.merge_net_flow(
        MERGED_TABLES[args.grain], Store(spark, args.out), args.data, run
    )
    return 0


def _staleness(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show the months in which a merged net flow table differs from a fresh calculation. Exit code 1 if any does."""
    stale = checkpoint(
        check_live_staleness(
            MERGED_TABLES[args.grain], Store(spark, args.out), args.data
        ).where("is_stale")
    )
    stale.orderBy("yyyymm").show(MAX_DISPLAY_ROWS)
    return 0 if stale.isEmpty() else 1


def _goals(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the indicator, assignment and target sheets, and log what they change."""
    goals.goal_run(spark, args.data, args.out, args.mode).orderBy("loaded_at").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    if args.mode == "load":
        goal_change_log(spark, args.data, args.out)
    return 0


def _scorecard(spark: SparkSession, args: argparse.Namespace) -> int:
    """Calculate the score-card, or one month of it again."""
    scorecard(spark, args.data, args.out, args.month, args.closing_month)
    return 0


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check the score-card. Exit code 1 with errors, 2 with only warnings."""
    if args.fix:
        validation.scorecard_autofix(spark, args.data, args.out)
    findings = validation.scorecard_validation(
        spark, args.data, args.out, args.mode, args.closing_month
    )
    return validation.exit_code(**validation.count_severities(findings))


def _close(spark: SparkSession, args: argparse.Namespace) -> int:
    """Calculate, check and repair the score-card, and publish the passing months. Exit codes as for validate."""
    scope = (args.month, args.person, args.closing_month)
    months = scorecard_close(
        spark, args.data, args.out, *scope, args.closed_on, args.override
    )
    months.orderBy("yyyymm").show(MAX_DISPLAY_ROWS)
    return validation.exit_code(
        *months.agg(F.sum("errors_left"), F.sum("warnings_left")).first()
    )


def _published(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show the published score-card as it stood on a day."""
    read_published_as_of(Store(spark, args.out), args.on).orderBy(
        F.desc("yyyymm"), "crm_id"
    ).show(MAX_DISPLAY_ROWS)
    return 0


def _sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Query the goal tables and the five score-card views, which show only what the session's user may see."""
    store = Store(spark, args.out)
    register_secured_goal_views(store)
    if VIEW_ACCESS in store:
        register_secured_views(store, args.card)
    spark.sql(args.query).show(MAX_DISPLAY_ROWS, truncate=40)
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run any job by name, and store what it gives as the table `<job>_result`."""
    job = all_jobs()[args.job]
    stores_tables = "out_dir" in inspect.signature(job).parameters
    result = (
        job(spark, args.data, out_dir=args.out)
        if stores_tables
        else job(spark, args.data)
    )
    with Store(spark, args.out).publishing() as draft:
        written = draft.replace(f"{args.job}_result", result)
    written.show(MAX_DISPLAY_ROWS, truncate=40)
    return 0


def _export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write a stored table as CSV files, lists as JSON text, and print their folder."""
    store = Store(spark, args.out)
    rows = store.read(args.table)
    nested = {
        name: F.to_json(name) for name, data_type in rows.dtypes if "<" in data_type
    }
    export_csv(store, args.table, rows.withColumns(nested))
    print(export_folder(store, args.table))
    return 0


def _show(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the stored tables, or show the first rows of one."""
    store = Store(spark, args.out)
    if args.table is None:
        print("\n".join(store.tables()))
    else:
        store.read(args.table).show(MAX_DISPLAY_ROWS, truncate=40)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands; each sets `action` to the function that carries it out."""
    parser = argparse.ArgumentParser(
        prog="tidebook", description="Run the jobs of the wealth warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, reads_data: bool = True) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        if reads_data:
            sub.add_argument(
                "--data", required=True, help="folder of the landed tables"
            )
        sub.add_argument("--out", required=True, help="folder of the stored tables")
        sub.set_defaults(action=action)
        return sub

    ingest = command(_ingest)
    daily = command(_daily)
    follow = command(_follow)
    for sub in (ingest, daily, follow):
        origin = sub.add_mutually_exclusive_group(required=sub is follow)
        origin.add_argument(
            "--zone",
            help="a drop zone; without this and --exports, the archive in --data is loaded",
        )
        origin.add_argument(
            "--exports", help="a folder tree of plain CSV and JSON exports"
        )
        sub.add_argument(
            "--delimiter", default=",", help="the cell delimiter of --exports"
        )
        sub.add_argument(
            "--encoding",
            choices=ENCODINGS,
            default="utf-8",
            help="the encoding of --exports",
        )
        sub.add_argument(
            "--files-per-batch",
            type=int,
            default=FILES_PER_BATCH,
            help="exports loaded at a time",
        )
        sub.add_argument(
            "--drop-empty-columns",
            action="store_true",
            help="in the undeclared feeds of --exports",
        )
    daily.add_argument(
        "--full",
        action="store_true",
        help="rebuild every table instead of the affected months",
    )
    follow.add_argument(
        "--every",
        type=float,
        default=60,
        metavar="SECONDS",
        help="how often to look for new files",
    )

    command(_refresh).add_argument(
        "--start-over", action="store_true", help="do not resume an unfinished refresh"
    )

    retain = command(_retain)
    retain.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    for period in fields(Periods):
        retain.add_argument(
            f"--{period.name.replace('_', '-')}", type=int, default=period.default
        )

    diff = command(_diff, reads_data=False)
    diff.add_argument("table")
    diff.add_argument("--key", nargs="+", required=True, metavar="COLUMN")
    diff.add_argument(
        "--copy", help="the store that holds the copy; by default the same"
    )
    diff.add_argument(
        "--version", type=int, help="the version of that store; by default its latest"
    )

    merge = command(_merge)
    merge.add_argument("grain", choices=MERGED_TABLES)
    merge.add_argument(
        "--mode", choices=net_flow_merge.MERGE_MODES, default="INCREMENTAL"
    )
    merge.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    merge.add_argument(
        "--start", type=date.fromisoformat, help="first day of the window"
    )
    merge.add_argument("--end", type=date.fromisoformat, help="last day of the window")
    command(_staleness).add_argument("grain", choices=MERGED_TABLES)

    command(_goals).add_argument("--mode", choices=goals.MODES, default="load")

    card = command(_scorecard)
    validate = command(_validate)
    close = command(_close)
    for sub in (card, close):
        sub.add_argument("--month", type=int, metavar="YYYYMM")
    close.add_argument(
        "--person", metavar="CRM_ID", help="recalculate only this person"
    )
    close.add_argument(
        "--closed-on",
        type=date.fromisoformat,
        help="close as of that day, ignoring later input",
    )
    close.add_argument(
        "--override", metavar="REASON", help="publish even the months with errors"
    )
    command(_published, reads_data=False).add_argument(
        "--on", type=date.fromisoformat, default=date.today()
    )
    sql = command(_sql, reads_data=False)
    sql.add_argument("query")
    sql.add_argument(
        "--card", default=PUBLISHED_CARD, help="the stored card that the views show"
    )
    validate.add_argument("--mode", choices=validation.MODES, default="FULL")
    validate.add_argument(
        "--fix", action="store_true", help="first rescale weights that miss 100"
    )
    for sub in (card, validate, close):
        sub.add_argument(
            "--closing-month", type=int, default=CLOSING_MONTH, metavar="YYYYMM"
        )

    command(_run).add_argument(
        "job", choices=sorted(all_jobs()), metavar="job", help="one of: %(choices)s"
    )
    command(_export, reads_data=False).add_argument("table")
    command(_show, reads_data=False).add_argument("table", nargs="?")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Carry out one command, and give its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidebook").setLevel(logging.INFO)
    try:
        return args.action(spark or build_session(), args)
    except (RefreshFailed, UnknownTable) as failure:
        logger.error("%s", failure)
        return 1
