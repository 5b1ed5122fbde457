"""The command line: run, correct, trace and watch the disclosure, or run a ready-made query."""

from __future__ import annotations

import argparse
import logging
import sys
import tomllib
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feeledger.errors import QualityGateError, JobError
from feeledger.jobs import refreshing, rehearsals, tracing
from feeledger.jobs.disclosure import DisclosureJob, RunSettings
from feeledger.jobs.exchange import fetch_inputs
from feeledger.jobs.gate import WarningAction
from feeledger.jobs.publishing import Publication
from feeledger.plans.cleaning import clean
from feeledger.plans.intake import PAYMENT_SHEET, payment_sheet_layout
from feeledger.plans.linking import LinkRules
from feeledger.plans.masters import Masters
from feeledger.plans.routing import Snapshot
from feeledger.queries.catalog import all_queries
from feeledger.session import build_session
from feeledger.sources.database import Database
from feeledger.sources.inputs import read_input
from feeledger.sources.tables import Workspace
from feeledger.sources.xlsx_sink import load_template_file
from feeledger.streaming.intake import WorkbookImport

DONE, FAILED, STOPPED_AT_GATE = 0, 1, 3

_MASTER_TABLES = ("payee_master", "facility_master")
_SNAPSHOT_TABLES = ("territory", "staff")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__}")
        return DONE
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("feeledger").setLevel(logging.INFO)
    try:
        return args.command(SparkSession.getActiveSession() or build_session(), args)
    except JobError as error:
        print(f"feeledger: {error}", file=sys.stderr)
        return STOPPED_AT_GATE if isinstance(error, QualityGateError) else FAILED


def _handle_run(spark: SparkSession, args: argparse.Namespace) -> int:
    settings = RunSettings(
        layout=payment_sheet_layout(args.sheet, args.start_row),
        on_warning=WarningAction(args.on_warning),
        rules=LinkRules(args.keep_code_match, args.literal_names, args.never_multiply),
        unique_codes=args.unique_codes,
        run_time=args.run_time,
        as_of=args.as_of,
    )
    template = load_template_file(spark, args.template, args.output_sheet)
    job = DisclosureJob(
        Workspace(spark, args.workspace),
        *_load_input_tables(spark, args, _SNAPSHOT_TABLES),
        None if args.rehearse else template,
        args.output,
        settings,
    )
    if args.skip_import:
        record = job.run_from_resolved()
    elif args.raw_payments:
        payments = clean(read_input(spark, _get_tables_dir(args), "raw_payments"))
        record = job.run_from_payments(payments, _load_masters(spark, args))
    elif args.watched:
        payments = WorkbookImport(job.workspace).lines.read()
        record = job.run_from_payments(payments, _load_masters(spark, args))
    else:
        record = job.run(args.input, _load_masters(spark, args))
    print(record.as_text())
    return STOPPED_AT_GATE if record.status == "stopped" else DONE


def _handle_correct(spark: SparkSession, args: argparse.Namespace) -> int:
    workspace = Workspace(spark, args.workspace)
    corrections = read_input(
        spark, _get_tables_dir(args), "payment_corrections", "source_file string"
    )
    month = RunSettings(run_time=args.run_time, as_of=args.as_of).month
    snapshot = Snapshot.latest(
        *_load_input_tables(spark, args, _SNAPSHOT_TABLES), month
    )
    template = load_template_file(spark, args.template, args.output_sheet)
    masters = _load_masters(spark, args)
    if args.rehearse:
        dry_run_workspace = rehearsals.create_dry_run_workspace(
            workspace, args.run_time
        )
        print(f"The rehearsed tables are in {dry_run_workspace.folder}")
        rehearsals.dry_run_corrections(
            workspace, dry_run_workspace, corrections, masters
        )
        outcomes = rehearsals.preview_reports(workspace, dry_run_workspace, snapshot)
    else:
        publication = Publication(spark, args.output, args.run_time, template)
        refreshing.apply_corrections(workspace, corrections, masters)
        outcomes = refreshing.reissue_workbooks(workspace, snapshot, publication)
    outcomes.groupBy("outcome").count().show()
    return DONE


def _handle_trace(spark: SparkSession, args: argparse.Namespace) -> int:
    audit_trail = tracing.store_audit_trail(Workspace(spark, args.workspace))
    audit_trail.groupBy("outcome").count().show()
    return DONE


def _handle_watch(spark: SparkSession, args: argparse.Namespace) -> int:
    layout = payment_sheet_layout(args.sheet, args.start_row)
    job = WorkbookImport(
        Workspace(spark, args.workspace), layout, interval=args.interval
    )
    job.watch(args.input).awaitTermination()
    return DONE


def _handle_query(spark: SparkSession, args: argparse.Namespace) -> int:
    result = all_queries()[args.name](spark, args.tables)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()
    return DONE


def _load_masters(spark: SparkSession, args: argparse.Namespace) -> Masters:
    return Masters(*_load_input_tables(spark, args, _MASTER_TABLES))


def _load_input_tables(
    spark: SparkSession, args: argparse.Namespace, table_names: Sequence[str]
) -> list[DataFrame]:
    """Load master or snapshot tables from the database if configured, else from ``--tables``."""
    if args.database is None:
        return [read_input(spark, _get_tables_dir(args), name) for name in table_names]
    db_config = args.database
    database = Database(spark, **db_config["connection"])
    table_mapping = {
        name: db_config.get("tables", {}).get(name, name) for name in table_names
    }
    return list(
        fetch_inputs(database, table_mapping, db_config.get("split_by")).values()
    )


def _get_tables_dir(args: argparse.Namespace) -> str:
    if args.tables is None:
        raise JobError("Name the folder of the input tables with --tables")
    return args.tables


def _load_toml(path: str) -> dict:
    try:
        return tomllib.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    workspace_parser, input_parser, report_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    workspace_parser.add_argument(
        "--workspace", required=True, help="folder for the job's own tables"
    )
    input_parser.add_argument(
        "--sheet", default=PAYMENT_SHEET.sheet, help="sheet with the payments"
    )
    input_parser.add_argument("--start-row", type=int, default=PAYMENT_SHEET.start_row)
    report_parser.add_argument(
        "--output", required=True, help="folder for time-stamped report folders"
    )
    report_parser.add_argument(
        "--template", required=True, help="XLSX file that each report copies"
    )
    report_parser.add_argument(
        "--output-sheet", default="Sheet1", help="sheet to fill in the template"
    )
    report_parser.add_argument("--as-of", help="latest month to route by, as yyyyMM")
    report_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="names the report folder; repeat it to resume a run",
    )
    report_parser.add_argument(
        "--rehearse",
        action="store_true",
        help="write no workbook, and change no live table",
    )
    report_parser.add_argument("--tables", help="folder of the input tables")
    report_parser.add_argument(
        "--database",
        type=_load_toml,
        help="TOML file that names a database from which to take the masters and snapshots",
    )

    parser = argparse.ArgumentParser("feeledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    run_parser = subparsers.add_parser(
        "run",
        parents=[workspace_parser, input_parser, report_parser],
        help="do a disclosure run",
    )
    run_parser.set_defaults(command=_handle_run)
    source = run_parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder of submitted XLSX files")
    source.add_argument(
        "--raw-payments", action="store_true", help="start from that input table"
    )
    source.add_argument(
        "--watched", action="store_true", help="start from what 'watch' imported"
    )
    source.add_argument(
        "--skip-import", action="store_true", help="reuse the resolved table"
    )
    run_parser.add_argument(
        "--on-warning",
        choices=[action.value for action in WarningAction],
        default="stop",
    )
    run_parser.add_argument(
        "--unique-codes", action="store_true", help="refuse repeated master codes"
    )
    for flag, help_text in {
        "--keep-code-match": "keep a facility found by code when the payee is found by name",
        "--literal-names": "allow no wildcards in facility names",
        "--never-multiply": "treat a code on several master rows as ambiguous",
    }.items():
        run_parser.add_argument(flag, action="store_true", help=help_text)

    correct_parser = subparsers.add_parser(
        "correct",
        parents=[workspace_parser, report_parser],
        help="apply corrections under the run's own gate and rules, and reissue what changes",
    )
    correct_parser.set_defaults(command=_handle_correct)

    trace_parser = subparsers.add_parser(
        "trace",
        parents=[workspace_parser],
        help="store the trail from sheet rows to published rows",
    )
    trace_parser.set_defaults(command=_handle_trace)

    watch_parser = subparsers.add_parser(
        "watch",
        parents=[workspace_parser, input_parser],
        help="import workbooks as they arrive",
    )
    watch_parser.set_defaults(command=_handle_watch)
    watch_parser.add_argument("--input", required=True, help="folder to watch")
    watch_parser.add_argument(
        "--interval", help="such as '5 minutes'; without it, stop when drained"
    )

    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    query_parser.set_defaults(command=_handle_query)
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--tables", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--save", help="new folder for the whole result, as Parquet"
    )

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=None
    )
    return parser
