"""The command line: `python -m portledger --warehouse FOLDER COMMAND ...`. It exits with 1 if a job fails."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from portledger import full_run
from portledger.analytics.history import importer_standing_at_filing
from portledger.analytics.publishing import publish_analyses
from portledger.catalogue import ANALYSES, FEED_ANALYSES, FEED_STREAMS, MERGES
from portledger.ingest import (
    layout,
    loader,
    migration,
    quarantine,
    records,
    repair,
    seeds,
    setup,
)
from portledger.learning.findings import publish_finding_scores
from portledger.plans import incremental, publishing, reports
from portledger.quality import checks, model_tests
from portledger.quality.rules import QualityFailure, require_pass
from portledger.schema import DECLARATION_FEED, FACT, IMPORTER_FEED, STAR_TABLES
from portledger.scratch import checkpoint
from portledger.session import build_session
from portledger.sources.csv_export import write_csv
from portledger.sources.drop_folder import read_drop_folder
from portledger.sources.manifest import ConflictingChange
from portledger.sources.star import Snapshot
from portledger.sources.warehouse import MissingTable, Warehouse
from portledger.streaming import loading
from portledger.streaming.runner import StreamOptions, read_parquet_stream

logger = logging.getLogger(__name__)

# These are reported in one line; anything else is a bug and keeps its traceback.
_EXPECTED_ERRORS = (
    AnalysisException,
    ConflictingChange,
    FileExistsError,
    loader.LoadRejected,
    records.RecordsLost,
    publishing.GrainViolation,
    QualityFailure,
    MissingTable,
    ValueError,
)
_MAX_DISPLAY_ROWS = 100
_OUTPUT_HELP = "write all rows to this folder as CSV, instead of showing the first ones"
# How the option for a parameter of an analysis is read, by the parameter's annotation.
_OPTION_TYPES = {
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "date | None": date.fromisoformat,
}


def _show_or_write(rows: DataFrame, output: str | None) -> None:
    if output:
        write_csv(rows, output)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _get_analysis_parameters(analysis: Callable) -> list[inspect.Parameter]:
    """What an analysis takes besides the tables."""
    return list(inspect.signature(analysis).parameters.values())[1:]


def _init(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Create the tables that are absent, and optionally fill them from a snapshot."""
    warehouse.create_tables()
    if args.snapshot:
        setup.import_tables(warehouse, Snapshot(warehouse.spark, args.snapshot))


def _calendar(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Add the missing days of a range to the calendar."""
    seeds.seed_calendar(warehouse, args.first, args.last)


def _load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load CSV files, each whole or not at all."""
    options = {
        "truncate": args.truncate,
        "cascade": args.cascade,
        "dry_run": args.dry_run,
    }
    files = loader.load_csv(warehouse, args.path, args.table, **options).files
    _show_or_write(files.drop("first_fault"), args.output)


def _faults(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List every rule that the records of CSV files break, without loading them."""
    _show_or_write(
        records.list_violations(
            read_drop_folder(warehouse.spark, args.path, args.table), warehouse
        ),
        args.output,
    )


def _quarantine(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the sound records of declaration files and set the faulty ones aside."""
    lines = read_drop_folder(warehouse.spark, args.path, FACT.name)
    quarantine.load_with_quarantine(warehouse, lines).groupBy("outcome").count().show()


def _merge(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge a Parquet feed into its table."""
    job, feed = MERGES[args.job]
    job(warehouse, warehouse.spark.read.schema(feed.ddl).parquet(args.path))


def _migrate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Move the seven tables into another warehouse through CSV files, keeping their keys."""
    target = Warehouse(warehouse.spark, args.target)
    target.create_tables()
    outcomes = migration.load_dump(
        target, args.dump, migration.dump_tables(warehouse.frozen(), args.dump)
    )
    outcomes.groupBy("table_name", "outcome").count().orderBy(
        "table_name", "outcome"
    ).show(_MAX_DISPLAY_ROWS)


def _repair(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Give every unknown trader, commodity, route and post a placeholder row."""
    _show_or_write(repair.repair_orphan_keys(warehouse), args.output)


def _cluster(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Rewrite the fact sorted by date, importer and commodity."""
    layout.cluster_fact_by_date(warehouse)


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge the small files of a table."""
    layout.compact_table(warehouse, args.table)


def _unused(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """List the data folders that no table reads any more."""
    for folder in warehouse.unused_folders():
        print(folder)


def _build(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Rebuild the marts."""
    publishing.build_marts(warehouse)


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Refresh the stored summaries."""
    (
        incremental.refresh_daily_summary
        if args.new_days
        else publishing.refresh_summaries
    )(warehouse)


def _check(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the quality checks on the stored tables."""
    report = checkpoint(
        checks.quality_report(
            warehouse, args.category or checks.CATEGORIES, verbose=True
        )
    )
    listed = report if args.verbose else report.filter("NOT passed")
    listed.select("category", "name", "passed", "detail").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    report.select("total_checks", "passed_checks", "failed_checks").distinct().show()
    require_pass(report)


def _check_own(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the checks that a JSON file lists."""
    results = checkpoint(
        checks.run_checks(
            warehouse, checks.parse_checks(json.loads(Path(args.file).read_text()))
        )
    )
    _show_or_write(results, args.output)
    require_pass(results)


def _test(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Run the declared tests on the staging view and the marts."""
    results = checkpoint(model_tests.run_model_tests(warehouse))
    results.show(_MAX_DISPLAY_ROWS, truncate=False)
    require_pass(results)


def _analyse(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run an analysis, and show its first rows or write all of them as CSV."""
    analysis = ANALYSES[args.name]
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_analysis_parameters(analysis)
    }
    _show_or_write(analysis(warehouse, **options), args.output)


def _history(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show or write how the rows of an archived Parquet feed changed over time."""
    analysis, feed = FEED_ANALYSES[args.name]
    _show_or_write(
        analysis(warehouse.spark.read.schema(feed.ddl).parquet(args.path)), args.output
    )


def _standing(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show or write each archived declaration message with its importer's standing at that moment."""
    registry = warehouse.spark.read.schema(IMPORTER_FEED.ddl).parquet(args.registry)
    feed = warehouse.spark.read.schema(DECLARATION_FEED.ddl).parquet(args.feed)
    _show_or_write(
        importer_standing_at_filing(warehouse.importers, registry, feed), args.output
    )


def _score(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Store each later declaration's chance of a finding, and show how well the scores rank."""
    publish_finding_scores(warehouse, args.cutoff)[1].show()


def _publish(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export the four standing analyses to fixed paths, in place of the last run's."""
    publish_analyses(warehouse, args.as_of, args.reports)


def _export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export a report, or the result of an SQL statement, as CSV."""
    print(
        reports.export_report(
            warehouse, args.report, sql=args.sql, path=args.output
        ).path
    )


def _run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load, rebuild, check and export in one resumable run."""
    result = full_run.run_warehouse(
        warehouse.spark, args.drop, warehouse.folder.path, args.reports
    )
    result.control_totals().show(_MAX_DISPLAY_ROWS, truncate=False)
    if args.strict:
        result.require_quality()


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a streaming job on the declaration feed that arrives in a folder as Parquet."""
    feed = read_parquet_stream(warehouse.spark, args.path)
    FEED_STREAMS[args.job](
        feed, warehouse, StreamOptions(args.every)
    ).awaitTermination()


def _watch(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load every declaration CSV file that arrives in a folder, exactly once."""
    loading.watch_drop_folder(
        args.path, warehouse, StreamOptions(args.every)
    ).awaitTermination()


def _add_analysis_subcommands(parser: argparse.ArgumentParser) -> None:
    """One subcommand per analysis, with an option for each of its parameters."""
    names = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, analysis in ANALYSES.items():
        about = inspect.getdoc(analysis)
        option = names.add_parser(
            name, help=about.splitlines()[0], description=about
        ).add_argument
        option("--output", help=_OUTPUT_HELP)
        for parameter in _get_analysis_parameters(analysis):
            is_required = parameter.default is parameter.empty
            details = (
                {"required": True}
                if is_required
                else {"default": parameter.default, "help": "(%(default)s)"}
            )
            option(
                f"--{parameter.name.replace('_', '-')}",
                type=_OPTION_TYPES[parameter.annotation],
                **details,
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="portledger", description="A warehouse of trade declarations on Spark."
    )
    parser.add_argument("--warehouse", required=True, help="the warehouse folder")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def subparser(handler: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(
            handler.__name__.lstrip("_").replace("_", "-"), help=handler.__doc__
        )
        added.set_defaults(handler=handler)
        return added

    def command(handler: Callable) -> Callable:
        return subparser(handler).add_argument

    command(_init)("--snapshot", help="a folder with one <table>.parquet per table")

    option = command(_calendar)
    option("first", type=date.fromisoformat)
    option("last", type=date.fromisoformat)

    option = command(_load)
    option(
        "path",
        help="a CSV file or folder; without --table, a folder with one subfolder per table",
    )
    option("--table", choices=STAR_TABLES)
    option("--truncate", action="store_true", help="replace the table's rows")
    option(
        "--cascade",
        action="store_true",
        help="also empty the fact when a dimension is replaced",
    )
    option(
        "--dry-run", action="store_true", help="only count records and compare headers"
    )
    option("--output", help=_OUTPUT_HELP)

    option = command(_faults)
    option("path")
    option("--table", choices=STAR_TABLES)
    option("--output", help=_OUTPUT_HELP)

    command(_quarantine)("path")

    option = command(_merge)
    option("job", choices=MERGES)
    option("path")

    option = command(_migrate)
    option("dump", help="the folder for the CSV files")
    option("target", help="the folder of the other warehouse")

    command(_repair)("--output", help=_OUTPUT_HELP)
    command(_cluster)
    command(_compact)("table")
    command(_unused)
    command(_build)
    command(_refresh)(
        "--new-days",
        action="store_true",
        help="only fold new rows into the daily summary",
    )

    option = command(_check)
    option("--category", action="append", choices=checks.CATEGORIES)
    option("--verbose", action="store_true", help="list the checks that passed too")

    option = command(_check_own)
    option(
        "file",
        help='a list such as [{"check": "unique", "table": "dim_importer", "column": "tax_id"}]',
    )
    option("--output", help=_OUTPUT_HELP)

    command(_test)
    _add_analysis_subcommands(subparser(_analyse))

    option = command(_history)
    option("name", choices=FEED_ANALYSES)
    option("path")
    option("--output", help=_OUTPUT_HELP)

    option = command(_standing)
    option("registry")
    option("feed")
    option("--output", help=_OUTPUT_HELP)

    command(_score)("cutoff", type=date.fromisoformat)

    option = command(_publish)
    option("--as-of", type=date.fromisoformat, default=date.today())
    option("--reports", default="reports")

    option = command(_export)
    option("--report", choices=reports.REPORTS)
    option("--sql", help="a Spark SQL statement; overrides --report")
    option("--output", help="reports/<name>_<time>.csv by default")

    option = command(_run)
    option("drop", help="the drop folder, with one subfolder per table")
    option("--reports", default="reports")
    option(
        "--strict",
        action="store_true",
        help="exit with 1 at the end if a quality check failed",
    )

    interval_help = (
        'keep running at this interval, such as "1 minute"; otherwise catch up and stop'
    )
    option = command(_stream)
    option("job", choices=FEED_STREAMS)
    option("path")
    option("--every", help=interval_help)

    option = command(_watch)
    option("path")
    option("--every", help=interval_help)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("portledger").setLevel(logging.INFO)
    try:
        args.handler(Warehouse(build_session(), args.warehouse), args)
    except _EXPECTED_ERRORS as failure:
        logger.error("%s", failure)
        return 1
    return 0
