"""Load taxi trips into a lake, refine and check them, and ask questions of them."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from tripmill.audits import queries as audits
from tripmill.lake import LAYER_BY_TABLE, Lake, open_tables, register_layers
from tripmill.learning import queries as learning
from tripmill.model import calendar
from tripmill.model import queries as model
from tripmill.model.dictionaries import CodeTables, read_dictionary_files
from tripmill.plans import ingest
from tripmill.plans import queries as trials
from tripmill.plans.build import TRIP_TABLES, build, check_lake
from tripmill.plans.delivery import ingest_range, process_delivery
from tripmill.plans.maintenance import compact_tables, restate_files
from tripmill.reports import queries as reports
from tripmill.session import build_session
from tripmill.streaming import layers, monitors
from tripmill.streaming.feed import Feed

# Exit statuses. Python itself ends with 1 after an unexpected error.
EXIT_REFUSED = 2
EXIT_CHECKS_FAILED = 3


def discover_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions that the modules define, by name."""
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(model, trials, audits, reports, learning)
STREAMS = {
    "bronze": layers.stream_into_bronze,
    "silver": layers.stream_into_silver,
    "gold": lambda lake, feed: layers.stream_into_gold(lake, feed, codes=lake),
    "quality": monitors.count_load_issues,
    "demand": monitors.count_zone_pickups,
}


def _report_checks(checks: Sequence[Row]) -> int:
    failed = sum(not check.passed for check in checks)
    print(f"{len(checks) - failed} of {len(checks)} checks passed")
    return EXIT_CHECKS_FAILED if failed else 0


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the zone list and a range of monthly files into Bronze."""
    lake = Lake(spark, options.lake)
    trips = ingest.open_monthly_files(lake, options.landing)
    report = ingest_range(lake, trips, options.landing, options.start, options.end)
    print(f"added {report.rows_added} of {report.rows_read} rows")


def _read_new_codes(spark: SparkSession, options: argparse.Namespace) -> CodeTables:
    return (
        read_dictionary_files(spark, options.dictionaries)
        if options.dictionaries
        else {}
    )


def _build_options(options: argparse.Namespace) -> dict[str, object]:
    return {
        name: getattr(options, name)
        for name in ("full_refresh", "first_day", "last_day")
    }


def _build(spark: SparkSession, options: argparse.Namespace) -> int:
    """Bring Silver and Gold up to date and check them."""
    lake = Lake(spark, options.lake)
    return _report_checks(
        build(lake, _read_new_codes(spark, options), **_build_options(options)).checks
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Ingest, then build."""
    lake = Lake(spark, options.lake)
    report = process_delivery(
        lake,
        ingest.open_monthly_files(lake, options.landing),
        _read_new_codes(spark, options),
        zone_landing=options.landing,
        months=(options.start, options.end),
        **_build_options(options),
    )
    return _report_checks(report.checks)


def _restate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Replace the loaded files that have been republished with corrections, in all layers."""
    lake = Lake(spark, options.lake)
    report = restate_files(lake, ingest.open_monthly_files(lake, options.landing))
    print(f"restated {', '.join(report.months) or 'no month'}")
    return _report_checks(report.checks)


def _check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run all checks on the stored tables."""
    return _report_checks(check_lake(Lake(spark, options.lake)))


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run an audit, a report or a model by name."""
    _write_or_show(QUERIES[options.name](spark, options.lake), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL over the tables, by their names."""
    register_layers(open_tables(spark, options.lake))
    _write_or_show(spark.sql(options.statement), options)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a layer or a monitor current from a folder of arriving files."""
    feed = Feed(
        options.inbox,
        options.progress,
        options.files_per_batch,
        options.interval,
        options.partitions,
    )
    STREAMS[options.job](Lake(spark, options.lake), feed).awaitTermination()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the small files of some tables, and list the paths that they no longer use."""
    print(
        *compact_tables(
            Lake(spark, options.lake), [options.table] if options.table else TRIP_TABLES
        ),
        sep="\n",
    )


def _month(text: str) -> date:
    return date.fromisoformat(text if text.count("-") == 2 else f"{text}-01")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        added.add_argument(
            "lake", help="the lake's folder; `query` and `sql` also take an export"
        )
        added.set_defaults(handler=handler)
        return added

    ingesting, building, running, _ = map(command, (_ingest, _build, _run, _check))
    querying, by_sql, streaming, compacting = map(
        command, (_query, _sql, _stream, _compact)
    )
    for sub in (ingesting, running, command(_restate)):
        sub.add_argument("landing", help="the folder of delivered files")
    for sub in (ingesting, running):
        sub.add_argument(
            "--start",
            type=_month,
            default=ingest.DEFAULT_START,
            help="first month, YYYY-MM",
        )
        sub.add_argument(
            "--end", type=_month, default=ingest.DEFAULT_END, help="last month, YYYY-MM"
        )
    for sub in (building, running):
        sub.add_argument(
            "--dictionaries",
            help="folder of the three dictionary files; default: those stored",
        )
        sub.add_argument(
            "--full-refresh", action="store_true", help="rebuild from all of Bronze"
        )
        sub.add_argument(
            "--first-day",
            type=date.fromisoformat,
            default=calendar.FIRST_DAY,
            help="of the calendar",
        )
        sub.add_argument(
            "--last-day",
            type=date.fromisoformat,
            default=calendar.LAST_DAY,
            help="of the calendar",
        )
    querying.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    by_sql.add_argument("statement")
    for sub in (querying, by_sql):
        sub.add_argument(
            "--output", help="write the whole result to this new folder, as Parquet"
        )
        sub.add_argument(
            "--rows", type=int, default=20, help="otherwise, how many rows to show"
        )
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument("inbox", help="the folder in which Parquet files arrive")
    streaming.add_argument(
        "progress", help="a shared folder in which this job saves its progress"
    )
    streaming.add_argument("--files-per-batch", type=int)
    streaming.add_argument(
        "--partitions", type=int, help="shuffle partitions; a monitor needs only a few"
    )
    streaming.add_argument(
        "--interval", help="keep running, e.g. '1 minute'; default: stop when caught up"
    )
    compacting.add_argument(
        "table",
        nargs="?",
        choices=LAYER_BY_TABLE,
        metavar="table",
        help="default: the trip tables",
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. Returns 0, `CHECKS_FAILED`, or `REFUSED` for input that cannot be used."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tripmill").setLevel(logging.INFO)
    try:
        return options.handler(spark or build_session(), options) or 0
    except (ValueError, FileNotFoundError, AnalysisException) as refusal:
        print("tripmill:", str(refusal).partition("\n")[0], file=sys.stderr)
        return EXIT_REFUSED
