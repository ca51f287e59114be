"""Full-year sales estimates from incomplete monthly deliveries."""

import inspect
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fullyear.jobs import deliveries, file_loads, repairs
from fullyear.plans.index import QUERIES
from fullyear.session import build_session
from fullyear.settings import DEFAULTS, Settings
from fullyear.sources.catalog_file import scan_catalog
from fullyear.sources.published import PublishedTable
from fullyear.streaming.inbox import watch_inbox
from fullyear.workspace import materialize

_PATH_ARGUMENT_HELP = {
    "catalog": "the catalog file",
    "sales": "the folder of monthly YYMM*.gz files",
    "deliveries": "a folder with one subfolder of monthly files per delivery",
    "data": "a folder with one <name>.parquet per table",
    "output": "the folder in which tables are stored",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    options = _build_parser().parse_args(argv)
    try:
        return options.command(options) or 0
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"fullyear: {error}", file=sys.stderr)
        return 2


def _estimate(options: Namespace) -> None:
    """Publish full-year estimates from a catalog file and a sales folder."""
    job = (
        _get_spark_session(options),
        options.catalog,
        options.sales,
        options.output,
        _build_settings(options),
    )
    if options.files_per_step is None:
        _show(file_loads.estimate_year_from_files(*job), options)
    else:
        _show(file_loads.ResumableEstimate(*job).run(options.files_per_step), options)


def _panel(options: Namespace) -> None:
    """Store the monthly panel of a sales folder."""
    job = (
        _get_spark_session(options),
        options.catalog,
        options.sales,
        options.output,
        _build_settings(options),
    )
    _show(file_loads.build_panel_from_files(*job), options)


def _watch(options: Namespace) -> None:
    """Merge newly arrived sales files into the stored panel."""
    settings = _build_settings(options)
    catalog = scan_catalog(_get_spark_session(options), options.catalog, settings)
    job = watch_inbox(options.sales, catalog, options.output, settings)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()
    _show(job.read(), options)


def _validate(options: Namespace) -> int:
    """List the faulty files of some deliveries; the exit status is 1 if there are any."""
    job = (_get_spark_session(options), options.deliveries, _build_settings(options))
    faulty = materialize(
        deliveries.validate_sales_files(*job).where(col("verdict") != "ok")
    )
    _show(faulty.orderBy("file_path"), options)
    print(f"{(n_faulty := faulty.count())} faulty file(s)")
    return min(n_faulty, 1)


def _load(options: Namespace) -> None:
    """Load the deliveries in which every file is sound."""
    job = (
        _get_spark_session(options),
        options.deliveries,
        options.output,
        _build_settings(options),
    )
    _show(deliveries.load_valid_deliveries(*job), options)


def _salvage(options: Namespace) -> None:
    """Load the good records of some deliveries, and quarantine the bad ones."""
    job = (
        _get_spark_session(options),
        options.deliveries,
        options.output,
        _build_settings(options),
    )
    _show(deliveries.quarantine_bad_records(*job), options)


def _repair(options: Namespace) -> None:
    """Rewrite some deliveries as files that load, as far as their faults are mechanical."""
    job = (
        _get_spark_session(options),
        options.deliveries,
        options.output,
        _build_settings(options),
    )
    _show(repairs.repair_sales_files(*job), options)


def _query(options: Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    query = QUERIES[options.name]
    accepted = inspect.signature(query).parameters
    if options.year and "year" not in accepted:
        raise ValueError(f"{options.name} takes no year")
    given = {"year": options.year, "output": options.output}
    arguments = {
        name: value for name, value in given.items() if value and name in accepted
    }
    result = query(_get_spark_session(options), options.data, **arguments)
    if options.output:
        result = PublishedTable(
            result.sparkSession, f"{options.output}/result"
        ).publish(result)
    _show(result, options)


def _queries(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:<28}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fullyear", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *locations: str, rules: bool = True) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        subparser = commands.add_parser(name, help=purpose, description=purpose)
        subparser.set_defaults(command=command)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=_PATH_ARGUMENT_HELP[location]
            )
        if rules:
            _add_settings_arguments(subparser)
        return subparser

    add(_estimate, "catalog", "sales", "output").add_argument(
        "--files-per-step",
        type=int,
        metavar="N",
        help="store progress, and resume from it",
    )
    add(_panel, "catalog", "sales", "output")
    add(_watch, "catalog", "sales", "output").add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep watching, for example every '10 minutes'",
    )
    add(_validate, "deliveries")
    add(_load, "deliveries", "output")
    add(_salvage, "deliveries", "output")
    add(_repair, "deliveries", "output")
    query = add(_query, "data", rules=False)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see 'fullyear queries'"
    )
    query.add_argument(
        "--year", metavar="YY", help="the year label, for queries on one year"
    )
    query.add_argument("--output", help=_PATH_ARGUMENT_HELP["output"])
    add(_queries, rules=False)
    return parser


def _add_settings_arguments(parser: ArgumentParser) -> None:
    rules = parser.add_argument_group("business rules")
    rules.add_argument(
        "--classes",
        nargs="+",
        type=_type_and_class,
        metavar="TYPE=CLASS",
        default=DEFAULTS.class_of_type.items(),
        help="catalog types that count, and their classes",
    )
    for name, purpose in (
        (
            "source_pattern",
            "text or regular expression that a line's source must contain",
        ),
        ("max_period", "highest month number in a file name"),
        ("season_length", "months of a complete series"),
        ("min_months", "months that an outlet needs for an estimate"),
    ):
        default = getattr(DEFAULTS, name)
        flag = f"--{name.replace('_', '-')}"
        rules.add_argument(
            flag, type=type(default), default=default, help=f"{purpose} ({default})"
        )


def _type_and_class(text: str) -> tuple[str, str]:
    type_code, _, product_class = text.partition("=")
    if not (type_code and product_class):
        raise ArgumentTypeError(f"expected TYPE=CLASS, got {text!r}")
    return type_code, product_class


def _build_settings(options: Namespace) -> Settings:
    return Settings(
        class_of_type=dict(options.classes),
        source_pattern=options.source_pattern,
        max_period=options.max_period,
        season_length=options.season_length,
        min_months=options.min_months,
    )


def _get_spark_session(options: Namespace) -> SparkSession:
    return build_session(options.master)


def _show(rows: DataFrame, options: Namespace) -> None:
    rows.show(options.show, truncate=40)
