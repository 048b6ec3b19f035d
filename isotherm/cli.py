"""Climate reports and temperature forecasts for a weather-station network."""

from __future__ import annotations

import dataclasses
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from isotherm.forecast import kernel, lattice, trees
from isotherm.forecast.history import build_located_history
from isotherm.forecast.targets import Place
from isotherm.functions.kernels import Bandwidths
from isotherm.jobs import forecast, load, maintain, models
from isotherm.jobs.clean import cleaning_job
from isotherm.jobs.reports import STANDARD_REPORTS, report_job
from isotherm.jobs.run_all import run_reports
from isotherm.jobs.sql import sql_job
from isotherm.plans import catalog, inputs
from isotherm.session import build_session
from isotherm.sources.delivery import INPUT_KINDS
from isotherm.sources.files import HadoopFileSystem
from isotherm.sources.layout import LAYOUT_CONFIG_KEY, PartitionLayout
from isotherm.sources.lines import find_lines, read_lines, read_lines_with_folder
from isotherm.sources.table import VersionedTable
from isotherm.sources.warehouse import SCHEMAS, read_table, write_table
from isotherm.streaming import forecast as live_forecast
from isotherm.streaming import load as live_load
from isotherm.streaming import reports as live_reports
from isotherm.streaming import results
from isotherm.streaming.feeds import read_parquet_stream
from isotherm.streaming.sinks import await_all


class _TableSpec(NamedTuple):
    """Spec for a table that is initialized from the archive and then updated incrementally."""

    archive: str
    create: Callable[..., VersionedTable]
    update: Callable[..., DataFrame]
    read: Callable[[SparkSession, str], DataFrame] = partial(read_lines, numbered=True)


class _StreamSpec(NamedTuple):
    """Spec for a streaming job, with its input streams and static lookup tables."""

    start: Callable[..., StreamingQuery | list[StreamingQuery]]
    feeds: Sequence[str]
    lookups: Sequence[Callable[[SparkSession, str], DataFrame]] = ()


_STORED_TABLES = {
    "temperature": _TableSpec(
        "temperature", maintain.store_temperature, maintain.merge_temperature
    ),
    "precipitation": _TableSpec(
        "precipitation",
        maintain.store_precipitation,
        maintain.replace_precipitation_days,
        read_lines,
    ),
    "stations": _TableSpec(
        "stations", maintain.store_stations, maintain.merge_stations
    ),
    "monthly-means": _TableSpec(
        "temperature",
        maintain.store_monthly_means,
        maintain.refresh_monthly_means,
        read_lines_with_folder,
    ),
}

_MEASUREMENT_FEEDS = ["temperature", "precipitation"]
_FORECAST_FEEDS = ["temperature", "forecast_requests"]
_STREAMS = {
    "yearly-extremes": _StreamSpec(live_reports.yearly_extremes, ["temperature"]),
    "monthly-counts": _StreamSpec(live_reports.monthly_warm_counts, ["temperature"]),
    "monthly-means": _StreamSpec(live_reports.station_monthly_mean, ["temperature"]),
    "warm-wet-stations": _StreamSpec(
        live_reports.warm_wet_stations, _MEASUREMENT_FEEDS
    ),
    "daily-precipitation": _StreamSpec(
        live_reports.daily_precipitation, ["precipitation"]
    ),
    "regional-precipitation": _StreamSpec(
        live_reports.regional_precipitation, ["precipitation"], [inputs.members]
    ),
    "latest-readings": _StreamSpec(
        live_reports.latest_readings, ["temperature"], [inputs.positions]
    ),
    "station-outages": _StreamSpec(live_reports.station_outages, _MEASUREMENT_FEEDS),
    "kernel-forecast": _StreamSpec(
        live_forecast.kernel_forecast, ["temperature"], [inputs.positions]
    ),
    "score-requests": _StreamSpec(
        live_forecast.score_requests, ["forecast_requests"], [inputs.history]
    ),
    "verify-forecasts": _StreamSpec(
        live_forecast.verify_forecasts,
        _FORECAST_FEEDS,
        [inputs.positions, inputs.history],
    ),
    "retrain-and-serve": _StreamSpec(
        live_forecast.retrain_and_serve, _FORECAST_FEEDS, [inputs.positions]
    ),
}


def _run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    report = STANDARD_REPORTS[args.name]
    overrides = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in vars(args).items()
        if name in ("years", "threshold", "temp_band", "precip_band")
        and value is not None
    }
    if args.all_years:
        overrides["years"] = None
    if unknown_params := overrides.keys() - {
        field.name for field in dataclasses.fields(report)
    }:
        raise SystemExit(
            f"{args.name} has no parameter {', '.join(sorted(unknown_params))}"
        )
    paths = {kind: getattr(args, kind) for kind in report.inputs}
    if missing := [f"--{kind}" for kind, path in paths.items() if path is None]:
        raise SystemExit(f"{args.name} needs {' and '.join(missing)}")
    report = dataclasses.replace(report, **overrides)
    return report_job(spark, report, paths, args.output, args.strict)


def _run_all_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    report_names = args.reports or list(STANDARD_REPORTS)
    return run_reports(spark, args.input, args.output, report_names, args.strict)


def _bandwidths_from_args(args: Namespace) -> Bandwidths:
    return Bandwidths(args.km, args.days, args.hours)


def _run_forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    return forecast.forecast_job(
        spark,
        args.temperature,
        args.stations,
        args.output,
        Place(args.lat, args.lon, args.date),
        _bandwidths_from_args(args),
        args.fraction,
        args.seed,
        args.strict,
    )


def _run_forecast_places(spark: SparkSession, args: Namespace) -> DataFrame:
    places = (
        spark.read.parquet(args.places)
        if args.places
        else inputs.places(spark, args.data)
    )
    settings = args.before, _bandwidths_from_args(args), kernel.Cutoff(args.cutoff)
    return forecast.places_job(
        *inputs.read_network(spark, args.data), places, args.output, *settings
    )


def _run_next_day(spark: SparkSession, args: Namespace) -> DataFrame:
    return models.next_day_job(
        *inputs.read_network(spark, args.data), args.output, args.before
    )


def _run_forecast_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    HadoopFileSystem(spark).require_absent(args.output)
    network = inputs.read_network(spark, args.data)
    requests = inputs.requests(spark, args.data)
    forecasts = lattice.approximate_product_forecast(
        *network, requests, _bandwidths_from_args(args)
    )
    return write_table(forecasts, args.output)


def _run_load(spark: SparkSession, args: Namespace) -> DataFrame:
    return load.load_job(spark, args.kind, args.input, args.output, args.strict)


def _run_validate(spark: SparkSession, args: Namespace) -> DataFrame:
    kinds = [
        kind
        for kind in HadoopFileSystem(spark).names(args.input)
        if kind in INPUT_KINDS
    ]
    if not kinds:
        raise SystemExit(f"{args.input} holds none of {', '.join(INPUT_KINDS)}")
    invalid_lines = {
        kind: (
            kind,
            find_lines(
                spark, f"{args.input}/{kind}", ~INPUT_KINDS[kind].line.is_valid()
            ),
        )
        for kind in kinds
    }
    return load.validation_job(invalid_lines, args.output)


def _run_clean(spark: SparkSession, args: Namespace) -> DataFrame:
    return cleaning_job(inputs.temperature(spark, args.data), args.output)


def _run_store(spark: SparkSession, args: Namespace) -> DataFrame:
    spec = _STORED_TABLES[args.kind]
    layout = (
        PartitionLayout(*args.layout)
        if args.layout
        else PartitionLayout.of_session(spark)
    )
    return spec.create(
        read_table(spark, args.data, spec.archive), args.table, layout
    ).read()


def _run_merge(spark: SparkSession, args: Namespace) -> DataFrame:
    spec = _STORED_TABLES[args.kind]
    table = VersionedTable(spark, args.table)
    return spec.update(table, spec.read(spark, args.input), args.strict)


def _print_unused_folders(spark: SparkSession, args: Namespace) -> None:
    for folder in VersionedTable(spark, args.table).unused_folders():
        print(folder)


def _run_train(spark: SparkSession, args: Namespace) -> DataFrame:
    settings = trees.TreeSettings(args.max_depth, args.trees, args.seed)
    network = inputs.read_network(spark, args.data)
    history = build_located_history(*network, args.before, args.fraction, args.seed)
    saved_models = forecast.training_job(history, {args.method: args.output}, settings)
    return trees.build_node_table(spark, saved_models[args.method])


def _run_train_models(spark: SparkSession, args: Namespace) -> DataFrame:
    paths = args.temperature, args.stations, args.output
    settings = trees.TreeSettings(args.max_depth, args.trees, args.seed)
    return models.train_from_text(
        spark, *paths, args.before, args.fraction, settings, args.strict
    )


def _run_score(spark: SparkSession, args: Namespace) -> DataFrame:
    paths = {
        method: getattr(args, method)
        for method in trees.METHODS
        if getattr(args, method)
    }
    if not paths:
        raise SystemExit("name at least one saved model")
    requests = inputs.requests(spark, args.data)
    return forecast.scoring_job(requests, paths, args.output, args.earliest)


def _run_watch(spark: SparkSession, args: Namespace) -> None:
    await_all(
        [live_load.load_temperature(spark, args.input, args.output, args.interval)]
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    job = _STREAMS[args.job]
    if job.lookups and args.data is None:
        raise SystemExit(f"{args.job} needs --data")
    feeds = [
        read_parquet_stream(spark, f"{args.feeds}/{name}", SCHEMAS[name])
        for name in job.feeds
    ]
    lookups = [lookup(spark, args.data) for lookup in job.lookups]
    queries = job.start(*feeds, *lookups, args.output, interval=args.interval)
    await_all([queries] if isinstance(queries, StreamingQuery) else queries)


def _run_result(spark: SparkSession, args: Namespace) -> DataFrame:
    result = results.read_result(spark, args.folder)
    return write_table(result, args.output) if args.output else result


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    for folder in results.compact(spark, args.folder):
        print(folder)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    query = args.file.read_text(encoding="utf-8") if args.file else args.query
    return sql_job(spark, args.data, query, args.output)


def _print_queries() -> None:
    for name, query in catalog.queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    result = catalog.queries()[args.name](spark, args.data)
    return write_table(result, args.output) if args.output else result


def _add_report_commands(add_command: Callable[..., ArgumentParser]) -> None:
    report_parser = add_command(
        "report",
        _run_report,
        "run one climate report over raw text",
        "output",
        "strict",
    )
    report_parser.add_argument("name", choices=STANDARD_REPORTS)
    for kind in ("temperature", "precipitation", "region"):
        report_parser.add_argument(
            f"--{kind}", help=f"the {kind} file, or a folder of them"
        )
    years_group = report_parser.add_mutually_exclusive_group()
    years_group.add_argument("--years", type=int, nargs=2, metavar=("FIRST", "LAST"))
    years_group.add_argument("--all-years", action="store_true")
    report_parser.add_argument(
        "--threshold", type=float, help="degrees that make a reading warm"
    )
    for band in ("--temp-band", "--precip-band"):
        report_parser.add_argument(band, type=float, nargs=2, metavar=("LOW", "HIGH"))

    all_reports_parser = add_command(
        "all-reports",
        _run_all_reports,
        "run or resume all reports",
        "input",
        "output",
        "strict",
    )
    all_reports_parser.add_argument(
        "--reports", nargs="+", choices=STANDARD_REPORTS, help="default: all ten"
    )

    sql_parser = add_command(
        "sql",
        _sql,
        "write a report from your own SQL over the tables",
        "data",
        "output",
    )
    source_group = sql_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--query", help="the query, over the names of the data folder's tables"
    )
    source_group.add_argument(
        "--file", type=Path, help="a local file that holds the query"
    )

    add_command("queries", None, "list the ready-made queries")
    query_parser = add_command(
        "query", _run_query, "run a ready-made query over a data folder", "data"
    )
    query_parser.add_argument(
        "name", choices=catalog.queries(), metavar="NAME", help="see 'queries'"
    )
    query_parser.add_argument(
        "--output", help="also write the result as a new Parquet table here"
    )


def _add_table_commands(add_command: Callable[..., ArgumentParser]) -> None:
    add_command(
        "validate",
        _run_validate,
        "list the broken lines of a delivery",
        "input",
        "output",
    )
    load_parser = add_command(
        "load", _run_load, "load raw text into a table", "input", "output", "strict"
    )
    load_parser.add_argument("kind", choices=INPUT_KINDS)
    add_command(
        "clean",
        _run_clean,
        "write a quality-controlled temperature table",
        "data",
        "output",
    )
    store_parser = add_command(
        "store", _run_store, "create a stored table", "data", "table", "layout"
    )
    store_parser.add_argument("kind", choices=_STORED_TABLES)
    merge_parser = add_command(
        "merge", _run_merge, "update a stored table", "input", "table", "strict"
    )
    merge_parser.add_argument("kind", choices=_STORED_TABLES)
    add_command(
        "unused",
        _print_unused_folders,
        "list the folders that a stored table no longer needs",
        "table",
    )


def _add_forecast_commands(add_command: Callable[..., ArgumentParser]) -> None:
    forecast_parser = add_command(
        "forecast",
        _run_forecast,
        "forecast one day by four methods",
        *_TEXT_JOB_OPTIONS,
    )
    forecast_parser.add_argument("--lat", type=float, default=Place.lat)
    forecast_parser.add_argument("--lon", type=float, default=Place.lon)
    forecast_parser.add_argument("--date", type=date.fromisoformat, default=Place.day)
    forecast_parser.add_argument(
        "--fraction", type=float, default=0.05, help="the share of readings to use"
    )
    forecast_parser.add_argument("--seed", type=int, default=trees.TreeSettings.seed)

    path_options = ("data", "output")
    add_command(
        "next-day",
        _run_next_day,
        "forecast each station's next day",
        *path_options,
        "before",
    )
    places_parser = add_command(
        "forecast-places",
        _run_forecast_places,
        "all four methods for all places",
        *path_options,
        "before",
    )
    places_parser.add_argument(
        "--places", help="a Parquet table of places (default: the data folder's)"
    )
    cutoffs = [cutoff.value for cutoff in kernel.Cutoff]
    places_parser.add_argument(
        "--cutoff", choices=cutoffs, default=kernel.Cutoff.DATE_AND_HOUR.value
    )
    requests_parser = add_command(
        "forecast-requests",
        _run_forecast_requests,
        "the product kernel for all requests",
        *path_options,
    )
    for parser in (forecast_parser, places_parser, requests_parser):
        for unit, bandwidth in dataclasses.asdict(Bandwidths()).items():
            parser.add_argument(
                f"--{unit}", type=float, default=bandwidth, help=f"bandwidth in {unit}"
            )


def _add_model_commands(add_command: Callable[..., ArgumentParser]) -> None:
    train_parser = add_command(
        "train", _run_train, "train and save a tree or forest", "data", "output"
    )
    train_parser.add_argument("method", choices=trees.METHODS)
    train_parser.add_argument(
        "--before", type=date.fromisoformat, help="learn from earlier dates only"
    )
    train_models_parser = add_command(
        "train-models",
        _run_train_models,
        "train both models from raw text",
        *_TEXT_JOB_OPTIONS,
        "before",
    )
    for parser in (train_parser, train_models_parser):
        parser.add_argument(
            "--fraction", type=float, default=1.0, help="the share to learn from"
        )
        parser.add_argument(
            "--max-depth", type=int, default=trees.TreeSettings.max_depth
        )
        parser.add_argument("--trees", type=int, default=trees.TreeSettings.n_trees)
        parser.add_argument("--seed", type=int, default=trees.TreeSettings.seed)

    score_parser = add_command(
        "score", _run_score, "answer all requests with saved models", "data", "output"
    )
    for method in trees.METHODS:
        score_parser.add_argument(f"--{method.replace('_', '-')}", help="a saved model")
    score_parser.add_argument(
        "--earliest", type=date.fromisoformat, help="do not score earlier dates"
    )


def _add_stream_commands(add_command: Callable[..., ArgumentParser]) -> None:
    add_command(
        "watch",
        _run_watch,
        "load temperature files as they arrive",
        "input",
        "output",
        "interval",
    )
    stream_parser = add_command(
        "stream", _run_stream, "start or resume a streaming job", "output", "interval"
    )
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--feeds", required=True, help="holds a folder of Parquet files per table"
    )
    stream_parser.add_argument(
        "--data", help="the data folder with the stations and regions"
    )
    result_parser = add_command(
        "result", _run_result, "read the current result of a streaming report", "folder"
    )
    result_parser.add_argument(
        "--output", help="also write the result as a new Parquet table here"
    )
    add_command(
        "compact",
        _run_compact,
        "merge a streaming report's batches; list the old ones",
        "folder",
    )


_TEXT_JOB_OPTIONS = ("temperature", "stations", "output", "strict")
_SHARED_OPTIONS = {
    "temperature": {
        "required": True,
        "help": "the temperature file, or a folder of them",
    },
    "stations": {"required": True, "help": "the station file, or a folder of them"},
    "folder": {"required": True, "help": "the output folder of a streaming job"},
    "before": {
        "type": date.fromisoformat,
        "default": inputs.TRAINING_END,
        "help": "learn from earlier dates only (default: %(default)s)",
    },
    "input": {"required": True, "help": "raw text: a file or a folder"},
    "output": {"required": True, "help": "the folder to write to"},
    "data": {"required": True, "help": "a data folder of <table>.parquet"},
    "table": {"required": True, "help": "the folder of a stored table"},
    "strict": {
        "action": "store_true",
        "help": "fail on broken input instead of setting it aside",
    },
    "interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "layout": {
        "type": int,
        "nargs": 2,
        "metavar": ("MONTHS", "BUCKETS"),
        "help": f"months and station buckets to partition by (default: {LAYOUT_CONFIG_KEY}, or 12 1)",
    },
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="isotherm", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable | None, summary: str, *options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_SHARED_OPTIONS[option])
        return subparser

    _add_report_commands(add_command)
    _add_table_commands(add_command)
    _add_forecast_commands(add_command)
    _add_model_commands(add_command)
    _add_stream_commands(add_command)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a SparkSession if none is provided."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        _print_queries()
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("isotherm").setLevel(logging.INFO)
    result = args.run(spark or build_session(), args)
    if result is not None and args.show > 0:
        result.show(args.show, truncate=60)
