"""The command line: ``python -m stationflow COMMAND``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from stationflow.cluster import session_builder
from stationflow.jobs import audits, deliveries, features, ingest, serving, training
from stationflow.jobs.rebuild import STAGES, Rebuild, stages_from
from stationflow.jobs.repair import repair_ranges
from stationflow.jobs.workspace import Workspace
from stationflow.models.registry import PRODUCTION
from stationflow.models.search import EFFORTS, Effort
from stationflow.models.training import LOSSES
from stationflow.operators.drift import R2_ALERT
from stationflow.operators.requests import TYPICAL_MONTH, TYPICAL_WEEKDAY
from stationflow.plans import (
    accuracy,
    explanations,
    ingestion,
    learning,
    monitoring,
    panels,
    predictions,
    rebalancing,
    streams,
    weather,
)
from stationflow.settings import SPLITS, TARGETS
from stationflow.sources.inputs import Inputs, read_trip_table, read_weather_json
from stationflow.sources.trip_files import read_trip_csv
from stationflow.streaming import serving as serving_streams
from stationflow.streaming import trips as trip_streams
from stationflow.streaming.feeds import Feed

QUERIES = {
    name: function
    for module in (
        ingestion,
        weather,
        panels,
        learning,
        predictions,
        rebalancing,
        accuracy,
        monitoring,
        explanations,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    "demand": trip_streams.track_demand,
    "weekly-profile": trip_streams.track_weekly_profile,
    "daily-risk": trip_streams.track_daily_risk,
    "answers": serving_streams.answer_continuously,
    "latest-forecast": serving_streams.track_latest_forecast,
    "unusable-forecasts": serving_streams.set_aside_unusable,
}


def _create_workspace(spark: SparkSession, args: Namespace) -> Workspace:
    return Workspace(
        spark, args.workspace.rstrip("/"), args.run_id, getattr(args, "alias", None)
    )


def _resolve_effort(args: Namespace) -> Effort:
    overrides = {
        "tuning_loss": args.tuning_loss,
        "tuning_trials": args.trials,
        "tuning_seconds": args.tuning_seconds,
        "auto_seconds": args.search_seconds,
    }
    return replace(
        EFFORTS[args.effort], **{k: v for k, v in overrides.items() if v is not None}
    )


def extract_archives(spark: SparkSession, args: Namespace) -> None:
    """Unpack zipped trip deliveries into the landing folder."""
    archives = Inputs(spark, args.inputs).trip_archives()
    ingest.extract_archives(_create_workspace(spark, args), archives, args.force)


def ingest_archives(spark: SparkSession, args: Namespace) -> None:
    """Unpack zipped trip deliveries and store their demand."""
    archives = Inputs(spark, args.inputs).trip_archives()
    ingest.ingest_archives(_create_workspace(spark, args), archives, args.force)


def ingest_demand(spark: SparkSession, args: Namespace) -> None:
    """Store the demand of a Parquet table or a folder of CSV files of trips."""
    read = read_trip_csv if args.csv else read_trip_table
    ingest.ingest_demand(
        _create_workspace(spark, args), read(spark, args.trips), args.force
    )


def ingest_weather(spark: SparkSession, args: Namespace) -> None:
    """Store quarter-hour weather from the archive table or from saved JSON responses."""
    inputs = Inputs(spark, args.inputs)
    archive = (
        read_weather_json(spark, args.inputs) if args.json else inputs.weather_archive()
    )
    ingest.ingest_weather(_create_workspace(spark, args), archive, args.force)


def merge_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Merge the trip deliveries that are not applied yet into the current demand table."""
    table = deliveries.get_demand_table(_create_workspace(spark, args))
    deliveries.merge_new_deliveries(
        table, Inputs(spark, args.inputs).delivered_trips(), args.loads
    )


def build_features(spark: SparkSession, args: Namespace) -> None:
    """Build the feature tables from stored demand and weather."""
    features.build_feature_tables(
        _create_workspace(spark, args), args.targets, args.splits, args.force
    )


def build_baselines(spark: SparkSession, args: Namespace) -> None:
    """Build a run's serving baselines from the stored training demand."""
    features.build_serving_baselines(
        _create_workspace(spark, args), args.targets, args.force
    )


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Run the stages from raw inputs to registered models, skipping those that are finished."""
    stages = [args.only] if args.only else args.stages or stages_from(args.from_stage)
    Rebuild(
        _create_workspace(spark, args),
        Inputs(spark, args.inputs) if args.inputs else None,
        _resolve_effort(args),
        features.Thinning(args.sample_stations, args.sample_fraction),
        args.r2_alert,
        args.force,
    ).run(stages, args.targets)


def adopt_models(spark: SparkSession, args: Namespace) -> None:
    """Give a run the newest saved models in place of training its own."""
    training.import_saved_models(
        _create_workspace(spark, args), Inputs(spark, args.inputs).saved_models()
    )


def promote(spark: SparkSession, args: Namespace) -> None:
    """Put a registered version in production. An older one is a rollback."""
    _create_workspace(spark, args).registry.promote(args.target, args.version)


def versions(spark: SparkSession, args: Namespace) -> None:
    """List the registered versions with their alias and their stored accuracy."""
    workspace = _create_workspace(spark, args)
    if args.measure:
        training.evaluate_versions(workspace, features.load_feature_matrix(workspace))
    report = training.build_version_report(workspace).sort("target", "version")
    report.show(report.count(), truncate=False)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Report stored rows that lie outside their period, and on request write clean tables."""
    table = getattr(_create_workspace(spark, args), args.table)
    copy = replace(table, folder=args.into) if args.into else None
    repair_ranges(table, table if args.replace else copy).show()


def predict(spark: SparkSession, args: Namespace) -> None:
    """Answer the prediction requests, singly or as batched calls."""
    answer = serving.answer_calls if args.calls else serving.answer_requests
    answer(
        _create_workspace(spark, args), Inputs(spark, args.inputs).prediction_requests()
    )


def forecast_week(spark: SparkSession, args: Namespace) -> None:
    """Predict the week of the newest weather forecast for all stations."""
    workspace = _create_workspace(spark, args)
    responses = Inputs(spark, args.inputs).weather_forecasts()
    workspace.export(
        "week_forecast", serving.forecast_week(workspace, responses), "parquet"
    )


def rebalance(spark: SparkSession, args: Namespace) -> None:
    """Rank the stations by their need for bikes or docks on a typical day."""
    serving.plan_day(_create_workspace(spark, args), args.weekday, args.month, args.top)


def plan_scenarios(spark: SparkSession, args: Namespace) -> None:
    """Rank the stations for every what-if request."""
    scenarios = Inputs(spark, args.inputs).rebalancing_requests()
    serving.plan_scenarios(_create_workspace(spark, args), scenarios)


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Gather a run's stored reports into one JSON document per model."""
    audits.export_monitoring(_create_workspace(spark, args)).show(
        vertical=True, truncate=False
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table current from a folder in which Parquet files arrive."""
    feed = Feed(spark, args.folder, args.files_per_batch, args.interval)
    STREAMS[args.name](_create_workspace(spark, args), feed).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one query over the raw inputs, and show its result or write it as Parquet."""
    run = QUERIES[args.name]
    offered = {"effort": _resolve_effort(args), "loss": args.tuning_loss}
    wanted = inspect.signature(run).parameters
    result = run(
        spark, args.inputs, **{k: v for k, v in offered.items() if v and k in wanted}
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


_SHARED_OPTIONS = {
    "--workspace": {
        "required": True,
        "help": "the folder that jobs store their outputs in",
    },
    "--run-id": {"default": "default"},
    "--inputs": {"required": True, "help": "the folder of raw tables"},
    "--targets": {"nargs": "+", "choices": TARGETS, "default": TARGETS},
    "--force": {"action": "store_true", "help": "redo work that is already finished"},
    "--alias": {
        "choices": [PRODUCTION],
        "help": "predict with these registered versions",
    },
    "--effort": {"choices": EFFORTS, "default": "full"},
    "--trials": {"type": int, "help": "how many settings tuning tries"},
    "--tuning-loss": {"choices": LOSSES},
    "--tuning-seconds": {
        "type": float,
        "help": "start no tuning trial after this time",
    },
    "--search-seconds": {"type": float, "help": "the time budget of the family search"},
}
_EFFORT_OPTIONS = (
    "--effort",
    "--trials",
    "--tuning-loss",
    "--tuning-seconds",
    "--search-seconds",
)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stationflow")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *options: str, stores: bool = True) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for option in ("--workspace", "--run-id", *options) if stores else options:
            sub.add_argument(option, **_SHARED_OPTIONS[option])
        return sub

    command(extract_archives, "--inputs", "--force")
    command(ingest_archives, "--inputs", "--force")

    sub = command(ingest_demand, "--force")
    sub.add_argument("--trips", required=True)
    sub.add_argument(
        "--csv", action="store_true", help="--trips is a folder of CSV files"
    )

    sub = command(ingest_weather, "--inputs", "--force")
    sub.add_argument(
        "--json", action="store_true", help="--inputs is a folder of JSON responses"
    )

    command(merge_deliveries, "--inputs").add_argument("--loads", type=int, default=1)

    sub = command(build_features, "--targets", "--force")
    sub.add_argument("--splits", nargs="+", choices=SPLITS, default=SPLITS)

    command(build_baselines, "--targets", "--force")

    sub = command(rebuild, "--targets", "--force", *_EFFORT_OPTIONS)
    sub.add_argument(
        "--inputs", help="the folder of raw tables; only the ingest stage needs it"
    )
    choice = sub.add_mutually_exclusive_group()
    choice.add_argument("--stages", nargs="+", choices=STAGES)
    choice.add_argument("--from", dest="from_stage", choices=STAGES, default=STAGES[0])
    choice.add_argument("--only", choices=STAGES)
    sub.add_argument(
        "--sample-stations", type=int, help="for development: use this many stations"
    )
    sub.add_argument(
        "--sample-fraction", type=float, help="for development: a share of the rows"
    )
    sub.add_argument("--r2-alert", type=float, default=R2_ALERT)

    command(adopt_models, "--inputs")

    sub = command(promote)
    sub.add_argument("target", choices=TARGETS)
    sub.add_argument("version", type=int)

    sub = command(versions)
    sub.add_argument(
        "--measure", action="store_true", help="first score those without a report"
    )

    sub = command(repair)
    sub.add_argument("--table", choices=("features", "demand"), default="features")
    choice = sub.add_mutually_exclusive_group()
    choice.add_argument("--into", help="write clean copies to this folder")
    choice.add_argument(
        "--replace", action="store_true", help="make the clean copies current"
    )

    sub = command(predict, "--inputs", "--alias")
    sub.add_argument(
        "--calls", action="store_true", help="answer each call in full or not at all"
    )

    command(forecast_week, "--inputs", "--alias")

    sub = command(rebalance, "--alias")
    sub.add_argument("--weekday", type=int, default=TYPICAL_WEEKDAY, help="Monday is 0")
    sub.add_argument("--month", type=int, default=TYPICAL_MONTH)
    sub.add_argument("--top", type=int, default=serving.LOGGED_STATIONS)

    command(plan_scenarios, "--inputs", "--alias")
    command(monitor)

    sub = command(stream, "--alias")
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument("--folder", required=True)
    sub.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
    sub.add_argument(
        "--interval", help="keep watching, e.g. '1 minute'; by default stop when done"
    )

    sub = command(query, "--inputs", *_EFFORT_OPTIONS, stores=False)
    sub.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    sub.add_argument("--output", help="a new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stationflow").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or session_builder().getOrCreate(), args)
