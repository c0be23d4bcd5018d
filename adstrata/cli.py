"""Segment the advertisers of an ad-transparency report."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adstrata.operators.features import FeatureInputs, build_features
from adstrata.plans import states
from adstrata.plans.figures import Figures
from adstrata.plans.inspection import inspect_tables
from adstrata.plans.load import load_export
from adstrata.plans.refresh import AD_TABLE
from adstrata.plans.run import PHASES, Run
from adstrata.plans.settings import RunSettings
from adstrata.runtime import build_session
from adstrata.schema import CALIFORNIA, STATE, Region
from adstrata.sources.csv_export import Export
from adstrata.sources.store import TableStore
from adstrata.streaming import changes, ingest, measures, upserts
from adstrata.streaming.feeds import read_feed

STREAM_FEEDS = {
    "export": "export_files",
    "rollup": "creative_stats",
    "cadence": "weekly_spend",
    "weekly-spend": "weekly_spend",
    "upserts": "creative_updates",
}
SCORES_TABLE = "segment_scores"
MAX_DISPLAY_ROWS = 100


def _show_reports(reports: dict[str, DataFrame]) -> None:
    for title, report in reports.items():
        print(title)
        report.show(MAX_DISPLAY_ROWS, truncate=60)


def _build_run_settings(args: argparse.Namespace) -> RunSettings:
    return RunSettings(
        region=Region(*args.region), ward_k=args.ward_k, exact=not args.approximate
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show which columns of a folder of CSV files would be kept, dropped or missing."""
    _show_reports(
        {
            "header_audit": Export.from_folder(spark, args.input, only_headers=True)
            .header_audit()
            .orderBy(1, 2)
        }
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a folder of CSV files into stored tables."""
    _show_reports({"loaded": load_export(spark, args.input, args.output)})


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile the loaded tables."""
    _show_reports(inspect_tables(spark, args.input, args.output, Region(*args.region)))


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the five phases from the loaded tables to the dashboard's table."""
    run = Run(spark, args.input, args.output, _build_run_settings(args))
    if args.only:
        run.run_phase(args.only)
    elif args.resume:
        run.resume(args.stop_after)
    else:
        run.start(args.stop_after)
    if args.figures:
        Figures(run).store_all()
    _show_reports({"summary": run.summary()})


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of CSV files and run the five phases on it."""
    _show_reports(
        {
            "summary": Run.from_download(
                spark, args.input, args.output, _build_run_settings(args)
            ).summary()
        }
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Place the advertisers of the loaded tables in the K-Means segments of an earlier run."""
    features = build_features(
        FeatureInputs.read(TableStore(spark, args.input)), Region(*args.region)
    )
    scores = TableStore(spark, args.output).replace(
        SCORES_TABLE, Run(spark, args.input, args.run).score(features)
    )
    _show_reports(
        {
            SCORES_TABLE: scores.groupBy("segment", "archetype")
            .count()
            .orderBy("segment")
        }
    )


def _states(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build features, outliers and K-Means segments for every state."""
    store = TableStore(spark, args.output)
    states.build_state_features(TableStore(spark, args.input), store)
    states.flag_state_outliers(store, _build_run_settings(args))
    _show_reports(
        {
            "states": states.segment_states(store, _build_run_settings(args))
            .groupBy(STATE, "k")
            .count()
            .orderBy(STATE)
        }
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the table creative_updates into the loaded ads and a run's features; follow with run --resume."""
    run = Run(spark, args.input, args.output, _build_run_settings(args))
    print(run.apply_updates(run.tables.input("creative_updates")))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a stored table current as files arrive in an input table."""
    tables = TableStore(spark, args.input)
    store = TableStore(spark, args.output)
    region = Region(*args.region)
    feed = read_feed(tables, STREAM_FEEDS[args.job], args.files_per_batch)
    jobs = {
        "export": lambda: ingest.ingest_export(feed, store, args.every),
        "rollup": lambda: measures.track_creative_rollup(
            feed, store, region, args.every
        ),
        "cadence": lambda: measures.track_weekly_cadence(feed, store, args.every),
        "weekly-spend": lambda: measures.track_region_weekly_spend(
            feed, tables.input("creative_stats"), store, region, args.every
        ),
        "upserts": lambda: upserts.track_latest_ads(feed, store, args.every),
    }
    jobs[args.job]().awaitTermination()


def _changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the ads that each load or update adds and retracts, and keep the creative rollup from them."""
    store = TableStore(spark, args.output)
    publish_query = changes.publish_changes(
        TableStore(spark, args.input), AD_TABLE, store, args.every
    )
    if args.every is None:
        publish_query.awaitTermination()
    spark.streams.resetTerminated()
    changes.track_rollup_from_changes(store, store, Region(*args.region), args.every)
    spark.streams.awaitAnyTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adstrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for action in (
        _audit,
        _load,
        _inspect,
        _run,
        _dashboard,
        _score,
        _states,
        _refresh,
        _stream,
        _changes,
    ):
        command = subparsers.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(
            action=action, ward_k=None, approximate=False, region=CALIFORNIA
        )
        command.add_argument("input", help="the folder to read")
        if action is not _audit:
            command.add_argument("output", help="the folder to store results in")
        if action not in (_audit, _load, _states):
            command.add_argument(
                "--region",
                nargs=2,
                metavar=("CODE", "NAME"),
                help="default: CA California",
            )
        if action in (_run, _dashboard, _states):
            command.add_argument(
                "--approximate",
                action="store_true",
                help="use the linear-time silhouette and Ward",
            )
        commands[action] = command
    commands[_run].add_argument(
        "--resume", action="store_true", help="keep the phases that are finished"
    )
    commands[_run].add_argument("--stop-after", choices=PHASES, default=PHASES[-1])
    commands[_run].add_argument(
        "--only", choices=PHASES, help="run one phase on what is stored"
    )
    commands[_run].add_argument(
        "--ward-k", type=int, help="Ward's k, instead of the one that K-Means chose"
    )
    commands[_run].add_argument(
        "--figures", action="store_true", help="also store the data behind the plots"
    )
    commands[_score].add_argument(
        "--run", required=True, help="the output folder of the run whose model is used"
    )
    commands[_stream].add_argument("job", choices=STREAM_FEEDS)
    for action in (_stream, _changes):
        commands[action].add_argument(
            "--every", help="keep polling at this interval, such as '1 minute'"
        )
    commands[_stream].add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("adstrata").setLevel(logging.INFO)
    args.action(build_session(), args)
