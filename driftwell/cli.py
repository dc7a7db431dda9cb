"""The command line: ``python -m driftwell <command>``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from driftwell.operators.classifier import DEFAULT_FOREST, Forest
from driftwell.operators.perturb import STANDARD_STRESS, Stress
from driftwell.plans.augmentation import augment_and_split
from driftwell.plans.detection import detect_and_retrain
from driftwell.plans.monitor import StageFailed, run_monitor
from driftwell.plans.settings import DEFAULT_SETTINGS, Settings
from driftwell.plans.stress import build_stress_set
from driftwell.plans.workspace import Workspace
from driftwell.queries.catalog import standard_queries
from driftwell.reporting import reports_on_console
from driftwell.schema import FEATURES, LABEL, SEED
from driftwell.session import OUTPUT_DIR, build_session
from driftwell.sources.sensor_files import watch_folder
from driftwell.sources.tables import replace_table, require_path
from driftwell.streaming.jobs import AppendJob, StreamJob
from driftwell.streaming.monitors import HIGH_NOISE, Alarm, FileMonitor
from driftwell.tracking.history import run_overview
from driftwell.tracking.store import DEFAULT_EXPERIMENT, RunStore

log = logging.getLogger(__name__)


def _build_settings(args: argparse.Namespace) -> Settings:
    roles = dict(feature.partition("=")[::2] for feature in args.features)
    stress = Stress(
        degraded_labels=args.degraded_labels,
        copy_fraction=args.copy_fraction,
        outlier_fraction=args.outlier_fraction,
    )
    return Settings(
        features=tuple(roles),
        label=args.label,
        forest=Forest(
            args.trees,
            args.max_depth,
            seed=args.seed,
            max_training_rows=args.max_training_rows,
        ),
        seed=args.seed,
        target_total=args.target_total,
        baseline_ratio=args.baseline_ratio,
        stress=stress.for_columns({role or name: name for name, role in roles.items()}),
        bins=args.bins,
    )


def _read_inbox_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    require_path(spark, args.inbox, "folder to watch")
    return watch_folder(spark, args.inbox, args.files_per_batch)


def _run_streaming_job(job: StreamJob, args: argparse.Namespace) -> None:
    trigger = {"availableNow": True} if args.once else {"processingTime": args.interval}
    job.start(**trigger).awaitTermination()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Augment, perturb, then detect drift and retrain."""
    run = run_monitor(
        spark,
        args.workspace,
        args.raw,
        args.skip_augmentation,
        _build_settings(args),
        args.experiment,
    )
    run.summary().show(truncate=False, vertical=True)


def _augment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Balance the raw export and split it into a baseline and a clean set."""
    augment_and_split(spark, args.raw, args.workspace, _build_settings(args))


def _perturb(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make a drifted set from the clean one."""
    build_stress_set(spark, args.workspace, _build_settings(args))


def _detect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a baseline model, look for drift, and retrain if the detectors agree."""
    workspace = args.workspace
    outcome = detect_and_retrain(
        RunStore(spark, workspace.records, args.experiment),
        args.baseline or workspace.baseline_csv,
        args.clean or workspace.clean_csv,
        args.current or workspace.drifted_csv,
        _build_settings(args),
    )
    outcome.runs(spark).show(truncate=False, vertical=True)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile the sensor files that arrive in a folder and alert on high noise, until stopped."""
    monitor = FileMonitor(
        _read_inbox_stream(spark, args),
        args.output,
        args.per == "file",
        alarm=Alarm(args.feature, args.level),
    )
    _run_streaming_job(monitor, args)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the readings of the sensor files that arrive in a folder to a table, until stopped."""
    _run_streaming_job(AppendJob(_read_inbox_stream(spark, args), args.output), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer one of the standard questions on a folder of tables."""
    if args.workspace:
        spark.conf.set(OUTPUT_DIR, args.workspace)
    result = standard_queries()[args.name](spark, args.tables)
    if args.output:
        replace_table(result, args.output)
    else:
        result.show(truncate=False)


def _runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the latest runs with their scores, and the latest registered versions."""
    store = RunStore(spark, args.workspace.records)
    runs = store.runs()
    overview = run_overview(runs, store.params(), store.metrics()).join(
        runs.select("run_id", "started_at"), "run_id"
    )
    overview.orderBy("started_at", ascending=False).show(args.last, truncate=False)
    store.versions().orderBy("created_at", ascending=False).show(
        args.last, truncate=False
    )


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    option = parser.add_argument
    stress = STANDARD_STRESS
    option(
        "--features",
        nargs="+",
        default=FEATURES,
        help="numeric columns; X=sharpness perturbs X like sharpness",
    )
    option("--label", default=LABEL)
    option("--seed", type=int, default=SEED)
    option(
        "--target-total",
        type=int,
        default=DEFAULT_SETTINGS.target_total,
        help="least size of the balanced table",
    )
    option(
        "--baseline-ratio",
        type=float,
        default=DEFAULT_SETTINGS.baseline_ratio,
        help="share of it to train on",
    )
    option(
        "--degraded-labels",
        nargs="+",
        default=stress.degraded_labels,
        help="classes that the stress set copies",
    )
    option(
        "--copy-fraction",
        type=float,
        default=stress.copy_fraction,
        help="share of their rows to copy",
    )
    option(
        "--outlier-fraction",
        type=float,
        default=stress.outlier_fraction,
        help="share of rows to spoof",
    )
    option(
        "--bins",
        type=int,
        default=DEFAULT_SETTINGS.bins,
        help="bins of the stability index",
    )
    option(
        "--experiment",
        default=DEFAULT_EXPERIMENT,
        help="name for the runs and registered models",
    )
    option("--trees", type=int, default=DEFAULT_FOREST.trees)
    option("--max-depth", type=int, default=DEFAULT_FOREST.max_depth)
    option(
        "--max-training-rows",
        type=int,
        help="train on a stratified sample of this size, not on all rows",
    )


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    parser = argparse.ArgumentParser(
        prog="driftwell", description="Monitor sensor readings for drift."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        added.set_defaults(action=action)
        return added

    located, tuned, streamed = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    located.add_argument(
        "--workspace",
        type=Workspace,
        required=True,
        help="folder for the sets and run records",
    )
    _add_settings_arguments(tuned)
    streamed.add_argument(
        "--inbox", required=True, help="folder into which sensors drop CSV files"
    )
    streamed.add_argument(
        "--output",
        required=True,
        help="folder for the result table and the stream's progress",
    )
    streamed.add_argument(
        "--interval", default="1 minute", help="how often to look for new files"
    )
    streamed.add_argument("--files-per-batch", type=int)
    streamed.add_argument(
        "--once",
        action="store_true",
        help="stop when the files that are there have been read",
    )

    start = command(_run, located, tuned).add_mutually_exclusive_group(required=True)
    start.add_argument(
        "--raw", help="the raw export: a headered CSV file, or a folder of them"
    )
    start.add_argument(
        "--skip-augmentation",
        action="store_true",
        help="reuse the workspace's stored splits",
    )

    command(_augment, located, tuned).add_argument(
        "--raw", required=True, help="the raw export, as headered CSV"
    )
    command(_perturb, located, tuned)

    detect = command(_detect, located, tuned)
    for name in ("baseline", "clean", "current"):
        detect.add_argument(
            f"--{name}",
            help=f"the {name} set as headered CSV, if not the workspace's own",
        )

    watch = command(_watch, streamed)
    watch.add_argument(
        "--per",
        choices=("file", "batch"),
        default="file",
        help="what one profile covers",
    )
    watch.add_argument("--feature", choices=FEATURES, default=HIGH_NOISE.feature)
    watch.add_argument(
        "--level",
        type=float,
        default=HIGH_NOISE.level,
        help="alert on a mean above this",
    )
    command(_load, streamed)

    query = command(_query)
    query.add_argument(
        "name",
        choices=sorted(standard_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--tables", required=True, help="folder that holds the tables as NAME.parquet"
    )
    query.add_argument(
        "--workspace",
        help="folder in which the query keeps its records, reports and stream progress",
    )
    query.add_argument(
        "--output",
        help="store the result here as Parquet, instead of showing its first rows",
    )

    command(_runs, located).add_argument(
        "--last", type=int, default=20, help="how many to show"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    with reports_on_console():
        try:
            args.action(SparkSession.getActiveSession() or build_session(), args)
        except (FileNotFoundError, FileExistsError, ValueError, StageFailed) as error:
            log.error("%s", error)
            return 1
    return 0
