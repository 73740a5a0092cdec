"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
import sys
import time
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from sirenlog.catalogue import QUERIES
from sirenlog.errors import SirenlogError
from sirenlog.loads.archive import PostArchive
from sirenlog.loads.cycle import Cycle
from sirenlog.loads.daily_table import DailyTable
from sirenlog.loads.runs import reclassify
from sirenlog.loads.sheet import append_new_incidents, import_sheet
from sirenlog.loads.warehouse import append_run, merge_runs, merged_table
from sirenlog.models.incident_types import predict_types, train_type_classifier
from sirenlog.operators.lineage import checkpoint
from sirenlog.plans.curate import curate_stage
from sirenlog.plans.facts import write_facts
from sirenlog.plans.ingest import ingest_stage
from sirenlog.plans.mixed_files import write_curated_files
from sirenlog.plans.normalise import normalise_stage
from sirenlog.plans.report import EXTRACT_CAP, REPORT_SIZE, report_stage, write_extract
from sirenlog.plans.run import Run
from sirenlog.quality.posts import quarantine_posts
from sirenlog.rules import DEFAULT_ZONE, STANDARD_RULES, ExtractionRules
from sirenlog.session import start_session
from sirenlog.sources.landing import LAYOUTS
from sirenlog.sources.partitioning import GRAINS
from sirenlog.sources.runs import RunStore
from sirenlog.sources.sheet import Sheet
from sirenlog.sources.spreadsheets import read_stage_files
from sirenlog.sources.stages import CURATED, NORMALISED, RAW, Stage
from sirenlog.sources.warehouse import Warehouse
from sirenlog.streaming.board import UnitBoard
from sirenlog.streaming.counts import BurstAlerts, HourlyCounts
from sirenlog.streaming.episodes import LiveEpisodes
from sirenlog.streaming.exports import SheetFeed, WarehouseFeed
from sirenlog.streaming.feed import FileStreamSource
from sirenlog.streaming.pages import IngestPages, NewIncidents

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], None]

STREAMS = {
    "ingest": IngestPages,
    "incidents": NewIncidents,
    "sheet": SheetFeed,
    "warehouse": WarehouseFeed,
    "hourly": HourlyCounts,
    "bursts": BurstAlerts,
    "episodes": LiveEpisodes,
    "units": UnitBoard,
}


def _load_rules_file(path: str) -> ExtractionRules:
    try:
        return ExtractionRules(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _parse_timestamp(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S%z")


def _required_option(text: str) -> dict:
    return {"required": True, "help": text}


OPTIONS = {
    "--landing": _required_option("folder of landed API responses"),
    "--profiles": {
        "help": "Parquet table of account profiles, for jobs that read responses"
    },
    "--layout": {
        "choices": LAYOUTS,
        "default": LAYOUTS[0],
        "help": "how responses are landed",
    },
    "--base-dir": {
        "default": "./data",
        "help": "folder of the stages (default: %(default)s)",
    },
    "--zone": {
        "default": DEFAULT_ZONE,
        "help": "zone of local dates (default: %(default)s)",
    },
    "--rules": {
        "type": _load_rules_file,
        "default": STANDARD_RULES,
        "help": "JSON file with fields of Rules",
    },
    "--rows": {
        "type": int,
        "default": REPORT_SIZE,
        "help": "rows to show (default: %(default)s)",
    },
    "--cap": {
        "type": int,
        "default": EXTRACT_CAP,
        "help": "rows to keep (default: %(default)s)",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the stages that a stopped run completed",
    },
    "--keep-ids": {
        "action": "store_true",
        "help": "hold each post once, as it was last fetched",
    },
    "--since": {
        "type": _parse_timestamp,
        "help": "earliest fetch time, such as 2025-08-01T00:00:00Z",
    },
    "--before": {
        "type": _parse_timestamp,
        "help": "fetch time at which the next run takes over",
    },
    "--files": _required_option("folder of old stage files"),
    "--store": _required_option("folder of the stored runs"),
    "--run": {"help": "name of a run, such as 20240701T060000Z"},
    "--keywords": _required_option("Parquet table of keyword rules"),
    "--reviews": _required_option(
        "Parquet table of the types that people gave to posts"
    ),
    "--model": _required_option("folder of the model, a new one for each training"),
    "--sheet": _required_option("folder of the export sheet"),
    "--new-only": {
        "action": "store_true",
        "help": "skip the incidents that the sheet holds",
    },
    "--target": _required_option("where the job keeps its result"),
    "--format": {
        "default": "parquet",
        "help": "Spark data source (default: %(default)s)",
    },
    "--option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
    },
    "--in-catalog": {
        "action": "store_true",
        "help": "the target is a table of Spark's catalog",
    },
    "--grain": {
        "choices": GRAINS,
        "default": argparse.SUPPRESS,
        "help": "period of a partition",
    },
    "--source": _required_option("folder in which the stream's files land"),
    "--progress": _required_option("folder in which the stream saves its progress"),
    "--interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "--max-bytes": {"type": int, "help": "most input for one batch"},
    "--lateness": {
        "help": "for hourly: ignore posts that are this late, such as '60 days'"
    },
    "--data": _required_option(
        "data folder, with one Parquet file or folder per table"
    ),
    "--out": {"help": "store the whole result here"},
    "job": {"choices": STREAMS},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name that `list` shows",
    },
}

COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def _register_command(usage: str) -> Callable[[Command], Command]:
    name, *options = usage.split()

    def register(command: Command) -> Command:
        COMMANDS[name] = command, options
        return command

    return register


def _get_stage_path(args: Args, stage: str) -> str:
    return f"{args.base_dir}/{stage}"


def _get_grain_args(args: Args) -> list[str]:
    return [args.grain] if "grain" in args else []


def _read_curated(spark: SparkSession, args: Args) -> DataFrame:
    return Stage(spark, _get_stage_path(args, CURATED.name)).read(CURATED)


def _read_raw(spark: SparkSession, args: Args) -> DataFrame:
    return Stage(spark, _get_stage_path(args, RAW.name)).read(RAW)


@_register_command(
    "run --landing --profiles --layout --base-dir --zone --rules --rows --resume --keep-ids"
)
def _run(spark: SparkSession, args: Args) -> None:
    """Ingest, normalise, curate and report."""
    paths = args.landing, args.profiles, args.base_dir
    run = Run(*paths, args.zone, args.rows, args.layout, args.rules, args.keep_ids)
    run.execute(spark, args.resume).report.orderBy("n").show(args.rows, truncate=False)


@_register_command(
    "cycle --landing --profiles --layout --base-dir --zone --rules --since --before "
    "--store --run --target --sheet --grain"
)
def _cycle(spark: SparkSession, args: Args) -> None:
    """Execute and publish the run named by --run, then update the merged table and the sheet."""
    paths = args.landing, args.profiles, args.base_dir
    run = Run(*paths, args.zone, layout=args.layout, rules=args.rules)
    cycle = Cycle(run, args.store, args.target, args.sheet, *_get_grain_args(args))
    cycle.execute(spark, args.run, (args.since, args.before)).orderBy(
        desc("fecha")
    ).show()


@_register_command("ingest --landing --profiles --layout --base-dir --zone")
def _ingest(spark: SparkSession, args: Args) -> None:
    """Ingest landed API responses into the raw stage."""
    output_paths = _get_stage_path(args, RAW.name), _get_stage_path(args, "quarantine")
    ingest_stage(
        spark, args.landing, args.profiles, *output_paths, args.zone, args.layout
    )


@_register_command("normalise --base-dir --zone --rules --keep-ids")
def _normalise(spark: SparkSession, args: Args) -> None:
    """Build the normalised stage from the raw stage."""
    stage_paths = _get_stage_path(args, RAW.name), _get_stage_path(
        args, NORMALISED.name
    )
    normalise_stage(spark, *stage_paths, args.zone, args.rules, args.keep_ids)


@_register_command("curate --base-dir --keep-ids")
def _curate(spark: SparkSession, args: Args) -> None:
    """Build the curated stage from the normalised stage."""
    curate_stage(
        spark,
        _get_stage_path(args, NORMALISED.name),
        _get_stage_path(args, CURATED.name),
        args.keep_ids,
    )


@_register_command("curate-files --files --target")
def _curate_files(spark: SparkSession, args: Args) -> None:
    """Curate legacy CSV or Excel stage files with mixed schemas into one table."""
    files_df = checkpoint(read_stage_files(spark, args.files))
    write_curated_files(files_df, f"{args.target}/curated", f"{args.target}/decisions")


@_register_command("report --base-dir --rows")
def _report(spark: SparkSession, args: Args) -> None:
    """Show the latest curated incidents."""
    report_stage(spark, _get_stage_path(args, CURATED.name), args.rows).show(
        args.rows, truncate=False
    )


@_register_command("extract --base-dir --target --cap")
def _extract(spark: SparkSession, args: Args) -> None:
    """Write the latest normalised rows, capped to fit in a spreadsheet."""
    normalised = Stage(spark, _get_stage_path(args, NORMALISED.name)).read(NORMALISED)
    write_extract(normalised, args.target, args.cap)


@_register_command("facts --base-dir --target --zone --rules")
def _facts(spark: SparkSession, args: Args) -> None:
    """Build the fact table from the raw stage."""
    write_facts(_read_raw(spark, args), args.target, args.zone, args.rules)


@_register_command("screen --base-dir --target")
def _screen(spark: SparkSession, args: Args) -> None:
    """Split the raw stage into valid and quarantined rows."""
    quarantine_posts(_read_raw(spark, args), args.target)


@_register_command("learn-types --base-dir --reviews --model")
def _learn_types(spark: SparkSession, args: Args) -> None:
    """Train the incident type classifier on manually labelled posts from the raw stage."""
    train_type_classifier(
        _read_raw(spark, args), spark.read.parquet(args.reviews), args.model
    )


@_register_command("label --base-dir --model --target")
def _label(spark: SparkSession, args: Args) -> None:
    """Predict the incident type of each row in the raw stage with a trained model."""
    Stage(spark, args.target).write(predict_types(_read_raw(spark, args), args.model))


@_register_command("archive --base-dir --target")
def _archive(spark: SparkSession, args: Args) -> None:
    """Upsert the raw stage into the post archive."""
    PostArchive(spark, args.target).upsert(
        _read_raw(spark, args), without_id=_get_stage_path(args, "without_id")
    )


@_register_command("refresh-days --base-dir --target --zone --rules")
def _refresh_days(spark: SparkSession, args: Args) -> None:
    """Add the raw stage's incidents to the date-partitioned table."""
    DailyTable(spark, args.target, args.zone, args.rules).refresh(
        _read_raw(spark, args)
    )


@_register_command("publish --base-dir --store --run")
def _publish(spark: SparkSession, args: Args) -> None:
    """Publish the curated stage as a run, named with the current UTC timestamp by default."""
    run_id = args.run or time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
    RunStore(spark, args.store).publish(_read_curated(spark, args), run_id)


@_register_command("withdraw --store --run")
def _withdraw(spark: SparkSession, args: Args) -> None:
    """Remove a bad run from the store; the next merge-runs repairs the merged table."""
    RunStore(spark, args.store).withdraw(args.run)


@_register_command("reclassify --store --keywords --target")
def _reclassify(spark: SparkSession, args: Args) -> None:
    """Reclassify all stored runs using a table of keyword rules and write them to a new store."""
    reclassify(
        RunStore(spark, args.store).read(),
        spark.read.parquet(args.keywords),
        args.target,
    )


@_register_command("export-sheet --base-dir --sheet --new-only")
def _export_sheet(spark: SparkSession, args: Args) -> None:
    """Append the curated stage to the export sheet."""
    append = append_new_incidents if args.new_only else Sheet.append
    append(Sheet(spark, args.sheet), _read_curated(spark, args))


@_register_command("import-sheet --sheet --target")
def _import_sheet(spark: SparkSession, args: Args) -> None:
    """Read the export sheet back into a typed table."""
    import_sheet(Sheet(spark, args.sheet), args.target)


@_register_command("export-run --store --run --target --format --option --in-catalog")
def _export_run(spark: SparkSession, args: Args) -> None:
    """Append a stored run, by default the latest, to a warehouse table."""
    warehouse = Warehouse(args.target, args.format, dict(args.option), args.in_catalog)
    append_run(RunStore(spark, args.store), warehouse, args.run)


@_register_command("merge-runs --store --target --grain")
def _merge_runs(spark: SparkSession, args: Args) -> None:
    """Incrementally merge stored runs into a table with one row per incident."""
    merge_runs(
        RunStore(spark, args.store),
        merged_table(spark, args.target, *_get_grain_args(args)),
    )


@_register_command(
    "stream job --source --format --progress --target --interval --max-bytes "
    "--profiles --zone --rules --grain --lateness"
)
def _stream(spark: SparkSession, args: Args) -> None:
    """Run a streaming job on the files that have landed since it last ran."""
    job_class = STREAMS[args.job]
    settings = {
        field.name: vars(args)[field.name]
        for field in fields(job_class)
        if field.name in args
    }
    source = FileStreamSource(
        args.source, args.progress, args.format, args.interval, args.max_bytes
    )
    job_class(spark, **settings).start(source).awaitTermination()


@_register_command("query query --data --out --rows")
def _query(spark: SparkSession, args: Args) -> None:
    """Run a named query on a data folder."""
    result = QUERIES[args.query](spark, args.data)
    if args.out:
        result = Stage(spark, args.out).write(result)
    result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sirenlog", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (command, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.add_parser("list", help="Name the queries and say what each returns.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, and return the exit code: 0 for success and 1 for a failed job."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sirenlog").setLevel(logging.INFO)
    command, _ = COMMANDS[args.command]
    try:
        command(spark or start_session(f"sirenlog {args.command}"), args)
    except SirenlogError as error:
        print(f"sirenlog: {error}", file=sys.stderr)
        return 1
    return 0
