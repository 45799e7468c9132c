"""The command line: run a batch job or a stream against a warehouse."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from liftgate.plans import deliveries, increments, ingest, models, readout
from liftgate.policy import DEFAULT_POLICY, Policy
from liftgate.session import build_session
from liftgate.sources.paths import exists
from liftgate.sources.readers import InputError, read_source
from liftgate.sources.warehouse import Warehouse
from liftgate.streaming import ingest as stream_ingest
from liftgate.streaming import monitors, outcomes
from liftgate.streaming.runner import Pace, StreamJob

# Maps each command to its job function and the parameters that follow warehouse and source.
COMMANDS: dict[str, tuple[Callable, tuple[str, ...]]] = {
    "export": (ingest.extract_and_export, ()),
    "load": (ingest.load_raw_table, ()),
    "load-deliveries": (deliveries.load_deliveries, ()),
    "store-users": (ingest.store_users, ("table", "format")),
    "ingest-uploads": (ingest.ingest_uploads, ()),
    "repair": (ingest.repair_users, ()),
    "build-models": (models.build_models, ("policy", "population", "exclusions")),
    "readout": (readout.run_experiment_readout, ("policy",)),
    "segments": (readout.run_segment_readout, ("policy",)),
    "publish": (readout.publish_readout, ("policy", "population", "exclusions")),
    "assign-followups": (readout.assign_followups, ("exclusions", "policy", "seed")),
    "history": (readout.backfill_history, ("revisions", "exclusions", "policy")),
    "trial": (readout.run_single_trial, ("policy",)),
    "reported-results": (readout.run_reported_results, ("policy",)),
    "reported-segments": (readout.run_reported_segments, ("policy",)),
    "count-loads": (increments.count_new_loads, ()),
    "revise": (increments.revise_users, ("revisions",)),
    "refresh": (increments.refresh_readout, ("revisions", "policy")),
    "stream-users": (stream_ingest.stage_arriving_users, ("pace",)),
    "stream-events": (stream_ingest.ingest_events, ("pace",)),
    "stream-revisions": (stream_ingest.track_revisions, ("pace",)),
    "stream-attribution": (outcomes.attribute_arriving_conversions, ("pace",)),
    "monitor-lift": (monitors.monitor_lift, ("policy", "pace")),
    "monitor-balance": (monitors.monitor_balance, ("policy", "pace")),
    "monitor-split": (monitors.monitor_split, ("registry", "policy", "pace")),
    "monitor-guardrail": (outcomes.monitor_guardrail, ("users", "policy", "pace")),
}

# Options for additional input tables, mapped to their schema names.
_TABLE_OPTIONS = {
    "revisions": "user_revisions",
    "exclusions": "user_exclusions",
    "registry": "experiments",
    "users": "experiment_users",
}

# Scalar options, mapped to their help text.
_VALUE_OPTIONS = {
    "table": "the name of the table in the raw namespace",
    "format": "the file format to store, such as parquet or orc",
    "seed": "the same seed gives the same assignment",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    job, parameters = COMMANDS[args.command]
    warehouse = Warehouse(build_session(args.master), args.warehouse, args.prefix)
    try:
        if not exists(warehouse.spark, args.source):
            warehouse.attach()
        job_kwargs = {
            name: _resolve_argument(name, args, warehouse) for name in parameters
        }
        output = job(warehouse, args.source, **job_kwargs)
    except (InputError, AnalysisException) as error:
        print(f"liftgate {args.command}: {error}", file=sys.stderr)
        return 1
    if isinstance(output, StreamJob):
        output = output.result()
    elif isinstance(output, ingest.ValidatedOutput):
        print(f"Rows set aside in quarantine: {output.quarantined.count()}")
        output = output.kept
    output.show(args.show, truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="liftgate", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, parameters) in COMMANDS.items():
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "source", help="Parquet files, or for a batch job a table or view"
        )
        subparser.add_argument(
            "warehouse", help="the folder that holds the output tables"
        )
        subparser.add_argument(
            "--prefix", default="", help="goes in front of catalog namespaces"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless run by spark-submit"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for table in _TABLE_OPTIONS.keys() & parameters:
            is_required = inspect.signature(job).parameters[table].default is not None
            subparser.add_argument(
                f"--{table}",
                required=is_required,
                help=f"path of {_TABLE_OPTIONS[table]}",
            )
        for option in _VALUE_OPTIONS.keys() & parameters:
            job_default = inspect.signature(job).parameters[option].default
            subparser.add_argument(
                f"--{option}",
                type=type(job_default),
                default=job_default,
                help=_VALUE_OPTIONS[option],
            )
        if "population" in parameters:
            subparser.add_argument(
                "--population", help="path of the users' variants and eligibility"
            )
        if "pace" in parameters:
            subparser.add_argument(
                "--interval", help="keep running, with a batch this often"
            )
        if "policy" in parameters:
            for setting, default in DEFAULT_POLICY.settings().items():
                flag = "--" + setting.replace("_", "-")
                subparser.add_argument(
                    flag, type=float, default=default, metavar=str(default)
                )
    return parser


def _resolve_argument(
    name: str, args: argparse.Namespace, warehouse: Warehouse
) -> Policy | Pace | DataFrame | str | int | None:
    if name in _VALUE_OPTIONS:
        return vars(args)[name]
    if name == "policy":
        return Policy(
            **{setting: vars(args)[setting] for setting in DEFAULT_POLICY.settings()}
        )
    if name == "pace":
        return Pace(args.interval)
    if (path := vars(args)[name]) is None:
        return None
    if name == "population":
        return warehouse.spark.read.parquet(path)
    return read_source(warehouse.spark, path, _TABLE_OPTIONS[name])
