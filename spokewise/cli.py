"""Run any job from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from spokewise.catalog import JOBS
from spokewise.rules import Rules
from spokewise.session import build_session
from spokewise.sources.store import TableStore
from spokewise.sources.tables import SourceError
from spokewise.streaming.runner import CATCH_UP, TriggerConfig


def _load_rules(path: str) -> Rules:
    return Rules.from_json(Path(path).read_text())


def _parse_optional_date(text: str) -> date | None:
    return None if text == "none" else date.fromisoformat(text)


# argparse settings for each job parameter type.
_OPTIONS = {
    bool: {"action": "store_true"},
    int: {"type": int, "help": "default: %(default)s"},
    date: {
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "default: %(default)s",
    },
    date | None: {"type": date.fromisoformat, "metavar": "DAY"},
    Sequence[date | None]
    | None: {"type": _parse_optional_date, "nargs": "+", "metavar": "DAY|none"},
    str | None: {"metavar": "FOLDER", "required": True},
    Rules: {
        "type": _load_rules,
        "metavar": "FILE",
        "help": "JSON with the rules that differ",
    },
}


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading session and source."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_job_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    source = subparser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--source", metavar="FOLDER", help="holds <table>.parquet for each table"
    )
    source.add_argument(
        "--warehouse", metavar="FOLDER", help="the output of source_table_load"
    )
    subparser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new folder"
    )
    type_hints = get_type_hints(job)
    for param in _get_job_parameters(job):
        if type_hints[param.name] is TriggerConfig:
            subparser.add_argument(
                "--files-per-batch", type=int, default=CATCH_UP.files_per_batch
            )
            subparser.add_argument(
                "--every", metavar="INTERVAL", help="keep running, e.g. '1 hour'"
            )
        else:
            flag = "--" + param.name.replace("_", "-")
            subparser.add_argument(
                flag, default=param.default, **_OPTIONS[type_hints[param.name]]
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokewise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(run=_run_job)
        _add_job_options(subparser, job)
    subparser = subparsers.add_parser("folders", help=_show_folders.__doc__)
    subparser.add_argument("output_dir")
    subparser.set_defaults(run=_show_folders)
    return parser


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.command]
    if "every" in options:
        options.pace = TriggerConfig(options.files_per_batch, options.every)
    source = options.source or TableStore(spark, options.warehouse).snapshot()
    result = job(
        spark,
        source,
        *(getattr(options, param.name) for param in _get_job_parameters(job)),
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _show_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    """List each table's folders in an output directory, followed by any unused folders."""
    store = TableStore(spark, options.output_dir)
    snapshot = store.snapshot()
    for table_name in snapshot:
        for folder in snapshot.folders(table_name):
            print(table_name, folder, sep="\t")
    for folder in store.unused_folders():
        print("(unused)", folder, sep="\t")


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except SourceError as error:
        raise SystemExit(f"spokewise: {error}") from error
