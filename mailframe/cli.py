"""Load email archives into a warehouse and analyse them."""

from __future__ import annotations

import argparse
import dataclasses
import functools
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from mailframe import loading, plans
from mailframe.plans import reports
from mailframe.session import build_session
from mailframe.sources import archive
from mailframe.sources.csv_exports import read_messages
from mailframe.sources.snapshots import Snapshot
from mailframe.streaming import ingest


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("mailframe").setLevel(logging.INFO)
    arguments.command(SparkSession.getActiveSession() or build_session(), arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for the load, maintenance and query commands, with a `run` subcommand per job in `plans`."""
    parser = argparse.ArgumentParser(prog="mailframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    load_parser = _add_loading_command(
        subparsers, "load", "replace a warehouse with the mail in CSV exports", _load
    )
    load_parser.add_argument(
        "--chunk-rows",
        type=int,
        help="commit after this many rows, and resume an interrupted load",
    )
    _add_loading_command(
        subparsers, "merge", "add the mail in CSV exports to a warehouse", _merge
    )

    add_keys_parser = subparsers.add_parser(
        "add-keys",
        help="add key tables, so that small merges need not scan a warehouse",
    )
    add_keys_parser.add_argument("warehouse", help="the warehouse folder")
    add_keys_parser.set_defaults(command=_add_keys)

    catch_up_parser = subparsers.add_parser(
        "catch-up",
        help="load the rows that a stopped load stream has set aside as late",
    )
    catch_up_parser.add_argument("warehouse", help="the warehouse folder")
    catch_up_parser.set_defaults(command=_catch_up)

    compact_parser = subparsers.add_parser(
        "compact", help="merge a folder's small files, and list unused subfolders"
    )
    compact_parser.add_argument(
        "folder", help="a warehouse, or the output folder of a stream"
    )
    compact_parser.add_argument(
        "--recent",
        action="store_true",
        help="merge only the small loads that piled up last",
    )
    compact_parser.set_defaults(command=_compact)

    sql_parser = _add_query_command(
        subparsers, "sql", "run a query over the four tables and emails_flat", _run_sql
    )
    sql_parser.add_argument(
        "statement", help="a Spark SQL query, with :name for parameters"
    )
    sql_parser.add_argument(
        "--param",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=VALUE",
    )

    job_subparsers = subparsers.add_parser(
        "run", help="run a ready-made job"
    ).add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(plans.all_jobs().items()):
        job_parser = _add_query_command(
            job_subparsers,
            name,
            inspect.getdoc(job).splitlines()[0],
            functools.partial(_run_job, job),
        )
        for option, (option_type, default) in _options(job).items():
            flag = f"--{option.replace('_', '-')}"
            if option == "output_dir":
                # Required because the job's default is scratch space, which is deleted when the command exits.
                job_parser.add_argument(
                    flag, required=True, help="where the job stores its results"
                )
            else:
                job_parser.add_argument(
                    flag, type=option_type, default=default, help="default: %(default)s"
                )
    return parser


def _add_loading_command(
    subparsers, name: str, summary: str, handler: Callable
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.add_argument(
        "exports",
        help="a CSV file, folder or glob; the second column holds the messages",
    )
    parser.add_argument("warehouse", help="the warehouse folder")
    parser.add_argument(
        "--no-header",
        dest="header",
        action="store_false",
        help="the files have no header row",
    )
    parser.add_argument(
        "--sep", help="the delimiter; by default it is detected for each file"
    )
    parser.set_defaults(command=handler)
    return parser


def _add_query_command(
    subparsers, name: str, summary: str, handler: Callable
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(
        name, help=summary.replace("%", "%%"), description=summary, allow_abbrev=False
    )
    parser.add_argument("data_dir", help="the warehouse, or another folder of tables")
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new folder as Parquet",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=30,
        metavar="ROWS",
        help="rows to print otherwise (default: 30)",
    )
    parser.set_defaults(command=handler)
    return parser


def _options(job: Callable) -> dict[str, tuple[Callable, object]]:
    """Return (parser, default) for each optional job parameter that can be set from the command line."""
    parsers = {str: str, int: int, float: float, bool: _parse_bool}
    hints = typing.get_type_hints(job)
    return {
        name: (parsers[param_type], parameter.default)
        for name, parameter in inspect.signature(job).parameters.items()
        for param_type in parsers
        if parameter.default is not parameter.empty
        and hints[name] in (param_type, param_type | None)
    }


def _parse_bool(text: str) -> bool:
    if text not in ("true", "false"):
        raise argparse.ArgumentTypeError("expected true or false")
    return text == "true"


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.chunk_rows is None:
        report = loading.load_archive(
            spark,
            arguments.exports,
            arguments.warehouse,
            arguments.header,
            arguments.sep,
        )
    else:
        report = loading.load_in_chunks(
            _read_exports(spark, arguments), arguments.warehouse, arguments.chunk_rows
        )
    print(json.dumps(dataclasses.asdict(report)))


def _merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    print(
        json.dumps(
            dataclasses.asdict(
                loading.merge_batch(
                    _read_exports(spark, arguments), arguments.warehouse
                )
            )
        )
    )


def _add_keys(spark: SparkSession, arguments: argparse.Namespace) -> None:
    loading.add_key_tables(spark, arguments.warehouse)


def _catch_up(spark: SparkSession, arguments: argparse.Namespace) -> None:
    print(json.dumps(dataclasses.asdict(ingest.catch_up(spark, arguments.warehouse))))


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.recent:
        unused_folders = archive.compact_small_loads(
            Snapshot.latest(spark, arguments.folder)
        ).unused_folders()
    else:
        unused_folders = archive.compact(spark, arguments.folder)
    print(*unused_folders, sep="\n")


def _read_exports(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return read_messages(spark, arguments.exports, arguments.header, arguments.sep)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _output_result(
        reports.run_sql(
            spark, arguments.data_dir, arguments.statement, dict(arguments.param)
        ),
        arguments,
    )


def _run_job(
    job: Callable[..., DataFrame], spark: SparkSession, arguments: argparse.Namespace
) -> None:
    _output_result(
        job(
            spark,
            arguments.data_dir,
            **{name: getattr(arguments, name) for name in _options(job)},
        ),
        arguments,
    )


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.show, truncate=120)
