"""Command-line interface: `python -m askledger JOB --input FOLDER --output FOLDER`."""

import argparse
import getpass
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from askledger import streaming
from askledger.plans import (
    collection,
    intake,
    knowledge,
    loading,
    prediction,
    quality,
    review,
)
from askledger.session import build_session
from askledger.sources.database import Connection
from askledger.sources.outputs import write_parquet

JOB_MODULES = (
    intake,
    review,
    loading,
    quality,
    collection,
    knowledge,
    prediction,
    streaming,
)
JOBS = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("askledger").setLevel(logging.INFO)

    options = {name: _parse_option_value(text) for name, text in args.option}
    if args.output:
        options["output_dir"] = args.output
    if args.jdbc_url:
        options["connection"] = _build_connection(args.jdbc_url, args.jdbc_user)

    spark = build_session(args.master, dict(args.conf))
    result = JOBS[args.job](spark, args.input or dict(args.table), **options)
    if args.save:
        write_parquet(result, args.save, overwrite=False)
        result = spark.read.parquet(args.save)
    result.show(args.show)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="askledger")
    parser.set_defaults(output=None, jdbc_url=None)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        _add_arguments(
            subparsers.add_parser(name, help=doc.split("\n")[0], description=doc), job
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    kv_kwargs = {"action": "append", "type": _parse_key_value, "default": []}
    input_group = parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--input", metavar="FOLDER", help="folder that holds the input tables"
    )
    input_group.add_argument(
        "--table", metavar="NAME=PATH", help="one input table", **kv_kwargs
    )

    parameters = inspect.signature(job).parameters
    if "output_dir" in parameters:
        parser.add_argument(
            "--output", metavar="FOLDER", help="folder for tables and reports"
        )
    if "connection" in parameters:
        parser.add_argument("--jdbc-url", help="the database to load into")
        parser.add_argument(
            "--jdbc-user", help="its user, whose password is then asked for"
        )

    parser.add_argument(
        "--option", metavar="NAME=VALUE", help="a parameter of the job", **kv_kwargs
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="new folder for the result, as Parquet"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )
    parser.add_argument("--master", help="Spark master, such as local[8]")
    parser.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **kv_kwargs
    )


def _build_connection(url: str, user: str | None) -> Connection:
    auth = (
        {"user": user, "password": getpass.getpass(f"Password for {user}: ")}
        if user
        else {}
    )
    return Connection(url, auth)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_option_value(text: str) -> object:
    try:
        return json.loads(text.lower())
    except json.JSONDecodeError:
        return text
