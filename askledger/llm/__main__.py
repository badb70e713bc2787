"""Command-line interface: `python -m askledger.llm JOB --input FOLDER --save FOLDER`."""

import argparse
from collections.abc import Sequence

from askledger.llm.queries import JOBS
from askledger.session import build_session
from askledger.sources.outputs import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on the tables in the input folder and save its result as Parquet."""
    parser = argparse.ArgumentParser(prog="askledger.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input", metavar="FOLDER", required=True, help="folder of tables"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", required=True, help="new result folder"
        )
        subparser.add_argument("--master", help="Spark master, such as local[8]")
        subparser.set_defaults(job=job)

    args = parser.parse_args(argv)
    result = args.job(build_session(args.master), args.input)
    write_parquet(result, args.save, overwrite=False)


if __name__ == "__main__":
    main()
