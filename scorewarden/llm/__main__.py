"""CLI for the corpus operators: ``python -m scorewarden.llm <job> --data <folder> --output <folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from scorewarden.llm import queries
from scorewarden.session import build_session

JOBS = (
    queries.identify_languages,
    queries.find_near_duplicates,
    queries.scan_licenses,
    queries.select_by_quality,
    queries.search_exactly,
    queries.format_conversations,
    queries.search_approximately,
    queries.plan_source_mix,
    queries.encode_and_decode,
    queries.score_likelihood,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="scorewarden.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.add_argument(
            "--master", help="Spark master, if the environment names none"
        )
    args = parser.parse_args(argv)
    args.job(build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
