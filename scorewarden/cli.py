"""Command-line interface: ``python -m scorewarden <job> --data <folder> --output <folder>``.

The exit code is 0 on success, 1 when data or evidence fails validation, and 2 for invalid arguments.
"""

from __future__ import annotations

import argparse
import inspect
import sys
import tomllib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from scorewarden.config import DEFAULTS, Parameters
from scorewarden.errors import ScorewardenError
from scorewarden.jobs import JOBS
from scorewarden.jobs.catalogue import all_passed, has_rows
from scorewarden.jobs.feeds import all_files_passed
from scorewarden.jobs.streams import STREAMS
from scorewarden.jobs.workflows import board_from_files, open_workflow
from scorewarden.models.candidates import fitter_for
from scorewarden.operators.audits import audit_all
from scorewarden.plans.raw_validation import validate_folder
from scorewarden.session import build_session
from scorewarden.sources.archive import read_run_folder
from scorewarden.sources.files import history_from_lines, read_lines
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table

_COMMON_JOB_ARGS = ("spark", "data_dir", "output", "params")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _parser()
    args = parser.parse_args(argv)
    try:
        params = load_parameters(args.params, args.set)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    try:
        args.action(build_session(args.master), args, params)
    except ScorewardenError as error:
        print(f"{args.command} failed: {error}", file=sys.stderr)
        return 1
    return 0


def load_parameters(config_path: str | None, overrides: Sequence[str]) -> Parameters:
    """Load the defaults, then apply a TOML file and inline TOML overrides such as ``costs.false_negative=10``."""
    params = DEFAULTS
    for toml_text in (
        Path(config_path).read_text(encoding="utf-8") if config_path else "",
        *overrides,
    ):
        params = params.updated(**tomllib.loads(toml_text))
    for candidate in params.training.candidates:
        fitter_for(candidate)
    return params


def _run_job(spark: SparkSession, args: argparse.Namespace, params: Parameters) -> None:
    run, check_result = JOBS[args.command]
    options = vars(args) | {"params": params}
    result = run(
        spark,
        args.data,
        **{name: options[name] for name in list(inspect.signature(run).parameters)[2:]},
    )
    if args.output:
        result = (
            Table(Location(spark, args.output) / f"results/{args.command}")
            .replace(result)
            .read()
        )
    result.orderBy(*result.columns[:2]).show(args.show, truncate=False)
    if check_result:
        check_result(result, params)


def _run_stage(
    spark: SparkSession, args: argparse.Namespace, params: Parameters
) -> None:
    open_workflow(
        InputReader(spark, args.data), Location(spark, args.output), params, args.frozen
    ).run_stage(args.name)


def _run_stream(
    spark: SparkSession, args: argparse.Namespace, params: Parameters
) -> None:
    inbox = Location(spark, args.inbox)
    output_dir = Location(spark, args.output)
    STREAMS[args.name](InputReader(spark, args.data), inbox, output_dir, params).run(
        args.every
    )


def _import_history(
    spark: SparkSession, args: argparse.Namespace, params: Parameters
) -> None:
    history_df = history_from_lines(read_lines(Location(spark, args.files)))
    history_df.write.parquet(InputReader(spark, args.data).location("transactions").uri)


def _validate_files(
    spark: SparkSession, args: argparse.Namespace, params: Parameters
) -> None:
    report_df = validate_folder(
        Location(spark, args.files),
        args.sha256,
        params.split,
        Location(spark, args.output),
    )
    report_df.orderBy("file_id").show(truncate=False)
    all_files_passed(report_df, params)


def _publish_dashboard(
    spark: SparkSession, args: argparse.Namespace, params: Parameters
) -> None:
    dashboard_df = board_from_files(
        spark, args.files, args.provenance, args.output, params
    )
    dashboard_df.orderBy("batch").show(truncate=False, vertical=True)
    has_rows(dashboard_df, params)


def _audit_run(
    spark: SparkSession, args: argparse.Namespace, params: Parameters
) -> None:
    report_df = audit_all(read_run_folder(Location(spark, args.folder)))
    report_df.show(truncate=False)
    all_passed(report_df, params)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scorewarden", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, summary: str, action: object, reads_tables: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.set_defaults(action=action)
        subparser.add_argument("--params", help="TOML file of parameters")
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="SECTION.KEY=VALUE",
            help="one parameter",
        )
        subparser.add_argument(
            "--master", help="Spark master, if the environment names none"
        )
        if reads_tables:
            subparser.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
        return subparser

    stage_cmd = add_command(
        "stage",
        "Run one workflow stage on the stored outputs of the earlier ones.",
        _run_stage,
    )
    stage_cmd.add_argument("name")
    stage_cmd.add_argument("--output", required=True)
    stage_cmd.add_argument(
        "--frozen",
        action="store_true",
        help="use the registered model instead of a trained one",
    )

    watch_cmd = add_command(
        "watch", "Run a stream on the files that land in an inbox.", _run_stream
    )
    watch_cmd.add_argument("name", choices=STREAMS)
    watch_cmd.add_argument(
        "--inbox", required=True, help="folder with one subfolder per streamed table"
    )
    watch_cmd.add_argument("--output", required=True)
    watch_cmd.add_argument(
        "--every",
        help="interval such as '1 minute'; without it the stream catches up and ends",
    )

    import_cmd = add_command(
        "import-history",
        "Create the history table from comma-separated files.",
        _import_history,
    )
    import_cmd.add_argument(
        "files", help="a file or a folder of files with the canonical header"
    )

    validate_cmd = add_command(
        "validate-files",
        "Validate raw history files where they lie.",
        _validate_files,
        reads_tables=False,
    )
    validate_cmd.add_argument(
        "files", help="a file, or a folder of files that are each a history"
    )
    validate_cmd.add_argument("--sha256", help="the digest that the file must have")
    validate_cmd.add_argument("--output", required=True)

    publish_cmd = add_command(
        "publish-board",
        "Run the workflow from raw files to a board.",
        _publish_dashboard,
        reads_tables=False,
    )
    publish_cmd.add_argument(
        "files", help="a file or a folder of files with the canonical header"
    )
    publish_cmd.add_argument(
        "--provenance",
        help="JSON record with source_name and, if known, n_rows, n_fraud, fraud_rate",
    )
    publish_cmd.add_argument("--output", required=True)

    audit_cmd = add_command(
        "audit-run",
        "Cross-check the evidence of a full run.",
        _audit_run,
        reads_tables=False,
    )
    audit_cmd.add_argument("folder", help="the run's output folder")

    for name, (run, _) in sorted(JOBS.items()):
        job_cmd = add_command(name, inspect.getdoc(run).splitlines()[0], _run_job)
        job_cmd.add_argument(
            "--output", help="folder for the job's outputs and its result"
        )
        job_cmd.add_argument(
            "--show", type=int, default=50, help="number of result rows to print"
        )
        for option in inspect.signature(run).parameters.values():
            if option.name not in _COMMON_JOB_ARGS:
                arg_type = str if option.default is None else type(option.default)
                job_cmd.add_argument(
                    f"--{option.name.replace('_', '-')}",
                    type=arg_type,
                    default=option.default,
                )
    return parser
