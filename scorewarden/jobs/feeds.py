"""Jobs that parse, validate, fingerprint and load delimited files from external feeds."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from scorewarden.config import DEFAULTS, Parameters, fingerprint
from scorewarden.functions.expressions import (
    fails,
    all_finite,
    first_matching_name,
    aliased_columns,
    safe_divide,
    text,
)
from scorewarden.jobs.catalogue import checked_job, job, require_no_violations
from scorewarden.operators.feeds import (
    check_files,
    parse_data_lines,
    with_file_stats,
    typed_rows,
)
from scorewarden.plans.feed_load import feed_tables, load_files
from scorewarden.plans.raw_validation import validate_files
from scorewarden.plans.workflow import MANIFEST_VERSION
from scorewarden.session import create_local_df
from scorewarden.sources.files import write_files_from_lines
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table

LOAD_PASSES = 2


@job
def read_feed_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse data lines into the canonical schema, setting unparseable values to null and flagging malformed lines."""
    parsed_df = typed_rows(
        parse_data_lines(InputReader(spark, data_dir).table("feed_lines")),
        "file_id",
        "line_no",
        "malformed",
    )
    return (
        Table(Location.for_output(spark, output) / "typed_rows")
        .replace(parsed_df)
        .read()
    )


@job
def feed_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file, including its column set, against the labelled or inference data contract."""
    return check_files(InputReader(spark, data_dir).table("feed_lines"))


@job
def verified_feed_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the listed files and load those that match their expected checksum.

    A second pass picks up files that were being modified during the first and skips all others.
    """
    output_dir = Location.for_output(spark, output)
    files_df, staging_dir = _stage_files(InputReader(spark, data_dir), output_dir)
    for _ in range(LOAD_PASSES):
        load_files(files_df, staging_dir, output_dir)
    target_table, ledger_table = feed_tables(output_dir)
    load_stats_df = (
        target_table.read()
        .groupBy("file_id")
        .agg(*aliased_columns(n_loaded="count(*)", total_amount="sum(amount)"))
    )
    return (
        ledger_table.read()
        .select("file_id", "status")
        .join(load_stats_df, "file_id", "left")
        .fillna(0, ["n_loaded"])
    )


def all_files_passed(findings: DataFrame, params: Parameters) -> None:
    """Raise an error if any raw file failed validation."""
    require_no_violations(
        findings.filter("size(failed_checks) > 0"), "raw files have failed validation"
    )


@checked_job(all_files_passed)
def validate_raw_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Stage the listed files and validate each as a historical dataset: checksum, columns, values and time slices.

    Every file gets a report, even if it is missing, is unreadable or has an invalid header.
    """
    output_dir = Location.for_output(spark, output)
    return validate_files(
        *_stage_files(InputReader(spark, data_dir), output_dir),
        params.split,
        output_dir,
    )


@job
def run_manifest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Write a manifest of each raw dataset's source, checksum and counts, recomputed if not fully declared."""
    inputs = InputReader(spark, data_dir)
    files_df = with_file_stats(inputs.table("feed_files"), inputs.table("feed_lines"))
    has_declared_stats = all_finite("declared_rows", "declared_fraud", "declared_rate")
    manifests_df = files_df.select(
        "file_id",
        *aliased_columns(
            schema_version=str(MANIFEST_VERSION),
            source_name="coalesce(source_name, 'unknown')",
            n_rows=f"IF({has_declared_stats}, declared_rows, counted_rows)",
            n_fraud=f"IF({has_declared_stats}, declared_fraud, counted_fraud)",
            fraud_rate=f"IF({has_declared_stats}, declared_rate, bround({safe_divide('counted_fraud', 'counted_rows')}, 6))",
            counted=f"NOT {has_declared_stats}",
            data_fingerprint="digest",
            parameter_fingerprint=text(fingerprint(params)),
        ),
    )
    return (
        Table(Location.for_output(spark, output) / "manifests", "json")
        .replace(manifests_df)
        .read()
    )


def _check_required_datasets(verdicts: DataFrame, params: Parameters) -> None:
    if required_ids := params.feeds.required_files:
        required_df = create_local_df(
            verdicts.sparkSession,
            [(file_id,) for file_id in required_ids],
            "file_id bigint",
        )
        verdicts = required_df.join(verdicts, "file_id", "left").fillna(
            {"verdict": "missing", "admitted": False}
        )
    require_no_violations(
        verdicts.filter("NOT admitted"), "required datasets are not admitted"
    )


@checked_job(_check_required_datasets)
def dataset_identity_gate(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Accept a raw dataset only if it declares the trusted source and matches its declared counts and checksum."""
    inputs = InputReader(spark, data_dir)
    rejection_conditions = {
        "missing": "digest IS NULL",
        "no_provenance": "source_name IS NULL",
        "wrong_source": f"source_name != {text(params.feeds.trusted_source)}",
        "wrong_counts": fails(
            "declared_rows = counted_rows AND declared_fraud = counted_fraud"
        ),
        "wrong_fingerprint": fails("expected_sha256 = digest"),
    }
    files_df = with_file_stats(inputs.table("feed_files"), inputs.table("feed_lines"))
    return files_df.select(
        "file_id",
        *aliased_columns(
            verdict=first_matching_name(rejection_conditions, "accepted"),
            admitted="verdict = 'accepted'",
        ),
    )


def _stage_files(
    inputs: InputReader, output_dir: Location
) -> tuple[DataFrame, Location]:
    """Write the listed files to a new staging directory and return the file listing and the directory."""
    files_df = inputs.table("feed_files")
    staging_dir = output_dir / f"files/{uuid.uuid4().hex}"
    write_files_from_lines(
        inputs.table("feed_lines").join(files_df, "file_id", "left_semi"), staging_dir
    )
    return files_df, staging_dir
