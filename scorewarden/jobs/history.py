"""Jobs that publish and validate the labelled transaction history and split it into time slices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from scorewarden.config import DEFAULTS, Parameters
from scorewarden.errors import DataValidationError
from scorewarden.functions.expressions import double, aliased_columns, safe_divide
from scorewarden.jobs.catalogue import all_passed, checked_job, has_rows, job
from scorewarden.operators.ordering import with_rank
from scorewarden.operators.splitting import with_slice_name
from scorewarden.operators.validation import MAX_FRAUD_RATE
from scorewarden.plans.ingestion import (
    quarantine_and_validate_history,
    validate_history,
    write_slices,
)
from scorewarden.schema import FILE_HEADER, VALUE_COLUMNS
from scorewarden.session import run_concurrently, create_local_df
from scorewarden.sources.files import history_from_lines, read_lines
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table

SOURCE_BYTES_PER_FILE = 64 << 20
# Spark pads part file numbers to five digits; beyond that, filename order would no longer match row order.
MAX_FILES = 100_000


@job
def import_canonical_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the unvalidated history as CSV files sorted by transaction ID, with a provenance record."""
    inputs = InputReader(spark, data_dir)
    output_dir = Location.for_output(spark, output)
    n_files_by_size = inputs.location("transactions").size() // SOURCE_BYTES_PER_FILE
    n_files = min(
        max(spark.sparkContext.defaultParallelism, n_files_by_size), MAX_FILES
    )
    partitioned_df = inputs.table("transactions").repartitionByRange(n_files, "txn_id")
    canonical_df = partitioned_df.sortWithinPartitions("txn_id").select(
        *aliased_columns(**dict(zip(FILE_HEADER, VALUE_COLUMNS)))
    )
    dataset = Table(output_dir / "dataset", "csv").replace(canonical_df)
    counts_df = dataset.read().agg(
        *aliased_columns(n_rows="count(*)", n_fraud="count_if(Class = 1)")
    )
    provenance_df = counts_df.select(
        *aliased_columns(source_name="'transactions'"),
        "*",
        *aliased_columns(fraud_rate=f"bround({safe_divide('n_fraud', 'n_rows')}, 6)"),
    )
    record = provenance_df.collect()[0]
    (output_dir / "provenance.json").write_json(
        record.asDict() | {"folder": f"dataset/{dataset.current().writes[0]}"}
    )
    return create_local_df(spark, [record], provenance_df.schema)


@checked_job(all_passed)
def verify_canonical_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the history, read it back as a downstream consumer would, and reconcile each column with the source."""
    output_dir = Location.for_output(spark, output)
    import_canonical_dataset(spark, data_dir, output_dir.uri)
    published_df = history_from_lines(
        read_lines(output_dir / (output_dir / "provenance.json").read_json()["folder"])
    )

    def compute_fingerprints(df: DataFrame) -> Row:
        """Return the row count and column fingerprints, hashing each value with its row rank to detect reordering."""
        aggregations = aliased_columns(
            n_rows="count(*)",
            **{name: f"bit_xor(xxhash64(rank, {name}))" for name in VALUE_COLUMNS},
        )
        return with_rank(df, [], ["txn_id"]).agg(*aggregations).collect()[0]

    tasks = (
        partial(compute_fingerprints, df)
        for df in (InputReader(spark, data_dir).table("transactions"), published_df)
    )
    source_stats, published_stats = run_concurrently(spark, *tasks)
    rows = [
        (
            name,
            source_stats.n_rows,
            published_stats.n_rows,
            source_stats[name] == published_stats[name],
        )
        for name in VALUE_COLUMNS
    ]
    return create_local_df(
        spark,
        rows,
        "column_name string, n_source bigint, n_published bigint, passed boolean",
    )


@checked_job(all_passed)
def validate_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Report the result of each labelled data contract check on the raw history and its three development slices."""
    inputs = InputReader(spark, data_dir)
    output_dir = Location.for_output(spark, output)
    report = validate_history(
        lambda: inputs.as_stored("transactions"), params.split, output_dir
    )
    overall_status = report["overall_status"]
    rows = [
        (
            name,
            check["name"],
            check["passed"],
            result.get("row_count"),
            result.get("fraud_count"),
            overall_status,
        )
        for name, result in report["datasets"].items()
        for check in result["checks"]
    ]
    schema = "dataset string, check_name string, passed boolean, n_rows bigint, n_fraud bigint, overall_status string"
    return create_local_df(spark, rows, schema)


@checked_job(has_rows)
def ingest_time_slices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Write the valid history as chronological slices, injecting simulated drift into one of them.

    Returns each row's slice and position, plus the columns affected by drift. If validation fails, no slice is written.
    """
    history_df = InputReader(spark, data_dir).table("transactions")
    output_dir = Location.for_output(spark, output)
    try:
        quarantine_and_validate_history(history_df, params.split, output_dir)
    except DataValidationError:
        slices_df = history_df.limit(0).select(
            "*",
            *aliased_columns(slice_name="string(NULL)", row_position="bigint(NULL)"),
        )
    else:
        slices_df = write_slices(history_df, params, output_dir).read()
    return slices_df.select(
        "txn_id",
        "slice_name",
        "row_position",
        "time_s",
        *params.shift.features,
        "amount",
        "is_fraud",
    )


@job
def preview_time_slices(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Return the row count, fraud count and time range of each configured slice, without writing or shuffling payments."""
    aggregations = aliased_columns(
        n_rows="count(*)",
        n_fraud="sum(is_fraud)",
        first_time_s="min(time_s)",
        last_time_s="max(time_s)",
    )
    sliced_df, _ = with_slice_name(InputReader(spark, data_dir).history(), params.split)
    slice_stats_df = sliced_df.groupBy("slice_name").agg(*aggregations)
    in_range = f"fraud_rate > 0 AND fraud_rate <= {double(MAX_FRAUD_RATE)}"
    return slice_stats_df.select(
        "*",
        *aliased_columns(fraud_rate="n_fraud / n_rows", fraud_rate_in_range=in_range),
    )
