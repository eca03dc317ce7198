"""Load feed files into a table. Each file is checksum-verified and loaded atomically and idempotently."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewarden.functions.expressions import (
    fails,
    first_matching_name,
    aliased_columns,
)
from scorewarden.operators.feeds import (
    parse_data_lines,
    compute_file_digests,
    typed_rows,
)
from scorewarden.operators.joins import lookup_join
from scorewarden.session import materialize
from scorewarden.sources.files import (
    read_listed_files,
    list_files,
    many_files_per_task,
    number_lines,
)
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table


def feed_tables(out: Location) -> tuple[Table, Table]:
    """Return the table of loaded rows and the ledger that tracks each file's ``status`` and ``digest``."""
    return Table(out / "feed_rows", keys=["file_id"]), Table(
        out / "feed_ledger", keys=["file_id"]
    )


def read_verified(manifest: DataFrame, folder: Location) -> tuple[DataFrame, DataFrame]:
    """Read the listed files once. Return each file's ``digest`` and error ``status``, and the valid files' lines.

    The digest is computed from the same lines that are returned. The status is ``missing`` for no content,
    ``ambiguous`` for a duplicate id, ``changed`` if modified during the read, or ``mismatch`` for a wrong checksum.
    """

    def get_file_versions(listing: DataFrame, alias: str) -> DataFrame:
        return listing.groupBy("file_id").agg(
            *aliased_columns(**{alias: "struct(count(*) AS n_files, max(version))"})
        )

    error_conditions = {
        "missing": "digest IS NULL",
        "ambiguous": "before.n_files > 1",
        "changed": fails("before = after"),
        "mismatch": "digest != expected_sha256",
    }
    with many_files_per_task(folder.spark):
        existing_files = materialize(
            list_files(folder).join(manifest, "file_id", "left_semi")
        )
        lines = number_lines(read_listed_files(existing_files)).drop("file_path")
        files = manifest
        for metadata in (
            compute_file_digests(lines),
            get_file_versions(existing_files, "before"),
            get_file_versions(list_files(folder), "after"),
        ):
            files = files.join(metadata, "file_id", "left")
        files = materialize(
            files.select(
                "file_id",
                "digest",
                *aliased_columns(status=first_matching_name(error_conditions)),
            )
        )
    return files, lookup_join(
        lines,
        files.filter("status IS NULL").select("file_id"),
        ["file_id"],
        "left_semi",
    )


def load_files(manifest: DataFrame, folder: Location, out: Location) -> None:
    """Load each pending file in the manifest, or record why it was rejected. Loaded files aren't read again."""
    target, ledger = feed_tables(out)
    pending = (
        manifest.join(ledger.read().filter("status = 'loaded'"), "file_id", "left_anti")
        if ledger.exists()
        else manifest
    )
    files, lines = read_verified(pending, folder)
    rows = materialize(
        typed_rows(parse_data_lines(lines), "file_id", "line_no", "malformed")
    )
    status = "coalesce(status, IF(has_malformed, 'unreadable', 'loaded'))"
    files = files.join(
        rows.groupBy("file_id").agg(*aliased_columns(has_malformed="any(malformed)")),
        "file_id",
        "left",
    )
    files = files.select("file_id", "digest", *aliased_columns(status=status))
    target.upsert(
        lookup_join(
            rows.drop("malformed"),
            files.filter("status = 'loaded'").drop("status"),
            ["file_id"],
        )
    )
    # A crash just before this write is safe: the next load overwrites the rows of the same files.
    ledger.upsert(files)
