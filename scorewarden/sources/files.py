"""Read and write directories of CSV files of any size through Spark's file system.

Files are identified by path. ``file_id`` comes from the parent ``file_id=<id>`` partition directory if there is one,
and is otherwise a negative hash of the path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from scorewarden.errors import ContractError
from scorewarden.functions.delimited import is_blank, split_cells, strip_trailing_cr
from scorewarden.functions.expressions import constant, fails, aliased_columns, text
from scorewarden.kernels.contents import iter_file_contents, write_file
from scorewarden.operators.joins import lookup_join
from scorewarden.operators.ordering import with_rank
from scorewarden.operators.validation import conform_history
from scorewarden.schema import FILE_HEADER, VALUE_COLUMNS
from scorewarden.session import materialize, parallelism
from scorewarden.sources.storage import Location

# Number of low bits in an imported row's ID that hold the line number. The higher bits hold the file number.
LINE_BITS = 40
BYTE_ORDER_MARK = text("\ufeff")
# Opening a file takes about as long as parsing this many bytes.
OPEN_COST_BYTES = 16 << 10

_FOLDER_ID = "try_cast(regexp_extract(file_path, '/file_id=([^/]+)/[^/]+$') AS bigint)"
_FILE_ID = f"coalesce({_FOLDER_ID}, -1 - shiftrightunsigned(xxhash64(file_path), 1))"


@contextmanager
def many_files_per_task(spark: SparkSession) -> Iterator[None]:
    """Pack small files into fewer tasks for listings and scans started in this context. Explicit settings take precedence.

    By default, Spark lists each path in its own task and assumes an open cost of 4 MB per file. Downstream steps
    inherit those nearly empty tasks, and each one adds reporting overhead on the driver.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism(spark),
        "spark.sql.files.openCostInBytes": OPEN_COST_BYTES,
    }
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def write_files_from_lines(lines_df: DataFrame, output_dir: Location) -> None:
    """Reconstruct files byte for byte from their lines and write them to a new directory."""
    # Set the partition count explicitly, because data size doesn't reflect the overhead of writing many small files.
    partitioned_df = lines_df.repartition(parallelism(lines_df.sparkSession), "file_id")
    sorted_df = partitioned_df.sortWithinPartitions("file_id", "line_no").select(
        "file_id", "line_text"
    )
    if output_dir.mounted_path() and not output_dir.exists():
        _write_to_mount(sorted_df, output_dir.as_folder().mounted_path())
    else:
        sorted_df.write.option("maxRecordsPerFile", 0).partitionBy("file_id").text(
            output_dir.uri, lineSep="\n"
        )


def list_files(input_dir: Location) -> DataFrame:
    """List the current non-empty files without opening them. ``version`` changes when a file is modified."""
    with many_files_per_task(input_dir.spark):
        files_df = input_dir.spark.read.load(
            _escape_glob(input_dir.uri), "binaryFile", recursiveFileLookup=True
        )
    metadata_cols = aliased_columns(
        file_path="_metadata.file_path", version="struct(length, modificationTime)"
    )
    return files_df.select("path", *metadata_cols).select(
        "*", *aliased_columns(file_id=_FILE_ID)
    )


def scan_text_lines(
    reader: DataFrameReader | DataStreamReader, input_dir: Location
) -> DataFrame:
    """Return a directory's lines in read order, as a batch or streaming DataFrame. Large files are split across tasks."""
    return _with_source_metadata(
        reader.text(_escape_glob(input_dir.uri), lineSep="\n", recursiveFileLookup=True)
    )


def read_listed_files(files_df: DataFrame) -> DataFrame:
    """Like ``scan_text_lines``, but only for the given ``list_files`` rows. Their paths are collected to plan the scan."""
    paths = [
        _escape_glob(path)
        for path in files_df.select("path").toArrow()["path"].to_pylist()
    ]
    with many_files_per_task(files_df.sparkSession):
        return _with_source_metadata(
            files_df.sparkSession.read.text(paths, lineSep="\n")
        )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Convert ``scan_text_lines`` output to ``file_id``, ``file_path``, 0-based ``line_no``, ``line_text`` and ``line_end``.

    The files are read once, eagerly, and concatenating ``line_text`` and ``line_end`` reproduces their exact bytes.
    Spark's reader hides the byte order mark and the trailing newline, so both are inferred from the file size.
    """
    with many_files_per_task(lines_df.sparkSession):
        indexed_df = materialize(
            lines_df.select(
                "*", *aliased_columns(serial="monotonically_increasing_id()")
            )
        )
    block_aggs = aliased_columns(
        n_lines="count(*)",
        n_bytes="sum(octet_length(line_text) + 1)",
        first_serial="min(serial)",
    )
    # These window functions run over just one row per file block.
    file_window = "PARTITION BY file_path"
    size_diff = f"file_size - sum(n_bytes) OVER ({file_window})"
    block_cols = aliased_columns(
        file_id=_FILE_ID,
        shift=f"sum(n_lines) OVER ({file_window} ORDER BY block) - n_lines - first_serial",
        mark=f"IF({size_diff} IN (2, 3), {BYTE_ORDER_MARK}, '')",
        open_line=f"IF({size_diff} IN (-1, 2), sum(n_lines) OVER ({file_window}) - 1, -1)",
    )
    blocks_df = (
        indexed_df.groupBy("file_path", "file_size", "block")
        .agg(*block_aggs)
        .select("file_path", "block", *block_cols)
    )
    line_cols = aliased_columns(
        line_no="serial + shift",
        line_text="IF(serial + shift = 0, mark || line_text, line_text)",
        line_end=r"IF(serial + shift = open_line, '', '\n')",
    )
    return lookup_join(indexed_df, blocks_df, ["file_path", "block"]).select(
        "file_id", "file_path", *line_cols
    )


def read_lines(location: Location) -> DataFrame:
    """Read numbered lines from a file, or recursively from all files in a directory."""
    with many_files_per_task(location.spark):
        return number_lines(scan_text_lines(location.spark.read, location))


def history_from_lines(lines_df: DataFrame) -> DataFrame:
    """Parse CSV lines into a history table. Raise ``ContractError`` if a file lacks the canonical header.

    Each data line yields one row, with ``txn_id`` increasing by file path and line number. Non-numeric fields become
    null, as do all fields of a line with the wrong field count, so that validation reports and quarantines those rows.
    """
    content_expr = strip_trailing_cr(
        f"IF(line_no = 0, trim(LEADING {BYTE_ORDER_MARK} FROM line_text), line_text)"
    )
    split_df = lines_df.select(
        "*", *aliased_columns(content=content_expr, cells=split_cells("content"))
    )
    headers_df = materialize(
        split_df.filter("line_no = 0").select("file_path", "cells")
    )
    if invalid_header := headers_df.filter(
        fails(f"cells = {constant(FILE_HEADER, 'array<string>')}")
    ).first():
        raise ContractError(
            f"{invalid_header.file_path} doesn't have the header {','.join(FILE_HEADER)}"
        )
    files_df = with_rank(headers_df.drop("cells"), [], ["file_path"])
    records_df = lookup_join(
        split_df.filter(f"line_no > 0 AND NOT {is_blank('line_text')}"),
        files_df,
        ["file_path"],
    )
    numbers_expr = (
        f"IF(size(cells) = {len(FILE_HEADER)}, try_cast(cells AS array<double>), NULL)"
    )
    records_df = records_df.select(
        *aliased_columns(
            txn_id=f"shiftleft(rank - 1, {LINE_BITS}) + line_no - 1",
            numbers=numbers_expr,
        )
    )
    value_cols = aliased_columns(
        **{name: f"numbers[{index}]" for index, name in enumerate(VALUE_COLUMNS)}
    )
    return conform_history(records_df.select("txn_id", *value_cols))


def _write_to_mount(sorted_df: DataFrame, output_dir: str) -> None:
    """Write files directly from the executors, using the same layout as Spark's text writer.

    On a mounted file system, Hadoop without its native library would spawn three ``chmod`` processes per file.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_dir, chunks in iter_file_contents(batches, "name"):
            write_file(Path(output_dir, partition_dir, "part-00000.txt"), chunks)
        yield from ()

    output_cols = aliased_columns(
        name="'file_id=' || coalesce(url_encode(string(file_id)), '__HIVE_DEFAULT_PARTITION__')",
        content=r"CAST(coalesce(line_text, '') || '\n' AS binary)",
    )
    sorted_df.select(*output_cols).mapInArrow(write_partition, "name string").collect()


def _with_source_metadata(lines_df: DataFrame) -> DataFrame:
    metadata_cols = aliased_columns(
        file_path="_metadata.file_path",
        file_size="_metadata.file_size",
        block="_metadata.file_block_start",
    )
    return lines_df.select(*metadata_cols, *aliased_columns(line_text="value"))


def _escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)
