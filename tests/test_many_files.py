"""Test that directories of many small synthetic files are processed without one Spark task per file."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from scorewarden.jobs import feeds, streams
from scorewarden.kernels.contents import write_file
from scorewarden.schema import FILE_HEADER
from scorewarden.sources import files
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location
from tests.support import START_TIME, collect_rows, write_tables

N_FILES = 600
LINES = [",".join(FILE_HEADER), f"{'1,' * 29}2.5,0"]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    feed_files = [
        {"file_id": file_id, "file_name": "pay.csv", "received_at": START_TIME}
        for file_id in range(N_FILES)
    ]
    lines = [
        file | {"line_no": line_no, "line_text": line}
        for file in feed_files
        for line_no, line in enumerate(LINES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("many"), feed_files=feed_files, feed_lines=lines
    )


def run_and_assert_fewer_tasks_than_files(job, spark, data_dir):
    def count_launched_tasks():
        return (
            spark.sparkContext.parallelize([0], 1)
            .map(lambda _: TaskContext.get().taskAttemptId())
            .first()
        )

    tasks_before = count_launched_tasks()
    rows = collect_rows(job(spark, data_dir))
    assert count_launched_tasks() - tasks_before < N_FILES
    return rows


def test_validation_packs_small_files(spark, data):
    results = run_and_assert_fewer_tasks_than_files(
        feeds.validate_raw_files, spark, data
    )
    assert [row["n_rows"] for row in results if row["dataset"] == "raw"] == [
        1
    ] * N_FILES


def test_file_packing_respects_and_restores_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", 123)
    original_conf = session.conf.getAll
    with pytest.raises(KeyError), files.many_files_per_task(session):
        assert (
            session.conf.get("spark.sql.files.openCostInBytes") == "123"
            and session.conf.getAll != original_conf
        )
        raise KeyError
    assert session.conf.getAll == original_conf


def test_stream_packs_small_files(spark, data):
    results = run_and_assert_fewer_tasks_than_files(
        streams.stream_feed_files, spark, data
    )
    assert [(row["n_accepted"], row["total_amount"]) for row in results] == [
        (1, 2.5)
    ] * N_FILES


def test_both_load_passes_pack_small_files(spark, data):
    results = run_and_assert_fewer_tasks_than_files(
        feeds.verified_feed_load, spark, data
    )
    assert [
        (row["status"], row["n_loaded"], row["total_amount"]) for row in results
    ] == [("loaded", 1, 2.5)] * N_FILES


def test_writing_files_does_not_spawn_a_process_per_file(spark, data, tmp_path):
    def count_exited_child_page_faults():
        proc_stat = Path(
            f"/proc/{spark._jvm.java.lang.ProcessHandle.current().pid()}/stat"
        ).read_text()
        return int(proc_stat.rpartition(")")[2].split()[8])

    faults_before = count_exited_child_page_faults()
    files.write_files_from_lines(
        InputReader(spark, data).table("feed_lines"),
        Location(spark, str(tmp_path / "files")),
    )
    # Even the smallest process incurs dozens of page faults.
    assert count_exited_child_page_faults() - faults_before < 10 * N_FILES
    assert [
        file.read_text().splitlines() for file in tmp_path.glob("files/*/*.txt")
    ] == [LINES] * N_FILES


def test_mounted_and_remote_writes_produce_identical_bytes_and_checksums(
    spark, tmp_path
):
    def read_output_files(name):
        return sorted(
            (file.parent.name, file.suffix, file.read_bytes())
            for file in tmp_path.glob(f"{name}/*/*")
        )

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.layout.link./store", tmp_path.as_uri()
    )
    rows = [(1, line_no, "é" * line_no) for line_no in reversed(range(90))]
    rows += [
        (-2, 0, "\ufeffa\r"),
        (-2, 1, None),
        (-2, 2, "b"),
        (-2, 2, "b"),
        (3, 0, "c" * 511),
        (None, 0, ""),
    ]
    lines_df = session.createDataFrame(
        rows, "file_id bigint, line_no bigint, line_text string"
    )
    for folder in (f"{tmp_path}/a mount", "viewfs://layout/store/remote"):
        files.write_files_from_lines(lines_df, Location(session, folder))
        with pytest.raises(AnalysisException, match="already exists"):
            files.write_files_from_lines(lines_df, Location(session, folder))
    assert (
        read_output_files("a mount") == read_output_files("remote")
        and len(read_output_files("remote")) == 8
    )


def test_write_file_is_atomic_and_idempotent(spark, tmp_path):
    def yield_then_fail():
        yield b"a\n"
        raise ConnectionError

    path = tmp_path / "file_id=1/pay.txt"
    folder = Location(spark, str(tmp_path))
    with pytest.raises(ConnectionError):
        write_file(path, yield_then_fail())
    assert not path.exists()
    for _ in range(2):
        write_file(path, [b"a\n", b"b\n"])
    assert [
        line.line_text for line in files.scan_text_lines(spark.read, folder).collect()
    ] == ["a", "b"]
