"""Tests that streaming results match full-table batch results, even when a micro-batch is reprocessed."""

import math
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from scorewarden.config import DEFAULTS
from scorewarden.jobs import streams_sql
from scorewarden.jobs.streams import STREAMS
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location
from tests.support import (
    START_TIME,
    assert_same_rows,
    get_data_dir,
    payment,
    make_prediction,
    collect_rows,
    run_duckdb_query,
    write_tables,
)


def inject_failure_after_write(flow):
    """Make the sink fail at the worst point: after writing the micro-batch but before the checkpoint commit."""

    def failing_sink(batch_df, load_id):
        flow.sink(batch_df, load_id)
        raise InterruptedError

    return flow._replace(sink=failing_sink)


@pytest.mark.parametrize("name", STREAMS)
def test_restart_does_not_lose_or_duplicate_rows(spark, tmp_path, name):
    data_dir = get_data_dir("sf0.001")
    out_dir = Location(spark, str(tmp_path / "out"))
    job = STREAMS[name](
        InputReader(spark, data_dir), out_dir / "inbox", out_dir, DEFAULTS
    )
    flows = job.flows()
    job.flows = lambda: {
        key: inject_failure_after_write(flow) for key, flow in flows.items()
    }
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.replay(n_deliveries=2)

    # The restarted job has no reference rows or models, so it must use the snapshot saved by the first run.
    empty_inputs = InputReader(
        spark, write_tables(tmp_path / "empty", model_versions=[])
    )
    restarted_job = STREAMS[name](empty_inputs, out_dir / "inbox", out_dir, DEFAULTS)
    for table in job.tables:
        job.deliver(table, "rest", job.deliveries(table, 2)[1])
    restarted_job.run()

    if sql := getattr(streams_sql, name.upper(), None):
        expected = run_duckdb_query(sql, data_dir)
    else:
        expected = collect_rows(
            STREAMS[name](
                job.inputs, out_dir / "again/inbox", out_dir / "again", DEFAULTS
            ).replay(1)
        )
    assert_same_rows(restarted_job.result(), expected)


@pytest.mark.parametrize(
    "name", ["stream_batch_counters", "stream_label_upserts", "stream_late_labels"]
)
def test_handles_duplicate_and_late_arriving_rows(spark, tmp_path, name):
    def make_label(txn_id, is_fraud, days):
        return {
            "txn_id": txn_id,
            "is_fraud": is_fraud,
            "labeled_at": START_TIME + timedelta(days=days),
        }

    early = {
        "predictions": [
            make_prediction(1, 0.0, is_fraud=None, amount=math.nan),
            make_prediction(3, 0.9, is_fraud=1),
        ],
        "label_events": [make_label(2, 0, 14), make_label(2, 1, 300)],
    }
    late = {
        "predictions": [
            make_prediction(1, -0.0, is_fraud=None, amount=math.nan),
            make_prediction(2, 0.7, is_fraud=None),
        ],
        "label_events": [
            make_label(2, 1, 300),
            make_label(2, 0, 299),
            make_label(1, 1, 0),
            make_label(1, 0, 0),
            make_label(1, None, 1),
        ],
    }
    full_data_dir = write_tables(
        tmp_path / "whole", **{table: early[table] + late[table] for table in early}
    )
    out_dir = Location(spark, str(tmp_path / "out"))
    job = STREAMS[name](
        InputReader(spark, full_data_dir), out_dir / "inbox", out_dir, DEFAULTS
    )
    for delivery, tables in {"early": early, "late": late}.items():
        for table in job.tables:
            job.deliver(
                table,
                delivery,
                InputReader(spark, write_tables(tmp_path / delivery, **tables)).table(
                    table
                ),
            )
        job.run()
    assert_same_rows(
        job.result(),
        run_duckdb_query(getattr(streams_sql, name.upper()), full_data_dir),
    )


def test_handles_many_daily_windows_caused_by_wrong_time_unit(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", transactions=[payment(0)], batch_rows=[payment(0)]
    )
    inputs = InputReader(spark, data_dir)
    out_dir = Location(spark, str(tmp_path / "out"))
    job = STREAMS["stream_window_decisions"](
        inputs, out_dir / "inbox", out_dir, DEFAULTS
    )
    df = (
        spark.range(100_100)
        .join(inputs.table("batch_rows"))
        .withColumn("time_s", F.col("id") * 86400.0)
        .drop("id")
    )
    job.deliver("batch_rows", "milliseconds", df)
    job.run()
    assert job.result().count() == 100_100


@pytest.mark.parametrize("name", ["stream_validate_and_score", "stream_feed_files"])
def test_second_replay_appends_only_new_rows(spark, tmp_path, name):
    out_dir = Location(spark, str(tmp_path / "out"))
    for size in (2, 5):
        lines = [
            {"file_id": i, "line_no": line_no, "line_text": "made up"}
            for i in range(size)
            for line_no in (0, 1)
        ]
        data_dir = write_tables(
            tmp_path / str(size), batch_rows=map(payment, range(size)), feed_lines=lines
        )
        result_df = STREAMS[name](
            InputReader(spark, data_dir), out_dir / "inbox", out_dir, DEFAULTS
        ).replay(1)
        assert [row.get("n_rejected", 1) for row in collect_rows(result_df)] == [
            1
        ] * size
