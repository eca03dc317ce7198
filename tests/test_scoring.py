"""Tests for batch scoring, including resuming after failures and input changes."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scorewarden.config import DEFAULTS
from scorewarden.jobs import scoring
from scorewarden.plans import scoring as scoring_plan
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table
from tests.support import payment, write_tables


@pytest.mark.parametrize("stop", [0, 1, 9])
def test_scoring_preserves_completed_batches_after_task_failure(spark, tmp_path, stop):
    rows = [payment(i, batch=f"prod_{i % 11:02}") for i in range(55)] + [
        payment(55, batch="prod_10", amount=-1.0)
    ]
    data_dir = write_tables(tmp_path / "data", batch_rows=rows)
    out_dir = Location(spark, str(tmp_path / "out"))
    job = scoring.build_production_scoring(
        InputReader(spark, data_dir), out_dir, DEFAULTS
    )

    def score_or_fail(df, *passthrough_cols):
        failing_expr = F.expr(f"IF(txn_id = {stop}, raise_error('lost'), proba)")
        return job.model.score(df, *passthrough_cols).withColumn("proba", failing_expr)

    with pytest.raises(PySparkException, match="lost"):
        replace(job, model=SimpleNamespace(score=score_or_fail)).run()
    assert scoring_plan.prediction_table(out_dir).read().count() == 5 * stop
    resumed_df = scoring.resume_scoring(spark, data_dir, out_dir.uri).select(
        "batch", "n_rows", "n_positions", "attempt"
    )
    assert sorted(resumed_df.collect()) == [
        (f"prod_{n:02}", 5, 5, 1 if n < stop else 2) for n in range(10)
    ]
    rejected_batches = Table(out_dir / "refused_batches", "json").read().collect()
    assert rejected_batches == [
        ("prod_10", ["strict_schema", "non_negative_time_and_amount"])
    ]


def test_scoring_supports_arbitrary_batch_names(spark, tmp_path):
    names = ["prod_" + "漢" * 300, "prod_" + "x" * 300, "prod_A", "prod_a", "prod_a\n"]
    data_dir = write_tables(
        tmp_path, batch_rows=[payment(i, batch=name) for i, name in enumerate(names)]
    )
    scored_df = scoring.score_production_batches(spark, data_dir, str(tmp_path))
    assert sorted(scored_df.select("txn_id", "batch").collect()) == list(
        enumerate(names)
    )
    assert len(list(tmp_path.glob("predictions/write=*/partition=*"))) == len(names)


def test_resume_rescores_changed_batches_and_removes_invalid_batches(spark, tmp_path):
    inputs = InputReader(
        spark,
        write_tables(
            tmp_path, batch_rows=[payment(i, batch=f"prod_{i}") for i in range(3)]
        ),
    )
    job = scoring.build_production_scoring(
        inputs, Location(spark, str(tmp_path)), DEFAULTS
    )
    job.run()
    changed_df = job.rows.withColumn("amount", 1.0 - job.rows.txn_id)
    table = replace(job, rows=changed_df).run(resume=True)
    assert {
        batch: meta["attempt"] for batch, meta in table.current().notes.items()
    } == {"prod_0": 1, "prod_1": 2}
    assert sorted(table.read().select("batch", "amount").collect()) == [
        ("prod_0", 1.0),
        ("prod_1", 0.0),
    ]
