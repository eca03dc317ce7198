"""Test physical plan properties that determine performance on large tables but go unnoticed on small ones."""

import re

import pytest

from scorewarden.jobs import drift, evaluation, explanations, monitoring, quality
from scorewarden.operators.binning import to_long_format
from scorewarden.operators.joins import lookup_join
from scorewarden.operators.validation import split_valid_invalid
from scorewarden.schema import FEATURES
from scorewarden.sources.inputs import InputReader
from tests.support import get_data_dir, described_as, get_executed_plans

JIT_METHOD_LIMIT = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_wide_scan_codegen_stays_below_jit_method_limit(spark, plan_of):
    data_dir = get_data_dir("sf0.001")
    _, invalid_df = split_valid_invalid(
        InputReader(spark, data_dir).table("transactions"), label_required=True
    )
    for df in (invalid_df, explanations.flag_reasons(spark, data_dir)):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert method_sizes and max(map(int, method_sizes)) < JIT_METHOD_LIMIT


def test_long_format_codegen_avoids_one_parameter_per_column(spark, plan_of):
    long_df = to_long_format(
        InputReader(spark, get_data_dir("sf0.001")).payments(), ["batch"], FEATURES
    )
    param_lists = re.findall(
        r"private void generate_doConsume_\d+\((.*?)\)", plan_of(long_df, "codegen")
    )
    assert param_lists and all(
        param_list.count(",") < len(FEATURES) for param_list in param_lists
    )


def test_calibration_job_pushes_down_batch_filter_and_prunes_columns(spark, plan_of):
    plan = plan_of(evaluation.threshold_by_cost_ratio(spark, get_data_dir("sf0.001")))
    assert "EqualTo(batch,calibration)" in plan
    assert "ReadSchema: struct<batch:string,proba:double,is_fraud:int>" in plan


def test_prediction_check_aggregates_before_shuffling(spark, plan_of):
    lines = plan_of(
        quality.prediction_contract_check(spark, get_data_dir("sf0.001")), "simple"
    ).splitlines()
    shuffle_inputs = [
        lines[i + 1]
        for i, line in enumerate(lines)
        if "Exchange hashpartitioning" in line
    ]
    assert len(shuffle_inputs) == 2 and all(
        "HashAggregate(keys=[batch" in line for line in shuffle_inputs
    )


def test_salted_join_spreads_duplicate_hot_key_rows_across_partitions(
    spark, as_if_large
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(0, 4000, 1, 40).selectExpr("id div 4000 AS key")
    lookup_df = session.range(3).selectExpr("id AS key")
    partition_counts = (
        lookup_join(df, lookup_df, ["key"])
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 4000
    assert max(row["count"] for row in partition_counts) < 4000 / 3


def test_drift_monitoring_uses_no_python_udfs(spark):
    with described_as(spark, "monitoring"):
        for job in (
            drift.feature_ks,
            drift.column_drift_report,
            monitoring.monitor_batches,
        ):
            assert job(spark, get_data_dir("sf0.001")).count()
    plans = get_executed_plans(spark, "monitoring")
    assert len(plans) > 20 and not [
        plan for plan in plans if re.search("EvalPython|InPandas|InArrow", plan)
    ]
