"""Tests for each corpus pipeline stage. The injected documents are synthetic, and some are deliberately corrupted."""

from collections import Counter

import pytest

import corpus_pipeline
from scorewarden.llm.corpus import read_table
from scorewarden.session import create_local_df
from tests.llm import brute_force
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import get_data_dir, collect_rows, read_table_rows

DATA_DIR = get_data_dir("sf0.001")


def run_pipeline_stages(spark, work_dir, rows):
    """Run the pipeline on ``rows`` with the labels from ``DATA_DIR`` and return each stage's output rows."""
    docs = with_conflicting_columns(
        create_local_df(spark, rows, read_table(spark, DATA_DIR, "documents").schema)
    )
    docs.write.parquet(f"{work_dir}/documents.parquet")
    read_table(spark, DATA_DIR, "labels").write.parquet(f"{work_dir}/labels.parquet")
    result_df = corpus_pipeline.run(spark, str(work_dir), f"{work_dir}/out")
    stages = [
        spark.read.parquet(f"{work_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage.columns == docs.columns for stage in stages)
    return [collect_rows(stage) for stage in (*stages, result_df)]


def test_each_stage_drops_expected_rows_and_retains_clean_documents(spark, tmp_path):
    source_rows = read_table_rows(DATA_DIR, "documents")
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_table_rows(DATA_DIR, "labels")
    }
    high_quality_rows = sorted(
        (row for row in source_rows if quality_by_id.get(row["doc_id"])),
        key=lambda row: -len(row["text"]),
    )
    long_text = " ".join(
        row["text"] for row in high_quality_rows if row["lang"] == "en"
    )
    injected_rows = [
        {"doc_id": 1000, "text": None},
        {"doc_id": 1001, "text": ""},
        {"doc_id": 1002, "text": "buy " * 400},
        {"doc_id": 1003, "text": generate_text("east", 6, 1)},
        {"doc_id": 1004, "text": long_text},
        {"doc_id": 1005, "text": long_text + " the"},
        high_quality_rows[0] | {"doc_id": 1006},
        high_quality_rows[1] | {"doc_id": None},
        high_quality_rows[2],
    ]
    stages = run_pipeline_stages(spark, tmp_path, source_rows + injected_rows)
    selected, identified, deduplicated, mixed, encoded = (
        Counter(row["doc_id"] for row in stage) for stage in stages
    )

    assert all(
        (doc_id in selected) == bool(label) for doc_id, label in quality_by_id.items()
    )
    assert [selected[row["doc_id"]] for row in injected_rows] == [
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        1,
        2,
    ]
    assert list(selected - identified) == [1003]

    fingerprints = {
        row["doc_id"]: brute_force.fingerprint(row["text"])
        for row in stages[1]
        if row["doc_id"] is not None
    }
    assert deduplicated == Counter(
        set(
            brute_force.find_components(
                set(fingerprints), brute_force.find_close_pairs(fingerprints, 2)
            ).values()
        )
    )
    assert [deduplicated[doc_id] for doc_id in (1004, 1005, 1006)] == [1, 0, 0]

    assert mixed.keys() < deduplicated.keys() and set(mixed.values()) == {1, 2, 3}
    assert encoded == mixed
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in stages[-1]
    )


@pytest.mark.parametrize("rows", [[], [{}]])
def test_empty_or_all_null_input_produces_empty_output_at_every_stage(
    spark, tmp_path, rows
):
    assert run_pipeline_stages(spark, tmp_path, rows) == [[]] * len(
        corpus_pipeline.STAGES
    )
