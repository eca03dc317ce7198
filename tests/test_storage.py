"""Tests for output tables, JSON documents and the shared directory."""

import json
import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from scorewarden.errors import ContractError, ScorewardenError
from scorewarden.session import collect_bounded, create_local_df, get_shared_dir
from scorewarden.sources import table as table_module
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table
from scorewarden.streaming.journal import Journal


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


def create_name_value_df(spark, *rows):
    return create_local_df(spark, rows, "name string, x double")


def content(table):
    return sorted(map(tuple, table.read().collect()))


def test_write_is_invisible_until_published(spark, folder):
    table = Table(folder).replace(create_name_value_df(spark, ("old", 1.0)))
    staged_write = table.prepare(create_name_value_df(spark, ("half", 2.0)))
    assert content(table) == [("old", 1.0)]
    table.replace(create_name_value_df(spark, ("new", 3.0)))
    assert content(table) == [("new", 3.0)]
    assert len(table.unused_folders()) == 2
    with pytest.raises(ScorewardenError, match="another job"):
        table.publish(staged_write)


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = Table(folder, keys=["name"]).upsert(
        create_name_value_df(spark, ("old", 1.0))
    )
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(8).selectExpr(
                "'old' AS name", "IF(id = 7, raise_error('stopped'), 2D) AS x"
            )
        )
    assert content(table) == [("old", 1.0)]


def test_replace_partitions_supports_arbitrary_partition_values(spark, folder):
    names = ["007", "", "a/b=c 100%", "é", "é", "a+b"]
    table = Table(folder, partition_by="name").replace(
        create_name_value_df(spark, *((name, 1.0) for name in names))
    )
    table.replace_partitions(
        table.prepare(create_name_value_df(spark, ("é", 2.0))), {"é", "", "a/b=c 100%"}
    )
    assert content(table) == [("007", 1.0), ("a+b", 1.0), ("é", 1.0), ("é", 2.0)]


def test_journal_read_prunes_periods_and_scans_bounded_number_of_files(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(table_module, "WRITES_BEFORE_COMPACTION", 3)
    journal = Journal(folder, "bigint(x)")
    for load_id in range(10):
        journal.append(
            create_name_value_df(spark, ("busy", 0.0), ("quiet", load_id + 1.0)),
            load_id,
        )
    hot_df, cold_df = (
        journal.read_near(create_name_value_df(spark, ("new", period)))
        for period in (0.0, 7.0)
    )
    assert (hot_df.collect(), cold_df.collect()) == (
        [("busy", 0.0)] * 10,
        [("quiet", 7.0)],
    )
    assert len(hot_df.inputFiles()) <= 3 and len(cold_df.inputFiles()) == 1


def test_append_is_idempotent_per_load_id(spark, folder):
    table = Table(folder)
    for load_id in (0, 1, 1, 0):
        table.append(create_name_value_df(spark, ("load", float(load_id))), load_id)
    assert content(table) == [("load", 0.0), ("load", 1.0)]


def test_upsert_replaces_all_rows_with_matching_keys_across_compaction(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(table_module, "WRITES_BEFORE_COMPACTION", 2)
    table = Table(folder, keys=["name"]).upsert(
        create_name_value_df(spark, ("a", 1.0), ("a", 2.0), ("b", 1.0))
    )
    table.upsert(create_name_value_df(spark, ("a", 3.0), ("c", 1.0)))
    assert content(table) == [("a", 3.0), ("b", 1.0), ("c", 1.0)]
    table.upsert(create_name_value_df(spark, ("c", 2.0), ("c", 3.0))).upsert(
        create_name_value_df(spark)
    )
    assert content(table) == [("a", 3.0), ("b", 1.0), ("c", 2.0), ("c", 3.0)]
    assert len(table.current().writes) == 2


def test_json_tables_sort_keys_write_explicit_nulls_and_reject_nan(spark, folder):
    table = Table(folder, "json").replace(
        create_name_value_df(spark, ("a", None)).select("x", "name")
    )
    assert (
        "".join(path.read_text() for path in Path(folder.uri).glob("write=*/*.json"))
        == '{"name":"a","x":null}\n'
    )
    with pytest.raises(PySparkException, match="strict JSON"):
        table.replace(
            create_name_value_df(spark, ("a", math.nan)).selectExpr(
                "map(name, array(struct(x))) AS nested"
            )
        )


def test_documents_are_strict_json(folder):
    (folder / "a.json").write_json({"b": None, "a": "é"})
    assert (folder / "a.json").read_text().endswith("}\n")
    assert list(json.loads((folder / "a.json").read_text()).items()) == [
        ("a", "é"),
        ("b", None),
    ]
    with pytest.raises(ContractError, match="strict JSON"):
        (folder / "b.json").write_json([math.inf])
    with pytest.raises(ContractError, match="missing"):
        (folder / "b.json").read_json()


def test_collect_bounded_raises_when_row_limit_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ScorewardenError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(ScorewardenError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_dir(configured_spark)] == checkpoint_dirs == ["hdfs:///shared"]
