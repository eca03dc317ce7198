"""Copies of the test tables that are as awkward as their promises allow. All changes are made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from pathlib import Path

from scorewarden.schema import MEASURES, TABLE_SCHEMAS
from tests.support import get_data_dir, read_table_rows, write_tables

EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, -0.0, -1.0)
EDGE_CASE_BATCH_NAMES = {
    "prod_2": "prod_é/ü 100%",
    "prod_3": "prod_é='${x}'\\",
    "prod_8": "PROD_8",
    "prod_13": "",
}
CORRUPTED_BATCHES = ("calibration", "model_valid", "prod_6", "prod_28")
HOT_BATCH_SOURCES = {f"prod_{number}" for number in range(14, 26)}


def write_edge_case_tables(folder: Path) -> str:
    """Write skewed, dirty tables: one batch, payment, timestamp, run and experiment each hold about a third of the rows."""
    rng = random.Random(7)
    tables = {
        name: read_table_rows(get_data_dir("sf0.01"), name) for name in TABLE_SCHEMAS
    }
    hot_prediction = next(
        row for row in tables["predictions"] if row["batch"] == "prod_27"
    )

    for row in tables["batch_rows"] + tables["predictions"]:
        if row["batch"] in HOT_BATCH_SOURCES:
            row.update(
                row_position=row["row_position"] + 1000 * int(row["batch"][5:]),
                batch="prod_14",
            )
        if row["row_position"] % 3 == 0:
            row["txn_id"] = hot_prediction["txn_id"]
    for row in tables["batch_rows"] + tables["predictions"] + tables["batches"]:
        row["batch"] = EDGE_CASE_BATCH_NAMES.get(row["batch"], row["batch"])
    corruptible_rows = [
        row for row in tables["batch_rows"] if row["batch"] in CORRUPTED_BATCHES
    ]
    for row in rng.sample(tables["transactions"], 200) + rng.sample(
        corruptible_rows, 200
    ):
        row[rng.choice(MEASURES)] = rng.choice(EDGE_CASE_NUMBERS)
    for row in rng.sample(tables["transactions"], 1300):
        row["time_s"] = 400_000.0
    for row in tables["transactions"]:
        row.update(v26=5.0, v25=float(rng.random() < 0.5))
    for row in rng.sample(tables["label_events"], 30):
        delay = timedelta(
            days=rng.choice((0, 3, 14)), microseconds=rng.choice((-1, 0, 1))
        )
        row.update(
            txn_id=hot_prediction["txn_id"],
            labeled_at=hot_prediction["scored_at"] + delay,
            is_fraud=rng.choice((0, 1, 2)),
        )
    for row in tables["batch_summaries"]:
        if row["run_id"] % 3 == 0:
            row.update(
                batch_no=row["batch_no"] + 100 * (row["run_id"] % 1000), run_id=1
            )
    for row in tables["experiment_runs"]:
        if row["experiment_id"] % 3 == 0:
            row.update(
                candidate_no=row["candidate_no"] + 100 * (row["experiment_id"] % 1000),
                experiment_id=1,
            )

    tables["predictions"] += [dict(hot_prediction)] * 500
    for name in ("label_events", "batch_summaries", "experiment_runs"):
        tables[name] += rng.sample(tables[name], 40)
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(folder, **tables)


def write_tables_without_references(folder: Path) -> str:
    """Write production batches with no reference data: no transaction history and no development batches."""
    tables = {
        name: read_table_rows(get_data_dir("sf0.001"), name) for name in TABLE_SCHEMAS
    } | {"transactions": []}
    for name in ("batch_rows", "predictions"):
        tables[name] = [row for row in tables[name] if row["batch"].startswith("prod_")]
    return write_tables(folder, **tables)


def write_tables_without_fraud(folder: Path) -> str:
    """Write tables in which every labelled payment is legitimate."""
    tables = {
        name: read_table_rows(get_data_dir("sf0.001"), name) for name in TABLE_SCHEMAS
    }
    for row in (
        row for rows in tables.values() for row in rows if row.get("is_fraud") == 1
    ):
        row["is_fraud"] = 0
    return write_tables(folder, **tables)
