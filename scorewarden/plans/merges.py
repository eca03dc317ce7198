"""Incremental loads into stored tables. Each load is a single commit and is idempotent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.functions.expressions import (
    fails,
    finite_or_null,
    first_matching_name,
    aliased_columns,
)
from scorewarden.functions.payments import IS_LABELLED
from scorewarden.operators.decisions import SUMMARY_KEY, get_latest_summaries
from scorewarden.operators.joins import lookup_join
from scorewarden.operators.labels import resolve_final_labels
from scorewarden.session import run_concurrently, materialize
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table


def split_into_loads(
    df: DataFrame, n_loads: int, together: Sequence[str] = ()
) -> list[DataFrame]:
    """Hash-partition rows into loads, ignoring time order, to simulate an unordered source.

    Rows with the same values in the ``together`` columns go to the same load.
    """
    bucket_expr = f"pmod(xxhash64({', '.join(together or df.columns)}), {n_loads})"
    return [df.filter(f"{bucket_expr} = {bucket}") for bucket in range(n_loads)]


def summary_table(out: Location) -> Table:
    """Return the table holding the latest summary per run and batch."""
    return Table(out / "summaries", keys=SUMMARY_KEY)


def merge_summaries(table: Table, updates: DataFrame) -> None:
    """Upsert the highest revision of each summary, regardless of arrival order."""
    latest = get_latest_summaries(updates).withColumns(
        {name: F.expr(finite_or_null(name)) for name in ("pr_auc", "recall")}
    )
    if table.exists():
        stored_revisions = table.read().select(
            *SUMMARY_KEY, *aliased_columns(stored_revision="revision")
        )
        latest = latest.join(stored_revisions, SUMMARY_KEY, "left").filter(
            fails("revision <= stored_revision")
        )
    table.upsert(latest.select(*updates.columns))


def get_or_create_payments_table(initial_rows: DataFrame, out: Location) -> Table:
    """Return the target table for late-arriving labels, creating it from ``initial_rows`` if it doesn't exist."""
    table = Table(out / "payments", keys=["batch", "row_position"])
    if not table.exists():
        table.replace(
            initial_rows.select(
                "*",
                *aliased_columns(
                    delivered_label="is_fraud", labeled_at="CAST(NULL AS timestamp_ntz)"
                ),
            )
        )
    return table


def merge_labels(payments: Table, events: DataFrame, out: Location) -> None:
    """Merge a load of label events, upserting only the payments that have a newer label.

    Events with an unusable label or an unknown payment are quarantined in ``set_aside`` with the reason.
    """
    matched = materialize(
        lookup_join(payments.read(), resolve_final_labels(events), ["txn_id"])
    )
    is_newer = "labeled_at IS NULL OR final_at > labeled_at OR final_at = labeled_at AND final_label > is_fraud"
    relabelled = matched.filter(is_newer).withColumns(
        {"is_fraud": matched.final_label, "labeled_at": matched.final_at}
    )

    def quarantine_invalid_events() -> None:
        known_ids = matched.select(
            "txn_id", *aliased_columns(is_known="true")
        ).distinct()
        reason = first_matching_name(
            {
                "unusable_label": fails(IS_LABELLED),
                "unknown_payment": "is_known IS NULL",
            }
        )
        checked_events = lookup_join(events, known_ids, ["txn_id"], "left").select(
            *events.columns, *aliased_columns(reason=reason)
        )
        keyed_events = checked_events.select(
            "*",
            *aliased_columns(
                event_key=f"sha2(to_json(struct({', '.join(events.columns)})), 256)"
            ),
        )
        Table(out / "set_aside", keys=["event_key", "labeled_at"]).upsert(
            keyed_events.filter("reason IS NOT NULL")
        )

    run_concurrently(
        out.spark,
        quarantine_invalid_events,
        lambda: payments.upsert(relabelled.drop("final_label", "final_at")),
    )
