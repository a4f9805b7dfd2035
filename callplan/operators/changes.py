"""Merge edits into a call log idempotently, regardless of their order or batching.

The ledger stores the latest edit for each visit and keeps withdrawals as tombstones, so stale
edits that arrive late can be detected and ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from callplan.operators.screening import screen
from callplan.sources.tables import CALL_COLUMNS


def visits_to_ledger(
    visits: DataFrame, columns: Sequence[str] = tuple(CALL_COLUMNS)
) -> DataFrame:
    """Convert unedited visits to ledger rows with null change metadata, so any edit overrides them."""
    null_metadata = (
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "CAST(NULL AS bigint) AS change_id",
    )
    return visits.selectExpr("visit_id", *columns, *null_metadata, "false AS withdrawn")


def get_latest_edits(
    changes: DataFrame, columns: Sequence[str] = tuple(CALL_COLUMNS)
) -> DataFrame:
    """Return the latest edit for each visit as a ledger row."""
    edits = changes.withColumn("changed_at", col("changed_at").cast("timestamp_ntz"))
    row = struct(*columns, "changed_at", "change_id", "withdrawn")
    return (
        edits.groupBy("visit_id")
        .agg(max_by(row, _recency_key()).alias("edit"))
        .select("visit_id", "edit.*")
    )


def filter_newer_edits(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Keep the ``get_latest_edits`` rows that are newer than the ledger, adding the replaced row as ``previous``."""
    # Semi-join first so that a small batch of edits can be matched without shuffling the ledger.
    matched = ledger.join(edits, "visit_id", "left_semi")
    previous_rows = matched.select(
        "visit_id", struct(*ledger.columns).alias("previous")
    )
    return edits.join(previous_rows, "visit_id", "left").filter(
        _recency_key() > _recency_key("previous.")
    )


def get_current_visits(ledger: DataFrame) -> DataFrame:
    """Return the current snapshot of the log; ``change_id`` is null for visits that were never edited."""
    return ledger.filter(~col("withdrawn")).drop("changed_at", "withdrawn")


def apply_edits(visits: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all edits to the log without persisting a ledger. Only visits that may have been edited are shuffled."""
    edited_ids = changes.select(
        col("visit_id").try_cast(visits.schema["visit_id"].dataType).alias("visit_id")
    )
    candidates, unmatched = screen(visits_to_ledger(visits), edited_ids, "visit_id")
    unedited = unmatched.unionByName(
        candidates.join(edited_ids.distinct(), "visit_id", "left_anti")
    )
    return get_current_visits(unedited.unionByName(get_latest_edits(changes)))


def _recency_key(prefix: str = "") -> Column:
    """Return a key that orders edits by time, then id. Nulls sort first, so any edit is newer than an unedited row."""
    return struct(f"{prefix}changed_at", f"{prefix}change_id")
