"""Rank all (call, slot) candidates for additive scores: a call's ``base_score`` plus a slot's gain.

Calls have the same order in every slot, so they are sorted only once. Candidates are range-partitioned by
score and visit, and each slot contributes a slice of the sorted calls to each range. Slices are delta-encoded
and compressed for the shuffle, and are only expanded to rows in the task that merges their range. Equal
scores may span many ranges.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, explode

from callplan.functions.arrays import to_lists
from callplan.functions.numbers import collection_literal
from callplan.operators.groups import group_across_partitions
from callplan.settings import TASK_ROWS
from callplan.sources.scratch import materialize

# A candidate is only three numbers, so a range can hold this multiple of the usual rows per group.
RANGE_ALLOWANCE = 5

SAMPLES_PER_RANGE = 16

# ``cost`` is the bitwise complement of the score, so an ascending sort puts the highest score first.
SORT_KEY_DTYPE = np.dtype([("cost", np.int64), ("visit_id", np.int64)])

SLICE_SCHEMA = "range_no bigint, slot_no bigint, size bigint, packed binary"
RANKED_SCHEMA = "visit_id bigint, base_score bigint, slot_no int, candidate_rank bigint"


def rank_in_slots(scored_calls: DataFrame, gains: Sequence[int]) -> DataFrame:
    """Return one row per call and ``slot_no``, with its global ``candidate_rank``.

    ``visit_id`` and ``base_score`` must be non-null. Ranks start at 1, ordered by score descending,
    then by visit and slot.
    """
    calls = scored_calls.select(bitwise_not("base_score").alias("cost"), "visit_id")
    calls = materialize(calls.orderBy(*SORT_KEY_DTYPE.names))
    bounds = _sample_range_bounds(calls, gains)

    def build_slices(packed: bool) -> DataFrame:
        return calls.mapInArrow(
            partial(_slice_by_range, gains=gains, bounds=bounds, packed=packed),
            SLICE_SCHEMA,
        )

    range_sizes = np.zeros(len(bounds) + 1, np.int64)
    for range_no, size in (
        build_slices(packed=False).groupBy("range_no").sum("size").collect()
    ):
        range_sizes[range_no] = size
    first_ranks = range_sizes.cumsum() - range_sizes + 1
    ranges = group_across_partitions(build_slices(packed=True), "range_no")
    return ranges.applyInArrow(
        lambda slices: _merge(slices, np.array(gains), first_ranks), RANKED_SCHEMA
    )


def _sample_range_bounds(calls: DataFrame, gains: Sequence[int]) -> np.ndarray:
    """Return the starting sort key of every range but the first. Sampling affects only balance, not ranks."""
    fraction = min(
        1.0, SAMPLES_PER_RANGE / (RANGE_ALLOWANCE * TASK_ROWS.of(calls.sparkSession))
    )
    sample = calls.withColumn(
        "gain", explode(collection_literal(list(gains), "array<bigint>"))
    ).sample(fraction, seed=0)
    sort_keys = _to_sorted_keys(
        sample.selectExpr("cost - gain AS cost", "visit_id").toArrow()
    )
    return sort_keys[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE].copy()


def _to_sorted_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    sort_keys = np.empty(len(rows), SORT_KEY_DTYPE)
    for name in SORT_KEY_DTYPE.names:
        sort_keys[name] = rows[name].to_numpy()
    return sort_keys[np.lexsort((sort_keys["visit_id"], sort_keys["cost"]))]


def _slice_by_range(
    batches: Iterator[pa.RecordBatch],
    gains: Sequence[int],
    bounds: np.ndarray,
    packed: bool,
) -> Iterator[pa.RecordBatch]:
    """Split each batch of calls at the range boundaries, producing one slice per slot and range."""
    for batch in filter(len, batches):
        base_keys, slices = _to_sorted_keys(batch), []
        for slot_no, gain in enumerate(gains):
            sort_keys = base_keys.copy()
            sort_keys["cost"] -= gain
            first_range, last_range = bounds.searchsorted(
                sort_keys[[0, -1]], side="right"
            ).tolist()
            offsets = [
                0,
                *sort_keys.searchsorted(bounds[first_range:last_range]).tolist(),
                len(sort_keys),
            ]
            for range_no, (start, end) in enumerate(pairwise(offsets), first_range):
                if start < end:
                    payload = _pack_sort_keys(sort_keys[start:end]) if packed else b""
                    slices.append(
                        {
                            "range_no": range_no,
                            "slot_no": slot_no,
                            "size": end - start,
                            "packed": payload,
                        }
                    )
        yield pa.RecordBatch.from_pylist(slices)


def _pack_sort_keys(sort_keys: np.ndarray) -> bytes:
    """Delta-encode and zstd-compress sort keys, grouping bytes by significance for a better compression ratio."""
    deltas = np.diff(
        sort_keys.view(np.int64).reshape(len(sort_keys), -1), axis=0, prepend=0
    )
    return pa.compress(deltas.view(np.uint8).T.tobytes(), "zstd", asbytes=True)


def _unpack_sort_keys(packed: bytes, size: int) -> np.ndarray:
    """Decode packed sort keys into an array of (cost, visit_id) rows."""
    byte_planes = np.frombuffer(
        pa.decompress(packed, size * SORT_KEY_DTYPE.itemsize, "zstd"), np.uint8
    )
    return byte_planes.reshape(-1, size).T.copy().view(np.int64).cumsum(axis=0)


def _merge(slices: pa.Table, gains: np.ndarray, first_ranks: np.ndarray) -> pa.Table:
    """Merge and rank the slices of one range. The sort is stable, so a visit's tied scores stay in slot order."""
    slots, sizes, payloads = to_lists(
        slices.sort_by("slot_no"), "slot_no", "size", "packed"
    )
    costs, visits = np.concatenate(list(map(_unpack_sort_keys, payloads, sizes))).T
    order = np.lexsort((visits, costs))
    slot_no = np.repeat(np.array(slots, np.int32), sizes)[order]
    return pa.table(
        {
            "visit_id": visits[order],
            "base_score": ~costs[order] - gains[slot_no],
            "slot_no": slot_no,
            "candidate_rank": first_ranks[slices["range_no"][0].as_py()]
            + np.arange(len(order)),
        }
    )
