"""Test how often dense assignment, used for neural network models, invokes the scorer."""

import numpy as np
import pyarrow as pa

from callplan.assignment import dense


def test_calls_are_not_rescored_once_rep_is_fully_booked(monkeypatch):
    monkeypatch.setattr(dense, "CACHED_PROFILES", 1)
    common_fields = {
        "rep": "Ada",
        "block": 0,
        **dense.NO_RIVAL_DEFAULTS,
        **dense.UNASSIGNED_DEFAULTS,
    }
    calls = [
        {"contact_id": i, "visit_id": i, "profile": [10.0 * i], **common_fields}
        for i in range(50)
    ]
    scored_profiles = []

    def scorer(profile):
        scored_profiles.append(profile[0])
        return profile[0] + np.array([0.0, 1.0])

    assignments = dense._assign_block(pa.Table.from_pylist(calls), scorer, n_slots=2)
    assert assignments.select(["contact_id", "slot_no"]).to_pydict() == {
        "contact_id": [49, 48],
        "slot_no": [1, 0],
    }
    assert len(scored_profiles) == len(calls) + 1
