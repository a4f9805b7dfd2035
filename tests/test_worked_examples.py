"""Check query results for five synthetic calls against hand-computed expected values.

With an intercept of -460,000, -1,000 per minute and -1,000,000 times the success rate, the champion model scores:

    visit  contact  rate  minute  rep          rate term  score       reached
    1      Dr One   1/3   540     Z 1,333,334  -333,334   0           yes
    2      Dr One   1/3   540     Z 1,333,334  -333,334   0           no
    3      Dr One   1/3   1439    a 0          -333,334   -2,232,334  no
    4      Dr Two   1     0       a 0        -1,000,000   1,540,000   yes (product Beta adds 3,000,000)
    5      dr two   0     541     Z 1,333,334  0          332,334     no

The challenger model's weights are all zero, so it scores every call 0.
"""

import math

import pytest
from pytest import approx

from callplan.queries.catalog import get_all_queries
from tests.builders import MISSED, make_booking, make_visit, write_tables
from tests.support import rows

VISITS = [
    make_visit(1, rep="Z", dial_sec=2.0, talk_sec=58.0),
    make_visit(
        2, rep="Z", time_raw="09:00:59", outcome=MISSED, dial_sec=1.0, talk_sec=0.0
    ),
    make_visit(
        3,
        rep="a",
        date_raw="31.2.2023",
        time_raw="23:59:30",
        outcome="ulasildi",
        talk_sec=58.5,
    ),
    make_visit(
        4,
        rep="a",
        contact_id=20,
        contact_name="Dr Two",
        product="Beta",
        time_raw="00:00:10",
    ),
    make_visit(
        5,
        rep="Z",
        contact_id=20,
        contact_name="dr two",
        time_raw="09:01:00",
        outcome=MISSED,
    ),
    make_visit(6, rep=None, dial_sec=9.0, talk_sec=math.nan),
]
MODEL_TERMS = {
    "intercept": -460_000,
    "minute_of_day": -1_000,
    "success_rate": -1_000_000,
    "product=Beta": 3_000_000,
}
BOOKINGS = [
    make_booking(1, hour=2, rep="Z"),
    make_booking(2, hour=1, rep="Z", contact_id=30),
    make_booking(3, hour=2, rep="a", slot_no=1399),
    make_booking(4, hour=0, rep="Z", slot_no=1400),
]

EXPECTED = {
    "score_visits": [
        (1, 0, 0.5, False),
        (2, 0, 0.5, False),
        (3, -2_232_334, approx(0.09688, abs=1e-5), False),
        (4, 1_540_000, approx(0.82346, abs=1e-5), True),
        (5, 332_334, approx(0.58233, abs=1e-5), True),
    ],
    "confusion_matrix": [(0, 0, 2), (0, 1, 1), (1, 0, 1), (1, 1, 1)],
    "model_report": [
        ("challenger", "all", None, 5, 0.6, 0.0, 1.0),
        ("challenger", "product", "Alpha", 4, 0.75, 0.0, 1.0),
        ("challenger", "product", "Beta", 1, 0.0, 0.0, None),
        ("champion", "all", None, 5, 0.6, 0.5, approx(2 / 3)),
        ("champion", "product", "Alpha", 4, 0.5, 0.0, approx(2 / 3)),
        ("champion", "product", "Beta", 1, 1.0, 1.0, None),
    ],
    # Visit 4 ranks above all three negatives; visit 1 ranks above one and ties with another.
    "ranking_quality": [
        ("challenger", 2, 3, 0.5, approx(0.4)),
        ("champion", 2, 3, 4.5 / 6, (1 + 2 / 4) / 2),
    ],
    "calibration_table": [
        ("challenger", 5, 5, 0.5, approx(0.4)),
        ("champion", 0, 1, approx(0.09688, abs=1e-5), 0.0),
        ("champion", 5, 3, approx(1.58233 / 3, abs=1e-5), approx(1 / 3)),
        ("champion", 8, 1, approx(0.82346, abs=1e-5), 1.0),
    ],
    # Visit 5 starts exactly when visits 1 and 2 end. Visit 3 is clamped to 28 February and overlaps visit 4.
    "call_overlaps": [("Z", 3, 0, 1), ("a", 2, 1, 1)],
    "prior_history_features": [
        (1, 1, 0, 0.0, 1),
        (2, 2, 1, 0.5, 0),
        (3, 0, 0, None, None),
        (4, 0, 0, None, None),
        (5, 0, 0, None, None),
    ],
    "audit_bookings": [
        (1, True, True, False, False),
        (2, True, False, False, True),
        (3, True, False, True, False),
        (4, False, None, None, None),
    ],
    "one_hot_levels": [
        ("product", "Alpha", 3, 4),
        ("product", "Beta", 4, 1),
        ("rep", "Z", 0, 3),
        ("rep", "a", 1, 2),
        ("specialty", "Cardiology", 2, 5),
        ("weekday", "Tuesday", 5, 1),
        ("weekday", "Wednesday", 6, 4),
    ],
    "size_week": [(9.0, 58.5, 0, 1439, 3, 0, 8400)],
    # The highest-scoring slot is Monday at minute 480, which lowers the score by 480,000.
    "best_reps_per_contact": [
        (10, 1, "Z", 1, "Alpha", 0, 60_000),
        (10, 2, "a", 3, "Alpha", 0, -1_273_334),
        (20, 1, "a", 4, "Beta", 0, 1_060_000),
        (20, 2, "Z", 5, "Alpha", 0, 393_334),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        visits=VISITS,
        bookings=BOOKINGS,
        scorecard=[
            {"term": term, "champion": weight, "challenger": 0}
            for term, weight in MODEL_TERMS.items()
        ],
        rep_weights=[{"rep": "Z", "champion": 1_333_334, "challenger": 0}],
    )
    return lambda name: get_all_queries()[name](spark, data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(run, name):
    assert rows(run(name)) == EXPECTED[name]


def test_probability_equal_to_threshold_is_predicted_negative(run):
    assert rows(run("threshold_sweep").filter("threshold_pct IN (9, 49, 50, 83)")) == [
        (9, 2, 3, 0, 0, 1.0, 0.0),
        (49, 2, 2, 0, 1, 1.0, 1 / 3),
        (50, 1, 1, 1, 2, 0.5, 2 / 3),
        (83, 0, 0, 2, 3, 0.0, 1.0),
    ]


def test_cube_counts_distinct_contacts_per_group(run):
    cube = run("reach_rate_cube")
    assert cube.count() == 16
    assert rows(
        cube.filter("specialty IS NULL AND product IS NULL").drop(
            "specialty", "product"
        )
    ) == [
        (None, 5, 2, 2, 0.4),
        ("Z", 3, 2, 1, 1 / 3),
        ("a", 2, 2, 1, 0.5),
    ]


def test_dense_vector_contains_one_hot_and_scaled_features(run):
    # The standard deviations are sqrt(0.96) for the visit counts and sqrt(8/75) for the success rates.
    expected = [1, 0, 1, 0, 1, 0, 1 / math.sqrt(0.96), 1 / math.sqrt(8 / 75)]
    assert rows(run("densify_features").filter("visit_id = 4")) == [
        (4, 1.0, 1, approx(expected))
    ]


def test_call_sheets_start_at_earliest_observed_minute(run):
    columns = (
        "plan_rank",
        "rep",
        "call_no",
        "slot_weekday",
        "call_time",
        "contact_name",
        "n_visits",
        "score",
    )
    assert rows(run("observed_day_call_sheets"), *columns) == [
        (1, "a", 1, "Monday", "00:00:00", "Dr Two", 1, 1_540_000),
        (2, "Z", 1, "Monday", "00:00:00", "Dr One", 3, 540_000),
    ]
