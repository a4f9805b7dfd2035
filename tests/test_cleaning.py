"""Hand-checked test cases for validation, profiling and contact history."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from callplan.functions import dates
from callplan.operators import cleaning, history
from callplan.operators.groups import Groups
from callplan.plans import intake
from callplan.sources.store import Store
from tests.builders import MISSED, REACHED, table, make_visit
from tests.support import column, configured, rows

FIELDS = (
    "rep",
    "contact_id",
    "contact_name",
    "date_raw",
    "time_raw",
    "outcome",
    "dial_sec",
)
CALLS = [
    ("B", 10, "c1", "2023-02-27", "08:00:00", REACHED, 2.5),
    ("A", 10, "c1", "29.02.2023", "09:15:59", MISSED, 6.9),
    ("A", 20, "c2", "2023-03-01", "19:23:00", "Ulasilmadi", 1.0),
    ("A", 30, "c3", "2023-03-05", "12:30:00", REACHED, float("nan")),
    ("B", 31, "c3", "15.03.2023", "10:00:00", REACHED, None),
    ("A", 40, "c4", "2023-03-06", "08:00:00", REACHED, 4.0),
]


@pytest.fixture
def log(spark):
    return table(
        spark,
        "visits",
        [
            make_visit(visit_id, **dict(zip(FIELDS, call)))
            for visit_id, call in enumerate(CALLS, 1)
        ],
    )


def test_date_repair_rules(spark):
    cases = {
        "2023-03-15": ("iso", date(2023, 3, 15), date(2023, 3, 15)),
        "15.03.2023": ("dotted", date(2023, 3, 28), date(2023, 3, 15)),
        "29.02.2023": ("dotted", date(2023, 2, 28), date(2023, 2, 28)),
        "30.2.2024": ("dotted", date(2024, 2, 28), date(2024, 2, 29)),
        "0.4.2023": ("dotted", date(2023, 4, 28), date(2023, 4, 1)),
        "1.1.0000": ("bad", None, None),
        **dict.fromkeys(
            ["2023-02-30", "2023-03-15\n", "0000-01-01", "1.13.2023", "", None],
            ("bad", None, None),
        ),
    }
    repaired_df = cleaning.repair_dates(
        table(spark, "visits", [make_visit(1, date_raw=raw_date) for raw_date in cases])
    )
    assert {
        row.date_raw: (row.kind, row.date_day28, row.date_clamped)
        for row in repaired_df.collect()
    } == cases


def test_rejects_unknown_repair_rule(spark):
    with pytest.raises(ValueError, match="unknown date repair rule"):
        dates.try_parse_date("date_raw", "nearest")


def test_strict_parsing_error_includes_invalid_date(spark, log):
    assert cleaning.parse_dates(log, strict=True).filter("visit_date IS NULL").isEmpty()
    with pytest.raises(PySparkException, match="unreadable date in date_raw: tbc"):
        cleaning.parse_dates(
            table(spark, "visits", [make_visit(1, date_raw="tbc")]), strict=True
        ).collect()


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_derived_columns_are_independent_of_session_time_zone(spark, log, zone):
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        calls_df = cleaning.clean_visits(log, rule="clamp")
        assert column(calls_df, "weekday") == [
            "Monday",
            "Tuesday",
            "Wednesday",
            "Sunday",
            "Wednesday",
            "Monday",
        ]
        assert column(calls_df, "minute_of_day") == [480, 555, 1163, 750, 600, 480]


def test_both_missed_outcome_spellings_map_to_not_reached(log):
    assert column(cleaning.clean_visits(log), "reached") == [
        True,
        False,
        False,
        True,
        True,
        True,
    ]


def test_history_key_defaults_to_contact_name(log):
    by_name_df = history.enrich_log(log)
    by_id_df = history.enrich_log(log, key="contact_id")
    assert column(by_name_df, "n_visits") == [2, 2, 1, 2, 2, 1]
    assert column(by_name_df, "success_rate") == [0.5, 0.5, 0, 1, 1, 1]
    assert column(by_id_df, "n_visits") == [2, 2, 1, 1, 1, 1]


def test_held_out_outcomes_do_not_leak_into_history(log):
    calls_df = cleaning.clean_visits(log)
    enriched_df = history.with_fitted_contact_stats(
        calls_df, Groups.of(log, "contact_name"), fitting=calls_df.visit_id <= 3
    )
    assert column(enriched_df, "n_visits") == [2, 2, 1, 0, 0, 0]
    assert column(enriched_df, "success_rate") == [0.5, 0.5, 0, 1 / 3, 1 / 3, 1 / 3]


def test_profile_tables(spark, log, output):
    assert rows(intake.profile_log(log, output)) == [(6, 2, 4, 2, 4, 2, 2)]
    store = Store(spark, output)
    assert rows(store.read("null_profile").filter("any_missing")) == [
        ("dial_sec", 2, True),
        ("note", 6, True),
    ]
    assert rows(store.read("visits_per_rep")) == [("A", 2, 2, 4), ("B", 1, 1, 2)]
    assert column(
        store.read("visits_per_contact"), "visit_rank", order="contact_name"
    ) == [1, 3, 1, 3]
    assert column(store.read("visits_per_weekday"), "n_visits", order="weekday_no") == [
        2,
        2,
        1,
        0,
        0,
        0,
        1,
    ]


def test_invalid_calls_are_quarantined_with_all_invalid_columns(spark, output):
    calls = [
        make_visit(1, rep="", dial_sec=None),
        make_visit(2, outcome=None, rep=None, time_raw="24:00:00"),
    ]
    assert column(
        intake.validate_log(table(spark, "visits", calls), output), "visit_id"
    ) == [1]
    quarantine_df = Store(spark, output).read("quarantine")
    assert rows(quarantine_df, "visit_id", "bad_columns") == [
        (2, ["rep", "time_raw", "outcome"])
    ]


def test_row_count_mismatch_aborts_publish(spark, output, monkeypatch):
    monkeypatch.setattr(intake, "rejected", lambda visits: visits.filter("false"))
    with pytest.raises(RuntimeError, match="do not add up"):
        intake.validate_log(
            table(spark, "visits", [make_visit(1), make_visit(2, rep=None)]), output
        )
    assert Store(spark, output).is_empty()
