import numpy as np

from callplan.operators import sketches
from tests.builders import table
from tests.support import rows


def test_approx_distinct_contacts_are_within_tolerance_and_deduplicated_across_reps(
    spark,
):
    visits = spark.range(300_000).selectExpr(
        "CASE WHEN id < 4 THEN 'small' WHEN id < 2000 THEN 'medium' WHEN id % 9 > 0 THEN 'large' END AS rep",
        "if(id = 1, NULL, id % 100000) AS contact_id",
    )
    valid_visits = visits.dropna().toPandas()
    estimates = sketches.approx_contacts_per_rep(visits).collect()
    assert {row.rep for row in estimates} == {"small", "medium", "large", None}
    for row in estimates:
        calls = (
            valid_visits
            if row.scope == "all"
            else valid_visits[valid_visits.rep == row.rep]
        )
        assert row.n_visits == len(calls)
        assert (
            abs(row.approx_contacts - calls.contact_id.nunique())
            <= 0.02 * calls.contact_id.nunique()
        )


def test_approx_quantiles_of_valid_durations_are_within_rank_error(spark):
    visits = spark.range(0, 60_000, numPartitions=7).selectExpr(
        "CASE id % 50 WHEN 0 THEN NULL WHEN 1 THEN -1 WHEN 2 THEN double('nan') ELSE rand(1) * 7 END AS dial_sec",
        "if(id % 70 = 0, double('inf'), exp(randn(2) * 3)) AS talk_sec",
    )
    durations = visits.toPandas().apply(
        lambda seconds: seconds.where(np.isfinite(seconds) & (seconds >= 0))
    )
    measures = {
        "dial": durations.dial_sec,
        "talk": durations.talk_sec,
        "total": durations.dial_sec + durations.talk_sec,
    }
    quantiles = sketches.approx_duration_quantiles(visits).collect()
    assert len(quantiles) == 12
    for row in quantiles:
        sorted_sec = sorted(measures[row.measure].dropna())
        assert row.n_values == len(sorted_sec)
        assert (
            abs(sorted_sec.index(row.duration_sec) - len(sorted_sec) * row.pct / 100)
            <= len(sorted_sec) / 1000
        )


def test_finds_frequent_contacts_when_cardinality_exceeds_sketch_capacity(spark):
    contact_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 1500 IN (1, 2) THEN -2 WHEN id % 3000 = 4 THEN -3 ELSE id END"
    visits = spark.range(0, 90_000, numPartitions=5).selectExpr(
        f"{contact_expr} AS contact_id"
    )
    assert rows(sketches.find_frequent_contacts(visits)) == [
        (-2, 120, 90_000),
        (-1, 30_000, 90_000),
    ]


def test_sketches_handle_empty_input(spark):
    visits = table(spark, "visits", [])
    assert rows(sketches.approx_contacts_per_rep(visits)) == [("all", None, 0, 0)]
    assert (
        rows(sketches.approx_duration_quantiles(visits), "n_values", "duration_sec")
        == [(0, None)] * 12
    )
