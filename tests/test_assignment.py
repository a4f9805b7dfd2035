"""Test the distributed assignment algorithms against a sequential greedy reference implementation."""

import random
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callplan.assignment import auction, dense, greedy, passes
from callplan.assignment.additive import (
    RepSlots,
    assign_additive,
    select_best_visit_per_pair,
)
from callplan.assignment.auction import assign_near_optimal
from callplan.assignment.dense import assign_dense
from callplan.assignment.greedy import OFFER_COLUMNS, explain_rejections, greedy_assign
from callplan.settings import TASK_ROWS
from callplan.sources.scratch import materialize
from tests.support import configured, reference_greedy_assign, rows

OFFER_SCHEMA = (
    "contact_id bigint, visit_id bigint, rep string, slot_no int, score bigint"
)

# Calls are (rep, contact, score) tuples. The narrow value ranges make ties and conflicts common.
small_assignment_strategy = st.lists(
    st.tuples(st.sampled_from("ABC"), st.integers(0, 9), st.integers(-2, 3)),
    max_size=40,
)


def generate_team_calls(seed: int, num_teams: int) -> list[tuple[int, str, int]]:
    """Generate (visit_id, rep, contact_id) calls for independent random teams, so one Spark run tests them all."""
    rng = random.Random(seed)
    pairs = []
    for team in range(num_teams):
        num_reps = rng.randint(1, 4)
        num_contacts = rng.randint(1, 14)
        for _ in range(rng.randint(1, 30)):
            pairs.append(
                (
                    f"rep {team}.{rng.randrange(num_reps)}",
                    100 * team + rng.randrange(num_contacts),
                )
            )
    return [
        (visit_id, *pair)
        for visit_id, pair in zip(rng.sample(range(-9000, 9000), len(pairs)), pairs)
    ]


def with_hot_keys(calls: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """Add skew by moving about a third of the calls to one rep and about a third to one contact."""
    rng = random.Random(0)
    return [
        (
            visit_id,
            "desk" if rng.random() < 1 / 3 else rep,
            -1 if rng.random() < 1 / 3 else contact,
        )
        for visit_id, rep, contact in calls
    ]


def make_scored_offers(
    calls: list[tuple[int, str, int]], score_range: range = range(-2, 9)
) -> list[tuple]:
    rng = random.Random(1)
    return [
        (contact, visit_id, rep, slot_no, rng.choice(score_range))
        for visit_id, rep, contact in calls
        for slot_no in rng.sample([-1, 0, 1, 9000], rng.randint(1, 3))
    ]


def check_greedy(spark, offers, schema=OFFER_SCHEMA):
    assert rows(
        greedy_assign(spark.createDataFrame(offers, schema))
    ) == reference_greedy_assign(offers)


def check_additive(spark, calls, gains, closed_slots_by_rep=None):
    """Check additive assignment of (visit_id, rep, contact_id, base_score) calls against the greedy reference."""
    calls_df = spark.createDataFrame(
        calls, "visit_id bigint, rep string, contact_id bigint, base_score bigint"
    )
    closed_slots_df = closed_slots_by_rep and spark.createDataFrame(
        closed_slots_by_rep.items(), "rep string, closed_slots array<int>"
    )
    schedule_df = assign_additive(
        materialize(select_best_visit_per_pair(calls_df)),
        RepSlots(gains, closed_slots_df),
    )
    assert rows(schedule_df, *OFFER_COLUMNS) == reference_greedy_assign(
        (contact, visit_id, rep, slot_no, base_score + gain)
        for visit_id, rep, contact, base_score in calls
        for slot_no, gain in enumerate(gains)
        if slot_no not in (closed_slots_by_rep or {}).get(rep, [])
    )


def check_dense(spark, calls, slots=4):
    """Check dense assignment using random integer profiles, so that calls rank the slots differently."""
    rng = np.random.default_rng(2)
    slot_weights = rng.integers(-2, 3, (2, slots)).astype(float)
    calls = [(*call, rng.integers(-2, 3, 2).astype(float).tolist()) for call in calls]
    calls_df = spark.createDataFrame(
        calls, "visit_id bigint, rep string, contact_id bigint, profile array<double>"
    )
    assert rows(
        assign_dense(calls_df, lambda profile: profile @ slot_weights, slots),
        *OFFER_COLUMNS,
    ) == reference_greedy_assign(
        (contact, visit_id, rep, slot_no, score)
        for visit_id, rep, contact, profile in calls
        for slot_no, score in enumerate(profile @ slot_weights)
    )


@pytest.fixture
def pass_count(monkeypatch):
    """Return a list that records one entry per ``resolve_assignments`` pass."""
    states = []

    def materialize_spy(df):
        if "settled" in df.columns:
            states.append(df)
        return materialize(df)

    monkeypatch.setattr(passes, "materialize", materialize_spy)
    return states


class TestListedOffers:
    def test_contact_can_be_assigned_to_lower_scoring_rep(self, spark):
        calls = [
            (1, "A", 10, 95),
            (2, "A", 20, 90),
            (3, "B", 20, 80),
            (4, "A", 30, 60),
            (5, "A", 40, 60),
        ]
        offers = [
            (c, visit, rep, slot, score - 25 * slot)
            for visit, rep, c, score in calls
            for slot in (0, 1)
        ]
        accepted_df = greedy_assign(spark.createDataFrame(offers, OFFER_SCHEMA))
        assert rows(accepted_df, "visit_id", "slot_no") == [(1, 0), (3, 0), (4, 1)]

    @given(small_assignment_strategy)
    def test_matches_reference_on_small_inputs(self, spark, calls):
        check_greedy(
            spark,
            [
                (c, visit, rep, visit % 3, score)
                for visit, (rep, c, score) in enumerate(calls)
            ],
        )

    def test_matches_reference_for_many_teams(self, spark):
        check_greedy(spark, make_scored_offers(generate_team_calls(3, 300)))

    def test_hot_keys_over_multiple_passes(self, spark, cramped):
        check_greedy(
            spark, make_scored_offers(with_hot_keys(generate_team_calls(4, 40)))
        )

    def test_sequential_scan_skips_dominant_offers_and_their_conflicts(
        self, spark, any_limits, monkeypatch
    ):
        scanned_ids, original_walk = [], greedy._walk

        def walk_spy(offers_df):
            scanned_ids.extend(rows(offers_df, "visit_id"))
            return original_walk(offers_df)

        monkeypatch.setattr(greedy, "_walk", walk_spy)
        dominant_offer = (1, 1, "A", 0, 9)
        same_contact = (1, 2, "B", 0, 8)
        same_rep_slot = (2, 3, "A", 0, 7)
        check_greedy(
            spark, [dominant_offer, same_contact, same_rep_slot, (2, 4, "B", 0, 6)]
        )
        assert set(scanned_ids) == {(4,)}

    def test_extreme_and_fractional_scores(self, spark):
        check_greedy(
            spark,
            [
                (1, 1, "A", 0, -(2**63)),
                (1, 2, "B", 0, 2**63 - 1),
                (2, 3, "A", 0, -(2**63)),
            ],
        )
        fractional_offers = [
            (*offer[:4], offer[4] / 7)
            for offer in make_scored_offers(generate_team_calls(5, 20))
        ]
        check_greedy(
            spark,
            fractional_offers,
            OFFER_SCHEMA.replace("score bigint", "score double"),
        )

    def test_long_conflict_chain_converges_in_few_passes(self, spark, pass_count):
        chain = [((i + 1) // 2, i, f"rep {i // 2}", 0, -i) for i in range(600)]
        with configured(spark, {TASK_ROWS.key: 100}):
            check_greedy(spark, chain)
        assert len(pass_count) <= 3

    def test_chain_exceeding_task_limit_resolves_one_batch_per_pass(
        self, spark, pass_count
    ):
        chain = [((i + 1) // 2, i, f"rep {i // 2}", 0, -i) for i in range(900)]
        with configured(spark, {TASK_ROWS.key: 60}):
            check_greedy(spark, chain)
        assert len(pass_count) <= 2 + 900 / (60 * passes.CHAIN_ALLOWANCE)

    def test_ignores_duplicates_and_offers_with_nulls(self, spark):
        offers = [(1, 1, "A", 0, 5)] * 3 + [
            (None, 2, "A", 0, 9),
            (2, 3, None, 0, 9),
            (3, 4, "A", 0, None),
        ]
        offers_df = spark.createDataFrame(offers, OFFER_SCHEMA)
        assert rows(greedy_assign(offers_df)) == [(1, 1, "A", 0, 5)]
        assert explain_rejections(offers_df).isEmpty()


class TestAdditiveScores:
    @settings(max_examples=5)
    @given(
        small_assignment_strategy, st.lists(st.integers(-2, 2), min_size=1, max_size=5)
    )
    def test_matches_reference_on_small_inputs(self, spark, calls, gains):
        check_additive(
            spark, [(visit, *call) for visit, call in enumerate(calls)], gains
        )

    def test_matches_reference_for_many_teams_with_closed_slots(self, spark):
        rng = random.Random(6)
        calls = [(*call, rng.randrange(8)) for call in generate_team_calls(6, 300)]
        closed_slots_by_rep = {
            rep: rng.sample(range(6), rng.randint(0, 6)) for _, rep, _, _ in calls[::9]
        }
        check_additive(spark, calls, [0, 3, 3, -4, 1, 2], closed_slots_by_rep)

    def test_hot_keys_over_multiple_passes(self, spark, cramped, pass_count):
        rng = random.Random(7)
        calls = [
            (*call, rng.randrange(40))
            for call in with_hot_keys(generate_team_calls(7, 40))
        ]
        check_additive(
            spark, calls, [0, 3, 3, -4, 1, 2], {"desk": [1], "rep 0.0": [0, 5]}
        )
        assert len(pass_count) > 1

    def test_two_reps_with_shared_contacts_converge_in_few_passes(
        self, spark, pass_count
    ):
        calls = [
            (2 * contact + i, rep, contact, 0)
            for contact in range(300)
            for i, rep in enumerate("AB")
        ]
        with configured(spark, {TASK_ROWS.key: 400}):
            check_additive(spark, calls, list(range(120)))
        assert len(pass_count) <= 3

    @pytest.mark.parametrize(
        ("contact_spread", "rep_spread"), [(4000, 1), (1, 1), (300, 300)]
    )
    def test_component_exceeding_task_limit_converges_in_few_passes(
        self, spark, pass_count, contact_spread, rep_spread
    ):
        rng = random.Random(8)
        rep_weights = [rng.randrange(rep_spread) for _ in range(12)]
        calls = [
            (3 * contact + i, f"rep {rep}", contact, contact_score + rep_weights[rep])
            for contact, contact_score in enumerate(
                rng.choices(range(contact_spread), k=800)
            )
            for i, rep in enumerate(rng.sample(range(12), 3))
        ]
        with configured(spark, {TASK_ROWS.key: 150}):
            check_additive(
                spark, calls, rng.choices(range(900), k=80), {"rep 0": list(range(70))}
            )
        assert 2 < len(pass_count) <= 3 + len(calls) / (150 * passes.CHAIN_ALLOWANCE)


class TestScoresPerSlot:
    def test_matches_reference_for_many_teams(self, spark):
        check_dense(spark, generate_team_calls(8, 200))

    def test_rep_and_teams_exceeding_block_size(self, spark, cramped):
        check_dense(spark, with_hot_keys(generate_team_calls(9, 40)))

    def test_reps_with_shared_contacts(self, spark):
        calls = [
            (2 * contact + i, rep, contact)
            for contact in range(300)
            for i, rep in enumerate("AB")
        ]
        check_dense(spark, calls, slots=120)

    def test_raises_when_pass_makes_no_progress(self, spark, monkeypatch):
        original_with_rivals = dense._with_rivals
        monkeypatch.setattr(
            dense,
            "_with_rivals",
            lambda calls, assigned, groups: original_with_rivals(
                calls, assigned.limit(0), groups
            ),
        )
        block_per_rep_exprs = "rep", "bigint(1) AS load", "xxhash64(rep) AS block"
        monkeypatch.setattr(
            dense,
            "team_blocks",
            lambda calls, groups: calls.selectExpr(*block_per_rep_exprs),
        )
        with pytest.raises(passes.AssignmentError, match="stuck"):
            check_dense(spark, [(1, "A", 1), (2, "B", 1)])

    def test_empty_input(self, spark):
        check_dense(spark, [])


def brute_force_max_score(offers: list[tuple]) -> int:
    """Return the maximum total score of any conflict-free assignment, using exhaustive search over rep slots."""
    rep_slots = sorted({offer[2:4] for offer in offers})

    @cache
    def get_max_score(index: int, used_contacts: frozenset) -> int:
        if index == len(rep_slots):
            return 0
        available = (
            offer
            for offer in offers
            if offer[2:4] == rep_slots[index] and offer[0] not in used_contacts
        )
        return max(
            [
                get_max_score(index + 1, used_contacts),
                *(
                    offer[4] + get_max_score(index + 1, used_contacts | {offer[0]})
                    for offer in available
                ),
            ]
        )

    return get_max_score(0, frozenset())


class TestNearOptimal:
    def check(self, spark, offers, optimum):
        accepted = rows(
            assign_near_optimal(spark.createDataFrame(offers, OFFER_SCHEMA))
        )
        contacts = {offer[0] for offer in accepted}
        rep_slots = {offer[2:4] for offer in accepted}
        positive_offers = {offer for offer in offers if offer[4] > 0}
        assert len(accepted) == len(contacts) == len(rep_slots)
        assert set(accepted) <= positive_offers
        assert all(
            offer[0] in contacts or offer[2:4] in rep_slots for offer in positive_offers
        )
        assert sum(offer[4] for offer in accepted) >= 0.98 * optimum

    def test_finds_optimum_when_greedy_is_suboptimal(self, spark):
        self.check(
            spark, [(1, 1, "A", 0, 101), (1, 2, "B", 0, 100), (2, 3, "A", 0, 100)], 200
        )

    def test_against_exhaustive_search(self, spark, any_limits):
        calls = [
            (visit_id, rep, contact - contact % 100 // 7 * 7)
            for visit_id, rep, contact in generate_team_calls(10, 25)
        ]
        offers = make_scored_offers(calls, range(-100, 1000))
        optimum = sum(
            brute_force_max_score(
                [offer for offer in offers if offer[0] // 100 == team]
            )
            for team in range(25)
        )
        self.check(spark, offers, optimum)

    def test_slots_consider_contacts_beyond_shortlist(self, spark):
        offers = [
            (contact, contact, "A", slot_no, 1000 - contact)
            for contact in range(150)
            for slot_no in range(100)
        ]
        self.check(spark, offers, sum(1000 - contact for contact in range(100)))

    def test_reps_with_identical_offers(self, spark):
        scores = {
            (contact, slot): 900 + contact * slot % 50
            for contact in range(12)
            for slot in range(12)
        }
        offers = [
            (c, 3 * c + rep, f"rep {rep}", slot, s)
            for (c, slot), s in scores.items()
            for rep in range(3)
        ]
        self.check(
            spark,
            offers,
            sum(
                max(scores[contact, slot] for slot in range(12))
                for contact in range(12)
            ),
        )

    def test_raises_when_auction_assigns_nothing(self, spark, monkeypatch):
        original_sell = auction._sell
        monkeypatch.setattr(auction, "PASSES_BY_REP", -1)
        monkeypatch.setattr(
            auction, "_sell", lambda *args: original_sell(*args).limit(0)
        )
        with pytest.raises(passes.AssignmentError, match="stuck at 0.0%"):
            self.check(spark, [(1, 1, "A", 0, 5)], 5)

    def test_ignores_non_positive_scores(self, spark):
        self.check(spark, [(1, 1, "A", 0, 0), (2, 2, "A", 1, -4)], 0)


def test_resolve_assignments_raises_when_pass_makes_no_progress(spark, cramped):
    offers_df = spark.createDataFrame(
        [(1, visit, "A", 0, 0) for visit in range(500)], OFFER_SCHEMA
    )

    def mark_all_unresolved(pending_df, *groups):
        return pending_df.selectExpr("*", "false AS settled")

    with pytest.raises(passes.AssignmentError, match="stuck with 500"):
        passes.resolve_assignments(
            offers_df,
            ["rep"],
            mark_all_unresolved,
            lambda pending_df: pending_df,
            lambda pending_df, size: pending_df,
        )


@pytest.mark.parametrize("second_call", [(1, 2, "B", 1, 0), (2, 2, "A", 0, 0)])
def test_rejects_duplicate_contact_or_rep_slot(spark, second_call):
    schedule_df = spark.createDataFrame([(1, 1, "A", 0, 0), second_call], OFFER_SCHEMA)
    with pytest.raises(passes.AssignmentError):
        passes.check_conflict_free(schedule_df, ["rep", "slot_no"])
