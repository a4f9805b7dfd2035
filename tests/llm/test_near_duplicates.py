import random
from itertools import combinations

import numpy as np
import pytest

from callplan.llm import near_duplicates
from callplan.llm.minhash import BandHasher, choose_bands, hash_shingles
from callplan.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus,
    generate_text,
)
from tests.support import rows


def brute_force_near_duplicates(documents, shingle_size, threshold_percent=80):
    shingles = {}
    for doc_id, text in documents:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
            if words
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if (
            left
            and right_id not in components[left_id]
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in shingles
    )


def generate_near_duplicates(seed, n_clusters, cluster_size):
    """Generate clusters by randomly editing earlier members, so similarities fall on both sides of the threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(n_clusters):
        members = [generate_text(cluster_id, rng.randint(1, 60)).split()]
        while len(members) < cluster_size:
            words = list(rng.choice(members))
            for _ in range(rng.randint(0, 4)):
                start = rng.randint(0, len(words))
                words[start : start + rng.randint(0, 2)] = [
                    f"w{rng.randrange(9)}"
                ] * rng.randint(0, 1)
            members.append(words)
        texts += map(" ".join, members)
    return list(zip(rng.sample(range(-9000, 9000), len(texts)), texts))


@pytest.mark.parametrize(("width", "percent"), [(2, 80), (5, 80), (1, 60), (2, 100)])
def test_groups_match_brute_force(spark, width, percent):
    documents = generate_near_duplicates(width, 12, 50)
    groups_df = find_near_duplicate_groups(
        make_corpus(spark, documents), SimilarityConfig(width, percent / 100)
    )
    assert rows(groups_df) == brute_force_near_duplicates(documents, width, percent)


def test_skewed_groups_match_brute_force_when_split(spark, cramped):
    documents = generate_near_duplicates(0, 2, 35) + [
        (10_000 + i, generate_text(99, 30)) for i in range(40)
    ]
    assert rows(
        find_near_duplicate_groups(make_corpus(spark, documents), SimilarityConfig(2))
    ) == brute_force_near_duplicates(documents, 2)


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark):
    documents = [
        (1, "a b c d e"),
        (2, "A b\tc\nd e f"),
        (3, "p q r s"),
        (4, "p q r s t"),
        (5, "é"),
        (6, "É"),
    ]
    groups_df = find_near_duplicate_groups(
        make_corpus(spark, documents), SimilarityConfig(2)
    )
    assert rows(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 6),
    ]


def test_candidate_edge_count_is_linear_in_group_size(spark, monkeypatch):
    original_confirm = near_duplicates._confirm
    edge_counts = []
    words = generate_text(0, 150).split()
    monkeypatch.setattr(
        near_duplicates,
        "_confirm",
        lambda *args: edge_counts.append(args[0].count()) or original_confirm(*args),
    )
    rng = random.Random(0)
    variants = [
        [f"w{rng.random()}" if rng.random() < 0.03 else word for word in words]
        for _ in range(600)
    ]
    documents = list(enumerate(map(" ".join, [*variants, words])))
    assert rows(
        find_near_duplicate_groups(make_corpus(spark, documents), SimilarityConfig(2))
    ) == brute_force_near_duplicates(documents, 2)
    assert sum(edge_counts) < 20 * len(documents)


def test_handles_edge_case_rows(odd):
    assert rows(find_near_duplicate_groups(odd), "doc_id", "component_id", "kept") == [
        *[(None, None, True)] * 2,
        (-(2**63), -(2**63), True),
        (1, -(2**63), False),
        *[
            (doc_id, doc_id, True)
            for doc_id in (2, 3, 4, 5, 6, 6, 7, 7, 10, 11, 2**63 - 1)
        ],
    ]


def test_keeps_one_row_per_group(odd):
    deduplicated_df = drop_near_duplicates(odd)
    assert deduplicated_df.schema == odd.schema
    assert [row[0] for row in rows(deduplicated_df, "doc_id")] == [
        None,
        None,
        -(2**63),
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        10,
        11,
        2**63 - 1,
    ]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_handles_empty_input(empty):
    assert drop_near_duplicates(empty).isEmpty()


@pytest.mark.parametrize("size", [5, 100, 5000])
def test_densified_minhash_estimates_jaccard_similarity(size):
    hasher = BandHasher(*choose_bands(0.8, 1e-7), seed=0)
    estimates = []
    for trial in range(40):
        words = [f"{trial}-{i}".encode() for i in range(size)]
        full_hashes, subset_hashes = (
            hash_shingles(b" ".join(doc_words), 1)
            for doc_words in (words, words[size // 5 :])
        )
        estimates.append(
            np.mean(hasher.signature(full_hashes) == hasher.signature(subset_hashes))
        )
        assert (hasher.buckets(full_hashes) == hasher.buckets(subset_hashes)).any()
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.015)
