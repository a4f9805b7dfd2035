"""Tests for quality filtering. All low-quality and toxic text is synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd

from callplan.llm import queries
from callplan.llm.decision_list import Condition, RuleLearner, DecisionList, Rule
from callplan.llm.quality import QualityRules, learn_quality_rules
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_corpus,
    sort_rows,
    generate_text,
)
from tests.support import rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def reference_quality_metrics(documents):
    for doc_id, text in documents:
        text = text or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), text.split("\n")
        n_dup_lines = sum(
            bool(line.strip(" \t\v\f\r")) and line in lines[:i]
            for i, line in enumerate(lines)
        )
        ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        n_repeat_words = len(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        )
        base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
        yield doc_id, len(words), len("".join(words)), len(
            re.findall(r"[#*$%&|<>]", text)
        ), n_dup_lines, n_repeat_words, base_failed


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b\n", "é#\t", "\n", "\x1c", "\r\n"]
    documents = EDGE_CASE_DOCUMENTS + [
        (100 + n, "".join(rng.choices(fragments, k=rng.randrange(200))))
        for n in range(300)
    ]
    assert rows(
        QualityRules().judge(make_corpus(spark, documents)), *BASE_COLUMNS
    ) == sort_rows(reference_quality_metrics(documents))


def test_sample_matches_reference(spark, sample_dir, sample_documents):
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert rows(result_df, *BASE_COLUMNS) == sort_rows(
        reference_quality_metrics(sample_documents)
    )
    assert result_df.where("kept <> (NOT base_failed AND rule IS NULL)").isEmpty()


def test_rules_generalize_to_held_out_documents(spark, larger_sample_dir):
    documents_df, labels_df = (
        queries.read_corpus_table(spark, larger_sample_dir, name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(documents_df, labels_df.where("doc_id % 4 > 0"))
    held_out_pdf = rules.judge(
        documents_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id")
    ).toPandas()
    assert (
        held_out_pdf.query(
            "quality == 1 and toxic == 0 and not base_failed"
        ).kept.mean()
        > 0.95
    )
    assert held_out_pdf.query("quality == 0").kept.mean() < 0.15


def test_toxic_stems_are_learned_from_a_bounded_sample(spark):
    documents = [
        (n, generate_text(n, 40) + (f" Grumbl{'aeiou'[n % 5]}!" if n % 4 == 0 else ""))
        for n in range(400)
    ]
    labels_df = spark.createDataFrame(
        [(n, 1, int(n % 4 == 0)) for n in range(300)], LABELS_SCHEMA
    )
    rules = learn_quality_rules(
        make_corpus(spark, documents), labels_df, max_examples=150
    )
    assert [str(rule).split(":")[0] for rule in rules.decisions.rules] == ["toxic"]
    assert rows(rules.filter(make_corpus(spark, documents))) == [
        row for row in documents if row[0] % 4
    ]


def test_sequential_covering_learns_conjunction_despite_label_noise():
    rng = np.random.default_rng(0)
    examples = pd.DataFrame(rng.random((6000, 4)), columns=[*"abcd"])
    true_labels = (
        (examples.a > 0.6) & (examples.b <= 0.5) | (examples.c > 0.9)
    ).to_numpy()
    decision_list = RuleLearner().learn(
        examples[:3000], {"bad": (true_labels ^ (rng.random(6000) < 0.03))[:3000]}
    )
    predictions = np.any(
        [rule.covers(examples) for rule in decision_list.rules], axis=0
    )
    assert (predictions == true_labels)[3000:].mean() > 0.98 and len(
        decision_list.rules
    ) <= 4
    assert DecisionList.from_json(decision_list.to_json()) == decision_list


def test_first_matching_rule_takes_precedence(spark):
    rules = Rule("x", (Condition("id", True, 1), Condition("id", False, 2))), Rule(
        "y", (Condition("id", True, 0),)
    )
    matches = rows(spark.range(4).withColumn("rule", DecisionList(rules).first_match()))
    assert matches == [
        (0, None),
        (1, "y: id > 0"),
        (2, "x: id > 1 and id <= 2"),
        (3, "y: id > 0"),
    ]


def test_handles_edge_case_rows_and_labels(spark, odd):
    labels = [
        (1, 1, 0),
        (1, 0, None),
        (2, None, None),
        (None, 0, 1),
        (6, 1, 0),
        (7, 1, 1),
        (404, 0, 0),
    ]
    filtered_df = learn_quality_rules(
        odd, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).filter(odd)
    assert rows(filtered_df, "doc_id") == sort_rows(
        row[:1] for row in reference_quality_metrics(EDGE_CASE_DOCUMENTS) if not row[-1]
    )
    assert_conflicting_columns_preserved(filtered_df)


def test_handles_empty_training_data(spark, odd, empty):
    assert (
        learn_quality_rules(odd, spark.createDataFrame([], "doc_id long, quality int"))
        == QualityRules()
    )
    assert (
        learn_quality_rules(empty, spark.createDataFrame([(1, 0, 1)], LABELS_SCHEMA))
        .filter(empty)
        .isEmpty()
    )
