"""Test logistic regression against a reference fit using Newton's method on the dense design matrix."""

import numpy as np
import pytest
from callplan.operators.encoding import NUMERIC_FEATURES, FeatureSpace
from callplan.plans.validation import backtest
from callplan.queries import features
from tests.builders import table
from tests.support import to_dense_matrix, rows


def predict_proba(inputs, weights):
    return 1 / (1 + np.exp(-inputs @ weights[:-1] - weights[-1]))


def objective(inputs, labels, weights, c=1.0):
    p = predict_proba(inputs, weights)
    return (
        -c * np.log(np.where(labels, p, 1 - p)).sum() + weights[:-1] @ weights[:-1] / 2
    )


def fit_reference_weights(inputs, labels, c=1.0):
    design_matrix = np.column_stack([inputs, np.ones(len(inputs))])
    penalty = np.diag([1.0] * inputs.shape[1] + [0.0])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(25):
        p = predict_proba(inputs, weights)
        hessian = c * (design_matrix.T * (p * (1 - p))) @ design_matrix + penalty
        weights -= np.linalg.solve(
            hessian, c * design_matrix.T @ (p - np.asarray(labels)) + penalty @ weights
        )
    return weights


def get_weight_vector(model):
    level_weights_df = model.weights().join(
        model.space.levels.table, ["feature", "category"]
    )
    other_weights = [
        model.other_weights[name] for name in (*NUMERIC_FEATURES, "intercept")
    ]
    return np.array(
        [weight for _, weight in rows(level_weights_df, "position", "weight")]
        + other_weights
    )


def assert_near_minimum(model, vectors_df, c=1.0):
    inputs, examples = to_dense_matrix(vectors_df, model.space.levels.width)
    min_loss = objective(
        inputs, examples.label, fit_reference_weights(inputs, examples.label, c), c
    )
    assert objective(
        inputs, examples.label, get_weight_vector(model), c
    ) == pytest.approx(min_loss, rel=1e-4)


def build_design_matrix(calls_pdf, train_pdf, categorical_cols, numeric_cols):
    """One-hot encode categorical columns and scale numeric ones, using levels and divisors from ``train_pdf``."""
    one_hot_blocks = [
        calls_pdf[[name]].to_numpy() == np.array(train_pdf[name].unique())
        for name in categorical_cols
    ]
    return np.hstack(
        [
            *one_hot_blocks,
            calls_pdf[list(numeric_cols)]
            / train_pdf[list(numeric_cols)].std(ddof=0).replace(0, 1),
        ]
    )


def test_backtest_handles_empty_input(spark, output):
    assert backtest(table(spark, "visits", []), output).isEmpty()
