"""Test report invariants for training sets, model comparisons and hyperparameter searches."""

import math

import pytest
from callplan.operators.encoding import NUMERIC_FEATURES, FeatureSpace
from callplan.operators.sampling import get_class_sizes
from callplan.queries import features
from callplan.sources.store import Store
from tests.support import rows


@pytest.fixture(scope="module")
def rule_accuracy(training_set):
    """Return the balanced accuracy of the ``success_rate > 0.5`` baseline on the training split."""
    train_pdf = training_set.train.toPandas()
    return (
        ((train_pdf.success_rate > 0.5) == train_pdf.label)
        .groupby(train_pdf.label)
        .mean()
        .mean()
    )


def test_scaler_is_fitted_on_training_split_only(spark, awkward_dir, output):
    examples_df = features.build_training_set(spark, awkward_dir, output)
    assert rows(examples_df, "visit_id", "hot_positions") == rows(
        features.one_hot_encode(spark, awkward_dir)
    )
    assert rows(examples_df, "visit_id", "label", "split") == rows(
        features.stratified_split(spark, awkward_dir)
    )

    calls_pdf = examples_df.join(
        features.select_features(spark, awkward_dir), "visit_id"
    ).toPandas()
    feature_space = FeatureSpace.load(Store(spark, output).latest())
    assert set(calls_pdf.width) == {feature_space.levels.table.count() + 3}
    for raw_col, scaled_col in NUMERIC_FEATURES.items():
        train_std = calls_pdf[calls_pdf.split == "train"][raw_col].std(ddof=0)
        assert feature_space.scaler.divisors[raw_col] == pytest.approx(train_std)
        assert calls_pdf[scaled_col].tolist() == pytest.approx(
            (calls_pdf[raw_col] / train_std).tolist()
        )
