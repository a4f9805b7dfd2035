"""Validate the logistic model by comparing feature sets and backtesting on later calls."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format, lit

from callplan.functions.outcomes import is_predicted_positive
from callplan.models.logistic import LogisticModel, fit_logistic
from callplan.operators import metrics
from callplan.operators.cleaning import clean_visits
from callplan.operators.encoding import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    FeatureSet,
    FeatureSpace,
    Levels,
    Scaler,
    select_features,
    with_label,
)
from callplan.operators.groups import Groups
from callplan.operators.history import (
    HISTORY_KEY,
    with_contact_stats,
    with_fitted_contact_stats,
    extended_features,
)
from callplan.operators.sampling import (
    build_undersampling_mask,
    get_class_sizes,
    stratified_split,
)
from callplan.plans.modelling import predict_with_all, write_evaluation
from callplan.session import run_in_parallel
from callplan.sources.scratch import materialize, scratch_scope
from callplan.sources.store import Store

FEATURE_SETS = {
    "base": FeatureSet(),
    "month": FeatureSet(categories=(*CATEGORICAL_FEATURES, "month_no")),
    "rep_rate": FeatureSet(numbers=(*NUMERIC_FEATURES, "rep_success_rate")),
    "both": FeatureSet(
        (*CATEGORICAL_FEATURES, "month_no"), (*NUMERIC_FEATURES, "rep_success_rate")
    ),
}


@scratch_scope()
def compare_feature_sets(
    visits: DataFrame,
    output: str,
    feature_sets: Mapping[str, FeatureSet] = FEATURE_SETS,
) -> DataFrame:
    """Fit a logistic model per feature set, using the same train/test split and balanced sample for each.

    Publishes each model in a section named after its feature set, plus the evaluation and returned ``predictions``.
    """
    by_contact, by_rep = Groups.several(visits, [HISTORY_KEY], ["rep"])
    calls = extended_features(
        by_rep.pin(
            with_contact_stats(_get_labelled_calls_with_dates(visits), by_contact)
        ),
        by_rep,
    )
    calls = calls.withColumn("month_no", col("month_no").cast("string"))
    examples = stratified_split(
        materialize(
            select_features(calls, "visit_id", "label", "month_no", "rep_success_rate")
        )
    )
    train_df = examples.filter("split = 'train'")
    examples = examples.withColumn(
        "used", (col("split") == "train") & build_undersampling_mask(train_df)
    )

    with Store(visits.sparkSession, output).publish() as version:

        def fit_and_save(name: str) -> LogisticModel:
            space = FeatureSpace(
                Levels.fit(examples, feature_sets[name]),
                Scaler.fit(train_df, feature_sets[name]),
            )
            model = fit_logistic(examples.filter("used"), space)
            version.section(name).write_all(model.tables())
            return model

        models = run_in_parallel(
            version.spark, [partial(fit_and_save, name) for name in feature_sets]
        )
        predictions = predict_with_all(
            dict(zip(feature_sets, models)), examples
        ).selectExpr(
            "visit_id",
            "model_name AS feature_set",
            "label",
            "split",
            "used",
            "p_success",
            "predicted",
        )
        predictions = version.write("predictions", predictions)
        write_evaluation(version, predictions, "feature_set")
        return predictions


@scratch_scope()
def backtest(visits: DataFrame, output: str) -> DataFrame:
    """Predict each ``call_month`` using history, levels, divisors and weights fitted on the ``n_fit`` earlier calls.

    Unseen contacts and categories are encoded as 0, and ``p_success`` is null until the training data
    contains both reached and missed calls. Publishes and returns the ``predictions``. Also publishes
    the ``accuracy`` and ``confusion`` matrix of each scored month.
    """
    month = col("call_month")
    calls = materialize(
        _get_labelled_calls_with_dates(visits).withColumn(
            "call_month", date_format("visit_date", "yyyy-MM")
        )
    )
    by_contact = Groups.of(calls, HISTORY_KEY)

    def backtest_month(test_month: str | None) -> DataFrame:
        examples = with_fitted_contact_stats(
            calls.filter(month <= test_month),
            by_contact,
            month < test_month,
            unknown_rate=lit(0.0),
        )
        examples = materialize(
            select_features(examples, "visit_id", "call_month", "label")
        )
        train_df = examples.filter(month < test_month)
        test_df = examples.filter(month == test_month)
        class_sizes = get_class_sizes(train_df)
        if all(class_sizes):
            test_df = fit_logistic(train_df, FeatureSpace.fit(train_df)).predict(
                test_df, allow_unseen=True
            )
        else:
            test_df = test_df.withColumn("p_success", lit(None).cast("double"))
        n_fit = lit(sum(class_sizes)).cast("long").alias("n_fit")
        return test_df.select(
            "visit_id",
            "call_month",
            "label",
            n_fit,
            "n_visits",
            "success_rate",
            "p_success",
        )

    months = [row.call_month for row in calls.select(month).distinct().collect()] or [
        None
    ]
    per_month = run_in_parallel(
        visits.sparkSession,
        [partial(backtest_month, test_month) for test_month in months],
    )
    with Store(visits.sparkSession, output).publish() as version:
        predictions = version.write(
            "predictions", reduce(DataFrame.unionByName, per_month)
        )
        scored_df = predictions.filter("p_success IS NOT NULL").withColumn(
            "predicted", is_predicted_positive()
        )
        accuracy = version.write("accuracy", metrics.evaluate(scored_df, "call_month"))
        version.write("confusion", metrics.confusion_matrix(accuracy, "call_month"))
        return predictions


def _get_labelled_calls_with_dates(visits: DataFrame) -> DataFrame:
    columns = (
        "visit_id",
        HISTORY_KEY,
        *CATEGORICAL_FEATURES,
        "minute_of_day",
        "visit_date",
        "reached",
        "label",
    )
    return with_label(clean_visits(visits)).select(*columns)
