"""Score the call log with the stored models and evaluate their performance."""

from pyspark.sql import DataFrame, SparkSession

from callplan.models.scorecard import MODEL_NAMES, predict_with_models
from callplan.operators import metrics
from callplan.operators.encoding import with_label
from callplan.queries import common_sql as sql
from callplan.queries.inputs import (
    load_champion_model,
    load_enriched_calls,
    load_model_weights,
)
from callplan.sources.tables import create_local_df


def score_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion model's score, success probability and prediction for each clean call."""
    return _predict_with_champion(spark, data_dir).select(
        "visit_id", "score", "p_success", "predicted"
    )


SCORE_VISITS_SQL = f"WITH {sql.score_ctes()} SELECT visit_id, score, p_success, score > 0 AS predicted FROM rated"


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true label and each stored model's binary prediction for every clean call."""
    predictions_df = _predict_with_all_models(spark, data_dir)
    return predictions_df.selectExpr(
        "visit_id", "model_name", "label", "int(predicted) AS prediction"
    )


PREDICT_LABEL_SQL = f"""
    WITH {sql.score_ctes()}
    SELECT visit_id, model_name, reached::INT AS label, (score > 0)::INT AS prediction FROM scored"""


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model's predicted success probability for every clean call."""
    return _predict_with_all_models(spark, data_dir).select(
        "visit_id", "model_name", "p_success"
    )


PREDICT_PROBABILITY_SQL = (
    f"WITH {sql.score_ctes()} SELECT visit_id, model_name, p_success FROM scored"
)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the champion model's predictions by true and predicted class."""
    return metrics.confusion_matrix(
        metrics.confusion_counts(_predict_with_champion(spark, data_dir))
    )


CONFUSION_MATRIX_SQL = f"""
    WITH {sql.score_ctes()}
    SELECT label, prediction, count(visit_id) AS n_visits
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(label, prediction)
    LEFT JOIN rated ON label = reached::INT AND prediction = (score > 0)::INT GROUP BY label, prediction"""


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's accuracy on the clean calls."""
    metrics_df = metrics.evaluate(
        _predict_with_all_models(spark, data_dir), "model_name"
    )
    return metrics_df.select("model_name", "n_rows", "accuracy")


ACCURACY_SQL = f"""
    WITH {sql.score_ctes()}
    SELECT model_name, count(*) AS n_rows, count(*) FILTER (reached = (score > 0)) / count(*) AS accuracy
    FROM scored GROUP BY model_name"""


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored models' overall and per-class accuracy, in total and by product."""
    return metrics.model_report(
        _predict_with_all_models(spark, data_dir), _create_model_names_df(spark)
    )


MODEL_REPORT_SQL = f"""
    WITH {sql.score_ctes()}
    SELECT model_name, if(grouping(product) = 1, 'all', 'product') AS scope, product, count(score) AS n_visits,
        count(*) FILTER (reached = (score > 0)) / nullif(count(score), 0) AS accuracy,
        count(*) FILTER (reached AND score > 0) / nullif(count(*) FILTER (reached), 0) AS reached_accuracy,
        count(*) FILTER (NOT reached AND score <= 0) / nullif(count(*) FILTER (NOT reached), 0) AS missed_accuracy
    FROM (VALUES ('champion'), ('challenger')) AS models(model_name) LEFT JOIN scored USING (model_name)
    GROUP BY model_name, ROLLUP (product) HAVING grouping(product) = 1 OR count(score) > 0"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trade-off between false negatives and false positives at each decision threshold."""
    return metrics.threshold_sweep(_predict_with_champion(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
    WITH {sql.score_ctes()},
    verdicts AS (
        SELECT range::INT AS threshold_pct, reached, p_success > range / 100 AS predicted
        FROM range(1, 100) LEFT JOIN rated ON true)
    SELECT threshold_pct, count(*) FILTER (reached AND predicted) AS tp,
        count(*) FILTER (NOT reached AND predicted) AS fp, count(*) FILTER (reached AND NOT predicted) AS fn,
        count(*) FILTER (NOT reached AND NOT predicted) AS tn,
        tp / nullif(tp + fn, 0) AS reached_accuracy, tn / nullif(tn + fp, 0) AS missed_accuracy
    FROM verdicts GROUP BY threshold_pct"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's ROC AUC and average precision, since scheduling depends only on ranking."""
    metrics_df = metrics.ranking_quality(_predict_with_all_models(spark, data_dir))
    return (
        _create_model_names_df(spark)
        .join(metrics_df, "model_name", "left")
        .fillna(0, ["n_reached", "n_missed"])
    )


RANKING_QUALITY_SQL = f"""
    WITH {sql.score_ctes()},
    ranked AS (
        SELECT model_name, reached,
            count(*) FILTER (NOT reached) OVER (PARTITION BY model_name ORDER BY score)
                - count(*) FILTER (NOT reached) OVER (PARTITION BY model_name, score) / 2 AS beaten,
            avg(reached::INT) OVER (PARTITION BY model_name ORDER BY score DESC) AS share_reached
        FROM scored)
    SELECT model_name, count(*) FILTER (reached) AS n_reached, count(*) FILTER (NOT reached) AS n_missed,
        avg(beaten) FILTER (reached) / nullif(n_missed, 0) AS roc_auc,
        avg(share_reached) FILTER (reached) AS average_precision
    FROM (VALUES ('champion'), ('challenger')) AS models(model_name) LEFT JOIN ranked USING (model_name)
    GROUP BY model_name"""


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored model's predicted probabilities with observed success rates, by probability bin."""
    return metrics.calibration_table(
        _predict_with_all_models(spark, data_dir), "model_name"
    )


CALIBRATION_TABLE_SQL = f"""
    WITH {sql.score_ctes()}
    SELECT model_name, least(floor(10 * p_success), 9)::INT AS bin_no, count(*) AS n_visits,
        avg(p_success) AS mean_p, avg(reached::INT) AS reach_rate
    FROM scored GROUP BY model_name, bin_no"""


def _predict_with_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_champion_model(spark, data_dir).predict(
        with_label(load_enriched_calls(spark, data_dir))
    )


def _predict_with_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_with_models(
        with_label(load_enriched_calls(spark, data_dir)),
        *load_model_weights(spark, data_dir),
    )


def _create_model_names_df(spark: SparkSession) -> DataFrame:
    return create_local_df(spark, {"model_name": MODEL_NAMES}, "model_name string")
