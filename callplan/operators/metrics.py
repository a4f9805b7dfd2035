"""Binary classification metrics. Inputs have a 0/1 ``label`` and, as needed, ``predicted`` and ``p_success``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    grouping,
    least,
    lit,
    rint,
    when,
    zeroifnull,
)

from callplan.operators.ordering import preceding_by_range

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def confusion_counts(predictions: DataFrame, *group_keys: str) -> DataFrame:
    """Compute ``n_rows`` and the four confusion matrix counts per group."""
    cells = (
        expr(f"count_if(label = {label} AND int(predicted) = {prediction})").alias(name)
        for name, (label, prediction) in CONFUSION_CELLS.items()
    )
    return predictions.groupBy(*group_keys).agg(count("*").alias("n_rows"), *cells)


def with_accuracies(counts: DataFrame) -> DataFrame:
    """Add overall and per-class accuracy. Each is null if its denominator is zero."""
    return counts.selectExpr(
        "*",
        "try_divide(tp + tn, tp + tn + fp + fn) AS accuracy",
        "try_divide(tp, tp + fn) AS reached_accuracy",
        "try_divide(tn, tn + fp) AS missed_accuracy",
    )


def evaluate(predictions: DataFrame, *group_keys: str) -> DataFrame:
    """Compute confusion counts and accuracies per group."""
    return with_accuracies(confusion_counts(predictions, *group_keys))


def balanced_accuracy() -> Column:
    """Return the mean of the two per-class accuracies, which a model cannot inflate by ignoring a class."""
    return (col("reached_accuracy") + col("missed_accuracy")) / 2


def confusion_matrix(counts: DataFrame, *group_keys: str) -> DataFrame:
    """Unpivot ``confusion_counts`` to one row per group and cell, including empty cells."""
    cells = ", ".join(
        f"{label}, {prediction}, {name}"
        for name, (label, prediction) in CONFUSION_CELLS.items()
    )
    stack_expr = (
        f"stack({len(CONFUSION_CELLS)}, {cells}) AS (label, prediction, n_visits)"
    )
    return counts.selectExpr(*group_keys, stack_expr)


def model_report(
    predictions: DataFrame, models: DataFrame, breakdown: str = "product"
) -> DataFrame:
    """Compute accuracies for each ``model_name`` in ``models``, overall and per value of ``breakdown``."""
    scope = when(grouping(breakdown) == 1, "all").otherwise(breakdown).alias("scope")
    report = (
        confusion_counts(predictions, "model_name", breakdown)
        .unionByName(models, allowMissingColumns=True)
        .groupingSets(
            [["model_name", breakdown], ["model_name"]], "model_name", breakdown
        )
        .agg(
            scope,
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("n_rows", *CONFUSION_CELLS)
            ),
        )
        .filter("scope = 'all' OR n_rows > 0")
    )
    return with_accuracies(report).selectExpr(
        "model_name",
        "scope",
        breakdown,
        "n_rows AS n_visits",
        "accuracy",
        "reached_accuracy",
        "missed_accuracy",
    )


def threshold_sweep(predictions: DataFrame) -> DataFrame:
    """Compute confusion counts at every whole-percent threshold from a single 100-bin histogram."""
    p_success = col("p_success")
    # Floating-point error can push p_success * 100 across an integer, so compare with the threshold directly.
    nearest_pct = rint(p_success * 100).cast("int")
    max_exceeded_pct = when(p_success > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    binned = predictions.select(max_exceeded_pct.alias("threshold_pct"), "label")
    thresholds = predictions.sparkSession.range(1, 100).selectExpr(
        "int(id) AS threshold_pct"
    )
    histogram = (
        binned.unionByName(thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(*_class_counts())
    )
    desc_window = Window.orderBy(desc("threshold_pct"))
    below_window = desc_window.rowsBetween(1, Window.unboundedFollowing)
    sweep = histogram.select(
        "threshold_pct",
        F.sum("reached").over(desc_window).alias("tp"),
        F.sum("missed").over(desc_window).alias("fp"),
        coalesce(F.sum("reached").over(below_window), lit(0)).alias("fn"),
        coalesce(F.sum("missed").over(below_window), lit(0)).alias("tn"),
    )
    return with_accuracies(sweep.filter("threshold_pct >= 1")).drop("accuracy")


def ranking_quality(
    predictions: DataFrame,
    model_column: str = "model_name",
    score_column: str = "score",
) -> DataFrame:
    """Compute exact ROC AUC (ties count as 0.5) and average precision for each model."""
    cumulative_counts = preceding_by_range(
        predictions.groupBy(model_column, score_column).agg(*_class_counts()),
        [model_column],
        [desc(score_column)],
        sums={"reached_above": col("reached"), "missed_above": col("missed")},
        maxima={},
    )
    concordant_pairs = "missed * (reached_above + reached / 2)"
    precision = (
        "(reached_above + reached) / (reached_above + reached + missed_above + missed)"
    )
    return cumulative_counts.groupBy(model_column).agg(
        F.sum("reached").alias("n_reached"),
        F.sum("missed").alias("n_missed"),
        expr(
            f"try_divide(sum({concordant_pairs}), double(sum(reached)) * sum(missed))"
        ).alias("roc_auc"),
        expr(f"try_divide(sum(reached * ({precision})), sum(reached))").alias(
            "average_precision"
        ),
    )


def calibration_table(
    predictions: DataFrame, *group_keys: str, bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed reach rate for each non-empty probability bin."""
    bin_no = least(floor(col("p_success") * bins).cast("int"), lit(bins - 1)).alias(
        "bin_no"
    )
    return predictions.groupBy(*group_keys, bin_no).agg(
        count("*").alias("n_visits"),
        avg("p_success").alias("mean_p"),
        avg("label").alias("reach_rate"),
    )


def _class_counts() -> list[Column]:
    return [
        count_if(col("label") == 1).alias("reached"),
        count_if(col("label") == 0).alias("missed"),
    ]
