"""Classification metrics over rows with a score `p_up` and a 0/1 `target`.

Rows are pre-aggregated to counts per distinct score, so ties add no cost, and all exact metrics are
derived from running totals of those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.ordering import running_totals, short_running_totals

DECISION_THRESHOLD = 0.5


def predicted_class(p_up: Column) -> Column:
    """Return 1 if `p_up` exceeds the decision threshold, 0 if not, and null for a null score."""
    return (p_up > DECISION_THRESHOLD).cast("int")


def score_counts(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count positive (`ups`) and negative (`downs`) labels per group and distinct score."""
    return scored.groupBy(*group_cols, "p_up").agg(*_class_counts())


def classification_metrics(
    scored: DataFrame, group_cols: Sequence[str], small_groups: bool = False
) -> DataFrame:
    """Compute `n_rows`, `n_up`, class balance, accuracy, precision and exact ROC AUC per group.

    Precision is 0 when there are no positive predictions, and ROC AUC is null with only one class.
    Set `small_groups` if group size has a known bound, to save a pass over the data.
    """
    totals_fn = short_running_totals if small_groups else running_totals
    cumulative = totals_fn(
        score_counts(scored, group_cols), group_cols, ["p_up"], ["downs"]
    )
    positives = F.col("ups")
    negatives = F.col("downs")
    prediction = predicted_class(F.col("p_up"))
    n_rows = F.sum(positives + negatives)
    precision = F.try_divide(
        F.sum(prediction * positives), F.sum(prediction * (positives + negatives))
    )
    return cumulative.groupBy(*group_cols).agg(
        n_rows.alias("n_rows"),
        F.sum(positives).alias("n_up"),
        (F.sum(positives) / n_rows).alias("class_balance"),
        (F.sum(F.when(prediction == 1, positives).otherwise(negatives)) / n_rows).alias(
            "accuracy"
        ),
        F.coalesce(precision, F.lit(0.0)).alias("precision"),
        _roc_auc(),
    )


def threshold_curve(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves, using each distinct score as a threshold."""
    cumulative = running_totals(
        score_counts(scored, group_cols), group_cols, [F.desc("p_up")], ["ups", "downs"]
    )
    true_positives = F.col("ups_so_far")
    false_positives = F.col("downs_so_far")
    return cumulative.select(
        *group_cols,
        F.col("p_up").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (true_positives / (true_positives + false_positives)).alias("precision"),
        F.try_divide(true_positives, "ups_total").alias("recall"),
        F.try_divide(false_positives, "downs_total").alias("false_positive_rate"),
    )


def sketched_roc_auc(
    scored: DataFrame, group_cols: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Compute `n_up`, `n_down` and `roc_auc` within `max_error`, in one pass without sorting rows.

    Each class is approximated by evenly spaced quantiles of its scores. For any score distribution,
    the error in its CDF is at most half a quantile step plus the sketch's rank error. The AUC error
    is at most the sum of these bounds for both classes.
    """
    n_points = round(2 / max_error)
    accuracy = round(10 / max_error)
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / n_points}d' for i in range(n_points))})"
    )
    quantiles = (
        scored.groupBy(*group_cols, "target")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("p_up", probabilities, accuracy).alias("points"),
        )
        .select(*group_cols, "target", "n", F.explode("points").alias("p_up"))
    )
    counts = quantiles.groupBy(*group_cols, "p_up").agg(
        *_class_counts(),
        F.max(F.col("n") * F.col("target")).alias("n_up"),
        F.max(F.col("n") * (1 - F.col("target"))).alias("n_down"),
    )
    return (
        short_running_totals(counts, group_cols, ["p_up"], ["downs"])
        .groupBy(*group_cols)
        .agg(F.max("n_up").alias("n_up"), F.max("n_down").alias("n_down"), _roc_auc())
    )


def _class_counts() -> list[Column]:
    target = F.col("target")
    return [
        F.count_if(target == 1).alias("ups"),
        F.count_if(target == 0).alias("downs"),
    ]


def _roc_auc() -> Column:
    """Compute ROC AUC from the Mann-Whitney U statistic, counting tied pairs as one half."""
    u_statistic = F.sum(F.col("ups") * (F.col("downs_so_far") - F.col("downs") / 2))
    return F.try_divide(
        u_statistic, F.sum("ups").cast("double") * F.sum("downs")
    ).alias("roc_auc")
