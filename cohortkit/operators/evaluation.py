"""Evaluation metrics for scores and predictions. They take columns, not models, so external scores work too."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import as_column
from cohortkit.functions.numeric import ceil_divide, clip, safe_ratio
from cohortkit.functions.rowwise import flag
from cohortkit.operators.ranking import assign_deciles, running_totals
from cohortkit.operators.sampling import MAX_CLASSES
from cohortkit.runtime import collect_bounded, local_frame


def gains_table(
    df: DataFrame, score: str, label: str, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute cumulative gains by score decile for rows that have a score and a 0/1 label."""
    labelled = df.where(as_column(label).isin(0, 1)).select(*by, key, score, label)
    return gains_by_decile(assign_deciles(labelled, score, key, by), label, by).drop(
        "scored"
    )


def gains_by_decile(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute gains for preassigned deciles, such as in a backtest where some outcomes are unknown.

    ``scored`` counts all rows in a decile and ``population`` counts those with a 0/1 label. Running totals start
    at decile 1. ``expected`` is the expected number of positives in a random sample of the same size.
    """
    decile_counts = df.groupBy(*by, "decile").agg(
        F.count("*").alias("scored"),
        F.count_if(as_column(label).isin(0, 1)).alias("population"),
        F.count_if(as_column(label) == 1).alias("ones"),
    )
    decile_window = Window.partitionBy(*by).orderBy("decile")
    cumulative = decile_window.rowsBetween(Window.unboundedPreceding, 0)
    overall = decile_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positives = F.sum("ones")
    population = F.sum("population")
    expected = safe_ratio(
        F.col("population").cast("double") * positives.over(overall),
        population.over(overall),
        digits=0,
    )
    return decile_counts.withColumns(
        {
            "target_rate": safe_ratio("ones", "population"),
            "cumulative_rate": safe_ratio(
                positives.over(cumulative), population.over(cumulative)
            ),
            "captured": safe_ratio(positives.over(cumulative), positives.over(overall)),
            "expected": expected.cast("bigint"),
        }
    )


def decile_profile(df: DataFrame, score: str) -> DataFrame:
    """Return the row count and the minimum, maximum and mean score per ``decile``."""
    return df.groupBy("decile").agg(*_score_aggregates(score))


def threshold_summary(df: DataFrame, score: str, cutoffs: Sequence[float]) -> DataFrame:
    """Return the decile profile with row counts at or above each ``cutoff``. Decile 0 is the overall total."""
    cutoff_counts = [
        F.struct(
            F.lit(float(cutoff)).alias("cutoff"),
            F.count_if(as_column(score) >= cutoff).alias("flagged"),
        )
        for cutoff in cutoffs
    ]
    return (
        df.withColumn("decile", F.explode(F.array("decile", F.lit(0))))
        .groupBy("decile")
        .agg(*_score_aggregates(score), F.array(*cutoff_counts).alias("cutoffs"))
        .select("*", F.inline("cutoffs"))
        .select(
            "decile",
            "cutoff",
            "records",
            "min_score",
            "max_score",
            "mean_score",
            "flagged",
        )
        .withColumn("flagged_share", safe_ratio("flagged", "records"))
    )


def roc_curve(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute true and false positive counts and rates, using each distinct score as an inclusive ``threshold``."""
    return _cumulative_class_counts(df, score, label, by).select(
        *by,
        "threshold",
        F.col("running_positives").alias("true_positives"),
        F.col("running_negatives").alias("false_positives"),
        safe_ratio("running_positives", "total_positives").alias("tpr"),
        safe_ratio("running_negatives", "total_negatives").alias("fpr"),
    )


def roc_auc(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC as the fraction of concordant positive-negative pairs, counting ties as half."""
    concordant_pairs = F.col("negatives") * (
        F.col("running_positives") - F.col("positives") / 2
    )
    return (
        _cumulative_class_counts(df, score, label, by)
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            safe_ratio(
                F.sum(concordant_pairs),
                F.sum("positives").cast("double") * F.sum("negatives"),
            ).alias("auc"),
        )
    )


def mean_roc(
    df: DataFrame, score: str, label: str, fold: str, points: int = 100
) -> DataFrame:
    """Average per-fold ROC curves on a uniform FPR grid, with a band of one population standard deviation.

    Single-class folds are skipped. Vertical segments use their highest TPR. ``mean_auc`` is the area under
    the mean curve, not the mean of the per-fold AUCs.
    """
    steps = points - 1
    curves = _cumulative_class_counts(df.dropna(subset=[fold]), score, label, [fold])
    segments = curves.where((F.col("negatives") > 0) & (F.col("total_positives") > 0))
    total_neg = F.col("total_negatives")
    fp_end = F.col("running_negatives")
    fp_start = fp_end - F.col("negatives")
    first_point = ceil_divide(fp_start * steps, total_neg)
    last_point = F.when(fp_end == total_neg, steps).otherwise(
        ceil_divide(fp_end * steps, total_neg) - 1
    )
    point = F.col("point")
    fraction = (point * total_neg - fp_start * steps) / (F.col("negatives") * steps)
    interpolated_tpr = (
        F.col("running_positives") - F.col("positives") * (1 - fraction)
    ) / F.col("total_positives")
    tpr = F.when(point == 0, 0.0).when(point == steps, 1.0).otherwise(interpolated_tpr)
    grid = (
        segments.where(first_point <= last_point)
        .withColumn("point", F.explode(F.sequence(first_point, last_point)))
        .groupBy("point")
        .agg(F.avg(tpr).alias("mean_tpr"), F.stddev_pop(tpr).alias("std_tpr"))
    )
    return grid.select(
        point.cast("int"),
        (point / steps).alias("fpr"),
        "mean_tpr",
        "std_tpr",
        clip(F.col("mean_tpr") - F.col("std_tpr"), low=0.0).alias("lower_tpr"),
        clip(F.col("mean_tpr") + F.col("std_tpr"), high=1.0).alias("upper_tpr"),
        ((F.sum("mean_tpr").over(Window.partitionBy()) - 0.5) / steps).alias(
            "mean_auc"
        ),
    )


def confusion_matrix(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """Count the ``records`` for each pair of actual and predicted classes."""
    return df.groupBy(label, prediction).agg(F.count("*").alias("records"))


def accuracy_by(
    df: DataFrame, prediction: str, label: str, by: Sequence[str] = ("split",)
) -> DataFrame:
    """Compute accuracy per group, by default for the train and test splits."""
    is_correct = flag(as_column(prediction) == as_column(label))
    return df.groupBy(*by).agg(
        F.count("*").alias("records"), F.avg(is_correct).alias("accuracy")
    )


def classification_report(
    df: DataFrame, prediction: str, label: str, classes: Sequence[Any] = (0, 1)
) -> DataFrame:
    """Return the confusion matrix with per-class precision, recall and F1, their averages, and overall accuracy.

    ``macro`` is the unweighted mean and ``weighted`` is the support-weighted mean. Division by zero returns 0.
    """
    valid_df = df.where(
        as_column(label).isin(list(classes)) & as_column(prediction).isin(list(classes))
    )
    cells = collect_bounded(
        confusion_matrix(valid_df, prediction, label),
        MAX_CLASSES**2,
        "pairs of classes",
    )
    counts = {(actual, predicted): records for actual, predicted, records in cells}
    matrix = [
        [counts.get((actual, predicted), 0) for predicted in classes]
        for actual in classes
    ]
    support = [sum(row) for row in matrix]
    pred_counts = [sum(column) for column in zip(*matrix)]
    true_positives = [row[i] for i, row in enumerate(matrix)]
    scores = [
        (
            _ratio_or_zero(tp, n_pred),
            _ratio_or_zero(tp, n_true),
            _ratio_or_zero(2 * tp, n_pred + n_true),
        )
        for tp, n_pred, n_true in zip(true_positives, pred_counts, support)
    ]
    total = sum(support)
    rows = [
        (str(name), n_true, *row, *metrics)
        for name, n_true, row, metrics in zip(classes, support, matrix, scores)
    ]
    rows.append(("macro", total, *pred_counts, *map(fmean, zip(*scores))))
    rows.append(
        (
            "weighted",
            total,
            *pred_counts,
            *(fmean(vals, support) if total else 0.0 for vals in zip(*scores)),
        )
    )
    pred_fields = ", ".join(f"`predicted_{name}` bigint" for name in classes)
    return local_frame(
        df.sparkSession,
        [(*row, _ratio_or_zero(sum(true_positives), total)) for row in rows],
        f"label string, support bigint, {pred_fields}, precision double, recall double, f1 double, accuracy double",
    )


def _ratio_or_zero(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0


def _score_aggregates(score: str) -> list:
    return [
        F.count("*").alias("records"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
        F.avg(score).alias("mean_score"),
    ]


def _cumulative_class_counts(
    df: DataFrame, score: str, label: str, by: Sequence[str]
) -> DataFrame:
    """Count positives and negatives per distinct score, with running totals in descending score order."""
    counts = (
        df.where(as_column(score).isNotNull() & as_column(label).isin(0, 1))
        .groupBy(*by, as_column(score).alias("threshold"))
        .agg(
            F.count_if(as_column(label) == 1).alias("positives"),
            F.count_if(as_column(label) == 0).alias("negatives"),
        )
    )
    return running_totals(counts, ["positives", "negatives"], [F.desc("threshold")], by)
