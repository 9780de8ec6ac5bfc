"""Exact metrics for scores and features against a binary label, without a global window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurekit.functions.arithmetic import divide_up
from featurekit.operators.ordering import with_running_totals, with_row_numbers
from featurekit.operators.reshape import column_names, unpivot_numeric

# Gains within this tolerance are tied, so floating-point error does not decide between splits.
GAIN_TOLERANCE = 1e-9


def discrimination_metrics(
    df: DataFrame, score_cols: Sequence[str], label: str
) -> DataFrame:
    """Compute ``rows``, ``positives``, ``rmse``, ``auc`` and ``ks`` per score ``column_name``.

    Scores range from 0 to 1, and lower scores predict label 1. ROC AUC counts ties as half.
    ``ks`` is the Kolmogorov-Smirnov statistic: the maximum distance between the two classes' CDFs.
    """
    rows = F.col("rows")
    positives = F.col("positives")
    score = F.col("value")
    negatives = rows - positives
    total_positives = F.col("total_positives")
    total_negatives = F.col("total_rows") - total_positives
    running_negatives = F.col("running_rows") - F.col("running_positives")
    concordance = F.try_divide(
        total_negatives - running_negatives + negatives / 2, total_negatives
    )
    cdf_diff = F.try_divide("running_positives", total_positives) - F.try_divide(
        running_negatives, total_negatives
    )
    squared_error = positives * score * score + negatives * (1 - score) * (1 - score)
    metrics_df = (
        _cumulative_counts(df, score_cols, label)
        .groupBy("column_name")
        .agg(
            F.sum(rows).alias("rows"),
            F.sum(positives).alias("positives"),
            F.sqrt(F.sum(squared_error) / F.sum(rows)).alias("rmse"),
            F.sum(F.try_divide(positives, total_positives) * concordance).alias("auc"),
            F.max(F.abs(cdf_diff)).alias("ks"),
        )
    )
    names_df = column_names(df.sparkSession, score_cols)
    return names_df.join(metrics_df, "column_name", "left").fillna(
        0, ["rows", "positives"]
    )


def score_bands(
    df: DataFrame, score_cols: Sequence[str], key: str, label: str, bands: int
) -> DataFrame:
    """Split each score into equal-frequency bands in ascending order, breaking ties by key.

    Return one row per ``column_name`` and ``band`` with ``rows``, ``positives``, the minimum and
    maximum score, ``rate``, and ``captured_share``, the cumulative share of positives up to and
    including that band.
    """
    unpivoted_df = unpivot_numeric(
        df.where(F.isnotnull(label)), score_cols, [key, label]
    )
    band = divide_up(F.col("position") * bands, F.col("total_rows")).cast("int")
    band_stats_df = (
        with_row_numbers(unpivoted_df, ["column_name"], ["value", key])
        .groupBy("column_name", band.alias("band"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col(label) == 1).alias("positives"),
            F.min("value").alias("score_min"),
            F.max("value").alias("score_max"),
        )
    )
    window = Window.partitionBy("column_name")
    positives = F.sum("positives")
    captured_share = F.try_divide(
        positives.over(window.orderBy("band")), positives.over(window)
    )
    return band_stats_df.withColumns(
        {"rate": F.col("positives") / F.col("rows"), "captured_share": captured_share}
    )


def find_best_splits(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Find the ``threshold`` per ``column_name`` that most reduces the label's squared error.

    Every distinct value except the largest is a candidate; values at or below it go left. Ties
    resolve to the smallest threshold. If there is no candidate, all statistics except
    ``used_rows`` are NULL.
    """
    total_rows = F.col("total_rows")
    left_rows = F.col("running_rows")
    right_rows = total_rows - left_rows
    left_mean = F.col("running_positives") / left_rows
    right_mean = F.try_divide(
        F.col("total_positives") - F.col("running_positives"), right_rows
    )
    gain = (left_mean - right_mean) ** 2 * left_rows * (right_rows / total_rows)
    split = F.struct(
        F.col("value").alias("threshold"),
        gain.alias("gain"),
        left_rows.alias("left_rows"),
        left_mean.alias("left_mean"),
        right_mean.alias("right_mean"),
    )
    candidates_df = _cumulative_counts(df, columns, label).withColumn("split", split)
    max_gain_df = candidates_df.groupBy("column_name").agg(
        F.max("split.gain").alias("best")
    )
    is_best = F.col("split.gain") >= F.col("best") - GAIN_TOLERANCE
    best_splits_df = (
        candidates_df.join(F.broadcast(max_gain_df), "column_name")
        .groupBy("column_name")
        .agg(
            F.max(total_rows).alias("used_rows"),
            F.min(F.when(is_best, F.col("split"))).alias("split"),
        )
    )
    return (
        column_names(df.sparkSession, columns)
        .join(best_splits_df, "column_name", "left")
        .select("column_name", F.zeroifnull("used_rows").alias("used_rows"), "split.*")
    )


def _cumulative_counts(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Count labelled ``rows`` and ``positives`` per column and value, with running totals."""
    counts_df = (
        unpivot_numeric(df.where(F.isnotnull(label)), columns, [label])
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("rows"), F.count_if(F.col(label) == 1).alias("positives")
        )
    )
    return with_running_totals(
        counts_df, ["column_name"], ["value"], ["rows", "positives"]
    )
