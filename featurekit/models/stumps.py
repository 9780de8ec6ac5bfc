"""Additive scorecard built from boosted decision stumps on fixed quantile thresholds.

A stump's effect on a bin's residuals depends only on how many of the bin's rows fall on each side
of the split. The binned data is therefore materialized once, and a column is cross-tabulated with
all others when it is first selected; later stumps on that column need no further scan. The cost of
each scan is linear in the number of columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.models.metrics import GAIN_TOLERANCE
from featurekit.operators.binning import assign_bins
from featurekit.operators.ordering import exact_quantiles
from featurekit.sources.scratch import materialize

# Each pass also cross-tabulates the next-best columns, which are likely to be selected soon.
_COLUMNS_PER_PASS = 8


class Stump(NamedTuple):
    """A single split, its prediction update for each side, and the RMSE after applying it."""

    column_name: str
    threshold: float
    left_step: float
    right_step: float
    rmse: float


def boost_stumps(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    stumps: int = 100,
    step: float = 0.1,
    num_bins: int = 16,
) -> list[Stump]:
    """Fit stumps sequentially to the residuals, starting from the mean label.

    Thresholds are the exact quantiles that divide a column into ``num_bins`` bins. Values at or
    below a threshold go left; all others, including missing values, go right. Ties are broken by
    column name, then by lowest threshold. Return an empty list if no threshold splits the rows.
    """
    labelled_df = df.where(F.isnotnull(label))
    quantiles = exact_quantiles(labelled_df, sorted(columns), num_bins)
    thresholds = {
        name: sorted(set(edges)) for name, edges in quantiles.items() if edges
    }
    if not thresholds:
        return []
    # Assign missing values to the last bin, which is to the right of every threshold.
    bins = F.array(*(F.expr(f"nvl(`{name}`, {num_bins - 1})") for name in thresholds))
    binned_df = assign_bins(labelled_df, thresholds).select(
        bins, F.col(label).cast("double")
    )
    return list(
        _boost(
            materialize(binned_df.toDF("bins", "label")),
            thresholds,
            num_bins,
            stumps,
            step,
        )
    )


def _boost(
    binned_df: DataFrame,
    thresholds: Mapping[str, Sequence[float]],
    num_bins: int,
    stumps: int,
    step: float,
) -> Iterator[Stump]:
    """Yield one stump per boosting round. Per-split arrays are indexed by (column, last left bin)."""
    names = list(thresholds)
    shape = (len(thresholds), num_bins)
    label = F.col("label")
    exploded_df = binned_df.select("*", F.posexplode("bins").alias("column", "bin"))
    stats_df = exploded_df.groupBy("column", "bin").agg(
        F.count("*"), F.sum(label), F.sum(label * label)
    )
    left_rows, left_label_sum, left_sum_squares = _collect_as_arrays(
        stats_df, shape
    ).cumsum(axis=-1)
    row_count = left_rows[0, -1]
    mean = left_label_sum[0, -1] / left_rows[0, -1]
    squared_error = left_sum_squares[0, -1] - row_count * mean * mean
    right_rows = row_count - left_rows
    has_threshold = np.arange(num_bins) < np.array(
        [[len(edges)] for edges in thresholds.values()]
    )
    is_valid_split = has_threshold & (right_rows > 0)
    if not is_valid_split.any():
        return

    # Residuals always sum to 0, so the right side's sum is the negative of the left side's.
    left_residuals = left_label_sum - mean * left_rows
    gain_scale = 1 / left_rows + 1 / np.maximum(right_rows, 1)
    crosstab_cache: dict[int, np.ndarray] = {}
    for _ in range(stumps):
        gains = np.where(is_valid_split, left_residuals**2 * gain_scale, -math.inf)
        col_index, last_bin = best_split = tuple(
            np.argwhere(gains >= gains.max() - GAIN_TOLERANCE)[0].tolist()
        )
        if col_index not in crosstab_cache:
            ranked_indices = dict.fromkeys(
                [col_index, *np.argsort(-gains.max(axis=1)).tolist()]
            )
            batch = [i for i in ranked_indices if i not in crosstab_cache][
                :_COLUMNS_PER_PASS
            ]
            crosstab_cache |= zip(batch, _cross_tabulate(exploded_df, batch, shape))
        left_step = step * left_residuals[best_split] / left_rows[best_split]
        right_step = -step * left_residuals[best_split] / right_rows[best_split]
        joint_counts = crosstab_cache[col_index][last_bin]
        left_residuals -= left_step * joint_counts + right_step * (
            left_rows - joint_counts
        )
        squared_error = max(squared_error - step * (2 - step) * gains[best_split], 0.0)
        split = names[col_index], thresholds[names[col_index]][last_bin]
        yield Stump(
            *split,
            float(left_step),
            float(right_step),
            math.sqrt(squared_error / row_count),
        )


def _cross_tabulate(
    exploded_df: DataFrame, col_indices: Sequence[int], shape: tuple[int, int]
) -> np.ndarray:
    """Pair each split of the given columns with every split and count rows that go left in both."""
    selected_bins = F.posexplode(
        F.array(*(F.col("bins")[i] for i in col_indices))
    ).alias("wanted", "own_bin")
    counts_df = (
        exploded_df.select(selected_bins, "column", "bin")
        .groupBy("wanted", "own_bin", "column", "bin")
        .count()
    )
    (joint_counts,) = _collect_as_arrays(
        counts_df, (len(col_indices), shape[1], *shape)
    )
    return joint_counts.cumsum(axis=1).cumsum(axis=3)


def _collect_as_arrays(df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Collect index columns followed by measure columns into one dense array per measure."""
    columns = [column.to_numpy() for column in df.toArrow().columns]
    arrays = np.zeros((len(columns) - len(shape), *shape))
    for array, values in zip(arrays, columns[len(shape) :]):
        array[tuple(columns[: len(shape)])] = values
    return arrays
