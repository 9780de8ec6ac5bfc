"""Bin numeric columns and compare the resulting distributions."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekit.functions.missing import null_if_missing
from featurekit.operators.columns import infer_column_roles
from featurekit.operators.ordering import exact_quantiles
from featurekit.operators.reshape import (
    column_names,
    unpivot_categorical,
    unpivot_numeric,
)
from featurekit.operators.sketches import estimate_quantiles
from featurekit.sources.literals import create_literal_df

# Lower bound on a bin's share, which keeps the logarithm finite if it is empty in either dataset.
MIN_BIN_SHARE = 0.0001


def assign_bins(df: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Replace each column with its bin index, the number of distinct edges below the value.

    Bins include their upper edge. Missing values become NULL.
    """
    if not edges:
        return df
    # Bucketizer's bins are left-closed; shifting edges to the next double makes them right-closed.
    splits = [
        [
            -math.inf,
            *(math.nextafter(edge, math.inf) for edge in sorted(set(col_edges))),
            math.inf,
        ]
        for col_edges in edges.values()
        if col_edges
    ]
    input_cols = [name for name in edges if edges[name]]
    output_cols = [f"_{name}_bin" for name in input_cols]
    binned_df = df.withColumns({name: null_if_missing(df, name) for name in edges})
    if input_cols:
        binned_df = Bucketizer(
            splitsArray=splits, inputCols=input_cols, outputCols=output_cols
        ).transform(binned_df)
    bin_exprs = {
        name: F.when(F.isnotnull(name), 0) for name in edges if not edges[name]
    }
    bin_exprs |= {
        name: F.expr(f"int(`{output}`)")
        for name, output in zip(input_cols, output_cols)
    }
    return binned_df.withColumns(bin_exprs).drop(*output_cols)


def equal_frequency_bins(
    df: DataFrame, columns: Sequence[str], label: str, bin_counts: Sequence[int]
) -> DataFrame:
    """Compute equal-frequency bin statistics for each column and requested bin count.

    Return ``upper_edge``, ``rows`` and ``positives`` per ``column_name``, ``max_bins`` and ``bin``.
    One scan estimates the edges. A second computes exact counts for the intervals between the
    combined edges of all bin counts, and those intervals are then rolled up into bins.
    """
    probabilities = sorted(
        {i / num_bins for num_bins in bin_counts for i in range(1, num_bins + 1)}
    )
    quantile_rows = estimate_quantiles(df, columns, probabilities).collect()
    edges = {
        row.column_name: row.quantiles for row in quantile_rows if row.present_count
    }

    bin_intervals = []
    for name, quantiles in edges.items():
        edge_by_probability = dict(zip(probabilities, quantiles))
        distinct_edges = sorted(set(quantiles))
        for num_bins in bin_counts:
            start = 0
            for bin_number in range(1, num_bins + 1):
                edge = edge_by_probability[bin_number / num_bins]
                end = bisect_left(distinct_edges, edge) + 1
                bin_intervals += [
                    (name, num_bins, bin_number, edge, i)
                    for i in range(start, end) or [None]
                ]
                start = end
    bins_df = create_literal_df(
        df.sparkSession,
        bin_intervals,
        "column_name string, max_bins int, bin int, upper_edge double, piece int",
    )
    interval_counts_df = (
        unpivot_numeric(assign_bins(df, edges), list(edges), [label])
        .groupBy("column_name", F.col("value").cast("int").alias("piece"))
        .agg(
            F.count("*").alias("rows"), F.count_if(F.col(label) == 1).alias("positives")
        )
    )
    return (
        bins_df.join(interval_counts_df, ["column_name", "piece"], "left")
        .groupBy("column_name", "max_bins", "bin", "upper_edge")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in ("rows", "positives")))
    )


def population_stability(
    train_df: DataFrame,
    test_df: DataFrame,
    exclude: Collection[str] = (),
    num_bins: int = 10,
) -> DataFrame:
    """Compute the population stability index (PSI) for the columns of ``test_df``.

    Return ``psi`` and each dataset's share of missing values per ``column_name``. Numeric columns
    are binned at the exact quantiles of ``train_df``. Each category gets its own bin, as do missing
    values. As a rule of thumb, a ``psi`` above 0.25 indicates significant drift.
    """
    roles = infer_column_roles(test_df, exclude)
    columns = [*roles.numerical, *roles.categorical]
    edges = exact_quantiles(train_df, roles.numerical, num_bins)
    in_train = F.col("_in_train")
    combined_df = train_df.select(*columns, F.lit(True).alias("_in_train")).unionByName(
        test_df.select(*columns, F.lit(False).alias("_in_train"))
    )
    shares_df = (
        unpivot_categorical(assign_bins(combined_df, edges), columns, ["_in_train"])
        .groupBy("column_name", "value")
        .agg(
            F.try_divide(F.count_if(in_train), F.lit(train_df.count())).alias("train"),
            F.try_divide(F.count_if(~in_train), F.lit(test_df.count())).alias("test"),
        )
    )

    def sum_missing_share(dataset: str) -> Column:
        return F.sum(F.col(dataset) * F.isnull("value").cast("int")).alias(
            f"{dataset}_missing_share"
        )

    p, q = (F.greatest(dataset, F.lit(MIN_BIN_SHARE)) for dataset in ("train", "test"))
    drift_df = shares_df.groupBy("column_name").agg(
        sum_missing_share("train"),
        sum_missing_share("test"),
        F.sum((p - q) * F.log(p / q)).alias("psi"),
    )
    return column_names(test_df.sparkSession, columns).join(
        drift_df, "column_name", "left"
    )
