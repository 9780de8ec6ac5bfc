"""Constant columns have NULL correlation, even if merging partial aggregates adds tiny variance."""

import pytest

from featurekit.operators.correlation import correlation_matrix, label_correlations

# Rounding error depends on the value and rows per task, so test many, including 0.11 and 0.83.
CONSTANTS = {f"constant_{cents}": cents / 100 for cents in range(2, 100, 3)}


@pytest.fixture(params=[3, 7, 11])
def table(spark, request):
    return spark.range(1003, numPartitions=request.param).selectExpr(
        "if(id % 5 > 0, sin(id), NULL) AS varied",
        "if(id % 5 > 0, int(sin(id) > 0.3), NULL) AS label",
        "if(id % 5 > 0, 0.83D, id) AS constant_where_paired",
        *(f"{value}D AS {name}" for name, value in CONSTANTS.items()),
    )


def test_correlation_matrix_is_null_for_constant_columns(table):
    rows = correlation_matrix(table, table.columns).collect()
    assert [row[:2] for row in rows if row.correlation is not None] == [
        ("label", "varied")
    ]


def test_label_correlation_is_null_for_constant_columns(table):
    rows = label_correlations(table, table.drop("label").columns, "label").collect()
    assert [row.column_name for row in rows if row.correlation is not None] == [
        "varied"
    ]
