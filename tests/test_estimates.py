"""Check that approximate jobs match exact Python results within their stated error bounds."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from featurekit.operators import sketches
from featurekit.plans.tables import ALL_TABLES, COLUMN_TYPES, TRAIN

pytestmark = pytest.mark.usefixtures("cluster_plans")


@pytest.fixture(params=["sample_dir", "awkward_dir", "no_history_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_non_missing_values(data_dir, table, column):
    values = pq.read_table(f"{data_dir}/{table}.parquet", columns=[column])[
        0
    ].to_pylist()
    return [value for value in values if value not in (None, "") and value == value]


def assert_rank_within_tolerance(estimate, values, fraction):
    values = np.asarray(values)
    assert estimate in values
    assert (values < estimate).sum() <= (fraction + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (fraction - 0.001) * len(values) - 1


def test_error_bounds_hold_when_sketches_reach_capacity(spark):
    num_rows = 1_000_000
    df = spark.range(num_rows, numPartitions=16).selectExpr(
        "id",
        "CASE WHEN id % 99 = 0 THEN -1 WHEN id % 201 = 0 THEN -2 ELSE id END AS key",
    )
    fractions = [0.01, 0.5, 0.99, 1]
    quantiles = sketches.estimate_quantiles(df, ["id"], fractions).first().quantiles
    assert quantiles == pytest.approx(
        [num_rows * fraction for fraction in fractions], abs=num_rows / 1000
    )
    assert quantiles[-1] == num_rows - 1
    distinct_count = (
        sketches.estimate_distinct(df.select("id")).first().distinct_estimate
    )
    assert distinct_count == pytest.approx(num_rows, rel=0.05)
    (heavy_hitter,) = sketches.estimate_heavy_hitters(df, "key", 0.01).collect()
    assert tuple(heavy_hitter) == (
        -1,
        pytest.approx(num_rows / 99, abs=num_rows / 400),
        num_rows,
    )
