import numpy as np
import pytest
from pyspark.sql import GroupedData

from featurekit.operators import neighbours
from featurekit.operators.neighbours import with_neighbour_means
from featurekit.sources.literals import create_literal_df
from tests.compare import assert_rows_equal

pytestmark = pytest.mark.usefixtures("cluster_plans")


def find_neighbours(spark, rows, count):
    df = create_literal_df(spark, rows, "id long, x double, y double, label int")
    result = with_neighbour_means(df, df.dropna(), "id", ["x", "y"], "label", count)
    return result.select("id", "neighbours", "radius", "neighbour_mean")


def brute_force_neighbours(rows, count):
    ids, xs, ys, labels = np.array([row for row in rows if row[3] is not None]).T
    for key, x, y, _ in rows:
        distances = np.where(ids == key, np.inf, np.hypot(xs - x, ys - y))
        radius = float(np.sort(distances)[count - 1])
        sort_distances = np.where(abs(distances - radius) <= 1e-9, radius, distances)
        yield key, count, radius, float(
            labels[np.lexsort([ids, sort_distances])[:count]].mean()
        )


@pytest.mark.parametrize("count", [1, 30])
def test_matches_brute_force_on_duplicate_collinear_grid_and_outlier_points(
    spark, count
):
    rng, rows = np.random.default_rng(0), []
    for key in rng.permutation(9000).tolist():
        x, y = rng.random(2).tolist()
        points = [
            (0.5, 0.5),
            (0.5, 0.5),
            (0.5, y),
            (round(x, 1), round(y, 1)),
            (x, y),
            (x**-3, y),
        ]
        rows.append((key - 100, *points[key % 6], [0, 1, 1, 0, None][key % 5]))
    assert_rows_equal(
        find_neighbours(spark, rows, count), brute_force_neighbours(rows, count)
    )


def test_only_cell_boundary_points_emit_neighbour_lists(spark, monkeypatch):
    original_summarise = neighbours._summarise
    row_counts = []

    def summarise_spy(search_df, count):
        row_counts.append(search_df.count())
        return original_summarise(search_df, count)

    monkeypatch.setattr(neighbours, "_summarise", summarise_spy)
    rows = [(key, float(key), 0.0, key % 3 % 2) for key in range(3000)]
    assert_rows_equal(find_neighbours(spark, rows, 3), brute_force_neighbours(rows, 3))
    assert sum(row_counts) < len(rows) / 4


@pytest.fixture
def searches(monkeypatch):
    """Capture the output DataFrame of each search pass."""
    original_apply_in_arrow = GroupedData.applyInArrow
    outputs = []

    def apply_in_arrow_spy(grouped_data, func, schema):
        outputs.append(original_apply_in_arrow(grouped_data, func, schema))
        return outputs[-1]

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_in_arrow_spy)
    return outputs


def test_search_plans_contain_no_string_columns(spark, searches, capsys):
    rows = [(key, float(key), 0.0, key % 2) for key in range(40)]
    assert_rows_equal(find_neighbours(spark, rows, 3), brute_force_neighbours(rows, 3))
    for df in searches:
        df.explain("formatted")
    plans = capsys.readouterr().out
    assert "point:array<double>" in plans and ":string" not in plans


def test_boundary_points_share_candidate_rows(spark, searches):
    points = np.random.default_rng(1).random((4000, 2)).tolist()
    rows = [(key, x, y, key % 3 % 2) for key, (x, y) in enumerate(points)]
    assert_rows_equal(
        find_neighbours(spark, rows, 40), brute_force_neighbours(rows, 40)
    )
    outputs = (
        df.selectExpr("explode(found)") if "found" in df.columns else df
        for df in searches
    )
    assert sum(df.count() for df in outputs) < 6 * len(rows)


def test_points_far_from_all_candidates_emit_neighbour_lists_from_every_cell(
    spark, monkeypatch
):
    original_summarise = neighbours._summarise
    row_counts = []

    def summarise_spy(search_df, count):
        row_counts.append(search_df.count())
        return original_summarise(search_df, count)

    monkeypatch.setattr(neighbours, "_summarise", summarise_spy)
    monkeypatch.setattr(neighbours, "_POINTS_PER_CELL", 100)
    points = np.random.default_rng(2).random((500, 2)).round(1).tolist()
    rows = [(key, x, y, key % 2) for key, (x, y) in enumerate(points)]
    rows += [
        (-key - 1, x + 5 + key / 500, y, None) for key, (x, y) in enumerate(points)
    ]
    assert_rows_equal(find_neighbours(spark, rows, 7), brute_force_neighbours(rows, 7))
    assert sum(row_counts) > 0


def test_handles_null_keys_duplicates_and_signed_zeros(spark):
    points = np.random.default_rng(3).random((300, 2)).tolist()
    rows = [(key, x, y, key % 2) for key, (x, y) in enumerate(points)]
    rows += [(key, x, y, None) for key, x, y, _ in rows[:40]] * 2
    rows += [(key, y, x, None) for key, x, y, _ in rows[30:60]]
    rows += [(None, 0.5, 0.5, None)] * 2 + [
        (None, -0.0, 0.0, None),
        (None, 0.0, -0.0, None),
    ]
    rows += [(300, -0.0, 0.0, 1), (301, 0.0, 0.0, 0)]
    assert_rows_equal(find_neighbours(spark, rows, 9), brute_force_neighbours(rows, 9))


def test_kd_tree_assigns_points_with_imputed_coordinate_to_separate_cells():
    points = np.random.default_rng(0).random((40_000, 3))
    points[::2, 0] = 0.5
    _, cell_ids = neighbours._KDTree.fit(points, 1024).touched(points, 0.0)
    assert np.isin(cell_ids[1::2], cell_ids[::2]).mean() < 0.1


def test_handles_fewer_candidates_than_requested_neighbours(spark):
    rows = [(1, 0.0, 0.0, 1), (2, 3.0, 4.0, None)]
    assert_rows_equal(
        find_neighbours(spark, rows, 5), [(1, 0, None, None), (2, 1, 5.0, 1.0)]
    )
    assert_rows_equal(find_neighbours(spark, rows[1:], 5), [(2, 0, None, None)])
    assert_rows_equal(find_neighbours(spark, [], 5), [])
