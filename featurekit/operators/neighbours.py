"""Exact k-nearest-neighbour search for low-dimensional data, without a cross join.

A k-d tree partitions the space into cells with roughly equal, bounded point counts. Each query
first searches its own cell, which gives an upper bound on its search radius. Only queries whose
radius crosses a cell boundary need a second pass, over the cells within that radius. Nearby
queries share most of their candidates, so they are batched into query groups (the ``party``
column): a cell sends each candidate to a group once, and the group searches those candidates.
Neighbour lists are shuffled only for queries whose radius overlaps many cells.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from featurekit.operators.joins import find_hot_keys, lookup_join
from featurekit.operators.rows import union_all
from featurekit.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distances within this tolerance of a query's radius count as ties.
TIE_TOLERANCE = 1e-9

_POINTS_PER_CELL = 1 << 17
_SAMPLE_PER_CELL = 64
_LEAF_ROWS = 128
# Limits a group's candidates to the matches of this many queries in 2 ** dimensions cells each.
_QUERY_GROUP_SIZE = 512
_QUERY_SCHEMA = "point array<double>, id long"
_GROUP_CANDIDATE_SCHEMA = "party long, point array<double>, id long, value double"
_RESULT_SCHEMA = "neighbours int, radius double, neighbour_mean double"
_NEIGHBOUR_LIST_TYPE = "array<struct<distance: double, id: long, value: double>>"


def with_neighbour_means(
    rows: DataFrame,
    reference_df: DataFrame,
    key: str,
    coordinate_columns: Sequence[str],
    value: str,
    count: int,
) -> DataFrame:
    """Add the mean ``value`` of each row's ``count`` nearest neighbours in ``reference_df``.

    A row never matches its own key. ``neighbours`` is the number found, ``radius`` the Euclidean
    distance to the farthest, and ``neighbour_mean`` their mean; the last two are NULL if there are
    no neighbours. Ties at the radius are broken by smallest key. Keys must be unique in
    ``reference_df``, and coordinates must not be missing.
    """
    # Adding zero normalises -0.0 to 0.0, so that equal points have the same representation.
    point = F.array(*(F.col(name).cast("double") + 0.0 for name in coordinate_columns))
    id_ = F.col(key).cast("long")
    # Among rows with identical coordinates, only the smallest keys can be selected as neighbours.
    candidates_df = materialize(
        reference_df.select(
            id_.alias("id"), point.alias("point"), F.col(value).cast("double")
        )
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("point").orderBy("id"))
        )
        .where(F.col("rank") <= count + 1)
        .select("id", "point", F.col(value).alias("value"))
    )
    # Serialise each query to JSON as the single key for the final join. The search does not use it.
    query_key = F.to_json(F.struct("point", "id"))
    # Rows at the same point share a query, unless they are candidates and must exclude themselves.
    query_rows_df = materialize(
        rows.select(F.struct("*").alias("row"), id_.alias("key"), point.alias("point"))
        .join(candidates_df.select("id"), F.col("key") == F.col("id"), "left")
        .withColumn("question", query_key)
    )
    queries_df = materialize(query_rows_df.select("point", "id").distinct())
    results_df = _run_knn_queries(
        queries_df, candidates_df, count, len(coordinate_columns)
    ).withColumn("question", query_key)
    joined_df = lookup_join(
        query_rows_df,
        results_df,
        "question",
        "inner",
        find_hot_keys(query_rows_df, "question"),
    )
    return joined_df.select("row.*", "neighbours", "radius", "neighbour_mean")


@dataclass(frozen=True)
class _KDTree:
    """A k-d tree: node ``n`` routes points <= its split value to ``2n``, others to ``2n + 1``."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, cells: float, balance: float = 2) -> _KDTree:
        """Build the tree. A high ``balance`` favours equal point counts, a low one compact cells."""
        num_cells = 2 ** math.ceil(math.log2(max(cells, 1)))
        axes = np.zeros(num_cells, int)
        cuts = np.zeros(num_cells)
        points_by_node = {1: points}
        for node in range(1, num_cells):
            if len(node_points := points_by_node.pop(node)):
                # Split on the axis with the largest spread, unless ties at its median would leave
                # one side nearly empty. Ties may go to either side; otherwise points sharing an
                # imputed coordinate might never be separated from the rest.
                medians = np.median(node_points, axis=0)
                thresholds = np.stack([medians, np.nextafter(medians, -np.inf)])
                left_fraction = np.mean(node_points[:, None] <= thresholds, axis=0)
                scores = (
                    node_points.std(axis=0)
                    * np.minimum(left_fraction, 1 - left_fraction) ** balance
                )
                tie_side, axes[node] = np.unravel_index(np.argmax(scores), scores.shape)
                cuts[node] = thresholds[tie_side, axes[node]]
            goes_left = node_points[:, axes[node]] <= cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[goes_left],
                node_points[~goes_left],
            )
        return cls(axes, cuts)

    def touched(
        self, points: np.ndarray, radii: np.ndarray | float
    ) -> tuple[np.ndarray, ...]:
        """Return index arrays pairing each point with every cell in its radius, in point order."""
        point_idx = np.arange(len(points))
        node = np.ones(len(points), int)
        radii = np.broadcast_to(radii, len(points))
        for _ in range(len(self.cuts).bit_length() - 1):
            split_offset = points[point_idx, self.axes[node]] - self.cuts[node]
            pair_idx, side = np.nonzero(
                np.column_stack(
                    [split_offset <= radii[point_idx], split_offset > -radii[point_idx]]
                )
            )
            point_idx = point_idx[pair_idx]
            node = 2 * node[pair_idx] + side
        return point_idx, node - len(self.cuts)


class _NeighbourMatches(NamedTuple):
    """A block of queries and their matches, sorted by query and candidate ID.

    For each match, ``row`` indexes into ``block`` and ``at`` indexes into ``candidates``.
    """

    block: pa.RecordBatch
    candidates: pa.RecordBatch
    row: np.ndarray
    at: np.ndarray
    distance: np.ndarray


def _run_knn_queries(
    queries_df: DataFrame, candidates_df: DataFrame, count: int, dimensions: int
) -> DataFrame:
    points_df = queries_df.select("point").union(candidates_df.select("point"))
    num_points = max(points_df.count(), 1)
    parallelism = points_df.sparkSession.sparkContext.defaultParallelism
    target_cells = max(num_points / _POINTS_PER_CELL, parallelism)
    sample_fraction = min(_SAMPLE_PER_CELL * target_cells / num_points, 1.0)
    sample = (
        points_df.sample(sample_fraction, seed=0).toArrow()["point"].combine_chunks()
    )
    tree = _KDTree.fit(_points_to_matrix(sample, dimensions), target_cells)

    @F.arrow_udf("array<int>")
    def find_cells_in_radius(point: pa.Array, search_radius: pa.Array) -> pa.Array:
        point_idx, cell = tree.touched(
            _points_to_matrix(point, dimensions), search_radius.to_numpy()
        )
        return pa.ListArray.from_arrays(
            _row_offsets(point_idx, len(point)), cell.astype(np.int32)
        )

    def group_by_cell(
        pending_df: DataFrame, cell_ids: Column, cell_candidates_df: DataFrame
    ) -> GroupedData:
        cell_queries_df = pending_df.withColumn("cell", F.explode(cell_ids)).drop(
            "cells"
        )
        combined_df = cell_queries_df.unionByName(cell_candidates_df, True)
        # Use one task per cell: hash partitioning would give some tasks several cells and others none.
        return combined_df.repartitionById(len(tree.cuts), "cell").groupBy("cell")

    def search(groups: GroupedData, format_matches: Callable, schema: str) -> DataFrame:
        def search_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return format_matches(
                _search_neighbours(pa.concat_batches(batches), count, dimensions)
            )

        return groups.applyInArrow(search_group, schema)

    def compute_neighbour_stats(groups: GroupedData) -> DataFrame:
        with_stats = partial(_with_neighbour_stats, count=count)
        return search(
            groups, partial(map, with_stats), f"{_QUERY_SCHEMA}, {_RESULT_SCHEMA}"
        )

    containing_cell = find_cells_in_radius("point", F.lit(0.0))
    indexed_candidates_df = candidates_df.withColumn("cell", F.explode(containing_cell))
    search_radius = F.when(
        F.col("neighbours") == count, F.col("radius") + 2 * TIE_TOLERANCE
    ).otherwise(math.inf)
    # Results are emitted in leaf order, so consecutive queries are spatially close.
    # The grouping affects only performance, not the result.
    query_group_id = F.floor(F.monotonically_increasing_id() / _QUERY_GROUP_SIZE)
    first_pass_df = materialize(
        compute_neighbour_stats(
            group_by_cell(
                queries_df.withColumn("reach", F.lit(math.inf)),
                containing_cell,
                indexed_candidates_df,
            )
        )
        .withColumns(
            {
                "reach": search_radius,
                "cells": find_cells_in_radius("point", search_radius),
            }
        )
        .withColumns({"party": query_group_id, "visits": F.size("cells")})
    )
    is_resolved = F.col("visits") == 1
    is_wide = F.col("visits") > 2**dimensions
    second_pass_columns = *queries_df.columns, "reach", "cells"

    group_queries_df = first_pass_df.where(~is_resolved & ~is_wide).select(
        *second_pass_columns, "party"
    )
    group_candidates_df = search(
        group_by_cell(group_queries_df, F.col("cells"), indexed_candidates_df),
        _select_group_candidates,
        _GROUP_CANDIDATE_SCHEMA,
    )
    group_input_df = (
        group_queries_df.drop("cells")
        .unionByName(group_candidates_df, True)
        .repartition(len(tree.cuts), "party")
    )
    group_results_df = compute_neighbour_stats(group_input_df.groupBy("party"))

    # Run wide-radius queries individually: a group's candidates would grow with the number of cells.
    wide_queries_df = first_pass_df.where(is_wide).select(*second_pass_columns)
    wide_cell_ids = [
        cell
        for (cell,) in wide_queries_df.select(F.explode("cells")).distinct().collect()
    ]
    wide_cell_groups = group_by_cell(
        wide_queries_df,
        F.col("cells"),
        indexed_candidates_df.where(F.col("cell").isin(wide_cell_ids)),
    )
    cell_matches_df = search(
        wide_cell_groups,
        partial(map, _with_neighbour_lists),
        f"{_QUERY_SCHEMA}, found {_NEIGHBOUR_LIST_TYPE}",
    )
    neighbour_lists_df = cell_matches_df.groupBy("point", "id").agg(
        F.flatten(F.collect_list("found")).alias("found")
    )
    wide_results_df = _summarise(neighbour_lists_df, count)
    result_dfs = wide_results_df, group_results_df, first_pass_df.where(is_resolved)
    return union_all(
        result_df.select(wide_results_df.columns) for result_df in result_dfs
    )


def _summarise(searched: DataFrame, count: int) -> DataFrame:
    """Replace ``found`` with neighbour statistics; it must include the nearest rows and all ties."""

    def summarise_matches(matches: Column) -> Column:
        num_neighbours = F.least(F.size(matches), F.lit(count))
        radius = F.get(matches, num_neighbours - 1)["distance"]
        within_radius = F.filter(
            matches, lambda x: x["distance"] <= radius + TIE_TOLERANCE
        )
        sortable_matches = F.transform(
            within_radius,
            lambda x: F.struct(
                x["distance"] >= radius - TIE_TOLERANCE, x["id"], x["value"]
            ),
        ).cast("array<struct<is_tied: boolean, id: long, value: double>>")
        values = F.slice(F.sort_array(sortable_matches), 1, count)["value"]
        mean = F.try_divide(
            F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), num_neighbours
        )
        return F.struct(num_neighbours, radius, mean)

    stats = F.inline_outer(
        F.transform(F.array(F.sort_array("found")), summarise_matches)
    )
    return searched.select(
        "*", stats.alias("neighbours", "radius", "neighbour_mean")
    ).drop("found")


def _with_neighbour_stats(finds: _NeighbourMatches, count: int) -> pa.RecordBatch:
    """Compute the ``_summarise`` statistics for queries whose neighbours are all in this task."""
    block, candidates, query_idx, candidate_idx, distance = finds
    offsets = _row_offsets(query_idx, len(block))
    num_neighbours = np.minimum(np.diff(offsets), count).astype(np.int32)
    padded_distances = np.full((len(block), np.diff(offsets).max(initial=1)), np.inf)
    padded_distances[query_idx, np.arange(len(query_idx)) - offsets[query_idx]] = (
        distance
    )
    radius = np.sort(padded_distances)[np.arange(len(block)), num_neighbours - 1]
    is_inside = distance < radius[query_idx] - TIE_TOLERANCE
    tied_idx = np.flatnonzero(
        ~is_inside & (distance <= radius[query_idx] + TIE_TOLERANCE)
    )
    tie_rank = np.arange(len(tied_idx)) - np.searchsorted(
        query_idx[tied_idx], query_idx[tied_idx]
    )
    remaining_slots = count - np.bincount(query_idx[is_inside], minlength=len(block))
    selected_idx = np.append(
        np.flatnonzero(is_inside),
        tied_idx[tie_rank < remaining_slots[query_idx[tied_idx]]],
    )
    values = candidates["value"].take(candidate_idx[selected_idx])
    total, null_count = (
        np.bincount(query_idx[selected_idx], weights.to_numpy(False), len(block))
        for weights in (values, values.is_null())
    )
    mean = pa.array(
        total / np.maximum(num_neighbours, 1),
        mask=(num_neighbours == 0) | (null_count > 0),
    )
    return (
        block.select(["point", "id"])
        .append_column("neighbours", pa.array(num_neighbours))
        .append_column("radius", pa.array(radius, mask=num_neighbours == 0))
        .append_column("neighbour_mean", mean)
    )


def _with_neighbour_lists(finds: _NeighbourMatches) -> pa.RecordBatch:
    block, candidates, query_idx, candidate_idx, distance = finds
    fields = (
        distance,
        candidates["id"].take(candidate_idx),
        candidates["value"].take(candidate_idx),
    )
    matches = pa.StructArray.from_arrays(fields, ["distance", "id", "value"])
    neighbour_lists = pa.ListArray.from_arrays(
        _row_offsets(query_idx, len(block)), matches
    )
    return block.select(["point", "id"]).append_column("found", neighbour_lists)


def _select_group_candidates(
    cell: Iterable[_NeighbourMatches],
) -> Iterator[pa.RecordBatch]:
    """Yield a cell's matched candidates, deduplicated per query group."""
    indices_by_group: dict[int, np.ndarray] = {}
    for block, candidates, query_idx, candidate_idx, _ in cell:
        group_ids = block["party"].to_numpy()
        for group_id in np.unique(group_ids).tolist():
            indices_by_group[group_id] = np.union1d(
                indices_by_group.get(group_id, candidate_idx[:0]),
                candidate_idx[group_ids[query_idx] == group_id],
            )
    for group_id, candidate_idx in indices_by_group.items():
        group_candidates = candidates.select(["point", "id", "value"]).take(
            candidate_idx
        )
        yield group_candidates.add_column(
            0, "party", pa.repeat(group_id, len(candidate_idx))
        )


def _search_neighbours(
    cell: pa.RecordBatch, count: int, dimensions: int
) -> Iterator[_NeighbourMatches]:
    """Search a cell or query group for each query's nearest candidates and ties within ``reach``."""
    queries = cell.filter(cell["reach"].is_valid())
    candidates = cell.filter(cell["reach"].is_null())
    tree = _KDTree.fit(
        _points_to_matrix(candidates["point"], dimensions),
        len(candidates) / _LEAF_ROWS,
        0.5,
    )

    def sort_by_leaf(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        _, leaf_ids = tree.touched(_points_to_matrix(batch["point"], dimensions), 0.0)
        return batch.take(np.argsort(leaf_ids)), np.sort(leaf_ids)

    (queries, query_leaves), (candidates, candidate_leaves) = sort_by_leaf(
        queries
    ), sort_by_leaf(candidates)
    leaf_offsets = np.searchsorted(candidate_leaves, np.arange(len(tree.cuts) + 1))
    candidate_points = _points_to_matrix(candidates["point"], dimensions)
    candidate_ids = candidates["id"].to_numpy()
    block_offsets = np.union1d(
        np.searchsorted(query_leaves, np.arange(len(leaf_offsets))),
        np.arange(0, len(query_leaves), 128),
    )
    for start, end in zip(block_offsets.tolist(), block_offsets[1:].tolist()):
        block = queries.slice(start, end - start)
        query_points, query_ids = (
            _points_to_matrix(block["point"], dimensions),
            block["id"].fill_null(0).to_numpy(),
        )
        radii, has_id = block["reach"].to_numpy(), block["id"].is_valid().to_numpy(
            False
        )

        def compute_distances_and_radii(
            nearby_idx: np.ndarray, radii: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            squared_distances = sum(
                (a[:, None] - b) ** 2
                for a, b in zip(query_points.T, candidate_points[nearby_idx].T)
            )
            distances = np.sqrt(squared_distances)
            distances[
                has_id[:, None] & (query_ids[:, None] == candidate_ids[nearby_idx])
            ] = np.nan
            if len(nearby_idx) >= count:
                radii = np.fmin(
                    radii,
                    np.partition(distances, count - 1)[:, count - 1]
                    + 2 * TIE_TOLERANCE,
                )
            return distances, radii

        low = leaf_offsets[query_leaves[start]] - count
        high = leaf_offsets[query_leaves[start] + 1] + count + 1
        _, radii = compute_distances_and_radii(
            np.arange(max(low, 0), min(high, len(candidate_ids))), radii
        )
        overlapping_leaves = np.unique(tree.touched(query_points, radii)[1])
        nearby_idx = np.concatenate(
            [
                np.arange(leaf_offsets[leaf], leaf_offsets[leaf + 1])
                for leaf in overlapping_leaves
            ]
        )
        bbox_deltas = candidate_points[nearby_idx] - np.clip(
            candidate_points[nearby_idx],
            query_points.min(axis=0),
            query_points.max(axis=0),
        )
        nearby_idx = nearby_idx[np.sqrt(sum(bbox_deltas.T**2)) <= radii.max()]
        nearby_idx = nearby_idx[np.argsort(candidate_ids[nearby_idx])]
        distances, radii = compute_distances_and_radii(nearby_idx, radii)
        row, column = np.divmod(
            np.flatnonzero(distances <= radii[:, None]), len(nearby_idx)
        )
        yield _NeighbourMatches(
            block, candidates, row, nearby_idx[column], distances[row, column]
        )


def _row_offsets(row_idx: np.ndarray, rows: int) -> np.ndarray:
    return np.searchsorted(row_idx, np.arange(rows + 1))


def _points_to_matrix(points: pa.Array, dimensions: int) -> np.ndarray:
    return points.flatten().to_numpy().reshape(-1, dimensions)
