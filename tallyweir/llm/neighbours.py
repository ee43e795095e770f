"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

An extra coordinate maps all data vectors onto the unit sphere, where a higher inner product with a query means a
smaller distance from it. Data and queries are then assigned to their nearest pivot. Per-cell statistics bound
the distance to a query's k-th neighbour, which determines the part of each cell that a query group must search.
Only those rows are replicated to the group, in blocks that are each scored exactly by one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tallyweir.llm.batches import concat_ranges
from tallyweir.llm.scratch import stored
from tallyweir.operators.lookup import LookupTable
from tallyweir.operators.numbering import with_index
from tallyweir.operators.shaping import evaluate_once
from tallyweir.session import materialize, ship_package, get_shuffle_partition_count
from tallyweir.sources.tables import empty_table

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
# Far larger than the rounding error of a distance on the unit sphere. Bounds are widened by it to preserve ties.
_DISTANCE_TOLERANCE = 1e-5
# The inner product of two vectors with at most this squared norm fits in a long.
_MAX_SQUARED_LENGTH = 2.0**62
_CHUNK_VALUES = 1 << 21
_SAMPLE_PER_PIVOT = 8
_LLOYD_STEPS = 4


@dataclass(frozen=True)
class VoronoiJoinSettings:
    """Tuning parameters that affect the execution plan but never the result.

    Pivots are fitted on a sample of at most eight rows per pivot. A task holds at most `group_queries` queries
    and about `block_rows` data rows.
    """

    max_pivots: int = 1024
    group_queries: int = 2048
    block_rows: int = 8192


def quantize(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Return vec_id and `vector`, with each component x of `embedding` quantized to floor(scale * x).

    A row is dropped if its id or vector is null, a component is null or not finite, or the scaled norm exceeds
    2 ** 31, in which case a score could overflow a long. Other columns are ignored.
    """
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    scaled_df = evaluate_once(
        vectors.select(col("vec_id").cast("bigint"), "embedding"), "scaled", scaled
    )
    squared_norm = aggregate(
        "scaled", lit(0.0), lambda acc, component: acc + component * component
    )
    valid_df = scaled_df.filter(
        col("vec_id").isNotNull() & (squared_norm <= _MAX_SQUARED_LENGTH)
    )
    return valid_df.select(
        "vec_id",
        F.transform("scaled", lambda component: floor(component)).alias("vector"),
    )


@stored
def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    plan: VoronoiJoinSettings = VoronoiJoinSettings(),
) -> DataFrame:
    """Return query_id, rank (1-based), vec_id and score for each query's top `k` rows, or all rows if fewer.

    Both inputs must be outputs of `quantize`. Rows with the query's own id are excluded, and ties go to the
    smaller id. Short and empty vectors are zero-padded. Duplicate data rows count separately, while queries are
    deduplicated by id, keeping the minimum vector. The result is empty if either input is empty.
    """
    spark = queries.sparkSession
    ship_package(spark)
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    n_rows, width, max_squared_norm = data.agg(
        count("*"), F.max(F.size("vector")), F.max(squared_norm)
    ).first()
    if not n_rows:
        return empty_table(spark, _RESULT_SCHEMA)
    sphere = _SphereTransform(width, math.sqrt(max(max_squared_norm, 1)))
    pivots = _fit_pivots(data, sphere, min(plan.max_pivots, math.isqrt(n_rows)))
    assigned_data = materialize(
        _assign_cells(data, sphere.lift_data, pivots).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    cell_stats = _CellStats.summarize(assigned_data, pivots, k)

    assigned_queries = _assign_cells(
        queries.groupBy("vec_id").agg(F.min("vector").alias("vector")),
        sphere.lift_queries,
        pivots,
    )
    # Batching queries in cell order splits skewed cells and lets small neighbouring cells share a group.
    group = expr(f"index div {plan.group_queries}").alias("group")
    assigned_queries = with_index(
        materialize(assigned_queries), ["cell", "vec_id"]
    ).select(group, "vec_id", "vector")
    search_ranges = materialize(
        assigned_queries.groupBy("group").applyInArrow(
            lambda query_group: cell_stats.needed_by(
                query_group, sphere, k, plan.block_rows
            ),
            "group bigint, cell int, nearest double, farthest double, n_blocks bigint",
        )
    )

    candidates = LookupTable(search_ranges, ["cell"], stored=True).join(
        assigned_data, "inner"
    )
    candidates = candidates.filter(
        col("distance").between(col("nearest"), col("farthest"))
    )
    candidates = candidates.select(
        "group",
        pmod(xxhash64("row"), col("n_blocks")).alias("block"),
        "vec_id",
        "vector",
    )
    assigned_queries = assigned_queries.join(
        search_ranges.select("group", "n_blocks").distinct(), "group"
    )
    assigned_queries = assigned_queries.select(
        col("group").alias("asking_group"),
        explode(sequence(lit(0), col("n_blocks") - 1)).alias("asked_block"),
        col("vec_id").alias("query_id"),
        col("vector").alias("query"),
    )
    keyed = [(df, df.columns[:2]) for df in (assigned_queries, candidates)]
    grouped = [
        df.repartition(get_shuffle_partition_count(spark), *keys).groupBy(*keys)
        for df, keys in keyed
    ]
    scored = (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(
            lambda left, right: _score_block(left, right, width, k),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to `width`.

    No data vector is longer than `width`, so truncating a query does not change its scores.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), np.int64)
    matrix.ravel()[
        concat_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths)
    ] = pc.list_flatten(vectors).to_numpy()
    return matrix[:, :width]


def _chunk_slices(n_rows: int, values_per_row: int) -> Iterator[slice]:
    chunk_size = max(_CHUNK_VALUES // max(values_per_row, 1), 1)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(squared_distances.clip(0))


@dataclass(frozen=True)
class _SphereTransform:
    width: int
    radius: float

    def lift_data(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.width) / self.radius
        return np.column_stack([points, np.sqrt((1 - (points**2).sum(axis=1)).clip(0))])

    def lift_queries(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.width).astype(float)
        return np.column_stack(
            [
                points / np.linalg.norm(points, axis=1, keepdims=True).clip(1),
                np.zeros(len(points)),
            ]
        )


def _fit_pivots(data: DataFrame, sphere: _SphereTransform, n_pivots: int) -> np.ndarray:
    """Return distinct k-means centroids of a sample, ordered so that nearby centroids get adjacent indices."""
    sample = (
        data.orderBy(xxhash64("vec_id", "vector"))
        .limit(n_pivots * _SAMPLE_PER_PIVOT)
        .toArrow()
    )
    points = sphere.lift_data(sample["vector"])
    centroids = points[:n_pivots]
    for _ in range(_LLOYD_STEPS):
        assignments = _pairwise_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cell].mean(axis=0)
                for cell in np.unique(assignments)
            ]
        )
    distances = _pairwise_distances(centroids, centroids)
    order = [0]
    while len(order) < len(centroids):
        distances[:, order[-1]] = np.inf
        order.append(distances[order[-1]].argmin())
    return centroids[order]


def _assign_cells(df: DataFrame, transform, pivots: np.ndarray) -> DataFrame:
    """Add each row's `cell` and its `distance` from that cell's pivot."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunk_slices(len(batch), max(pivots.shape)):
                distances = _pairwise_distances(
                    transform(batch[chunk]["vector"]), pivots
                )
                cell = pa.array(distances.argmin(axis=1), pa.int32())
                yield batch[chunk].append_column("cell", cell).append_column(
                    "distance", distances.min(axis=1)
                )

    schema = "vec_id bigint, vector array<bigint>, cell int, distance double"
    return df.select("vec_id", "vector").mapInArrow(assign_batches, schema)


@dataclass(frozen=True)
class _CellStats:
    """Each cell's pivot, row count and radius, plus the ids and distances of the k + 1 rows nearest its pivot."""

    pivots: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    inner_ids: np.ndarray
    inner_distances: np.ndarray

    @classmethod
    def summarize(
        cls, assigned_data: DataFrame, pivots: np.ndarray, k: int
    ) -> _CellStats:
        shape = (len(pivots), k + 1)
        stats = cls(
            pivots,
            *np.zeros((2, len(pivots))),
            np.zeros(shape, np.int64),
            np.full(shape, np.inf),
        )
        for cell, size, radius in (
            assigned_data.groupBy("cell").agg(count("*"), F.max("distance")).collect()
        ):
            stats.sizes[cell], stats.radii[cell] = size, radius
        # Spark pushes the row_number limit down into each task before the shuffle.
        rank = (
            row_number()
            .over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
            .alias("place")
        )
        nearest_df = assigned_data.select("cell", rank, "vec_id", "distance").filter(
            col("place") <= k + 1
        )
        for cell, rank, vec_id, distance in nearest_df.collect():
            stats.inner_ids[cell, rank - 1], stats.inner_distances[cell, rank - 1] = (
                vec_id,
                distance,
            )
        return stats

    def needed_by(
        self, group: pa.Table, sphere: _SphereTransform, k: int, block_rows: int
    ) -> pa.Table:
        """Return the range of pivot distances to search in each cell that may contain a neighbour of the group."""
        nearest = np.full(len(self.pivots), np.inf)
        farthest = np.full(len(self.pivots), -np.inf)
        inter_pivot_distances = _pairwise_distances(self.pivots, self.pivots)
        for chunk in _chunk_slices(len(group), self.inner_ids.size):
            distances = _pairwise_distances(
                sphere.lift_queries(group[chunk]["vector"]), self.pivots
            )
            is_self_match = (
                self.inner_ids == group[chunk]["vec_id"].to_numpy()[:, None, None]
            )
            upper_bounds = np.where(
                is_self_match, np.inf, distances[:, :, None] + self.inner_distances
            ).reshape(len(is_self_match), -1)
            search_radius = (
                np.partition(upper_bounds, k - 1, axis=1)[:, k - 1 : k]
                + _DISTANCE_TOLERANCE
            )
            # Every point in another cell lies beyond the hyperplane midway between its pivot and the query's pivot.
            squared_gap = distances**2 - distances.min(axis=1, keepdims=True) ** 2
            plane_distances = (squared_gap - _DISTANCE_TOLERANCE) / (
                2 * inter_pivot_distances[distances.argmin(axis=1)]
                + _DISTANCE_TOLERANCE
            )
            in_range = (
                (plane_distances <= search_radius)
                & (distances - search_radius <= self.radii)
                & (self.sizes > 0)
            )
            nearest = np.minimum(
                nearest,
                np.where(in_range, distances - search_radius, np.inf).min(axis=0),
            )
            farthest = np.maximum(
                farthest,
                np.where(in_range, distances + search_radius, -np.inf).max(axis=0),
            )
        candidate_cells = np.flatnonzero(nearest <= farthest)
        return pa.table(
            {
                "group": np.full(len(candidate_cells), group["group"][0].as_py()),
                "cell": candidate_cells.astype(np.int32),
                "nearest": nearest[candidate_cells],
                "farthest": farthest[candidate_cells],
                "n_blocks": np.full(
                    len(candidate_cells),
                    math.ceil(self.sizes[candidate_cells].sum() / block_rows),
                ),
            }
        )


def _score_block(queries: pa.Table, block: pa.Table, width: int, k: int) -> pa.Table:
    """Return the top `k` rows in one block for each query."""
    block = block.sort_by("vec_id")
    query_ids = queries["query_id"].to_numpy()
    vec_ids = block["vec_id"].to_numpy()
    left = _to_matrix(queries["query"], width)
    right = _to_matrix(block["vector"], width)
    # Matrix multiplication is much faster on doubles, and exact as long as every sum fits in 53 bits.
    if (
        float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width
        < 2.0**53
    ):
        left = left.astype(float)
        right = right.astype(float)
    sentinel = np.iinfo(np.int64).min
    results = [np.empty((3, 0), np.int64)]
    for chunk in _chunk_slices(len(left) if len(vec_ids) else 0, len(vec_ids)):
        scores = left[chunk] @ right.T
        scores[query_ids[chunk, None] == vec_ids] = sentinel
        kth_idx = max(len(vec_ids) - k, 0)
        threshold = np.partition(scores, kth_idx, axis=1)[:, kth_idx : kth_idx + 1]
        above = scores > threshold
        tied = (scores == threshold) & (threshold > sentinel)
        n_remaining = k - above.sum(axis=1, keepdims=True)
        query_idx, row_idx = np.nonzero(
            above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)
        )
        results.append(
            np.stack(
                [
                    query_ids[chunk][query_idx],
                    vec_ids[row_idx],
                    scores[query_idx, row_idx].astype(np.int64),
                ]
            )
        )
    return pa.table(
        dict(zip(("query_id", "vec_id", "score"), np.concatenate(results, axis=1)))
    )
