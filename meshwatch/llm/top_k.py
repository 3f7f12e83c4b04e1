"""Exact top-k inner-product search with pivot-table pruning (Micó, Oncina and Vidal, 1994).

For every pivot p, the distance between q and x is at least |d(q, p) - d(x, p)|. Since dot(q, x) equals
(|q|^2 + |x|^2 - d(q, x)^2) / 2, the largest of these lower bounds gives an upper bound on the score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from meshwatch.llm.batches import Columns, to_record_batch, map_batches
from meshwatch.llm.frames import scratch_tables
from meshwatch.operators.partials import to_list_array
from meshwatch.session import get_shuffle_partitions
from meshwatch.sources.tables import arrow_schema
from meshwatch.workspace import materialize_as_parquet

_HITS_DDL = "query_id long, vec_id long, score long"
_MAX_SQUARED_NORM = float(1 << 62)
_INITIAL_STEP_SIZE = 32
# Upper bounds are padded by this fraction of the squared distances, well above any rounding error.
_ROUNDING_TOLERANCE = 1e-9


def quantize(df: DataFrame, column: str, scale: float) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component x quantized to floor(scale * x).

    Drops rows with a null id or vector, vectors with a null or non-finite component, and vectors
    whose norm is so large that their inner products could overflow 64 bits.
    """
    scaled = transform(column, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_df = df.where(col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
    return valid_df.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    num_pivots: int = 24,
    pivot_sample: int = 4_096,
    query_block: int = 4_096,
    candidate_block: int = 8_192,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` inner products.

    Both inputs must come from ``quantize``. Ties go to the smaller id, and self-matches are excluded.
    Pivots are selected by farthest-first traversal of ``pivot_sample`` candidates and affect only
    performance. Every pair of query and candidate blocks is searched within one task and emits at
    most ``k`` hits per query.

    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the minimum vector.
    """
    sample = candidates.orderBy(xxhash64("vec_id")).limit(pivot_sample).toArrow()
    pivots = _farthest_first_pivots(
        _to_padded_matrix(sample["vector"]).astype(float), num_pivots
    )
    schema = arrow_schema(_HITS_DDL)

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [to_record_batch(_search_block(query_table, candidate_table, k), schema)]
        )

    with scratch_tables() as materialize:
        query_side, candidate_side = (
            materialize(_with_pivot_distances(df, pivots))
            for df in (queries, candidates)
        )
        num_query_blocks = max(math.ceil(query_side.count() / query_block), 1)
        num_candidate_blocks = max(
            math.ceil(candidate_side.count() / candidate_block), 1
        )
        query_side = _group_by_tile(
            query_side,
            _hash_block_id(num_query_blocks),
            _explode_block_ids(num_candidate_blocks),
        )
        candidate_side = _group_by_tile(
            candidate_side,
            _explode_block_ids(num_query_blocks),
            _hash_block_id(num_candidate_blocks),
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        hits = query_side.cogroup(candidate_side).applyInArrow(search_tile, _HITS_DDL)
        return materialize_as_parquet(
            hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
                col("rank") <= k
            )
        )


@dataclass(frozen=True)
class PivotTable:
    """Candidate vectors with their squared norms and pivot ``distances`` (one row per pivot)."""

    ids: np.ndarray
    vectors: np.ndarray
    squared_norms: np.ndarray
    distances: np.ndarray

    def search(
        self, query_id: int, query: np.ndarray, query_distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids, their scores, and the number of candidates scored."""
        lower_bounds = np.zeros(len(self.ids))
        for candidate_distances, query_distance in zip(self.distances, query_distances):
            np.maximum(
                lower_bounds,
                np.abs(candidate_distances - query_distance),
                out=lower_bounds,
            )
        norm_sums = self.squared_norms + np.square(query, dtype=float).sum()
        upper_bounds = (norm_sums - lower_bounds**2) / 2 + _ROUNDING_TOLERANCE * (
            norm_sums + query_distances.max() ** 2
        )
        order = np.argsort(-upper_bounds)
        order = order[self.ids[order] != query_id]
        ids = self.ids[:0]
        scores = self.ids[:0]
        num_scored = 0
        while num_scored < len(order) and (
            len(ids) < k or upper_bounds[order[num_scored]] >= scores[-1]
        ):
            batch = order[
                num_scored : num_scored + max(num_scored // 2, _INITIAL_STEP_SIZE)
            ]
            batch_scores = (self.vectors.take(batch, axis=0) @ query).astype(np.int64)
            eligible = batch_scores >= scores[-1] if len(ids) == k else slice(None)
            ids = np.append(ids, self.ids[batch[eligible]])
            scores = np.append(scores, batch_scores[eligible])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            num_scored = num_scored + len(batch)
        return ids, scores, num_scored


def _with_pivot_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            distances = _pivot_distances(
                _to_padded_matrix(batch["vector"], pivots.shape[1]).astype(float),
                pivots,
            )
            yield {
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                "distances": to_list_array(distances),
            }

    deduplicated_df = df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return map_batches(
        deduplicated_df,
        compute_distances,
        "vec_id long, vector array<long>, distances array<double>",
    )


def _group_by_tile(df: DataFrame, tile_row: Column, tile_column: Column) -> GroupedData:
    tiled_df = df.withColumn("row", tile_row).withColumn("column", tile_column)
    return tiled_df.repartition(
        get_shuffle_partitions(df.sparkSession), "row", "column"
    ).groupBy("row", "column")


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> Columns:
    vectors = _to_padded_matrix(
        pa.chunked_array(
            [*queries["vector"].chunks, *candidates["vector"].chunks],
            candidates["vector"].type,
        )
    )
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    # Floating point is faster, and exact as long as every partial sum fits in the significand.
    max_sq_norm = squared_norms.max(initial=0)
    vectors = vectors.astype(
        np.float32
        if max_sq_norm < 2**24
        else np.float64 if max_sq_norm < 2**52 else np.int64
    )
    num_queries = queries.num_rows
    hits = {"query_id": [], "vec_id": [], "score": []}
    pivot_table = PivotTable(
        candidates["vec_id"].to_numpy(),
        vectors[num_queries:],
        squared_norms[num_queries:],
        _to_padded_matrix(candidates["distances"]).T.copy(),
    )
    query_rows = zip(
        queries["vec_id"].to_pylist(), vectors, _to_padded_matrix(queries["distances"])
    )
    for query_id, query, query_distances in query_rows:
        ids, scores, _ = pivot_table.search(query_id, query, query_distances, k)
        hits["query_id"] += [query_id] * len(ids)
        hits["vec_id"] += ids.tolist()
        hits["score"] += scores.tolist()
    return hits


def _farthest_first_pivots(points: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, using the origin as the first pivot."""
    pivots = [np.zeros(points.shape[1])]
    min_distances = np.full(len(points), np.inf)
    while len(pivots) < min(num_pivots, len(points)):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
        pivots.append(points[min_distances.argmax()])
    return np.array(pivots)


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    padded = np.pad(pivots, [(0, 0), (0, points.shape[1] - pivots.shape[1])])
    return np.column_stack([np.linalg.norm(points - pivot, axis=1) for pivot in padded])


def _to_padded_matrix(
    list_array: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with at least ``min_width`` columns."""
    lengths = pc.list_value_length(list_array).to_numpy()
    values = pc.list_flatten(list_array).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _hash_block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))
