"""Exact top-k inner product search using tiled matrix multiplication, partial selection and a tree merge."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuedex.llm.arrays import list_array, lengths_to_offsets
from venuedex.llm.tasks import Columns, WorkerCache, map_partitions
from venuedex.sources.scratch import create_scratch_folder, materialize

_TILE_QUERIES = 256
_TILE_CANDIDATES = 1024
_MAX_SCORE = (1 << 63) - 1
_NO_CANDIDATE = -(1 << 63)

# Scores are stored negated, so an ascending sort puts the best match first and breaks ties by the smaller id.
_TOP_K_SCHEMA = (
    "query_id bigint, branch int, matches array<struct<loss: bigint, vec_id: bigint>>"
)


def quantize_embedding(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    *,
    exclude_self: bool = True,
    block_values: int = 1 << 22,
    fan_in: int = 32,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Queries are broadcast one
    block at a time, sized so that a block's vectors and top-k lists hold about ``block_values`` values. Each corpus
    partition is searched locally as a shard, and a query's partial results are merged ``fan_in`` at a time.

    Ties are broken by the smaller ``vec_id``. Rows with a null id, vector or component are dropped, and only vectors
    of equal dimension are compared. Duplicate corpus rows are separate candidates; queries are deduplicated by id,
    keeping the smallest vector. Scores saturate at 64 bits. The result is empty if there are no queries or candidates.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    spark = corpus.sparkSession
    scratch_dir = create_scratch_folder(corpus.sparkSession)
    queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    n_blocks = ceil(
        (queries.agg(F.sum(F.size("vector") + 2 * k)).first()[0] or 1) / block_values
    )
    shards = (
        _filter_valid_vectors(corpus)
        .sortWithinPartitions("vec_id")
        .withColumn("branch", F.spark_partition_id())
    )
    for block_id in range(n_blocks):
        query_rows = queries.filter(
            f"pmod(xxhash64(vec_id), {n_blocks}) = {block_id}"
        ).toArrow()
        block = WorkerCache(spark, partial(_group_by_dimension, query_rows))
        search = partial(_search_shard, block=block, k=k, exclude_self=exclude_self)
        ranked = _merge_top_k(
            map_partitions(shards, _TOP_K_SCHEMA, search),
            shards.rdd.getNumPartitions(),
            k,
            fan_in,
        )
        ranked.write.mode("append").parquet(scratch_dir)
        block.release()
    return spark.read.schema(ranked.schema).parquet(scratch_dir)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return rows.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _merge_top_k(
    partials: DataFrame, n_branches: int, k: int, fan_in: int
) -> DataFrame:
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("matches"))), 1, k).alias(
        "matches"
    )
    while n_branches > fan_in:
        n_branches = ceil(n_branches / fan_in)
        partials = partials.groupBy(
            "query_id", (F.col("branch") % n_branches).alias("branch")
        ).agg(top_k)
    ranked = (
        partials.groupBy("query_id")
        .agg(top_k)
        .selectExpr("query_id", "posexplode(matches) AS (place, hit)")
    )
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "-hit.loss AS score"
    )


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension into ``(ids, matrix)`` pairs, with one matrix row per vector."""
    dims = pc.list_value_length(rows["vector"]).to_numpy()
    matrices = {}
    for dim in np.unique(dims):
        group = rows.filter(dims == dim)
        matrices[dim] = group["vec_id"].to_numpy(), pc.list_flatten(
            group["vector"]
        ).to_numpy().reshape(len(group), dim)
    return matrices


def _search_shard(
    batches: Iterator[pa.RecordBatch], block: WorkerCache, k: int, exclude_self: bool
) -> Iterator[Columns]:
    accumulators: dict[int, _TopKAccumulator] = {}
    for batch in batches:
        for dim, candidates in _group_by_dimension(batch).items():
            if dim in block.get():
                accumulators[dim] = accumulators.get(dim) or _TopKAccumulator(
                    *block.get()[dim], k, exclude_self
                )
                accumulators[dim].offer(*candidates)
    for acc in accumulators.values():
        yield acc.query_ids, np.full(
            len(acc.query_ids), batch["branch"][0].as_py()
        ), acc.matches()


class _TopKAccumulator:
    """Running top-k candidates for each query in a block. Candidates must be offered in ascending id order."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, exclude_self: bool
    ) -> None:
        self.query_ids = query_ids
        self._queries = queries
        self._k = k
        self._exclude_self = exclude_self
        self._scores, self._ids = np.full((2, len(queries), k), _NO_CANDIDATE)

    def offer(self, ids: np.ndarray, candidates: np.ndarray) -> None:
        dtype = _choose_exact_dtype(self._queries, candidates)
        queries = self._queries.astype(dtype)
        candidates = candidates.astype(dtype)
        for columns in _tile_slices(len(ids), _TILE_CANDIDATES):
            for rows in _tile_slices(len(queries), _TILE_QUERIES):
                scores = (
                    (queries[rows] @ candidates[columns].T)
                    .clip(-_MAX_SCORE, _MAX_SCORE)
                    .astype(np.int64)
                )
                if self._exclude_self:
                    scores[self.query_ids[rows, None] == ids[columns]] = _NO_CANDIDATE
                improved_rows = np.flatnonzero(
                    scores.max(axis=1) > self._scores[rows].min(axis=1)
                )
                self._select(
                    rows.start + improved_rows, scores[improved_rows], ids[columns]
                )

    def matches(self) -> pa.ListArray:
        is_match = self._scores != _NO_CANDIDATE
        matches = pa.StructArray.from_arrays(
            [-self._scores[is_match], self._ids[is_match]], ["loss", "vec_id"]
        )
        return list_array(lengths_to_offsets(is_match.sum(axis=1)), matches)

    def _select(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Keep each row's top k scores without sorting. Columns stay in id order, so ties go to the smaller id."""
        ids = np.hstack([self._ids[rows], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self._scores[rows], scores])
        k = self._k
        kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
        above = scores > kth_score
        tied = scores == kth_score
        is_top_k = above | (
            tied
            & (
                tied.cumsum(axis=1, dtype=np.int32)
                <= k - above.sum(axis=1, keepdims=True)
            )
        )
        self._scores[rows], self._ids[rows] = scores[is_top_k].reshape(-1, k), ids[
            is_top_k
        ].reshape(-1, k)


def _tile_slices(count: int, tile_size: int) -> Iterator[slice]:
    return (slice(start, start + tile_size) for start in range(0, count, tile_size))


def _choose_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype that holds every partial sum without rounding or overflow."""
    max_abs = [
        max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
        for matrix in (left, right)
    ]
    bound = max_abs[0] * max_abs[1] * left.shape[1]
    return (
        np.float64 if bound < 1 << 53 else np.int64 if bound <= _MAX_SCORE else object
    )
