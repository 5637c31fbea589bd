"""Approximate nearest neighbour search by inner product, using multi-index hashing of binary codes.

Vectors are encoded with a learned rotation. The index is hash-partitioned into blocks by id, so
clusters of similar vectors cannot cause skew. For each query, a task retrieves all codes in its
block within a Hamming radius and reranks them by exact inner product. The radius is calibrated
against brute-force search.

Input rows have ``vec_id`` and ``embedding`` columns. Rows are ignored if the id is null or the vector
is null, zero, or has a null or non-finite component. Short vectors are zero-padded. Duplicate ids
are resolved by keeping the lexicographically smallest vector. Score ties go to the smaller id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from tieout.distributed.frames import union_by_name
from tieout.llm.binary_codes import (
    MultiIndex,
    hamming_distances,
    learn_rotation,
    to_codes,
)
from tieout.llm.support.steps import stored
from tieout.llm.support.tasks import flatten_bytes, map_chunks, get_offsets

# Target number of vector components per index block and per query block.
_BLOCK_COMPONENTS = 1 << 22
_MATCH_FIELDS = "query_id long, vec_id long, score double, distance int"


@dataclass(frozen=True)
class VectorIndex:
    """A binary code index over a table of vectors.

    Attributes:
        entries: ``vec_id, vector, code`` for every valid vector.
        rotation: The projection applied to augmented vectors. The resulting signs form the code.
        blocks: The number of blocks the entries are partitioned into for search.
    """

    entries: DataFrame
    rotation: np.ndarray
    blocks: int

    @classmethod
    def build(
        cls, embeddings: DataFrame, *, bits: int = 128, sample_rows: int = 4096
    ) -> VectorIndex:
        """Index every valid vector, using a rotation fitted on at most ``sample_rows`` of them.

        Codes approximate angles. Each vector is augmented with one component so that all have the
        maximum norm, which makes the smallest angle to a query the largest inner product.
        """
        if bits < 64 or bits % 64:
            raise ValueError("The number of bits must be a positive multiple of 64")
        vectors = stored(_select_valid_vectors(embeddings), "vectors")
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
        n_rows, dimensions, max_norm = vectors.agg(
            count("*"), F.max(size("vector")), F.max(sqrt(squared_norm))
        ).first()
        raw_sample = vectors.orderBy(xxhash64("vec_id")).limit(sample_rows).toArrow()
        sample = _augment_vectors(
            _to_matrix(raw_sample["vector"].combine_chunks(), dimensions or 1),
            max_norm or 1,
        )
        rotation = learn_rotation(sample, bits)

        parallelism = min(
            embeddings.sparkSession.sparkContext.defaultParallelism, math.isqrt(n_rows)
        )
        n_blocks = max(_count_required_blocks(n_rows, rotation), parallelism)
        return cls(_with_codes(vectors, rotation, max_norm), rotation, n_blocks)

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        recall: float = 0.97,
        calibration_queries: int = 200,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query, excluding its own id.

        Uses the smallest radius that reaches ``recall`` on a sample of size ``calibration_queries``.
        Queries with fewer than ``k`` matches are retried with a larger radius, up to the code length.

        Returns:
            ``query_id, rank, vec_id, score``, where the score is the exact inner product.
        """
        pending = self._encoded(queries)
        sample = pending.orderBy(xxhash64("vec_id")).limit(calibration_queries)
        exact_matches = self._nearest(sample, k, radius=None)
        (min_radius,) = exact_matches.agg(percentile("distance", recall)).first()

        bits = self.rotation.shape[1]
        radius = math.ceil(min_radius or 0)
        step = bits // 16
        results = []
        while True:
            matches = stored(self._nearest(pending, k, radius), "neighbours")
            completed_ids = matches.filter(col("rank") == k).select("query_id")
            pending = pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
            if radius >= bits or pending.isEmpty():
                return union_by_name([*results, matches]).drop("distance")
            results.append(matches.join(completed_ids, "query_id", "left_semi"))
            radius, step = min(radius + step, bits), 2 * step

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact neighbours that ``search`` approximates, using brute force."""
        return self._nearest(self._encoded(queries), k, radius=None).drop("distance")

    def _encoded(self, queries: DataFrame) -> DataFrame:
        return stored(
            _with_codes(_select_valid_vectors(queries), self.rotation, longest=None),
            "queries",
        )

    def _nearest(self, queries: DataFrame, k: int, radius: int | None) -> DataFrame:
        """Search every pair of query and index blocks, and keep the global top ``k`` per query."""
        if k < 1:
            raise ValueError("k must be at least 1")
        n_query_blocks = _count_required_blocks(queries.count(), self.rotation)
        dimensions = len(self.rotation) - 1
        entries = self.entries.withColumns(
            {
                "lane": _explode_block_ids(n_query_blocks),
                "block": _hash_block_id(self.blocks),
            }
        )
        query_rows = queries.withColumns(
            {
                "lane": _hash_block_id(n_query_blocks),
                "block": _explode_block_ids(self.blocks),
            }
        )

        def search_block_pair(rows: pa.Table) -> pa.Table:
            return _search_block(rows, dimensions, k, radius)

        matches = (
            union_by_name([entries, query_rows.withColumn("is_query", lit(True))])
            .withColumn("cell", col("block") * n_query_blocks + col("lane"))
            .repartitionById(self.blocks * n_query_blocks, "cell")
            .groupBy("cell")
            .applyInArrow(search_block_pair, _MATCH_FIELDS)
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window).alias("rank")
        ranked = matches.select("query_id", rank, "vec_id", "score", "distance")
        return ranked.filter(col("rank") <= k)


def measure_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    total = exact.count()
    hits = exact.join(retrieved, ["query_id", "vec_id"], "left_semi").count()
    return hits / total if total else 1.0


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return (
        embeddings.filter(col("vec_id").isNotNull())
        .filter(is_finite & exists(vector, lambda x: x != 0))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
    )


def _count_required_blocks(n_rows: int, rotation: np.ndarray) -> int:
    return n_rows * max(rotation.shape) // _BLOCK_COMPONENTS + 1


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _hash_block_id(n_blocks: int) -> Column:
    return pmod(F.hash("vec_id"), lit(n_blocks))


def _with_codes(
    vectors: DataFrame, rotation: np.ndarray, longest: float | None
) -> DataFrame:
    schema = "vec_id long, vector array<double>, code binary"
    return map_chunks(
        vectors, partial(_encode, rotation, longest), schema, sized_by="vector"
    )


def _encode(rotation: np.ndarray, longest: float | None, chunk: pa.RecordBatch) -> dict:
    vectors = _to_matrix(chunk["vector"], len(rotation) - 1)
    augmented = (
        _augment_vectors(vectors, longest)
        if longest
        else np.pad(vectors, ((0, 0), (0, 1)))
    )
    codes = [code.tobytes() for code in to_codes(augmented, rotation)]
    return {"vec_id": chunk["vec_id"], "vector": chunk["vector"], "code": codes}


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``dimensions``."""
    lengths = np.diff(get_offsets(vectors)) if len(vectors) else np.zeros(0, int)
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _augment_vectors(vectors: np.ndarray, longest: float) -> np.ndarray:
    scaled = vectors / longest
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _to_numpy_arrays(
    rows: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _to_matrix(rows["vector"].combine_chunks(), dimensions)
    codes, _ = flatten_bytes(rows["code"].combine_chunks())
    return (
        rows["vec_id"].to_numpy(),
        vectors,
        codes.reshape(len(rows), -1).view(np.uint64),
    )


def _search_block(
    rows: pa.Table, dimensions: int, k: int, radius: int | None
) -> pa.Table:
    """Split ``rows`` into index entries and queries, and return the top ``k`` entries per query."""
    entries = rows.filter(rows["is_query"].is_null()).sort_by("vec_id")
    queries = rows.filter(rows["is_query"].is_valid())
    matches = [
        [np.zeros(0, dtype) for dtype in (np.int64, np.int64, np.float64, np.int32)]
    ]
    if len(entries) and len(queries):
        ids, vectors, codes = _to_numpy_arrays(entries, dimensions)
        query_ids, query_vectors, query_codes = _to_numpy_arrays(queries, dimensions)
        if radius is None:
            candidates = (np.arange(len(ids)) for _ in query_ids)
        else:
            index = MultiIndex(codes, radius)
            candidates = map(
                index.within_radius, query_codes, index.buckets(query_codes)
            )
        for query_id, vector, code, indices in zip(
            query_ids, query_vectors, query_codes, candidates
        ):
            indices = indices[ids[indices] != query_id]
            # Unlike matmul, einsum sums every row in the same order, so identical vectors tie.
            scores = np.einsum("ij,j->i", vectors.take(indices, axis=0), vector)
            top_k = np.argsort(-scores, kind="stable")[:k]
            indices, scores = indices[top_k], scores[top_k]
            distances = hamming_distances(codes[indices], code)
            matches.append(
                [np.full(len(indices), query_id), ids[indices], scores, distances]
            )
    columns = list(map(np.concatenate, zip(*matches)))
    return pa.table(columns, names=["query_id", "vec_id", "score", "distance"])
