"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is described at several resolutions by the means and standard deviations of its
segments.  For two segments of ``n`` components, the inner product is at most
``n * (mean * mean + deviation * deviation)``; the sum over segments is an upper bound of the
score, which corresponds to a lower bound of the distance, and finer segments tighten it.
Blocks of vectors are compared coarse to fine: pairs whose bound falls below the query's k-th
best score so far are dropped, and exact scores are computed for the survivors only.

Scores are integer products of quantised components, exact in 64-bit floats.

Defined results: null vectors and vectors with null or non-finite components take no part;
vectors of different lengths aren't compared; equal scores are ordered by the smaller id;
rows that repeat an id are queries and candidates each, and only a query's own row is no
candidate of it; with fewer candidates than k, all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.storage import materialize

#: Segments per vector, coarse to fine.
RESOLUTIONS = (1, 4, 16)
QUERY_BLOCK = 1024
QUERY_TASKS = 16
CANDIDATE_BLOCK = 4096
#: Query blocks up to this total are shipped to all executors; beyond it, Spark pairs partitions.
BROADCAST_BYTES = 64 << 20


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per vector the scaled means and deviations whose inner products are upper bounds."""
    cuts = np.array_split(np.arange(vectors.shape[1]), min(segments, vectors.shape[1]))
    parts = [vectors[:, c] for c in cuts]
    scale = np.sqrt([len(c) for c in cuts])
    return np.concatenate([np.stack([p.mean(1) for p in parts], 1) * scale, np.stack([p.std(1) for p in parts], 1) * scale], 1)


def best(scores: np.ndarray, queries: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best pairs, ties to the smaller id."""
    order = np.lexsort((ids, -scores, queries))
    first = np.searchsorted(queries[order], queries[order])
    return order[np.arange(len(order)) - first < k]


def search_block(query_rows: np.ndarray, queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query position, candidate id, score) of each query's k best candidates in a block."""
    other = query_rows[:, None] != rows[None, :]
    bound = np.where(other, statistics(queries, RESOLUTIONS[0]) @ statistics(vectors, RESOLUTIONS[0]).T, -np.inf)
    # The k candidates with the highest coarse bounds set the score that others must reach.
    top = np.argpartition(-bound, min(k, len(ids)) - 1, axis=1)[:, :k]
    seeds = np.where(np.take_along_axis(other, top, 1), np.einsum("qd,qkd->qk", queries, vectors[top]), -np.inf)
    needed = seeds.min(1) if top.shape[1] == k else np.full(len(queries), -np.inf)
    slack = 1e-9 * (np.linalg.norm(queries, axis=1) * (np.linalg.norm(vectors, axis=1).max() + 1)) + 1e-6
    q, c = np.nonzero(other & (bound >= (needed - slack)[:, None]))
    for segments in RESOLUTIONS[1:]:
        fine = statistics(queries, segments) @ statistics(vectors, segments).T
        keep = fine[q, c] >= (needed - slack)[q]
        q, c = q[keep], c[keep]
    scores = np.concatenate([np.einsum("pd,pd->p", queries[q[i : i + 65536]], vectors[c[i : i + 65536]]) for i in range(0, len(q), 65536)] or [np.zeros(0)])
    chosen = best(scores, q, ids[c], k)
    return q[chosen], ids[c[chosen]], scores[chosen]


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """``vectors`` (id, vector of doubles, row) as blocks of equally long vectors: (width, ids, rows, data)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column, numbers = batch.column(0).to_numpy(), batch.column(1), batch.column(2).to_numpy()
            widths, flat = column.value_lengths().to_numpy(), column.flatten().to_numpy()
            starts = np.cumsum(widths) - widths
            for width in np.unique(widths[widths > 0]):
                own = np.flatnonzero(widths == width)
                for some in np.array_split(own, -(-len(own) // rows)):
                    data = flat[starts[some][:, None] + np.arange(width)]
                    yield pa.RecordBatch.from_pydict({"width": pa.array([width], pa.int32()), "ids": [ids[some].astype("<i8").tobytes()],
                                                      "rows": [numbers[some].astype("<i8").tobytes()], "data": [data.astype("<f8").tobytes()]})

    return vectors.mapInArrow(pack, "width int, ids binary, rows binary, data binary")


def top_k(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The k best candidates of every query row: query_id, rank, the candidate's id and score."""
    usable = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    numbered = (vectors.where(usable & F.col(id_column).isNotNull())
                .select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                        F.monotonically_increasing_id().alias("row"), is_query.alias("is_query")))
    stored = materialize(numbered, "numbered-vectors")
    rows = stored.drop("is_query")
    queries = materialize(blocks(stored.where("is_query").drop("is_query").coalesce(QUERY_TASKS), QUERY_BLOCK), "query-blocks")
    size = queries.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    queries = queries.select(*[F.col(c).alias(f"query_{c}") for c in queries.columns])
    # A pair of rows is a pair of blocks here: the stated queries against all candidates.
    pairs = blocks(rows, CANDIDATE_BLOCK).crossJoin(F.broadcast(queries) if size <= BROADCAST_BYTES else queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            if row["width"] == row["query_width"]:
                matrix = lambda data: np.frombuffer(data, "<f8").reshape(-1, row["width"])
                query_ids, query_rows, ids, own = (np.frombuffer(row[name], "<i8") for name in ("query_ids", "query_rows", "ids", "rows"))
                q, ids, scores = search_block(query_rows, matrix(row["query_data"]), own, ids, matrix(row["data"]), k)
                yield pa.RecordBatch.from_pydict({"query_row": query_rows[q], "query_id": query_ids[q], "id": ids, "score": scores.astype(np.int64)})

    found = pairs.mapInArrow(search, "query_row long, query_id long, id long, score long")
    ranked = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "id"))), 1, k)
    return (found.groupBy("query_row", "query_id").agg(ranked.alias("best")).select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(id_column), (-F.col("hit.order")).alias("score")))
