"""Exact top-k search by inner product, over Voronoi cells of the data.

Queries and data are grouped by their nearest pivot. Each cell's summary (rows, radius) bounds
the products between a group of queries and a cell, so queries are copied only to the cells
that can hold one of their best rows. Cells are solved locally, in blocks of bounded
size, and the blocks' best rows are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a cell that are solved together.
BLOCK = 16384


def valid_vector(vector: str) -> Column:
    """Whether a vector and all its components are neither null nor infinite nor NaN."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def in_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's nearest pivot (``cell``) and its distance from it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch["vector"]).astype(float)
                squares = (x**2).sum(1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(1)
                cell = squares.argmin(1)
                distance = np.sqrt(((x - pivots[cell]) ** 2).sum(1))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(distance)], names=[*batch.schema.names, "cell", "distance"])

    return vectors.mapInArrow(run, "id long, vector array<long>, is_query boolean, is_data boolean, cell long, distance double")


def needed_cells(pivots: np.ndarray, rows: np.ndarray, radius: np.ndarray, query_radius: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The (query group, cell) pairs that can hold one of a query's ``k`` best rows.

    A query lies within its group's radius of its pivot, a row within its cell's. Rows of the cells with
    the highest lower bounds, k and the query itself, give the score that a cell must be able to reach.
    """
    norm = np.sqrt((pivots**2).sum(1))
    pairs = []
    for group in np.flatnonzero(query_radius >= 0):
        middle = pivots @ pivots[group]
        slack = query_radius[group] * norm + norm[group] * radius + query_radius[group] * radius + 1e-6 * (1 + abs(middle))
        order = np.argsort(slack - middle)
        enough = np.searchsorted(np.cumsum(rows[order]), k + 1)
        least = (middle - slack)[order[enough]] if enough < len(order) else -np.inf
        pairs += [(int(group), int(c)) for c in np.flatnonzero((rows > 0) & (middle + slack >= least))]
    return pairs


def best_in_block(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` best rows of one block, its own row left out; ties go to smaller ids."""
    data = data.sort_by("id")
    q_ids, ids = (t["id"].to_numpy() for t in (queries, data))
    out = []
    if len(q_ids) and len(ids):
        q, x = (matrix(t["vector"].combine_chunks()) for t in (queries, data))
        if float(abs(q).max()) * float(abs(x).max()) * q.shape[1] < 2**53:  # exact in floating point, and faster
            q, x = q.astype(float), x.astype(float)
        for at in range(0, len(q_ids), 128):
            score = (q[at : at + 128] @ x.T).astype(np.int64)
            own = q_ids[at : at + 128, None] == ids
            n = min(k + 1, len(ids))
            least = np.partition(score, len(ids) - n, axis=1)[:, len(ids) - n]
            row, col = np.nonzero((score >= least[:, None]) & ~own)
            order = np.lexsort((col, -score[row, col], row))
            row, col = row[order], col[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            row, col = row[rank < k], col[rank < k]
            out.append((q_ids[at + row], ids[col], score[row, col]))
    parts = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "id", "score"), parts)))


def top_products(vectors: DataFrame, k: int, cells: int = 32) -> DataFrame:
    """Each query's ``k`` rows (all, if fewer) with the highest inner product, itself left out.

    ``vectors`` has id (long, unique), vector (whole numbers, as long), is_query and is_data. Shorter vectors count as
    filled up with zeros; null ones take no part. Returns query_id, rank (from 1), id and score; ties
    go to the smaller id. At most ``cells`` pivots and a summary row for each reach the driver.
    """
    spark = vectors.sparkSession
    empty = "query_id long, rank int, id long, score long"
    vectors = vectors.where(F.col("vector").isNotNull())
    longest = vectors.agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        return spark.createDataFrame([], empty)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(max(longest, 1)) - F.size("vector")))
    vectors = vectors.select("id", filled.alias("vector"), "is_query", "is_data")
    drawn = vectors.select("vector", F.xxhash64("id").alias("h")).orderBy("h").limit(cells).collect()
    pivots = np.unique(np.array([r.vector for r in drawn], float), axis=0)
    placed = in_cells(vectors, pivots).checkpoint()
    rows, radius, query_radius = np.zeros(len(pivots), np.int64), np.zeros(len(pivots)), np.full(len(pivots), -1.0)
    summary = placed.groupBy("cell").agg(
        F.count_if("is_data").alias("n"), F.max(F.when(F.col("is_data"), F.col("distance"))).alias("r"), F.max(F.when(F.col("is_query"), F.col("distance"))).alias("q")
    )
    for s in summary.collect():
        rows[s.cell], radius[s.cell], query_radius[s.cell] = s.n, s.r or 0, -1 if s.q is None else s.q
    blocks = np.ceil(rows / BLOCK).astype(int)
    pairs = [(g, c, int(blocks[c])) for g, c in needed_cells(pivots, rows, radius, query_radius, k)]
    if not pairs:
        return spark.createDataFrame([], empty)
    # Bounded by the square of the number of pivots.
    needed = F.broadcast(spark.createDataFrame(pairs, "cell long, to long, blocks int"))
    queries = placed.where("is_query").select("id", "vector", "cell").join(needed, "cell")
    queries = queries.select("id", "vector", F.col("to").alias("cell"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    per_cell = F.broadcast(spark.createDataFrame([(i, max(1, int(b))) for i, b in enumerate(blocks)], "cell long, blocks int"))
    data = placed.where("is_data").join(per_cell, "cell").select(*[F.col(c).alias(c) for c in ("id", "vector", "cell")], F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"))
    found = (
        queries.groupBy("cell", "block")
        .cogroup(data.groupBy("cell", "block"))
        .applyInArrow(lambda q, x: best_in_block(q, x, k), "query_id long, id long, score long")
    )
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
