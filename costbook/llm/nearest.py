"""Approximate nearest neighbours by counting hash collisions.

Every vector is hashed by many single random projections, each kept as a sorted array. A query
opens a window around its own projection in each array, and all windows grow together (virtual
rehashing: a wider bucket without a new table) until enough vectors lie inside a large share
of the windows. Only those are compared exactly. As the windows are wide, it is cheaper to count
how many of them a vector misses. The projections are orthogonal, so together they keep nearly
all of the distance. For inner products, vectors get one more coordinate that brings them all to
the same length, so the nearest has the largest product. That coordinate would outweigh all others
in vectors much shorter than the longest, so vectors are searched in groups of similar length,
longest first, until no shorter one can have a larger product.

Vectors and queries are dealt into blocks, and every block of queries meets every block of
vectors in a task of its own; only the best of each task go on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PROJECTIONS = 64
#: Share of the windows that a vector must lie in to be compared.
COLLISIONS = 0.95
#: Share of a block that the first windows hold on average, and how much wider each next one is.
FIRST_SHARE, GROWTH = 0.9, 1.08
#: Vectors to compare for each query: this share of a block, but at least so many.
COMPARED, AT_LEAST = 0.08, 200
#: Shortest length in a group, as a share of its longest.
SHORTEST = 0.9
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 8_000, 4_000


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not all zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _directions(dims: int) -> np.ndarray:
    """PROJECTIONS random directions (dims, PROJECTIONS), orthogonal in groups of `dims`."""
    rng = np.random.default_rng(dims)
    turns = [np.linalg.qr(rng.normal(size=(dims, dims)))[0] for _ in range(-(-PROJECTIONS // dims))]
    return np.column_stack(turns)[:, :PROJECTIONS] * np.sqrt(dims)


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors at length 1, and the logarithms of their lengths."""
    peak = np.abs(vectors).max(1, keepdims=True)
    scaled = vectors / peak
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / norms, np.log(norms) + np.log(peak)


def _best(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the k best vectors, ties to the smaller id."""
    if len(ids) > k:
        rough = vectors @ query
        least = np.partition(rough, -k)[-k]
        close = rough >= least - 1e-9 * np.abs(rough).max()
        vectors, ids = vectors[close], ids[close]
    scores = (vectors * query).sum(1)
    best = np.lexsort((ids, -scores))[:k]
    return ids[best], scores[best]


def _search_group(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int):
    """The k best of vectors of similar length for each query: lists of (row of the query, vector, score)."""
    n = len(ids)
    directions = _directions(vectors.shape[1] + 1)
    unit, lengths = _unit(vectors)
    lengths = np.exp(lengths - lengths.max())
    projected = (np.column_stack((unit * lengths, np.sqrt(np.maximum(0, 1 - lengths**2)))) @ directions).T
    centres = (_unit(queries)[0] @ directions[:-1]).T
    order = np.argsort(projected, axis=1)
    arrays = np.take_along_axis(projected, order, axis=1)
    # Twice in a row, each array has what lies above and below a window in one piece.
    around = np.hstack((order, order))

    some = np.linspace(0, n - 1, min(n, 64)).astype(int)
    width = max(np.quantile(np.abs(projected[:, some, None] - centres[:, None, :64]), FIRST_SHARE), 1e-6)
    wanted, allowed = min(n, max(AT_LEAST, k + 1, int(COMPARED * n))), int((1 - COLLISIONS) * PROJECTIONS)
    missed = np.zeros((len(queries), n), np.uint8)
    low, high = np.full((2, len(queries), PROJECTIONS), n)
    open_, found, first = np.arange(len(queries)), [], True
    while len(open_):
        pairs = list(zip(arrays, centres[:, open_], strict=True))
        wider_low = np.array([a.searchsorted(c - width) for a, c in pairs]).T
        wider_high = np.array([a.searchsorted(c + width, "right") for a, c in pairs]).T
        still = []
        for i, query in enumerate(open_.tolist()):
            bounds = (wider_low[i] + n).tolist(), wider_high[i].tolist()
            if first:
                parts = [row[b:a] for row, a, b in zip(around, *bounds, strict=True)]
                missed[query] = np.bincount(np.concatenate(parts), minlength=n)
            else:
                before = (low[query] + n).tolist(), high[query].tolist()
                parts = [row[a:b] for row, a, b in zip(around, bounds[0], before[0], strict=True)]
                parts += [row[a:b] for row, a, b in zip(around, before[1], bounds[1], strict=True)]
                missed[query] -= np.bincount(np.concatenate(parts), minlength=n).astype(np.uint8)
            near = np.flatnonzero(missed[query] <= allowed)
            if len(near) < wanted:
                still.append(i)
                continue
            near = near[ids[near] != query_ids[query]]
            best, scores = _best(vectors[near], ids[near], queries[query], k)
            found.append((np.full(len(best), query), best, scores))
        low[open_], high[open_] = wider_low, wider_high
        open_, first = open_[still], False
        width *= GROWTH
    return found


def _search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int):
    """The k best of one block for each query: arrays of queries, vectors and scores."""
    lengths, reach = _unit(vectors)[1][:, 0], _unit(queries)[1][:, 0]
    group = ((lengths - lengths.max()) / np.log(SHORTEST)).astype(int)
    least = np.full(len(queries), -np.inf)
    row, best, scores = np.empty(0, int), np.empty(0, ids.dtype), np.empty(0)
    for g in np.unique(group):
        own = group == g
        # The product of both lengths is the most that a vector of this group can reach.
        open_ = np.flatnonzero(least <= np.exp(reach + lengths[own].max()) * (1 + 1e-9))
        if not len(open_):
            break
        found = _search_group(vectors[own], ids[own], queries[open_], query_ids[open_], k)
        more = [np.concatenate(x) for x in zip(*found, strict=True)]
        row, best, scores = (np.concatenate(x) for x in zip((row, best, scores), (open_[more[0]], *more[1:]), strict=True))
        order = np.lexsort((best, -scores, row))
        place = np.arange(len(order)) - np.searchsorted(row[order], row[order])
        order, place = order[place < k], place[place < k]
        row, best, scores = row[order], best[order], scores[order]
        least[row[place == k - 1]] = scores[place == k - 1]
    return query_ids[row], best, scores


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The `k` vectors with the largest inner product for each query, in double precision.

    Both frames have vec_id (unique) and embedding. Returns query_id, rank (from 1), vec_id and
    score, nearest first and ties to the smaller vec_id; a query never finds its own vec_id.
    Vectors that are null, zero or not finite take no part, and only vectors of the same number
    of components are compared. With fewer than k candidates, all are returned.
    """
    def ready(df: DataFrame) -> DataFrame:
        return df.select("vec_id", F.col("embedding").alias("vector")).where(usable(F.col("vector")))

    rows, asked = ready(vectors), ready(queries)
    row_blocks = max(1, -(-rows.count() // VECTORS_PER_BLOCK))
    query_blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int, is_query: bool) -> DataFrame:
        """`df` in blocks of its own, once for each block of the other side."""
        return df.select(
            "vec_id", "vector", F.size("vector").alias("dims"), F.lit(is_query).alias("is_query"),
            F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
        )

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        matrix = table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).astype(np.float64)
        ids, is_query = table["vec_id"].to_numpy(), table["is_query"].to_numpy()
        columns = [[], [], []]
        if is_query.any() and not is_query.all():
            columns = _search(matrix[~is_query], ids[~is_query], matrix[is_query], ids[is_query], k)
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["query_id", "vec_id", "score"])

    both = dealt(rows, "rows", row_blocks, "queries", query_blocks, False).unionByName(
        dealt(asked, "queries", query_blocks, "rows", row_blocks, True)
    )
    best = both.groupBy("dims", "rows", "queries").applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest `embeddings` of each one whose vec_id is divisible by 20."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
