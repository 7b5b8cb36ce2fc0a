"""Exact search for the vectors with the largest inner products.

Vectors are rotated onto the singular directions of the whole table, so that a
few leading coordinates hold most of every product.  In a block, vectors are
taken by descending length.  For each query, the part of a product that the
leading coordinates give, plus the product of the lengths of what remains, bounds
the whole from above (Cauchy-Schwarz).  The sum is carried on in steps while the
bound leaves many vectors.  Vectors whose bound is below the query's
k-th best score so far are skipped, and the search ends for a query once the
product of the lengths is below it.  What is left is scored in integers.

The queries meet all vectors in blocks of bounded size; the best of each block
are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import saved

#: Vectors and queries of a block.
VECTORS, QUERIES = 16384, 2048
#: Shares of all coordinates after which the bound of a product is looked at again.
SUMS = (0.25, 0.5, 0.75)
#: A bound that leaves less than this share of the vectors needs no longer sums.
FEW = 0.05
#: Exact products worked on at a time.
PAIRS = 1 << 16


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(sound, F.lit(False)), F.transform(doubles, lambda x: F.floor(x * scale)))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of integers, filled up with zeros to ``width``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _products(width: int) -> Callable:
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column(0), width).astype(np.float64)
            total += rows.T @ rows
        yield pa.record_batch([pa.array(np.arange(width * width)), pa.array(total.reshape(-1))], ["at", "total"])
    return products


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """The singular directions of the column ``vector``, the strongest first; the driver gets ``width`` squared numbers."""
    sums = vectors.select("vector").mapInArrow(_products(width), "at long, total double").groupBy("at").agg(F.sum("total")).collect()
    matrix = np.zeros(width * width)
    for at, total in sums:
        matrix[at] = total
    return np.linalg.eigh(matrix.reshape(width, width))[1][:, ::-1]


def best_products(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, turn: np.ndarray, k: int,
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of queries and vectors, and scores, of the ``k`` best vectors of every query; equal ids don't meet."""
    cuts = sorted({max(1, int(turn.shape[0] * share)) for share in SUMS})
    turned, query_turned = vectors @ turn, queries @ turn
    length, query_length = (np.linalg.norm(x, axis=1) for x in (turned, query_turned))
    rest, query_rest = ([np.linalg.norm(x[:, cut:], axis=1) for cut in cuts] for x in (turned, query_turned))
    order = np.argsort(-length, kind="stable")
    bar = np.full(len(queries), -np.inf)
    who = at = score = np.zeros(0, np.int64)
    start, step = 0, 64
    while start < len(order):
        chunk = order[start:start + step]
        open_ = np.flatnonzero(query_length * length[chunk[0]] * (1 + 1e-9) >= bar)
        if not len(open_):
            break
        least = bar[open_, None] - 1e-9 * np.outer(query_length[open_], length[chunk])
        partial = 0
        for i, cut in enumerate(cuts):
            more = slice(cuts[i - 1] if i else 0, cut)
            partial = partial + query_turned[open_, more] @ turned[chunk, more].T
            near = partial + np.outer(query_rest[i][open_], rest[i][chunk]) >= least
            if near.mean() < FEW:
                break
        a, b = np.nonzero(near)
        a, b = open_[a], chunk[b]
        a, b = (x[query_ids[a] != ids[b]] for x in (a, b))
        exact = [np.einsum("ij,ij->i", queries[a[i:i + PAIRS]], vectors[b[i:i + PAIRS]]) for i in range(0, len(a), PAIRS)]
        exact = np.concatenate([score[:0], *exact])
        good = exact >= bar[a]
        who, at, score = np.append(who, a[good]), np.append(at, b[good]), np.append(score, exact[good])
        ranked = np.lexsort((ids[at], -score, who))
        who, at, score = who[ranked], at[ranked], score[ranked]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        bar[who[place == k - 1]] = score[place == k - 1]
        who, at, score = (x[place < k] for x in (who, at, score))
        start, step = start + step, min(2 * step, 4096)
    return who, at, score


def top_products(rows: DataFrame, asks: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query.

    Queries are the rows where ``asks`` holds; candidates are all rows but those
    with the query's own id.  Components count as ``floor(scale * x)``; products
    must fit a 64-bit integer.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, equal scores by ascending id; fewer than ``k`` rows
    if there are fewer candidates.  Vectors that are null or hold a null or
    non-finite component, and rows without an id, take no part; a shorter vector
    counts as zero beyond its end.  Repeated rows count once.  Other columns are ignored.
    """
    whole = rows.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col), scale).alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    whole = saved(whole.where("id IS NOT NULL AND vector IS NOT NULL").dropDuplicates(["id"]), "whole_vectors")
    width, count, asked = whole.agg(F.max(F.size("vector")), F.count("*"), F.count_if("asks")).first()
    turn = rotation(whole, width) if width else np.zeros((1, 1))
    across, down = math.ceil(asked / QUERIES) or 1, math.ceil(count / VECTORS) or 1

    def dealt(side: DataFrame, own: str, parts: int, other: str, copies: int, asks: bool) -> DataFrame:
        side = side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
        return side.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).select("a", "b", "id", "vector", F.lit(asks).alias("asks"))

    def search(block: pa.Table) -> pa.Table:
        asking = block["asks"].to_numpy()
        vectors, ids = _matrix(block["vector"], len(turn)), block["id"].to_numpy()
        who, at, score = best_products(vectors[~asking], ids[~asking], vectors[asking], ids[asking], turn, k)
        return pa.table({"query_id": ids[asking][who], "vec_id": ids[~asking][at], "score": score})

    kind = whole.schema["id"].dataType.simpleString()
    both = dealt(whole.where("asks"), "a", across, "b", down, True).union(dealt(whole, "b", down, "a", across, False))
    found = both.groupBy("a", "b").applyInArrow(search, f"query_id {kind}, vec_id {kind}, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
