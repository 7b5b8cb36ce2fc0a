"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks.

On unit vectors, a cosine of at least 0.9 is a distance of at most 0.45.  Each
of ``TABLES`` hash tables projects the unit vectors onto ``PROJECTIONS`` random
directions and rounds the results to steps of ``WIDTH``; vectors that fall
into the same steps share a bucket and are compared exactly.  With these
values a pair at cosine 0.9 shares a bucket with probability 0.9999, one at 0.95
with more than 0.9999999.

Equal vectors are compared once and counted with their number.  A bucket of
more than ``BLOCK`` vectors is cut into blocks, and every pair of blocks is a
piece of work of its own.  Only counts and the smallest vector that each one
reaches over the piece's links leave a piece, never its pairs; a pair that meets
in several tables counts in the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import components
from rivulet.llm.storage import saved
from rivulet.llm.text_blocks import mix

TABLES, PROJECTIONS, WIDTH = 80, 10, 1.8
BLOCK = 512


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of one length, in double precision, each scaled by a power of two so that squares stay finite."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _units(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _linked(rows: np.ndarray, units: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs, smaller index first, have a cosine of at least ``threshold``.

    Close to the threshold, rounding could decide; there the cosine is computed
    with more digits and then rounded once.
    """
    cosines = units @ units.T
    linked = np.triu(cosines >= threshold, 1)
    i, j = np.nonzero(np.triu(np.abs(cosines - threshold) < 1e-12, 1))
    for part in range(0, len(i), 4096):
        a, b = (rows[x[part:part + 4096]].astype(np.longdouble) for x in (i, j))
        exact = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
        linked[i[part:part + 4096], j[part:part + 4096]] = exact.astype(np.float64) >= threshold
    return linked


def _reached(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest id that each vector reaches over the links ``i`` to ``j``."""
    order = np.argsort(ids, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(ids))
    i, j, low = place[i], place[j], np.arange(len(ids))
    while (low[i] != low[j]).any():
        least = np.minimum(low[i], low[j])
        for tree in (low[i], low[j]):
            np.minimum.at(low, tree, least)
        low = low[low]
    return ids[order][low[place]]


@lru_cache(4)
def _projections(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions for vectors of ``size`` components, in whole numbers, and where the steps along them begin."""
    rng = np.random.default_rng(size)
    return np.rint(rng.standard_normal((size, TABLES * PROJECTIONS)) * 2**16), rng.random(TABLES * PROJECTIONS)


def _buckets(units: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """The bucket of each vector in each of the first ``tables`` tables.

    Factors are rounded to whole numbers, whose sums are exact, so a vector's
    buckets don't depend on the others that are computed with it.
    """
    size = units.shape[1]
    directions, starts = (x[..., :tables * PROJECTIONS] for x in _projections(size))
    steps = np.floor(np.rint(units * 2**21) @ directions / (2**37 * WIDTH) + starts)
    steps = steps.astype(np.int64).view(np.uint64).reshape(-1, tables, PROJECTIONS)
    keys = np.broadcast_to(mix(np.arange(1, tables + 1, dtype=np.uint64) + np.uint64(size << 16)), steps.shape[:2])
    for i in range(PROJECTIONS):
        keys = mix(keys * np.uint64(3) + steps[:, :, i])
    return keys.view(np.int64)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.diff(batch.column(1).offsets.to_numpy())
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            keys = _buckets(_units(_matrix(part.column(1))))
            offsets = pa.array(np.arange(0, keys.size + 1, TABLES, dtype=np.int32))
            yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1)))], ["id", "buckets"])


def _compare(threshold: float):
    def piece(rows: pa.RecordBatch) -> pa.RecordBatch | None:
        """Links among the rows of one bucket, or between its two blocks."""
        values = _matrix(rows.column("vector"))
        units = _units(values)
        side, copies, table = (rows.column(x).to_numpy() for x in ("side", "copies", "turn"))
        linked = _linked(values, units, threshold)
        if side[0] != side[-1] or side.min() != side.max():
            linked &= side[:, None] != side[None, :]
        i, j = np.nonzero(linked)
        if len(i) and table[0]:
            met, where = np.unique(np.append(i, j), return_inverse=True)
            earlier = _buckets(units[met], int(table[0]))
            new = ~(earlier[where[:len(i)]] == earlier[where[len(i):]]).any(axis=1)
            i, j = i[new], j[new]
        if not len(i):
            return None
        ids = rows.column("id").to_numpy()
        low = _reached(ids, i, j)
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        met = np.flatnonzero(links)
        return pa.record_batch([pa.array(ids[met]), pa.array(low[met]), pa.array(links[met].astype(np.int64))], ["id", "low", "links"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut the sorted rows where the piece of work changes; one that goes on in the next batch waits for it."""
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            rest.append(batch)
            rows = pa.Table.from_batches(rest).combine_chunks().to_batches()
            if not rows:
                continue
            piece_no = [rows[0].column(x).to_numpy() for x in ("bucket", "low_block", "high_block")]
            cuts = np.flatnonzero(np.any([x[1:] != x[:-1] for x in piece_no], axis=0)) + 1
            for start, stop in zip(np.append(0, cuts[:-1]), cuts) if len(cuts) else ():
                if stop - start > 1 and (found := piece(rows[0].slice(start, stop - start))) is not None:
                    yield found
            rest = [rows[0].slice(int(cuts[-1]) if len(cuts) else 0)]
        if rest and rest[0].num_rows > 1 and (found := piece(pa.Table.from_batches(rest).combine_chunks().to_batches()[0])) is not None:
            yield found
    return compare


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    threshold: float = 0.9) -> DataFrame:
    """Links and classes of vectors whose cosine is at least ``threshold``.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable over links, itself
    included) and ``kept`` (true for that vector).  Other input columns are
    ignored.  Vectors that are null, empty or zero, or hold nulls, NaN or
    infinity, link with nothing, nor do vectors of different lengths.  Rows
    that share an id count as vectors of their own but have one component.
    Rows without an id link with equal vectors only.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    fit = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("vector", lambda x: x != 0)
    fit = F.coalesce(fit, F.lit(False))
    distinct = saved(rows.where(fit).groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")), "vectors")
    known = distinct.where("first_id IS NOT NULL").select(F.col("first_id").alias("id"), "vector", "copies")
    placed = known.select("id", "vector").mapInArrow(_place, "id long, buckets array<long>")
    placed = saved(placed.select("id", F.posexplode("buckets").alias("turn", "bucket")), "buckets")
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = placed.join(shared, "bucket").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    members = members.withColumn("block", F.pmod(F.xxhash64("id", "bucket"), F.col("blocks")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select("id", "turn", "bucket", F.col("block").alias("side"), F.least("block", "other").alias("low_block"),
                             F.greatest("block", "other").alias("high_block"))
    piece = ["bucket", "low_block", "high_block"]
    work = members.join(known, "id").repartition(*piece).sortWithinPartitions(*piece)
    found = saved(work.mapInArrow(_compare(threshold), "id long, low long, links long"), "found")
    classes = components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    counted = found.groupBy("id").agg(F.sum("links").alias("links")).join(classes, "id", "left")
    counted = distinct.join(counted.withColumnRenamed("id", "first_id"), "first_id", "left")
    counted = counted.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                             F.coalesce("component_id", "first_id").alias("component_id"))
    out = rows.where(fit).join(counted, "vector").select("id", "n_links", "component_id")
    out = out.union(rows.where(~fit).select("id", F.lit(0).cast("long"), "id"))
    return out.select(F.col("id").alias(id_col), "n_links", "component_id",
                      F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
