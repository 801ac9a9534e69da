"""Exact search for the vectors with the greatest inner products, pruned with pivots.

Vectors are lifted to one common length by an extra component, so that a
greater inner product with a query means a smaller distance.  The distances
of every vector to a set of pivots are computed once and stored.  For a
query, the greatest difference between its own and a vector's pivot
distances is a lower bound of their distance, thus an upper bound of the
score.  Vectors are compared in the order of that bound until none left can
enter the result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailbank.llm.stored import stored

PIVOTS = 24
#: Queries stored in one row and answered at a time.
QUERY_BLOCK = 4096


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of rows whose components are all finite, each turned into floor(256 * x), within 64 bits."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where("vec_id is not null and embedding is not null").where(~bad).select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))


def _matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of ``width``; missing components are 0, and so count those that no vector has."""
    out = np.zeros((len(lists), width))
    for i, row in enumerate(lists):
        values = row.values.to_numpy(zero_copy_only=False)[:width] if len(row) else ()
        out[i, : len(values)] = values
    return out


def farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Pivots: each the point farthest from those chosen before."""
    chosen = points[:1]
    gap = np.full(len(points), np.inf)
    while len(chosen) < min(count, len(points)):
        gap = np.minimum(gap, ((points - chosen[-1]) ** 2).sum(axis=1))
        chosen = np.concatenate([chosen, points[[gap.argmax()]]])
    return chosen


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * points @ pivots.T, 0))


def _scores(vectors: np.ndarray, query: np.ndarray, most: float) -> np.ndarray:
    """Inner products, as Python's whole numbers where floating point could round them."""
    scores = vectors @ query
    if most >= 2.0**53:
        scores = scores.astype(object)
        for i in np.flatnonzero(np.abs(vectors) @ np.abs(query) >= 2.0**53):
            scores[i] = sum(int(a) * int(b) for a, b in zip(vectors[i].tolist(), query.tolist()))
    return scores


def _best(query: np.ndarray, own: int, bounds: np.ndarray, ids: np.ndarray, vectors: np.ndarray, best: list[tuple[int, int]], k: int, most: float) -> list[tuple[int, int]]:
    """Merge a block's vectors into the best (-score, id) so far, in the order of their bounds."""
    floor = float(-best[-1][0]) if len(best) == k else -np.inf
    able = np.flatnonzero(bounds >= floor)
    able = able[np.argsort(-bounds[able], kind="stable")]
    at, step = 0, 64
    while at < len(able) and (len(best) < k or bounds[able[at]] >= float(-best[-1][0])):
        some = able[at : at + step]
        scores = _scores(vectors[some], query, most)
        if len(best) == k:
            some, scores = some[scores >= -best[-1][0]], scores[scores >= -best[-1][0]]
        best = sorted(best + [(-int(s), i) for s, i in zip(scores.tolist(), ids[some].tolist()) if i != own])[:k]
        at, step = at + step, 4 * step
    return best


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each of ``queries``: query_id, rank, vec_id, score.

    Both hold (vec_id, embedding).  Scores are integer inner products; ties go
    to smaller ids, and a query's own id is left out.  Null vectors and those
    with a null or non-finite component take no part; missing components of
    shorter ones count as 0.  Components and scores beyond 64 bits count as the
    greatest or smallest number that these hold.

    Queries are stored in blocks, and every task compares a few of them with a
    part of the pivot table.
    """
    rows = usable(vectors)
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    width, most = rows.agg(F.max(F.size("vector")), F.max(norm)).first()
    width, most = width or 1, float(most or 0)
    kind = np.int32 if most < 2.0**62 else np.float64
    lift = lambda x: np.column_stack([x, np.sqrt(np.maximum(most - (x**2).sum(axis=1), 0))])
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(1000).toArrow()
    tops = farthest_points(lift(_matrix(sample["vector"], width)), pivots)

    def measured(batches):
        for batch in batches:
            points = _matrix(batch["vector"], width)
            yield pa.RecordBatch.from_pydict({"ids": [np.asarray(batch["vec_id"], np.int64).tobytes()], "vectors": [points.astype(kind).tobytes()], "gaps": [_distances(lift(points), tops).tobytes()]})

    def grouped(batches):
        for batch in batches:
            for at in range(0, len(batch), QUERY_BLOCK):
                some = batch.slice(at, QUERY_BLOCK)
                yield pa.RecordBatch.from_pydict({"names": [np.asarray(some["vec_id"], np.int64).tobytes()], "points": [_matrix(some["vector"], width).tobytes()]})

    def searched(batches):
        blocks = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["names"] not in blocks:
                    points = np.frombuffer(row["points"]).reshape(-1, width)
                    flat = np.column_stack([points, np.zeros(len(points))])
                    blocks[row["names"]] = points, _distances(flat, tops), (points**2).sum(axis=1), [[] for _ in points]
                points, gaps, norms, best = blocks[row["names"]]
                ids, data = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"], kind).reshape(-1, width).astype(float)
                known = np.ascontiguousarray(np.frombuffer(row["gaps"]).reshape(len(ids), -1).T)
                for i, own in enumerate(np.frombuffer(row["names"], np.int64).tolist()):
                    low = np.zeros(len(ids))
                    for column, gap in zip(known, gaps[i]):
                        np.maximum(low, np.abs(column - gap), out=low)
                    bounds = (norms[i] + most - low * low) / 2 + 1e-9 * (norms[i] + most) + 1e-6
                    best[i] = _best(points[i], own, bounds, ids, data, best[i], k, most)
        for names, (*_, best) in blocks.items():
            flat = [(own, max(min(-score, 2**63 - 1), -(2**63)), i) for own, rows in zip(np.frombuffer(names, np.int64).tolist(), best) for score, i in rows]
            yield pa.RecordBatch.from_pydict({name: pa.array([x[j] for x in flat], pa.int64()) for j, name in enumerate(("query_id", "score", "vec_id"))})

    table = stored(rows.mapInArrow(measured, "ids binary, vectors binary, gaps binary"), "pivot-table")
    asked = usable(queries).dropDuplicates(["vec_id"])
    parts = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    blocks = stored(asked.coalesce(parts).mapInArrow(grouped, "names binary, points binary"), "query-blocks")
    found = table.crossJoin(blocks.hint("shuffle_replicate_nl")).mapInArrow(searched, "query_id long, score long, vec_id long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The five best partners, among all rows of ``embeddings``, of each row whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
