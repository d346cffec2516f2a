"""Exact k-nearest-neighbour search, block by block.

Reference rows are grouped into clusters (Spark ``KMeans``) and packed into blocks of a
fixed number of rows, queries likewise.  Every pair of blocks meets in some task, which
holds those two only.  By the triangle inequality a query is no nearer to a cluster's rows
than its distance from the centre less their radius, so clusters beyond the k nearest rows
found so far are skipped.  For the others one matrix product tells which rows can be among
the k nearest; only their distances are worked out in full, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = 2048
PAIRS = 1 << 14


def _vec(features: Sequence[str]) -> Column:
    items = ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), 0.0)" for c in features)
    return F.expr(f"array({items})")


def build_index(refs: DataFrame, features: Sequence[str], max_clusters: int = 256, seed: int = 17) -> dict:
    """Clusters the reference rows; returns centres, radii and sizes (sized by the cluster count)."""
    n = refs.count()
    clusters = max(1, min(max_clusters, int(math.sqrt(max(n, 1) / 2))))
    data = refs.select(_vec(features).alias("_v"))
    if clusters == 1 or n < 4:
        mean = data.select(F.posexplode("_v")).groupBy("pos").agg(F.avg("col").alias("m")).orderBy("pos").collect()
        centres = [[r["m"] for r in mean]] if mean else [[0.0] * len(features)]
    else:
        assembled = data.select(array_to_vector("_v").alias("_fv"))
        model = KMeans(k=clusters, seed=seed, featuresCol="_fv", maxIter=10, solver="row").fit(assembled)
        centres = [list(map(float, c)) for c in model.clusterCenters()]
    return {"centres": centres, "features": list(features)}


def _apart(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Distance of every row from every centre, good to a millionth of their sizes."""
    return np.sqrt(np.maximum((x * x).sum(axis=1)[:, None] + (centres * centres).sum(axis=1) - 2 * (x @ centres.T), 0))


def _blocks(rows: DataFrame, centres: np.ndarray, name: str) -> DataFrame:
    """Rows (``id``, ``v``) packed by their nearest centre, as ids, values and centres."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = _apart(batch["v"].flatten().to_numpy().reshape(len(batch), -1), centres).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["v"], pa.array(nearest, pa.int32())], ["id", "v", "centre"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                piece = batch.slice(at, BLOCK)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([piece["id"].to_pylist()], pa.list_(piece["id"].type)), pa.array([piece["v"].flatten().to_numpy().tobytes()]),
                     pa.array([piece["centre"].to_numpy().tobytes()])], list(packed.names))

    placed = rows.mapInArrow(assign, T.StructType([rows.schema["id"], rows.schema["v"], T.StructField("centre", T.IntegerType())]))
    packed = T.StructType([T.StructField(f"{name}_ids", T.ArrayType(rows.schema["id"].dataType)),
                           T.StructField(f"{name}_values", T.BinaryType()), T.StructField(f"{name}_centres", T.BinaryType())])
    parts = max(1, -(-rows.count() // (2 * BLOCK)))
    return placed.repartitionByRange(parts, "centre", "id").sortWithinPartitions("centre", "id").mapInArrow(pack, packed)


def _nearest(found: tuple[np.ndarray, ...], k: int) -> tuple[np.ndarray, ...]:
    """Of (query, distance, reference) the first k of each query, by distance and reference."""
    order = np.lexsort((found[2], found[1], found[0]))
    found = tuple(x[order] for x in found)
    first = np.searchsorted(found[0], found[0])
    return tuple(x[np.arange(len(first)) - first < k] for x in found)


def _compare(q: np.ndarray, apart: np.ndarray, r: np.ndarray, ids: np.ndarray, centre: np.ndarray,
             best: tuple[np.ndarray, ...], k: int) -> tuple[np.ndarray, ...]:
    """``best`` (query, distance, reference) after a look at more reference rows, all of one centre, ``apart`` from the queries."""
    reach, last = np.full(len(q), np.inf), np.searchsorted(best[0], np.arange(len(q)), "right") - 1
    full = np.bincount(best[0], minlength=len(q)) >= k
    reach[full] = best[1][last[full]]
    b = r - centre
    bb = (b * b).sum(axis=1)
    radius, size = np.sqrt(bb.max()), np.sqrt(max((q * q).sum(axis=1).max(), centre @ centre))
    near = np.flatnonzero(apart - radius <= reach + 1e-5 * size)
    if not len(near):
        return best
    a = q[near] - centre
    aa = (a * a).sum(axis=1)
    square = aa[:, None] + bb - 2 * (a @ b.T)
    # Rounding moves a squared distance by far less than this share of the sizes that it is made of.
    slack = 1e-11 * (np.sqrt(aa) + radius) ** 2
    limit = np.partition(square, k - 1, axis=1)[:, k - 1] if len(r) > k else np.full(len(near), np.inf)
    i, j = np.nonzero(square <= (np.minimum(limit, reach[near] ** 2) + 2 * slack)[:, None])
    i = near[i]
    exact = [np.sqrt(((q[i[n:n + PAIRS]] - r[j[n:n + PAIRS]]) ** 2).cumsum(axis=1)[:, -1]) for n in range(0, len(i), PAIRS)]
    return _nearest(tuple(map(np.concatenate, zip(best, (i, np.concatenate(exact), ids[j]), strict=True))), k) if exact else best


def nearest_neighbours(queries: DataFrame, refs: DataFrame, features: Sequence[str], k: int,
                       qid: str, rid: str, index: dict | None = None) -> DataFrame:
    """For each query row, its k nearest reference rows: (qid, rid, distance, rank).

    Ties at the k-th distance are broken by the reference id.
    """
    centres = np.array((index or build_index(refs, features))["centres"], float)
    wanted = queries.select(F.col(qid).alias("id"), _vec(features).alias("v"))
    known = refs.select(F.col(rid).alias("id"), _vec(features).alias("v"))
    # Of equal rows only the k first ids can be among the k nearest.
    copy = F.row_number().over(Window.partitionBy(F.xxhash64("v"), "v").orderBy("id"))
    known = known.withColumn("copy", copy).where(F.col("copy") <= k).drop("copy")
    pairs = _blocks(wanted, centres, "q").crossJoin(_blocks(known, centres, "r").hint("shuffle_replicate_nl"))
    id_types = [x.schema["id"].dataType for x in (wanted, known)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(q_ids[best[0]].tolist()), pa.array(best[2].tolist()), pa.array(best[1])], ["q", "r", "d"])

        held = None
        for batch in batches:
            for q_row, q_values, _, r_row, r_values, r_centres in zip(*batch.columns, strict=True):
                r_ids, place = np.array(r_row.as_py()), np.frombuffer(r_centres.as_py(), np.int32)
                if held != (now := q_values.as_py()):
                    if held is not None:
                        yield out()
                    held, q_ids = now, np.array(q_row.as_py())
                    q = np.frombuffer(held).reshape(len(q_ids), -1)
                    apart, best = _apart(q, centres), (np.zeros(0, np.int64), np.zeros(0), r_ids[:0])
                r = np.frombuffer(r_values.as_py()).reshape(len(r_ids), -1)
                here = np.unique(place)
                for centre in here[apart[:, here].mean(axis=0).argsort()]:
                    inside = place == centre
                    best = _compare(q, apart[:, centre], r[inside], r_ids[inside], centres[centre], best, k)
        if held is not None:
            yield out()

    schema = T.StructType([T.StructField("q", id_types[0]), T.StructField("r", id_types[1]), T.StructField("d", T.DoubleType())])
    first = Window.partitionBy("q").orderBy("d", "r")
    top = pairs.mapInArrow(search, schema).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    return top.select(F.col("q").alias(qid), F.col("r").alias(rid), F.col("d").alias("distance"), "rank")


def knn_vote(neighbours: DataFrame, ref_labels: DataFrame, qid: str, rid: str, label: str) -> DataFrame:
    """Majority label among each query's neighbours; ties go to the first label in text order."""
    votes = neighbours.join(ref_labels.select(F.col(rid), F.col(label)), rid).groupBy(qid, label).count()
    w = Window.partitionBy(qid).orderBy(F.col("count").desc(), F.col(label).asc())
    return votes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        qid, F.col(label).alias("predicted"))
