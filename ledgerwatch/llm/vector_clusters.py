"""Exact k-means over vectors that are stored in blocks along a Hilbert curve.

Vectors are sorted along a space-filling curve, so that a block of neighbours in
the sorted table lies in a small box. Each block keeps the lowest and highest
value of every component. From that box follows which centroids can be the
nearest one of any vector inside; only those are compared with its vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ledgerwatch.llm.common import quoted, stored

# Whole-number components are held within this limit, so that squared distances fit a long.
LARGEST = 2 ** 27
# Below this one, products of doubles are exact as well, and faster.
LARGEST_AS_DOUBLE = 2 ** 21

BLOCK_ROWS = 256
# The curve runs through the components in which the first centroids differ most.
CURVE_AXES = 8
CURVE_BITS = 7


def whole_vectors(df: DataFrame, id_column: str, vector_column: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``vector``: floor(scale * x) of each component, for vectors with all components finite."""
    raw = F.col(quoted(vector_column))
    usable = (F.size(raw) == dimensions) & F.forall(raw, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(raw, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    return df.where(usable).select(F.col(quoted(id_column)).alias("id"), whole.alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest digests; equal digests go by the vector."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = vectors.select("vector", digest.alias("digest")).orderBy("digest", "vector").limit(clusters).collect()
    return np.array([row.vector for row in rows], np.int64)


def hilbert_positions(points: np.ndarray, bits: int) -> np.ndarray:
    """The position on a Hilbert curve of each point, a row of whole numbers below 2 ** ``bits``."""
    axes = points.astype(np.int64).T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the turns of each level of the curve
        low = bit - 1
        for axis in axes:
            turned = (axis & bit) != 0
            swapped = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(turned, low, swapped)
            axis ^= swapped
        bit >>= 1
    for before, axis in zip(axes, axes[1:]):  # Gray code
        axis ^= before
    flips = np.zeros(axes.shape[1], np.int64)
    for level in range(1, bits):
        flips ^= np.where((axes[-1] >> level) & 1, (1 << level) - 1, 0)
    axes ^= flips
    position = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            position = position << 1 | (axis >> level) & 1
    return position


def curve_position(centroids: np.ndarray) -> Column:
    """Where a ``vector`` lies on a curve through the box around ``centroids``."""
    low, high = centroids.min(0), centroids.max(0)
    chosen = np.argsort(low - high, kind="stable")[:CURVE_AXES]
    start, width = low[chosen], np.maximum(high[chosen] - low[chosen], 1)

    def positions(*values: pd.Series) -> pd.Series:
        cells = (np.stack(values, 1) - start) * (1 << CURVE_BITS) // width
        return pd.Series(hilbert_positions(cells.clip(0, (1 << CURVE_BITS) - 1), CURVE_BITS))

    return F.pandas_udf(positions, "long")(*[F.col("vector")[int(axis)].cast("long") for axis in chosen])


def block_table(vectors: DataFrame, position: Column, dimensions: int) -> DataFrame:
    """The vectors in blocks along the curve, each with its ids and its box.

    Rows at the same place on the curve are told apart by their place in the
    input, so that many equal vectors don't end up in one task.
    """
    ids = vectors.schema["id"].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.column(1).flatten().to_numpy().reshape(-1, dimensions)
            for start in range(0, len(table), BLOCK_ROWS):
                block = table[start:start + BLOCK_ROWS]
                names = batch.column(0).slice(start, BLOCK_ROWS)
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays([0, len(names)], names), pa.array([block.astype("<i4").tobytes()]),
                    pa.array([block.min(0)], pa.list_(pa.int32())), pa.array([block.max(0)], pa.list_(pa.int32()))],
                    ["ids", "vectors", "low", "high"])

    order = ["position", "place"]
    placed = vectors.select("id", "vector", position.alias("position"), F.monotonically_increasing_id().alias("place"))
    box = ArrayType(IntegerType())
    schema = StructType([StructField("ids", ArrayType(ids))]).add("vectors", "binary").add("low", box).add("high", box)
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "vector").mapInArrow(pack, schema)


def possible_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be the nearest one of a vector in the box.

    A centroid is left out if another one, near the middle of the box, is nearer
    to every point of the box. The difference of the two squared distances is
    linear in each component, so it is least at a corner.
    """
    rival = centroids[((2 * centroids - low - high).astype(float) ** 2).sum(1).argmin()]
    slope = 2 * (rival - centroids)
    least = np.where(slope > 0, slope * low, slope * high).sum(1) + (centroids ** 2).sum(1) - (rival ** 2).sum()
    return np.flatnonzero(least <= 0)


def nearest(block: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; the smaller number wins a tie."""
    numbers = possible_centroids(low, high, centroids)
    rivals = centroids[numbers]
    largest = max(-low.min(), high.max(), np.abs(rivals).max())
    kind = np.float64 if largest < LARGEST_AS_DOUBLE else np.int64
    block, rivals = block.astype(kind), rivals.astype(kind)
    distances = (block ** 2).sum(1)[:, None] - 2 * (block @ rivals.T) + (rivals ** 2).sum(1)
    best = distances.argmin(1)
    return numbers[best], distances[np.arange(len(block)), best].astype(np.int64)


def read_blocks(batch: pa.RecordBatch, dimensions: int) -> Iterator[tuple]:
    """Ids, vectors and box of each block."""
    for i in range(batch.num_rows):
        data = np.frombuffer(batch.column(1)[i].as_buffer(), "<i4").reshape(-1, dimensions)
        low, high = (batch.column(c)[i].values.to_numpy().astype(np.int64) for c in (2, 3))
        yield batch.column(0)[i].values, data, low, high


def moved_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    clusters, dimensions = centroids.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((clusters, dimensions), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            for _, data, low, high in read_blocks(batch, dimensions):
                which, _ = nearest(data, low, high, centroids)
                order = np.argsort(which, kind="stable")
                present, starts = np.unique(which[order], return_index=True)
                sums[present] += np.add.reduceat(data[order], starts, 0, np.int64)
                counts += np.bincount(which, minlength=clusters)
        yield pa.RecordBatch.from_arrays([pa.array(range(clusters)), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))],
                                         ["cluster", "n", "sums"])

    parts = blocks.mapInArrow(totals, "cluster long, n long, sums array<long>").where("n > 0")
    exact = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(dimensions)]
    moved = centroids.copy()
    for cluster, n, *sums in parts.groupBy("cluster").agg(F.sum("n"), *exact).collect():
        moved[cluster] = [int(total) // n for total in sums]
    return moved


def assigned(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id``, ``cluster`` and squared ``distance`` of each vector."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, low, high in read_blocks(batch, centroids.shape[1]):
                which, distance = nearest(data, low, high, centroids)
                yield pa.RecordBatch.from_arrays([ids, pa.array(which.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    schema = StructType([StructField("id", blocks.schema["ids"].dataType.elementType)]).add("cluster", "integer").add("distance", "long")
    return blocks.mapInArrow(assign, schema)


def cluster_vectors(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", dimensions: int = 64,
                    clusters: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Each vector's nearest centroid after ``rounds`` of moving the centroids, and the final centroids.

    Components count as floor(``scale`` * x), held within ``LARGEST``, so that all
    sums are exact and the result doesn't depend on how rows are spread. Vectors
    of another length, or with a null or non-finite component, are left out. With
    fewer vectors than ``clusters``, each starts a centroid. Repeated rows and
    null ids are kept; other columns of ``df`` play no part.
    """
    vectors = whole_vectors(df, id_column, vector_column, dimensions, scale)
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    blocks = stored(block_table(vectors, curve_position(centroids), dimensions), "vector-blocks")
    for _ in range(rounds):
        centroids = moved_centroids(blocks, centroids)
    return assigned(blocks, centroids), centroids
