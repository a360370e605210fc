"""Near-duplicate vectors: spherical k-means cells, cosine products between them.

Equal vectors of a label count as one. The rest are clustered on the unit sphere, and a vector meets
those of its own cell. A neighbour can lie just across a cell's border, so a vector also
visits every cell that its neighbours could belong to: by the triangle inequality these
are the cells whose border is no further than the largest distance of a linked pair. No
link is lost, whatever the clusters look like.

A vector visits many cells when the clusters are loose, so visits are worked out where the
vectors already are and never stored: all vectors of a label go to one task, or, if they are
many, to a task for each pair of large blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.llm.tables import read_table, written
from storefold.operators.graph import connected_components

#: Vectors that a cell should hold, and cells at most: their centres go to every task.
CELL_ROWS, MAX_CELLS = 4000, 512
#: Vectors of a block at most, and their components: 64 MB in double precision.
BLOCK_ROWS, BLOCK_VALUES = 100_000, 8_000_000
TILE = 1_000_000  # products held at once


def _unit(vectors) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # keeps squares of tiny and huge components finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """One row per input row: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Two rows are linked when their ``label`` is equal and the cosine of their ``embedding``
    is at least ``threshold`` (above 0). ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest ``vec_id`` that links reach, and ``kept`` marks the row that carries it.
    A row stays alone if its label is null or its vector is null, empty or zero or holds a null or
    non-finite component; so does one whose length differs. Repeated rows are linked with
    each other. Other columns are ignored. ``vectors`` is read twice and must hold the same rows each time.
    """
    kind = "float" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "double"
    rows = vectors.select("vec_id", "label", F.col("embedding").cast(f"array<{kind}>").alias("embedding"))
    usable = F.col("label").isNotNull() & (F.size("embedding") > 0) & F.expr(
        "forall(embedding, x -> x is not null and abs(x) < double('inf')) and exists(embedding, x -> x <> 0)"
    )
    content = F.to_json(F.struct("label", F.expr("transform(embedding, x -> x + 0)")))  # adding 0 makes -0.0 equal 0.0
    rows = rows.withColumn("content", F.when(usable, F.unhex(F.sha2(content, 256))))
    distinct = written(
        rows.where("content is not null")
        .groupBy("content")
        .agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.min("vec_id").alias("first_id"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    counts = {r.n: r["count"] for r in distinct.groupBy(F.size("embedding").alias("n")).count().collect()}
    links = [_links(distinct.where(F.size("embedding") == n), n, count, threshold) for n, count in counts.items()]
    if not links:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    linked = links[0]
    for more in links[1:]:
        linked = linked.unionByName(more)
    linked = written(linked, "vector-links")
    edges = linked.select(F.col("node").alias("record_id"), "key")
    component = connected_components(edges.select("record_id"), edges).select(F.col("record_id").alias("node"), F.col("component_id").alias("component"))
    degree = linked.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = distinct.select("node", "content", "first_id").join(degree, "node").join(component, "node")
    smallest = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    nodes = written(nodes.join(smallest, "component").select("content", "n_links", "component_id"), "vector-components")
    found = rows.select("vec_id", "content").join(nodes, "content", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _centres(distinct: DataFrame, count: int) -> np.ndarray:
    k = min(MAX_CELLS, -(-count // CELL_ROWS))
    if k < 2:
        return np.zeros((1, len(distinct.first().embedding)))
    features = distinct.select(array_to_vector("embedding").alias("features"))
    model = KMeans(k=k, maxIter=5, seed=1, distanceMeasure="cosine", initMode="random").fit(features)
    return np.array(model.clusterCenters())


def _links(distinct: DataFrame, length: int, count: int, threshold: float) -> DataFrame:
    """(``node``, ``key``, ``n_links``): links counted at each linked vector, and keys that linked vectors share."""
    centres = _centres(distinct, count)
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9  # distance of linked unit vectors

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = int(rows.low.iloc[0]), int(rows.high.iloc[0])
        x = _unit(rows.embedding)
        home = np.concatenate([(x[at : at + 1000] @ centres.T).argmax(1) for at in range(0, len(x), 1000)])
        order = np.lexsort((home, rows.block))  # the low block comes first, each block by cell
        x, home, node, weight = x[order], home[order], rows.node.to_numpy()[order], rows.n_rows.to_numpy()[order]
        n_low = int((rows.block == low).sum())
        start = 0 if low == high else n_low  # where the vectors to be visited begin
        n_links = weight - 1 if low == high else np.zeros(len(x), np.int64)  # a vector's copies are linked
        parent = np.arange(len(x))

        def roots(at: np.ndarray) -> np.ndarray:
            top = parent[at]
            while not np.array_equal(top, up := parent[top]):
                top = up
            parent[at] = top
            return top

        visits = _visits(x[:n_low], home[:n_low], centres, reach)
        for cell in np.unique(home[start:]):
            first, last = start + np.searchsorted(home[start:], [cell, cell + 1])
            visitors = np.flatnonzero(np.unpackbits(visits[cell], count=n_low))
            visitors = visitors[visitors < last]  # a pair of one block meets once, the earlier vector visiting
            step = max(1, TILE // (last - first))
            for at in range(0, len(visitors), step):
                some = visitors[at : at + step]
                close = x[some] @ x[first:last].T >= threshold
                for k in np.flatnonzero(close.any(1)):
                    i = some[k]
                    j = first + np.flatnonzero(close[k])
                    j = j[j > i]
                    if len(j):
                        n_links[i] += weight[j].sum()
                        n_links[j] += weight[i]
                        top = roots(np.append(j, i))
                        parent[top] = top.min()
        found = pd.DataFrame({"node": node, "key": node[roots(np.arange(len(x)))], "n_links": n_links})
        return found[n_links > 0]

    block_rows = max(1, min(BLOCK_ROWS, BLOCK_VALUES // length))
    large = distinct.groupBy("label").count().where(F.col("count") > block_rows)
    large = large.select("label", F.ceil(F.col("count") / block_rows).cast("int").alias("n_blocks"))
    placed = (
        distinct.select("node", "label", "embedding", "n_rows")
        .join(F.broadcast(large), "label", "left")  # one row for each block_rows vectors at most
        .withColumn("n_blocks", F.coalesce("n_blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select("node", "label", "embedding", "n_rows", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    return placed.groupBy("label", "low", "high").applyInPandas(compare, "node long, key long, n_links long")


def _visits(x: np.ndarray, home: np.ndarray, centres: np.ndarray, reach: float) -> np.ndarray:
    """For each cell one bit per vector of ``x``: whether the cell may hold vectors within ``reach`` of it."""
    squares = (centres**2).sum(1)
    far = np.sqrt(np.maximum(squares[:, None] + squares - 2 * (centres @ centres.T), 0))
    visits = np.zeros((len(centres), -(-len(x) // 8)), np.uint8)
    for at in range(0, len(x), 1000):  # a multiple of 8
        near = x[at : at + 1000] @ centres.T
        gap = near.max(1, keepdims=True) - near
        close = gap <= reach * (far[home[at : at + 1000]] + 1e-6) + 1e-9  # the root of a rounding error is far larger than it
        bits = np.packbits(close.T, axis=1)
        visits[:, at // 8 : at // 8 + bits.shape[1]] = bits
    return visits


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of ``embeddings`` with equal labels and a cosine of at least 0.98."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"))
