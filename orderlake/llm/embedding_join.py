"""Exact near-duplicates among embeddings by a metric range join.

On unit vectors a cosine of at least c is a distance of at most
r = sqrt(2 - 2c).  Pivots, drawn from the vectors, divide the space into cells
of their nearest vectors.  By the triangle inequality a vector x of another
cell can have a partner in the cell of pivot p only if
d(x, p) <= d(x, own pivot) + 2r.  Each cell is cut into blocks of vectors, and
a block knows the lower-numbered cells that one of its vectors can reach.  Blocks
are stored once; tasks read the pairs of them that can hold partners, so the disk
in use follows the number of vectors and not that of the pairs.

The work follows how far the vectors form clusters.  Without any, in many
dimensions, most cells are within reach of each other and an exact join
approaches comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import components, stored

#: Vectors for each pivot, the most pivots, and about how many vectors a block holds.
PER_CELL, MOST_PIVOTS, BLOCK = 8192, 2048, 4096


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cells(pivots: np.ndarray):
    """Add the cell of each vector, that of its nearest pivot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = (_unit(_matrix(batch.column(2))) @ pivots.T).argmax(1)
                yield pa.record_batch([pa.array(own), *batch.columns], ["cell", *batch.schema.names])

    return run


def _block(pivots: np.ndarray, reach: float):
    """One row for all vectors of a block, with the lower cells that they can reach."""

    def run(table: pa.Table) -> pa.Table:
        vectors = _unit(_matrix(table["vector"].combine_chunks()))
        cell = table["cell"][0].as_py()
        far = np.sqrt(np.maximum(0, 2 - 2 * vectors @ pivots.T))
        near = (far <= far.min(1, keepdims=True) + 2 * reach + 1e-9).any(0)
        return pa.table({"cell": [cell], "block": [table["block"][0].as_py()],
                         "near": pa.array([np.flatnonzero(near[:cell])], pa.list_(pa.int64())),
                         "vecs": [table["vec"].to_numpy().tobytes()], "copies": [table["copies"].to_numpy().tobytes()],
                         "vectors": [vectors.tobytes()]})

    return run


def _links(least: float):
    """Link counts of the vectors of each pair of blocks, and for each its smallest partner."""

    def linked(same: bool, *sides: bytes) -> pa.RecordBatch:
        one, two = ((np.frombuffer(v, np.int64), np.frombuffer(c, np.int64), np.frombuffer(x).reshape(len(v) // 8, -1))
                    for v, c, x in (sides[:3], sides[3:]))
        vec, copies = np.concatenate([one[0], two[0]]), np.concatenate([one[1], two[1]])
        coarse, n, found = two[2].astype(np.float32).T, np.zeros(len(vec), np.int64), []
        for start in range(0, len(one[0]), 512):
            i, j = np.nonzero(one[2][start:start + 512].astype(np.float32) @ coarse >= least - 1e-5)
            i += start
            if same:
                i, j = i[i < j], j[i < j]
            keep = np.einsum("ij,ij->i", one[2][i], two[2][j]) >= least
            i, j = i[keep], j[keep] + (0 if same else len(one[0]))
            n += np.bincount(i, copies[j], len(vec)).astype(np.int64) + np.bincount(j, copies[i], len(vec)).astype(np.int64)
            found.append((i, j))
        # A spanning set of the links is enough to connect what they connect.
        to = np.arange(len(vec))
        while True:
            before = to.copy()
            for i, j in found:
                low = np.minimum(to[i], to[j])
                np.minimum.at(to, i, low)
                np.minimum.at(to, j, low)
            to = to[to]
            if (to == before).all():
                break
        some = np.flatnonzero(n)
        return pa.record_batch({"vec": vec[some], "n": n[some], "to": vec[to[some]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield linked(*(c[i].as_py() for c in batch.columns))

    return run


def embedding_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                         least: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is `least` or more, computed in double precision.

    Returns one row per input row: the id, n_links (other vectors linked to
    it), component_id (the smallest id it reaches, itself included) and kept
    (true for the one vector of its group that stays).

    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing, and neither do vectors of different lengths.  Equal vectors are joined
    once, with their number.  Ids must be unique; other columns are not read.
    """
    rows = vectors.select(F.col(id_col).alias("vec"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    distinct = stored(rows.where(usable).groupBy("vector").agg(F.min("vec").alias("vec"), F.count("*").alias("copies"))
                      .select("vec", "copies", "vector"), "vectors")
    schema = "vec long, n long, to long"
    linked = None
    for size, count in distinct.groupBy(F.size("vector")).count().collect():
        of_size = distinct.where(F.size("vector") == size)
        n_pivots = min(MOST_PIVOTS, -(-count // PER_CELL))
        chosen = of_size.orderBy(F.xxhash64("vec"), "vec").limit(n_pivots).select("vector").collect()
        pivots = _unit(np.array([r[0] for r in chosen]))
        placed = stored(of_size.mapInArrow(_cells(pivots), "cell long, vec long, copies long, vector array<double>"), "cells")
        sizes = F.create_map(*(F.lit(x) for c, n in placed.groupBy("cell").count().collect() for x in (c, -(-n // BLOCK))))
        blocks = stored(placed.withColumn("block", F.pmod(F.xxhash64("vec"), sizes[F.col("cell")])).groupBy("cell", "block").applyInArrow(
            _block(pivots, float(np.sqrt(max(0.0, 2 - 2 * least)))),
            "cell long, block long, near array<long>, vecs binary, copies binary, vectors binary"), "blocks")
        one, two = blocks.alias("one"), blocks.drop("near").alias("two")
        same_cell = F.col("one.cell") == F.col("two.cell")
        pairs = one.join(two.hint("shuffle_replicate_nl"), F.array_contains("one.near", F.col("two.cell"))
                         | (same_cell & (F.col("one.block") <= F.col("two.block"))))
        some = pairs.select((same_cell & (F.col("one.block") == F.col("two.block"))).alias("same"),
                            *(F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("one", "two") for c in ("vecs", "copies", "vectors"))
                            ).mapInArrow(_links(least), schema)
        linked = some if linked is None else linked.union(some)
    if linked is None:
        linked = vectors.sparkSession.createDataFrame([], schema)
    linked = stored(linked, "links")
    groups = components(linked.select(F.col("vec").alias("a"), F.col("to").alias("b")))
    counts = linked.groupBy("vec").agg(F.sum("n").alias("n"))
    heads = (distinct.join(counts, "vec", "left").join(groups, F.col("vec") == F.col("id"), "left")
             .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec").alias("head")))
    return (rows.join(heads, "vector", "left")
            .select(F.col("vec").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("head", "vec").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
