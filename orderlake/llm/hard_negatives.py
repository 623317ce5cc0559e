"""Hard negatives for training embeddings: rows of another label that score close to a positive.

Every vector is stored with the mean and the deviation of each of its
segments.  For two vectors the product of the means of a segment, give or take
the product of their deviations, bounds what the segment adds to their inner
product.  Rows that these bounds rule out for an anchor are never scored.  Few
long segments are tried first, then shorter ones, and what is left is scored
exactly.

Anchors and rows meet in blocks of a fixed size, so that no task holds more
than one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import stored

#: Segments of a vector on each level, coarse to fine.
LEVELS = (4, 16)
#: Most rows and most anchors in one block, and the pairs that are bounded at once.
ROWS, ANCHORS, PAIRS = 16_384, 8_192, 1_000_000


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summaries(vectors: np.ndarray) -> np.ndarray:
    """For each level and segment, mean * sqrt(length) and the deviation of the vector from its mean.

    With these scaled means the inner product of two segments is the product
    of the means, plus or minus at most the product of the deviations.
    """
    parts = []
    for segments in LEVELS:
        edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
        lengths = np.diff(edges)
        means = np.add.reduceat(vectors, edges[:-1], 1) / lengths
        off = vectors - np.repeat(means, lengths, 1)
        parts += [means * np.sqrt(lengths), np.sqrt(np.add.reduceat(off * off, edges[:-1], 1))]
    return np.hstack(parts)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            some = batch.filter(pa.array(lengths == length))
            summary = summaries(_matrix(some.column("vector")))
            offsets = pa.array(np.arange(len(some.column(0)) + 1, dtype=np.int32) * summary.shape[1])
            yield pa.record_batch([*some.columns, pa.ListArray.from_arrays(offsets, pa.array(summary.ravel()))],
                                  [*batch.schema.names, "summary"])


def _best(k: int, same_label: bool):
    """The first k rows of a block by score, then id, for each anchor of a block and each of its ranges."""

    def kth(values: np.ndarray) -> np.ndarray:
        """The k-th highest value for each anchor."""
        return np.partition(values, -k, 1)[:, -k, None] if values.shape[1] >= k else np.full((len(values), 1), -np.inf)

    def products(pairs: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Inner products of the pairs marked, all at once if they are many."""
        if 16 * np.count_nonzero(pairs) > pairs.size:
            return one @ two.T
        out = np.zeros(pairs.shape)
        i, j = np.nonzero(pairs)
        out[i, j] = np.einsum("pd,pd->p", one[i], two[j])
        return out

    def search(anchors: dict, rows: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        low, high = anchors["low"], anchors["high"]
        # A row inside the range that all searches of an anchor share counts for each of them.
        inner_low, inner_high = low.max(1, keepdims=True), high.min(1, keepdims=True)
        outer_low, outer_high = low.min(1, keepdims=True), high.max(1, keepdims=True)
        alive = (anchors["label"][:, None] == rows["label"]) == same_label
        alive &= anchors["id"][:, None] != rows["id"]
        at = 0
        for segments in LEVELS:
            s = min(segments, rows["vector"].shape[1])
            mean, off = slice(at, at + s), slice(at + s, at + 2 * s)
            at += 2 * s
            middle = products(alive, anchors["summary"][:, mean], rows["summary"][:, mean])
            # Scores are whole numbers, so half a point covers the rounding of the bounds.
            width = products(alive, anchors["summary"][:, off], rows["summary"][:, off]) + 0.5
            least, most = middle - width, middle + width
            sure = alive & (least >= inner_low) & (most <= inner_high)
            alive &= (most >= outer_low) & (least <= outer_high) & (most >= kth(np.where(sure, least, -np.inf)))
        scores = products(alive, anchors["vector"], rows["vector"])
        sure = alive & (scores >= inner_low) & (scores <= inner_high)
        i, j = np.nonzero(alive & (scores >= kth(np.where(sure, scores, -np.inf))))
        order = np.lexsort((rows["id"][j], -scores[i, j], i))
        i, j = i[order], j[order]
        found = []
        for n in range(low.shape[1]):
            fits = (scores[i, j] >= low[i, n]) & (scores[i, j] <= high[i, n])
            a, b = i[fits], j[fits]
            first = np.arange(len(a)) - np.searchsorted(a, a) < k
            a, b = a[first], b[first]
            found.append((anchors["search"][a, n], anchors["id"][a], rows["id"][b], scores[a, b].astype(np.int64)))
        return tuple(map(np.concatenate, zip(*found)))

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 4]
        if anchors.num_rows and rows.num_rows:
            # A row that is repeated whole counts once.
            rows = rows.take(np.unique(rows["id"].to_numpy(), return_index=True)[1])
            anchors, rows = ({c: _matrix(t[c]) if pa.types.is_list(t[c].type) else t[c].to_numpy() for c in t.column_names}
                             for t in (anchors, rows))
            step = max(1, PAIRS // len(rows["id"]))
            found += [search({c: v[n:n + step] for c, v in anchors.items()}, rows) for n in range(0, len(anchors["id"]), step)]
        return pa.table(list(map(np.concatenate, zip(*found))), names=["search", "id", "other", "score"])

    return run


def _searched(anchors: DataFrame, rows: DataFrame, blocks: int, parts: int, k: int, same_label: bool) -> DataFrame:
    """(search, id, other, score, rank): the first k rows for each search of each anchor over all blocks.

    The lists search, low and high of an anchor say what it searches for, and in which range of scores.
    """
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    key = ["length", "rows", "anchors"]
    left = anchors.withColumn("anchors", block(parts)).withColumn("rows", numbers(blocks))
    # New column ids: both sides come from one table.
    right = (rows.select(*(F.col(c).alias(c) for c in rows.columns))
             .withColumn("rows", block(blocks)).withColumn("anchors", numbers(parts)))
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(
        _best(k, same_label), "search long, id long, other long, score long").distinct()
    order = Window.partitionBy("id", "search").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90) -> DataFrame:
    """Find negatives that score from `least` to `most` percent of a positive, for each anchor and positive.

    The score of two rows is their inner product.  Components must be whole
    numbers, at most about a million in size, which keeps scores exact.  The
    positives of an anchor are the first `positives` other rows of its label,
    by score and then id; its negatives are the first `negatives` rows of
    other labels in the range.  Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.

    Rows with a null label, vector or component, or one that is not finite,
    take no part.  Vectors of different lengths are never compared.  Ids must
    be unique, but a row repeated whole counts once.  A positive without
    negatives in range, an anchor without positives and an empty table give
    no rows.  Other columns are not read, except by `is_anchor`.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.size(vector_col).alias("length"),
        F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("label").isNotNull() & (F.size("vector") > 0)
                      & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = stored(rows.mapInArrow(_summarise, "id long, label long, anchor boolean, length int, vector array<double>, "
                                              "summary array<double>"), "summaries")
    blocks = max(1, -(-rows.count() // ROWS))
    anchors = rows.where("anchor").drop("anchor").dropDuplicates(["id"])
    rows = rows.drop("anchor")
    parts = max(1, -(-anchors.count() // ANCHORS))
    any_score = anchors.withColumns({"search": F.array(F.lit(0).cast("long")), "low": F.array(F.lit(float("-inf"))),
                                     "high": F.array(F.lit(float("inf")))})
    found = stored(_searched(any_score, rows, blocks, parts, positives, True)
                   .select("id", F.col("other").alias("search"), F.col("score").alias("positive_score")), "positives")
    percent = F.col("positive_score").cast("decimal(19,0)")
    ranges = found.select("id", F.struct("search", F.ceil(percent * least / 100).cast("double").alias("low"),
                                         F.floor(percent * most / 100).cast("double").alias("high")).alias("range"))
    ranges = ranges.where("range.low <= range.high").groupBy("id").agg(F.collect_list("range").alias("range"))
    # All lists get the same length; an anchor with fewer positives repeats its first search.
    padded = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.get("range", i), F.get("range", F.lit(0))))
    ranges = anchors.join(ranges.select("id", padded.alias("range")), "id").select("*", "range.search", "range.low", "range.high")
    near = _searched(ranges.drop("range"), rows, blocks, parts, negatives, False)
    return near.join(found, ["id", "search"]).select(
        F.col("id").alias("anchor_id"), F.col("search").alias("positive_id"), "rank", F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
