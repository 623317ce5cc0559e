"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each document becomes its set of distinct five-word shingles and 128 MinHash
values of it.  Every tree of the forest sorts all documents by its own
sequence of these values.  Documents with similar sets share long prefixes
and so stand next to each other: the neighbours of a document in a tree are
those with the longest common prefix, however crowded the region is.  A
sparse region is compared from its first value on and a crowded one only at
the depth that tells its documents apart.  The best neighbours of all trees
are candidates; links count only after the full sets confirm them.

Texts that are alike but not enough can fill all places next to each other and
hide a link.  Where a document has more neighbours than places, the forest marks
it, and all documents marked under one value are then compared with each other
by their sets.  Such a comparison yields links only, so texts of one template
cost time but no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import components, freeing, small, stored
from orderlake.llm.words import hash_words, mix, slices

SHINGLE = 5
VALUES = 128
DEPTH = 5
SKETCH = 1024
CROWD = 2048
DEPTHS = (1, 2, 4, 8, 16, 32, 64)
_STEPS = (np.arange(1, SHINGLE + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) | np.uint64(1)
_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, joined, and where each text's begin.

    A text of one to four words has one shingle, its whole sequence; a text
    without words has none.
    """
    words, first = hash_words(texts)
    sums = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE):
        sums[: len(words) - k] += words[k:] * _STEPS[k]
    sums = mix(sums)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE:
            sets.append(np.unique(sums[a:b - SHINGLE + 1]))
        else:
            sets.append(mix((words[a:b] * _STEPS[: b - a]).sum(keepdims=True, dtype=np.uint64)) if b > a else sums[:0])
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc, size of its set, a fingerprint of the set, and the MinHash values as bytes that sort."""
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for a, b in slices(texts):
            shingles, first = shingle_sets(texts[a:b])
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            prints = np.zeros((b - a, 2), np.uint64)
            values = np.zeros((b - a, VALUES), np.uint32)
            if len(full):
                at = first[:-1][full]
                prints[full, 0] = np.add.reduceat(shingles, at)
                prints[full, 1] = np.add.reduceat(mix(shingles), at)
                halves = (shingles >> np.uint64(32)).astype(np.uint32)
                for k, factor in enumerate(_FACTORS):
                    values[full, k] = np.minimum.reduceat(halves * factor, at)
            yield pa.record_batch({
                "doc": batch.column(0).slice(a, b - a),
                "n_shingles": pa.array(sizes.astype(np.int64)),
                "print_a": pa.array(prints[:, 0].view(np.int64)),
                "print_b": pa.array(prints[:, 1].view(np.int64)),
                "minhash": pa.array([v.tobytes() for v in values.astype(">u4")], pa.binary()),
            })


def _neighbours(window: int, partners: int, least: float):
    """Pairs of a sorted partition of (tree, prefix, brief, doc), and the documents that may have more.

    Each document looks back at the `window` documents before it and keeps the `partners` most alike.
    A row without b names a document that had more neighbours in this tree than it could keep or reach.
    """

    def pairs(tree, lead, brief, doc):
        found = []
        i = np.arange(len(doc))
        crowded = np.zeros(len(doc), bool)
        for back in range(1, window + 2):
            i = i[i >= back]
            i = i[(tree[i - back] == tree[i]) & (lead[i - back] == lead[i])]
            if back > window:
                crowded[i] = crowded[i - back] = True
                break
            alike = (brief[i] == brief[i - back]).mean(1)
            keep = alike >= least
            found.append((i[keep], i[keep] - back, alike[keep]))
        one, two, alike = map(np.concatenate, zip(*found))
        one, other, score = np.concatenate([one, two]), np.concatenate([two, one]), np.concatenate([alike, alike])
        order = np.lexsort((-score, one))
        one, other = one[order], other[order]
        best = np.arange(len(one)) - np.searchsorted(one, one) < partners
        crowded[one[~best]] = True
        a, b = doc[one[best]], doc[other[best]]
        return np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0), crowded

    def rows(found, docs, trees):
        return pa.record_batch({
            "a": pa.array(np.concatenate([found[:, 0], docs])),
            "b": pa.concat_arrays([pa.array(found[:, 1]), pa.nulls(len(docs), pa.int64())]),
            "tree": pa.concat_arrays([pa.nulls(len(found), pa.int32()), pa.array(trees, pa.int32())]),
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in batches:
            if not batch.num_rows:
                continue
            now = [
                batch.column(0).to_numpy(zero_copy_only=False),
                np.frombuffer(b"".join(x[:4] for x in batch.column(1).to_pylist()), np.uint32),
                np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, VALUES),
                batch.column(3).to_numpy(zero_copy_only=False),
            ]
            first = left is None
            if not first:
                now = [np.concatenate(x) for x in zip(left, now)]
            found, crowded = pairs(*now)
            if first:  # neighbours may stand in the partition before
                crowded[:window] |= ((now[0] == now[0][0]) & (now[1] == now[1][0]))[:window]
            yield rows(found, now[3][crowded], now[0][crowded])
            left = [x[-2 * window:] for x in now]
        if left is not None:  # or in the one after
            cut = (left[0] == left[0][-1]) & (left[1] == left[1][-1])
            yield rows(np.zeros((0, 2), np.int64), left[3][cut], left[0][cut])

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for a, b in slices(texts):
            shingles, first = shingle_sets(texts[a:b])
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.record_batch({"doc": batch.column(0).slice(a, b - a), "shingles": lists})


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The upper halves of a set's hashes; of a set above `SKETCH` only the lowest, about that many."""
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for a, b in slices(texts):
            shingles, first = shingle_sets(texts[a:b])
            halves = (shingles >> np.uint64(32)).astype(np.uint32)
            sets = [halves[x:y] for x, y in zip(first[:-1], first[1:])]
            yield pa.record_batch({
                "doc": batch.column(0).slice(a, b - a),
                "n_shingles": pa.array(np.diff(first).astype(np.int64)),
                "sketch": pa.array([x[x <= _share(len(x)) * 0xFFFFFFFF].tobytes() for x in sets], pa.binary()),
            })


def _share(size):
    """The part of a set of this size that its sketch holds."""
    return np.minimum(1.0, SKETCH / np.maximum(size, 1))


def _compared(percent: int):
    """Links between documents of different parts that share a place; rows (place, doc, part, size, sketch) come sorted."""

    def links(doc, part, size, sketches):
        order = np.argsort(part, kind="stable")
        doc, part, size = doc[order], part[order], size[order]
        if part[0] == part[-1]:
            return
        sketches = [np.frombuffer(sketches[i], np.uint32) for i in order]
        starts = np.cumsum([0, *map(len, sketches)])
        known, values = np.unique(np.concatenate(sketches), return_inverse=True)
        inside = np.zeros(len(known), np.uint16)
        for i, before in enumerate(np.searchsorted(part, part).tolist()):
            if not before:
                continue
            own = values[starts[i]:starts[i + 1]]
            inside[own] = 1
            common = np.add.reduceat(inside[values[:starts[before]]], starts[:before])
            inside[own] = 0
            share = _share(np.maximum(size[:before], size[i]))
            common = common / share
            # Whole sets tell exactly; of larger ones an estimate that the full sets have to confirm.
            least = np.where(share == 1, percent, percent - 13)
            near = np.flatnonzero(100 * common >= least * (size[:before] + size[i] - common))
            exact = near[share[near] == 1]
            for j in {*exact[np.unique(part[exact], return_index=True)[1]].tolist(), *near[share[near] < 1].tolist()}:
                yield min(doc[i], doc[j]), max(doc[i], doc[j])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in chain(batches, [None]):
            if batch is not None:
                left = pa.Table.from_batches([batch] if left is None else [*left.to_batches(), batch])
            if left is None or not left.num_rows:
                continue
            place = left.column(0).to_numpy()
            ends = np.flatnonzero(place[1:] != place[:-1]) + 1
            if batch is None or (not len(ends) and len(place) > 2 * CROWD):
                ends = np.append(ends, len(place))
            found = []
            for a, b in zip([0, *ends], ends):
                for c in range(a, b, CROWD):
                    some = left.slice(c, min(b - c, CROWD))
                    found += links(*(some.column(k).to_numpy() for k in (1, 2, 3)), some.column(4).to_pylist())
            if found:
                yield pa.record_batch({"a": pa.array([x for x, _ in found], pa.int64()),
                                       "b": pa.array([x for _, x in found], pa.int64())})
            left = left.slice(ends[-1]) if len(ends) else left

    return run


def candidates(classes: DataFrame, trees: int, window: int, partners: int, least: float) -> DataFrame:
    """Pairs (a, b) of documents that stand close together in some tree; (a, null, tree) for those with more."""
    brief = F.concat(*(F.substring("minhash", 4 * k + 4, 1) for k in range(VALUES)))
    sorted_trees = (
        classes.select("doc", "minhash", brief.alias("brief"))
        .select("doc", "brief", "minhash", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
        .select("tree", F.col("minhash").substr(F.col("tree") * (4 * DEPTH) + 1, F.lit(4 * DEPTH)).alias("prefix"),
                "brief", "doc")
        .repartitionByRange("tree", "prefix")
        .sortWithinPartitions("tree", "prefix")
    )
    return sorted_trees.mapInArrow(freeing(_neighbours(window, partners, least)), "a long, b long, tree int").distinct()


def crowded_links(rows: DataFrame, classes: DataFrame, crowded: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different parts among the documents (doc, tree) that had too many neighbours.

    Those that share the first value of a tree are compared with each other.  If they are more than
    `CROWD`, they have to share more of its values, until the group is small enough.
    """
    def keys(tree: Column) -> Column:
        values = F.concat("minhash", "minhash")
        return F.array(*(F.xxhash64(tree, F.substr(values, tree * (4 * DEPTH) + 1, F.lit(4 * depth))) for depth in DEPTHS))

    trees = crowded.groupBy("doc").agg(F.collect_set("tree").alias("trees"))
    spots = stored(classes.join(small(stored(trees, "crowded"), 1_000_000), "doc")
                   .select("doc", "part", F.explode(F.transform("trees", keys)).alias("keys")), "spots")
    spots = spots.withColumn("place", F.col("keys")[0])
    for level in range(1, len(DEPTHS)):
        full = stored(spots.groupBy("place").count().where(F.col("count") > CROWD), "full_places")
        if full.isEmpty():
            break
        spots = (spots.join(small(full, 1_000_000), "place", "left")
                 .withColumn("place", F.when(F.col("count") > 0, F.col("keys")[level]).otherwise(F.col("place"))).drop("count"))
    mixed = spots.groupBy("place").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    places = stored(spots.join(small(stored(mixed.select("place"), "mixed_places"), 1_000_000), "place", "left_semi")
                    .groupBy("doc", "part").agg(F.collect_set("place").alias("places")), "places")
    texts = rows.join(small(places.select("doc"), 1_000_000), "doc", "left_semi")
    sketches = texts.mapInArrow(freeing(_sketches), "doc long, n_shingles long, sketch binary").dropDuplicates(["doc"])
    together = (
        sketches.join(places, "doc")
        .select(F.explode("places").alias("place"), "doc", "part", "n_shingles", "sketch")
        .repartition("place").sortWithinPartitions("place")
    )
    return together.mapInArrow(freeing(_compared(percent)), "a long, b long").distinct()


def _confirmed(rows: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap by `percent` of their union or more."""
    wanted = stored(pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct(), "wanted")
    sets = stored(rows.join(small(wanted, 1_000_000), "doc", "left_semi").mapInArrow(freeing(_sets), "doc long, shingles array<long>")
                  .dropDuplicates(["doc"]), "sets")
    both = (pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("set_b")), "b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75,
                    trees: int = 12, window: int = 32, partners: int = 4) -> DataFrame:
    """Group documents whose shingle sets overlap by `percent` of their union or more.

    Returns one row per input row: the id, n_shingles (size of its set),
    component_id (the smallest id it reaches over links, itself included)
    and kept (true for the one document of its group that stays).

    A null or empty text, or one without words, has an empty set and links
    with nothing.  Equal sets are one class from the start, so a text that
    is repeated any number of times costs one comparison.  Other columns of
    the input are not read.  `trees` * 5 must not exceed 128.
    """
    if not 0 < trees * DEPTH <= VALUES:
        raise ValueError(f"trees must be from 1 to {VALUES // DEPTH}")
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    signed = stored(rows.mapInArrow(
        freeing(_signatures), "doc long, n_shingles long, print_a long, print_b long, minhash binary"), "signatures")
    key = ["print_a", "print_b", "n_shingles"]
    classes = stored(signed.where("n_shingles > 0").groupBy(*key)
                     .agg(F.min("doc").alias("doc"), F.min("minhash").alias("minhash")), "classes")
    # Signatures vary around the true overlap by 0.04; 0.13 below it loses next to none.
    near = stored(candidates(classes, trees, window, partners, percent / 100 - 0.13), "near")
    links = stored(_confirmed(rows, near.where("b is not null").select("a", "b"), percent), "links")
    groups = stored(components(links), "groups")
    parts = (classes.join(groups, classes["doc"] == groups["id"], "left")
             .select("doc", "minhash", F.coalesce("component", "doc").alias("part")))
    crowded = near.where("b is null").select(F.col("a").alias("doc"), "tree")
    more = stored(crowded_links(rows, parts, crowded, percent), "more_pairs")
    more = stored(_confirmed(rows, more, percent), "more_links")
    if not more.isEmpty():
        groups = stored(components(links.union(more)), "groups")
    heads = (classes.join(groups, classes["doc"] == groups["id"], "left")
             .select(*key, F.coalesce("component", "doc").alias("head")))
    return (signed.join(heads, key, "left")
            .select(F.col("doc").alias(id_col), "n_shingles", F.coalesce("head", "doc").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
