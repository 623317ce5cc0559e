"""Score texts with a log-bilinear language model and a unigram baseline.

The vocabulary is what the training part of the corpus holds, and every word
has a class.  Frequent words are classes of their own, more of them the more
distinct words there are.  Words that occur less often join the class whose
neighbours are most like theirs, and words seen once share a class with unseen ones.
The model predicts the class of a word from the class before it: its logits
are the product of a context vector and an output vector per class.  It is
trained in numpy by noise-contrastive estimation on the pair counts of the
whole training part.  One matrix product then gives the normalised
log-probabilities of every pair, and the word's share of its class, by
counts, completes the probability of a token.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import stored
from orderlake.llm.words import hash_words, slices

#: Hash that stands for the end of a text, which counts as a token.
END = np.uint64(1)
#: Words whose counts and classes every task gets; the counts of all others are joined.
HEAD = 1 << 18
#: Tokens whose vectors are summed at once.
CHUNK = 1 << 17


class Head(NamedTuple):
    """The most frequent words.  A word's place is its rank by frequency."""

    words: np.ndarray  # hashes, sorted
    places: np.ndarray  # place of each of these
    counts: np.ndarray  # by place
    tokens: int  # of the whole training part
    distinct: int


class Vectors(NamedTuple):
    context: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def log_probabilities(self) -> np.ndarray:
        """Normalised natural log-probabilities of each class after each class."""
        logits = self.context @ self.output.T + self.bias
        peak = logits.max(1, keepdims=True)
        return logits - peak - np.log(np.exp(logits - peak).sum(1, keepdims=True))


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an END after each, and where each text begins."""
    words, first = hash_words(texts)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def count_words(training: DataFrame) -> DataFrame:
    """(word, n) over the texts in the column `text`: a partial count per batch, then a sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            if texts:
                words, n = np.unique(np.concatenate([_tokens(texts[a:b])[0] for a, b in slices(texts)]), return_counts=True)
                yield pa.record_batch({"word": pa.array(words.view(np.int64)), "n": pa.array(n)})

    return training.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _head(counts: DataFrame) -> Head:
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    # Words by the size of their count tell from which size on at most HEAD words remain.
    size = F.floor(16 * F.log2("n"))
    least, taken = None, 0
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > HEAD:
            break
        least = row["size"]
    top = counts.where(size >= least if least is not None else F.lit(False)).toArrow()
    top = top.sort_by([("n", "descending"), ("word", "ascending")])
    words = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return Head(words[order], order.astype(np.int32), top["n"].to_numpy(), total["n"], total["v"])


def _placed(rows: DataFrame, head: Head, kind: str) -> DataFrame:
    """(doc, held_out, places, others): each token's place in the head, and the hashes of those not in it.

    Their place is the length of the head.  Later passes read these numbers
    in place of the texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                tokens, first = _tokens(texts[a:b])
                places = np.full(len(tokens), len(head.words), np.int32)
                if len(head.words):
                    at = np.minimum(np.searchsorted(head.words, tokens), len(head.words) - 1)
                    places = np.where(head.words[at] == tokens, head.places[at], places)
                other = places == len(head.words)
                others = np.concatenate([[0], np.cumsum(other)])[first].astype(np.int32)
                yield pa.record_batch({
                    "doc": batch.column(0).slice(a, b - a), "held_out": batch.column(2).slice(a, b - a),
                    "places": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(places)),
                    "others": pa.ListArray.from_arrays(pa.array(others), pa.array(tokens[other].view(np.int64)))})

    return stored(rows.mapInArrow(run, f"doc {kind}, held_out boolean, places array<int>, others array<long>"), "placed")


def _classes(places: pa.ListArray, classes: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place, class and class before of every token (`start` for the first of a text), and where texts begin."""
    flat = places.flatten().to_numpy(zero_copy_only=False)
    first = places.offsets.to_numpy() - places.offsets[0].as_py()
    own = classes[flat]
    before = np.empty_like(own)
    before[1:] = own[:-1]
    before[first[:-1]] = start
    return flat, own, before, first


def pair_counts(training: DataFrame, classes: np.ndarray, size: int) -> np.ndarray:
    """Counts of (class before, class) over all training texts: size + 1 rows, the last for the start, and size columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1) * size, np.int64)
        for batch in batches:
            if batch.num_rows:
                _, own, before, _ = _classes(batch.column(0), classes, size)
                for i in range(0, len(own), 8 * CHUNK):
                    cells, n = np.unique(before[i:i + 8 * CHUNK].astype(np.int64) * size + own[i:i + 8 * CHUNK], return_counts=True)
                    total[cells] += n
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": pa.array(cells), "n": pa.array(total[cells])})

    cells = training.select("places").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros((size + 1) * size)
    matrix[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return matrix.reshape(size + 1, size)


def train(pairs: np.ndarray, size: int = 24, steps: int = 400, noise: int = 10, seed: int = 5) -> Vectors:
    """Vectors of each class as context and as output.

    The gradient of noise-contrastive estimation is taken in expectation over
    all observed pairs and over noise words drawn by their frequency.
    """
    rng = np.random.default_rng(seed)
    often = pairs.sum(0) + 0.5
    noise_p = often / often.sum()
    data = pairs / max(1.0, pairs.sum())
    other = noise * data.sum(1, keepdims=True) * noise_p
    params = [rng.normal(0, 0.1, (pairs.shape[0], size)), rng.normal(0, 0.1, (pairs.shape[1], size)), np.log(noise_p)]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        context, output, bias = params
        real = 1 / (1 + np.exp(-np.clip(context @ output.T + bias - np.log(noise * noise_p), -30, 30)))
        slope = data * (1 - real) - other * real
        grads = [slope @ output, slope.T @ context, slope.sum(0)]
        for i, grad in enumerate(grads):
            means[i] = 0.9 * means[i] + 0.1 * grad
            squares[i] = 0.99 * squares[i] + 0.01 * grad * grad
            rate = 0.03 * (1 - step / (steps + 1))
            params[i] = params[i] + rate * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-9)
    return Vectors(*params)


def _learn_classes(training: DataFrame, head: Head) -> tuple[np.ndarray, int]:
    """Class of each place of the head and of all other words (the last entry), and the number of classes.

    A first model knows the most frequent words alone.  Its log-probability
    of a word's neighbours, were the word one of those it knows, is linear
    in the sums of the neighbours' vectors, so these sums suffice to find
    the likeliest class of every further word.
    """
    repeated = int((head.counts > 1).sum())
    own = min(repeated, int(40 * head.distinct ** 0.25))
    groups = own // 2  # led by the least frequent of the words with a class of their own
    classes = np.minimum(np.arange(len(head.counts) + 1), own).astype(np.int32)
    if repeated == own or not groups:
        return classes, own + 1
    pairs = pair_counts(training, classes, own + 1)
    model = train(pairs, size=10, steps=150)
    wide = model.output.shape[1]
    context, output = model.context.astype(np.float32), model.output.astype(np.float32)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((repeated - own, 2 * wide), np.float32)
        for batch in batches:
            if not batch.num_rows:
                continue
            places, known, before, _ = _classes(batch.column(0), classes, own + 1)
            tokens = np.flatnonzero((places >= own) & (places < repeated))
            for i in range(0, len(tokens), CHUNK):
                at = tokens[i:i + CHUNK]
                at = at[np.argsort(places[at], kind="stable")]
                word, first = np.unique(places[at], return_index=True)
                after = known[np.minimum(at + 1, len(known) - 1)]
                total[word - own, :wide] += np.add.reduceat(context[before[at]], first)
                total[word - own, wide:] += np.add.reduceat(output[after], first)
        found = np.flatnonzero(total.any(1))
        for i in range(0, len(found), 10_000):
            part = found[i:i + 10_000]
            yield pa.record_batch([pa.array((part + own).astype(np.int32)), *(pa.array(c) for c in total[part].T.copy())],
                                  ["place", *(f"s{k}" for k in range(2 * wide))])

    leaders = np.arange(own - groups, own)
    logits = model.context[leaders] @ model.output.T + model.bias
    peak = logits.max(1)
    # What each occurrence adds for a leader, whatever the neighbours are.
    each = (model.bias[leaders] - np.log((pairs.sum(0)[leaders] + 0.5) / pairs.sum())
            - peak - np.log(np.exp(logits - peak[:, None]).sum(1)))
    weights = np.concatenate([model.output[leaders], model.context[leaders]], 1).T
    counts = head.counts

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(0).to_numpy()
            seen = np.stack([c.to_numpy() for c in batch.columns[1:]], 1)
            likeliest = (seen @ weights + counts[place][:, None] * each).argmax(1) if len(place) else place
            yield pa.record_batch({"place": batch.column(0), "group": pa.array(likeliest.astype(np.int32))})

    columns = [f"s{k}" for k in range(2 * wide)]
    summed = training.select("places").mapInArrow(sums, "place int, " + ", ".join(f"{c} float" for c in columns)).groupBy(
        "place").agg(*[F.sum(c).alias(c) for c in columns])
    chosen = summed.mapInArrow(choose, "place int, group int").toArrow()
    classes[own:] = own + groups
    classes[chosen["place"].to_numpy()] = own + chosen["group"].to_numpy()
    return classes, own + groups + 1


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of docs, learning only from rows where `held_out` is false.

    Returns the id, held_out, n_tokens (words and one end), n_known (tokens
    that the training part has), train_tokens (its size), base_score (log10
    probability by smoothed word counts) and score (log10 probability by the
    model).  A null text counts as empty: its one token is the end.  Words are
    looked up by a 64-bit hash.  Ids must be unique; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = stored(count_words(rows.where("not held_out")), "word_counts")
    head = _head(counts)
    kind = docs.schema[id_col].dataType.simpleString()
    placed = _placed(rows, head, kind)
    training = placed.where("not held_out")
    classes, size = _learn_classes(training, head)
    after = train(pair_counts(training, classes, size)).log_probabilities() / np.log(10)

    # A word's share of its class; unseen words take part in the last class.
    in_class = np.bincount(classes[:-1], head.counts, size)
    in_class[-1] = head.tokens - in_class[:-1].sum() + head.distinct - (classes[:-1] < size - 1).sum() + 1
    logs = np.append(np.log10(head.counts + 1.0), 0.0)
    share = np.append(np.log10(head.counts + (classes[:-1] == size - 1)), 0.0) - np.log10(np.maximum(in_class, 1))[classes]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            places, own, before, first = _classes(batch.column(2), classes, size)
            total = lambda values: pa.array(np.add.reduceat(values, first[:-1]))
            yield pa.record_batch({
                "doc": batch.column(0), "held_out": batch.column(1), "n_tokens": pa.array(np.diff(first).astype(np.int64)),
                "known": total((places < len(logs) - 1).astype(np.int64)), "logs": total(logs[places]),
                "model": total(after[before, own] + share[places])})

    scored = placed.select("doc", "held_out", "places").mapInArrow(
        run, f"doc {kind}, held_out boolean, n_tokens long, known long, logs double, model double")
    others = (placed.select("doc", F.explode("others").alias("word")).join(counts, "word")
              .groupBy("doc").agg(F.sum(F.log10(F.col("n") + 1)).alias("other_logs"), F.count("*").alias("other_known")))
    more = F.coalesce("other_logs", F.lit(0.0))
    return scored.join(others, "doc", "left").select(
        F.col("doc").alias(id_col), "held_out", "n_tokens",
        (F.col("known") + F.coalesce("other_known", F.lit(0))).alias("n_known"),
        F.lit(head.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * float(np.log10(head.tokens + head.distinct + 1))).alias("base_score"),
        (F.col("model") + more).alias("score"))
