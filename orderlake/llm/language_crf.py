"""Language identification by a linear-chain conditional random field.

Every word of a text gets a probability for each language.  The evidence of
a word is the sum of learned weights of its byte n-grams, of which those at
its edges are its prefixes and suffixes, and of a lexicon entry for the whole
word.  Learned transitions between neighbouring words let a text switch
language where the evidence says so, and carry a clear context over unclear
words.  Forward-backward gives exact marginals over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import freeing
from orderlake.llm.words import hash_words, slices, split_words

BUCKETS = 1 << 17
_GRAMS = (2, 3, 4)


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # (2 * BUCKETS, languages): n-grams, then the lexicon; entry 0 is always 0
    transitions: np.ndarray  # (languages, languages), from and to


def _features(texts: list[str | None]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Feature numbers with the first one of each word, by kind; and the first word of each text."""
    data, starts, _, first = split_words(texts)
    if not len(starts):
        return [], first
    space, wide = data <= 32, data.astype(np.uint32)
    kinds = []
    for n in _GRAMS:
        code, inside = np.full(len(data) - n + 1, n, np.uint32), np.zeros(len(data) - n + 1, bool)
        for k in range(n):
            code = (code ^ wide[k:len(data) - n + 1 + k]) * np.uint32(0x01000193)
            if 0 < k < n - 1:
                inside |= space[k:len(data) - n + 1 + k]
        if n == 2:
            inside = space[:-1] & space[1:]
        code = (code >> np.uint32(9)) % np.uint32(BUCKETS - 1) + np.uint32(1)
        code[inside] = 0  # it spans two words
        kinds.append((code, np.minimum(starts - 1, len(code) - 1)))
    words = hash_words(texts)[0]
    lexicon = (words >> np.uint64(40)).astype(np.uint32) % np.uint32(BUCKETS) + np.uint32(BUCKETS)
    return [*kinds, (lexicon, np.arange(len(words)))], first


def _evidence(kinds: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray) -> np.ndarray:
    return sum(np.add.reduceat(weights[codes], at, axis=0) for codes, at in kinds)


def _marginals(evidence: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probability of each language for each word; all texts advance together, word by word."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    at, sizes = first[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    local = np.exp(evidence - evidence.max(1, keepdims=True)) + 1e-12
    step = np.exp(transitions).astype(local.dtype)
    forward = np.empty_like(local)
    for t, n in enumerate(active.tolist()):
        now = local[at[:n] + t]
        if t:
            now *= before[:n] @ step
        before = now / now.sum(1, keepdims=True)
        forward[at[:n] + t] = before
    after = np.ones((len(at), local.shape[1]), local.dtype)
    for t in range(len(active) - 2, -1, -1):
        n = active[t + 1]
        now = (after[:n] * local[at[:n] + t + 1]) @ step.T
        after[:n] = now / now.sum(1, keepdims=True)
        forward[at[:n] + t] *= after[:n]
    return forward / forward.sum(1, keepdims=True)


def train(texts: list[str], labels: list[str], steps: int = 200, run: int = 32, batch: int = 192, seed: int = 7) -> Model:
    """Fit the field to labelled texts by stochastic gradients of its log-likelihood.

    Half of the training sequences join words of two texts, which is what
    teaches the transitions how languages follow each other.
    """
    languages = sorted(set(labels))
    size = len(languages)
    weights, transitions = np.zeros((2 * BUCKETS, size), np.float32), np.eye(size, dtype=np.float32)
    kinds, first = _features(texts)
    sizes = np.diff(first)
    usable = np.flatnonzero(sizes)
    if not len(usable):
        return Model(languages, weights, transitions)
    word_label = np.repeat([languages.index(x) for x in labels], sizes)
    ends = [np.append(at[1:], len(codes)) for codes, at in kinds]
    squares, squares_t = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    rng = np.random.default_rng(seed)
    by_label = [usable[word_label[first[usable]] == k] for k in range(size)]
    by_label = [x for x in by_label if len(x)]

    def some(n: int, length: int) -> np.ndarray:
        text = np.array([by_label[k][int(r * len(by_label[k]))] for k, r in zip(rng.integers(0, len(by_label), n), rng.random(n))])
        start = (rng.random(n) * np.maximum(1, sizes[text] - length + 1)).astype(np.int64)
        return first[text][:, None] + (start[:, None] + np.arange(length)) % sizes[text][:, None]

    for _ in range(steps):
        half = batch // 2
        words = np.concatenate([some(half, run), np.hstack([some(half, run // 2), some(half, run - run // 2)])]).ravel()
        rows = []
        for (codes, at), end in zip(kinds, ends):
            counts = (end - at)[words]
            starts = np.cumsum(counts) - counts
            rows.append((codes[np.repeat(at[words] - starts, counts) + np.arange(counts.sum())], starts))
        evidence = _evidence(rows, weights)
        first_of = np.arange(0, len(words) + 1, run)
        truth = np.eye(size, dtype=np.float32)[word_label[words]]
        slope = truth - _marginals(evidence, first_of, transitions)
        grad = np.zeros_like(weights)
        for codes, starts in rows:
            owner = np.repeat(np.arange(len(words)), np.diff(np.append(starts, len(codes))))
            for k in range(size):
                grad[:, k] += np.bincount(codes, slope[owner, k], 2 * BUCKETS)
        grad[0] = 0
        squares += grad * grad
        weights += 0.15 * grad / np.sqrt(squares) - 1e-4 * weights
        # Expected transitions under the model, from the marginals of both neighbours.
        local = np.exp(evidence - evidence.max(1, keepdims=True)).reshape(-1, run, size)
        seen, expected = _transition_counts(truth.reshape(-1, run, size), local, np.exp(transitions))
        grad_t = seen - expected
        squares_t += grad_t * grad_t
        transitions += 0.1 * grad_t / np.sqrt(squares_t)
    return Model(languages, weights, transitions)


def _transition_counts(truth: np.ndarray, local: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Transitions in the labels, and those that the model expects, over sequences of equal length."""
    n, run, size = local.shape
    after = [np.ones((n, size), local.dtype)]
    for t in range(run - 1, 0, -1):
        now = (after[-1] * local[:, t]) @ step.T
        after.append(now / now.sum(1, keepdims=True))
    after.reverse()
    before, expected = local[:, 0] / local[:, 0].sum(1, keepdims=True), np.zeros((size, size))
    for t in range(1, run):
        joint = before[:, :, None] * step * (local[:, t] * after[t])[:, None, :]
        expected += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        before = (before @ step) * local[:, t]
        before /= before.sum(1, keepdims=True)
    return np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:]), expected


def train_on(docs: DataFrame, usable: Column, per_language: int = 200, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "lang") -> Model:
    """A model of the labelled rows for which `usable` holds, from about `per_language` whole texts of each label.

    The texts are chosen by a hash of the id; this bound is what keeps
    training on one machine, whatever the size of docs.
    """
    rows = docs.where(usable & F.col(label_col).isNotNull() & (F.col(text_col) != "")).select(
        F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return Model([], np.zeros((2 * BUCKETS, 0), np.float32), np.zeros((0, 0), np.float32))
    part = F.pmod(F.xxhash64(F.lit("train"), "doc"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))))
    sample = rows.where(part < share[F.col("label")]).select("doc", "text", "label").collect()
    sample.sort(key=lambda r: (r["doc"], r["text"]))
    return train([r["text"] for r in sample], [r["label"] for r in sample])


def predict(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every row of docs, from its whole text alone.

    lang_pred is the language with the largest share of words by their
    marginal probabilities, and score is that share.  A text that is null
    or has no letter gets `und` and 0, and so does every text if the model
    learned no language.  Other columns are not read.
    """

    def shares(texts: list[str | None]) -> np.ndarray:
        """Share of the words of each text that belongs to each language; 0 without words."""
        parts = [_features(texts[a:b]) for a, b in slices(texts)]
        first = np.cumsum(np.concatenate([[0], *(np.diff(f) for _, f in parts)]))
        out = np.zeros((len(texts), len(model.languages)))
        full = np.flatnonzero(np.diff(first))
        if len(full):
            evidence = np.concatenate([_evidence(kinds, model.weights) for kinds, _ in parts if kinds])
            sums = np.add.reduceat(_marginals(evidence, first, model.transitions), first[:-1][full], axis=0, dtype=np.float64)
            out[full] = sums / sums.sum(1, keepdims=True)
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            names, scores = ["und"] * len(texts), [0.0] * len(texts)
            # Texts of similar length go together: they advance word by word, as long as the longest.
            order = sorted(range(len(texts)), key=lambda i: len(texts[i] or ""), reverse=True)
            ordered = [texts[i] for i in order]
            for a, b in slices(ordered, 2_000_000) if model.languages else ():
                for i, share in zip(order[a:b], shares(ordered[a:b])):
                    if texts[i] and any(map(str.isalpha, texts[i])):
                        names[i], scores[i] = model.languages[share.argmax()], min(1.0, float(share.max()))
            yield pa.record_batch([batch.column(0), pa.array(names), pa.array(scores)], [id_col, "lang_pred", "score"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(freeing(run), f"`{id_col}` {kind}, lang_pred string, score double")
