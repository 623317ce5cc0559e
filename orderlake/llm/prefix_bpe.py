"""Byte-pair encoding by a trie of distinct words, and decoding.

The encoding of a text is fixed by its last token and the encoding of what
stands before it, and two tokens may stand side by side exactly if no merge
would join them across their border.  So each prefix of a word needs one
value, the last token of its encoding.  The distinct words of a batch are
walked in sorted order, which visits their trie depth-first and carries these
values down: words that share a prefix share its encoding.

The vocabulary is a file of the tokenizers library with word-end tokens.
That library normalises and splits unusual words; merging happens here.
"""

from __future__ import annotations

import gc
import json
import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlake.llm.tables import freeing
from orderlake.llm.words import slices

#: Most pieces of text whose ids a Python worker keeps for later batches.
MOST_KEPT = 600_000
_NEVER = 1 << 60
#: Stands for the token before the first one of a word.
_START = -1

#: Visible characters of Latin scripts that stay within this range when lower-cased, and need no composing.
_LATIN = re.compile("[!-~\u00a1-\u012f\u0131-\u017f]+")
_L, _N = ("".join(chr(i) for i in range(0x180) if unicodedata.category(chr(i))[0] == kind) for kind in "LN")
#: Clitics stand alone, and so does every digit.
_WORDS = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{_L}]+|[{_N}]|[^\s{_L}{_N}]+")
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
#: Vocabularies write the other bytes as the characters from 256 on, in order.
_VISIBLE = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}


class PrefixEncoder:
    """Encodes words over one vocabulary; keeps the ids of pieces it has seen."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        self.library = Tokenizer.from_str(tokenizer_json)
        self.end = spec["model"]["end_of_word_suffix"]
        self.vocab = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(self.vocab[a], self.vocab[b]): i for i, (a, b) in enumerate(pairs)}
        self.made = {}
        for i, (a, b) in enumerate(pairs):
            self.made.setdefault(self.vocab[a + b], (self.vocab[a], self.vocab[b], i))
        self.inner = {t: i for t, i in self.vocab.items() if not t.endswith(self.end)}
        self.last = {t.removesuffix(self.end): i for t, i in self.vocab.items() if t.endswith(self.end)}
        self.size = {i: len(t) for t, i in self.inner.items()}
        self.longest = max(map(len, [*self.inner, *self.last]))
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = re.compile("(" + "|".join(sorted(map(re.escape, self.added), key=len, reverse=True)) + ")")
        ends = r"'(?:s|t|re|ve|m|ll|d)"  # clitics that stand alone
        self.ascii_words = re.compile(rf"{ends}|[a-z]+|[0-9]|[^\sa-z0-9]+")
        self.fits_kept: dict[int, bool] = {}  # by left << 32 | right
        self.right_edge: dict[int, list[tuple[int, int]]] = {}
        self.left_edge: dict[int, list[tuple[int, int]]] = {}
        self.whole: dict[int, bool] = {}
        self.pieces: dict[str, bytes] = {"": b""}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts that stand at one end of a token while it is built, and when each is merged away."""
        parts, until = [(token, _NEVER)], _NEVER
        while token in self.made:
            until, token = self.made[token][2], self.made[token][side]
            parts.append((token, until))
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joined text is encoded."""
        if left == _START:
            self.fits_kept[left << 32 | right] = self.stands(right)
            return self.stands(right)
        if left not in self.right_edge:
            self.right_edge[left] = self._edge(left, 1)
        if right not in self.left_edge:
            self.left_edge[right] = self._edge(right, 0)
        ranks = self.ranks
        # On equal ranks the merge further to the left comes first.
        apart = not any(
            (m := ranks.get((a, b), _NEVER)) < a_until and m <= b_until and m < _NEVER
            for a, a_until in self.right_edge[left] for b, b_until in self.left_edge[right])
        self.fits_kept[left << 32 | right] = apart
        return apart

    def stands(self, token: int) -> bool:
        """Whether the token is the encoding of its own text."""
        known = self.whole.get(token)
        if known is None:
            made = self.made.get(token)
            known = made is None or self.stands(made[0]) and self.stands(made[1]) and not any(
                self.ranks.get((a, b), _NEVER) < min(a_until, b_until, made[2])
                for a, a_until in self._edge(made[0], 1) for b, b_until in self._edge(made[1], 0))
            self.whole[token] = known
        return known

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """The ids of each distinct word, as 32-bit integers.

        Sorted words follow each other as in a depth-first walk over their trie.
        """
        done = {}
        # lasts[n] is the last token of the encoding of the first n characters.
        lasts, before, find, inner, size = [_START], "", self._last_token, self.inner, self.size
        for word in sorted(words):
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del lasts[same + 1:]
            for n in range(len(lasts), len(word)):
                lasts.append(find(word, n, lasts, inner)[1])
            k, token = find(word, len(word), lasts, self.last)
            ids = [token]
            while k:
                token = lasts[k]
                ids.append(token)
                k -= size[token]
            ids.reverse()
            done[word] = array("i", ids).tobytes()
            before = word
        return done

    def _last_token(self, word: str, n: int, lasts: list[int], tokens: dict[str, int]) -> tuple[int, int]:
        """Where the last token of the first n characters begins, and the token; most tokens are short."""
        known, find = self.fits_kept.get, tokens.get
        for k in range(n - 1, max(0, n - self.longest) - 1, -1):
            token = find(word[k:n])
            if token is not None:
                apart = known(lasts[k] << 32 | token)
                if self.fits(lasts[k], token) if apart is None else apart:
                    return k, token
        raise ValueError("the vocabulary lacks a single byte")

    def _split(self, piece: str) -> list[str]:
        if piece.isascii() and piece.isprintable():
            return self.ascii_words.findall(piece.lower())
        if _LATIN.fullmatch(piece):
            return [w.encode().decode("latin-1").translate(_VISIBLE) for w in _WORDS.findall(piece.lower())]
        return [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(piece))]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and where each text's begin."""
        # Words never cross a space, so the pieces between spaces are encoded once each.
        parts = [(t or "").split(" ") for t in texts]
        marked = [i for i, t in enumerate(texts) if t and self.marks.search(t)]
        for i in marked:
            parts[i] = [p for s in self.marks.split(texts[i]) for p in ([s] if s in self.added else s.split(" "))]
        if len(self.pieces) > MOST_KEPT:
            self.pieces = {"": b""}
        new = set().union(*parts).difference(self.pieces)
        split = {p: self._split(p) for p in new if p not in self.added}
        collects = gc.isenabled()
        gc.disable()  # many small lists without cycles
        try:
            words = {w for words in split.values() for w in words}
            # A lower-case ASCII word that stood alone before is known already.
            known = {w: self.pieces[w] for w in words if w in self.pieces and w.isascii() and w.isalpha()}
            ids = known | self.encode_words(words.difference(known))
        finally:
            if collects:
                gc.enable()
        for piece, words in split.items():
            self.pieces[piece] = ids[words[0]] if len(words) == 1 else b"".join([ids[w] for w in words])
        self.pieces.update((m, np.array([i], "<i4").tobytes()) for m, i in self.added.items())
        joined = [b"".join(map(self.pieces.__getitem__, p)) for p in parts]
        return np.frombuffer(b"".join(joined), "<i4"), np.cumsum([0, *(len(j) // 4 for j in joined)])


_encoders: dict[int, PrefixEncoder] = {}


def _encoder(tokenizer_json: str) -> PrefixEncoder:
    """One encoder for each vocabulary and Python worker."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = PrefixEncoder(tokenizer_json)
    return _encoders[key]


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file, read where the job is built and sent along with it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) for every row of docs: the token ids of its whole text.

    `vocabulary` is the text of a tokenizer file.  Strings of its special
    tokens become those tokens; none are added.  A null or empty text has
    no ids.  Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts, 1_000_000):
                ids, first = encoder.encode(texts[a:b])
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))
                yield pa.record_batch([batch.column(0).slice(a, b - a), lists], [id_col, "ids"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return rows.mapInArrow(freeing(run), f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "ids") -> DataFrame:
    """encoded with the column `decoded`: the tokens of each list of ids, one space between them."""
    names_in = encoded.columns
    at = names_in.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec = json.loads(vocabulary)
        tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = dict(zip(tokens.values(), tokens))
        table = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        for batch in batches:
            ids = batch.column(at)
            words = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), table.take(ids.flatten()))
            yield pa.record_batch([*batch.columns, pc.binary_join(words, " ")], [*names_in, "decoded"])

    return encoded.mapInArrow(freeing(run), StructType([*encoded.schema, StructField("decoded", StringType())]))
