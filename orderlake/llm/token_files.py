"""Write the token ids of a corpus as compressed files, and read them back.

The files hold documents in ascending order of their id.  Their unit is a
block of about BLOCK tokens, one Parquet row with the ids of its documents,
their lengths and their tokens in one Huffman code for the whole corpus.
Blocks are decoded independently, from bit offsets stored every 256 tokens.
Folders part=0, part=1, ... follow the order of the ids, and every block
says how many tokens stand before it.  The code's lengths lie in the folder
`code` beside `blocks`.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import huffman
from orderlake.llm.tables import stored
from orderlake.llm.words import slices

BLOCK = 1 << 18
#: Most pre-tokens whose ids a Python worker keeps for later batches.
MOST_KEPT = 500_000


def _chars(kind: str) -> str:
    """The characters below U+0250 whose Unicode category begins with `kind`."""
    return "".join(chr(i) for i in range(0x250) if unicodedata.category(chr(i)).startswith(kind))


_L, _N, _S = _chars("L"), _chars("N"), "\t\n\r \x85\xa0"
#: The split pattern of byte-level vocabularies: clitics, letters, digits, other marks, white space.
_PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
#: Control characters and other scripts, whose classes are left to the library.
_RARE = re.compile("[^\t\n\r -\u024f]")
_CUT = re.compile(r"(?= \S)")
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
#: Such vocabularies write the other bytes as the characters from 256 on, in order.
_VISIBLE = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}


class ByteEncoder:
    """Byte-level tokens by the tokenizers library, which sees each distinct pre-token once."""

    def __init__(self, tokenizer_json: str):
        import json

        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_padding()
        self.library.no_truncation()
        self.added = {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        self.kind = "<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4"
        self.tokens = self.library.model.tokenize
        self.kept: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def _split(self, text: str) -> list[str]:
        """The pre-tokens of a text; a word with rare characters stays whole.

        No token reaches across a space that stands before a visible character.
        """
        if not _RARE.search(text):
            return _PARTS.findall(text)
        return [p for word in _CUT.split(text) for p in ([word] if _RARE.search(word) else _PARTS.findall(word))]

    def _learn(self, parts: list[str]) -> None:
        """Keep the ids of parts that haven't been seen."""
        plain = [p for p in parts if p not in self.added and not _RARE.search(p)]
        for part in set(parts).difference(plain):
            ids = [self.added[part]] if part in self.added else self.library.encode(part, add_special_tokens=False).ids
            self.kept[part] = np.array(ids, self.kind).tobytes()
        # The byte FF, which no text holds, stands between the parts while their bytes are translated.
        shown = b"\xff".join(map(str.encode, plain)).decode("latin-1").translate(_VISIBLE).split("\xff")
        code = "H" if self.kind == "<u2" else "I"
        for part, text in zip(plain, shown):
            self.kept[part] = array(code, [t.id for t in self.tokens(text)]).tobytes()

    def encode(self, texts: list[str | None], end: int) -> list[bytes]:
        """The ids of each text and then `end`, as little-endian integers of self.kind."""
        parts = [self._split(t) if t else [] for t in texts]
        for i, text in enumerate(texts):
            if text and self.added and self.marks.search(text):
                parts[i] = [p for s in self.marks.split(text) for p in ([s] if s in self.added else self._split(s))]
        if len(self.kept) > MOST_KEPT:
            self.before, self.kept = self.kept, {}
        new = set().union(*parts).difference(self.kept)
        again = new.intersection(self.before)
        self.kept.update(zip(again, map(self.before.__getitem__, again)))
        self._learn(list(new - again))
        last = np.array([end], self.kind).tobytes()
        return [b"".join(map(self.kept.__getitem__, p)) + last for p in parts]


_encoders: dict[int, ByteEncoder] = {}


def tokenise(docs: DataFrame, vocabulary: str, end: int, id_col: str, text_col: str) -> DataFrame:
    """(doc, part, before, ids) in ascending order of ids; before counts the part's earlier tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.setdefault(hash(vocabulary), None) or ByteEncoder(vocabulary)
        _encoders[hash(vocabulary)] = encoder
        part, total, width = TaskContext.get().partitionId(), 0, np.dtype(encoder.kind).itemsize
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts, 1_000_000):
                ids = encoder.encode(texts[a:b], end)
                sums = total + np.cumsum([0, *(len(x) // width for x in ids)])
                total = int(sums[-1])
                yield pa.record_batch({
                    "doc": batch.column(0).slice(a, b - a), "part": pa.array(np.full(b - a, part, np.int32)),
                    "before": pa.array(sums[:-1]), "width": pa.array(np.full(b - a, width, np.int32)), "ids": pa.array(ids, pa.binary())})

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc").sortWithinPartitions("doc")
    return ordered.mapInArrow(run, "doc long, part int, before long, width int, ids binary")


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for width, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            now = np.bincount(np.frombuffer(ids, f"<u{width}"), minlength=len(total))
            now[: len(total)] += total
            total = now
    used = np.flatnonzero(total)
    yield pa.record_batch({"id": pa.array(used), "n": pa.array(total[used])})


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the tokens of every whole text to the new folder `path`, each text followed by the id `end`.

    A null or empty text has only the end.  Rows with equal ids stand next to
    each other.  `vocabulary` is the text of a tokenizer file.
    """
    spark = docs.sparkSession
    tokens = stored(tokenise(docs, vocabulary, end, id_col, text_col), "token_ids")
    counted = tokens.select("width", "ids").mapInArrow(_counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    code = huffman.build(counts)
    spark.createDataFrame([(code.limit, code.lengths.tobytes())], "most int, lengths binary").coalesce(1).write.parquet(f"{path}/code")
    sizes = (tokens.groupBy("part").agg(F.max(F.col("before") + (F.length("ids") / F.col("width")).cast("long")).alias("n"))
             .orderBy("part").collect())
    start, starts = 0, {}
    for r in sizes:
        starts[r["part"]], start = start, start + r["n"]

    def block(rows: list[tuple]) -> dict:
        ids = [np.frombuffer(r[4], f"<u{r[3]}") for r in rows]
        bits, offsets = huffman.pack(np.concatenate(ids), code)
        return {"part": rows[0][1], "start": starts[rows[0][1]] + rows[0][2], "docs": [r[0] for r in rows],
                "lengths": list(map(len, ids)), "offsets": offsets.tolist(), "bits": bits}

    schema = "part int, start long, docs array<long>, lengths array<long>, offsets array<long>, bits binary"
    arrow = pa.schema([("part", pa.int32()), ("start", pa.int64()), *((n, pa.list_(pa.int64())) for n in ("docs", "lengths", "offsets")),
                       ("bits", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                n = len(row[4]) // row[3]
                if rows and (size + n > BLOCK or row[1] != rows[0][1] or row[2] != rows[0][2] + size):
                    yield pa.RecordBatch.from_pylist([block(rows)], arrow)
                    rows, size = [], 0
                rows.append(row)
                size += n
        if rows:
            yield pa.RecordBatch.from_pylist([block(rows)], arrow)

    tokens.mapInArrow(run, schema).write.partitionBy("part").option("compression", "none").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, ids) per document: tokens of all documents before it, and its ids as little-endian 32-bit integers."""
    saved = spark.read.parquet(f"{path}/code").first()
    code = huffman.from_lengths(np.frombuffer(saved["lengths"], np.uint8).astype(np.int64), saved["most"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, docs, lengths, offsets, bits in zip(*(c.to_pylist() for c in batch.columns)):
                ends = np.cumsum(lengths)
                ids = huffman.unpack(bits, np.array(offsets), int(ends[-1]), code).astype("<u4").tobytes()
                first = (ends - lengths).tolist()
                yield pa.record_batch({
                    id_col: pa.array(docs, pa.int64()), "start": pa.array(np.array(first) + start),
                    "ids": pa.array([ids[4 * a:4 * b] for a, b in zip(first, ends.tolist())], pa.binary())})

    kinds = "part int, start long, docs array<long>, lengths array<long>, offsets array<long>, bits binary"
    blocks = spark.read.schema(kinds).parquet(f"{path}/blocks").select("start", "docs", "lengths", "offsets", "bits")
    return blocks.mapInArrow(run, f"`{id_col}` long, start long, ids binary")
