"""How far the sources of a corpus differ in their vocabulary, language by language.

Terms are runs of letters.  Only terms in enough documents of a language
count, and most terms of a large corpus are rare.  So they are found by their
prefixes: prefixes of eight bytes first, then of sixteen, and so on.  Whatever
begins with a prefix that too few documents hold is dropped before it is
shuffled, and the search ends when all that remains are complete terms.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import small, stored

#: Length in bytes of the first prefixes; each level doubles it.
FIRST = 8
#: Probabilities are whole numbers of this unit, so that all sums are exact.
UNIT = 1_000_000_000
#: Terms counted before a task passes its counts on.
_TERMS = 1_500_000
#: Lower-cases A-Z and turns every other ASCII byte that is no letter into a space.
_LETTERS = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
_PIECES = re.compile(rb"(?s).{1,1000000}[A-Za-z\x80-\xff]*")


def _counts(known: int, length: int):
    """Counts of terms longer than `known` bytes: whole ones up to `length` bytes by source, else their prefixes.

    `docs` is the number of documents, each of which lies in one row.
    """

    def rows(docs: dict, times: dict) -> pa.RecordBatch:
        found = [(lang, source, term, source is not None, n, times[lang, source][term] if source is not None else 0)
                 for (lang, source), counts in docs.items() for term, n in counts.items()]
        types = [pa.string(), pa.string(), pa.binary(), pa.bool_(), pa.int64(), pa.int64()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)],
                               ["lang", "source", "term", "whole", "docs", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, times, seen = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                key, terms = (lang.as_py(), source.as_py()), set()
                for piece in _PIECES.findall(text.as_py()):
                    found = piece.translate(_LETTERS).split()
                    if known:
                        found = [t for t in found if len(t) > known]
                    times[key].update(found)
                    terms.update(found)
                longer = {t for t in terms if len(t) > length}
                docs[key].update(terms - longer)
                docs[key[0], None].update({t[:length] for t in longer})
                seen += len(terms)
                if seen > _TERMS:
                    yield rows(docs, times)
                    docs.clear()
                    times.clear()
                    seen = 0
        if seen:
            yield rows(docs, times)

    return run


def frequent_terms(docs: DataFrame, least: int) -> DataFrame:
    """(lang, source, term, n): occurrences of each term that `least` documents of its language hold.

    `docs` has the columns lang, source and text, none of them null.
    """
    texts = docs.select("lang", "source", F.col("text").cast("binary"))
    done, prefixes, known, length = [], None, 0, FIRST
    while True:
        found = texts.mapInArrow(_counts(known, length),
                                 "lang string, source string, term binary, whole boolean, docs long, n long")
        if prefixes is not None:
            found = (found.withColumn("prefix", F.substring("term", 1, known))
                     .join(small(prefixes, 8_000_000 // known), ["lang", "prefix"], "left_semi"))
        level = stored(found.groupBy("lang", "source", "term", "whole")
                       .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")), "terms")
        kept = stored(level.groupBy("lang", "term", "whole").agg(F.sum("docs").alias("docs"))
                      .where(F.col("docs") >= least), "kept_terms")
        done.append(level.where("whole").join(kept.where("whole"), ["lang", "term"], "left_semi")
                    .select("lang", "source", "term", "n"))
        prefixes = kept.where("not whole").select("lang", F.col("term").alias("prefix"))
        if prefixes.isEmpty():
            break
        known, length = length, 2 * length
    terms = done[0]
    for more in done[1:]:
        terms = terms.union(more)
    return stored(terms, "frequent_terms")


def _share(count: str, total: str) -> Column:
    """Smoothed share of a term, as a whole number of units."""
    return F.expr(f"1 + {UNIT} * (cast({count} as decimal(20, 0)) + 2) div ({total} + 2 * v)")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def source_divergence(docs: DataFrame, least: int = 10, top: int = 10, lang_col: str = "lang",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Compare the term shares of every source with the other sources and with its whole language.

    Returns lang, source, part, item, value and rank.  Part `pair` has a row
    for each other source of the language, the most different first.  Part
    `term` has the `top` terms that the source uses most above its language.

    Null texts, languages and sources count as empty ones.  A source without
    frequent terms is compared like any other; if its language has none, its
    distances are 0.  Repeated rows count as documents of their own.  An empty
    table gives no rows, and other columns are not read.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for name, c in (("lang", lang_col), ("source", source_col), ("text", text_col))))
    terms = frequent_terms(docs, least)
    vocabulary = stored(terms.groupBy("lang", "term").agg(F.sum("n").alias("in_lang")), "vocabulary")
    of_lang = vocabulary.groupBy("lang").agg(F.count("*").alias("v"), F.sum("in_lang").alias("lang_total"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = stored(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                     .fillna(0, "total"), "sources")

    # Every frequent term has a share in every source of its language, also where it never occurs.
    every = vocabulary.join(small(sources.join(of_lang, "lang"), 1_000_000), "lang")
    shares = stored(every.join(terms, ["lang", "source", "term"], "left").fillna(0, "n").select(
        "lang", "source", "term", "n", _share("n", "total").alias("p"), _share("in_lang", "lang_total").alias("q")), "shares")

    one = shares.select("lang", "term", "source", "p")
    two = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("other"))
    half = (one.join(two, ["lang", "term"]).where("source < item")
            .groupBy("lang", "source", "item").agg(F.sum(_distance("p", "other")).alias("value")))
    half = stored(half, "distances")
    both = half.union(half.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    pairs = (sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang")
             .where("source <> item").join(both, ["lang", "source", "item"], "left").fillna(0, "value"))

    above = shares.where("n > 0 and p > q").select(
        "lang", "source", F.col("term").cast("string").alias("item"), _distance("p", "q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", rank]
    return pairs.select(*columns("pair")).union(above.select(*columns("term")).where(F.col("rank") <= top))
