"""Find and remove benchmark items that leaked into training documents.

Words are runs of characters other than ASCII punctuation, spaces and
controls, with A-Z lower-cased.  Every run of `window` consecutive words of a
benchmark item is a window; an item of fewer words is one window as a whole.

A window of w words that occurs anywhere in a document covers one aligned
block of (w + 1) / 2 words completely.  So the scan looks up only aligned
blocks, each word of the corpus once, in a broadcast hash set of the items'
blocks.  Documents with a hit are then checked window by window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import small, stored

_OTHER = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Most rows of benchmark windows that are sent to every executor; beyond it Spark picks the join.
BROADCAST_ROWS = 1_000_000


def _spaced(text: Column | str) -> Column:
    """The words of a text in lower case, one space between them.

    Only A-Z are lower-cased: other letters can change with their neighbours.
    """
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.trim(F.regexp_replace(plain, _OTHER, " "))


def _words(text: Column) -> Column:
    return F.filter(F.split(_spaced(text), " "), lambda w: w != "")


def _runs(words: Column, length: Column) -> Column:
    """Every run of `length` consecutive words, as text; none if there are fewer words."""
    last = F.size(words) - length
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                         lambda i: F.array_join(F.slice(words, i + 1, length), " ")))


def item_windows(items: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """(span, item, length) for each distinct window of each item; items without words have none."""
    words = items.select(F.col(item_col).alias("item"), _words(F.col(text_col)).alias("words")).where("size(words) > 0")
    length = F.least(F.size("words"), F.lit(window))
    return (words.select("item", length.alias("length"), F.explode(_runs(F.col("words"), length)).alias("span"))
            .distinct())


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """Judge every document against every benchmark item.

    Returns one row per input row: the id, n_words, n_hit (words inside any
    occurrence of a window), n_items and items (ids, as sorted text, of the
    items whose windows occur) and contaminated (n_hit > 0).

    Null texts and texts without words are clean and have 0 words; null or
    empty items match nothing.  Rows that share an id are judged together.
    Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    windows = stored(item_windows(items, item_col, item_text_col, window), "windows")
    spaced = rows.select("doc", _spaced("text").alias("text"))
    found = None
    for size in sorted(r[0] for r in windows.select(((F.col("length") + 1) / 2).cast("int")).distinct().collect()):
        of_size = windows.where(((F.col("length") + 1) / 2).cast("int") == size)
        listed = (of_size.select(F.explode(_runs(F.split("span", " "), F.lit(size))).alias("block")).distinct())
        listed = small(stored(listed, "blocks"), BROADCAST_ROWS)
        block = "[^ ]++" + " [^ ]++" * (size - 1)
        blocks = spaced.select("doc", F.explode(F.regexp_extract_all("text", F.lit(block), F.lit(0))).alias("block"))
        hits = blocks.join(listed, "block", "left_semi").select("doc")
        found = hits if found is None else found.union(hits)
    counts = rows.select(F.col("doc").alias(id_col), _spaced("text").alias("text")).select(
        id_col, F.when(F.col("text") == "", 0).otherwise(
            F.length("text") - F.length(F.replace("text", F.lit(" "), F.lit(""))) + 1).cast("long").alias("n_words"))
    if found is None:
        return counts.select("*", F.lit(0).cast("long").alias("n_hit"), F.lit(0).cast("long").alias("n_items"),
                             F.array().cast("array<string>").alias("items"), F.lit(False).alias("contaminated"))
    suspects = small(stored(found.distinct(), "suspects"), BROADCAST_ROWS)
    texts = stored(rows.join(suspects, "doc", "left_semi").select("doc", _words(F.col("text")).alias("words")), "suspect_words")
    listed = small(windows.groupBy("span", "length").agg(F.collect_set(F.col("item").cast("string")).alias("items")),
                   BROADCAST_ROWS)
    hits = None
    for (length,) in sorted(windows.select("length").distinct().collect()):
        spans = texts.select("doc", F.posexplode(_runs(F.col("words"), F.lit(length))).alias("at", "span"))
        some = spans.join(listed.where(F.col("length") == length), "span").select("doc", "at", "length", "items")
        hits = some if hits is None else hits.union(some)
    # Windows of a document in order: each adds the words beyond the end of those before it.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("at", "length"))),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda so, x: F.struct(
            F.greatest(so["end"], x["at"] + x["length"]).alias("end"),
            (so["n"] + F.greatest(F.lit(0), x["at"] + x["length"] - F.greatest(so["end"], x["at"]))).alias("n")))
    judged = hits.groupBy("doc").agg(
        covered["n"].cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return (counts.join(judged.withColumnRenamed("doc", id_col), id_col, "left")
            .select(id_col, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def remove_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents in which no window of any benchmark item occurs, unchanged."""
    leaks = contamination(docs, items, id_col, **options).where("contaminated").select(id_col).distinct()
    return docs.join(small(stored(leaks, "leaks"), BROADCAST_ROWS), id_col, "left_anti").select(*docs.columns)
