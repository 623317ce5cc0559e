"""Quality of documents by a cascade of rules.

Most documents that fail one rule need no other.  So every rule is tried on a
sample first, which shows how many documents it rejects and how long it takes.
The cascade starts with the rules that reject most for their cost, and a
document that fails one is not tested by those after it.  The order changes
the work, never the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a document must not be, as SQL over its text and measures.
RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "repeated lines": "n_dup_lines > 0.5 * n_lines",
    "word length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "few letters": r"regexp_count(text, '[^ \\t-\\r]*\\p{L}[^ \\t-\\r]*') < 0.5 * n_words",
    "capitals": r"regexp_count(text, '(?<!\\p{L})\\p{Lu}{2,}(?!\\p{L})') > 0.3 * n_words",
    "shouting": "regexp_count(text, '!') > 0.2 * n_words",
}
WINDOW = 5


def _let(value: Column, body) -> Column:
    """body(value), with the value computed once however often body uses it."""
    return F.transform(F.array(value), body)[0]


def _in_repeats(hashes: Column) -> Column:
    """Words inside a window that occurs more than once, from the hashes of all windows."""
    def covered(places: Column) -> Column:
        ahead = F.transform(places, lambda p, k: F.least(F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(ahead, F.lit(0).cast("long"), lambda a, b: a + b)

    def repeated(x: Column, i: Column, s: Column) -> Column:
        return (x["h"] == F.get(s, i + 1)["h"]) | (x["h"] == F.get(s, i - 1)["h"])

    # Sorted by hash, equal windows stand side by side.
    by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    places = _let(by_hash, lambda s: F.sort_array(F.transform(
        F.filter(s, lambda x, i: F.coalesce(repeated(x, i, s), F.lit(False))), lambda x: x["i"])))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(_let(places, covered))


def _windows(words: Column) -> Column:
    """A hash for each run of WINDOW words; none if there are fewer words."""
    places = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(F.array().cast("array<int>"))
    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        places, lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW)))))


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts that rules can use: the id, text, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.

    Words are runs without ASCII white space; lines without a word don't
    count.  n_repeat_words counts the words inside runs of five words that
    occur more than once.  A null text is an empty one.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", "[ \\t-\\r]+"), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    of_words = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _let(_windows(w), _in_repeats).alias("n_repeat_words")))
    of_lines = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    n_symbols = F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols")
    return (texts.select("*", n_symbols, of_words.alias("of_words"), of_lines.alias("of_lines"))
            .select("doc_id", "text", "n_symbols", "of_words.*", "of_lines.*"))


def order_rules(sample: DataFrame, rules: dict[str, str]) -> list[str]:
    """Names of the rules, those with most rejections per second on the sample first."""

    def seconds(*columns: Column) -> tuple[float, list]:
        start = time.monotonic()
        row = sample.agg(*columns).first()
        return time.monotonic() - start, row

    seconds(F.count("*"))
    idle = seconds(F.count("*"))[0]
    worth = {}
    for name, rule in rules.items():
        spent, row = seconds(F.count_if(F.expr(rule)), F.count("*"))
        worth[name] = row[0] / max(row[1], 1) / max(spent - idle, 0.001)
    return sorted(rules, key=worth.get, reverse=True)


def judge(measured: DataFrame, rules: dict[str, str] = RULES, sample_rows: int = 2000) -> DataFrame:
    """Add rejected_by: the first rule of the cascade that the document fails, null if it passes all.

    `measured` comes from `measures`.  The order of the rules is estimated on
    up to `sample_rows` documents; which rule rejects a document can depend on
    it, whether one does cannot.  Documents without words fail no rule of
    RULES.  An empty table gives no rows.
    """
    sample = measured.limit(sample_rows).persist()
    try:
        order = order_rules(sample, rules)
    finally:
        sample.unpersist()
    return measured.withColumn("rejected_by", F.coalesce(*(F.when(F.expr(rules[name]), F.lit(name)) for name in order)))
