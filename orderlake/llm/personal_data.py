"""Personal data in texts: pattern matches, and words that give the same people away.

Patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  Each matched value is a protected entity.  A word near it can
reveal it as well, such as the rare surname that stands only beside one
address.  How strongly a word t reveals an entity e is estimated from the
whole corpus as their pointwise mutual information relative to the
information content of e:

    disclosure = 1 + log(documents with t beside e / documents with t) / log(documents / documents with e)

which is 1 if t never occurs without e.  Words above a first threshold are
generalised to a placeholder, those above a second one are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import small, stored

#: Kind, and the pattern of its matches.  They match what the plain forms do:
#: possessive repeats and the checks before a run only avoid rereading long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "hint", "reveal")
_IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_TERM = r"\p{L}{3,}+"
#: Characters of text on each side of an entity whose words count as its context.
NEAR = 60


def _located(rows: DataFrame, pattern: Column, *keys: str) -> DataFrame:
    """keys, value, start, end (code points, end exclusive), before and after of each match in `text`."""
    parts = rows.select(*keys, F.regexp_extract_all("text", pattern, F.lit(0)).alias("found"),
                        F.split("text", pattern, -1).alias("gaps")).where("size(found) > 0")
    each = parts.select(*keys, F.posexplode(F.arrays_zip(
        "found", F.slice("gaps", 1, F.size("found")).alias("before"),
        F.slice("gaps", 2, F.size("found")).alias("after"))).alias("i", "x"))
    each = each.select(*keys, "i", F.col("x.found").alias("value"), F.col("x.before").alias("before"),
                       F.col("x.after").alias("after"))
    end = F.sum(F.length("before") + F.length("value")).over(Window.partitionBy(*keys).orderBy("i"))
    return (each.select("*", end.alias("end")).select(
        *keys, "value", (F.col("end") - F.length("value")).alias("start"), "end",
        F.right("before", F.lit(NEAR)).alias("before"), F.left("after", F.lit(NEAR)).alias("after")))


def _valid(kind: str) -> Column:
    digits = F.regexp_replace("value", "[^0-9]", "")
    if kind == "ip":
        return F.col("value").rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def entities(rows: DataFrame) -> DataFrame:
    """All valid pattern matches in (doc, text), with the text around them."""
    hints = {"email": F.contains("text", F.lit("@")), "phone": F.col("text").rlike(r"\+[0-9]")}
    digits = stored(rows.where(F.contains("text", F.lit("@")) | F.col("text").rlike("[0-9]")), "with_digits")
    found = None
    for kind, pattern in PATTERNS.items():
        some = digits.where(hints[kind]) if kind in hints else digits
        some = _located(some, F.lit(pattern), "doc").where(_valid(kind)).select(F.lit(kind).alias("kind"), "*")
        found = some if found is None else found.union(some)
    return stored(found, "entities")


def revealing_terms(rows: DataFrame, found: DataFrame, contexts: int, generalise: float, remove: float) -> DataFrame:
    """(term, kind) for words that reveal an entity, from counts over all documents.

    A word must stand beside the entity in at least `contexts` different
    surroundings, so copies of one passage say nothing.  Beyond that all
    counts are of documents, copies included.
    """
    around = F.lower(F.concat_ws(" ", "before", "after"))
    # Documents with the same surroundings of an entity are one row with their number.
    near = stored(found.groupBy("doc", "value").agg(F.array_sort(F.collect_set(around)).alias("around"))
                  .groupBy("value", "around").agg(F.count("*").alias("n")), "surroundings")
    seen = near.groupBy("value").agg(F.sum("n").alias("of_entity"))
    words = lambda text: F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(_TERM), F.lit(0)))).alias("term")
    often = stored(near.select("value", F.explode("around").alias("around")).distinct()
                   .select("value", words(F.col("around"))).groupBy("value", "term").agg(F.count("*").alias("contexts"))
                   .where(F.col("contexts") >= contexts).select("value", "term"), "often")
    beside = near.join(small(stored(often.select("value").distinct(), "values"), 1_000_000), "value", "left_semi")
    together = stored(beside.select("value", "n", words(F.array_join("around", " ")))
                      .groupBy("value", "term").agg(F.sum("n").alias("both"))
                      .join(often, ["value", "term"], "left_semi").join(seen, "value"), "together")
    total = rows.count()
    # Counted before the join: common words stand beside some entity and would pass it in every document.
    used = rows.select(words(F.lower("text"))).groupBy("term").agg(F.count("*").alias("of_term"))
    share = F.least(F.lit(1.0), F.col("both") / F.col("of_term"))
    rarity = F.log(F.greatest(F.lit(float(total)) / F.col("of_entity"), F.lit(2.0)))
    scored = together.join(used, "term").groupBy("term").agg(F.max(1 + F.log(share) / rarity).alias("disclosure"))
    return (scored.where(F.col("disclosure") >= generalise)
            .select("term", F.when(F.col("disclosure") >= remove, "reveal").otherwise("hint").alias("kind")))


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", contexts: int = 3,
                   generalise: float = 0.8, remove: float = 0.95) -> DataFrame:
    """One row (id, kind, start, end) per span of personal data in whole texts.

    Kinds: email, ip, card and phone by pattern; hint and reveal for words
    that disclose such a value by co-occurrence.  Positions are code points,
    the end exclusive.  Null and empty texts have no span.  Other columns
    are not read; ids must be unique.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("text <> ''")
    found = entities(rows)
    terms = stored(revealing_terms(rows, found, contexts, generalise, remove), "revealing")
    spans = found.select("doc", "kind", "start", "end")
    if not terms.isEmpty():
        terms = small(terms, 1_000_000)
        words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_TERM), F.lit(0)))).alias("term")
        hit = stored(rows.select("doc", words).join(terms, "term"), "with_terms")
        # Only the listed words are located, each by a pattern of its own.
        word = F.concat(F.lit(r"(?iu)(?<!\p{L})"), F.col("term"), F.lit(r"(?!\p{L})"))
        placed = _located(rows.join(small(hit, 1_000_000), "doc"), word, "doc", "term", "kind")
        spans = spans.union(placed.select("doc", "kind", "start", "end"))
    return spans.withColumnRenamed("doc", id_col)


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """docs with personal data replaced by its kind, such as <EMAIL>; other columns and rows unchanged.

    Words that hint at a person become <WORD>, revealing ones are deleted.
    Where spans overlap, the one that starts first (then the longest) is replaced and
    the rest of the overlap is removed with it.
    """
    spans = personal_spans(docs, id_col, text_col, **options)
    order = Window.partitionBy(id_col).orderBy("start", F.desc("end"), "kind")
    before = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    mark = (F.when(F.col("kind") == "reveal", "").when(F.col("kind") == "hint", "<WORD>")
            .otherwise(F.concat(F.lit("<"), F.upper("kind"), F.lit(">"))))
    edits = (spans.select("*", before.alias("before")).where("end > before")
             .select(id_col, F.struct("start", "before", "end",
                                      F.when(F.col("start") >= F.col("before"), mark).otherwise("").alias("mark")).alias("edit"))
             .groupBy(id_col).agg(F.array_sort(F.collect_list("edit")).alias("edits")))
    text, edits_col = F.col(f"d.{text_col}"), F.col("e.edits")
    pieces = F.transform(edits_col, lambda x: F.concat(
        F.substring(text, (x["before"] + 1).cast("int"), F.greatest(x["start"] - x["before"], F.lit(0)).cast("int")), x["mark"]))
    last = F.array_max(F.transform(edits_col, lambda x: x["end"]))
    clean = F.concat(F.array_join(pieces, ""), F.substring(text, (last + 1).cast("int"), F.length(text)))
    joined = docs.alias("d").join(edits.alias("e"), F.col(f"d.{id_col}") == F.col(f"e.{id_col}"), "left")
    return joined.select(*(F.coalesce(clean, text).alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns))
