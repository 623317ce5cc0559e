"""Judge URLs by a list of hosts and paths.

A list entry covers its host, all subdomains and every path that starts with
its own.  So a URL is covered by an entry exactly if one of a few keys made
from the URL, an end of its host with a start of its path, is on the list.
The keys pass a blocked Bloom filter first: every key of the list sets four
bits of one 64-bit block.  What passes goes to an exact hash join with the
list, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import stored

#: Most blocks of the filter (16 bytes each as rows), however long the list is.
MOST_BLOCKS = 1 << 18


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without `://`."""
    after = F.coalesce(F.regexp_extract(url, r"://([\s\S]*)", 1), F.lit(""))
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1))


def _bits(key: Column) -> Column:
    """Four of 64 bits, by a hash of the key."""
    mask = F.lit(0).cast("long")
    for k in range(4):
        bit = F.pmod(F.shiftrightunsigned(F.xxhash64(F.lit("bits"), key), 8 * k), F.lit(64)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """pages with the columns host, path, rule and verdict.

    `rules` has the columns host, path and verdict.  The longest fitting rule
    decides; rule is its host and path, or null if none fits, and then the
    verdict is `otherwise`.  If a rule is listed with several verdicts, the
    alphabetically last one counts.  A null URL has an empty host and path.  Input columns
    of these four names are replaced.
    """
    host, path = url_parts(F.col(url_col))
    pages = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    key = lambda h, p: F.concat(h, F.lit("\n"), p)
    listed = stored(rules.where("host <> '' and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
                    .select(key(F.col("host"), F.col("path")).alias("key"), F.concat("host", "path").alias("rule"), "verdict",
                            F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")), "rules")
    n_blocks = min(MOST_BLOCKS, max(1, listed.count() // 4))
    block = lambda k: F.pmod(F.xxhash64(k), F.lit(n_blocks))
    bloom = F.broadcast(listed.groupBy(block(F.col("key")).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("bits")))
    shapes = [tuple(r) for r in listed.select("labels", "chars").distinct().collect()]
    urls = pages.select("host", "path").distinct()
    keys = F.array_compact(F.array(*(
        F.when((F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= chars),
               key(F.substring_index("host", ".", -labels), F.substring("path", 1, chars)))
        for labels, chars in shapes))) if shapes else F.array().cast("array<string>")
    possible = (urls.select("host", "path", F.explode(keys).alias("key")).withColumn("block", block(F.col("key")))
                .join(bloom, "block").where(F.col("bits").bitwiseAND(_bits(F.col("key"))) == _bits(F.col("key"))))
    found = (possible.join(listed.select("key", "rule", "verdict"), "key").groupBy("host", "path")
             .agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule")).alias("best"))
             .select("host", "path", "best.*"))
    return pages.join(found, ["host", "path"], "left").select(
        *(c for c in pages.columns if c not in ("host", "path")), "host", "path", "rule",
        F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
