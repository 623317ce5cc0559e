"""Quality measures, hard negatives and source differences against plain Python.

All texts and vectors here are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from orderlake.llm import hard_negatives, quality_rules, source_divergence

ODD = [None, "", " \n ", "one", "a b c d", "é ü", "x" * 40_000, "word " * 3000, "#a $b\n\n#a $b\n \t\n#a $b ", "日本 語\x0b語 日本"]


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_measures_equal_plain_python(spark):
    rng = random.Random(5)
    texts = ODD + [" ".join(rng.choice("abc") for _ in range(rng.randrange(60))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("words", F.lit("x"))
    rows = {r.doc_id: r for r in quality_rules.measures(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(text), text


def test_verdict_does_not_depend_on_the_order_of_rules(spark):
    texts = ["plain words in a plain line of text"] * 5 + ["a$ b$ c$ d$"] * 3 + ["AB CD EF GH! IJ!"] * 2 + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    measured = quality_rules.measures(docs)
    kept = {r.doc_id for r in quality_rules.judge(measured).where("rejected_by is null").collect()}
    assert kept == {0, 1, 2, 3, 4, 10, 11}
    turned = dict(reversed(quality_rules.RULES.items()))
    assert {r.doc_id for r in quality_rules.judge(measured, turned, 1).where("rejected_by is null").collect()} == kept
    assert quality_rules.judge(measured.where("false")).isEmpty()


def test_rules_that_reject_more_come_first(spark):
    sample = spark.range(1000).persist()
    slow = "length(repeat(cast(id as string), 20000)) > 100 and id < 10"
    order = quality_rules.order_rules(sample, {"slow and rare": slow, "never": "id < 0", "often": "id < 900"})
    assert order == ["often", "slow and rare", "never"]


def mined(rows):
    usable = {i: (v, label) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and abs(x) < float("inf") for x in v)}
    found = set()
    for a in (i for i in usable if i % 10 == 0):
        vector, label = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (v, own) in usable.items()
                        if i != a and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(s, i) for s, i, own in scored if own != label and 30 * -p <= 100 * -s <= 90 * -p]
            found |= {(a, positive, rank, i, int(-p), int(-s)) for rank, (s, i) in enumerate(near[:10], 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rng = random.Random(9)
    centres = [[rng.gauss(0, 60) for _ in range(24)] for _ in range(6)]
    rows = [(i, [float(round(x + rng.gauss(0, 30))) for x in rng.choice(centres)], rng.randrange(3)) for i in range(400)]
    rows += [(400 + i, rows[i][1], 1) for i in range(30)]  # ties
    rows += [(430, None, 1), (440, [1.0, None], 1), (450, [float("nan")] * 24, 1), (460, [float("inf")] * 24, 0),
             (470, rows[0][1], None), (480, [0.0] * 24, 1), (490, [3.0, 4.0], 1), (491, [3.0, 5.0], 1), (492, [3.0, 1.0], 2), (500, [], 1)]
    table = spark.createDataFrame(rows + rows[:5], "vec_id long, embedding array<double>, label int").withColumn("score", F.lit(1))
    for most in (65_536, 90):  # one block, and many
        monkeypatch.setattr(hard_negatives, "ROWS", most)
        monkeypatch.setattr(hard_negatives, "ANCHORS", most)
        got = [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
        assert len(got) == len(set(got)) and set(got) == mined(rows)
    assert hard_negatives.hard_negatives(table.where("false"), F.lit(True)).isEmpty()


def differences(rows, least, top):
    found, by_lang = set(), defaultdict(list)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        by_lang[lang or ""].append((source or "", ["".join(c.lower() if c < "\x80" else c for c in t) for t in terms]))
    for lang, docs in by_lang.items():
        held = Counter(t for _, terms in docs for t in set(terms))
        kept = {t for t, n in held.items() if n >= least}
        counts = {s: Counter(t for source, terms in docs if source == s for t in terms if t in kept) for s in {s for s, _ in docs}}
        share = lambda c, t: 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept))
        distance = lambda p, q: (p - q) ** 2 // (p + q)
        whole = sum(counts.values(), Counter())
        for s, own in counts.items():
            pairs = [(-sum(distance(share(own, t), share(c, t)) for t in kept), o) for o, c in counts.items() if o != s]
            terms = [(-distance(share(own, t), share(whole, t)), t) for t in kept if own[t] and share(own, t) > share(whole, t)]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda x: (x[0], x[1].encode()))[:most]
                found |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ordered, 1)}
    return found


def test_source_differences_equal_plain_python(spark):
    rng = random.Random(11)
    words = ["a", "Be", "sea", "longer", "longest", "longestofall", "étendue", "日本語日本語", "x" * 70, "x" * 69 + "y", "end"]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "s3", None]),
             " ".join(rng.choice(words[:rng.randrange(1, 12)]) + rng.choice(["", "1", "-"]) for _ in range(rng.randrange(30))))
            for _ in range(200)]
    rows += [("de", "s1", None), ("de", "s2", "rare words only"), ("it", "alone", "")] + rows[:3]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", F.lit(1))
    got = [tuple(r) for r in source_divergence.source_divergence(docs, least=10, top=4).collect()]
    assert len(got) == len(set(got)) and set(got) == differences(rows, 10, 4)
    assert source_divergence.source_divergence(docs.where("false")).isEmpty()
