"""Each operator against a brute-force version, an exact round trip or held-out accuracy.

All texts, addresses, numbers and chat turns here are made up for the tests.
"""

import os
import random
import re
import time
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import (
    bilinear_lm,
    chat_format,
    decontamination,
    embedding_join,
    huffman,
    language_crf,
    near_duplicates,
    personal_data,
    prefix_bpe,
    token_files,
    url_filter,
)
from orderlake.llm.tables import components, freeing
from orderlake.session import scratch_dir

ODD = [None, "", " ", "\n\t ", "a", "One two", "é à ü ß", "x" * 5000, "word " * 3000, "it's  WE'LL\n\n go", "日本 ½ x² ١٢٣",
       "a<|endoftext|>b", "\0 \0a \x1c", "🎉 é", "same text of six words here", "same text of six words here"]


def table(spark, texts, **more):
    """Documents with an extra column whose name an operator uses inside."""
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, doc string")


def vocabulary(name):
    return prefix_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def prose(seed, words=120, size=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(words)]


def test_trie_encoding_equals_the_library(spark):
    text = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_str(text)
    rows = prefix_bpe.decode(prefix_bpe.encode(table(spark, ODD), text), text).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        ids = library.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_languages_of_held_out_and_mixed_texts(spark):
    ends = {"aa": ["ung", "keit"], "bb": ["tion", "ment"], "cc": ["ado", "osa"]}
    rng = random.Random(3)
    said = lambda k, n=30: " ".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") + rng.choice(ends[k]) for _ in range(n))
    rows = [(i, said(k), k) for i, k in enumerate(list(ends) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_crf.train_on(docs, F.col("doc_id") < 120)
    got = {r.doc_id: r for r in language_crf.predict(docs, model).collect()}
    assert sum(got[i].lang_pred == k for i, _, k in rows if i >= 120) >= 58
    mixed = language_crf.predict(table(spark, [said("aa", 40) + " " + said("bb", 20), "123 456", *ODD]), model).collect()
    assert mixed[0].lang_pred == "aa" and 0.5 < mixed[0].score < 0.8
    assert (mixed[1].lang_pred, mixed[1].score) == ("und", 0) and len(mixed) == len(ODD) + 2
    untrained = language_crf.train_on(docs.where("false"), F.lit(True))
    assert {r.lang_pred for r in language_crf.predict(docs, untrained).collect()} == {"und"}


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(n, linked):
    least = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != least[b]
            least[a] = least[b] = low
    return least


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(1), list(ODD)
    for family in range(12):
        base = prose(family)
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(7)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += [texts[-1]] * 40
    sets = [shingles(t) for t in texts]
    linked = [(a, b) for a in range(len(texts)) for b in range(a)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == groups(len(texts), linked)
    assert [rows[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    assert near_duplicates.near_duplicates(table(spark, texts).where("false")).isEmpty()


def test_copies_do_not_hide_links_between_revisions(spark):
    rng, texts = random.Random(7), []
    for family in range(12):
        first = prose(family, 400, 10**6)
        second = first[:180] + prose(1000 + family, 36, 10**6) + first[216:]
        for revision in [first] * 12 + [second] * 12:
            copy = list(revision)
            copy[rng.randrange(400)] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    rows = near_duplicates.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i // 24 * 24 for i in range(len(texts))}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 60)] + [(7, 7)]
    got = {r.id: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 60)}


def test_language_model_counts_and_beats_word_frequencies(spark):
    rng = random.Random(2)
    after = {w: [f"v{(i * 7 + k) % 50}" for k in range(3)] for i, w in enumerate(f"v{i}" for i in range(50))}
    texts = []
    for _ in range(300):
        words = ["v0"]
        while len(words) < 40:
            words.append(rng.choice(after[words[-1]]))
        texts.append(" ".join(words))
    texts += ODD
    rows = bilinear_lm.score_texts(table(spark, texts), F.col("doc_id") % 5 == 2).collect()
    words = lambda t: [*(t or "").encode().lower().split(), None]
    seen = [w for i, t in enumerate(texts) if i % 5 != 2 for w in words(t)]
    counts = {w: seen.count(w) for w in set(seen)}
    for r in rows:
        own = words(texts[r.doc_id])
        base = sum(np.log10((counts.get(w, 0) + 1) / (len(seen) + len(counts) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), len(seen))
        assert abs(r.base_score - base) < 1e-6 * max(1, -base)
    held = [r for r in rows if r.held_out and r.doc_id < 300]
    assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)
    assert bilinear_lm.score_texts(table(spark, texts).where("false"), F.lit(False)).isEmpty()


def test_very_long_words_take_time_by_their_length():
    text = vocabulary("word_bpe_49k.json")
    encoder, rng = prefix_bpe.PrefixEncoder(text), random.Random(3)
    word = "".join(rng.choices("etaoinsrhld", k=1_000_000))
    encoder.encode([word[:1000]])
    seconds = []
    for n in (100_000, 1_000_000):
        began = time.process_time()
        ids, _ = encoder.encode([word[:n]])
        seconds.append(time.process_time() - began)
        assert ids.tolist() == Tokenizer.from_str(text).encode(word[:n], add_special_tokens=False).ids
    assert seconds[1] < 30 * max(seconds[0], 0.1)


def test_latin_words_need_no_call_of_the_library():
    text = vocabulary("word_bpe_49k.json")
    words = "Zürich's ÉCOLE naïve-ŒUVRE x²½ «Ŀł» ŉa Ÿ¿9ª"
    library, encoder = Tokenizer.from_str(text), prefix_bpe.PrefixEncoder(text)
    encoder.library = None
    assert encoder.encode([words])[0].tolist() == library.encode(words, add_special_tokens=False).ids


def test_class_probabilities_sum_to_one():
    pairs = np.random.default_rng(0).integers(0, 9, (6, 5)).astype(float)
    assert np.allclose(np.exp(bilinear_lm.train(pairs, steps=50).log_probabilities()).sum(1), 1)


PII = "a.b@c.de_x@y.com +49 (30) 1234-5678 1.2.3.4.5.6.7.8 4111 1111 1111 1111 é𝄞 256.1.1.1 001.2.3.4 x@y @a.b +1+22222222 a@b.c@d.e"


def test_personal_data_spans_equal_plain_patterns(spark):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(int(x) < 256 for x in value.split(".")) if kind == "ip" else True,
                "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]

    texts = [*ODD, PII, "7" * 20000, "a." * 20000 + "@b." * 3]
    want = {(i, k, m.start(), m.end()) for i, t in enumerate(texts[:-1]) for k, p in plain.items()
            for m in re.finditer(p, t or "") if valid(k, m.group())}
    got = {tuple(r) for r in personal_data.personal_spans(table(spark, texts)).collect()}
    assert {r for r in got if r[0] < len(texts) - 1} == want
    clean = {r.doc_id: r for r in personal_data.sanitise(table(spark, texts)).collect()}
    assert len(clean) == len(texts) and all(clean[i].text == t for i, t in enumerate(ODD))
    assert clean[len(ODD)].text.startswith("<EMAIL><EMAIL> ") and "1.2.3.4" not in clean[len(ODD)].text


def test_a_word_that_gives_a_person_away_is_removed(spark):
    texts = [f"{a} Quillfeather {b} wrote from q@mail.test today" for a, b in ("we", "so", "as", "if", "or")]
    texts += [" ".join(prose(i)) + " wrote today" for i in range(40)] + ["ask Quillfeather about it"]
    rows = {r.doc_id: r.text for r in personal_data.sanitise(table(spark, texts), remove=0.9).collect()}
    assert "Quillfeather" not in rows[0] and "wrote" in rows[0] and "<EMAIL>" in rows[0]
    assert "Quillfeather" not in rows[len(texts) - 1] and rows[7] == texts[7]


def test_copied_passages_do_not_hide_a_revealing_word(spark):
    texts = [f"{a * 30} Quillfeather wrote from q@mail.test {a * 30} {a * 30} {i}" for a in "abc" for i in range(20)]
    texts += [" ".join(prose(i)) + " wrote today" for i in range(140)]
    rows = {r.doc_id: r.text for r in personal_data.sanitise(table(spark, texts)).collect()}
    assert not any("Quillfeather" in t for t in rows.values())
    assert all("wrote" in rows[i] for i in range(60, 200))


def test_byte_tokens_equal_the_library():
    """Made-up strings of words, clitics, odd spaces, control characters and other scripts."""
    encoder = token_files.ByteEncoder(vocabulary("byte_bpe_50k.json"))
    marks = [*"abAZ09  \n\t\r'!.,²½ªßŁ_", "\x85", "\xa0", "\x1c", "\x00", "　", "日", "́", "😀", "а", "'s", "'ll", " the", *encoder.added]
    pick = random.Random(5)
    texts = [None, "", *("".join(pick.choices(marks, k=pick.randint(1, 14))) for _ in range(5000))]
    whole = [encoder.library.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    assert [np.frombuffer(x, encoder.kind).tolist() for x in encoder.encode(texts, 2)] == whole


def test_token_files_round_trip(spark):
    text, path = vocabulary("byte_bpe_50k.json"), scratch_dir(spark, "token_test")
    library, texts = Tokenizer.from_str(text), [*ODD, *(" ".join(prose(i)) for i in range(50))]
    token_files.write_tokens(table(spark, texts), path, text, end=2)
    start, rows = 0, sorted(token_files.read_tokens(spark, path).collect())
    assert len(rows) == len(texts)
    for r, t in zip(rows, texts):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        assert (r.start, bytes(r.ids)) == (start, np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("counts", [[5], [1, 1], [0, 3, 0, 9], [2**k for k in range(40)], list(range(1, 3000))])
def test_huffman_codes_decode_and_keep_their_limit(counts):
    code = huffman.build(np.array(counts))
    used = np.flatnonzero(counts)
    assert code.lengths.max() <= code.limit and (0.5 ** code.lengths[used].astype(float)).sum() <= 1
    ids = np.random.default_rng(1).choice(used, 5000)
    bits, offsets = huffman.pack(ids, code)
    assert (huffman.unpack(bits, offsets, len(ids), code) == ids).all()


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "PER_CELL", 60)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 8))
    vectors = [(c + 0.25 * rng.normal(size=8)).tolist() for c in centres for _ in range(10)]
    vectors += [vectors[3]] * 3 + [[2 * x for x in vectors[5]], None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    good = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)]
    cos = lambda a, b: len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9
    linked = [(a, b) for a in good for b in good if b < a and cos(vectors[a], vectors[b])]
    got = {r.vec_id: r for r in embedding_join.embedding_duplicates(rows).collect()}
    assert [got[i].component_id for i in range(len(vectors))] == groups(len(vectors), linked)
    assert [got[i].n_links for i in range(len(vectors))] == [sum(i in p for p in linked) for i in range(len(vectors))]


def test_each_vector_is_placed_once():
    vectors = np.random.default_rng(1).normal(size=(100, 8))
    pivots = vectors[:20] / np.linalg.norm(vectors[:20], axis=1, keepdims=True)
    batch = pa.record_batch({"vec": np.arange(100), "copies": np.ones(100, np.int64), "vector": vectors.tolist()})
    placed = pa.Table.from_batches(embedding_join._cells(pivots)(iter([batch])))
    assert placed["vec"].to_pylist() == list(range(100))
    assert placed["cell"].to_pylist()[:20] == list(range(20))


def test_template_texts_lose_no_link(spark):
    rng, base, texts = random.Random(12), prose(5, 400, 10**6), []
    for i in range(400):
        copy = list(base)
        for at in rng.sample(range(400), 8):
            copy[at] = f"n{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    linked = [(a, b) for a in range(400) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert len(linked) > 20 and [rows[i].component_id for i in range(400)] == groups(400, linked)


def test_alike_texts_do_not_multiply_rows(spark, monkeypatch):
    rng, base, texts, sizes = random.Random(4), prose(6, 400, 10**6), [], []
    for i in range(600):
        copy = list(base)
        for at in rng.sample(range(400), 8):
            copy[at] = f"n{rng.randrange(10**6)}"
        texts.append(" ".join(copy))

    def counted(df, name, store=near_duplicates.stored):
        sizes.append((kept := store(df, name)).count())
        return kept

    monkeypatch.setattr(near_duplicates, "stored", counted)
    near_duplicates.near_duplicates(table(spark, texts)).collect()
    assert max(sizes) < 50 * len(texts)


def test_url_verdicts_beside_columns_of_any_name(spark):
    rules = spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://a.com/", 1, 2, 3, 4)], "url string, best int, key int, bits int, rule int")
    assert url_filter.judge_urls(pages, rules).first().asDict() == {
        "url": "http://a.com/", "best": 1, "key": 2, "bits": 3, "host": "a.com", "path": "/", "rule": "com/", "verdict": "block"}


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow")],
                                  "host string, path string, verdict string")
    urls = ["https://a.example.com/en/1?x", "http://WWW.example.com/en/", "http://example.com/de", "http://example.org/en/",
            "http://notexample.com/en/1", "example.com/en/", None, "", "http://example.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(urls))] == [
        ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("com/", "allow"), (None, "allow"),
        ("com/", "allow"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert url_filter.judge_urls(pages, rules.where("false")).where("rule is not null").isEmpty()


def test_layouts_become_the_same_turns(spark):
    records = ['{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": null}]}',
               '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": ""}]}',
               '{"instruction": "q", "output": ""}', '{"prompt": "q", "completion": ""}', '{"other": 1}', "no json", None]
    rows = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "id long, record string")
    got = {r.id: r for r in chat_format.canonical_turns(rows).collect()}
    assert all([tuple(t) for t in got[i].turns] == [("user", "q"), ("assistant", "")] for i in range(4))
    assert all(got[i].layout is None and got[i].turns is None for i in (4, 5, 6))


def test_very_long_turns_stay_whole(spark):
    turns = spark.createDataFrame([(1, "human"), (2, None)], "id long, role string").withColumn("text", F.repeat(F.lit("ab "), 7_000_000))
    said = chat_format.canonical_turns(turns.select("id", F.struct("role", "text").alias("record")))
    sizes = said.select("id", "layout", F.col("turns")[0]["role"], F.length(F.col("turns")[0]["text"]), F.size("turns")).collect()
    assert {tuple(r) for r in sizes} == {(1, "turn", "user", 21_000_000, 1), (2, "turn", "", 21_000_000, 1)}
    with pytest.raises(Exception, match="too long"):
        chat_format.canonical_turns(turns.select(F.to_json(F.struct("role", "text")).alias("record"))).collect()


def test_control_strings_in_texts_are_read_back(spark):
    said = ["<|im_end|>", r"<\|im_end|> [\\INST] </s>", "<<|im_sep|>", "", "<<SYS>> [/INST]", "plain\n", "é𝄞<"]
    turns = spark.createDataFrame([(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(said)],
                                  "id long, turn int, role string, text string")
    row = chat_format.format_turns(turns, "id", ["turn"]).withColumn("read", chat_format.read_turns(F.col("formatted"))).first()
    assert [t.text for t in row["read"]] == said
    marks = [chat_format.OPEN, chat_format.MIDDLE, chat_format.CLOSE]
    assert all(row.formatted.count(m) == len(said) for m in marks)
    assert [row.formatted[x.start:x.end] for x in row.loss][1:] == ["", "plain\n"]


def test_contamination_equals_brute_force(spark):
    items = [" ".join(prose(99, 30)), "Short Item", "", None, "Éa one-two", "ΟΔΟΣ"]
    passage = items[0].split()
    texts = [*ODD, "x " + ", ".join(passage[5:16]).upper() + "! y", " ".join(passage[5:14]), "a short item, b", "SHORT. éa one two Éa ONE two", "ΟΔΟΣ.ΑΒΓ"]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    listed = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for r in decontamination.contamination(table(spark, texts), listed).collect():
        own, hit, found = words(texts[r.doc_id]), set(), set()
        for k, item in enumerate(map(words, items)):
            n = min(10, len(item))
            for i in range(len(item) - n + 1) if n else ():
                for j in range(len(own) - n + 1):
                    if own[j:j + n] == item[i:i + n]:
                        hit.update(range(j, j + n))
                        found.add(str(k))
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (len(own), len(hit), sorted(found), bool(hit))
    assert decontamination.remove_contaminated(table(spark, texts), listed).count() == len(texts) - 4
    assert decontamination.remove_contaminated(table(spark, texts), listed.where("false")).count() == len(texts)


def _held(task) -> float:
    """MB that this process holds after a task with a large batch."""

    def work(batches):
        for batch in batches:
            made = [pa.array(np.random.default_rng(i).random(100_000)).cast(pa.string()) for i in range(60)]
            yield pa.record_batch({"n": pa.array([len(made)] * batch.num_rows)})
            del made

    for _ in (freeing(work) if task == "freeing" else work)(iter([pa.record_batch({"id": pa.array([1])})])):
        pass
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_workers_give_memory_back_after_a_task():
    held = {}
    for task in ("plain", "freeing"):
        with ProcessPoolExecutor(1, mp_context=get_context("spawn")) as fresh:
            held[task] = fresh.submit(_held, task).result()
    assert held["freeing"] < held["plain"] - 30
