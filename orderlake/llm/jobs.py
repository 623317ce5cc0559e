"""Corpus jobs: each function takes (spark, folder of Parquet tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    bilinear_lm,
    chat_format,
    decontamination,
    embedding_join,
    hard_negatives,
    language_crf,
    near_duplicates,
    personal_data,
    prefix_bpe,
    quality_rules,
    source_divergence,
    token_files,
    url_filter,
)
from orderlake.session import scratch_dir
from orderlake.sources.tables import read_table


def _remainder(n: int) -> Column:
    """crc32 of the document id, written as text, modulo n: splits documents for held-out tests."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def word_vocabulary(folder: str | None = None) -> str:
    """The word-end vocabulary in a folder of tokenizer files, $TOKENIZER_DIR by default."""
    return prefix_bpe.read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    vocabulary = word_vocabulary()
    texts = prefix_bpe.decode(prefix_bpe.encode(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return texts.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from labelled documents outside the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    model = language_crf.train_on(docs, _remainder(4) != 2)
    held_out = (_remainder(4) == 2).alias("held_out")
    return language_crf.predict(docs, model).select("doc_id", held_out, "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, and the one document of each group to keep."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    spans = personal_data.personal_spans(docs)
    number = F.array_position(F.array(*map(F.lit, personal_data.KINDS)), F.col("kind")).cast("int")
    ordered = spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct(number.alias("n"), "start", "end", "kind"))).alias("s"))
    joined = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("s", lambda x: x["n"] <= len(personal_data.PATTERNS))
    of = F.transform("s", lambda x: x["kind"])
    counts = [F.coalesce(F.size(of) - F.size(F.array_remove(of, k)), F.lit(0)).cast("long").alias(f"n_{k}")
              for k in personal_data.PATTERNS]
    return docs.select("doc_id").join(ordered, "doc_id", "left").select(
        "doc_id", *counts, F.sha2(F.coalesce(joined(base), F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce(joined(F.col("s")), F.lit("")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which items."""
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from documents outside a held-out seventh."""
    return bilinear_lm.score_texts(read_table(spark, folder, "documents"), _remainder(7) == 2)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and return position and checksum of each."""
    path = scratch_dir(spark, "token_files")
    vocabulary = prefix_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    token_files.write_tokens(read_table(spark, folder, "documents"), path, vocabulary, end=2)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every embedding, and the one of each group to keep."""
    return embedding_join.embedding_duplicates(read_table(spark, folder, "embeddings"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether to keep it."""
    measured = quality_rules.measures(read_table(spark, folder, "documents"))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return quality_rules.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        F.when(failed, False).otherwise(F.col("rejected_by").isNull()).alias("kept"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, whose components become whole numbers.

    The label of every seventh row moves on by one, as noise that mining must bear.
    """
    whole = lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(256 * x.cast("double")))
    rows = read_table(spark, folder, "embeddings").select(
        "vec_id", F.transform("embedding", whole).alias("embedding"),
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"))
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the vocabulary of each source differs from the others of its language, and in which terms."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents"))


def judged_pages(spark: SparkSession, folder: str, rules: DataFrame) -> DataFrame:
    """Whether to keep each page, by a list of hosts and paths."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format rows of conv_id, turn, role and text, and return digests of what is read back."""
    said = chat_format.canonical_turns(turns.select("conv_id", "turn", F.struct("role", "text").alias("record")))
    said = said.select("conv_id", "turn", F.posexplode("turns").alias("part", "said")).select("conv_id", "turn", "part", "said.*")
    whole = chat_format.format_turns(said, "conv_id", ["turn", "part"])
    read = chat_format.read_turns(F.col("formatted"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    learned = F.array_join(F.transform("loss", lambda x: chat_format.unescape(
        F.substr("formatted", (x["start"] + 1).cast("int"), (x["end"] - x["start"]).cast("int")))), "")
    return whole.withColumns({"turns": read, "learned": learned}).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
