"""Jobs over the tables ``documents``, ``pages`` and ``benchmark`` of a folder, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm import (chats, contamination, copiedbytes, divergence, languages, licenses, nearcopies, negatives, pages, passages,
                           quality, sentencepieces, tokencounts)
from ingestkit.session import snapshot


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with its token count and whether decoding gives the text again."""
    return sentencepieces.encode_texts(_table(spark, tables_dir, "documents"), _vocabulary("piece_bpe_32k.model"))


def count_document_tokens(spark: SparkSession, tables_dir: str, context: int = 1024) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 1,024 tokens."""
    counts = tokencounts.count_tokens(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > context)


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document: exact phrases (base) and notices with a few typing errors."""
    plain = {x.label for x in licenses.PLAIN_NOTICES}
    found = licenses.find_notices(_table(spark, tables_dir, "documents"), tuple(
        x._replace(label=f"={x.label}") for x in licenses.PLAIN_NOTICES) + licenses.USUAL_NOTICES)
    base = F.filter("notices", lambda x: x["label"].isin([f"={x}" for x in plain]))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(F.transform(labels, lambda x: F.ltrim(x, F.lit("="))))), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base["first_word"]).alias("first_word"), F.array_max(base["first_word"]).alias("last_word"),
        listed(base["label"]).alias("base_labels"), listed(F.col("notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"), "notices")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document; one is contaminated if they hold a twentieth of its words or more."""
    found = contamination.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), "spans")


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality.judge_documents(_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", *(f"quality.{x}" for x in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "frequent_chars", "base_failed", "kept")))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one that stays."""
    return nearcopies.near_copies(_table(spark, tables_dir, "documents"))


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` counted again after their texts changed."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def good_documents(docs: DataFrame) -> DataFrame:
    """Documents that pass the quality rules, without the frequent lines of their host.

    The verdicts are written before they are filtered on: Spark would otherwise
    copy the filter into the measuring steps and repeat those many times over. The
    texts aren't written with them; a verdict finds its rows by id and by a hash of the text.
    """
    judged = quality.judge_documents(docs).select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text_hash"), "quality.kept", "quality.frequent")
    verdicts = snapshot(judged).dropDuplicates(["_id", "_text_hash"])
    own = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_text_hash"))
    kept = docs.join(verdicts.where("NOT kept"), own, "left_anti")
    lines = verdicts.where("kept AND frequent IS NOT NULL").select("_id", "_text_hash", F.struct("frequent").alias("quality"))
    return _measured(quality.without_frequent_lines(kept.join(lines, own, "left"))).select(docs.columns)


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Sequences of five words are compared. Pairs are too common: texts that only
    share their usual phrases would count as copies and be lost.
    """
    copies = nearcopies.near_copies(docs, words=5).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without enough words from benchmark passages to count as contaminated."""
    found = contamination.find_passages(docs, benchmark)
    bad = found.where(contamination.is_contaminated(F.col("n_hit"), F.col("n_words"))).select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of the words that stay."""
    cut = passages.without_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.filter(F.split(F.coalesce("text", F.lit("")), quality.SPACES), lambda x: x != "")
    return cut.select("doc_id", F.col("cut.n_units").alias("n_words"), "cut.n_removed", "cut.n_spans",
                      F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def cut_copied_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands anywhere else as well, and a digest of the bytes that stay."""
    cut = copiedbytes.without_copied_bytes(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.col("cut.n_units").alias("n_bytes"), "cut.n_removed", "cut.n_spans",
                      F.sha2(F.coalesce("text", F.lit(b"")), 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds of documents that aren't held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = languages.fit_languages(docs.where(~held_out))
    return languages.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, by a network trained on a sample of the same pages."""
    web = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return pages.extract_text(web, pages.fit_labeller(web)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents without passages that earlier documents hold; what is left of each text stays."""
    return _measured(passages.without_repeated_passages(docs)).select(docs.columns)


def encoded(docs: DataFrame) -> DataFrame:
    """SentencePiece ids of the documents."""
    return sentencepieces.encode_texts(docs, _vocabulary("piece_bpe_32k.model"))


def mine_hard_negatives(embeddings: DataFrame, anchor_every: int = 50) -> DataFrame:
    """Hard negatives for each anchor and each of its five nearest rows of the same label; every 50th id is an anchor."""
    return negatives.mine_negatives(negatives.whole_vectors(embeddings), F.col("vec_id") % anchor_every == 0)


def audit_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart the sources of each language lie in their use of terms, and which terms stand out in each."""
    return divergence.audit_sources(_table(spark, tables_dir, "documents"), id_col="doc_id")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations as training text, with a digest of their turns and of what is trained on, read back from that text."""
    turns = conversations.select("conv_id", "turn", "role", chats.text_parts(F.col("text")).alias("parts"))
    return chats.conversation_digests(chats.read_turns(chats.format_turns(turns)))
