"""Corpus jobs over a folder of tables, each with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.llm.archives import read_captures, write_captures
from clinarc.llm.contamination import find_contamination
from clinarc.llm.labelled_pages import labelled_pages
from clinarc.llm.language_model import train_language_model
from clinarc.llm.near_copies import group_near_copies
from clinarc.llm.ngram_join import join_similar
from clinarc.llm.packing import pack_sequences
from clinarc.llm.page_text import extract_text, train_page_model
from clinarc.llm.quality import gram_weights, judge_quality
from clinarc.llm.substrings import remove_repeats
from clinarc.llm.token_alignment import align_tokens
from clinarc.llm.token_counts import count_tokens
from clinarc.llm.toxicity import fit_toxicity, score_toxicity
from clinarc.session import new_run_folder

WHITE = r"[\x20\x09-\x0D]+"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(_table(spark, folder, "pages"), train_page_model(labelled_pages()))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a language model that never saw the held-out seventh."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    model = train_language_model(docs.where(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out fifth."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every web page to WARC archives and tell what the archives hold of it."""
    archive = new_run_folder(spark, "captures")
    write_captures(_table(spark, folder, "pages"), archive, min_revisit_bytes=0)
    return read_captures(spark, archive).select(
        F.regexp_extract("metadata.fields", r"^page_id: (\S*)", 1).try_cast("long").alias("page_id"), "response.payload_bytes", F.col("response.digest").alias("payload_digest"),
        F.col("response.kind").alias("record_type"), F.col("response.refers_to_page").try_cast("long").alias("refers_to"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality filter for every document."""
    docs = _table(spark, folder, "documents")
    return judge_quality(docs, gram_weights(docs, _table(spark, folder, "labels")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_sequences(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), size=2048)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    return count_tokens(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"), limit=4096)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near-copies."""
    groups = group_near_copies(_table(spark, folder, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document loses because a run of 20 words occurred earlier, and a digest of what stays."""
    kept = remove_repeats(_table(spark, folder, "documents"), window=20)
    words = F.trim(F.regexp_replace("text", WHITE, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, by runs of 13 words."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=13, one_in=20)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual the pairs of tokens are that end together."""
    aligned = align_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest id among the documents that share most runs of five words with each document, directly or through others."""
    return join_similar(_table(spark, folder, "documents"), size=5, percent=80)
