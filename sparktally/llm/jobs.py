"""Jobs over the document tables: each takes the session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.decontaminate import leaked_items
from sparktally.llm.digest import digests_with_neighbours
from sparktally.llm.language import fit_languages, identify_languages
from sparktally.llm.licenses import scan_licences
from sparktally.llm.main_text import extract_main_text
from sparktally.llm.near_duplicates import near_duplicates
from sparktally.llm.packing import pack
from sparktally.llm.shards import shards_by_bytes
from sparktally.llm.suffix_tree import score_texts
from sparktally.llm.token_counts import count_tokens
from sparktally.llm.url_filter import judge_urls
from sparktally.sources.tables import read_table

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _fold(folds: int) -> Column:
    """A document's fold: fixed by its id, so held-out texts are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold at least four fifths of a benchmark item's five-word shingles, with the item."""
    return leaked_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's URL allowed or blocked, by the rules or by the models learned from them."""
    return judge_urls(read_table(spark, tables, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its group of near copies (Jaccard of five-word shingles at least 0.85)."""
    return near_duplicates(read_table(spark, tables, "documents"), threshold=0.85)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every document in training sequences of 2,048 tokens."""
    return pack(read_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's article without markup and boilerplate."""
    return extract_main_text(read_table(spark, tables, "pages"))


def document_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint, and how close it stays when half of the text is replaced."""
    return digests_with_neighbours(read_table(spark, tables, "documents"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in one of 40 shards of nearly equal bytes."""
    placed = shards_by_bytes(read_table(spark, tables, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's language, learned from the labels of four fifths of them."""
    docs = read_table(spark, tables, "documents")
    found = identify_languages(docs, fit_languages(docs.where(_fold(5) != 0)))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "accepted")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's log-probability under a suffix tree and a unigram model of six sevenths of them."""
    docs = read_table(spark, tables, "documents")
    scored = score_texts(docs, F.coalesce(_fold(7) != 2, F.lit(True)))
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's licence notices."""
    return scan_licences(read_table(spark, tables, "documents"))


def document_token_counts(spark: SparkSession, tables: str, limit: int = 512) -> DataFrame:
    """Every document's bytes and tokens, and whether it has more than ``limit`` tokens."""
    counted = count_tokens(read_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select("*", (F.col("n_tokens") > limit).alias("over_limit"))
