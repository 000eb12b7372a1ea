"""From crawled documents to training sequences: four stages, each a stored table.

Documents of no known language go first, since everything later costs more.  Copies go next, then
documents that give test items away.  What is left is packed.  Each stage reads what the last
one kept, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparktally.llm.decontaminate import without_leaks
from sparktally.llm.language import fit_languages, keep_accepted
from sparktally.llm.near_duplicates import near_duplicates
from sparktally.llm.packing import pack
from sparktally.llm.stored import stored
from sparktally.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter and those far from every language that the labels show."""
    return keep_accepted(docs, fit_languages(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies (Jaccard of five-word shingles at least 0.8).

    Rows that repeat an id are one document and stay or go together; rows without an id stay.
    """
    copies = near_duplicates(docs, threshold=0.8).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "leftanti").select(docs.columns)


def no_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold at least four fifths of a benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2,048 tokens with a steady mixture of sources."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("decontamination", no_test_items),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
