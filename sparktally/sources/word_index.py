"""A stored word index that can be searched and brought up to date.

The index is one Parquet table to which every update appends once, so a reader sees an update whole
or not at all.  Nothing in it is ever rewritten.  Column ``part`` says what a row is:

* a number: an entry - ``word`` occurs ``n`` times in version ``run`` of document ``path``, which has ``words``
  words.  The number is a hash of the word and the table is partitioned by it, so a search opens only the
  partitions of its words; inside, rows are sorted by word, and the Parquet filter skips the others.
* ``documents``: version ``run`` of a document, with a hash of its body in ``digest``.
* ``replaced``: a version that was replaced or removed; its entries no longer count.

Words are maximal runs of characters other than space, TAB, LF, CR and form feed, compared as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.tokens import whitespace_tokens
from sparktally.operators.ranking import top_n_per_group
from sparktally.session import run_dir
from sparktally.sources.copy import filesystem
from sparktally.sources.tables import materialize

INDEX_SCHEMA = "path string, run int, word string, n bigint, words bigint, digest bigint, part string"
DOCUMENTS, REPLACED = "documents", "replaced"
# BM25: how soon repeated words stop adding to a score, and how much long documents are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def _stored(spark: SparkSession, index: str) -> DataFrame:
    fs, path = filesystem(index)
    if fs.get_file_info(path).type == pafs.FileType.NotFound:
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).parquet(index)


def _current(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of versions that were not replaced."""
    return rows.join(stored.where(F.col("part") == REPLACED).select("path", "run"), ["path", "run"], "left_anti")


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("string")


def refresh_word_index(spark: SparkSession, files: DataFrame, index: str, buckets: int = 64) -> int:
    """Brings the index at ``index`` to the state of ``files`` (``path, body``; a path once); returns the last run that changed it.

    Only documents that are new or whose body changed are split into words, and those that left lose
    their entries.  Without such documents nothing is written, so repeating a run is harmless.  The first
    run creates the index and fixes ``buckets``, which must stay the same.
    """
    stored = _stored(spark, index)
    documents = stored.where(F.col("part") == DOCUMENTS).select("path", "run", "words", "digest")
    last = documents.agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]
    files = files.select("path", F.coalesce("body", F.lit("")).alias("body"))
    now = files.select("path", F.xxhash64("body").alias("new_digest"))
    known = _current(documents, stored)
    differing = now.join(known, "path", "full").where(~F.col("digest").eqNullSafe(F.col("new_digest")))
    changes = materialize(differing, f"{run_dir(spark, 'word_index')}/changes")
    if changes.isEmpty():
        return last

    run = F.lit(last + 1)
    changed = files.join(changes.where("new_digest IS NOT NULL").select("path", "new_digest"), "path")
    # A null after a document's words gives the row of the document itself.
    tokens = changed.select("path", "new_digest", F.explode(F.array(whitespace_tokens("body"))).alias("tokens"))
    words = tokens.select("path", "new_digest", F.size("tokens").cast("bigint").alias("words"),
                          F.explode(F.array_append("tokens", F.lit(None).cast("string"))).alias("word"))
    entries = words.groupBy("path", "words", "new_digest", "word").agg(F.count(F.lit(1)).alias("n")).select(
        "path", run.alias("run"), "word", "n", "words", F.when(F.col("word").isNull(), F.col("new_digest")).alias("digest"),
        F.when(F.col("word").isNull(), DOCUMENTS).otherwise(_bucket(F.col("word"), buckets)).alias("part"))
    replaced = changes.where("run IS NOT NULL").select(
        "path", "run", F.lit(None).cast("string").alias("word"), F.lit(-1).cast("bigint").alias("n"), (-F.col("words")).alias("words"),
        F.lit(None).cast("bigint").alias("digest"), F.lit(REPLACED).alias("part"))
    (entries.unionByName(replaced).repartitionByRange("part", "word", "path").sortWithinPartitions("part", "word", "path")
     .write.mode("append").partitionBy("part").parquet(index))
    return last + 1


def index_entries(spark: SparkSession, index: str) -> DataFrame:
    """All current entries: ``word, path, n, run``, with the run that indexed the document."""
    stored = _stored(spark, index)
    return _current(stored.where(~F.col("part").isin(DOCUMENTS, REPLACED)), stored).select("word", "path", "n", "run")


def search_word_index(spark: SparkSession, index: str, searches: Sequence[str], k: int = 10, buckets: int = 64) -> DataFrame:
    """The ``k`` best documents for each search: ``query, rank, path, score``.

    Scores are BM25 sums over a search's distinct words, rounded to six decimals; ties go by path.  Only
    the entries of the searches' words are read; of the documents, only their number and length.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(whitespace_tokens("query"))).alias("word"))
    wanted = asked.select("query", "word", _bucket(F.col("word"), buckets).alias("part")).collect()  # as long as the searches
    stored = _stored(spark, index)
    of_words = F.col("part").isin(*{r.part for r in wanted}) & F.col("word").isin(*{r.word for r in wanted})
    entries = _current(stored.where(of_words), stored)
    # Replaced versions have negative counts, so these sums are those of the current documents.
    totals = stored.where(F.col("part").isin(DOCUMENTS, REPLACED)).agg(F.sum("n").alias("n"), (F.sum("words") / F.sum("n")).alias("mean"))
    n_docs, mean_words = totals.select("n").scalar(), totals.select("mean").scalar()

    n_holding = F.col("n_holding")
    weights = entries.groupBy("word").agg(F.count(F.lit(1)).alias("n_holding")).select(
        "word", F.log(1 + (n_docs - n_holding + 0.5) / (n_holding + 0.5)).alias("weight"))
    asked = spark.createDataFrame([(r.query, r.word) for r in wanted], "query string, word string").join(weights, "word")
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("words") / mean_words
    gain = F.col("weight") * (SATURATION + 1) * F.col("n") / (F.col("n") + SATURATION * length)
    # At most one row per search and word is broadcast.
    scores = entries.join(F.broadcast(asked), "word").groupBy("query", "path").agg(F.round(F.sum(gain), 6).alias("score"))
    return top_n_per_group(scores, ["query"], [F.desc("score"), F.asc("path")], k).select("query", "rank", "path", "score")
