"""Word counts and inverted indexes over documents.

Two tokenizers, kept apart on purpose (see :mod:`sparktally.functions.tokens`):
whitespace tokens for word counts and top words, single-space tokens for the
space word count and the indexes.  Index documents are named by the last path
segment, so files with the same base name in different folders merge into one
document.

:func:`term_frequency` - one row per (word, doc) - is the form to store for a large
corpus.  The nested indexes put a word's whole posting list in one row, which is what
they promise; very common words therefore make long rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.functions.fields import split_fields
from sparktally.functions.tokens import body_lines, doc_name, space_tokens, whitespace_tokens
from sparktally.operators.ranking import top_n_per_group


def doc_lines(docs: DataFrame, body: str = "body") -> DataFrame:
    """One row per line of each document body: ``line``."""
    return docs.select(F.explode(body_lines(body)).alias("line"))


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of each whitespace token: ``word, n``."""
    words = lines.select(F.explode(whitespace_tokens(line)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_space(lines: DataFrame, line: str = "line", sep: str = " ") -> DataFrame:
    """Occurrences of each token split on ``sep`` (one space by default), the empty token included."""
    words = tokenize_separator(lines, sep, text=line)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def tokenize_whitespace(df: DataFrame, text: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per whitespace token: ``*keep, word``; never an empty token."""
    return df.select(*keep, F.explode(whitespace_tokens(text)).alias("word"))


def tokenize_separator(df: DataFrame, sep: str = " ", text: str = "line", keep: tuple[str, ...] = (),
                       join_lines: bool = False) -> DataFrame:
    """One row per token of ``text`` split on the one character ``sep``: ``*keep, word``.

    Inner and leading empty tokens are kept, trailing ones dropped; ``join_lines``
    first turns every LF into a space.
    """
    source = F.translate(F.col(text), "\n", " ") if join_lines else F.col(text)
    return df.select(*keep, F.explode(split_fields(source, sep)).alias("word"))


def index_tokens(files: DataFrame, path: str = "path", body: str = "body") -> DataFrame:
    """``doc, word`` for every token of every file: LF becomes a space, then split on spaces."""
    text = F.translate(F.col(body), "\n", " ")
    return files.select(doc_name(path).alias("doc"), F.explode(space_tokens(text)).alias("word"))


def term_frequency(files: DataFrame) -> DataFrame:
    """Occurrences of each word in each document: ``word, doc, n``."""
    return index_tokens(files).groupBy("word", "doc").agg(F.count(F.lit(1)).alias("n"))


def inverted_index(tf: DataFrame) -> DataFrame:
    """``word, docs``: the documents holding each word, ascending (so '10' precedes '2')."""
    return tf.groupBy("word").agg(F.sort_array(F.collect_list("doc")).alias("docs"))


def inverted_index_freq(tf: DataFrame) -> DataFrame:
    """``word, postings``: ``array<struct<doc, n>>`` ordered by document name."""
    return tf.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("doc", "n"))).alias("postings"))


def word_doc_frequency(tf: DataFrame) -> DataFrame:
    """``word, n_docs, n``: documents holding each word and its total occurrences."""
    return tf.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("n").alias("n"))


def render_index(index: DataFrame) -> DataFrame:
    """``word : {d1,d2,...}`` per word of :func:`inverted_index`, as ``word, line``."""
    return index.select("word", F.concat(F.col("word"), F.lit(" : {"), F.array_join("docs", ","),
                                         F.lit("}")).alias("line"))


def render_postings(index: DataFrame) -> DataFrame:
    """``word : {(d1,n1),(d2,n2)}`` per word of :func:`inverted_index_freq`, as ``word, line``."""
    items = F.transform("postings", lambda p: F.format_string("(%s,%d)", p["doc"], p["n"]))
    return index.select("word", F.concat(F.col("word"), F.lit(" : {"), F.array_join(items, ","),
                                         F.lit("}")).alias("line"))


def doc_top_words(files: DataFrame, n: int = 3, path: str = "path", body: str = "body") -> DataFrame:
    """Each document's ``n`` most frequent whitespace tokens: ``doc, rank, word, n``."""
    tokens = files.select(doc_name(path).alias("doc"), F.explode(whitespace_tokens(body)).alias("word"))
    counts = tokens.groupBy("doc", "word").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_n_per_group(counts, ["doc"], [F.desc("n"), F.asc("word")], n)
    return ranked.select("doc", "rank", "word", "n")
