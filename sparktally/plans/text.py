"""Jobs over whole document files (table ``doc_files``: ``path, body``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators import text
from sparktally.plans.common import output_dir
from sparktally.sources.tables import materialize, read_table
from sparktally.sources.text import ensure_absent, write_lines, write_tsv
from sparktally.sources.word_index import refresh_word_index, search_word_index

SEARCHES = ("river stone", "Lumen", "数据 光 naïve", "the quiet harbor")


def _files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "doc_files", ["path", "body"])


def word_count(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Whitespace-token counts over all document text, written as ``word TAB n`` sorted by word.

    The text folder is ``<out>/counts``; the job refuses to run when it already exists.
    Tokens never hold TAB, CR or LF, so the folder reads back exactly; the returned
    table is that read-back.
    """
    out = output_dir(spark, "word_count", out_dir)
    ensure_absent(f"{out}/counts")
    counts = text.word_count(text.doc_lines(_files(spark, base)))
    write_tsv(counts, f"{out}/counts", ["word", "n"], ["word"])
    parts = F.split(F.col("value"), "\t", -1)
    return spark.read.text(f"{out}/counts").select(parts[0].alias("word"), parts[1].cast("bigint").alias("n"))


def word_count_space(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Single-space token counts over all document lines, written to ``<out>/result``."""
    out = output_dir(spark, "word_count_space", out_dir)
    return materialize(text.word_count_space(text.doc_lines(_files(spark, base))), f"{out}/result")


def term_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each word in each document (the flat frequency index)."""
    return text.term_frequency(_files(spark, base))


def inverted_index(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Sorted document names per word; rendered lines go to ``<out>/index`` in word order."""
    out = output_dir(spark, "inverted_index", out_dir)
    ensure_absent(f"{out}/index")
    index = materialize(text.inverted_index(text.term_frequency(_files(spark, base))), f"{out}/result")
    write_lines(text.render_index(index), "line", f"{out}/index", ["word"])
    return index


def inverted_index_freq(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Postings ``(doc, n)`` per word; rendered lines go to ``<out>/index`` in word order."""
    out = output_dir(spark, "inverted_index_freq", out_dir)
    ensure_absent(f"{out}/index")
    index = materialize(text.inverted_index_freq(text.term_frequency(_files(spark, base))), f"{out}/result")
    write_lines(text.render_postings(index), "line", f"{out}/index", ["word"])
    return index


def word_doc_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Documents holding each word and its total occurrences."""
    return text.word_doc_frequency(text.term_frequency(_files(spark, base)))


def doc_top_words(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent whitespace tokens of each document."""
    return text.doc_top_words(_files(spark, base), n)


def document_search(spark: SparkSession, base: str, searches: Sequence[str] = SEARCHES, out_dir: str | None = None) -> DataFrame:
    """The ten best documents for each search, from the word index at ``<out>/index``, which is first brought up to date."""
    out = output_dir(spark, "document_search", out_dir)
    refresh_word_index(spark, _files(spark, base), f"{out}/index")
    return search_word_index(spark, f"{out}/index", searches)
