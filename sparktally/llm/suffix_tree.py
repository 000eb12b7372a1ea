"""Language-model scores of texts from a probabilistic suffix tree that grows with its corpus.

A text is the sequence of its lower-cased words with one space between them and an end mark; the
tree predicts it byte by byte.  A context of up to six bytes is a state when training saw it often
enough and its next bytes differ from those after its shorter suffix.  The longest state that ends
the text so far predicts the next byte, smoothed by the shorter ones.

The least count of a state is absolute, so a larger corpus retains more contexts, and the tree stays a
table: the chance of each byte sequence that occurs in the texts.  Frequent sequences and words, at
most ``1 / FREQUENT`` of them, are sent to the tasks; all others meet their values in a join, in
which no key is frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.llm.markov import DEPTH, text_grams, text_stream
from sparktally.llm.stored import stored
from sparktally.llm.words import Block, blocks, word_hashes, word_spans

LEAST = 8  # occurrences of a context in training
DIVERGENCE = 0.03  # least Kullback-Leibler divergence from the shorter context, in nats
FREQUENT = 2.0**-24  # share of all lookups: at most sixteen million items of 16 bytes, far fewer in natural text
WORD = np.uint64(1 << 63)  # marks words, as negative numbers, among the byte sequences
END_WORD = WORD | np.uint64(1)  # the end of a text as a token
PENDING = 1 << 22


def _items(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The words, ends and byte sequences of a block's texts, each as one number, and the text of each."""
    starts, ends, first = word_spans(block)
    texts = np.arange(len(first) - 1, dtype=np.int32)
    stream, bounds = text_stream(block, starts, ends, first)
    items = [word_hashes(block, starts, ends) | WORD, np.full(len(texts), END_WORD), text_grams(stream, bounds)]
    owners = [np.repeat(texts, np.diff(first)), texts, np.repeat(texts, np.diff(bounds) - DEPTH)]
    return np.concatenate(items).view(np.int64), np.concatenate(owners)


def _count_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all items, in texts to learn from and in others, summed over many texts at a time."""
    pending: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {True: [], False: []}

    def summed(learned: bool) -> pa.RecordBatch:
        items, times = (np.concatenate(x) for x in zip(*pending[learned], strict=True))
        order = np.argsort(items, kind="stable")
        items, times = items[order], times[order]
        heads = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]]))
        pending[learned] = []
        return pa.RecordBatch.from_arrays([pa.array(items[heads]), pa.array(np.add.reduceat(times, heads)), pa.array(np.full(len(heads), learned))],
                                          ["item", "n", "learned"])

    for batch in batches:
        for learned in pending:
            for block in blocks(batch.filter(pc.equal(batch.column(1), learned)).column(0)):
                pending[learned].append(np.unique(_items(block)[0], return_counts=True))
                if sum(len(x) for x, _ in pending[learned]) > PENDING:
                    yield summed(learned)
    for learned in pending:
        if pending[learned]:
            yield summed(learned)


def gram_chances(grams: DataFrame) -> DataFrame:
    """``item, chance, states``: each sequence's last byte after the others, and how many of its contexts are states.

    ``grams`` has distinct ``item``s with their ``n``, 0 for sequences that training lacks.  Goes from the empty context to
    the longest; a context has at most 256 next bytes, so no window is large.
    """
    shorter = None
    for length in range(DEPTH + 1):
        level = grams.select("item", "n")
        if length < DEPTH:  # whole sequences are distinct already
            level = level.groupBy(F.col("item").bitwiseAND((1 << 8 * (length + 1)) - 1).alias("item")).agg(F.sum("n").alias("n"))
        if shorter is None:
            level = level.select("*", F.lit(1 / 256).alias("usual"), F.lit(1 / 256).alias("chance"), F.lit(0).alias("states"))
        else:
            level = level.withColumn("suffix", F.col("item").bitwiseAND((1 << 8 * length) - 1)).join(shorter, "suffix").drop("suffix")
        context = Window.partitionBy(F.shiftright("item", 8))
        level = level.select("*", F.sum("n").over(context).alias("seen"), F.count_if(F.col("n") > 0).over(context).alias("kinds"))
        level = level.withColumn("own", F.col("n") / F.nullif("seen", F.lit(0)))
        level = level.withColumn("divergence", F.sum(F.when(F.col("n") > 0, F.col("own") * F.log(F.col("own") / F.col("usual")))).over(context))
        is_state = F.col("seen") >= (LEAST if length else 1)
        if length:
            is_state &= F.col("divergence") >= DIVERGENCE
        smoothed = (F.col("n") + F.col("kinds") * F.col("chance")) / (F.col("seen") + F.col("kinds"))
        shorter = stored(level.select(F.col("item").alias("suffix"), F.col("own").alias("usual"), F.when(is_state, smoothed).otherwise(F.col("chance")).alias("chance"),
                                      (F.col("states") + F.when(is_state, 1).otherwise(0)).alias("states")), "suffix_tree")
    return shorter.select(F.col("suffix").alias("item"), "chance", "states")


def count_items(docs: DataFrame, learn: Column, text_col: str = "text") -> DataFrame:
    """``item, uses, n``: words (below 0) and byte sequences, in all texts and in those to learn from."""
    counts = docs.select(F.col(text_col), F.coalesce(learn, F.lit(False))).mapInArrow(_count_items, "item bigint, n bigint, learned boolean")
    return stored(counts.groupBy("item").agg(F.sum("n").alias("uses"), F.sum(F.when(F.col("learned"), F.col("n")).otherwise(0)).alias("n")), "suffix_tree")


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``score`` is the tree's log10 probability of the text and ``base_score`` that of a unigram model
    with add-one smoothing, both learned from all rows for which ``learn`` is true.  Tokens are words
    and the end of the text; known ones occur in training.  Null and empty texts are the end alone.
    """
    counts = count_items(docs, learn, text_col)
    is_word = F.col("item") < 0
    total, distinct, lookups = counts.agg(F.coalesce(F.sum(F.when(is_word, F.col("n"))), F.lit(0)), F.count_if(is_word & (F.col("n") > 0)),
                                          F.coalesce(F.sum("uses"), F.lit(0))).first()
    unknown = -float(np.log10(total + distinct + 1))
    words = counts.where(is_word).select("item", "uses", (F.log10(F.col("n") + 1.0) + unknown).alias("value"))
    grams = counts.where(~is_word)
    values = stored(words.unionByName(grams.join(gram_chances(grams), "item").select("item", "uses", F.log10("chance").alias("value"))), "suffix_tree")
    frequent = F.col("uses") >= FREQUENT * lookups
    hot = values.where(frequent).select("item", "value").toArrow().sort_by("item")  # bounded by FREQUENT
    hot_items, hot_values = hot.column("item").to_numpy(), hot.column("value").to_numpy()
    least_known = unknown + 0.1  # a word seen once has log10(2) more than an unknown one

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                items, owner = _items(block)
                texts = len(block.offsets) - 1
                found, value = np.zeros(len(items), bool), np.zeros(len(items))
                if len(hot_items):
                    distinct_items, place = np.unique(items, return_inverse=True)  # in order, so the search stays in the cache
                    at = np.minimum(np.searchsorted(hot_items, distinct_items), len(hot_items) - 1)
                    hit = hot_items[at] == distinct_items
                    found, value = hit[place], np.where(hit, hot_values[at], 0.0)[place]
                word = items < 0
                rare = np.flatnonzero(~found)
                rare = rare[np.argsort(owner[rare], kind="stable")]
                bounds = np.searchsorted(owner[rare], np.arange(texts + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.rows], pa.array(np.bincount(owner[word], minlength=texts)),
                     pa.array(np.bincount(owner[word & found & (value > least_known)], minlength=texts)),
                     pa.array(np.bincount(owner[word], value[word], texts)), pa.array(np.bincount(owner[~word], value[~word], texts)),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(items[rare]))],
                    ["doc_id", "n_tokens", "known", "base", "score", "rare"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        add_up, f"doc_id {kind}, n_tokens bigint, known bigint, base double, score double, rare array<bigint>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "suffix_tree")
    rest = scored.select("row", F.explode("rare").alias("item")).join(values.where(~frequent).select("item", "value"), "item")
    rest = rest.groupBy("row").agg(F.count_if(is_word & (F.col("value") > least_known)).alias("more_known"),
                                   F.sum(F.when(is_word, F.col("value")).otherwise(0.0)).alias("more_base"),
                                   F.sum(F.when(is_word, 0.0).otherwise(F.col("value"))).alias("more_score"))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))
