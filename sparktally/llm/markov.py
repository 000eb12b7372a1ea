"""Character language models small enough to be sent to every task.

A text is read as lower-cased words with one space between them and an end mark.  A context of up
to six bytes is a state when it is frequent enough and its next bytes differ from those after its
shorter suffix; the longest state that ends the text so far predicts the next byte.  The frequency
floor bounds the number of states whatever the number of examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.stored import stored
from sparktally.llm.words import LOWER, Block, blocks, word_spans

DEPTH = 6
STATE_FLOOR = 1e-5  # least share of all positions, so at most 100,000 states of each length
DIVERGENCE = 0.03  # least Kullback-Leibler divergence from the shorter context, in nats
BACKOFF = 3.0  # weight of the shorter context's prediction, in observations
END_BYTE = 10


@dataclass
class SuffixTree:
    codes: list[np.ndarray]  # states of each length, sorted: their bytes as one number
    rows: list[np.ndarray]  # their rows in ``logs``
    logs: np.ndarray  # log10 probability of each next byte


def text_stream(block: Block, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes as the tree reads them, each after ``DEPTH`` end marks and closed by one, and their bounds."""
    keep = np.zeros(len(block.data) + 1, bool)
    steps = np.zeros(len(block.data) + 1, np.int8)
    steps[starts] += 1
    steps[ends] -= 1
    keep[:-1] = np.cumsum(steps[:-1], dtype=np.int8) > 0
    inner = np.ones(len(ends), bool)
    inner[first[1:][np.diff(first) > 0] - 1] = False
    data = LOWER[block.data]
    data[ends[inner]] = 32
    keep[ends[inner]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])[block.offsets]
    sizes = np.diff(kept) + DEPTH + 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = np.full(bounds[-1], END_BYTE, np.uint8)
    owner = np.repeat(np.arange(len(sizes)), np.diff(kept))
    out[np.arange(kept[-1]) + (owner + 1) * DEPTH + owner] = data[keep[:-1]]
    return out, bounds


def text_grams(stream: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each predicted byte with the ``DEPTH`` bytes before it as one number, in text order."""
    size = len(stream) - DEPTH
    codes = np.zeros(size, np.uint64)
    for i in range(DEPTH + 1):
        codes = codes << np.uint64(8) | stream[i:i + size]
    first = np.zeros(len(stream), bool)
    for i in range(DEPTH):
        first[bounds[:-1] + i] = True
    return codes[~first[DEPTH:]]


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of byte sequences in the first column's texts, a block at a time."""
    for batch in batches:
        for block in blocks(batch.column(0)):
            grams, n = np.unique(text_grams(*text_stream(block, *word_spans(block))), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["item", "n"])


def fit_suffix_tree(grams: DataFrame) -> SuffixTree:
    """The tree from ``item, n``: counts of byte sequences of ``DEPTH`` + 1."""
    total = grams.agg(F.sum("n")).first()[0] or 0
    item = F.col("item")
    levels = grams.select(F.explode(F.array(*(
        F.struct(F.lit(k).alias("length"), F.shiftright(item, 8).bitwiseAND(2 ** (8 * k) - 1).alias("context"), item.bitwiseAND(255).alias("next"))
        for k in range(DEPTH + 1)))).alias("c"), "n").groupBy("c.length", "c.context", "c.next").agg(F.sum("n").alias("n"))
    sums = levels.groupBy("length", "context").agg(F.sum("n").alias("all")).where(F.col("all") >= STATE_FLOOR * total)
    nexts = stored(levels.join(sums, ["length", "context"]), "markov")
    suffix = nexts.select((F.col("length") + 1).alias("length"), F.col("context").alias("suffix"), "next", (F.col("n") / F.col("all")).alias("usual"))
    own = F.col("n") / F.col("all")
    shorter = F.expr("context & (shiftleft(1L, 8 * (length - 1)) - 1)")
    distant = (nexts.where("length > 0").withColumn("suffix", shorter).join(suffix, ["length", "suffix", "next"])
               .groupBy("length", "context").agg(F.sum(own * F.log(own / F.col("usual"))).alias("divergence"))
               .where(F.col("divergence") >= DIVERGENCE).select("length", "context"))
    states = nexts.join(distant, ["length", "context"], "leftsemi").unionByName(nexts.where("length = 0"))
    table = states.select("length", "context", "next", "n").toArrow()  # bounded by STATE_FLOOR
    return _tree(*(table.column(c).to_numpy() for c in ("length", "context", "next", "n")))


def _tree(length: np.ndarray, context: np.ndarray, following: np.ndarray, n: np.ndarray) -> SuffixTree:
    codes, rows, chances = [], [], np.full((1, 256), 1 / 256)
    for k in range(DEPTH + 1):
        own = length == k
        states, place = np.unique(context[own], return_inverse=True)
        shorter = np.zeros(len(states), int)
        for j in range(k):  # the longest state among the suffixes
            found, row = _find(codes[j], rows[j], states & (2 ** (8 * j) - 1))
            shorter = np.where(found, row, shorter)
        counts = np.zeros((len(states), 256))
        np.add.at(counts, (place, following[own]), n[own])
        counts = (counts + BACKOFF * chances[shorter]) / (counts.sum(axis=1, keepdims=True) + BACKOFF)
        codes.append(states)
        rows.append(np.arange(len(states)) + len(chances))
        chances = np.vstack([chances, counts])
    return SuffixTree(codes, rows, np.log10(chances).astype(np.float32))


def _find(codes: np.ndarray, rows: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(codes):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), int)
    at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
    return codes[at] == wanted, rows[at]


def _log_chances(tree: SuffixTree, grams: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each sequence after its longest state."""
    contexts, state = (grams >> np.uint64(8)).astype(np.int64), np.zeros(len(grams), int)
    left = np.arange(len(grams))
    for k in reversed(range(DEPTH + 1)):
        found, row = _find(tree.codes[k], tree.rows[k], contexts[left] & (2 ** (8 * k) - 1))
        state[left[found]] = row[found]
        left = left[~found]
    return tree.logs[state, (grams & np.uint64(255)).astype(int)]


def text_scores(tree: SuffixTree, block: Block) -> np.ndarray:
    """log10 probability of each text of a block, its end included."""
    stream, bounds = text_stream(block, *word_spans(block))
    logs = np.concatenate([[0.0], np.cumsum(_log_chances(tree, text_grams(stream, bounds)), dtype=np.float64)])
    return np.diff(logs[bounds - DEPTH * np.arange(len(bounds))])
