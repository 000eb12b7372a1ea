"""Spelling variants: words one character apart, with rare ones led back to the frequent form.

The search goes from each word to all words it could become, not from word to word.  Every deletion and
replacement of one character is tried against a Bloom filter of the vocabulary, which is sharded by
length and blocked, so a test touches one cache line.  An insertion is the other word's deletion, and a
replacement is tried only upwards in the alphabet, so each pair is found once.  Only hits are shuffled, as hashes,
to an exact join with the vocabulary, and the words themselves are compared at the end.

Filters have at most ``MAX_BITS``.  A vocabulary too large for that gives more false hits, not other results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.stored import stored
from sparktally.llm.words import LOWER, Block, blocks, word_hashes

MAX_BITS = 1 << 28
BITS_EACH = 16
LINE = 512  # bits of a filter that one word uses
PIECE = 1 << 15  # bits in one of Spark's bitmaps
SHARDS = 64  # longer words share the last one
PROBES = 1 << 19  # edits tested at a time

_random = np.random.default_rng(13)
_VALUE = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def word_places(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all runs of A-Z, a-z and U+00C0 to U+00FF in a block's bytes."""
    data = block.data
    lead = data == 0xC3  # in UTF-8 these letters are C3 and one more byte
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ((data | 32) >= 97) & ((data | 32) <= 122) | lead
    inside[2:-1] |= lead[:-1]
    edges = np.zeros(len(data) + 1, bool)
    edges[block.offsets] = True
    return np.flatnonzero(inside[1:] & (~inside[:-1] | edges)), np.flatnonzero(inside[:-1] & (~inside[1:] | edges))


def _counter(min_chars: int):
    """The words of each block of texts with their number there."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0), max_bytes=4 << 20):
                starts, ends = word_places(block)
                leads = np.concatenate([[0], np.cumsum(block.data == 0xC3)])
                kept = ends - starts - (leads[ends] - leads[starts]) >= min_chars
                starts, ends = starts[kept], ends[kept]
                _, first, n = np.unique(word_hashes(block, starts, ends), return_index=True, return_counts=True)
                text = LOWER[block.data].tobytes()
                words = [text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())], ["word", "n"])
    return count


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _BASE, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _mixed(sums: np.ndarray) -> np.ndarray:
    sums = sums ^ (sums >> np.uint64(32))
    return sums * np.uint64(0xD6E8FEB86659FD93)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of each length as rows of Latin-1 codes, and their places in the column."""
    texts = [w.encode("latin-1") for w in words.to_pylist()]
    sizes = np.array([len(t) for t in texts], np.int64)
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        each = max(1, (1 << 22) // max(size, 1))  # very long words a few at a time
        for at in range(0, len(rows), each):
            part = rows[at:at + each]
            yield part, np.frombuffer(b"".join(texts[i] for i in part.tolist()), np.uint8).reshape(len(part), size)


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = np.zeros(batch.num_rows, np.uint64)
        for rows, codes in _by_length(batch.column(0)):
            out[rows] = _mixed((_VALUE[codes] * _powers(codes.shape[1])).sum(1, dtype=np.uint64))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out.view(np.int64))], ["word", "n", "hash"])


class Filters:
    """Where each shard of the filter lies, and its bits once they are known."""

    def __init__(self, sizes: dict[int, int]) -> None:
        """``sizes`` gives the number of words in each shard."""
        scale = min(1.0, MAX_BITS / (BITS_EACH * max(sum(sizes.values()), 1)))
        self.first = np.zeros(SHARDS + 1, np.uint64)
        self.lines = np.zeros(SHARDS + 1, np.uint64)
        total = 0
        for shard, n in sorted(sizes.items()):
            pieces = math.ceil(n * BITS_EACH * scale / PIECE)
            self.first[shard], self.lines[shard] = total * PIECE, pieces * PIECE // LINE
            total += pieces
        self.bits = np.zeros(total * PIECE // 8, np.uint8)

    def slots(self, hashes: np.ndarray, shard: int) -> Iterator[np.ndarray]:
        """The four bits of each hash, one after the other."""
        line = self.first[shard] + ((hashes >> np.uint64(40)) * self.lines[shard] >> np.uint64(24)) * np.uint64(LINE)
        for shift in (0, 9, 18, 27):
            yield line + (hashes >> np.uint64(shift) & np.uint64(LINE - 1))

    def hits(self, hashes: np.ndarray, shard: int) -> np.ndarray:
        """Places of the hashes whose words may be in the vocabulary."""
        found = np.arange(len(hashes))
        if not self.lines[shard]:
            return found[:0]
        for number in range(4):
            slots = next(s for i, s in enumerate(self.slots(hashes[found], shard)) if i == number)
            found = found[self.bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 != 0]
        return found


def _shard(size: int) -> int:
    return min(size, SHARDS)


def _slots(filters: Filters):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([_shard(len(w)) for w in batch.column(0).to_pylist()], np.int64)
            hashes = batch.column(1).to_numpy().view(np.uint64)
            for shard in np.unique(sizes).tolist():
                for slots in filters.slots(hashes[sizes == shard], shard):
                    yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64))], ["slot"])
    return emit


def _built(vocabulary: DataFrame) -> Filters:
    """The filters over a vocabulary: Spark fills bitmaps of four kilobytes, at most ``MAX_BITS`` and a few in all."""
    shard = F.least(F.char_length("word"), F.lit(SHARDS)).alias("shard")
    filters = Filters(dict(map(tuple, vocabulary.groupBy(shard).count().collect())))
    slots = vocabulary.select("word", "hash").mapInArrow(_slots(filters), "slot bigint")
    pieces = slots.groupBy(F.floor(F.col("slot") / PIECE).alias("piece")).agg(F.bitmap_construct_agg(F.col("slot") % PIECE).alias("bits"))
    for piece, bits in pieces.toLocalIterator():
        filters.bits[piece * PIECE // 8:(piece + 1) * PIECE // 8] = np.frombuffer(bits, np.uint8)
    return filters


def _neighbours(codes: np.ndarray, alphabet: np.ndarray, filters: Filters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``codes`` (words of one length) and hashes of words in the vocabulary that they may be one edit from."""
    n, size = codes.shape
    powers, values = _powers(size), _VALUE[codes]
    terms = values * powers
    total = terms.sum(1, dtype=np.uint64)
    if filters.lines[_shard(size - 1)]:
        before = np.cumsum(terms, 1, dtype=np.uint64)
        shorter = _mixed(before - terms + (total[:, None] - before) * _INVERSE)
        single = np.ones(codes.shape, bool)
        single[:, :-1] = codes[:, 1:] != codes[:, :-1]  # of equal characters in a row only the last is deleted
        rows, _ = np.nonzero(single)
        hashes = shorter[single]
        found = filters.hits(hashes, _shard(size - 1))
        yield rows[found], hashes[found]
    step = max(1, PROBES // (n * len(alphabet)))
    for at in range(0, size, step):
        part = slice(at, at + step)
        higher = alphabet > codes[:, part, None]
        changed = total[:, None, None] + (_VALUE[alphabet] - values[:, part, None]) * powers[part, None]
        hashes = _mixed(changed[higher])
        found = filters.hits(hashes, _shard(size))
        if len(found):
            rows = np.flatnonzero(higher)[found] // (higher.shape[1] * higher.shape[2])
            yield rows, hashes[found]


def _finder(filters, alphabet: bytes):
    """Pairs of hashes: a word's, and that of one it may be a single edit from."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = np.frombuffer(alphabet, np.uint8)
        for batch in batches:
            own = batch.column(1).to_numpy()
            for rows, codes in _by_length(batch.column(0)):
                for at in range(0, len(rows), 4096):
                    for hit, hashes in _neighbours(codes[at:at + 4096], letters, filters.value):
                        yield pa.RecordBatch.from_arrays([pa.array(own[rows[at:at + 4096][hit]]), pa.array(hashes.view(np.int64))], ["hash", "other_hash"])
    return find


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for every two words of a stored ``word, n, hash`` that are one edit apart, each pair once."""
    spark = vocabulary.sparkSession
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("c")).distinct().collect()  # at most 90
    filters = spark.sparkContext.broadcast(_built(vocabulary))
    alphabet = "".join(sorted(r.c for r in letters if r.c)).encode("latin-1")
    hits = vocabulary.select("word", "hash").mapInArrow(_finder(filters, alphabet), "hash bigint, other_hash bigint")
    others = vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("hash").alias("other_hash"))
    return hits.join(others, "other_hash").join(vocabulary, "hash").where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n")


def count_words(docs: DataFrame, text_col: str = "text", min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n, hash`` of words with at least ``min_chars`` characters and ``min_count`` occurrences."""
    found = docs.select(F.col(text_col).alias("text")).mapInArrow(_counter(min_chars), "word string, n bigint")
    counted = found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return counted.mapInArrow(_hashes, "word string, n bigint, hash bigint")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_chars: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the texts.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased; see :func:`count_words` for the limits.
    ``n_near`` counts the words one inserted, deleted or replaced character away.  The most frequent of them, of equal ones
    the first in code-point order, is the word's ``form`` if it occurs ``ratio`` times as often (at least twice).
    ``root`` is where the forms lead in the end, the word itself if it has none.  Null and empty texts have no words.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2")
    vocabulary = stored(count_words(docs, text_col, min_chars, min_count), "spelling")
    pairs = near_words(vocabulary)
    ways = F.array(F.struct("word", F.col("n"), F.col("other"), F.col("other_n")),
                   F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = pairs.select(F.inline(ways)).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("below"), "other")).alias("best"))
    frequent = -F.col("best.below") >= ratio * F.col("n")
    near = stored(best.select("word", "n_near", F.when(frequent, F.col("best.other")).alias("form"), F.when(frequent, -F.col("best.below")).alias("form_n")), "spelling")

    roots = near.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    steps = math.log(most, ratio) + 1  # each form is ``ratio`` times as frequent as the one before
    for _ in range(math.ceil(math.log2(steps))):  # every round doubles how far a root looks ahead
        roots = stored(roots, "spelling")
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return vocabulary.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
