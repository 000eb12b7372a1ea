"""Words, shingles and their hashes, computed for many texts at a time.

Texts come from Arrow batches as UTF-8 bytes.  A word is a maximal run of bytes other than
space, TAB, LF, VT, FF and CR, with A-Z lower-cased; a shingle is five consecutive words.
Hashes replace strings throughout: 64 bits for words, 52 bits for shingles, so two different
shingles of a pair of 10,000-word documents meet with a probability near one in 10^8.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 4096  # a text's place in its block fits the 12 bits above a shingle's hash
SHINGLE_BITS = 52

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_random = np.random.default_rng(20)
_BYTE_VALUE = _random.integers(0, 2**64, 256, dtype=np.uint64)[LOWER]
_PLACE_VALUE = _random.integers(0, 2**64, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below ``n``; kept for the next block."""
    if len(_powers[base]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Some texts of a batch: rows ``rows`` with their bytes; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES, max_texts: int = BLOCK_TEXTS) -> Iterator[Block]:
    """Splits a column of texts into blocks of bounded size (one longer text is a block of its own); null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1
        end = min(max(end, at + 1), at + max_texts, len(texts))
        own = offsets[at:end + 1]
        yield Block(slice(at, end), data[own[0]:own[-1]], own - own[0])
        at = end


def word_spans(block: Block, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in the block's bytes, and ``first``: text i has words ``first[i]:first[i + 1]``."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = ~separators[block.data]
    edges = np.zeros(len(block.data) + 1, bool)
    edges[block.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edges))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edges))
    return starts, ends, np.searchsorted(starts, block.offsets)


def word_hashes(block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each lower-cased word, the same in every text and block."""
    sums = np.zeros(len(block.data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[block.data] * _power(_BASE, len(block.data) or 1)[:len(block.data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(block.data) + 1)[starts])


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """52-bit hashes of all shingles in text order, and their bounds per text.

    A text of one to four words is one shingle, the whole sequence; one without words has none.
    """
    starts, ends, first = word_spans(block)
    words = word_hashes(block, starts, ends)
    counts = np.diff(first)
    n = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    begin = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], n)
    length = np.repeat(np.minimum(counts, SHINGLE_WORDS), n)
    out = length.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    for place in range(SHINGLE_WORDS):
        out += np.where(place < length, padded[begin + place] * _PLACE_VALUE[place], np.uint64(0))
    return mixed(out) >> np.uint64(64 - SHINGLE_BITS), bounds


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, sorted, and their bounds per text."""
    hashes, bounds = shingles(block)
    texts = len(bounds) - 1
    owner = np.repeat(np.arange(texts, dtype=np.uint64), np.diff(bounds))
    tagged = np.sort((owner << np.uint64(SHINGLE_BITS)) | hashes)
    tagged = tagged[np.concatenate([[True], tagged[1:] != tagged[:-1]])] if len(tagged) else tagged
    bounds = np.searchsorted(tagged, np.arange(texts, dtype=np.uint64) << np.uint64(SHINGLE_BITS))
    return tagged & np.uint64((1 << SHINGLE_BITS) - 1), np.append(bounds, len(tagged))
