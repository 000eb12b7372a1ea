"""Test items that leaked into documents: MinHash containment search, then an exact test.

An item of a few dozen words is a tiny part of a long document, so the similarity of the two whole
sets says nothing.  Items are therefore grouped by size, doubling from group to group, and for
each group every document is read as overlapping windows twice as long as its largest item.  An
item inside a document then fills at least a fifth of some window, and one of 64 minhashes of the
two agrees with a probability above 0.999.  Items of at most eight shingles are looked up by the shingles
themselves, which misses none.  A filter of fixed size drops windows whose
minhashes no item has before anything leaves the task.  Whatever meets is checked exactly: the share of the
item's five-word shingles that the whole document contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.membership import may_contain, membership
from sparktally.llm.stored import stored
from sparktally.llm.words import blocks, mixed, shingle_sets, shingles

MINHASHES = 64
SMALLEST = 8  # shingles of the largest item in the first size group, whose keys are shingles instead of minhashes
GROUPS = 12  # the last one holds all items beyond 8,192 shingles
_random = np.random.default_rng(1)
_FACTORS = _random.integers(0, 2**64, MINHASHES, dtype=np.uint64) | np.uint64(1)


def leaked_items(docs: DataFrame, items: DataFrame, containment: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id, item_id, containment`` for each document that holds at least that share of an item's shingles.

    Items without words match nothing, and items under five words only documents of the same
    words.  Repeated documents or items give one row for each pair of ids; rows without an id are left out.
    """
    doc_kind, item_kind = (frame.schema[c].dataType.simpleString() for frame, c in ((docs, id_col), (items, item_col)))
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = items.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))

    item_keys = stored(items.mapInArrow(_item_keys, f"item_id {item_kind}, key bigint").distinct(), "leaks")
    item_shingles = stored(items.mapInArrow(_item_shingles, f"item_id {item_kind}, shingle bigint").distinct(), "leaks")
    groups = sorted(r[0] for r in item_keys.select(F.col("key").bitwiseAND(15)).distinct().collect())
    found = docs.mapInArrow(_document_keys(membership(item_keys, "key"), membership(item_shingles, "shingle"), groups),
                            f"doc_id {doc_kind}, keys array<bigint>, shared array<bigint>")
    found = stored(found, "leaks")

    pairs = found.select("doc_id", F.explode("keys").alias("key")).join(item_keys, "key").select("doc_id", "item_id").distinct()
    shared = (found.select("doc_id", F.explode("shared").alias("shingle")).join(item_shingles, "shingle")
              .groupBy("doc_id", "item_id").agg(F.count_distinct("shingle").alias("shared")))
    sizes = item_shingles.groupBy("item_id").agg(F.count("*").alias("size"))
    share = F.col("shared") / F.col("size")
    return (pairs.join(shared, ["doc_id", "item_id"]).join(sizes, "item_id").where(share >= containment - 1e-9)
            .select("doc_id", "item_id", share.alias("containment")))


def without_leaks(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no test item."""
    return docs.join(leaked_items(docs, items, containment).select("doc_id").distinct(), "doc_id", "leftanti").select(docs.columns)


def _key(least: np.ndarray, which: int, group: int | np.ndarray) -> np.ndarray:
    """A minhash as a key: its size group in the four lowest bits, so groups never meet."""
    return (mixed(least + np.uint64(which)) & ~np.uint64(15)) | np.asarray(group, np.uint64)


def _group(size: int) -> int:
    return min(GROUPS - 1, max(0, int(np.ceil(np.log2(max(size, 1) / SMALLEST)))))


def _item_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            hashes, bounds = shingle_sets(block)
            some = np.flatnonzero(np.diff(bounds))
            if len(some):
                sizes = np.diff(bounds)[some]
                groups = np.array([_group(n) for n in sizes])
                keys = [_key(np.minimum.reduceat(mixed(hashes) * f, bounds[:-1][some]), i, groups)[groups > 0] for i, f in enumerate(_FACTORS)]
                small = np.repeat(groups == 0, sizes)
                owner = np.concatenate([np.tile(some[groups > 0], MINHASHES), np.repeat(some, sizes)[small]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.rows].take(pa.array(owner)), pa.array(np.concatenate([*keys, _key(hashes[small], 0, 0)]).view(np.int64))],
                    ["item_id", "key"])


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            hashes, bounds = shingle_sets(block)
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            yield pa.RecordBatch.from_arrays([batch.column(0)[block.rows].take(pa.array(owner)), pa.array(hashes.view(np.int64))],
                                             ["item_id", "shingle"])


def _document_keys(item_keys: np.ndarray, item_shingles: np.ndarray, groups: list[int]):
    """For each document: the keys of its shingles and windows that some item may have, and its shingles that some item may have.

    Windows start at multiples of a group's item size and are twice as long, so a window's minimum
    is the smaller one of two neighbouring blocks.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                hashes, bounds = shingles(block)
                rows, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
                spread = mixed(hashes)
                if 0 in groups:
                    key = _key(hashes, 0, 0)
                    hit = np.flatnonzero(may_contain(item_keys, key))
                    rows.append(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[hit])
                    keys.append(key[hit])
                for group in filter(None, groups) if len(hashes) else []:
                    step = SMALLEST << group
                    per_text = -(-np.diff(bounds) // step)
                    owner = np.repeat(np.arange(len(per_text)), per_text)
                    starts = np.repeat(bounds[:-1], per_text) + step * (np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text))
                    joined = np.append(owner[1:] == owner[:-1], False)
                    for i, factor in enumerate(_FACTORS):
                        least = np.minimum.reduceat(spread * factor, starts)
                        least = np.where(joined, np.minimum(least, np.append(least[1:], np.uint64(0))), least)
                        key = _key(least, i, group)
                        hit = np.flatnonzero(may_contain(item_keys, key))
                        rows.append(owner[hit])
                        keys.append(key[hit])
                rows, keys = np.concatenate(rows), np.concatenate(keys)
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                hit = may_contain(item_shingles, hashes)
                some = np.unique(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.rows].take(pa.array(some)), _grouped(rows, keys, some), _grouped(owner[hit], hashes[hit], some)],
                    ["doc_id", "keys", "shared"])

    return scan


def _grouped(rows: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> pa.Array:
    """The distinct values of each wanted row."""
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    new &= np.isin(rows, wanted)
    rows, values = rows[new], values[new]
    offsets = np.append(np.searchsorted(rows, wanted), len(rows)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))
