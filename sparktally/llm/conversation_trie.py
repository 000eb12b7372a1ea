"""The trie of conversations: which beginnings they share, and what that saves.

A node is a distinct sequence of first turns.  The tree is cut the way of van Emde Boas: paths are cut into
blocks of ``LEAF`` turns, and the blocks of a path are paired again and again, which halves its depth each
time.  The upper half is built first, by recursion, and names the prefixes at its cuts; the lower parts
then hang below these names, all of them at once.  Totals go the other way: each part adds up its own
nodes, and what lies below a cut is grafted onto the part above.  So the number of steps grows with the
logarithm of the longest conversation, and no conversation or node has to fit one task.

The name of a prefix is 128 bits, the exclusive or of hashes of its turns with their places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.llm.stored import stored
from sparktally.operators.ranges import PIECE, before_piece, in_pieces, within
from sparktally.session import run_dir

LEAF = 64  # turns of a path that one window handles
NODE = ["depth", "name_a", "name_b"]
IDS_EACH = 10_000  # conversation ids joined to one text


def _beyond(blocks: DataFrame, fold: Callable[[Column], Column], join: Callable[[Column, Column], Column], later: bool) -> DataFrame:
    """``conv, block, a, b`` with the fold of both values over all earlier (or later) blocks of the same path.

    Pairs of blocks are paths of half the depth.  Once those are solved, one block of each pair
    only lacks the other.
    """
    if not blocks.agg(F.max("block")).first()[0]:
        return blocks.select("conv", "block", F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))
    second = F.col("block") % 2 == 1
    pair = F.floor(F.col("block") / 2).alias("pair")
    other = ~second if not later else second
    pairs = stored(blocks.groupBy("conv", pair).agg(
        fold("a").alias("a"), fold("b").alias("b"), *[F.coalesce(fold(F.when(other, F.col(c))), F.lit(0)).alias(f"other_{c}") for c in "ab"]), "trie")
    upper = _beyond(pairs.select("conv", F.col("pair").alias("block"), "a", "b"), fold, join, later)
    around = upper.select("conv", F.col("block").alias("pair"), "a", "b").join(pairs.drop("a", "b"), ["conv", "pair"])
    return blocks.select("conv", "block", pair).join(around, ["conv", "pair"]).select(
        "conv", "block", *[F.when(other, F.col(c)).otherwise(join(F.col(c), F.col(f"other_{c}"))).alias(c) for c in "ab"])


def _steps(turns: DataFrame, conversations: DataFrame | None, columns: tuple[str, str, str, str]) -> DataFrame:
    """``conv, depth, hash_a, hash_b, bytes`` of every turn, and of each conversation's start at depth 0."""
    conv, turn, role, text = (F.col(c) for c in columns)
    said = [F.coalesce(role.cast("string"), F.lit("")), F.coalesce(text, F.lit(""))]
    rows = turns.where(conv.isNotNull()).select(conv.alias("conv"), turn.alias("turn"), F.xxhash64(F.lit(1), *said).alias("a"),
                                                F.xxhash64(F.lit(2), *said).alias("b"), F.octet_length(said[1]).cast("bigint").alias("bytes"))
    group, order = ["conv"], ["turn", "a", "b"]
    pieces = in_pieces(rows, group, order, f"{run_dir(turns.sparkSession, 'trie')}/turns", repeats=True)
    before = F.broadcast(before_piece(pieces, group, F.count(F.lit(1)), F.sum))
    depth = (F.row_number().over(within(group, order)) + F.coalesce("before", F.lit(0))).alias("depth")
    steps = pieces.join(before, [PIECE, *group], "left").select("conv", depth, "a", "b", "bytes")
    starts = pieces.select("conv")
    if conversations is not None:
        starts = starts.unionByName(conversations.where(conv.isNotNull()).select(conv.alias("conv")))
    nothing = F.lit(0).cast("bigint")
    return steps.select("conv", "depth", *[F.xxhash64("depth", c).alias(f"hash_{c}") for c in "ab"], "bytes").unionByName(
        starts.distinct().select("conv", *[nothing.alias(c) for c in ("depth", "hash_a", "hash_b", "bytes")]))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends (``conv_id`` and the columns of ``NODE``).

    A node has ``conv_id``, its smallest conversation; ``depth``; ``parent_conv_id``, null for the root;
    ``n_convs``, ``n_children`` and ``n_leaves``, the childless nodes in its subtree, itself included; and
    ``saved_bytes``, the text that its subtree stores once instead of once for each conversation.  Depth and
    ``conv_id`` identify a node, as do the columns of ``NODE``.

    Turns are ordered by ``turn_col``, null first, equal ones by a hash of what was said; repeated rows are turns
    like any other.  Null roles and texts are empty.  Rows without a conversation are left out.  ``conversations``
    may name more conversations, which have no turns and end at the root.  No rows give no nodes.
    """
    kind = turns.schema[id_col].dataType.simpleString()
    block = F.floor(F.col("depth") / LEAF).alias("block")
    steps = stored(_steps(turns, conversations, (id_col, turn_col, role_col, text_col)).select("*", block), "trie")
    in_block = Window.partitionBy("conv", "block").orderBy("depth")
    blocks = stored(steps.groupBy("conv", "block").agg(F.bit_xor("hash_a").alias("a"), F.bit_xor("hash_b").alias("b")), "trie")
    above = _beyond(blocks, F.bit_xor, lambda x, y: x.bitwiseXOR(y), later=False)
    so_far = in_block.rowsBetween(Window.unboundedPreceding, 0)
    paths = stored(steps.join(above, ["conv", "block"]).select(
        "conv", "block", "depth", "bytes", "hash_a", "hash_b", *[F.bit_xor(f"hash_{c}").over(so_far).bitwiseXOR(F.col(c)).alias(f"name_{c}") for c in "ab"]), "trie")

    # Without its last turn a prefix has the name of its parent.
    parent = [(F.col("depth") - 1).alias("parent_depth"), *[F.col(f"name_{c}").bitwiseXOR(F.col(f"hash_{c}")).alias(f"parent_{c}") for c in "ab"]]
    nodes = stored(paths.select("*", *parent).groupBy(*NODE).agg(
        F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.max(c).alias(c) for c in ("bytes", "parent_depth", "parent_a", "parent_b")]), "trie")
    children = nodes.where("depth > 0").groupBy(*[F.col(p).alias(n) for p, n in zip(("parent_depth", "parent_a", "parent_b"), NODE, strict=True)]).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").fillna(0, "n_children"), "trie")

    # Each node's own share lies on the path of its smallest conversation, and so do all nodes above it.
    shares = nodes.select(F.col("conv_id").alias("conv"), "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("a"), (F.col("n_children") == 0).cast("bigint").alias("b"))
    shares = stored(paths.select("conv", "block", *NODE).join(shares, ["conv", "depth"], "left").fillna(0, ["a", "b"]), "trie")
    sums = stored(shares.groupBy("conv", "block").agg(F.sum("a").alias("a"), F.sum("b").alias("b")), "trie")
    below = _beyond(sums, F.sum, lambda x, y: x + y, later=True).withColumnsRenamed({"a": "below_a", "b": "below_b"})
    from_here = in_block.rowsBetween(0, Window.unboundedFollowing)
    grafted = shares.join(below, ["conv", "block"]).select(*NODE, *[(F.sum(c).over(from_here) + F.col(f"below_{c}")).alias(c) for c in "ab"])
    totals = grafted.groupBy(*NODE).agg(F.sum("a").alias("saved_bytes"), F.sum("b").alias("n_leaves"))

    parents = nodes.select(F.col("depth").alias("parent_depth"), F.col("name_a").alias("parent_a"), F.col("name_b").alias("parent_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    trie = nodes.join(parents, ["parent_depth", "parent_a", "parent_b"], "left").join(totals, NODE).select(
        F.col("conv_id").cast(kind).alias("conv_id"), *NODE, F.col("parent_conv_id").cast(kind).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_bytes")
    last = paths.groupBy("conv").agg(F.max("depth").alias("depth"))
    return trie, paths.join(last, ["conv", "depth"], "left_semi").select(F.col("conv").alias("conv_id"), *NODE)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each node in a sorted range, as texts of up to ``IDS_EACH``."""
    for batch in batches:
        out = []
        for node, rows in groupby(batch.to_pylist(), key=lambda r: tuple(r[c] for c in NODE)):
            ids = [r["conv_id"] for r in rows]
            out += [(*node, ids[at], ",".join(map(str, ids[at:at + IDS_EACH]))) for at in range(0, len(ids), IDS_EACH)]
        columns = zip(*out, strict=True) if out else [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.string()], strict=True)], [*NODE, "first", "ids"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each node, fed text by text."""
    def emit() -> pa.RecordBatch:
        columns = zip(*done, strict=True) if done else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True)], [*NODE, "ends_sha256"])

    node, digest, done = None, None, []
    for batch in batches:
        for row in batch.to_pylist():
            key = tuple(row[c] for c in NODE)
            if key == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(row["ids"].encode())
        yield emit()
        done = []
    if node:
        done.append((*node, digest.hexdigest()))
        yield emit()


def end_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` for each node at which conversations end: the hash of their ids in ascending order, joined by commas.

    A hash is sequential, so a node's ids meet in one task, but as a stream of long texts that tasks joined before.
    """
    order = [*NODE, "conv_id"]
    texts = ends.select(*NODE, F.col("conv_id").cast("bigint").alias("conv_id")).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _joined_ids, "depth bigint, name_a bigint, name_b bigint, first bigint, ids string")
    return texts.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(
        _hashed_ids, "depth bigint, name_a bigint, name_b bigint, ends_sha256 string")
