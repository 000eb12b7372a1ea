"""Exact token counts under a byte-level tokenizer, for texts of any length.

Such a tokenizer splits a text by a pattern before it merges bytes, and no piece reaches from a visible
character into the white space after it, or from a letter into the punctuation after it.  The split at such a
place is *stable*: it does not depend on anything else in the text.  Texts are cut there into units, and
each distinct unit is encoded once.

A huge document is spread over tasks as chunks that overlap.  Each chunk is encoded by itself, with the
places of its stable splits and the tokens before them.  Where one chunk starts, inside some word, its
first tokens are wrong, but at the first stable split that both chunks have in their overlap they agree for good,
and there they are spliced.  If an overlap has no such split, as in a long run of one letter, the
document is done again with wider ones.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.stored import stored
from sparktally.llm.words import Block, blocks

CHUNK = 1 << 16  # bytes; longer documents are spread over tasks
OVERLAP = 1 << 8
KNOWN_UNITS = 200_000  # that a worker remembers between blocks and tasks
BORDER_SCHEMA = "doc bigint, border bigint, upper boolean, places array<bigint>, counts array<bigint>, total bigint"

LETTERS = np.zeros(256, bool)
LETTERS[[*string.ascii_letters.encode()]] = True
VISIBLE = np.zeros(256, bool)
VISIBLE[0x21:0x7F] = True
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x0A]] = True


@lru_cache(1)
def _model(tokenizer: str) -> tuple:
    """The tokenizer, the marks that a letter's piece never reaches (none if it works in another way), and the units known so far."""
    import os
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    spec = json.loads(tokenizer)
    split, added = spec.get("pre_tokenizer") or {}, spec.get("added_tokens") or []
    stable = (spec.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
              and not any(t["lstrip"] or t["rstrip"] or any(c.isspace() for c in t["content"]) for t in added))
    marks = np.zeros(256, bool)
    marks[[*(c for c in string.punctuation.encode() if not any(chr(c) in t["content"] for t in added))]] = True
    return Tokenizer.from_str(tokenizer), marks if stable else None, {}


def _units(block: Block, marks: np.ndarray | None) -> np.ndarray:
    """Where the units of a block start; a text's start is always one."""
    data = block.data
    splits = np.zeros(len(data) + 1, bool)
    if marks is not None and len(data) > 2:
        latin = np.zeros(len(data), bool)  # last bytes of the letters U+00C0 to U+00FF
        latin[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        letter = LETTERS[data] | latin
        splits[1:-1] = (SPACES[data[1:]] & (VISIBLE[data] | latin)[:-1]) | (marks[data[1:]] & letter[:-1])
    splits[block.offsets] = True
    return np.flatnonzero(splits[:-1])


def _counts(block: Block, starts: np.ndarray, tokenizer: str) -> np.ndarray:
    """The number of tokens of each unit."""
    model, _, known = _model(tokenizer)
    bounds = np.append(starts, len(block.data)).astype(np.int32)
    units = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(block.data)]).dictionary_encode()
    texts = units.dictionary.to_pylist()
    sizes = [known.get(t) for t in texts]
    new = [i for i, n in enumerate(sizes) if n is None]
    for at in range(0, len(new), 10_000):
        part = new[at:at + 10_000]
        for i, found in zip(part, model.encode_batch_fast([texts[i] for i in part], add_special_tokens=False), strict=True):
            sizes[i] = len(found)
            if len(known) < KNOWN_UNITS:
                known[texts[i]] = sizes[i]
    return np.array(sizes, np.int64)[units.indices.to_numpy()]


def _whole(tokenizer: str):
    """Token counts of whole texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), max_bytes=4 << 20):
                starts = _units(block, _model(tokenizer)[1])
                before = np.concatenate([[0], np.cumsum(_counts(block, starts, tokenizer))])
                n = np.diff(before[np.searchsorted(starts, block.offsets)])
                yield pa.RecordBatch.from_arrays([batch.column(0)[block.rows], pa.array(np.diff(block.offsets)), pa.array(n)], ["doc_id", "n_bytes", "n_tokens"])
    return count


def _cut(chunk: int, overlap: int):
    """Cuts documents into overlapping chunks, between characters."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                data, number = text.as_buffer(), 0
                starts = [0]
                while starts[-1] < len(data):
                    starts.append(_character(data, starts[-1] + chunk))
                for number, start in enumerate(starts[:-1]):
                    piece = data[start:_character(data, min(starts[number + 1] + overlap, len(data)))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc.as_py()]), pa.array([number]), pa.array([start]), pa.array([starts[number + 1]]), pa.array([number == len(starts) - 2]),
                         pa.array([bytes(piece).decode()])], ["doc", "number", "start", "stop", "last", "text"])
    return cut


def _character(data: pa.Buffer, at: int) -> int:
    """The start of the character at or after a byte."""
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at += 1
    return min(at, len(data))


def _borders(tokenizer: str, overlap: int):
    """For each end of a chunk, the stable splits in its overlap with the tokens before them in the chunk; and the tokens of a last chunk."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                data = np.frombuffer(row["text"].encode(), np.uint8)
                block = Block(slice(0, 1), data, np.array([0, len(data)]))
                units = _units(block, _model(tokenizer)[1])
                before = np.concatenate([[0], np.cumsum(_counts(block, units, tokenizer))])
                places = units[1:] + row["start"]  # the chunk's own start is no split
                for border, at in ((row["number"], row["start"]), (row["number"] + 1, row["stop"])):
                    if (border == row["number"] and border == 0) or (border > row["number"] and row["last"]):
                        continue
                    near = slice(*np.searchsorted(places, [at, at + overlap]))
                    out.append((row["doc"], border, border > row["number"], places[near], before[1:-1][near], 0))
                if row["last"]:
                    out.append((row["doc"], 0, True, [], [], int(before[-1])))
            columns = zip(*out, strict=True) if out else [()] * 6
            types = [pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc", "border", "upper", "places", "counts", "total"])
    return encode


def _spliced(long: DataFrame, tokenizer: str, chunk: int, overlap: int) -> DataFrame:
    """``doc, n_tokens`` of long documents; null where chunks have no common split in an overlap."""
    chunks = long.mapInArrow(_cut(chunk, overlap), "doc bigint, number bigint, start bigint, stop bigint, last boolean, text string")
    ends = chunks.repartition("doc", "number").mapInArrow(_borders(tokenizer, overlap), BORDER_SCHEMA)
    sides = ends.groupBy("doc", "border").agg(
        F.sum("total").alias("total"), *[F.max(F.when(side, F.col(c))).alias(f"{name}_{c}") for name, side in (("upper", F.col("upper")), ("lower", ~F.col("upper")))
                                         for c in ("places", "counts")])
    place = F.array_min(F.array_intersect("upper_places", "lower_places"))

    def tokens(side: str):
        return F.get(f"{side}_counts", F.array_position(f"{side}_places", place).cast("int") - 1)
    # Up to the splice the tokens of the chunk before count, from there on those of the next one.
    border = F.when(F.col("border") == 0, F.col("total")).otherwise(tokens("upper") - tokens("lower"))
    return sides.select("doc", border.alias("n")).groupBy("doc").agg(F.when(F.count_if(F.col("n").isNull()) == 0, F.sum("n")).alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row, as the ``tokenizers`` library counts them without added tokens.

    ``tokenizer`` is a file of that library, read here and sent to the tasks.  Special tokens written in a text are
    treated as the library does by default.  Null and empty texts have no tokens; repeated rows are counted each.
    A tokenizer that is not byte-level has no stable splits; its texts are encoded whole.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = file.read()
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    counted = rows.where(size <= chunk).mapInArrow(_whole(vocabulary), f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
    long = stored(rows.where(size > chunk).withColumn("doc", F.monotonically_increasing_id()), "tokens")
    left = long
    while not left.isEmpty():
        found = stored(_spliced(left.select("doc", "text"), vocabulary, chunk, overlap), "tokens")
        counted = counted.unionByName(long.join(found.where("n_tokens IS NOT NULL"), "doc").select("doc_id", size.alias("n_bytes"), "n_tokens"))
        left = long.join(found.where("n_tokens IS NULL"), "doc", "left_semi")
        chunk, overlap = chunk * 4, overlap * 16
    return counted
