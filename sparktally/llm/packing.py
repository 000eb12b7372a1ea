"""Packing documents into training sequences with a steady mixture of sources.

Each source is a queue of documents, cut into packets of at most 256 tokens.  In every round a
source's credit grows by its share of one sequence, and it hands out packets while its credit covers
them; what is left or missing carries over (deficit round-robin).  Because credit grows steadily,
the round of a packet follows from the tokens before it in its queue, so no sequential pass is
needed: running sums place all packets at once, across any number of partitions, and the stream
of rounds is cut into full sequences.  Only the tail of the whole stream is shorter than a
sequence, and it is cut at powers of two.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.llm.stored import stored
from sparktally.llm.words import blocks

PACKET = 256
QUEUE_ROWS = 50_000  # documents of a source that one task numbers
STRETCHES = 4_000  # pieces of the stream whose lengths are summed in one task
END = 1  # closes every document
KNOWN_WORDS = 200_000  # that a worker remembers between blocks and tasks
# Words whose normal form is just their lower-case form, and the normaliser of which that holds.
PLAIN = re.compile("[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]*")
NORMALISER = ["NFC", "Replace", "Lowercase"]
# A split pattern under which marks after a letter never share a token with it, and such places.  Marks of special tokens are left out.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LETTER_MARK = "([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff])([!\"#$%&()*+,./:;=?@^_~-])"


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source") -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``: where each piece of each document goes.

    ``tokenizer`` is a file of the ``tokenizers`` library whose tokens never span white space; it is
    read here and sent to the tasks.
    Every token lies in one piece, and sequences hold ``window`` tokens each (a power of two).
    Null and empty texts are one end token, a null source is a queue like any other, repeated rows
    are packed each time, and no rows give no sequences.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = file.read()
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                       F.col(text_col).alias("text"))
    tokens = rows.mapInArrow(_tokenizer(vocabulary), f"doc_id {kind}, source string, n bigint, ids binary")
    tokens = stored(tokens.withColumn("row", F.monotonically_increasing_id()), "packing")
    n_rows, total = tokens.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    parts = math.ceil(n_rows / QUEUE_ROWS) or 1
    queue = tokens.select("row", "source", "n", F.pmod(F.xxhash64("row"), F.lit(parts)).alias("part"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = queue.groupBy("source", "part").agg(F.sum("n").alias("own")).select(
        "source", "part", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"),
        F.sum("own").over(Window.partitionBy("source")).alias("source_tokens"))
    inside = Window.partitionBy("source", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    queue = (queue.withColumn("begin", F.sum("n").over(inside) - F.col("n")).join(sums, ["source", "part"])
             .withColumn("begin", F.col("begin") + F.col("before")))
    packets = queue.select("row", "source", "begin", "source_tokens", "n",
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1, F.lit(PACKET).cast("bigint"))).alias("start"))
    size = F.least(F.lit(PACKET), F.col("n") - F.col("start"))
    credit = F.col("source_tokens") * (window / max(total, 1))  # tokens that the source may send in each round
    packets = packets.select("row", "source", "start", size.alias("length"), (F.col("begin") + F.col("start")).alias("queued"),
                             F.ceil((F.col("begin") + F.col("start") + size) / credit).alias("round"))

    rounds_each = max(64, math.ceil(total / window / STRETCHES))
    packets = stored(packets.withColumn("stretch", F.floor(F.col("round") / rounds_each)), "packing")
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)  # at most STRETCHES rows and two
    stretches = packets.groupBy("stretch").agg(F.sum("length").alias("own")).select(
        "stretch", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("before"))
    served = Window.partitionBy("stretch").orderBy("round", "source", "queued").rowsBetween(Window.unboundedPreceding, 0)
    placed = packets.join(F.broadcast(stretches), "stretch").withColumn(
        "at", F.col("before") + F.sum("length").over(served) - F.col("length"))
    pieces = _cut(placed, total, window)
    per_row = pieces.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "sequence_id", "offset"))).alias("pieces"))
    return tokens.select("row", "doc_id", "n", "ids").join(per_row, "row").select("doc_id", "n", "ids", "pieces").mapInArrow(
        _checksums, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint")


def _cut(placed: DataFrame, total: int, window: int) -> DataFrame:
    """Cuts packets where a sequence ends; ``at`` is a packet's place in the stream."""
    full = total // window
    tail, at = [], full * window
    for bit in reversed(range(window.bit_length())):
        if (total % window) >> bit & 1:
            tail.append(at)
            at += 1 << bit
    tail_starts = F.lit(tail).cast("array<bigint>")
    following = F.least((F.floor(F.col("at") / window) + 1) * window, F.lit(full * window))
    end = F.col("at") + F.col("length")
    cuts = F.filter(F.array_distinct(F.concat(F.array(following), tail_starts)), lambda c: (c > F.col("at")) & (c < end))
    parts = placed.withColumn("cuts", cuts).select(
        "row", "start", "at", F.explode(F.arrays_zip(F.concat(F.array("at"), "cuts").alias("a"), F.concat("cuts", F.array(end)).alias("b"))).alias("p"))
    in_tail = F.size(F.filter(tail_starts, lambda s: s <= F.col("p.a")))
    body = F.col("p.a") < full * window
    return parts.select(
        "row", (F.col("start") + F.col("p.a") - F.col("at")).alias("start"), (F.col("p.b") - F.col("p.a")).alias("length"),
        F.when(body, F.floor(F.col("p.a") / window)).otherwise(F.lit(full - 1) + in_tail).cast("bigint").alias("sequence_id"),
        F.when(body, F.col("p.a") % window).otherwise(F.col("p.a") - F.get(tail_starts, in_tail - 1)).alias("offset"))


@lru_cache(1)
def _models(vocabulary: str) -> tuple:
    """The tokenizer, the same without its normaliser if lower-casing can replace that, if marks split off, and the words known so far."""
    import os
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    spec = json.loads(vocabulary)
    steps = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
    splits = [s["pattern"].get("Regex") for s in (spec.get("pre_tokenizer") or {}).get("pretokenizers", []) if s["type"] == "Split"]
    plain = Tokenizer.from_str(json.dumps(spec | {"normalizer": None})) if steps == NORMALISER else None
    return Tokenizer.from_str(vocabulary), plain, plain is not None and splits == [SPLIT], {}


def _word_ids(words: list[str], vocabulary: str) -> list[bytes]:
    """The token ids of each word as 32-bit integers."""
    full, plain, _, known = _models(vocabulary)
    out = [known.get(w) for w in words]
    new = [i for i, ids in enumerate(out) if ids is None]
    simple = [i for i in new if plain and "<|" not in words[i] and PLAIN.fullmatch(words[i])]  # lower case would turn "<|END|>" into a special token
    other = sorted({*new} - {*simple})
    for model, places, texts in ((plain, simple, [words[i].lower() for i in simple]), (full, other, [words[i] for i in other])):
        for i, found in zip(places, model.encode_batch_fast(texts, add_special_tokens=False) if places else (), strict=True):
            out[i] = array("I", found.ids).tobytes()
            if len(known) < KNOWN_WORDS:
                known[words[i]] = out[i]
    return out


def _tokenizer(vocabulary: str):
    """Token ids of whole texts, each closed by the end token.

    No token spans white space, so each distinct word of a block is encoded once, and without the marks
    that follow it where the tokenizer parts them.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(2), "")
            for block in blocks(texts, max_bytes=4 << 20):
                own = texts[block.rows]
                if _models(vocabulary)[2]:
                    own = pc.replace_substring_regex(own, LETTER_MARK, r"\1 \2")
                lists = pc.ascii_split_whitespace(own)
                words = pc.list_flatten(lists).dictionary_encode()
                found = _word_ids(words.dictionary.to_pylist(), vocabulary)
                found.append(array("I", [END]).tobytes())
                ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
                order = np.insert(words.indices.to_numpy(), ends, len(found) - 1)
                _, offsets, stream = pa.array(found, pa.binary()).take(pa.array(order)).buffers()
                bounds = np.frombuffer(offsets, np.int32)[np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.rows], batch.column(1)[block.rows], pa.array(np.diff(bounds) // 4, pa.int64()),
                     pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(bounds), stream])],
                    ["doc_id", "source", "n", "ids"])

    return encode


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each piece with the CRC of its ids; pieces that continue each other in a sequence are one."""
    for batch in batches:
        out, rows = [], []
        for row, (n, ids, pieces) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3).to_pylist(), strict=True)):
            joined = []
            for p in pieces:
                start, length, sequence, offset = p["start"], p["length"], p["sequence_id"], p["offset"]
                if joined and joined[-1][2] == sequence and joined[-1][3] + joined[-1][1] == offset:
                    joined[-1][1] += length
                else:
                    joined.append([start, length, sequence, offset])
            data = memoryview(ids.as_buffer())
            out += [(s, m, zlib.crc32(data[4 * s:4 * (s + m)]), n, q, o) for s, m, q, o in joined]
            rows += [row] * len(joined)
        columns = zip(*out, strict=True) if out else [()] * 6
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
