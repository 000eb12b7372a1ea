"""Fixed-size fingerprints of whole texts that stay close when a text is edited.

Every triplet of neighbouring bytes, and two kinds with a gap, is hashed to one of 256 buckets.
A bucket's digit says in which quartile of all buckets its count lies, so the digest depends on
which triplets are frequent and not on how long the text is; the length is kept apart, on a
logarithmic scale.  Two digests differ by the distance between their digits plus a bounded
penalty for length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.splitters import range_of

BUCKETS = 256
SEGMENT = 1 << 20  # bytes hashed at a time
GAPS = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
_FACTORS = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))
LENGTH_WEIGHT = 0.15  # the most that a difference in length takes off the likeness


def digest(data: bytes) -> str:
    """The fingerprint: two hexadecimal digits for the length, then 128 that hold two buckets each."""
    counts = np.zeros(BUCKETS, np.int64)
    whole = np.frombuffer(data, np.uint8)
    for at in range(0, len(whole), SEGMENT):
        part = whole[at:at + SEGMENT + 3].astype(np.uint32)
        for kind, gaps in enumerate(GAPS):
            n = min(len(part) - gaps[-1], SEGMENT)
            if n > 0:
                mixed = sum((part[g:g + n] * f for g, f in zip(gaps, _FACTORS, strict=True)), np.uint32(kind * 0x9E3779B9 % 2**32))
                counts += np.bincount((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(24), minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    digits = (counts[:, None] > quartiles).sum(axis=1).astype(np.uint8)
    packed = digits[0::4] << 6 | digits[1::4] << 4 | digits[2::4] << 2 | digits[3::4]
    return f"{_length_class(len(data)):02x}{packed.tobytes().hex()}"


def _length_class(n: int) -> int:
    """Eight steps for each doubling of the length; 0 for an empty text."""
    return min(255, round(8 * np.log2(n)) + 1) if n else 0


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, near 0 for unrelated texts."""
    if a == b:
        return 1.0
    x, y = (_digits(d) for d in (a, b))
    shares = [np.bincount(d, minlength=4) / BUCKETS for d in (x, y)]
    by_chance = sum(shares[0][i] * shares[1][j] * abs(i - j) for i in range(4) for j in range(4))
    apart = np.abs(x.astype(np.int8) - y.astype(np.int8)).mean() / by_chance if by_chance else 0.0
    length = min(1.0, abs(int(a[:2], 16) - int(b[:2], 16)) / 32)
    return float(max(0.0, 1 - apart - LENGTH_WEIGHT * length))


def _digits(fingerprint: str) -> np.ndarray:
    packed = np.frombuffer(bytes.fromhex(fingerprint[2:]), np.uint8)
    return np.stack([packed >> s & 3 for s in (6, 4, 2, 0)], axis=1).ravel()


def digests_with_neighbours(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts, of an edited version of each, and their likeness.

    The edited version replaces the second half of a text by the beginning of the next document,
    in descending order of ids (the first one follows the last), so it tells how well a fingerprint
    survives heavy edits.  Columns: ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.  A null text is empty, rows without an id come last, rows with equal ids
    are ordered by text, and a single row is its own neighbour.

    Ranges of ids become partitions, and the first row of each also goes to the range before it:
    texts are shuffled once and every partition knows what follows its last row.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 20 * parts)).first()[0]
    bounds = sorted(set(cuts or []))[:parts - 1]
    part = range_of(F.col("doc_id"), bounds)
    heads = dict(rows.groupBy(part.alias("part")).agg(F.max("doc_id")).collect())  # one row a range
    order = sorted(heads)
    before = {p: order[(i + 1) % len(order)] for i, p in enumerate(order)}  # ids descend, so the higher range comes first
    head = F.get(F.lit([heads.get(p) for p in range(parts)]).cast("array<bigint>"), F.col("part"))
    target = F.get(F.lit([before.get(p, 0) for p in range(parts)]).cast("array<int>"), F.col("part"))
    own, copy = F.struct(F.col("part").alias("to"), F.lit(True).alias("own")), F.struct(target.alias("to"), F.lit(False).alias("own"))
    placed = (rows.withColumn("part", part)
              .select("doc_id", "text", F.explode(F.when(F.col("doc_id").eqNullSafe(head), F.array(own, copy)).otherwise(F.array(own))).alias("at"))
              .select("doc_id", "text", "at.own", F.col("at.to").alias("to"))
              .repartitionById(parts, F.col("to"))
              .sortWithinPartitions(F.desc("own"), F.desc_nulls_last("doc_id"), "text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return placed.select("doc_id", "text", "own").mapInArrow(
        _compare, f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each row with the one after it; the last row is a copy of the next range's first."""
    last = None
    for batch in batches:
        out = []
        for key, text, own in zip(*batch.columns, strict=True):
            text = text.as_py()
            mark = digest(text.encode())
            if last and last[3]:
                cut = len(last[1]) // 2
                edited = (last[1][:len(last[1]) - cut] + text[:cut]).encode()
                edited_mark = digest(edited)
                out.append((last[0], len(last[1]), hashlib.sha256(edited).hexdigest(), last[2], edited_mark,
                            likeness(last[2], edited_mark), likeness(last[2], mark)))
            last = key, text, mark, own.as_py()
        keys, *values = zip(*out, strict=True) if out else [()] * 7
        types = [pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k.as_py() for k in keys], batch.schema.field(0).type), *map(pa.array, values, types)],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
