"""Near-duplicate documents by MinHash with tensored banding, confirmed on whole shingle sets.

Documents are linked when the Jaccard similarity of their sets of five-word shingles reaches a
threshold.  Plain banding needs fresh minhashes for every table.  Here two small collections of
half keys (two minhashes each) are kept, and a table's key combines one half of each collection:
8 + 8 halves from 32 minhashes give 64 tables of four minhashes.  A pair at similarity 0.85 shares
a key with a probability above 0.9999, one at 0.8 above 0.999.

1. Documents with equal shingle sets become one set, however many there are.
2. Half keys that only one set has are dropped, so only likely copies build table keys.
3. Each table's sets are first compared with one of them, not with each other.  It is the set whose
   tables are the fullest: the original at the centre of a group of edited copies.  One comparison
   per set links nearly all of a large group.
4. Where a table still holds unlinked components, every set outside its largest component is
   compared with all others of the table, each pair in the first table that it shares.  A sketch
   of the difference between two sets discards the unlike ones.  A large table is cut into blocks,
   and each pair of blocks is compared at once with array operations, wherever Spark puts it.
   After that every pair that shares a key is linked, compared or discarded.
5. All links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.llm.components import connected_components
from sparktally.llm.membership import may_contain, membership
from sparktally.llm.stored import stored
from sparktally.llm.words import blocks, mixed, shingle_sets

HALVES = 8  # half keys in each of the two collections
HALF_SIZE = 2  # minhashes in a half key
LEVELS = 8  # of the difference sketch: level i covers one shingle in 4^i
LEVEL_BITS = 512
LEVEL_SIZE = 1200  # shingles of both sets together that level 0 serves; 4^i times as many at level i
BLOCK = 500  # sets of a table that are compared with as many others at once
PAIRS = 200_000  # compared in one array operation
DEVIATIONS = 4  # a pair is discarded only when its sketched difference exceeds the allowed one by so many
_random = np.random.default_rng(3)
_FACTORS = _random.integers(0, 2**64, 2 * HALVES * HALF_SIZE, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _random.integers(0, 2**64, 2 * HALVES * HALF_SIZE, dtype=np.uint64)

SIGNATURE = "doc_id {id}, n_shingles bigint, set_id bigint, halves array<bigint>"


def near_duplicates(docs: DataFrame, threshold: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own included, and ``kept``
    marks the row that has it.  Texts that are null or hold no words have no shingles and link
    with nothing; texts of one to four words link with equal word sequences.  Repeated rows are
    copies of each other.  A row without an id takes part; it is kept only if no row of its group has one.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    signed = stored(rows.mapInArrow(_signatures, SIGNATURE.format(id=kind)), "near_duplicates")
    sets = signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("halves").alias("halves"))
    sets = stored(sets, "near_duplicates")
    members = stored(_table_members(sets), "near_duplicates")
    shingles = stored(_full_sets(rows, members, sets), "near_duplicates")
    sketch = shingles.select("set_id", "n_shingles", "odd", "halves")

    first = members.where("set_id != pivot").select(F.col("set_id").alias("a"), F.col("pivot").alias("b")).distinct()
    first = first.join(_side(sketch, "a"), "a").join(_side(sketch, "b"), "b").where(_alike(threshold)).select("a", "b")
    links = stored(_confirmed(first, shingles, threshold), "near_duplicates")
    groups = connected_components(links)
    rest = _across_components(_placed(members, groups), sketch, threshold)
    more = stored(_confirmed(rest, shingles, threshold), "near_duplicates")
    merged = connected_components(more, "a_component", "b_component").toDF("component", "whole")

    placed = (_placed(sets, groups).join(merged, "component", "left")
              .select("set_id", "first_id", F.coalesce("whole", "component").alias("component")))
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = placed.join(lowest, "component").select("set_id", "component_id")
    out = signed.select("doc_id", "n_shingles", "set_id").join(placed, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size and identity and half keys of each text."""
    for batch in batches:
        for block in blocks(batch.column(1)):
            hashes, bounds = shingle_sets(block)
            sizes, some = np.diff(bounds), np.flatnonzero(np.diff(bounds))
            starts = bounds[:-1][some]
            ids = set_ids(hashes, bounds)
            halves = np.zeros((len(sizes), 2 * HALVES), np.uint64)
            if len(some):
                spread = mixed(hashes)
                for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
                    least = np.minimum.reduceat(spread * factor + shift, starts)
                    halves[some, i // HALF_SIZE] = mixed(halves[some, i // HALF_SIZE] ^ least) + np.uint64(i)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[block.rows], pa.array(sizes), pa.array(ids.view(np.int64)), _lists(halves.view(np.int64))],
                ["doc_id", "n_shingles", "set_id", "halves"])


def _lists(matrix: np.ndarray) -> pa.Array:
    width = matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * width), pa.array(matrix.ravel()))


def set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit identity for each set of shingles; 0 for the empty one."""
    sizes = np.diff(bounds)
    out = np.zeros(len(sizes), np.uint64)
    some = np.flatnonzero(sizes)
    if len(some):
        out[some] = mixed(np.add.reduceat(mixed(hashes), bounds[:-1][some]) ^ sizes[some].astype(np.uint64))
    return out


def _table_members(sets: DataFrame) -> DataFrame:
    """``key, place, set_id, pivot`` for every table key that several sets have; the pivot is one of them."""
    halves = sets.select("set_id", F.posexplode("halves").alias("place", "half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    left = F.col("place") < HALVES
    half = F.struct("place", "half")
    sides = (halves.join(shared, "half", "leftsemi").groupBy("set_id")  # at most 8 halves a side
             .agg(F.collect_list(F.when(left, half)).alias("left"), F.collect_list(F.when(~left, half)).alias("right")))
    keys = (sides.select("set_id", "right", F.explode("left").alias("l"))
            .select("set_id", "l", F.explode("right").alias("r"))
            .select(F.xxhash64("l.half", "r.half").alias("key"), F.struct(F.col("l.place").alias("l"), F.col("r.place").alias("r"))
                    .alias("place"), "set_id"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    keys = stored(keys.join(sizes, "key"), "near_duplicates")
    central = keys.join(keys.groupBy("set_id").agg(F.sum("n").alias("weight")), "set_id")
    pivots = central.groupBy("key").agg(F.max(F.struct("weight", "set_id")).alias("top"))
    return keys.join(pivots, "key").select("key", "place", "set_id", F.col("top.set_id").alias("pivot"))


def _full_sets(rows: DataFrame, members: DataFrame, sets: DataFrame) -> DataFrame:
    """``set_id, hashes, odd, n_shingles, halves`` of all sets that share a table key.

    ``hashes`` is the whole set.  ``odd`` holds its difference sketch: each shingle flips one bit of
    a level, so the bits in which two sets differ count the shingles that only one of them has.
    """
    wanted = members.select("set_id").distinct()
    bits = membership(wanted, "set_id")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies of a set within a task are sent once
        for batch in batches:
            for block in blocks(batch.column(0)):
                hashes, bounds = shingle_sets(block)
                ids = set_ids(hashes, bounds)
                new = [i for i in np.flatnonzero(may_contain(bits, ids) & (ids != 0))
                       if ids[i] not in seen and not seen.add(ids[i])]
                if new:
                    own = [hashes[bounds[i]:bounds[i + 1]] for i in new]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[new].view(np.int64)), pa.array([x.tobytes() for x in own], pa.binary()), _lists(_odd(own))],
                        ["set_id", "hashes", "odd"])

    found = rows.select("text").mapInArrow(whole, "set_id bigint, hashes binary, odd array<bigint>")
    return (found.join(wanted, "set_id", "leftsemi").dropDuplicates(["set_id"])
            .join(sets.select("set_id", "n_shingles", "halves"), "set_id"))


def _odd(sets: list[np.ndarray]) -> np.ndarray:
    """The difference sketches of some sets, a row of 64-bit words for each."""
    spread = mixed(np.concatenate(sets) + np.uint64(1))
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    flips = []
    for level in range(LEVELS):
        inside = np.flatnonzero(spread & np.uint64(4**level - 1) == 0)
        flips.append((owner[inside] * LEVELS + level) * LEVEL_BITS + (spread[inside] >> np.uint64(64 - 9)).astype(np.int64))
    places, times = np.unique(np.concatenate(flips), return_counts=True)
    out = np.zeros(len(sets) * LEVELS * LEVEL_BITS, bool)
    out[places[times % 2 == 1]] = True
    return np.packbits(out.reshape(len(sets), -1), axis=1).view(np.int64)


def _side(sketch: DataFrame, side: str) -> DataFrame:
    return sketch.select(F.col("set_id").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in sketch.columns[1:]))


def _alike(threshold: float) -> Column:
    """False for pairs whose sizes rule the threshold out or whose sketches differ too much for it.

    Of ``a + b`` shingles, sets at similarity t differ in (a + b) (1 - t) / (1 + t).  The level that
    fits the size sees a fixed share of these.  Two that meet in a bit cancel out, so sketches can
    only look more alike than the sets are, apart from the luck of the share, which the slack covers.
    """
    a, b = F.col("a_n_shingles"), F.col("b_n_shingles")
    level = F.least(F.lit(LEVELS - 1), F.greatest(F.lit(0), F.ceil(F.log(4.0, (a + b) / F.lit(LEVEL_SIZE))))).cast("int")
    words = LEVEL_BITS // 64
    differ = sum((F.bit_count(F.get("a_odd", level * words + i).bitwiseXOR(F.get("b_odd", level * words + i)))
                  for i in range(words)), F.lit(0))
    share = F.pow(F.lit(0.25), level)
    most = (a + b) * F.lit((1 - threshold) / (1 + threshold)) * share
    most = most + F.when(level > 0, DEVIATIONS * F.sqrt(most) + 1).otherwise(1e-6)
    return (F.least(a, b) >= F.lit(threshold - 1e-9) * F.greatest(a, b)) & (differ <= most)


def _placed(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``sets`` with the ``component`` of each; a set without links is its own."""
    return (sets.join(groups, F.col("set_id") == F.col("node"), "left")
            .withColumn("component", F.coalesce("component", "set_id")).drop("node"))


def _confirmed(pairs: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """The rows of ``pairs`` whose full shingle sets, those of ``a`` and ``b``, reach the threshold."""
    percent, columns = round(threshold * 10_000), pairs.columns

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(10_000 * shared >= percent * (len(both) - shared))
            yield batch.select(columns).filter(pa.array(linked, pa.bool_()))

    full = (pairs.join(shingles.select(F.col("set_id").alias("a"), F.col("hashes").alias("x")), "a")
            .join(shingles.select(F.col("set_id").alias("b"), F.col("hashes").alias("y")), "b"))
    return full.select(*columns, "x", "y").mapInArrow(compare, pairs.schema)


def _across_components(placed: DataFrame, sketch: DataFrame, threshold: float) -> DataFrame:
    """``a, b, a_component, b_component``: candidate pairs that share a table key but no component yet.

    The sets of a large table are dealt into blocks, those of its largest component into blocks of their
    own.  A cell holds two blocks, or one that is compared with itself; two of the largest component never meet.
    """
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed_keys = (sizes.groupBy("key").agg(F.count("*").alias("parts"), F.sum("n").alias("n"),
                                           F.max(F.struct("n", "component")).alias("top"))
                  .where("parts > 1").select("key", "n", F.col("top.component").alias("largest"),
                                             F.ceil((F.col("n") - F.col("top.n")) / BLOCK).alias("outer"),
                                             F.ceil(F.col("top.n") / BLOCK).alias("inner")))
    small, inside = F.col("n") <= BLOCK, F.col("component") == F.col("largest")
    block = (F.when(small, F.lit(0)).when(inside, F.col("outer") + F.pmod("set_id", "inner"))
             .otherwise(F.pmod("set_id", "outer")))
    last = F.when(small, F.lit(0)).when(inside, F.col("outer") - 1).otherwise(F.col("outer") + F.col("inner") - 1)
    cells = (placed.join(mixed_keys, "key").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
             .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
                     F.col("place.l").alias("left"), F.col("place.r").alias("right"), "set_id", "component"))
    rows = (cells.join(sketch, "set_id").repartition("key", "low", "high")
            .sortWithinPartitions("key", "low", "high", "block"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_cells(batches):
            sets, groups = batch.column("set_id"), batch.column("component")
            for a, b in _candidates(batch, threshold):
                yield pa.RecordBatch.from_arrays([sets.take(a), sets.take(b), groups.take(a), groups.take(b)],
                                                 ["a", "b", "a_component", "b_component"])

    return rows.mapInArrow(compare, "a bigint, b bigint, a_component bigint, b_component bigint")


def _starts(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """The rows at which one of ``columns`` changes, the first row included."""
    new = np.zeros(batch.num_rows, bool)
    new[:1] = True
    for name in columns:
        values = batch.column(name).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _ends(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """For each row, where its run of equal ``columns`` ends."""
    bounds = np.append(_starts(batch, columns), batch.num_rows)
    return np.repeat(bounds[1:], np.diff(bounds))


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that cut no cell in two."""
    kept = None
    for batch in batches:
        if batch.num_rows:
            batch = pa.concat_batches([kept, batch]) if kept else batch
            last = int(_starts(batch, ["key", "low", "high"])[-1])
            if last:
                yield batch.slice(0, last)
            kept = batch.slice(last)
    if kept:
        yield kept


def _candidates(batch: pa.RecordBatch, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs within a cell that may be alike, lie in two components and share no earlier table."""
    cells, blocks = ["key", "low", "high"], ["key", "low", "high", "block"]
    low, high, block, left, right, component, n = (
        batch.column(c).to_numpy() for c in ("low", "high", "block", "left", "right", "component", "n_shingles"))
    odd, halves = (batch.column(c).flatten().to_numpy().view(np.uint64).reshape(len(n), -1) for c in ("odd", "halves"))
    odd, tables = odd.reshape(len(n), LEVELS, -1), np.arange(2 * HALVES)
    rows, ends = np.arange(len(n)), _ends(batch, cells)
    begins = np.where(low == high, rows + 1, np.where(block == low, _ends(batch, blocks), ends))
    partners = ends - begins  # a row meets the rows from its begin to its end
    before = np.cumsum(partners) - partners
    for part in np.split(rows, np.flatnonzero(np.diff(before // PAIRS)) + 1):
        a = np.repeat(part, partners[part])
        b = np.arange(len(a)) + np.repeat(begins[part] - before[part] + before[part[0]], partners[part])
        apart = component[a] != component[b]
        a, b = a[apart], b[apart]
        fits = np.minimum(n[a], n[b]) >= (threshold - 1e-9) * np.maximum(n[a], n[b])
        a, b = a[fits], b[fits]
        near = _near(n[a] + n[b], odd, a, b, threshold)
        a, b = a[near], b[near]
        earlier = tables < np.where(tables < HALVES, left[a, None], right[a, None])
        new = ~((halves[a] == halves[b]) & earlier).any(axis=1)
        if new.any():
            yield a[new], b[new]


def _near(sizes: np.ndarray, odd: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """The sketch test of :func:`_alike` for rows ``a`` and ``b`` of ``odd``."""
    level = np.clip(np.ceil(np.log(sizes / LEVEL_SIZE) / np.log(4)), 0, LEVELS - 1).astype(np.int64)
    differ = np.bitwise_count(odd[a, level] ^ odd[b, level]).sum(axis=1)
    most = sizes * (1 - threshold) / (1 + threshold) * 0.25**level
    return differ <= most + np.where(level > 0, DEVIATIONS * np.sqrt(most) + 1, 1e-6)
