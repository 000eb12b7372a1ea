"""Versioned cells: histories, a dictionary model, and the catalog-backed table's lifecycle."""

import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparktally.operators import cells
from sparktally.sources import cell_table
from tests.conftest import rows

SCHEMA = "row_key string, family string, qualifier string, value string, seq long, op string"


def history(spark, steps, cell=("r", "info", "q")):
    data = [(*cell, None if v is None else v, seq, "delete" if v is None else "put") for v, seq in steps]
    return spark.createDataFrame(data, SCHEMA)


# (changes as (value or None for a delete, seq), newest live value, live versions newest first)
HISTORIES = [
    ([("a", 1), ("b", 2), ("c", 3), ("d", 4)], "d", ["d", "c", "b"]),
    ([("a", 1), ("b", 2), (None, 3)], None, []),
    ([("a", 1), (None, 2), ("b", 3)], "b", ["b"]),
    ([("a", 1), (None, 1)], None, []),
    ([("a", 1), ("a", 1), ("b", 1)], "b", ["b"]),
]


def test_histories(spark):
    for steps, newest, versions in HISTORIES:
        df = history(spark, steps)
        got = [r.value for r in cells.scan(df).collect()]
        assert got == ([newest] if newest else []), steps
        vers = [r.value for r in cells.versions(df, 3).orderBy("version").collect()]
        assert vers == versions, steps


def test_validity_and_get(spark):
    df = spark.createDataFrame([
        ("r1", "info", "class", "A", 1, "put"), ("r1", "Info", "class", "B", 2, "put"),
        ("r1", "score", "math", None, 3, "put"), ("r1", "info", "name", "n", 1, "upsert"),
        ("r2", "score", "Programming", "9", 5, "put"), ("r2", "score", "programming", "7", 6, "put"),
    ], SCHEMA)
    bad = {r.reason for r in cells.invalid_changes(df, ["info", "score"]).collect()}
    assert bad == {"undeclared_family", "null_value", "unknown_op"}
    valid = cells.valid_changes(df, ["info", "score"])
    keys = cells.keys_frame(spark, [("r2", "score", "Programming"), ("r2", "score", "Programming"),
                                    ("r9", "info", "class")])
    assert rows(cells.get(valid, keys, broadcast_keys=True)) == [("r2", "score", "Programming", "9", 5)]
    lines = [r.line for r in cells.render(cells.scan(valid)).orderBy(*cells.CELL).collect()]
    assert lines == ["RK:r1,CF:info,CN:class,VALUE:A", "RK:r2,CF:score,CN:Programming,VALUE:9",
                     "RK:r2,CF:score,CN:programming,VALUE:7"]


changes_strategy = st.lists(st.tuples(st.sampled_from(["r1", "r2"]), st.sampled_from(["q1", "q2"]),
                                      st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),
                                      st.integers(min_value=1, max_value=6)), max_size=25)


@settings(max_examples=15, deadline=None)
@given(changes_strategy)
def test_matches_dictionary_model(spark, changes):
    data = [(rk, "info", q, v, seq, "delete" if v is None else "put") for rk, q, v, seq in changes]
    df = spark.createDataFrame(data, SCHEMA)
    model = {}
    for rk, q, v, seq in changes:
        model.setdefault((rk, q), []).append((seq, v))
    expected_scan, expected_versions = set(), set()
    for (rk, q), hist in model.items():
        dels = [s for s, v in hist if v is None]
        d = max(dels) if dels else None
        live = {}
        for s, v in hist:
            if v is not None and (d is None or s > d):
                live[s] = max(live.get(s, v), v)
        ordered = sorted(live.items(), reverse=True)
        if ordered:
            expected_scan.add((rk, "info", q, ordered[0][1], ordered[0][0]))
        for i, (s, v) in enumerate(ordered[:3]):
            expected_versions.add((rk, "info", q, i + 1, s, v))
    assert set(rows(cells.scan(df))) == expected_scan
    assert set(rows(cells.versions(df, 3))) == expected_versions
    shuffled = df.orderBy(F.rand(3)).repartition(3)
    assert set(rows(cells.scan(shuffled))) == expected_scan


def test_rows_to_cells(spark):
    wide = spark.createDataFrame([(1, "M", 18, None), (2, None, None, None)], "id long, sex string, age int, zip string")
    got = rows(cells.rows_to_cells(wide, "id", {"info": ["sex", "age", "zip"]}))
    assert got == [("1", "info", "age", "18"), ("1", "info", "sex", "M")]


def test_table_lifecycle_and_replay(spark, scratch):
    name = f"students_{uuid.uuid4().hex[:8]}"
    assert cell_table.create_cell_table(spark, name, ["info", "score"], f"{scratch}/t")
    assert not cell_table.create_cell_table(spark, name, ["info", "score"], f"{scratch}/t")
    assert cell_table.cell_table_exists(spark, name)
    # Four full student rows and one with 'info' only: 4 * 4 + 2 = 18 cells (invented names and ids).
    wide = spark.createDataFrame(
        [(f"s{i}", f"id{i}", f"class{i}", str(80 + i), str(90 + i)) for i in range(4)] + [("s9", "id9", "c9", None, None)],
        "row string, student_id string, class string, understanding string, programming string")
    values = cells.rows_to_cells(wide, "row", {"info": ["student_id", "class"], "score": ["understanding", "programming"]})
    cell_table.put_cells(spark, name, values, seq=1)
    assert cell_table.scan_cells(spark, name).count() == 18
    assert cell_table.versions_cells(spark, name).count() == 18
    stored = cell_table.changes(spark, name).count()
    cell_table.put_cells(spark, name, values, seq=1)                     # a replayed batch
    assert cell_table.changes(spark, name).count() == stored
    key = spark.createDataFrame([("s9", "info", "class")], "row_key string, family string, qualifier string")
    assert cell_table.get_cells(spark, name, key).count() == 1
    cell_table.delete_cells(spark, name, key, seq=2)
    assert cell_table.scan_cells(spark, name).count() == 17
    assert cell_table.get_cells(spark, name, key).count() == 0
    cell_table.put_cells(spark, name, key.withColumn("value", F.lit("c10")), seq=3)   # a later put revives it
    assert rows(cell_table.get_cells(spark, name, key)) == [("s9", "info", "class", "c10", 3)]
    bad = spark.createDataFrame([("s1", "other", "x", "v", 4, "put")], SCHEMA)
    try:
        cell_table.append_changes(spark, name, bad)
        raised = False
    except ValueError:
        raised = True
    assert raised
    assert cell_table.drop_cell_table(spark, name) and not cell_table.drop_cell_table(spark, name)


def test_compaction_keeps_every_read(spark, scratch):
    name = f"compact_{uuid.uuid4().hex[:8]}"
    cell_table.create_cell_table(spark, name, ["info", "score"], f"{scratch}/t", max_versions=2)
    data = [("r", "info", "q", v, seq, "put") for seq, v in enumerate("abcdef", start=1)]
    data += [("r", "info", "q", None, 2, "delete"), ("r", "info", "q", "z", 6, "put"),
             ("s", "score", "m", "x", 1, "put"), ("s", "score", "m", None, 3, "delete"),
             ("s", "score", "m", "y", 2, "put")]
    cell_table.append_changes(spark, name, spark.createDataFrame(data, SCHEMA))
    before_scan = rows(cell_table.scan_cells(spark, name))
    before_versions = rows(cells.versions(cell_table.changes(spark, name), 2))
    kept = cell_table.compact_cell_table(spark, name, f"{scratch}/t2")
    assert kept == cells.compacted(spark.createDataFrame(data, SCHEMA), 2).count() < len(data)
    assert all("/t2/" in f for f in spark.table(name).inputFiles())
    assert rows(cell_table.scan_cells(spark, name)) == before_scan == [("r", "info", "q", "z", 6)]
    assert rows(cells.versions(cell_table.changes(spark, name), 2)) == before_versions
    late = spark.createDataFrame([("s", "score", "m", "old", 3, "put"), ("r", "info", "q", "w", 7, "put")], SCHEMA)
    cell_table.append_changes(spark, name, late)                 # a put at the delete's seq stays dead
    assert rows(cell_table.scan_cells(spark, name)) == [("r", "info", "q", "w", 7)]
    cell_table.drop_cell_table(spark, name)


def test_batches_in_any_order_give_the_same_table(spark, scratch, data_dir):
    changes = spark.read.parquet(str(data_dir / "sf0.01" / "cell_changes.parquet"))
    valid = cells.valid_changes(changes, ["info", "score"])
    split = valid.withColumn("_b", F.pmod(F.xxhash64(*valid.columns), F.lit(3)))
    name = f"batches_{uuid.uuid4().hex[:8]}"
    cell_table.create_cell_table(spark, name, ["info", "score"], f"{scratch}/t")
    for b in [2, 0, 1, 0]:                                       # out of order, batch 0 replayed
        cell_table.append_changes(spark, name, split.where(F.col("_b") == b).drop("_b"))
    assert cell_table.changes(spark, name).count() == valid.distinct().count()
    assert rows(cell_table.scan_cells(spark, name)) == rows(cells.scan(valid))
    cell_table.drop_cell_table(spark, name)


def test_get_same_with_and_without_broadcast(spark, data_dir):
    changes = cells.valid_changes(spark.read.parquet(str(data_dir / "sf0.01" / "cell_changes.parquet")), ["info", "score"])
    keys = cells.scan(changes).select(*cells.CELL).sample(fraction=0.3, seed=5)
    assert rows(cells.get(changes, keys, broadcast_keys=True)) == rows(cells.get(changes, keys))
    row_keys = keys.select("row_key")
    assert rows(cells.get_rows(changes, row_keys, True)) == rows(cells.get_rows(changes, row_keys))
