"""Jobs over a wide-column table's change log (table ``cell_changes``) and ``viewers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators import cells, students
from sparktally.plans.common import output_dir, table_name
from sparktally.sources import cell_table
from sparktally.sources.quarantine import write_quarantine
from sparktally.sources.tables import materialize, read_table
from sparktally.sources.text import ensure_absent, write_lines

# The families the student table declares.
FAMILIES = ("info", "score")
MAX_VERSIONS = 3
# The cells the get report asks for (row, family, qualifier); the last row does not exist.
GET_KEYS = [
    ("stu0000000001", "info", "class"),
    ("stu0000000001", "score", "programming"),
    ("stu0000000002", "info", "name"),
    ("stu0000000002", "score", "Programming"),
    ("nosuchrow", "info", "class"),
]


def _changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cell_changes", cells.CHANGE_COLUMNS)


def _quarantine(changes: DataFrame, out: str) -> None:
    write_quarantine(cells.invalid_changes(changes, FAMILIES), f"{out}/quarantine")


def cell_scan(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Current value of every live cell; invalid changes are quarantined and ignored."""
    out = output_dir(spark, "cell_scan", out_dir)
    changes = _changes(spark, base)
    _quarantine(changes, out)
    return cells.scan(cells.valid_changes(changes, FAMILIES))


# Key lists given in Python up to this length are broadcast to the scan; longer lists and
# DataFrames of keys are joined by shuffle.
BROADCAST_KEYS_MAX = 100_000


def cell_get(spark: SparkSession, base: str, keys=None) -> DataFrame:
    """Current values of the requested cells (``GET_KEYS`` by default)."""
    requested = keys if keys is not None else GET_KEYS
    wanted = cells.keys_frame(spark, requested)
    small = not isinstance(requested, DataFrame) and len(requested) <= BROADCAST_KEYS_MAX
    return cells.get(cells.valid_changes(_changes(spark, base), FAMILIES), wanted, broadcast_keys=small)


def cell_versions(spark: SparkSession, base: str, max_versions: int = MAX_VERSIONS) -> DataFrame:
    """The newest ``max_versions`` live versions of every cell, newest first."""
    return cells.versions(cells.valid_changes(_changes(spark, base), FAMILIES), max_versions)


def cell_render(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every live cell as one ``RK:...,CF:...,CN:...,VALUE:...`` line, written in key order to ``<out>/cells``."""
    out = output_dir(spark, "cell_render", out_dir)
    ensure_absent(f"{out}/cells")
    rendered = materialize(cells.render(cells.scan(cells.valid_changes(_changes(spark, base), FAMILIES))),
                           f"{out}/result")
    write_lines(rendered, "line", f"{out}/cells", cells.CELL)
    return rendered.select("line")


# The viewer columns spread into family 'info', each a qualifier named after the column.
VIEWER_FAMILIES = {"info": ["sex", "age", "occupation", "zip"]}


def viewer_cells(spark: SparkSession, base: str, table: str | None = None, seq: int = 0,
                 out_dir: str | None = None) -> DataFrame:
    """Viewer records as cells, appended as puts with sequence ``seq`` to a cell table."""
    out = output_dir(spark, "viewer_cells", out_dir)
    name = table or table_name("viewer_cells", out)
    cell_table.create_cell_table(spark, name, FAMILIES, f"{out}/table", MAX_VERSIONS)
    values = materialize(cells.rows_to_cells(read_table(spark, base, "viewers"), "user_id", VIEWER_FAMILIES),
                         f"{out}/cells")
    cell_table.put_cells(spark, name, values, seq)
    return values


def cell_merge(spark: SparkSession, base: str, table: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Apply the change log to a stored cell table (created when absent) and scan it.

    Invalid changes are quarantined; changes the table already holds are skipped, so
    replaying a batch leaves the table unchanged.
    """
    out = output_dir(spark, "cell_merge", out_dir)
    name = table or table_name("cells", out)
    cell_table.create_cell_table(spark, name, FAMILIES, f"{out}/table", MAX_VERSIONS)
    changes = _changes(spark, base)
    _quarantine(changes, out)
    cell_table.append_changes(spark, name, cells.valid_changes(changes, FAMILIES))
    return cell_table.scan_cells(spark, name)


def cell_table_lifecycle(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Create a cell table, bulk-load viewers, apply the change log, scan, get, delete, get, drop.

    Returns one row per step - ``step, cells`` - with the number of cells the step's
    read returned (or wrote, for loads).  The table's files stay under ``<out>/table``.
    """
    out = output_dir(spark, "cell_table_lifecycle", out_dir)
    name = table_name("lifecycle", out)
    steps: list[tuple[str, int]] = []
    created = cell_table.create_cell_table(spark, name, FAMILIES, f"{out}/table", MAX_VERSIONS)
    steps.append(("create", int(created)))
    loaded = materialize(cells.rows_to_cells(read_table(spark, base, "viewers"), "user_id", VIEWER_FAMILIES),
                         f"{out}/viewer_cells")
    cell_table.put_cells(spark, name, loaded, seq=0)
    steps.append(("bulk_load", loaded.count()))
    changes = cells.valid_changes(_changes(spark, base), FAMILIES)
    cell_table.append_changes(spark, name, changes)
    steps.append(("put", changes.count()))
    steps.append(("scan", cell_table.scan_cells(spark, name).count()))
    keys = cells.keys_frame(spark, GET_KEYS)
    steps.append(("get", cell_table.get_cells(spark, name, keys).count()))
    top = cell_table.changes(spark, name).agg(F.max("seq")).first()[0] or 0
    cell_table.delete_cells(spark, name, cells.keys_frame(spark, GET_KEYS[:1]), seq=top + 1)
    steps.append(("delete", 1))
    steps.append(("get_after_delete", cell_table.get_cells(spark, name, keys).count()))
    steps.append(("drop", int(cell_table.drop_cell_table(spark, name))))
    steps.append(("exists_after_drop", int(cell_table.cell_table_exists(spark, name))))
    return spark.createDataFrame(steps, "step string, cells bigint")


# The rows the whole-row get report asks for; the last one does not exist.
GET_ROWS = ["stu0000000001", "stu0000000002", "nosuchrow"]


def cell_row_get(spark: SparkSession, base: str, rows=None) -> DataFrame:
    """Current values of every live cell of the requested rows (``GET_ROWS`` by default)."""
    requested = rows if rows is not None else GET_ROWS
    if isinstance(requested, DataFrame):
        wanted, small = requested, False
    else:
        wanted = spark.createDataFrame([(k,) for k in dict.fromkeys(requested)], "row_key string")
        small = len(requested) <= BROADCAST_KEYS_MAX
    return cells.get_rows(cells.valid_changes(_changes(spark, base), FAMILIES), wanted, broadcast_keys=small)


def cell_table_compaction(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load the change log into a cell table, compact it and return the changes it keeps.

    Per cell: the newest three live puts (one per seq) and the last delete.  Reads of
    the compacted table - scans, gets, versions - equal those of the full log.
    """
    out = output_dir(spark, "cell_table_compaction", out_dir)
    name = table_name("compacted", out)
    cell_table.create_cell_table(spark, name, FAMILIES, f"{out}/table", MAX_VERSIONS)
    cell_table.append_changes(spark, name, cells.valid_changes(_changes(spark, base), FAMILIES))
    cell_table.compact_cell_table(spark, name, f"{out}/compacted")
    return cell_table.changes(spark, name)


def cell_export_delta(spark: SparkSession, base: str, since: int | None = None) -> DataFrame:
    """Cells added, changed or removed by the changes after ``since`` (half the greatest sequence number by default)."""
    changes = _changes(spark, base)
    last = F.lit(since) if since is not None else changes.agg(F.floor(F.max("seq") / 2)).scalar()
    return cells.delta(cells.valid_changes(changes, FAMILIES), last)


def class_score_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per class and course: scores, their mean and the best student; scores that are no numbers are quarantined."""
    out = output_dir(spark, "class_score_report", out_dir)
    live = materialize(cells.scan(cells.valid_changes(_changes(spark, base), FAMILIES)), f"{out}/cells")
    write_quarantine(students.bad_scores(live), f"{out}/quarantine")
    return students.class_scores(live)
