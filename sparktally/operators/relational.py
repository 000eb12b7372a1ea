"""General table operations the reports are built from.

Parsing typed records out of delimited lines, filtering and projecting, counting by
keys, sorting, and the two join shapes of the rating reports: attaching names to an
already-limited ranking, and joining picked rows back to every fact of their items.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.functions.fields import field, field_count, is_integer_text, with_fields

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def _typed(text: Column, data_type: str) -> Column:
    """``text`` as ``data_type``, NULL when it does not convert."""
    if data_type == "string":
        return text
    if data_type in INTEGER_TYPES:
        return F.when(is_integer_text(text), text.try_cast(data_type))
    return text.try_cast(data_type)


def parse_delimited(lines: DataFrame, sep: str, fields: Mapping[str, tuple[int, str]], line: str = "line",
                    keep: Sequence[str] = (), on_error: str = "fail") -> DataFrame:
    """Typed columns from a delimited log: ``fields`` maps name to (position, type).

    Fields are split as :func:`sparktally.functions.split_fields` does and taken by
    position; there is no header or quoting.  Integer types accept only an optional
    '-' and ASCII digits.  A line lacking a requested position, or a value that does
    not convert, fails the job (``on_error="fail"``), is dropped (``"drop"``) or
    gives NULL (``"null"``).  The checks sit in a filter, so they hold whatever
    columns a caller later selects.
    """
    if on_error not in ("fail", "drop", "null"):
        raise ValueError("on_error must be 'fail', 'drop' or 'null'")
    need = max(pos for pos, _ in fields.values()) + 1
    parsed = with_fields(lines, sep, line)
    short = F.size("_f") < need
    typed = {name: _typed(field("_f", pos), dtype) for name, (pos, dtype) in fields.items()}
    bad = {name: field("_f", pos).isNotNull() & typed[name].isNull()
           for name, (pos, dtype) in fields.items() if dtype != "string"}
    if on_error == "drop":
        ok = ~short
        for cond in bad.values():
            ok = ok & ~cond
        parsed = parsed.where(ok)
    elif on_error == "fail":
        check = F.when(short, F.raise_error(F.concat(F.lit(f"line has fewer than {need} fields: "), F.col(line))))
        for name, cond in bad.items():
            check = check.when(cond, F.raise_error(F.concat(
                F.lit(f"field {name} is not a {fields[name][1]}: "), F.col(line))))
        parsed = parsed.where(check.otherwise(F.lit(True)).cast("boolean"))
    return parsed.select(*keep, *[c.alias(name) for name, c in typed.items()])


def filter_field_count(lines: DataFrame, sep: str, n: int, line: str = "line") -> DataFrame:
    """Only the lines with exactly ``n`` fields (trailing empty fields do not count)."""
    return with_fields(lines, sep, line).where(field_count("_f") == n).drop("_f")


def select_where(df: DataFrame, columns: Sequence[str | Column], predicate: Column | None = None) -> DataFrame:
    """Filter, then project: the derived-table shape; both reach the Parquet scan."""
    return (df.where(predicate) if predicate is not None else df).select(*columns)


def recode_values(df: DataFrame, column: str, cases: Mapping, default: str, out: str = "label") -> DataFrame:
    """Label each value by the first case equal to it, else ``default`` (NULL gets ``default``)."""
    label = None
    for value, name in cases.items():
        cond = F.col(column) == F.lit(value)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    label = F.lit(default) if label is None else label.otherwise(F.lit(default))
    return df.withColumn(out, label)


def count_by_keys(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Rows per composite key; repeats all count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def sort_by_key(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """A global sort (a range shuffle): part files follow one another in order."""
    return df.orderBy(*order)


def attach_names(ranked: DataFrame, items: DataFrame, key: str = "movie_id", name: str = "movie_name") -> DataFrame:
    """Inner-join names onto an already limited ranking: an unknown id drops out.

    ``ranked`` is small by construction (a top-k), so it is broadcast.
    """
    return items.select(key, name).join(F.broadcast(ranked), key, "inner")


def join_back(picks: DataFrame, items: DataFrame, facts: DataFrame, key: str = "movie_id",
              name: str = "movie_name") -> DataFrame:
    """Every fact row of the picked items, with the item's name: picks x items x facts.

    Picks are rows: an item picked twice brings its facts twice.  The picks are a
    limited result and are broadcast with their names against the facts.
    """
    named = picks.select(key).join(items.select(key, name), key, "inner")
    return facts.join(F.broadcast(named), key, "inner")


def hot_keys(df: DataFrame, on: Sequence[str], min_share: float) -> DataFrame:
    """Keys that may hold ``min_share`` of ``df``'s rows: every key that does, and a few more.

    One pass with Spark's frequent-items summary (``DataFrame.stat.freqItems``): each
    task keeps at most about ``1 / min_share`` candidates and the summaries are merged,
    so no key is missed and the list stays small, without grouping the whole table.
    Extra candidates only send a few more cold keys down the broadcast path.
    """
    keys = df.select(*on)
    found = keys.select(F.struct(*on).alias("_k")).stat.freqItems(["_k"], min_share).first()[0]
    rows = [tuple(k) for k in found if all(v is not None for v in k)]
    return df.sparkSession.createDataFrame(rows, keys.schema)


def join_split_hot(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
                   min_share: float = 0.01) -> DataFrame:
    """Equi-join that sends the rows of hot keys through a broadcast join.

    A key holding a large share of ``left`` would put all its rows in one task of a
    shuffle join; adaptive execution can split such a partition only when a plain
    shuffle sits under the join, which is not the case when ``right`` is an
    aggregate keyed on ``on``.  Here keys with at least ``min_share`` of the left rows
    - no more than ``1 / min_share`` keys - are split off: their left rows meet the
    matching right rows broadcast, the rest join by shuffle.  ``right`` must hold a
    bounded number of rows per key (a dimension, a directory), which bounds the
    broadcast.  ``how`` is 'inner' or 'left'; rows with NULL keys take the shuffle path.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    hot = F.broadcast(hot_keys(left, on, min_share))
    left_hot = left.join(hot, list(on), "left_semi")
    left_cold = left.join(hot, list(on), "left_anti")
    right_hot = right.join(hot, list(on), "left_semi")
    return (left_hot.join(F.broadcast(right_hot), list(on), how)
            .unionByName(left_cold.join(right, list(on), how)))
