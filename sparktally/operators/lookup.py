"""Bulk name lookup on a padded, case-insensitive key.

Ids as callers type them carry padding and random case.  A key is normalized by
stripping every character from U+0000 to U+0020 off both ends (Spark's ``trim``
alone leaves TABs and line breaks) and lower-casing; inner characters and other
Unicode spaces stay.  The directory keeps, per normalized id, its smallest non-blank
name, so each request matches at most one entry and requests never multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.functions.fields import _col
from sparktally.operators.relational import join_split_hot

# Characters U+0000 to U+0020 at either end of an id.
PADDING = "".join(map(chr, range(33)))
# A blank name: empty, or only whitespace, Unicode spaces (such as U+3000) included.
BLANK = "\\A[\\p{javaWhitespace}\\p{Z}]*\\z"


def normalize_key(c: Column | str) -> Column:
    """The id stripped of U+0000..U+0020 at both ends and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(_col(c), F.lit(PADDING)))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or whitespace-only text."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK)


def name_directory(roster: DataFrame, key: str = "student_id", name: str = "name") -> DataFrame:
    """``key_norm, name``: one row per normalized id with its smallest non-blank name (or NULL)."""
    usable = F.when(~is_blank(name), F.col(name))
    return (roster.where(F.col(key).isNotNull())
            .groupBy(normalize_key(key).alias("key_norm")).agg(F.min(usable).alias(name)))


# A directory with at most this many ids is broadcast to the requests.
BROADCAST_MAX_IDS = 500_000


def lookup_names(requests: DataFrame, directory: DataFrame, key: str = "student_id", name: str = "name",
                 hot_share: float | None = 0.01, broadcast_max_ids: int = BROADCAST_MAX_IDS) -> DataFrame:
    """Every request with ``name`` (NULL when unknown or blank) and ``found``.

    A left join on the normalized key against a directory with unique keys: one
    output row per request.  The directory is counted (stopping past the bound) and
    broadcast when it holds at most ``broadcast_max_ids`` ids.  Beyond that, ids
    asked for in at least ``hot_share`` of the requests are joined through a
    broadcast of their few directory rows (see
    :func:`sparktally.operators.relational.join_split_hot`) and the rest by shuffle,
    so a popular id never lands whole in one task; ``hot_share=None`` joins plainly.
    """
    keyed = requests.withColumn("_key", normalize_key(key))
    names = directory.withColumnRenamed("key_norm", "_key")
    if names.limit(broadcast_max_ids + 1).count() <= broadcast_max_ids:
        joined = keyed.join(F.broadcast(names), "_key", "left")
    elif hot_share is None:
        joined = keyed.join(names, "_key", "left")
    else:
        joined = join_split_hot(keyed, names, ["_key"], "left", hot_share)
    return joined.drop("_key").withColumn("found", F.col(name).isNotNull())


def key_conflicts(roster: DataFrame, key: str = "student_id", name: str = "name") -> DataFrame:
    """Normalized ids held by two or more rows: ``student_key, n_rows, n_names``.

    ``n_names`` counts distinct non-NULL names as written, blank ones included.
    """
    return (roster.where(F.col(key).isNotNull())
            .groupBy(normalize_key(key).alias("student_key"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(name).alias("n_names"))
            .where(F.col("n_rows") >= 2))
