"""Delimited-record fields as the JVM's ``String.split`` returns them.

Log producers and the programs that read them split a line on one literal character
and then take fields by position.  ``String.split`` keeps leading and inner empty
fields, drops trailing empty ones and turns the empty line into one empty field.
Spark's ``split`` keeps trailing empty fields, so the expressions here trim them first.
All of it stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optional minus sign and one or more ASCII digits, nothing else: no spaces, no '+',
# no exponent, no non-ASCII digits.  \A and \z anchor at the very ends of the text
# ('$' would also match before a final line terminator).
INTEGER_TEXT = r"\A-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quote(sep: str) -> str:
    """A Java regular expression matching ``sep`` literally."""
    if "\\E" in sep:
        raise ValueError("separator may not contain \\E")
    return "\\Q" + sep + "\\E"


def split_fields(line: Column | str, sep: str) -> Column:
    """``array<string>`` of the fields of ``line`` split on the literal ``sep``.

    Trailing empty fields are dropped, inner and leading ones kept; an empty line is
    one empty field and a line made only of separators has none.  NULL stays NULL.
    """
    line = _col(line)
    quoted = _quote(sep)
    # rtrim looks at the end alone; a pattern would start anew at every separator of an inner run
    trimmed = F.rtrim(line, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(line, f"(?<!{quoted})(?:{quoted})+\\z", "")
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, quoted, -1)))


def with_fields(df: DataFrame, sep: str, line: str = "line", out: str = "_f") -> DataFrame:
    """Adds column ``out``: the fields of ``line`` split on ``sep``, computed once per row.

    The split is produced by exploding a one-element array.  Catalyst copies a plain
    projected expression into every filter above it, so a job that filters on the
    field count and then reads fields would split each line twice; a generated
    column is never copied.  Rows are neither added nor lost (a NULL line keeps its row).
    """
    return df.select("*", F.explode(F.array(split_fields(line, sep))).alias(out))


def field(fields: Column | str, i: int) -> Column:
    """Field ``i`` (zero-based) of a split line, NULL when the line is shorter."""
    return F.get(_col(fields), i)


def field_count(fields: Column | str) -> Column:
    """Number of fields of a split line, as ``int``."""
    return F.size(_col(fields)).cast("int")


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optional '-' followed by ASCII digits (NULL for NULL)."""
    return _col(c).rlike(INTEGER_TEXT)


def integer_or_null(c: Column | str) -> Column:
    """The text as a 64-bit integer when :func:`is_integer_text` holds, else NULL."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("bigint"))


# Epoch milliseconds of 0001-01-01T00:00:00 and 9999-12-31T23:59:59.999 UTC: the
# instants a timestamp column holds.
MIN_MILLIS, MAX_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def epoch_millis_or_null(c: Column | str) -> Column:
    """The text as epoch milliseconds when it is a plain integer within the timestamp range."""
    ms = integer_or_null(c)
    return F.when(ms.between(MIN_MILLIS, MAX_MILLIS), ms)


def millis_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds (text) as a timestamp; NULL unless a plain integer in range."""
    return F.timestamp_millis(epoch_millis_or_null(c))


def utc_day(millis: Column) -> Column:
    """UTC calendar date of an epoch-milliseconds value in range, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(millis / F.lit(86_400_000)).cast("int"))


# One to 14 digits: every instant that a log writes, up to the year 5138.
MILLIS_TEXT = r"\A[0-9]{1,14}\z"


def log_millis(c: Column | str) -> Column:
    """The text as epoch milliseconds when it is one to 14 digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(MILLIS_TEXT), c.try_cast("bigint"))
