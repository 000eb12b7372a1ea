"""Tokenizers and document helpers.

Two tokenizers are kept on purpose because they count differently:

* whitespace tokens - maximal runs of characters other than space, TAB, LF, CR and
  form feed.  Vertical tab and Unicode spaces belong to tokens; there is never an
  empty token.
* space tokens - the text split on U+0020 only, as :func:`split_fields` does: empty
  tokens between adjacent spaces or before a leading space are kept as ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparktally.functions.fields import _col, split_fields

# The characters that separate whitespace tokens: space, TAB, LF, CR, form feed.
WHITESPACE_CLASS = "[ \\t\\n\\r\\f]"
# A line ends at CR LF, CR or LF.
LINE_BREAK = "\\r\\n|\\r|\\n"


def whitespace_tokens(text: Column | str) -> Column:
    """``array<string>`` of the whitespace tokens of ``text``."""
    parts = F.split(_col(text), WHITESPACE_CLASS + "+", -1)
    return F.filter(parts, lambda t: t != F.lit(""))


def space_tokens(text: Column | str) -> Column:
    """``array<string>`` of ``text`` split on U+0020, trailing empty pieces dropped."""
    return split_fields(text, " ")


def body_lines(body: Column | str) -> Column:
    """``array<string>`` of the lines of a text: split at CR LF, CR or LF.

    A terminator at the very end does not start another line; an empty text has none.
    """
    body = _col(body)
    without_last = F.regexp_replace(body, f"(?:{LINE_BREAK})\\z", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(without_last, LINE_BREAK, -1))


def doc_name(path: Column | str) -> Column:
    """The last '/'-separated segment of a path: the name a file is indexed under."""
    return F.substring_index(_col(path), "/", -1)
