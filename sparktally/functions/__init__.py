"""Column expressions shared by the jobs: field splitting, number parsing, tokenizing."""

from sparktally.functions.fields import (
    epoch_millis_or_null, field, field_count, integer_or_null, is_integer_text, millis_to_timestamp, split_fields, utc_day,
    with_fields,
)
from sparktally.functions.tokens import (
    body_lines, doc_name, space_tokens, whitespace_tokens,
)

__all__ = [
    "epoch_millis_or_null", "body_lines", "doc_name", "field", "field_count", "integer_or_null", "is_integer_text",
    "millis_to_timestamp", "space_tokens", "split_fields", "utc_day", "whitespace_tokens", "with_fields",
]
