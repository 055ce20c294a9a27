"""Column expressions shared by the operators and jobs."""

from rankstats.functions.fields import (
    clean_text,
    read_decimal,
    decimal_readable,
    read_event_time,
    WHITESPACE_CHARS,
)
from rankstats.functions.text import (
    alpha_words,
    whitespace_tokens,
    alpha_piece_count,
    has_non_ascii,
    is_blank,
    ALPHA_WORD_PATTERN,
    WHITESPACE_PATTERN,
)
from rankstats.functions.formats import (
    csv_field,
    csv_line,
    double_text,
    pair_line,
    quoted_pair_line,
)

__all__ = [
    "clean_text",
    "read_decimal",
    "decimal_readable",
    "read_event_time",
    "WHITESPACE_CHARS",
    "alpha_words",
    "whitespace_tokens",
    "alpha_piece_count",
    "has_non_ascii",
    "is_blank",
    "ALPHA_WORD_PATTERN",
    "WHITESPACE_PATTERN",
    "csv_field",
    "csv_line",
    "double_text",
    "pair_line",
    "quoted_pair_line",
]
