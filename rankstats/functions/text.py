"""Tokenizers and character tests for corpus text.

Two tokenizers give two different answers on purpose:

* ``alpha_words`` keeps maximal runs of ASCII letters, case kept; every other character separates
  (``don't`` gives ``don`` and ``t``; ``café`` gives ``caf``).
* ``whitespace_tokens`` splits at every single white-space character, so punctuation stays
  attached, doubled or trailing separators give empty tokens, and an empty text gives one empty
  token.

Null text gives a null array, which ``explode`` turns into no rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of ASCII letters.
ALPHA_WORD_PATTERN = "[A-Za-z]+"
# One white-space character: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_PATTERN = "[ \\t\\n\\x0B\\f\\r]"
# A text made only of white-space characters (or empty).
BLANK_PATTERN = "^[ \\t\\n\\x0B\\f\\r]*\\z"
# Any character above U+007F.
NON_ASCII_PATTERN = "[^\\x00-\\x7F]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def alpha_words(text: Column | str, pattern: str = ALPHA_WORD_PATTERN) -> Column:
    """Array of the words of a text, in text order."""
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


def whitespace_tokens(text: Column | str) -> Column:
    """Array of the tokens between single white-space characters, empty tokens kept."""
    return F.split(_col(text), WHITESPACE_PATTERN, -1)


def alpha_piece_count(text: Column | str) -> Column:
    """Number of alphabetic words inside a text (an int, 0 when there are none)."""
    return F.size(alpha_words(text)).cast("int")


def has_non_ascii(text: Column | str) -> Column:
    """True when the text holds a character above U+007F."""
    return _col(text).rlike(NON_ASCII_PATTERN)


def is_blank(text: Column | str) -> Column:
    """True for a non-null text that is empty or made only of white space."""
    return _col(text).rlike(BLANK_PATTERN)
