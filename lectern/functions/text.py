"""Text cleaning and tokenising expressions for subtitles and log lines.

All work is done with built-in, code-generated string functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as Java regular expressions define \s:
# space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = " \\t\\n\\x0B\\f\\r"
# Everything that is neither an ASCII letter nor ASCII whitespace.
NOT_LETTER_OR_SPACE = f"[^a-zA-Z{ASCII_WHITESPACE}]"
# A line break: line feed with an optional preceding carriage return.
LINE_BREAK = "\\r?\\n"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_lines(col: str | Column) -> Column:
    """Array of the pieces of a text between line breaks."""
    return F.split(_c(col), LINE_BREAK, -1)


def clean_text(col: str | Column) -> Column:
    """Delete every character except ASCII letters and whitespace, then lower-case.

    ``Don't`` becomes ``dont``, ``cafés`` becomes ``cafs`` and digits vanish;
    inner and outer whitespace is kept as is.
    """
    return F.lower(F.regexp_replace(_c(col), NOT_LETTER_OR_SPACE, ""))


def has_visible(col: str | Column) -> Column:
    """True when the text holds at least one non-whitespace character."""
    return _c(col).rlike(f"[^{ASCII_WHITESPACE}]")


def split_on_space(col: str | Column) -> Column:
    """Array of the pieces between single space characters (tabs stay inside)."""
    return F.split(_c(col), " ", -1)


# The same six characters as literal text, for trimming.
ASCII_WHITESPACE_CHARS = " \t\n\x0b\f\r"


def strip_ascii_whitespace(col: str | Column) -> Column:
    """Remove surrounding ASCII whitespace (tabs and line ends included)."""
    return F.trim(_c(col), F.lit(ASCII_WHITESPACE_CHARS))


def drop_trailing_cr(col: str | Column) -> Column:
    """Remove one trailing carriage return (without a regular expression)."""
    c = _c(col)
    return F.when(F.endswith(c, F.lit("\r")), F.substr(c, F.lit(1), F.length(c) - 1)) \
        .otherwise(c)
