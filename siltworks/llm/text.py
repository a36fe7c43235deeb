"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words. A single-character split is faster than matching ``WORD_PATTERN``."""
    for space in WHITE_SPACE.replace(" ", ""):
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def word_count(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def array_indexes(array: Column) -> Column:
    """Return the zero-based indexes of ``array``."""
    return F.transform(array, lambda _, index: index)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark may inline a named column's expression into a lambda and re-evaluate it for every
    element, which takes quadratic time on long texts.
    """
    return F.transform(F.array(value), body)[0]
