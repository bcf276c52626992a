"""Word expressions shared by the corpus operators (built-in functions only)."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words: ASCII white space.
BLANKS = r"[\x20\x09-\x0D]+"
#: What separates words: every ASCII character but digits and lower-case letters.
PUNCTUATION = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case; other letters keep their case."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def split_words(text: Column, separators: str) -> Column:
    """The non-empty parts of ``text`` between separators; none for null.

    Splitting takes a tenth of the time that extracting all matches of a pattern takes,
    which copies the text for each match.
    """
    return F.coalesce(F.array_remove(F.split(text, separators), ""), F.array().cast("array<string>"))


def word_list(text: Column, separators: str = PUNCTUATION) -> Column:
    """The words of ``text`` in lower case (A-Z only), in order; empty for null."""
    return split_words(ascii_lower(text), separators)


def word_count(text: Column, separators: str = BLANKS) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.size(split_words(text, separators)).cast("long")
