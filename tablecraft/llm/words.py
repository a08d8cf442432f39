"""What the operators call a word, and the letter case they ignore."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a longest run of anything but a blank, tab, line break or feed.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def word_list(text: Column) -> Column:
    """The words of ``text`` in order; none for a null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")


def id_text() -> Column:
    """``doc_id`` as text, for pandas: it turns whole numbers beside a null into
    floats, which can't hold large ones."""
    return F.col("doc_id").cast("string").alias("doc_id")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are; null is empty.

    A text of ASCII characters alone takes the much faster ``lower``.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]
