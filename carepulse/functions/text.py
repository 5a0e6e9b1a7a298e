"""Text rules shared by the feed, directory and reply jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to U+0020 count as white space at the ends of a string,
# matching the usual JVM ``String.trim`` rule (Spark's ``trim`` only strips
# spaces).
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Hangul syllables block, U+AC00 to U+D7A3.
HANGUL_SYLLABLE = "[\uac00-\ud7a3]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def edge_trim(c) -> Column:
    """Strip every character up to U+0020 from both ends."""
    return F.regexp_replace(_col(c), _EDGE_CONTROL, "")


def is_blank(c) -> Column:
    """Null-safe: true when null or empty after :func:`edge_trim`."""
    c = _col(c)
    return c.isNull() | (edge_trim(c) == "")


def clean_feed_string(c) -> Column:
    """Null, the exact text ``null`` or blank become NULL; others are trimmed.

    The literal test runs before trimming, so ``' null '`` gives ``'null'``.
    """
    c = _col(c)
    return F.when(c.isNull() | (c == "null"), F.lit(None).cast("string")) \
        .when(edge_trim(c) == "", F.lit(None).cast("string")) \
        .otherwise(edge_trim(c))


def valid_key(c) -> Column:
    """True for an id that is not null, not blank and not exactly ``null``."""
    c = _col(c)
    return c.isNotNull() & (edge_trim(c) != "") & (c != "null")


def clean_answer(c) -> Column:
    """Strip markdown symbols and line breaks from a model answer.

    In order: delete ``*``, ``#``, backticks and ``-``; turn a literal
    backslash-n and each line feed into a space; collapse runs of two or more
    white-space characters (space, tab, LF, VT, FF, CR) into one space; trim.
    Null gives ''.
    """
    c = F.coalesce(_col(c), F.lit(""))
    c = F.regexp_replace(c, r"[*#`\-]", "")
    c = F.regexp_replace(c, r"\\n|\n", " ")
    c = F.regexp_replace(c, r"[ \t\n\x0B\f\r]{2,}", " ")
    return edge_trim(c)


def contains_hangul(c) -> Column:
    return _col(c).rlike(HANGUL_SYLLABLE)


def address_part(addr, n: int) -> Column:
    """The n-th (1-based) space-separated word of an address, empty pieces ignored."""
    words = F.filter(F.split(_col(addr), " "), lambda w: w != "")
    return F.try_element_at(words, F.lit(n))
