"""Document fingerprints: a Merkle tree over the paragraphs and sections of a text.

Leaves are the hashes of paragraphs, with long paragraphs cut at clauses.  A
section ends after a leaf whose hash ends in 0 or 1, so sections depend on
content and not on position, and an edit changes only the sections around it.
The root hashes the section hashes: equal roots mean equal texts, and below
different roots the sections and leaves that differ locate the edits.

A fingerprint is text: the root, then each section after a slash, its leaves
separated by spaces.  All functions are Spark column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every character falls into exactly one match: up to 32 characters of a clause with its end marks, or marks alone.
PASSAGE = r"[^\n.!?;:,]{1,32}+[\n.!?;:, ]*+|[\n.!?;:,]++"
LEAF_DIGITS = 12


def passages(text: Column) -> Column:
    """The pieces of a text that the leaves stand for; joined they give the text."""
    return F.regexp_extract_all(text, F.lit(PASSAGE), F.lit(0))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null counts as empty."""
    leaves = F.transform(passages(F.coalesce(text, F.lit(""))), lambda p: F.substring(F.sha2(p, 256), 1, LEAF_DIGITS))
    # "leaf leaf leaf/leaf leaf": a slash after each leaf that closes its section.
    sections = F.regexp_replace(F.array_join(leaves, " "), "(?<=[01]) ", "/")
    root = F.sha2(F.array_join(F.transform(F.split(sections, "/"), lambda s: F.sha2(s, 256)), ""), 256)
    return F.concat_ws("/", root, sections)


def root(print_: Column) -> Column:
    return F.substring_index(print_, "/", 1)


def _leaves(print_: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.substring(print_, 66, 2**31 - 1), "[ /]"), lambda leaf: leaf != ""))


def likeness(a: Column, b: Column) -> Column:
    """Shared leaves of two fingerprints, 0 (none) to 1 (all)."""
    x, y = _leaves(a), _leaves(b)
    total = F.size(x) + F.size(y)
    return F.when((root(a) == root(b)) | (total == 0), F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(x, y)) / total)


def edited_sections(a: Column, b: Column) -> Column:
    """Sections of fingerprint ``a`` that ``b`` doesn't have; empty where the roots agree."""
    below = lambda f: F.split(F.substring(f, 66, 2**31 - 1), "/")
    return F.when(root(a) == root(b), F.array().cast("array<string>")).otherwise(F.array_except(below(a), below(b)))


def edited_passages(text: Column, a: Column, b: Column) -> Column:
    """The pieces of ``text``, whose fingerprint is ``a``, that the text behind ``b`` doesn't have."""
    changed = F.flatten(F.transform(edited_sections(a, b), lambda s: F.split(s, " ")))
    gone = F.array_except(changed, _leaves(b))
    return F.filter(passages(text), lambda p: F.array_contains(gone, F.substring(F.sha2(p, 256), 1, LEAF_DIGITS)))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with its ``fingerprint``; an existing column of that name is replaced."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))
