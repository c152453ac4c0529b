"""Merkle trees over the sections and paragraphs of documents, built from SQL functions only.

A text splits into sections at blank lines, sections into paragraphs at line breaks, and
paragraphs into pieces of at most ``PIECE`` characters.  Each node's hash covers its
children's, so equal roots mean equal texts and unequal branches lead to the edits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE = 32
BLANK_LINES = r"\n[ \t\r]*\n"


def pieces_of(paragraph: Column) -> Column:
    return F.transform(F.regexp_extract_all(paragraph, F.lit(f"(?s).{{1,{PIECE}}}"), 0), lambda piece: F.xxhash64(piece))


def tree(text: Column) -> Column:
    """The hashes below the root: an array of sections, each an array of paragraphs, each an array of pieces."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), BLANK_LINES),
                       lambda section: F.transform(F.split(section, "\n"), pieces_of))


def paragraph_hashes(nodes: Column) -> Column:
    """The hash of every paragraph, grouped by section."""
    return F.transform(nodes, lambda section: F.transform(section, lambda pieces: F.xxhash64(pieces, F.size(pieces))))


def section_hashes(nodes: Column) -> Column:
    return F.transform(paragraph_hashes(nodes), lambda paragraphs: F.xxhash64(paragraphs, F.size(paragraphs)))


def root(text: Column, nodes: Column) -> Column:
    """32 hexadecimal digits for the whole tree; blank lines count by their exact characters."""
    return F.md5(F.concat_ws(" ", section_hashes(nodes).cast("array<string>"), F.xxhash64(F.coalesce(text, F.lit("")))))


def leaves(nodes: Column) -> Column:
    """All pieces' hashes once each."""
    return F.array_distinct(F.flatten(F.flatten(nodes)))


def fingerprint(text: Column) -> Column:
    """Root, sections, paragraphs and pieces of a text.  A null text counts as an empty one."""
    nodes = tree(text)
    return F.struct(root(text, nodes).alias("root"), section_hashes(nodes).alias("sections"),
                    F.flatten(paragraph_hashes(nodes)).alias("paragraphs"), leaves(nodes).alias("pieces"))


def compact(text: Column) -> Column:
    """The root and the distinct pieces: enough to compare texts, and small enough to move."""
    nodes = tree(text)
    return F.struct(root(text, nodes).alias("root"), leaves(nodes).alias("pieces"))


def to_string(print_: Column) -> Column:
    """The root, a colon and 8 hexadecimal digits for each piece."""
    return F.concat(print_["root"], F.lit(":"), F.array_join(F.transform(print_["pieces"], lambda h: F.lpad(F.hex(h.bitwiseAND(0xFFFFFFFF)), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of pieces that two fingerprints have in common, from 0 to 1; 1 if the roots are equal."""
    shared = F.size(F.array_intersect(a["pieces"], b["pieces"]))
    total = F.greatest(F.size(a["pieces"]) + F.size(b["pieces"]), F.lit(1))
    return F.when(a["root"] == b["root"], F.lit(1.0)).otherwise(2.0 * shared / total)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Positions, from 0, of the paragraphs of ``a`` that ``b`` lacks."""
    return F.filter(F.transform(a["paragraphs"], lambda h, i: F.when(~F.array_contains(b["paragraphs"], h), i)), lambda i: i.isNotNull())
