"""Column expressions for trimming, normalising and splitting text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
UNICODE_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(UNICODE_WHITE_SPACE))


def normalize_text(text: Column) -> Column:
    """Trim and collapse whitespace, then replace each HTML-like tag with a space."""
    single_spaced = F.trim(F.regexp_replace(text, r"(?U)\s+", " "))
    return F.regexp_replace(single_spaced, "<[^>]*+>", " ")


def lines(content: Column) -> Column:
    """Split file content into lines, ignoring one trailing newline. An empty file has no lines."""
    trimmed = F.regexp_replace(content, r"(?:\r\n|\r|\n)\z", "")
    return F.when(content != "", F.split(trimmed, r"\r\n|\r|\n")).otherwise(F.array())


def tokens(line: Column) -> Column:
    """Split a line on single spaces, keeping empty tokens, so k spaces yield k + 1 tokens."""
    return F.split(line, " ")
