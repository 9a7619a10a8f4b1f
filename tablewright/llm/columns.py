"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_bytes(name: str = "text") -> Column:
    """Cast a text column to binary, replacing NULL with empty bytes."""
    return F.coalesce(F.col(name).cast("binary"), F.lit(b""))


def row_key() -> Column:
    """Build a join key from the id and a text hash, so NULL and duplicate ids join correctly."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        F.xxhash64(doc_id.isNull(), utf8_bytes()).alias("variant"),
    )
