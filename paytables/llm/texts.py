"""What the operators share about a document's text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_version() -> Column:
    """Tells apart different texts under one doc_id."""
    return F.coalesce(F.crc32("text"), F.lit(-1))
