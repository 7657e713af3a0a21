"""Keys for documents that may lack an id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH = (1 << 62) - 1


def document_key(id: str, text: str, first: bool = False) -> Column:
    """The id, or for a document without one a number made from its text.

    Such numbers lie above all ids under 2**62, or with ``first`` below all
    over -2**62. They are the same whenever the plan runs again. Documents
    without an id share one only if their texts are equal.
    """
    start = -(1 << 63) if first else 1 << 62
    return F.coalesce(F.col(id).cast("long"), F.xxhash64(F.col(text)).bitwiseAND(F.lit(_HASH)) + F.lit(start))
