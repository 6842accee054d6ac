"""Tell documents apart whose ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(*columns: str) -> Column:
    """A digest of these columns, never null: only rows that are equal in all of them share it."""
    digests = [F.coalesce(F.md5(F.col(c).cast("string")), F.lit("-")) for c in columns]
    return F.unhex(F.md5(F.concat_ws(" ", *digests)))
