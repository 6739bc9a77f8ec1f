"""Short keys that stand for whole rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: Sequence[str]) -> Column:
    """A 128-bit digest of the values in ``columns``; NULL equals NULL, and a NULL object
    differs from an object that holds NULL. Grouping by it needs a fraction of the memory
    and shuffle that whole rows take."""
    return F.unhex(F.md5(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})))
