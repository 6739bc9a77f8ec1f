"""Joins of the ride log against small station dimensions.

A station dimension has one row per station id, so it is normally tiny next
to the ride log. It is broadcast only after its size has been measured
against a limit; above the limit the join falls back to a shuffle join, so a
larger-than-expected dimension can never exhaust executor memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_BYTE_LIMIT = 128 << 20
#: What a value of fixed width and the row around it take at most, in bytes.
FIXED_VALUE, ROW = 16, 32


def _value_bytes(field: T.StructField) -> Column:
    column = F.col("`" + field.name.replace("`", "``") + "`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return FIXED_VALUE + F.coalesce(F.octet_length(column), F.lit(0))
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
        # Nested values take more room in rows than as text: numbers have eight bytes each.
        return FIXED_VALUE + 8 * F.coalesce(F.octet_length(F.to_json(F.struct(column))), F.lit(0))
    return F.lit(FIXED_VALUE)


def table_bytes(table: DataFrame) -> int:
    """An upper estimate of the memory that the rows of ``table`` take, by one pass over them."""
    row = sum((_value_bytes(field) for field in table.schema.fields), F.lit(ROW))
    return table.agg(F.sum(row.cast("long"))).first()[0] or 0


def near(table: DataFrame, byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``table``, marked for a broadcast if it takes at most ``byte_limit``. Measuring it is one
    extra job, so its lineage should be cheap (a dimension built from a narrow scan)."""
    return F.broadcast(table) if table_bytes(table) <= byte_limit else table


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "left",
    byte_limit: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Join ``big`` to ``small``; broadcast ``small`` only if it takes at most ``byte_limit``.

    Broadcasting also keeps a hot join key (one station or code holding a
    third of all rides) from landing in a single shuffle partition."""
    return big.join(near(small, byte_limit), on, how)
