"""Adding result columns to a table whose own columns may clash with them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cyclewise.workspace import shared_dir


def named(name: str) -> Column:
    """The column called exactly ``name``, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def append(df: DataFrame, result: Column, schema: StructType) -> DataFrame:
    """``df`` with the fields of the struct column ``result`` after its own columns.

    An input column with the name of a result field, in any case, is replaced.
    """
    taken = {f.name.lower() for f in schema.fields}
    own = [named(c) for c in df.columns if c.lower() not in taken]
    whole = f"_{uuid.uuid4().hex}"
    return df.select(*own, result.alias(whole)).select(
        *own, *(F.col(whole)[f.name].alias(f.name) for f in schema.fields)
    )


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a different number in each row, stored so that it stays the same
    however often the rows are read."""
    shared_dir(df.sparkSession)
    return df.withColumn(name, F.monotonically_increasing_id()).checkpoint()


def in_slices(batches: Iterator, work: Callable[..., pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """``work`` on the columns of all ``batches``, a few rows at a time.

    Python objects for texts and results take several times their bytes, and Spark sends
    thousands of rows at once.
    """
    for batch in batches:
        columns = batch if isinstance(batch, tuple) else (batch,)
        for at in range(0, len(columns[0]), rows):
            yield work(*(c.slice(at, rows) for c in columns))
