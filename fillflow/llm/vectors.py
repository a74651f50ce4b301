"""What the vector operators share: which vectors count, and their numbers as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_finite(vector: Column) -> Column:
    """True for a vector without null, infinite or undefined entries; false for a null vector."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def of_common_length(rows: DataFrame, column: str) -> tuple[DataFrame, int, int]:
    """The rows whose vector has the commonest length (the longer of two), that length, and their number."""
    lengths = rows.groupBy(F.size(column).alias("size")).count()
    top = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    size, count = (top["size"], top["count"]) if top else (0, 0)
    return rows.filter(F.size(column) == size), size, count


def as_matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """The vectors of a column, all of one length, as rows in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
