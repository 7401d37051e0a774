"""Vectors as whole numbers, so that distances and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components must stay below this size; squared distances over 512 components then fit in 64 bits.
COMPONENT_LIMIT = 1 << 26


def whole_vectors(rows: DataFrame, scale: int, carry: dict[str, Column], vector: str = "embedding") -> DataFrame:
    """The columns ``carry`` and ``v array<int>``: each component x of ``vector`` as floor(scale * x), computed as double.

    Rows whose vector is null, or holds a null, NaN or infinite component or one of
    ``COMPONENT_LIMIT`` or more after scaling, are left out.
    """
    scaled = F.col(vector).cast("array<double>")
    sound = F.forall(scaled, lambda x: F.coalesce(F.abs(x * scale) < COMPONENT_LIMIT, F.lit(False)))
    whole = F.transform(scaled, lambda x: F.floor(x * scale).try_cast("int"))
    return rows.where(sound).select(*[c.alias(name) for name, c in carry.items()], whole.alias("v"))


def of_one_length(vectors: DataFrame, multiple: int = 1) -> DataFrame:
    """Rows of ``id, v, ...`` whose vector is as long as that of the smallest id; only multiples of ``multiple`` count, 0 does not."""
    fitting = vectors.where((F.size("v") > 0) & (F.size("v") % multiple == 0))
    first = fitting.orderBy(F.col("id").asc_nulls_last(), "v").select(F.size("v")).first()
    return fitting.where(F.size("v") == (first[0] if first else 0))


def matrix(column: pa.Array | pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)
