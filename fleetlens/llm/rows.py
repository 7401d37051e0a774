"""Helpers to run a function over the texts of a table while other columns ride along."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


def quoted(name: str) -> str:
    """``name`` as a column reference, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def as_doc(df: DataFrame, carry: Sequence[str] | None):
    """The columns ``carry`` (all columns for None) as one struct column named doc."""
    return F.struct(*[F.col(quoted(c)) for c in (df.columns if carry is None else carry)]).alias("doc")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def map_texts(
    df: DataFrame,
    compute: Callable[[], Callable[[list], Sequence[Sequence]]],
    schema: str,
    carry: Sequence[str] | None = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """One output row per input row: struct ``doc`` and the columns of ``schema`` computed from its text.

    ``compute`` is called once per task and returns a function from a list of
    texts (None for null) to one list of values per column of ``schema``.
    """
    source = df.select(as_doc(df, carry), F.col(quoted(text)).cast("string").alias("text"))
    added = StructType.fromDDL(schema)
    result = StructType([StructField("doc", source.schema["doc"].dataType), *added.fields])
    types = [f.type for f in to_arrow_schema(added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = compute()
        for batch in batches:
            values = function(batch.column(1).to_pylist())
            columns = [pa.array(v, t) for v, t in zip(values, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=result.names)

    return source.mapInArrow(run, result)
