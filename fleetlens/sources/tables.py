"""Reading the Parquet tables of a data folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.columns import nan_to_null
from fleetlens.schemas import METRIC_COLUMNS, schema_of


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of folder ``root`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def read_results(spark: SparkSession, *paths: str) -> DataFrame:
    """Scan result history files with the fixed results schema.

    Files written before ``run_uuid`` or ``created_at`` existed read those
    columns as NULL.  NaN metric values become NULL so that later comparisons
    and averages never see them (``NaN > x`` is true in Spark).
    """
    df = spark.read.schema(schema_of("results")).parquet(*paths)
    return clean_results(df)


def clean_results(df: DataFrame) -> DataFrame:
    """Replace NaN in every metric column by NULL, leaving other columns as they are."""
    return df.withColumns({m: nan_to_null(m) for m in METRIC_COLUMNS if m in df.columns})
