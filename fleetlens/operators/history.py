"""Result-history queries: history listing, latest and recent results, long form, summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.catalog import METRICS
from fleetlens.operators.common import pick_per_key
from fleetlens.schemas import METRIC_COLUMNS
from fleetlens.sources.tables import clean_results

MEASUREMENT_KEY = ["cluster_name", "node_name", "test_name", "timestamp", "run_uuid"]


def _front(df: DataFrame, first: list[str]) -> DataFrame:
    return df.select(*first, *[c for c in df.columns if c not in first])


def results_history(results: DataFrame, cluster: str | None = None, test: str | None = None) -> DataFrame:
    """Results of a cluster (every cluster when ``cluster`` is None), newest first.

    Failed and repeated rows are kept; ``failed`` is true for any non-NULL error,
    the empty string included.  Ordered by cluster, then timestamp and uuid
    descending.
    """
    df = clean_results(results)
    if cluster is not None:
        df = df.where(F.col("cluster_name") == cluster)
    if test is not None:
        df = df.where(F.col("test_name") == test)
    df = df.withColumn("failed", F.col("error").isNotNull())
    df = _front(df, ["uuid", "cluster_name", "node_name", "test_name", "timestamp", "failed", "error",
                     "iops_read", "iops_write", "run_uuid"])
    return df.orderBy("cluster_name", F.desc("timestamp"), F.desc("uuid"))


def latest_results(results: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The newest error-free result of every (cluster, test); ties go to the greater uuid.

    Failed rows are dropped before ranking and the node is not part of the key.
    ``columns`` limits the carried value columns (keys, timestamp and uuid
    always come along): the winner is packed into one struct, which the
    optimizer cannot prune afterwards, so callers needing a few metrics name
    them and the scan reads only those.
    """
    good = clean_results(results).where(F.col("error").isNull())
    if columns is not None:
        keep = ["cluster_name", "test_name", "timestamp", "uuid"]
        good = good.select(*keep, *[c for c in columns if c not in keep])
    out = pick_per_key(good, ["cluster_name", "test_name"], ["timestamp", "uuid"])
    first = ["cluster_name", "test_name", "uuid", "node_name", "timestamp", "iops_read", "iops_write",
             "lat_clat_avg_us", "run_uuid"]
    return _front(out, [c for c in first if c in out.columns])


def recent_results(results: DataFrame, limit: int = 10) -> DataFrame:
    """The newest ``limit`` results of every (cluster, test), failed and repeated rows included.

    ``rank`` is the position by timestamp then uuid, both descending.  The
    rank filter is planned as a per-partition group limit before the shuffle,
    so a hot (cluster, test) ships at most ``limit`` rows per task.
    """
    w = Window.partitionBy("cluster_name", "test_name").orderBy(F.desc("timestamp"), F.desc("uuid"))
    df = clean_results(results).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return _front(df, ["cluster_name", "test_name", "rank", "uuid", "timestamp", "error"])


def metric_table(results: DataFrame) -> DataFrame:
    """Long form for reports: one row per non-NULL metric of a good result, one 'error' row per failed one."""
    df = clean_results(results)
    cells = [
        F.struct(F.lit(m.key).alias("metric"), F.lit(m.unit).alias("unit"),
                 F.col(m.key).cast("double").alias("value"), F.lit(None).cast("string").alias("message"))
        for m in METRICS
    ]
    error_cell = F.struct(F.lit("error").alias("metric"), F.lit(None).cast("string").alias("unit"),
                          F.lit(None).cast("double").alias("value"), F.col("error").alias("message"))
    cells_col = F.when(F.col("error").isNull(), F.filter(F.array(*cells), lambda c: c["value"].isNotNull())).otherwise(
        F.array(error_cell))
    return df.select("uuid", "cluster_name", "test_name", F.inline(cells_col))


def list_clusters(results: DataFrame) -> DataFrame:
    """Distinct cluster names, exact, in code-point order."""
    return results.select("cluster_name").distinct().orderBy("cluster_name")


def cluster_summary(results: DataFrame) -> DataFrame:
    """Per (cluster, infrastructure type): rows, distinct tests, first and last time, failed rows."""
    return results.groupBy("cluster_name", "infrastructure_type").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_distinct("test_name").alias("tests"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
    )


def duplicate_measurements(results: DataFrame) -> DataFrame:
    """Measurements held by two or more rows, with their uuids and whether all copies agree.

    A measurement is (cluster, node, test, timestamp, run_uuid) with NULLs equal.
    ``same_values`` compares every metric and the error, NULL equal to NULL.
    """
    df = clean_results(results)
    values = F.struct(*[F.col(c) for c in METRIC_COLUMNS + ["runtime_ms", "error"]])
    agg = df.groupBy(*MEASUREMENT_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("uuid")).alias("uuids"),
        F.min(values).alias("_lo"),
        F.max(values).alias("_hi"),
    )
    return agg.where(F.col("copies") >= 2).select(
        *MEASUREMENT_KEY, "copies", "uuids", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_values"))
