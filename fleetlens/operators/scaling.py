"""How build jobs fare on clusters of different size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators import health
from fleetlens.operators.common import as_of_join


def cluster_sizes(nodes: DataFrame) -> DataFrame:
    """Number of distinct nodes of every cluster snapshot."""
    return nodes.groupBy(*health.SNAPSHOT).agg(F.count_distinct("name").alias("nodes"))


def build_scaling_study(job_polls: DataFrame, nodes: DataFrame, timeout_s: int = 3600) -> DataFrame:
    """Build runs and their speed by the number of nodes of the cluster, NULL for clusters never captured.

    A run's size is that of the cluster's latest snapshot when the run started, or of its first one if
    the run is older.  Job counts, failures and times cover completed runs only.  ``speedup`` compares jobs per
    second with the smallest known size that has completed runs.
    """
    jobs = health.build_jobs(job_polls)
    runs = health.job_completion(health.poll_activity(jobs), timeout_s)
    sizes = cluster_sizes(nodes)
    first = sizes.groupBy("cluster_name").agg(F.min_by("nodes", "snapshot_ts").alias("first_nodes"))
    sized = as_of_join(runs, sizes, ["cluster_name"], "first_poll_ts", "snapshot_ts", "size").join(first, "cluster_name", "left")
    ended = health.job_status_of(jobs, health.POLL).select(
        "cluster_name", "run_id", F.col("observed_ts").alias("decided_ts"), "total_jobs", F.col("failed").alias("failed_jobs"))
    done = F.col("verdict") == "completed"
    outcome = sized.join(ended, ["cluster_name", "run_id", "decided_ts"], "left").select(
        F.coalesce("size.nodes", "first_nodes").alias("nodes"), done.alias("done"),
        *[F.when(done, F.col(c)).alias(c) for c in ("total_jobs", "failed_jobs", "elapsed_s")])
    by_size = outcome.groupBy("nodes").agg(
        F.count("*").alias("runs"), F.count_if(~F.col("done")).alias("timed_out"),
        F.coalesce(F.sum("total_jobs"), F.lit(0)).alias("jobs"), F.coalesce(F.sum("failed_jobs"), F.lit(0)).alias("failed_jobs"),
        F.try_divide(F.sum("failed_jobs") * 100.0, F.sum("total_jobs")).alias("failed_pct"),
        F.avg("elapsed_s").alias("mean_elapsed_s"), F.try_divide(F.sum("total_jobs"), F.sum("elapsed_s")).alias("jobs_per_s"))
    smallest = by_size.where("nodes is not null and jobs_per_s is not null").agg(F.min_by("jobs_per_s", "nodes")).scalar()
    return by_size.withColumn("speedup", F.try_divide("jobs_per_s", smallest))
