"""The whole fleet on one page."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import pct
from fleetlens.operators import hardware, health
from fleetlens.operators.common import pick_per_key
from fleetlens.operators.history import latest_results
from fleetlens.operators.validate import validate_thresholds

CLUSTER = "cluster_name"


def fleet_health_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per cluster known to any table: disk grades, node and pod health, latest build and load run.

    ``tables`` holds clusters, nodes, results, thresholds, pods, job_polls and operations.  A column is NULL
    where the cluster has no rows in its table, and a count is 0 where it has rows but none to count.
    Every part is summed to one row per cluster before the parts are joined.
    """
    known = {name: tables[name].select(CLUSTER).distinct() for name in ("nodes", "results", "pods", "job_polls", "operations")}
    identity = hardware.cluster_identity(tables["clusters"]).select(F.col("source_cluster").alias(CLUSTER), "platform")

    ready = health.node_readiness(health.latest_snapshot(tables["nodes"])).groupBy(CLUSTER).agg(
        F.count("*").alias("nodes"), F.count_if("ready").alias("ready_nodes"))

    latest = latest_results(tables["results"])
    fsync = latest.where("test_name = 'fsync_write'").select(CLUSTER, F.col("sync_p99_us").alias("fsync_p99_us"))
    statuses = validate_thresholds(latest, tables["thresholds"]).groupBy(CLUSTER).agg(
        *[F.count_if(F.col("status") == s).alias(f"{s}_checks") for s in ("warning", "failed")])
    checks = known["results"].join(statuses, CLUSTER, "left").fillna(0)

    bad = health.unhealthy_pods(health.latest_snapshot(tables["pods"])).groupBy(CLUSTER).agg(
        F.count("*").alias("unhealthy_pods"))
    pods = known["pods"].join(bad, CLUSTER, "left").fillna(0)

    polls = health.job_rollup(tables["job_polls"]).where("namespace is null").select(CLUSTER, "observed_ts", "run_id", "success_rate")
    builds = pick_per_key(polls, [CLUSTER], ["observed_ts", "run_id"]).select(CLUSTER, F.col("success_rate").alias("build_success_rate"))

    runs = tables["operations"].groupBy(CLUSTER, "run_id").agg(
        F.max("finished_ts").alias("ended"), pct(F.count_if(~F.col("ok")), F.count("*")).alias("load_failed_pct"))
    loads = pick_per_key(runs, [CLUSTER], ["ended", "run_id"]).select(CLUSTER, "load_failed_pct")

    clusters = reduce(DataFrame.union, known.values(), identity.select(CLUSTER)).distinct()
    parts = [identity, ready, fsync, checks, pods, builds, loads]
    page = reduce(lambda left, part: left.join(part, CLUSTER, "left"), parts, clusters)
    return page.select(CLUSTER, "platform", "nodes", "ready_nodes", "fsync_p99_us", "warning_checks", "failed_checks",
                       "unhealthy_pods", "build_success_rate", "load_failed_pct")
