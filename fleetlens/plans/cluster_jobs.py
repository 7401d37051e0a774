"""Jobs over cluster snapshots and build-job polls of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import changes, fleet, health, inventory, scaling
from fleetlens.session import job_folder
from fleetlens.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def select_by_labels(spark: SparkSession, root: str) -> DataFrame:
    """Resources labelled stress-test=true."""
    return inventory.select_by_labels(_t(spark, root, "resources")).select(
        "row_id", "cluster_name", "snapshot_ts", "kind", "namespace", "name")


def scope_to_namespaces(spark: SparkSession, root: str) -> DataFrame:
    res = _t(spark, root, "resources")
    return inventory.scope_to_namespaces(res, res).select(
        "row_id", "cluster_name", "snapshot_ts", "kind", "namespace", "name")


def snapshot_object_counts(spark: SparkSession, root: str) -> DataFrame:
    """Object counts per snapshot table, snapshot and kind over the four snapshot tables."""
    parts = []
    for name in ("pods", "controllers", "resources", "nodes"):
        df = _t(spark, root, name)
        kind = F.col("kind") if "kind" in df.columns else F.lit({"pods": "Pod", "nodes": "Node"}[name])
        parts.append(df.select(F.lit(name).alias("table"), "cluster_name", "snapshot_ts", kind.alias("kind")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table", "cluster_name", "snapshot_ts", "kind").agg(F.count(F.lit(1)).alias("objects"))


def pod_inventory(spark: SparkSession, root: str) -> DataFrame:
    return inventory.pod_inventory(_t(spark, root, "pods"), _t(spark, root, "resources"))


def configmap_inventory(spark: SparkSession, root: str) -> DataFrame:
    return inventory.configmap_inventory(_t(spark, root, "resources"))


def secret_inventory(spark: SparkSession, root: str) -> DataFrame:
    return inventory.secret_inventory(_t(spark, root, "resources"))


def network_policy_inventory(spark: SparkSession, root: str) -> DataFrame:
    return inventory.network_policy_inventory(_t(spark, root, "resources"))


def image_inventory(spark: SparkSession, root: str) -> DataFrame:
    return inventory.image_inventory(_t(spark, root, "resources"))


def admin_policy_inventory(spark: SparkSession, root: str) -> DataFrame:
    return inventory.admin_policy_inventory(_t(spark, root, "resources"))


def resource_census(spark: SparkSession, root: str) -> DataFrame:
    return inventory.resource_census(_t(spark, root, "resources"), _t(spark, root, "pods"))


def fleet_inventory_census(spark: SparkSession, root: str) -> DataFrame:
    """The census of every snapshot, written as a table partitioned by cluster and read back."""
    out = f"{job_folder(spark, 'fleet_inventory_census')}/census"
    census = inventory.resource_census(_t(spark, root, "resources"), _t(spark, root, "pods"))
    census.write.partitionBy("cluster_name").parquet(out)
    return spark.read.schema(census.schema).parquet(out).select("cluster_name", "snapshot_ts", "kind", "measure", "value")


def node_readiness(spark: SparkSession, root: str) -> DataFrame:
    return health.node_readiness(_t(spark, root, "nodes"))


def control_plane_nodes(spark: SparkSession, root: str) -> DataFrame:
    return health.control_plane_nodes(_t(spark, root, "nodes"))


def unhealthy_pods(spark: SparkSession, root: str) -> DataFrame:
    return health.unhealthy_pod_list(_t(spark, root, "pods"))


def container_failures(spark: SparkSession, root: str) -> DataFrame:
    return health.container_failures(_t(spark, root, "pods"))


def deployment_readiness(spark: SparkSession, root: str) -> DataFrame:
    return health.deployment_readiness(_t(spark, root, "controllers"), _t(spark, root, "pods"))


def statefulset_started(spark: SparkSession, root: str) -> DataFrame:
    return health.statefulset_started(_t(spark, root, "controllers"), _t(spark, root, "pods"))


def missing_mounts(spark: SparkSession, root: str) -> DataFrame:
    return health.missing_mounts(_t(spark, root, "controllers"), _t(spark, root, "resources"))


def job_rollup(spark: SparkSession, root: str) -> DataFrame:
    return health.job_rollup(_t(spark, root, "job_polls"))


def job_durations(spark: SparkSession, root: str) -> DataFrame:
    """Build-job durations per run and namespace over every poll of the folder."""
    return health.job_durations(_t(spark, root, "job_polls"))


def job_status(spark: SparkSession, root: str) -> DataFrame:
    return health.job_status(_t(spark, root, "job_polls"))


def success_rate_alerts(spark: SparkSession, root: str) -> DataFrame:
    return health.success_rate_alerts(health.job_rollup(_t(spark, root, "job_polls")))


def build_job_health(spark: SparkSession, root: str) -> DataFrame:
    """Build-job rollup per poll; job status, unhealthy pods and their container failures are written as side tables."""
    out = job_folder(spark, "build_job_health")
    polls, pods = _t(spark, root, "job_polls"), _t(spark, root, "pods")
    health.job_status(polls).write.parquet(f"{out}/job_status")
    health.unhealthy_pod_list(pods).write.parquet(f"{out}/unhealthy_pods")
    health.container_failures(pods).write.parquet(f"{out}/container_failures")
    return health.job_rollup(polls)


def readiness_latency_summary(spark: SparkSession, root: str) -> DataFrame:
    """How fast a stress run's namespaces, deployments and StatefulSets became ready, per run and kind."""
    res, ctl, pods = (_t(spark, root, t) for t in ("resources", "controllers", "pods"))
    verdicts = health.readiness_verdicts(health.readiness_observations(res, ctl, pods),
                                         health.run_snapshots(res, ctl, pods))
    return health.readiness_summary(verdicts)



def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Objects created, lost or in a new phase since the previous snapshot, to spot lost data and stuck objects."""
    return changes.snapshot_changes(changes.snapshot_objects(*(_t(spark, root, t) for t in ("resources", "controllers", "pods"))))


def build_scaling_study(spark: SparkSession, root: str) -> DataFrame:
    """Build-job completion by cluster size, to see how much faster larger clusters finish and whether fewer jobs fail."""
    return scaling.build_scaling_study(_t(spark, root, "job_polls"), _t(spark, root, "nodes"))


def fleet_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Every cluster's disks, nodes, pods and latest runs on one page."""
    names = ("clusters", "nodes", "results", "thresholds", "pods", "job_polls", "operations")
    return fleet.fleet_health_report({name: read_table(spark, root, name) for name in names})
