"""Explicit schemas of every table the library reads.

Reading with a fixed schema (never inference) keeps plans stable, lets Parquet
prune columns, and makes older files that lack a column (``run_uuid``,
``created_at``) read it as NULL instead of failing.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# The thirteen double-valued benchmark metrics of a result row, in table order.
METRIC_COLUMNS = [
    "iops_read",
    "iops_write",
    "bw_read_mbs",
    "bw_write_mbs",
    "lat_clat_avg_us",
    "lat_clat_p99_us",
    "lat_clat_p9999_us",
    "sync_avg_us",
    "sync_p99_us",
    "sync_p9999_us",
    "cpu_usr_pct",
    "cpu_sys_pct",
    "disk_util_pct",
]

# Column names of the results table, in table order.
RESULTS_COLUMNS = ["uuid", "cluster_name", "infrastructure_type", "node_name", "test_name", "timestamp",
                   *METRIC_COLUMNS, "runtime_ms", "error", "run_uuid", "created_at"]

_METRIC_DDL = ", ".join(f"{m} DOUBLE" for m in METRIC_COLUMNS)

RESULTS_DDL = (
    "uuid STRING, cluster_name STRING, infrastructure_type STRING, node_name STRING, "
    "test_name STRING, timestamp TIMESTAMP_NTZ, "
    + _METRIC_DDL
    + ", runtime_ms BIGINT, error STRING, run_uuid STRING, created_at TIMESTAMP_NTZ"
)

CAPTURES_DDL = (
    "capture_id STRING, cluster_name STRING, node_name STRING, test_name STRING, "
    "run_uuid STRING, timestamp STRING, output_format STRING, raw_output STRING, "
    "error STRING, source_path STRING"
)

WORKLOADS_DDL = "test_name STRING, rw STRING, bs STRING, size STRING, iodepth INT, ioengine STRING"

THRESHOLDS_DDL = "rule_id STRING, test_name STRING, metric STRING, bound STRING, threshold DOUBLE"

CLUSTERS_DDL = (
    "doc_id STRING, source_cluster STRING, captured_ts TIMESTAMP, "
    "infrastructure_json STRING, version_json STRING"
)

_CONDITIONS = "ARRAY<STRUCT<type: STRING, status: STRING>>"

NODES_DDL = (
    "row_id STRING, cluster_name STRING, snapshot_ts TIMESTAMP, name STRING, "
    "labels MAP<STRING, STRING>, cpu STRING, memory STRING, architecture STRING, "
    f"conditions {_CONDITIONS}"
)

CONTAINER_STATUSES = (
    "ARRAY<STRUCT<name: STRING, ready: BOOLEAN, "
    "waiting: STRUCT<reason: STRING, message: STRING>, "
    "terminated: STRUCT<reason: STRING, exit_code: INT>>>"
)

PODS_DDL = (
    "row_id STRING, cluster_name STRING, snapshot_ts TIMESTAMP, run_id STRING, "
    "namespace STRING, name STRING, labels MAP<STRING, STRING>, phase STRING, "
    f"conditions {_CONDITIONS}, container_statuses {CONTAINER_STATUSES}"
)

CONTROLLERS_DDL = (
    "row_id STRING, cluster_name STRING, snapshot_ts TIMESTAMP, run_id STRING, kind STRING, "
    "namespace STRING, name STRING, labels MAP<STRING, STRING>, spec_replicas INT, "
    "replicas INT, ready_replicas INT, available_replicas INT, updated_replicas INT, "
    "volumes ARRAY<STRUCT<kind: STRING, name: STRING>>"
)

RESOURCES_DDL = (
    "row_id STRING, cluster_name STRING, snapshot_ts TIMESTAMP, run_id STRING, kind STRING, "
    "namespace STRING, name STRING, labels MAP<STRING, STRING>, phase STRING, "
    "ingress ARRAY<STRING>, egress ARRAY<STRING>, priority INT, created STRING, "
    "image_reference STRING"
)

JOB_POLLS_DDL = (
    "obs_id BIGINT, run_id STRING, cluster_name STRING, observed_ts TIMESTAMP, "
    "namespace STRING, name STRING, labels MAP<STRING, STRING>, succeeded INT, "
    "failed INT, active INT"
)

LOG_LINES_DDL = (
    "line_id BIGINT, run_id STRING, cluster_name STRING, file_name STRING, "
    "line_no INT, line STRING"
)

OPERATIONS_DDL = (
    "op_id BIGINT, run_id STRING, cluster_name STRING, namespace_idx INT, namespace STRING, "
    "operation STRING, ok BOOLEAN, status INT, error STRING, attempts INT, "
    "finished_ts TIMESTAMP"
)

TABLE_DDL = {
    "results": RESULTS_DDL,
    "captures": CAPTURES_DDL,
    "workloads": WORKLOADS_DDL,
    "thresholds": THRESHOLDS_DDL,
    "clusters": CLUSTERS_DDL,
    "nodes": NODES_DDL,
    "pods": PODS_DDL,
    "controllers": CONTROLLERS_DDL,
    "resources": RESOURCES_DDL,
    "job_polls": JOB_POLLS_DDL,
    "log_lines": LOG_LINES_DDL,
    "operations": OPERATIONS_DDL,
}


def schema_of(table: str) -> StructType:
    """The StructType of a named table."""
    return StructType.fromDDL(TABLE_DDL[table])
