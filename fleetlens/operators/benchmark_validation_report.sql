-- Per run: target node and its hardware, success counts, check counts and issue lists.
WITH good AS (
  SELECT uuid, run_uuid, cluster_name, node_name, test_name,
    CASE WHEN isnan(iops_read) THEN NULL ELSE iops_read END AS iops_read,
    CASE WHEN isnan(iops_write) THEN NULL ELSE iops_write END AS iops_write,
    CASE WHEN isnan(bw_read_mbs) THEN NULL ELSE bw_read_mbs END AS bw_read_mbs,
    CASE WHEN isnan(bw_write_mbs) THEN NULL ELSE bw_write_mbs END AS bw_write_mbs,
    CASE WHEN isnan(lat_clat_avg_us) THEN NULL ELSE lat_clat_avg_us END AS lat_clat_avg_us,
    CASE WHEN isnan(lat_clat_p99_us) THEN NULL ELSE lat_clat_p99_us END AS lat_clat_p99_us,
    CASE WHEN isnan(lat_clat_p9999_us) THEN NULL ELSE lat_clat_p9999_us END AS lat_clat_p9999_us,
    CASE WHEN isnan(sync_avg_us) THEN NULL ELSE sync_avg_us END AS sync_avg_us,
    CASE WHEN isnan(sync_p99_us) THEN NULL ELSE sync_p99_us END AS sync_p99_us,
    CASE WHEN isnan(sync_p9999_us) THEN NULL ELSE sync_p9999_us END AS sync_p9999_us,
    CASE WHEN isnan(cpu_usr_pct) THEN NULL ELSE cpu_usr_pct END AS cpu_usr_pct,
    CASE WHEN isnan(cpu_sys_pct) THEN NULL ELSE cpu_sys_pct END AS cpu_sys_pct,
    CASE WHEN isnan(disk_util_pct) THEN NULL ELSE disk_util_pct END AS disk_util_pct,
    CAST(runtime_ms AS DOUBLE) AS runtime_ms
  FROM results WHERE error IS NULL AND run_uuid IS NOT NULL
), long AS (
  UNPIVOT good ON iops_read, iops_write, bw_read_mbs, bw_write_mbs, lat_clat_avg_us, lat_clat_p99_us, lat_clat_p9999_us, sync_avg_us, sync_p99_us, sync_p9999_us, cpu_usr_pct, cpu_sys_pct, disk_util_pct, runtime_ms INTO NAME metric VALUE actual
), checks AS (
  SELECT l.uuid, t.rule_id, l.run_uuid, l.cluster_name, l.node_name, l.test_name, t.metric, t.bound, t.threshold, l.actual,
    CASE WHEN t.bound = 'max' THEN
           CASE WHEN l.actual <= t.threshold THEN 'passed' WHEN l.actual <= t.threshold * 1.5 THEN 'warning' ELSE 'failed' END
         ELSE
           CASE WHEN l.actual >= t.threshold THEN 'passed' WHEN l.actual >= t.threshold * 0.8 THEN 'warning' ELSE 'failed' END
    END AS status
  FROM long l JOIN thresholds t ON l.test_name = t.test_name AND l.metric = t.metric
  WHERE t.bound IN ('min', 'max')
), runs AS (
  SELECT run_uuid, count(*) FILTER (WHERE error IS NULL) AS successful_tests,
    count(*) FILTER (WHERE error IS NOT NULL) AS failed_tests, list_sort(list(uuid)) AS db_uuids,
    arg_min(cluster_name, (timestamp, uuid)) AS cluster_name, arg_min(node_name, (timestamp, uuid)) AS target_node
  FROM results WHERE run_uuid IS NOT NULL GROUP BY run_uuid
), graded AS (
  SELECT run_uuid, count(*) FILTER (WHERE status = 'passed') AS passed, count(*) FILTER (WHERE status = 'warning') AS warnings,
    count(*) FILTER (WHERE status = 'failed') AS failed,
    list(test_name || '/' || metric ORDER BY test_name, metric, rule_id) FILTER (WHERE status = 'failed') AS crit,
    list(test_name || '/' || metric ORDER BY test_name, metric, rule_id) FILTER (WHERE status = 'warning') AS warn
  FROM checks GROUP BY run_uuid
), hw_all AS (
  SELECT cluster_name, snapshot_ts, name,
  coalesce(nullif(labels['node.kubernetes.io/instance-type'], ''), nullif(labels['beta.kubernetes.io/instance-type'], ''),
           CASE WHEN coalesce(labels['node-role.kubernetes.io/worker'], '') <> '' THEN 'Worker' END, 'Unknown') AS instance_type,
  CASE WHEN regexp_full_match(coalesce(cpu, ''), '[0-9]+') THEN TRY_CAST(cpu AS INTEGER) ELSE 0 END AS cpu_cores,
  CASE WHEN regexp_replace(coalesce(memory, ''), '[^0-9]', '', 'g') = '' THEN 0.0
       ELSE round(CAST(regexp_replace(memory, '[^0-9]', '', 'g') AS DOUBLE) / 1048576, 2) END AS memory_gb,
  coalesce(CASE WHEN trim(architecture) <> '' THEN architecture END, 'Unknown') AS architecture
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name, snapshot_ts, name ORDER BY row_id) AS _rn
      FROM nodes) WHERE _rn = 1)
), hw AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name, name ORDER BY snapshot_ts DESC) AS rn FROM hw_all) WHERE rn = 1
)
SELECT r.run_uuid, r.cluster_name, r.target_node, hw.instance_type, hw.cpu_cores, hw.memory_gb, r.successful_tests, r.failed_tests,
  coalesce(g.passed, 0) AS passed, coalesce(g.warnings, 0) AS warnings, coalesce(g.failed, 0) AS failed,
  coalesce(g.crit, []) AS critical_issues, coalesce(g.warn, []) AS warning_issues, r.db_uuids
FROM runs r LEFT JOIN graded g USING (run_uuid) LEFT JOIN hw ON hw.cluster_name = r.cluster_name AND hw.name = r.target_node
