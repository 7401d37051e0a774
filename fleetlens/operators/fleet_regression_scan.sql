-- Each run against the cluster's previous run, regressed metrics only.
WITH r AS (SELECT * FROM results WHERE run_uuid IS NOT NULL),
runs AS (
  SELECT cluster_name, run_uuid, lag(run_uuid) OVER (PARTITION BY cluster_name ORDER BY run_ts, run_uuid) AS previous_run_uuid
  FROM (SELECT cluster_name, run_uuid, min(timestamp) AS run_ts FROM r GROUP BY cluster_name, run_uuid)
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name, run_uuid, test_name ORDER BY timestamp DESC, uuid DESC) AS rn
                 FROM r WHERE error IS NULL) WHERE rn = 1
), long AS (
  UNPIVOT (SELECT cluster_name, run_uuid, test_name, CASE WHEN isnan(iops_read) THEN NULL ELSE iops_read END AS iops_read,
    CASE WHEN isnan(iops_write) THEN NULL ELSE iops_write END AS iops_write,
    CASE WHEN isnan(bw_read_mbs) THEN NULL ELSE bw_read_mbs END AS bw_read_mbs,
    CASE WHEN isnan(bw_write_mbs) THEN NULL ELSE bw_write_mbs END AS bw_write_mbs,
    CASE WHEN isnan(lat_clat_avg_us) THEN NULL ELSE lat_clat_avg_us END AS lat_clat_avg_us,
    CASE WHEN isnan(lat_clat_p99_us) THEN NULL ELSE lat_clat_p99_us END AS lat_clat_p99_us,
    CASE WHEN isnan(sync_avg_us) THEN NULL ELSE sync_avg_us END AS sync_avg_us,
    CASE WHEN isnan(cpu_sys_pct) THEN NULL ELSE cpu_sys_pct END AS cpu_sys_pct,
    CASE WHEN isnan(disk_util_pct) THEN NULL ELSE disk_util_pct END AS disk_util_pct FROM best) ON iops_read, iops_write, bw_read_mbs, bw_write_mbs, lat_clat_avg_us, lat_clat_p99_us, sync_avg_us, cpu_sys_pct, disk_util_pct INTO NAME metric VALUE value
), cmp AS (
  SELECT s.cluster_name, s.run_uuid, s.previous_run_uuid, c.test_name, c.metric, p.value AS baseline_value, c.value AS current_value,
    CASE WHEN p.value <> 0 THEN (c.value - p.value) / p.value * 100 END AS change_pct,
    CASE WHEN p.value = 0 THEN 'undefined'
         WHEN abs((c.value - p.value) / p.value * 100) <= 5 THEN 'similar'
         WHEN (c.metric IN ('iops_read', 'iops_write', 'bw_read_mbs', 'bw_write_mbs')) = ((c.value - p.value) / p.value * 100 > 0) THEN 'improved' ELSE 'regressed' END AS status
  FROM runs s JOIN long c ON c.cluster_name = s.cluster_name AND c.run_uuid = s.run_uuid
  JOIN long p ON p.cluster_name = s.cluster_name AND p.run_uuid = s.previous_run_uuid AND p.test_name = c.test_name AND p.metric = c.metric
  WHERE s.previous_run_uuid IS NOT NULL
)
SELECT cluster_name, run_uuid, previous_run_uuid, test_name, metric, baseline_value, current_value, change_pct
FROM cmp WHERE status = 'regressed'
