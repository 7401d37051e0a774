-- Results from June 2026 on against the history before, per cluster, test and metric.
WITH latest AS (
  SELECT *, timestamp >= '2026-06-01' AS new FROM results WHERE error IS NULL
  QUALIFY row_number() OVER (PARTITION BY cluster_name, test_name, new ORDER BY timestamp DESC, uuid DESC) = 1
), long AS (
  SELECT cluster_name, test_name, new, uuid, metric, value FROM (UNPIVOT latest ON
    iops_read, iops_write, bw_read_mbs, bw_write_mbs, lat_clat_avg_us, lat_clat_p99_us, sync_avg_us, cpu_sys_pct,
    disk_util_pct
    INTO NAME metric VALUE value) WHERE NOT isnan(value)
), pairs AS (
  SELECT cluster_name, test_name, metric, b.uuid AS baseline_uuid, c.uuid AS current_uuid, b.value AS baseline_value, c.value AS current_value,
    CASE WHEN b.value <> 0 THEN (c.value - b.value) / b.value * 100 END AS change_pct
  FROM (FROM long WHERE NOT new) b JOIN (FROM long WHERE new) c USING (cluster_name, test_name, metric)
)
SELECT *, CASE WHEN change_pct IS NULL THEN 'undefined' WHEN abs(change_pct) <= 5 THEN 'similar'
  WHEN (change_pct > 0) = (metric IN ('iops_read', 'iops_write', 'bw_read_mbs', 'bw_write_mbs')) THEN 'improved' ELSE 'degraded' END AS status
FROM pairs
