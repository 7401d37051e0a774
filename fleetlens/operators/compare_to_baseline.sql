-- Baseline rules over every ordered pair of distinct clusters, 5 % dead band.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_name, test_name ORDER BY timestamp DESC, uuid DESC) AS rn
    FROM results WHERE error IS NULL) WHERE rn = 1
), long AS (
  UNPIVOT (SELECT cluster_name, test_name, CASE WHEN isnan(iops_read) THEN NULL ELSE iops_read END AS iops_read,
    CASE WHEN isnan(iops_write) THEN NULL ELSE iops_write END AS iops_write,
    CASE WHEN isnan(bw_read_mbs) THEN NULL ELSE bw_read_mbs END AS bw_read_mbs,
    CASE WHEN isnan(bw_write_mbs) THEN NULL ELSE bw_write_mbs END AS bw_write_mbs,
    CASE WHEN isnan(lat_clat_avg_us) THEN NULL ELSE lat_clat_avg_us END AS lat_clat_avg_us,
    CASE WHEN isnan(lat_clat_p99_us) THEN NULL ELSE lat_clat_p99_us END AS lat_clat_p99_us,
    CASE WHEN isnan(sync_avg_us) THEN NULL ELSE sync_avg_us END AS sync_avg_us,
    CASE WHEN isnan(cpu_sys_pct) THEN NULL ELSE cpu_sys_pct END AS cpu_sys_pct,
    CASE WHEN isnan(disk_util_pct) THEN NULL ELSE disk_util_pct END AS disk_util_pct FROM latest) ON iops_read, iops_write, bw_read_mbs, bw_write_mbs, lat_clat_avg_us, lat_clat_p99_us, sync_avg_us, cpu_sys_pct, disk_util_pct INTO NAME metric VALUE value
)
SELECT a.cluster_name AS baseline_cluster, b.cluster_name AS current_cluster, a.test_name, a.metric,
  a.value AS baseline_value, b.value AS current_value,
  CASE WHEN a.value <> 0 THEN (b.value - a.value) / a.value * 100 END AS change_pct,
  CASE WHEN a.value = 0 THEN 'undefined'
       WHEN abs((b.value - a.value) / a.value * 100) <= 5 THEN 'similar'
       WHEN (a.metric IN ('iops_read', 'iops_write', 'bw_read_mbs', 'bw_write_mbs')) = ((b.value - a.value) / a.value * 100 > 0) THEN 'improved' ELSE 'regressed' END AS status
FROM long a JOIN long b ON a.test_name = b.test_name AND a.metric = b.metric AND a.cluster_name <> b.cluster_name
