-- One row per non-NULL metric of a good result; one error row per failed result.
WITH good AS (
  SELECT uuid, cluster_name, test_name,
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
  FROM results WHERE error IS NULL
), long AS (
  UNPIVOT good ON iops_read, iops_write, bw_read_mbs, bw_write_mbs, lat_clat_avg_us, lat_clat_p99_us, lat_clat_p9999_us, sync_avg_us, sync_p99_us, sync_p9999_us, cpu_usr_pct, cpu_sys_pct, disk_util_pct, runtime_ms INTO NAME metric VALUE value
)
SELECT uuid, cluster_name, test_name, metric, CASE WHEN metric = 'iops_read' THEN 'IOPS' WHEN metric = 'iops_write' THEN 'IOPS' WHEN metric = 'bw_read_mbs' THEN 'MiB/s' WHEN metric = 'bw_write_mbs' THEN 'MiB/s' WHEN metric = 'runtime_ms' THEN 'ms' WHEN metric = 'cpu_usr_pct' THEN '%' WHEN metric = 'cpu_sys_pct' THEN '%' WHEN metric = 'disk_util_pct' THEN '%' ELSE 'us' END AS unit, value, CAST(NULL AS VARCHAR) AS message FROM long
UNION ALL
SELECT uuid, cluster_name, test_name, 'error', NULL, NULL, error FROM results WHERE error IS NOT NULL
