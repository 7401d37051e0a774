-- Share of failing threshold checks per cluster, metric and month, with the change from the previous month.
WITH good AS (
  SELECT uuid, run_uuid, cluster_name, node_name, test_name, timestamp AS ts,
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
  UNPIVOT good ON iops_read, iops_write, bw_read_mbs, bw_write_mbs, lat_clat_avg_us, lat_clat_p99_us, lat_clat_p9999_us, sync_avg_us, sync_p99_us, sync_p9999_us, cpu_usr_pct, cpu_sys_pct, disk_util_pct, runtime_ms INTO NAME metric VALUE actual
), checks AS (
  SELECT l.uuid, t.rule_id, l.run_uuid, l.cluster_name, l.node_name, l.test_name, l.ts, t.metric, t.bound, t.threshold, l.actual,
    CASE WHEN t.bound = 'max' THEN
           CASE WHEN l.actual <= t.threshold THEN 'passed' WHEN l.actual <= t.threshold * 1.5 THEN 'warning' ELSE 'failed' END
         ELSE
           CASE WHEN l.actual >= t.threshold THEN 'passed' WHEN l.actual >= t.threshold * 0.8 THEN 'warning' ELSE 'failed' END
    END AS status
  FROM long l JOIN thresholds t ON l.test_name = t.test_name AND l.metric = t.metric
  WHERE t.bound IN ('min', 'max')
),
per AS (
  SELECT cluster_name, metric, CAST(date_trunc('month', ts) AS DATE) AS month,
    count(*) AS checks,
    count(*) FILTER (WHERE status = 'passed') AS passed,
    count(*) FILTER (WHERE status = 'warning') AS warnings,
    count(*) FILTER (WHERE status = 'failed') AS failed,
    count(*) FILTER (WHERE status = 'failed') * 100.0 / count(*) AS failed_pct
  FROM checks WHERE ts IS NOT NULL
  GROUP BY cluster_name, metric, CAST(date_trunc('month', ts) AS DATE)
)
SELECT cluster_name, metric, month, checks, passed, warnings, failed, failed_pct,
  lag(failed_pct) OVER (PARTITION BY cluster_name, metric ORDER BY month) AS previous_failed_pct,
  failed_pct - lag(failed_pct) OVER (PARTITION BY cluster_name, metric ORDER BY month) AS change_pts
FROM per
