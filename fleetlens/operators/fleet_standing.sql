-- Latest good value of every cluster, test and metric against the fleet's median.
WITH latest AS (
  SELECT * FROM results WHERE error IS NULL
  QUALIFY row_number() OVER (PARTITION BY cluster_name, test_name ORDER BY timestamp DESC, uuid DESC) = 1
), long AS (
  UNPIVOT (SELECT cluster_name, test_name, iops_read, iops_write, bw_read_mbs, bw_write_mbs, lat_clat_avg_us, lat_clat_p99_us, sync_avg_us, sync_p99_us, cpu_sys_pct, disk_util_pct FROM latest)
  ON iops_read, iops_write, bw_read_mbs, bw_write_mbs, lat_clat_avg_us, lat_clat_p99_us, sync_avg_us, sync_p99_us, cpu_sys_pct, disk_util_pct INTO NAME metric VALUE value
), good AS (
  SELECT *, CASE WHEN metric LIKE 'iops%' OR metric LIKE 'bw%' THEN -1 ELSE 1 END AS worse FROM long WHERE NOT isnan(value)
), fleet AS (
  SELECT test_name, metric, count(*) AS clusters, median(value) AS fleet_median FROM good GROUP BY ALL
)
SELECT cluster_name, test_name, metric, value, clusters, fleet_median, value - fleet_median AS difference,
       CASE WHEN fleet_median = 0 THEN 0.0 ELSE (value - fleet_median) / fleet_median * 100 END AS change_pct,
       CASE WHEN value = fleet_median THEN 'same' WHEN (value - fleet_median) * worse < 0 THEN 'improved' ELSE 'degraded' END AS status,
       CAST(rank() OVER (PARTITION BY test_name, metric ORDER BY value * worse) AS INTEGER) AS rank
FROM good JOIN fleet USING (test_name, metric)
