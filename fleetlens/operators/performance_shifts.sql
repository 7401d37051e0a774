-- The split of each series of values that leaves the least squared differences from the means of its two parts.
WITH long AS (
  SELECT cluster_name, test_name, metric, timestamp, uuid, value FROM (UNPIVOT (FROM results WHERE error IS NULL) ON
    iops_read, iops_write, bw_read_mbs, bw_write_mbs, lat_clat_avg_us, lat_clat_p99_us, sync_avg_us, sync_p99_us,
    cpu_sys_pct, disk_util_pct
    INTO NAME metric VALUE value) WHERE isfinite(value)
), parts AS (
  SELECT *, count(*) OVER a AS before, count(*) OVER b AS after, avg(value) OVER a AS mean_before, avg(value) OVER b AS mean_after,
    var_pop(value) OVER a * count(*) OVER a + var_pop(value) OVER b * count(*) OVER b AS cost,
    var_pop(value) OVER s * count(*) OVER s AS whole, min(value) OVER s < max(value) OVER s AS varies
  FROM long
  WINDOW s AS (PARTITION BY cluster_name, test_name, metric),
    a AS (PARTITION BY cluster_name, test_name, metric ORDER BY timestamp, uuid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    b AS (PARTITION BY cluster_name, test_name, metric ORDER BY timestamp, uuid ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), least AS (
  SELECT *, min(cost) OVER (PARTITION BY cluster_name, test_name, metric) AS lowest FROM parts WHERE before >= 10 AND after >= 10 AND varies
), shifts AS (
  SELECT *, CASE WHEN mean_before <> 0 THEN (mean_after - mean_before) / mean_before * 100 END AS change_pct
  FROM least WHERE cost - lowest <= whole * 1e-9
  QUALIFY row_number() OVER (PARTITION BY cluster_name, test_name, metric ORDER BY timestamp, uuid) = 1
)
SELECT cluster_name, test_name, metric, uuid AS shift_uuid, timestamp AS shift_ts, before, after, mean_before, mean_after,
  (whole - cost) / whole * 100 AS explained_pct, change_pct,
  CASE WHEN change_pct IS NULL THEN 'undefined' WHEN abs(change_pct) <= 5 THEN 'similar'
    WHEN (change_pct > 0) = (metric IN ('iops_read', 'iops_write', 'bw_read_mbs', 'bw_write_mbs')) THEN 'improved' ELSE 'regressed' END AS status
FROM shifts
