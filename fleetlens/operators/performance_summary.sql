-- Per run: counts, IOPS totals and means over successful rows (NULL as 0).
WITH r AS (
  SELECT run_uuid, error IS NULL AS ok,
    coalesce(CASE WHEN isnan(iops_read) THEN NULL ELSE iops_read END, 0) AS iops_read, coalesce(CASE WHEN isnan(iops_write) THEN NULL ELSE iops_write END, 0) AS iops_write,
    coalesce(CASE WHEN isnan(cpu_sys_pct) THEN NULL ELSE cpu_sys_pct END, 0) AS cpu_sys_pct, coalesce(CASE WHEN isnan(disk_util_pct) THEN NULL ELSE disk_util_pct END, 0) AS disk_util_pct
  FROM results WHERE run_uuid IS NOT NULL
)
SELECT run_uuid, count(*) AS tests, count(*) FILTER (WHERE ok) AS successful, count(*) FILTER (WHERE NOT ok) AS failed,
  coalesce(sum(iops_read) FILTER (WHERE ok), 0) AS total_iops_read,
  coalesce(sum(iops_write) FILTER (WHERE ok), 0) AS total_iops_write,
  sum(cpu_sys_pct) FILTER (WHERE ok) / nullif(count(*) FILTER (WHERE ok), 0) AS mean_cpu_sys_pct,
  sum(disk_util_pct) FILTER (WHERE ok) / nullif(count(*) FILTER (WHERE ok), 0) AS mean_disk_util_pct
FROM r GROUP BY run_uuid
