-- Trend statistics over the newest ten results of every (cluster, test, metric).
WITH recent AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_name, test_name ORDER BY timestamp DESC, uuid DESC) AS rn,
              count(*) OVER (PARTITION BY cluster_name, test_name) AS n_all
    FROM results) WHERE rn <= 10
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY cluster_name, test_name) AS total_runs FROM recent
), long AS (
  UNPIVOT (SELECT cluster_name, test_name, total_runs, timestamp, uuid, CASE WHEN isnan(iops_read) THEN NULL ELSE iops_read END AS iops_read,
    CASE WHEN isnan(iops_write) THEN NULL ELSE iops_write END AS iops_write,
    CASE WHEN isnan(bw_read_mbs) THEN NULL ELSE bw_read_mbs END AS bw_read_mbs,
    CASE WHEN isnan(bw_write_mbs) THEN NULL ELSE bw_write_mbs END AS bw_write_mbs,
    CASE WHEN isnan(lat_clat_avg_us) THEN NULL ELSE lat_clat_avg_us END AS lat_clat_avg_us,
    CASE WHEN isnan(lat_clat_p99_us) THEN NULL ELSE lat_clat_p99_us END AS lat_clat_p99_us,
    CASE WHEN isnan(cpu_sys_pct) THEN NULL ELSE cpu_sys_pct END AS cpu_sys_pct,
    CASE WHEN isnan(disk_util_pct) THEN NULL ELSE disk_util_pct END AS disk_util_pct FROM sized WHERE total_runs >= 2)
  ON iops_read, iops_write, bw_read_mbs, bw_write_mbs, lat_clat_avg_us, lat_clat_p99_us, cpu_sys_pct, disk_util_pct INTO NAME metric VALUE value
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY cluster_name, test_name, metric ORDER BY timestamp, uuid) AS up,
            row_number() OVER (PARTITION BY cluster_name, test_name, metric ORDER BY timestamp DESC, uuid DESC) AS down
  FROM long
), agg AS (
  SELECT cluster_name, test_name, metric, max(total_runs) AS total_runs, count(*) AS n,
    max(CASE WHEN up = 1 THEN value END) AS first_value, max(CASE WHEN down = 1 THEN value END) AS latest_value,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
  FROM ordered GROUP BY cluster_name, test_name, metric
)
SELECT cluster_name, test_name, metric, total_runs, first_value, latest_value, mean_value, min_value, max_value,
  CASE WHEN first_value = 0 THEN 0.0 ELSE (latest_value - first_value) / first_value * 100 END AS change_pct,
  CASE WHEN abs(CASE WHEN first_value = 0 THEN 0.0 ELSE (latest_value - first_value) / first_value * 100 END) < 5 THEN 'Stable'
       WHEN (latest_value - first_value) / first_value * 100 > 0 THEN 'Up' ELSE 'Down' END AS trend
FROM agg WHERE n >= 2
