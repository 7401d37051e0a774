-- Newest error-free row per (cluster, test); ties to the greater uuid.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cluster_name, test_name ORDER BY timestamp DESC, uuid DESC) AS rn
  FROM results WHERE error IS NULL
)
SELECT cluster_name, test_name, uuid, node_name, timestamp,
       CASE WHEN isnan(iops_read) THEN NULL ELSE iops_read END AS iops_read, CASE WHEN isnan(iops_write) THEN NULL ELSE iops_write END AS iops_write,
       CASE WHEN isnan(lat_clat_avg_us) THEN NULL ELSE lat_clat_avg_us END AS lat_clat_avg_us, run_uuid
FROM ranked WHERE rn = 1
