-- The history with NaN read as NULL.
SELECT uuid, cluster_name, test_name, timestamp, CASE WHEN isnan(iops_read) THEN NULL ELSE iops_read END AS iops_read, run_uuid, created_at
FROM results
