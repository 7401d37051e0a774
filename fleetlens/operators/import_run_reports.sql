-- Result rows of runs with a run_uuid, as held in the report documents.
SELECT uuid, run_uuid, cluster_name, node_name, test_name, timestamp, CASE WHEN isnan(iops_read) THEN NULL ELSE iops_read END AS iops_read, error
FROM results WHERE run_uuid IS NOT NULL
