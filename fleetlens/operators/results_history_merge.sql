-- One row per measurement: the first-loaded row, and the number of copies.
SELECT uuid, cluster_name, node_name, test_name, timestamp, run_uuid, error, CASE WHEN isnan(iops_read) THEN NULL ELSE iops_read END AS iops_read, n_copies FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster_name, node_name, test_name, timestamp, run_uuid
                               ORDER BY created_at NULLS LAST, uuid) AS rn,
            count(*) OVER (PARTITION BY cluster_name, node_name, test_name, timestamp, run_uuid) AS n_copies
  FROM results) WHERE rn = 1
