-- Per (cluster, infrastructure type): rows, distinct tests, first and last time, failed rows.
SELECT cluster_name, infrastructure_type, count(*) AS results, count(DISTINCT test_name) AS tests,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed
FROM results GROUP BY cluster_name, infrastructure_type
