-- Outcome of API calls by the grade of the cluster's last disk benchmark before the load run.
WITH runs AS (
  SELECT run_id, cluster_name, min(finished_ts) AT TIME ZONE 'UTC' AS started, count(*) AS operations,
    count(*) FILTER (WHERE lower(error) LIKE '%timeout%' OR lower(error) LIKE '%etcdserver: request timed out%'
      OR lower(error) LIKE '%context deadline exceeded%') AS timeouts,
    count(*) FILTER (WHERE attempts > 1) AS retried, count(*) FILTER (WHERE NOT ok) AS failed
  FROM operations GROUP BY ALL
), graded AS (
  SELECT r.*, (SELECT max_by(b.sync_p99_us, (b.timestamp, b.uuid)) FROM results b WHERE b.cluster_name = r.cluster_name
    AND b.test_name = 'fsync_write' AND b.error IS NULL AND b.sync_p99_us IS NOT NULL AND NOT isnan(b.sync_p99_us)
    AND b.timestamp <= r.started) AS p99 FROM runs r
)
SELECT CASE WHEN p99 IS NULL THEN 'unknown' WHEN p99 <= 10000 THEN 'passed' WHEN p99 <= 15000 THEN 'warning' ELSE 'failed' END AS grade,
  count(*) AS runs, count(DISTINCT cluster_name) AS clusters, sum(operations)::BIGINT AS operations,
  sum(timeouts) * 100.0 / sum(operations) AS timeout_pct, sum(retried) * 100.0 / sum(operations) AS retried_pct,
  sum(failed) * 100.0 / sum(operations) AS failed_pct
FROM graded GROUP BY 1
