-- One completion or timeout verdict per build run.
WITH jobs AS (
  SELECT obs_id, cluster_name, run_id, observed_ts, namespace, name,
    coalesce(succeeded, 0) AS succeeded, coalesce(failed, 0) AS failed, coalesce(active, 0) AS active
  FROM job_polls WHERE labels['type'] = 'build-job' AND labels['deployment-test'] = 'true'
), polls AS (
  SELECT cluster_name, run_id, observed_ts, count(*) FILTER (WHERE active > 0) AS active_jobs FROM jobs GROUP BY ALL
), firsts AS (SELECT cluster_name, run_id, min(observed_ts) AS first_poll_ts FROM polls GROUP BY ALL),
done AS (
  SELECT f.cluster_name, f.run_id, f.first_poll_ts, min(p.observed_ts) FILTER (
    WHERE p.active_jobs = 0 AND p.observed_ts > f.first_poll_ts AND p.observed_ts <= f.first_poll_ts + INTERVAL 3600 SECOND) AS done_ts
  FROM firsts f JOIN polls p USING (cluster_name, run_id) GROUP BY ALL
)
SELECT cluster_name, run_id, CASE WHEN done_ts IS NOT NULL THEN 'completed' ELSE 'timed_out' END AS verdict, first_poll_ts,
  coalesce(done_ts, first_poll_ts + INTERVAL 3600 SECOND) AS decided_ts,
  epoch(coalesce(done_ts, first_poll_ts + INTERVAL 3600 SECOND)) - epoch(first_poll_ts) AS elapsed_s
FROM done
