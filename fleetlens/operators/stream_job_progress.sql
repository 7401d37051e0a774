-- Counters per 10-second window from each job's last observation in it.
WITH jobs AS (
  SELECT obs_id, cluster_name, run_id, observed_ts, namespace, name,
    coalesce(succeeded, 0) AS succeeded, coalesce(failed, 0) AS failed, coalesce(active, 0) AS active
  FROM job_polls WHERE labels['type'] = 'build-job' AND labels['deployment-test'] = 'true'
), w AS (
  SELECT *, time_bucket(INTERVAL 10 SECOND, observed_ts) AS window_start FROM jobs
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name, run_id, window_start, namespace, name
                                            ORDER BY observed_ts DESC, obs_id DESC) AS rn FROM w) WHERE rn = 1
)
SELECT cluster_name, run_id, window_start, count(*) AS total_jobs, count(*) FILTER (WHERE succeeded > 0) AS completed,
  count(*) FILTER (WHERE failed > 0) AS failed, count(*) FILTER (WHERE active > 0) AS active
FROM last GROUP BY cluster_name, run_id, window_start
