-- Build jobs per poll and namespace, plus an overall row per poll.
WITH jobs AS (
  SELECT cluster_name, run_id, observed_ts, namespace, name,
         coalesce(succeeded, 0) AS succeeded, coalesce(failed, 0) AS failed, coalesce(active, 0) AS active
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name, run_id, observed_ts, namespace, name ORDER BY obs_id) AS _rn FROM job_polls WHERE labels['type'] = 'build-job' AND labels['deployment-test'] = 'true') WHERE _rn = 1)
), per_ns AS (
  SELECT cluster_name, run_id, observed_ts, namespace, count(*) AS jobs, sum(succeeded) AS succeeded, sum(failed) AS failed,
         sum(active) AS active
  FROM jobs GROUP BY ALL
), roll AS (
  SELECT * FROM per_ns
  UNION ALL
  SELECT cluster_name, run_id, observed_ts, NULL, sum(jobs), sum(succeeded), sum(failed), sum(active) FROM per_ns GROUP BY ALL
), rollup AS (
  SELECT *, succeeded + failed + active AS total_pods,
    CASE WHEN succeeded + failed + active = 0 THEN 0.0 ELSE succeeded * 100.0 / (succeeded + failed + active) END AS success_rate
  FROM roll
)
SELECT * FROM rollup
