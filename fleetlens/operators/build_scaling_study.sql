-- Build runs by the size of their cluster when they started.
WITH jobs AS (
  SELECT cluster_name, run_id, observed_ts, namespace, name, coalesce(failed, 0) AS failed, coalesce(active, 0) AS active
  FROM job_polls WHERE labels['type'] = 'build-job' AND labels['deployment-test'] = 'true'
  QUALIFY row_number() OVER (PARTITION BY cluster_name, run_id, observed_ts, namespace, name ORDER BY obs_id) = 1
), polls AS (
  SELECT cluster_name, run_id, observed_ts, count(*) AS jobs, count(*) FILTER (WHERE failed > 0) AS failed,
    count(*) FILTER (WHERE active > 0) AS active FROM jobs GROUP BY ALL
), firsts AS (SELECT cluster_name, run_id, min(observed_ts) AS first_ts FROM polls GROUP BY ALL),
runs AS (
  SELECT f.*, (SELECT min(p.observed_ts) FROM polls p WHERE p.cluster_name = f.cluster_name AND p.run_id = f.run_id AND p.active = 0
    AND p.observed_ts > f.first_ts AND p.observed_ts <= f.first_ts + INTERVAL 3600 SECOND) AS done_ts FROM firsts f
), sizes AS (SELECT cluster_name, snapshot_ts, count(DISTINCT name) AS nodes FROM nodes GROUP BY ALL),
sized AS (
  SELECT r.*, coalesce(
    (SELECT max_by(s.nodes, s.snapshot_ts) FROM sizes s WHERE s.cluster_name = r.cluster_name AND s.snapshot_ts <= r.first_ts),
    (SELECT min_by(s.nodes, s.snapshot_ts) FROM sizes s WHERE s.cluster_name = r.cluster_name)) AS nodes FROM runs r
), per AS (
  SELECT s.nodes, count(*) AS runs, count(*) FILTER (WHERE done_ts IS NULL) AS timed_out, coalesce(sum(p.jobs), 0) AS jobs,
    coalesce(sum(p.failed), 0) AS failed_jobs, sum(p.failed) * 100.0 / sum(p.jobs) AS failed_pct,
    avg(epoch(done_ts) - epoch(first_ts)) AS mean_elapsed_s, sum(p.jobs) / sum(epoch(done_ts) - epoch(first_ts)) AS jobs_per_s
  FROM sized s LEFT JOIN polls p ON p.cluster_name = s.cluster_name AND p.run_id = s.run_id AND p.observed_ts = s.done_ts GROUP BY s.nodes
)
SELECT *, jobs_per_s / (SELECT min_by(jobs_per_s, nodes) FROM per WHERE nodes IS NOT NULL AND jobs_per_s IS NOT NULL) AS speedup FROM per
