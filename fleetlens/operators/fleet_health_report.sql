-- One row per cluster: platform, nodes, disk grades, pods, latest build and load run.
WITH names AS (
  SELECT source_cluster AS cluster_name FROM clusters UNION SELECT cluster_name FROM nodes UNION SELECT cluster_name FROM results
  UNION SELECT cluster_name FROM pods UNION SELECT cluster_name FROM job_polls UNION SELECT cluster_name FROM operations
), platforms AS (
  SELECT source_cluster AS cluster_name, coalesce(nullif(trim(CASE WHEN json_valid(infrastructure_json)
    THEN json_extract_string(infrastructure_json, '$.spec.platformSpec.type') END), ''), 'Unknown') AS platform
  FROM clusters QUALIFY row_number() OVER (PARTITION BY source_cluster ORDER BY captured_ts DESC, doc_id DESC) = 1
), last_nodes AS (
  SELECT DISTINCT ON (cluster_name, name) * FROM (FROM nodes QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY cluster_name))
  ORDER BY cluster_name, name, row_id
), ready AS (
  SELECT cluster_name, count(*) AS nodes, count(*) FILTER (WHERE list_filter(conditions, lambda c: c.type = 'Ready')[1].status = 'True') AS ready_nodes
  FROM last_nodes GROUP BY 1
), latest AS (
  FROM results WHERE error IS NULL QUALIFY row_number() OVER (PARTITION BY cluster_name, test_name ORDER BY timestamp DESC, uuid DESC) = 1
), graded AS (
  SELECT l.cluster_name, CASE t.bound WHEN 'max' THEN l.value <= t.threshold ELSE l.value >= t.threshold END AS good,
    CASE t.bound WHEN 'max' THEN l.value <= t.threshold * 1.5 ELSE l.value >= t.threshold * 0.8 END AS fair
  FROM (UNPIVOT (SELECT cluster_name, test_name, runtime_ms::DOUBLE AS runtime_ms, COLUMNS('_(read|write|mbs|us|pct)$') FROM latest)
    ON COLUMNS(* EXCLUDE (cluster_name, test_name)) INTO NAME metric VALUE value) l
  JOIN thresholds t USING (test_name, metric) WHERE NOT isnan(l.value) AND t.bound IN ('min', 'max')
), checks AS (
  SELECT cluster_name, count(*) FILTER (WHERE fair AND NOT good) AS warnings, count(*) FILTER (WHERE NOT fair) AS failures FROM graded GROUP BY 1
), bad_pods AS (
  SELECT cluster_name, count(*) AS n FROM (
    SELECT DISTINCT ON (cluster_name, namespace, name) * FROM (FROM pods QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY cluster_name))
    WHERE labels['deployment-test'] = 'true' ORDER BY cluster_name, namespace, name, row_id)
  WHERE phase IS NULL OR phase NOT IN ('Running', 'Succeeded') GROUP BY 1
), jobs AS (
  FROM job_polls WHERE labels['type'] = 'build-job' AND labels['deployment-test'] = 'true'
  QUALIFY row_number() OVER (PARTITION BY cluster_name, run_id, observed_ts, namespace, name ORDER BY obs_id) = 1
), polls AS (
  SELECT cluster_name, run_id, observed_ts, sum(coalesce(succeeded, 0)) AS good,
    sum(coalesce(succeeded, 0) + coalesce(failed, 0) + coalesce(active, 0)) AS pods FROM jobs GROUP BY cluster_name, run_id, observed_ts
  QUALIFY row_number() OVER (PARTITION BY cluster_name ORDER BY observed_ts DESC, run_id DESC) = 1
), loads AS (
  SELECT cluster_name, count(*) FILTER (WHERE NOT ok) * 100.0 / count(*) AS failed_pct FROM operations GROUP BY cluster_name, run_id
  QUALIFY row_number() OVER (PARTITION BY cluster_name ORDER BY max(finished_ts) DESC, run_id DESC) = 1
)
SELECT n.cluster_name, platform, r.nodes, ready_nodes,
  (SELECT CASE WHEN NOT isnan(sync_p99_us) THEN sync_p99_us END FROM latest l WHERE l.cluster_name = n.cluster_name AND test_name = 'fsync_write') AS fsync_p99_us,
  CASE WHEN n.cluster_name IN (SELECT cluster_name FROM results) THEN coalesce(c.warnings, 0) END AS warning_checks,
  CASE WHEN n.cluster_name IN (SELECT cluster_name FROM results) THEN coalesce(c.failures, 0) END AS failed_checks,
  CASE WHEN n.cluster_name IN (SELECT cluster_name FROM pods) THEN coalesce(b.n, 0) END AS unhealthy_pods,
  CASE WHEN p.pods > 0 THEN p.good * 100.0 / p.pods WHEN p.pods = 0 THEN 0 END AS build_success_rate, o.failed_pct AS load_failed_pct
FROM names n LEFT JOIN platforms USING (cluster_name) LEFT JOIN ready r USING (cluster_name) LEFT JOIN bad_pods b USING (cluster_name)
LEFT JOIN polls p USING (cluster_name) LEFT JOIN loads o USING (cluster_name) LEFT JOIN checks c USING (cluster_name)
