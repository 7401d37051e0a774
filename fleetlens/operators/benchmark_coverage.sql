-- Tests of the catalogue on the control-plane nodes of each cluster's latest snapshot.
WITH n AS (
  SELECT DISTINCT ON (cluster_name, name) cluster_name, name,
    coalesce(map_contains(labels, 'node-role.kubernetes.io/control-plane'), false) AS cp,
    coalesce(map_contains(labels, 'node-role.kubernetes.io/master'), false) AS master
  FROM nodes JOIN (SELECT cluster_name, max(snapshot_ts) AS snapshot_ts FROM nodes GROUP BY 1) USING (cluster_name, snapshot_ts)
  ORDER BY cluster_name, name, row_id
), wanted AS (
  SELECT cluster_name, name AS node_name, test_name
  FROM (SELECT *, bool_or(cp) OVER (PARTITION BY cluster_name) AS any_cp FROM n), (SELECT DISTINCT test_name FROM workloads)
  WHERE CASE WHEN any_cp THEN cp ELSE master END
), tried AS (
  SELECT w.*, r.uuid, r.timestamp, r.error,
    max(r.timestamp) FILTER (WHERE r.error IS NULL) OVER (PARTITION BY w.cluster_name, w.node_name, w.test_name) AS last_good_ts
  FROM wanted w LEFT JOIN results r USING (cluster_name, node_name, test_name)
), marked AS (SELECT *, error IS NOT NULL AND (last_good_ts IS NULL OR timestamp > last_good_ts) AS open FROM tried)
SELECT cluster_name, node_name, test_name, count(uuid) AS attempts, any_value(last_good_ts) AS last_good_ts,
  count(*) FILTER (WHERE open) AS failed_since, max_by(error, (timestamp, uuid)) FILTER (WHERE open) AS last_error
FROM marked GROUP BY ALL
