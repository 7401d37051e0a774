-- Objects created, deleted or in another phase since the cluster's previous snapshot.
WITH objects AS (
  SELECT cluster_name, snapshot_ts, kind, namespace, name, phase, row_id FROM resources
  UNION ALL SELECT cluster_name, snapshot_ts, kind, namespace, name, NULL, row_id FROM controllers
  UNION ALL SELECT cluster_name, snapshot_ts, 'Pod', namespace, name, phase, row_id FROM pods
), one AS (
  SELECT * FROM objects
  QUALIFY row_number() OVER (PARTITION BY cluster_name, snapshot_ts, kind, namespace, name ORDER BY row_id DESC) = 1
), steps AS (
  SELECT cluster_name, snapshot_ts, lag(snapshot_ts) OVER (PARTITION BY cluster_name ORDER BY snapshot_ts) AS previous_ts
  FROM (SELECT DISTINCT cluster_name, snapshot_ts FROM one)
), later AS (SELECT o.*, s.previous_ts FROM one o JOIN steps s USING (cluster_name, snapshot_ts) WHERE s.previous_ts IS NOT NULL),
earlier AS (
  SELECT o.*, s.snapshot_ts AS next_ts FROM one o JOIN steps s ON o.cluster_name = s.cluster_name AND o.snapshot_ts = s.previous_ts
)
SELECT coalesce(l.cluster_name, e.cluster_name) AS cluster_name, coalesce(l.snapshot_ts, e.next_ts) AS snapshot_ts,
  coalesce(l.previous_ts, e.snapshot_ts) AS previous_ts, coalesce(l.kind, e.kind) AS kind,
  coalesce(l.namespace, e.namespace) AS namespace, coalesce(l.name, e.name) AS name,
  CASE WHEN e.row_id IS NULL THEN 'created' WHEN l.row_id IS NULL THEN 'deleted' ELSE 'phase' END AS change,
  e.phase AS old_phase, l.phase AS new_phase
FROM later l FULL JOIN earlier e ON l.cluster_name = e.cluster_name AND l.snapshot_ts = e.next_ts AND l.kind = e.kind
  AND l.name = e.name AND l.namespace IS NOT DISTINCT FROM e.namespace
WHERE e.row_id IS NULL OR l.row_id IS NULL OR e.phase IS DISTINCT FROM l.phase
