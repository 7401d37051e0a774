-- Mounted ConfigMaps and Secrets missing from the namespace at that snapshot.
WITH mounts AS (
  SELECT DISTINCT cluster_name, snapshot_ts, namespace, name AS deployment, v.kind AS kind, v.name AS mount
  FROM (SELECT cluster_name, snapshot_ts, namespace, name, unnest(volumes) AS v FROM controllers WHERE kind = 'Deployment')
  WHERE v.kind IN ('ConfigMap', 'Secret')
)
SELECT m.cluster_name, m.snapshot_ts, m.namespace, m.deployment, m.kind, m.mount AS name FROM mounts m
WHERE NOT EXISTS (SELECT 1 FROM resources r WHERE r.cluster_name = m.cluster_name AND r.snapshot_ts = m.snapshot_ts
  AND r.namespace = m.namespace AND r.kind = m.kind AND r.name = m.mount)
