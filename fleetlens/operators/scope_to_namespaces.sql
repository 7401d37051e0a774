-- Namespaced resources whose namespace is labelled stress-test=true in the same snapshot.
SELECT row_id, cluster_name, snapshot_ts, kind, r.namespace, name FROM resources r
WHERE r.namespace IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT DISTINCT cluster_name, snapshot_ts, name AS namespace FROM resources WHERE kind = 'Namespace' AND labels['stress-test'] = 'true') n WHERE n.cluster_name = r.cluster_name
  AND n.snapshot_ts = r.snapshot_ts AND n.namespace = r.namespace)
