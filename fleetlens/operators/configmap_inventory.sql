-- ConfigMaps per selected namespace and per snapshot.
WITH ns AS (SELECT DISTINCT cluster_name, snapshot_ts, name AS namespace FROM resources WHERE kind = 'Namespace' AND labels['stress-test'] = 'true'),
objs AS (
  SELECT o.* FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name, snapshot_ts, namespace, name ORDER BY row_id) AS _rn FROM resources WHERE kind = 'ConfigMap' AND namespace IS NOT NULL) WHERE _rn = 1) o
  JOIN ns ON ns.cluster_name = o.cluster_name AND ns.snapshot_ts = o.snapshot_ts AND ns.namespace = o.namespace
), per_ns AS (
  SELECT ns.cluster_name, ns.snapshot_ts, ns.namespace, count(o.name) AS total,
    count(o.name) FILTER (WHERE o.labels['type'] = 'small-configmap') AS small, count(o.name) FILTER (WHERE o.labels['type'] = 'large-configmap') AS large
  FROM ns LEFT JOIN objs o ON ns.cluster_name = o.cluster_name AND ns.snapshot_ts = o.snapshot_ts AND ns.namespace = o.namespace
  GROUP BY ns.cluster_name, ns.snapshot_ts, ns.namespace
)
SELECT * FROM per_ns
UNION ALL
SELECT s.cluster_name, s.snapshot_ts, NULL, coalesce(sum(total), 0), coalesce(sum(small), 0), coalesce(sum(large), 0)
FROM (SELECT DISTINCT cluster_name, snapshot_ts FROM resources) s LEFT JOIN per_ns p ON p.cluster_name = s.cluster_name AND p.snapshot_ts = s.snapshot_ts
GROUP BY s.cluster_name, s.snapshot_ts
