-- Pods of stress-test namespaces at pod, namespace and snapshot level.
WITH ns AS (SELECT DISTINCT cluster_name, snapshot_ts, name AS namespace FROM resources WHERE kind = 'Namespace' AND labels['stress-test'] = 'true'),
p AS (
  SELECT x.* FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name, snapshot_ts, namespace, name ORDER BY row_id) AS _rn FROM pods WHERE TRUE) WHERE _rn = 1) x
  JOIN ns ON ns.cluster_name = x.cluster_name AND ns.snapshot_ts = x.snapshot_ts AND ns.namespace = x.namespace
), pod_rows AS (
  SELECT cluster_name, snapshot_ts, 'pod' AS level, namespace, name AS pod, phase,
    coalesce(len(list_filter(container_statuses, lambda c: coalesce(c.ready, false))), 0) AS ready_containers, 1 AS pods
  FROM p
), ns_rows AS (
  SELECT ns.cluster_name, ns.snapshot_ts, 'namespace' AS level, ns.namespace, NULL AS pod, NULL AS phase,
    coalesce(sum(r.ready_containers), 0) AS ready_containers, count(r.pod) AS pods
  FROM ns LEFT JOIN pod_rows r ON r.cluster_name = ns.cluster_name AND r.snapshot_ts = ns.snapshot_ts AND r.namespace = ns.namespace
  GROUP BY ns.cluster_name, ns.snapshot_ts, ns.namespace
), snaps AS (SELECT cluster_name, snapshot_ts FROM resources UNION SELECT cluster_name, snapshot_ts FROM pods)
SELECT * FROM pod_rows
UNION ALL SELECT * FROM ns_rows
UNION ALL
SELECT s.cluster_name, s.snapshot_ts, 'total', NULL, NULL, NULL, coalesce(sum(n.ready_containers), 0), coalesce(sum(n.pods), 0)
FROM snaps s LEFT JOIN ns_rows n ON n.cluster_name = s.cluster_name AND n.snapshot_ts = s.snapshot_ts
GROUP BY s.cluster_name, s.snapshot_ts
