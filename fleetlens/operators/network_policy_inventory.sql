-- Labelled network policies in labelled namespaces, with rule counts.
WITH ns AS (SELECT DISTINCT cluster_name, snapshot_ts, name AS namespace FROM resources WHERE kind = 'Namespace' AND labels['stress-test'] = 'true'),
pol AS (
  SELECT o.* FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name, snapshot_ts, namespace, name ORDER BY row_id) AS _rn FROM resources WHERE kind = 'NetworkPolicy' AND namespace IS NOT NULL AND labels['stress-test'] = 'true') WHERE _rn = 1) o
  JOIN ns ON ns.cluster_name = o.cluster_name AND ns.snapshot_ts = o.snapshot_ts AND ns.namespace = o.namespace
), per_ns AS (
  SELECT ns.cluster_name, ns.snapshot_ts, ns.namespace, count(p.name) AS policies,
    coalesce(sum(coalesce(len(p.ingress), 0)), 0) AS ingress_rules, coalesce(sum(coalesce(len(p.egress), 0)), 0) AS egress_rules
  FROM ns LEFT JOIN pol p ON ns.cluster_name = p.cluster_name AND ns.snapshot_ts = p.snapshot_ts AND ns.namespace = p.namespace
  GROUP BY ns.cluster_name, ns.snapshot_ts, ns.namespace
)
SELECT * FROM per_ns
UNION ALL
SELECT s.cluster_name, s.snapshot_ts, NULL, coalesce(sum(policies), 0), coalesce(sum(ingress_rules), 0), coalesce(sum(egress_rules), 0)
FROM (SELECT DISTINCT cluster_name, snapshot_ts FROM resources) s LEFT JOIN per_ns p ON p.cluster_name = s.cluster_name AND p.snapshot_ts = s.snapshot_ts
GROUP BY s.cluster_name, s.snapshot_ts
