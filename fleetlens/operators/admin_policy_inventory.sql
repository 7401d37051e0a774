-- Labelled admin network policies, plus a summary row per snapshot.
WITH pol AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name, snapshot_ts, name ORDER BY row_id) AS _rn FROM resources WHERE kind = 'AdminNetworkPolicy' AND labels['stress-test'] = 'true') WHERE _rn = 1),
base AS (SELECT DISTINCT cluster_name, snapshot_ts FROM resources WHERE kind = 'BaselineAdminNetworkPolicy')
SELECT cluster_name, snapshot_ts, name, priority, coalesce(len(ingress), 0) AS ingress_rules, coalesce(len(egress), 0) AS egress_rules,
  1 AS policies, CAST(NULL AS BOOLEAN) AS has_baseline FROM pol
UNION ALL
SELECT s.cluster_name, s.snapshot_ts, NULL, min(p.priority), coalesce(sum(coalesce(len(p.ingress), 0)), 0),
  coalesce(sum(coalesce(len(p.egress), 0)), 0), count(p.name),
  EXISTS (SELECT 1 FROM base b WHERE b.cluster_name = s.cluster_name AND b.snapshot_ts = s.snapshot_ts)
FROM (SELECT DISTINCT cluster_name, snapshot_ts FROM resources) s LEFT JOIN pol p ON p.cluster_name = s.cluster_name AND p.snapshot_ts = s.snapshot_ts
GROUP BY s.cluster_name, s.snapshot_ts
