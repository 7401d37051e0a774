-- The snapshot totals of the six inventories as (kind, measure, value).
WITH ns AS (SELECT DISTINCT cluster_name, snapshot_ts, name AS namespace FROM resources WHERE kind = 'Namespace' AND labels['stress-test'] = 'true'),
objs AS (
  SELECT o.*, ns.namespace IS NOT NULL AS scoped FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name, snapshot_ts, kind, namespace, name ORDER BY row_id) AS _rn FROM resources WHERE kind IN ('ConfigMap', 'Secret', 'BaselineAdminNetworkPolicy') OR (kind IN ('NetworkPolicy', 'Image', 'AdminNetworkPolicy') AND labels['stress-test'] = 'true')) WHERE _rn = 1) o
  LEFT JOIN ns ON ns.cluster_name = o.cluster_name AND ns.snapshot_ts = o.snapshot_ts AND ns.namespace = o.namespace
), pods_n AS (
  SELECT x.cluster_name, x.snapshot_ts, count(*) AS n FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name, snapshot_ts, namespace, name ORDER BY row_id) AS _rn FROM pods WHERE TRUE) WHERE _rn = 1) x
  JOIN ns ON ns.cluster_name = x.cluster_name AND ns.snapshot_ts = x.snapshot_ts AND ns.namespace = x.namespace GROUP BY ALL
), snaps AS (SELECT cluster_name, snapshot_ts FROM resources UNION SELECT cluster_name, snapshot_ts FROM pods),
agg AS (
  SELECT s.cluster_name, s.snapshot_ts,
    coalesce(max(pn.n), 0) AS pods_total,
    count(*) FILTER (WHERE o.kind = 'ConfigMap' AND o.scoped) AS cm_t,
    count(*) FILTER (WHERE o.kind = 'ConfigMap' AND o.scoped AND o.labels['type'] = 'small-configmap') AS cm_s,
    count(*) FILTER (WHERE o.kind = 'ConfigMap' AND o.scoped AND o.labels['type'] = 'large-configmap') AS cm_l,
    count(*) FILTER (WHERE o.kind = 'Secret' AND o.scoped) AS se_t,
    count(*) FILTER (WHERE o.kind = 'Secret' AND o.scoped AND o.labels['type'] = 'small-secret') AS se_s,
    count(*) FILTER (WHERE o.kind = 'Secret' AND o.scoped AND o.labels['type'] = 'large-secret') AS se_l,
    count(*) FILTER (WHERE o.kind = 'NetworkPolicy' AND o.scoped) AS np_p,
    coalesce(sum(coalesce(len(o.ingress), 0)) FILTER (WHERE o.kind = 'NetworkPolicy' AND o.scoped), 0) AS np_i,
    coalesce(sum(coalesce(len(o.egress), 0)) FILTER (WHERE o.kind = 'NetworkPolicy' AND o.scoped), 0) AS np_e,
    count(*) FILTER (WHERE o.kind = 'Image') AS im,
    count(*) FILTER (WHERE o.kind = 'AdminNetworkPolicy') AS ap,
    CAST(coalesce(bool_or(o.kind = 'BaselineAdminNetworkPolicy'), false) AS INTEGER) AS hb
  FROM snaps s LEFT JOIN objs o ON o.cluster_name = s.cluster_name AND o.snapshot_ts = s.snapshot_ts
  LEFT JOIN pods_n pn ON pn.cluster_name = s.cluster_name AND pn.snapshot_ts = s.snapshot_ts
  GROUP BY s.cluster_name, s.snapshot_ts
)
SELECT cluster_name, snapshot_ts, kind, measure, CAST(value AS BIGINT) AS value FROM (
  SELECT cluster_name, snapshot_ts, 'pods' AS kind, 'total' AS measure, pods_total AS value FROM agg
  UNION ALL SELECT cluster_name, snapshot_ts, 'configmaps', 'total', cm_t FROM agg
  UNION ALL SELECT cluster_name, snapshot_ts, 'configmaps', 'small', cm_s FROM agg
  UNION ALL SELECT cluster_name, snapshot_ts, 'configmaps', 'large', cm_l FROM agg
  UNION ALL SELECT cluster_name, snapshot_ts, 'secrets', 'total', se_t FROM agg
  UNION ALL SELECT cluster_name, snapshot_ts, 'secrets', 'small', se_s FROM agg
  UNION ALL SELECT cluster_name, snapshot_ts, 'secrets', 'large', se_l FROM agg
  UNION ALL SELECT cluster_name, snapshot_ts, 'network_policies', 'policies', np_p FROM agg
  UNION ALL SELECT cluster_name, snapshot_ts, 'network_policies', 'ingress_rules', np_i FROM agg
  UNION ALL SELECT cluster_name, snapshot_ts, 'network_policies', 'egress_rules', np_e FROM agg
  UNION ALL SELECT cluster_name, snapshot_ts, 'images', 'images', im FROM agg
  UNION ALL SELECT cluster_name, snapshot_ts, 'admin_policies', 'policies', ap FROM agg
  UNION ALL SELECT cluster_name, snapshot_ts, 'admin_policies', 'has_baseline', hb FROM agg)
