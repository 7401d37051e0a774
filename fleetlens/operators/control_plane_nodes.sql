-- Control-plane nodes per snapshot (legacy master label only when none), first by name is the default.
WITH n AS (
  SELECT cluster_name, snapshot_ts, name, coalesce(map_contains(labels, 'node-role.kubernetes.io/control-plane'), false) AS cp,
         coalesce(map_contains(labels, 'node-role.kubernetes.io/master'), false) AS master
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name, snapshot_ts, name ORDER BY row_id) AS _rn FROM nodes WHERE TRUE) WHERE _rn = 1)
), f AS (SELECT *, bool_or(cp) OVER (PARTITION BY cluster_name, snapshot_ts) AS any_cp FROM n),
picked AS (SELECT * FROM f WHERE CASE WHEN any_cp THEN cp ELSE master END)
SELECT cluster_name, snapshot_ts, name, row_number() OVER (PARTITION BY cluster_name, snapshot_ts ORDER BY name) = 1 AS is_default
FROM picked
