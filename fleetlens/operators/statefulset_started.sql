-- StatefulSets started: enough out-of-memory test pods scheduled in the namespace.
WITH sts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name, snapshot_ts, namespace, name ORDER BY row_id) AS _rn FROM controllers WHERE kind = 'StatefulSet') WHERE _rn = 1),
p AS (
  SELECT cluster_name, snapshot_ts, namespace, count(*) AS pods_started
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name, snapshot_ts, namespace, name ORDER BY row_id) AS _rn FROM pods WHERE labels['app'] = 'oom-simulator' AND labels['scenario'] = 'stateful-oom') WHERE _rn = 1)
  WHERE phase IN ('Pending', 'Running', 'Failed', 'Unknown') GROUP BY ALL
)
SELECT s.cluster_name, s.snapshot_ts, s.namespace, s.name, s.spec_replicas, coalesce(p.pods_started, 0) AS pods_started,
  coalesce(s.spec_replicas > 0 AND coalesce(p.pods_started, 0) >= s.spec_replicas, false) AS started
FROM sts s LEFT JOIN p ON p.cluster_name = s.cluster_name AND p.snapshot_ts = s.snapshot_ts AND p.namespace = s.namespace
