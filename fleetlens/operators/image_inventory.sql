-- Labelled images per snapshot, plus a count row per snapshot.
WITH img AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name, snapshot_ts, name ORDER BY row_id) AS _rn FROM resources WHERE kind = 'Image' AND labels['stress-test'] = 'true') WHERE _rn = 1)
SELECT cluster_name, snapshot_ts, name, coalesce(image_reference, 'N/A') AS image_reference, coalesce(created, 'N/A') AS created,
  1 AS images FROM img
UNION ALL
SELECT s.cluster_name, s.snapshot_ts, NULL, NULL, NULL, count(i.name) FROM (SELECT DISTINCT cluster_name, snapshot_ts FROM resources) s
LEFT JOIN img i ON i.cluster_name = s.cluster_name AND i.snapshot_ts = s.snapshot_ts GROUP BY s.cluster_name, s.snapshot_ts
