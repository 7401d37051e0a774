-- Consecutive fsync results of a node above 10 ms.
WITH marked AS (
  SELECT *, sync_p99_us > 10000 AS slow, lead(timestamp) OVER w AS next_ts,
         row_number() OVER w - row_number() OVER (PARTITION BY cluster_name, node_name, sync_p99_us > 10000 ORDER BY timestamp, uuid) AS island
  FROM results
  WHERE test_name = 'fsync_write' AND error IS NULL AND sync_p99_us IS NOT NULL AND NOT isnan(sync_p99_us)
  WINDOW w AS (PARTITION BY cluster_name, node_name ORDER BY timestamp, uuid)
)
SELECT arg_min(uuid, (timestamp, uuid)) AS start_uuid, cluster_name, node_name, min(timestamp) AS start_ts, max(timestamp) AS last_ts,
       count(*) AS results, max(sync_p99_us) AS worst_us,
       list(next_ts ORDER BY timestamp DESC, uuid DESC)[1] AS recovered_ts
FROM marked WHERE slow GROUP BY cluster_name, node_name, island
