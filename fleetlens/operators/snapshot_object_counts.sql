-- Object counts per snapshot table, snapshot and kind.
SELECT 'pods' AS "table", cluster_name, snapshot_ts, 'Pod' AS kind, count(*) AS objects FROM pods GROUP BY ALL
UNION ALL SELECT 'controllers', cluster_name, snapshot_ts, kind, count(*) FROM controllers GROUP BY ALL
UNION ALL SELECT 'resources', cluster_name, snapshot_ts, kind, count(*) FROM resources GROUP BY ALL
UNION ALL SELECT 'nodes', cluster_name, snapshot_ts, 'Node', count(*) FROM nodes GROUP BY ALL
