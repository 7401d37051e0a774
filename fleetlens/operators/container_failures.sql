-- Waiting and terminated container states of unhealthy deployment-test pods.
WITH bad AS (
  SELECT * FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name, snapshot_ts, namespace, name ORDER BY row_id) AS _rn FROM pods WHERE labels['deployment-test'] = 'true') WHERE _rn = 1)
  WHERE phase IS NULL OR phase NOT IN ('Running', 'Succeeded')
), c AS (SELECT cluster_name, snapshot_ts, namespace, name AS pod, unnest(container_statuses) AS cs FROM bad)
SELECT cluster_name, snapshot_ts, namespace, pod, cs.name AS container, 'waiting' AS state, cs.waiting.reason AS reason,
  cs.waiting.message AS message, CAST(NULL AS INTEGER) AS exit_code FROM c WHERE cs.waiting IS NOT NULL
UNION ALL
SELECT cluster_name, snapshot_ts, namespace, pod, cs.name, 'terminated', cs.terminated.reason, NULL, cs.terminated.exit_code
FROM c WHERE cs.terminated IS NOT NULL
