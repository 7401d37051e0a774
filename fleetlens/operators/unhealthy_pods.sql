-- Deployment-test pods whose phase is neither Running nor Succeeded.
SELECT cluster_name, snapshot_ts, namespace, name, phase
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name, snapshot_ts, namespace, name ORDER BY row_id) AS _rn FROM pods WHERE labels['deployment-test'] = 'true') WHERE _rn = 1)
WHERE phase IS NULL OR phase NOT IN ('Running', 'Succeeded')
