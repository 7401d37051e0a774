-- Per run and error class: failures, namespaces hit and share of the run's failures.
WITH c AS (
  SELECT op_id, run_id, status, namespace_idx, error, lower(error) AS t,
    contains(lower(error), 'etcdserver: request timed out') OR contains(lower(error), 'context deadline exceeded') OR contains(lower(error), 'timeout') AS timeout,
    contains(lower(error), 'connection reset by peer') OR contains(lower(error), 'connection refused') OR contains(lower(error), 'timeout')
      OR contains(lower(error), 'eof') OR contains(lower(error), 'broken pipe') OR contains(lower(error), 'goaway')
      OR contains(lower(error), 'http2') OR contains(lower(error), 'unexpected error when reading response body') AS connection,
    contains(error, 'PEM lib') OR contains(error, 'CERTIFICATE_VERIFY_FAILED') OR contains(error, 'SSLError')
      OR contains(error, 'certificate verify failed') OR contains(error, 'ssl.c:') OR contains(error, '[X509]')
      OR contains(error, 'Max retries exceeded') AS tls
  FROM operations WHERE error IS NOT NULL
), tagged AS (
  SELECT run_id, namespace_idx, 'timeout' AS class FROM c WHERE timeout
  UNION ALL SELECT run_id, namespace_idx, 'connection' FROM c WHERE connection
  UNION ALL SELECT run_id, namespace_idx, 'tls' FROM c WHERE tls
  UNION ALL SELECT run_id, namespace_idx, 'other' FROM c WHERE NOT (timeout OR connection OR tls)
), totals AS (SELECT run_id, count(*) AS n FROM c GROUP BY run_id)
SELECT t.run_id, class, count(*) AS count, count(DISTINCT namespace_idx) AS namespaces, count(*) * 100.0 / max(n) AS share_pct
FROM tagged t JOIN totals USING (run_id) GROUP BY t.run_id, class
