-- Error class flags and retry decisions of every failed operation.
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
)
SELECT op_id, run_id, status, timeout, connection, tls, timeout AND coalesce(status <> 409, true) AS retry_narrow,
  coalesce(status IN (429, 503, 504, 404), false) OR timeout OR connection AS retry_broad,
  coalesce(status = 409, false) AND contains(t, 'already exists') AS already_exists
FROM c
