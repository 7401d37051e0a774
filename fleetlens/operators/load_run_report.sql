-- One closing report per load run.
WITH cleaned AS (
  SELECT line_id, run_id, file_name, line_no,
    regexp_replace(regexp_replace(line, '\x1b\[[0-9;]*[A-Za-z]', '', 'g'), '\r+$', '') AS t
  FROM log_lines
), parsed AS (
  SELECT line_id, run_id, file_name, line_no,
    CASE WHEN regexp_matches(t, '(?s)^\[([^\]]+)\] (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) - (.*)$') THEN 'console'
         WHEN regexp_matches(t, '(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3}) - ([A-Z]+) - \[([^\]]*)\] - \[([^\]]+)\] (.*)$') THEN 'python'
         WHEN regexp_matches(t, '(?s)^(\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}) \[([^\]]+)\] (?:(WARNING|ERROR): )?(.*)$') THEN 'go' END AS layout,
    t
  FROM cleaned
), logs AS (
  SELECT line_id, run_id, file_name, line_no, layout,
    CASE layout
      WHEN 'console' THEN CAST(regexp_extract(t, '(?s)^\[([^\]]+)\] (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) - (.*)$', 2) AS TIMESTAMP)
      WHEN 'python' THEN CAST(regexp_extract(t, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3})', 1) || '.' || regexp_extract(t, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3})', 2) AS TIMESTAMP)
      ELSE CAST(replace(regexp_extract(t, '^(\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2})', 1), '/', '-') AS TIMESTAMP) END AS ts,
    CASE layout
      WHEN 'console' THEN NULL
      WHEN 'python' THEN regexp_extract(t, '(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3}) - ([A-Z]+) - ', 3)
      ELSE coalesce(nullif(regexp_extract(t, '(?s)^(\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}) \[([^\]]+)\] (?:(WARNING|ERROR): )?(.*)$', 3), ''), 'INFO') END AS level,
    CASE layout
      WHEN 'console' THEN regexp_extract(t, '(?s)^\[([^\]]+)\] (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) - (.*)$', 1)
      WHEN 'python' THEN regexp_extract(t, '(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3}) - ([A-Z]+) - \[([^\]]*)\] - \[([^\]]+)\] (.*)$', 5)
      ELSE regexp_extract(t, '(?s)^(\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}) \[([^\]]+)\] (?:(WARNING|ERROR): )?(.*)$', 2) END AS component,
    CASE layout
      WHEN 'console' THEN regexp_extract(t, '(?s)^\[([^\]]+)\] (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) - (.*)$', 3)
      WHEN 'python' THEN regexp_extract(t, '(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3}) - ([A-Z]+) - \[([^\]]*)\] - \[([^\]]+)\] (.*)$', 6)
      ELSE regexp_extract(t, '(?s)^(\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}) \[([^\]]+)\] (?:(WARNING|ERROR): )?(.*)$', 4) END AS message
  FROM parsed WHERE layout IS NOT NULL
), k AS (
  SELECT *, CASE WHEN regexp_matches(message, 'Deployment creation completed in ([0-9.]+)s') THEN 'creation'
                 WHEN regexp_matches(message, 'All build jobs completed in ([0-9.]+)s \(Total: (\d+), Succeeded: (\d+), Failed: (\d+)\)') THEN 'jobs'
                 WHEN regexp_matches(message, 'Timeout waiting for build jobs after ([0-9.]+)s') THEN 'timeout'
                 WHEN regexp_matches(message, 'Total execution time: ([0-9.]+) seconds') THEN 'total' END AS kind
  FROM logs
), v AS (
  SELECT run_id, kind, ts, line_id,
    CASE kind WHEN 'creation' THEN TRY_CAST(regexp_extract(message, 'Deployment creation completed in ([0-9.]+)s', 1) AS DOUBLE)
              WHEN 'jobs' THEN TRY_CAST(regexp_extract(message, 'All build jobs completed in ([0-9.]+)s', 1) AS DOUBLE)
              WHEN 'timeout' THEN TRY_CAST(regexp_extract(message, 'Timeout waiting for build jobs after ([0-9.]+)s', 1) AS DOUBLE)
              ELSE TRY_CAST(regexp_extract(message, 'Total execution time: ([0-9.]+) seconds', 1) AS DOUBLE) END AS value,
    CASE WHEN kind = 'jobs' THEN CAST(regexp_extract(message, '\(Total: (\d+), Succeeded: (\d+), Failed: (\d+)\)', 1) AS BIGINT) END AS t,
    CASE WHEN kind = 'jobs' THEN CAST(regexp_extract(message, '\(Total: (\d+), Succeeded: (\d+), Failed: (\d+)\)', 3) AS BIGINT) END AS f,
    CASE WHEN kind IN ('jobs', 'timeout') THEN 'wait' ELSE kind END AS grp
  FROM k WHERE kind IS NOT NULL
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, grp ORDER BY ts DESC, line_id DESC) AS rn FROM v) WHERE rn = 1
), jl AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ts DESC, line_id DESC) AS rn FROM v WHERE kind = 'jobs') WHERE rn = 1
), r AS (
  SELECT run_id, max(CASE WHEN grp = 'creation' THEN value END) AS creation_s, max(CASE WHEN grp = 'wait' THEN value END) AS job_wait_s,
    max(CASE WHEN grp = 'total' THEN value END) AS total_s FROM last GROUP BY run_id
), c AS (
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
), totals AS (SELECT run_id, count(*) AS n FROM c GROUP BY run_id), causes AS (
  SELECT run_id, class FROM (SELECT run_id, class, count(*) AS n FROM tagged GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY n DESC, class) = 1
), said AS (
  SELECT run_id, regexp_extract(message, 'Success: (\d+), Errors: (\d+)', 1) AS s, regexp_extract(message, 'Success: (\d+), Errors: (\d+)', 2) AS e
  FROM logs WHERE regexp_matches(message, '(Deployment|Resource) creation completed in [0-9.]+s: Success: \d+, Errors: \d+')
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts DESC, line_id DESC) = 1
), ops AS (
  SELECT run_id, count(DISTINCT namespace_idx) AS namespaces, count(*) FILTER (WHERE ok) AS succeeded, count(*) FILTER (WHERE NOT ok) AS failed,
    count(*) FILTER (WHERE ok) * 100.0 / count(*) AS success_pct, count(*) FILTER (WHERE attempts > 1) AS retried
  FROM operations GROUP BY run_id
)
SELECT ops.*, causes.class AS main_error_class, creation_s, job_wait_s, total_s, CAST(s AS BIGINT) AS logged_succeeded,
  CAST(e AS BIGINT) AS logged_failed, CAST(s AS BIGINT) = succeeded AND CAST(e AS BIGINT) = failed AS totals_agree
FROM ops LEFT JOIN causes USING (run_id) LEFT JOIN r USING (run_id) LEFT JOIN said USING (run_id)
