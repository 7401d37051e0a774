-- Recovered and exhausted operations by retries, counting each run's main file once.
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
), one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, file_name, line_no ORDER BY line_id) AS rn FROM logs) WHERE rn = 1
), best AS (
  SELECT run_id, file_name FROM (
    SELECT run_id, file_name, row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, file_name) AS r
    FROM one GROUP BY run_id, file_name) WHERE r = 1
), m AS (
  SELECT o.run_id,
    CASE WHEN regexp_matches(message, 'succeeded after (\d+) retries') THEN 'recovered'
         WHEN regexp_matches(message, 'failed after (\d+) retries:') THEN 'exhausted' END AS outcome,
    CASE WHEN regexp_matches(message, 'succeeded after (\d+) retries') THEN CAST(regexp_extract(message, 'succeeded after (\d+) retries', 1) AS INTEGER)
         ELSE CAST(nullif(regexp_extract(message, 'failed after (\d+) retries:', 1), '') AS INTEGER) - 1 END AS retries
  FROM one o JOIN best b ON o.run_id = b.run_id AND o.file_name = b.file_name WHERE component = 'RETRY'
)
SELECT run_id, outcome, retries, count(*) AS count FROM m WHERE outcome IS NOT NULL GROUP BY ALL
