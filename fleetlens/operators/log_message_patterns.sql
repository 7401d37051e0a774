-- Warnings and errors of the log files by wording, digits masked.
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
), once AS (
  SELECT p.*, l.cluster_name FROM logs p JOIN log_lines l USING (line_id) WHERE layout IN ('python', 'go') AND level IN ('WARNING', 'ERROR')
  QUALIFY row_number() OVER (PARTITION BY l.run_id, l.file_name, l.line_no, l.line ORDER BY line_id) = 1
)
SELECT level, component, regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, count(*) AS messages, count(DISTINCT run_id) AS runs,
  count(DISTINCT cluster_name) AS clusters, min(ts) AS first_ts, max(ts) AS last_ts
FROM once GROUP BY ALL
