-- Connectivity probes: one row per probe block of each probe file.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, file_name, line_no ORDER BY line_id) AS rn
                 FROM log_lines WHERE starts_with(file_name, 'probe-')) WHERE rn = 1
), t AS (SELECT run_id, file_name, line_no, regexp_replace(line, '\r+$', '') AS t FROM l),
s AS (
  SELECT *, max(CASE WHEN regexp_matches(t, '^=== Testing (\S+) at (\S+) ===$') THEN line_no END)
              OVER (PARTITION BY run_id, file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_line
  FROM t
), g AS (
  SELECT run_id, file_name, start_line,
    max(CASE WHEN line_no = start_line THEN regexp_extract(t, '^=== Testing (\S+) at (\S+) ===$', 1) END) AS service,
    max(CASE WHEN line_no = start_line THEN regexp_extract(t, '^=== Testing (\S+) at (\S+) ===$', 2) END) AS ts_text,
    bool_or(starts_with(t, 'SUCCESS')) AS ok_seen, bool_or(starts_with(t, 'FAILED')) AS failed_seen,
    max(TRY_CAST(nullif(regexp_extract(t, '^\s*time_namelookup: ([0-9.]+)s\s*$', 1), '') AS DOUBLE)) AS time_namelookup_s, max(TRY_CAST(nullif(regexp_extract(t, '^\s*time_connect: ([0-9.]+)s\s*$', 1), '') AS DOUBLE)) AS time_connect_s,
    max(TRY_CAST(nullif(regexp_extract(t, '^\s*time_starttransfer: ([0-9.]+)s\s*$', 1), '') AS DOUBLE)) AS time_starttransfer_s, max(TRY_CAST(nullif(regexp_extract(t, '^\s*time_total: ([0-9.]+)s\s*$', 1), '') AS DOUBLE)) AS time_total_s,
    max(TRY_CAST(nullif(regexp_extract(t, '^\s*http_code: (\d+)\s*$', 1), '') AS INTEGER)) AS http_code,
    max(CASE WHEN starts_with(t, 'FAILED') THEN TRY_CAST(nullif(regexp_extract(t, '\(exit code: (\d+)\)', 1), '') AS INTEGER) END) AS exit_code,
    bool_or(trim(t) = '---') AS complete
  FROM s WHERE start_line IS NOT NULL GROUP BY run_id, file_name, start_line
), v AS (SELECT *, CASE WHEN ok_seen THEN true WHEN failed_seen THEN false END AS ok FROM g)
SELECT run_id, file_name, CAST(start_line AS INTEGER) AS start_line, service,
  TRY_CAST(replace(regexp_replace(ts_text, 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS probe_ts, ok,
  CASE WHEN ok THEN time_namelookup_s END AS time_namelookup_s, CASE WHEN ok THEN time_connect_s END AS time_connect_s,
  CASE WHEN ok THEN time_starttransfer_s END AS time_starttransfer_s, CASE WHEN ok THEN time_total_s END AS time_total_s,
  CASE WHEN ok THEN http_code END AS http_code, CASE WHEN failed_seen THEN exit_code END AS exit_code,
  CASE WHEN failed_seen THEN CASE exit_code WHEN 6 THEN 'dns' WHEN 7 THEN 'connect' WHEN 28 THEN 'timeout' ELSE 'unknown' END END AS cause,
  coalesce(complete, false) AS complete
FROM v
