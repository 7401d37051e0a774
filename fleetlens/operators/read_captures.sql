-- Distinct capture files with parsed UTC time and success flag.
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_path, raw_output ORDER BY capture_id) AS rn FROM captures)
  WHERE rn = 1
), t AS (
  SELECT *, CASE WHEN regexp_full_match(trim(timestamp), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|\+00:00)?')
    THEN replace(regexp_replace(trim(timestamp), '(Z|\+00:00)$', ''), 'T', ' ') END AS core FROM d
)
SELECT capture_id, cluster_name, node_name, test_name, run_uuid,
  TRY_CAST(CASE WHEN length(core) = 10 THEN core || ' 00:00:00' WHEN length(core) = 16 THEN core || ':00' ELSE core END AS TIMESTAMP) AS ts,
  output_format, error IS NULL AS ok, source_path
FROM t
