-- Default custom rules: first case-blind, multi-line match per capture and rule.
SELECT capture_id, 'iodepth1_pct' AS metric, TRY_CAST(nullif(regexp_extract(raw_output, '(?im)1=([0-9.]+)%', 1), '') AS DOUBLE) AS value
FROM captures WHERE raw_output IS NOT NULL
UNION ALL
SELECT capture_id, 'ctx', TRY_CAST(nullif(regexp_extract(raw_output, '(?im)ctx=([0-9]+)', 1), '') AS DOUBLE)
FROM captures WHERE raw_output IS NOT NULL
UNION ALL
SELECT capture_id, 'majf', TRY_CAST(nullif(regexp_extract(raw_output, '(?im)majf=([0-9]+)', 1), '') AS DOUBLE)
FROM captures WHERE raw_output IS NOT NULL
