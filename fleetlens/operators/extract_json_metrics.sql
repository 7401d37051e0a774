-- JSON captures by document paths; invalid documents flagged.
WITH c AS (
  SELECT capture_id, CASE WHEN json_valid(raw_output) THEN raw_output END AS raw_output, json_valid(raw_output) AS valid
  FROM captures WHERE output_format = 'json' AND error IS NULL
)
SELECT capture_id, coalesce(valid, false) AS valid,
  CASE WHEN json_extract(raw_output, '$.jobs[0].read.clat_ns') IS NOT NULL THEN TRY_CAST(json_extract(raw_output, '$.jobs[0].read.iops') AS DOUBLE) END AS iops_read,
  CASE WHEN json_extract(raw_output, '$.jobs[0].write.clat_ns') IS NOT NULL THEN TRY_CAST(json_extract(raw_output, '$.jobs[0].write.iops') AS DOUBLE) END AS iops_write,
  TRY_CAST(json_extract(raw_output, '$.jobs[0].read.bw') AS DOUBLE) / 1024 AS bw_read_mbs, TRY_CAST(json_extract(raw_output, '$.jobs[0].write.bw') AS DOUBLE) / 1024 AS bw_write_mbs,
  coalesce(TRY_CAST(json_extract(raw_output, '$.jobs[0].read.clat_ns.mean') AS DOUBLE), TRY_CAST(json_extract(raw_output, '$.jobs[0].write.clat_ns.mean') AS DOUBLE)) / 1000 AS lat_clat_avg_us,
  coalesce(TRY_CAST(json_extract(raw_output, '$.jobs[0].read.clat_ns.percentile."99.000000"') AS DOUBLE), TRY_CAST(json_extract(raw_output, '$.jobs[0].write.clat_ns.percentile."99.000000"') AS DOUBLE)) / 1000 AS lat_clat_p99_us,
  TRY_CAST(json_extract(raw_output, '$.jobs[0].sync.lat_ns.percentile."99.000000"') AS DOUBLE) / 1000 AS sync_p99_us,
  TRY_CAST(json_extract(raw_output, '$.jobs[0].usr_cpu') AS DOUBLE) AS cpu_usr_pct, TRY_CAST(json_extract(raw_output, '$.jobs[0].sys_cpu') AS DOUBLE) AS cpu_sys_pct, TRY_CAST(json_extract(raw_output, '$.disk_util[0].util') AS DOUBLE) AS disk_util_pct
FROM c
