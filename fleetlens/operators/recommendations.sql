-- Advice rules that fire per run; a run without successes gets only all_failed.
WITH r AS (
  SELECT run_uuid, test_name, timestamp, uuid, error IS NULL AS ok,
    CASE WHEN isnan(iops_read) THEN NULL ELSE iops_read END AS iops_read, CASE WHEN isnan(iops_write) THEN NULL ELSE iops_write END AS iops_write, CASE WHEN isnan(bw_read_mbs) THEN NULL ELSE bw_read_mbs END AS bw_read_mbs,
    CASE WHEN isnan(cpu_sys_pct) THEN NULL ELSE cpu_sys_pct END AS cpu_sys_pct, CASE WHEN isnan(disk_util_pct) THEN NULL ELSE disk_util_pct END AS disk_util_pct
  FROM results WHERE run_uuid IS NOT NULL
), s AS (
  SELECT run_uuid, count(*) FILTER (WHERE ok) AS successful,
    coalesce(sum(coalesce(iops_read, 0)) FILTER (WHERE ok), 0) AS tr, coalesce(sum(coalesce(iops_write, 0)) FILTER (WHERE ok), 0) AS tw,
    sum(coalesce(cpu_sys_pct, 0)) FILTER (WHERE ok) / nullif(count(*) FILTER (WHERE ok), 0) AS cpu,
    sum(coalesce(disk_util_pct, 0)) FILTER (WHERE ok) / nullif(count(*) FILTER (WHERE ok), 0) AS disk
  FROM r GROUP BY run_uuid
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_uuid, test_name ORDER BY timestamp DESC, uuid DESC) AS rn
                 FROM r WHERE ok AND test_name IN ('mixed_libaio_seq_write_256m_r30_w70', 'solo_libaio_seek_1g')) WHERE rn = 1
), p AS (
  SELECT run_uuid,
    max(CASE WHEN test_name = 'mixed_libaio_seq_write_256m_r30_w70' THEN iops_write END) AS wh_w,
    max(CASE WHEN test_name = 'mixed_libaio_seq_write_256m_r30_w70' THEN iops_read END) AS wh_r,
    max(CASE WHEN test_name = 'mixed_libaio_seq_write_256m_r30_w70' THEN disk_util_pct END) AS wh_d,
    max(CASE WHEN test_name = 'solo_libaio_seek_1g' THEN iops_read END) AS rr_r,
    max(CASE WHEN test_name = 'solo_libaio_seek_1g' THEN bw_read_mbs END) AS rr_bw,
    max(CASE WHEN test_name = 'solo_libaio_seek_1g' THEN cpu_sys_pct END) AS rr_c,
    max(CASE WHEN test_name = 'solo_libaio_seek_1g' THEN disk_util_pct END) AS rr_d
  FROM last GROUP BY run_uuid
), f AS (SELECT s.*, p.* EXCLUDE (run_uuid) FROM s LEFT JOIN p USING (run_uuid))
SELECT run_uuid, 'all_failed' AS rule FROM f WHERE successful = 0
UNION ALL SELECT run_uuid, 'high_cpu' FROM f WHERE successful > 0 AND cpu > 15
UNION ALL SELECT run_uuid, 'high_disk' FROM f WHERE successful > 0 AND disk > 80
UNION ALL SELECT run_uuid, 'low_read_iops' FROM f WHERE successful > 0 AND tr < 5000
UNION ALL SELECT run_uuid, 'low_write_iops' FROM f WHERE successful > 0 AND tw < 1000
UNION ALL SELECT run_uuid, 'wh_low_write_iops' FROM f WHERE successful > 0 AND wh_w < 8000
UNION ALL SELECT run_uuid, 'wh_low_read_iops' FROM f WHERE successful > 0 AND wh_r < 3000
UNION ALL SELECT run_uuid, 'wh_high_disk' FROM f WHERE successful > 0 AND wh_d > 85
UNION ALL SELECT run_uuid, 'rr_low_read_iops' FROM f WHERE successful > 0 AND rr_r < 20000
UNION ALL SELECT run_uuid, 'rr_low_bw' FROM f WHERE successful > 0 AND rr_bw < 80
UNION ALL SELECT run_uuid, 'rr_high_cpu' FROM f WHERE successful > 0 AND rr_c > 25
UNION ALL SELECT run_uuid, 'rr_high_disk' FROM f WHERE successful > 0 AND rr_d > 85
