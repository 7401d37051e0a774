-- Per run: profiles of the write-heavy and random-read tests from their last good rows.
WITH last AS (
  SELECT *, row_number() OVER (PARTITION BY run_uuid, test_name ORDER BY timestamp DESC, uuid DESC) AS rn
  FROM (SELECT run_uuid, test_name, timestamp, uuid, CASE WHEN isnan(bw_read_mbs) THEN NULL ELSE bw_read_mbs END AS bw_read_mbs,
    CASE WHEN isnan(bw_write_mbs) THEN NULL ELSE bw_write_mbs END AS bw_write_mbs,
    CASE WHEN isnan(cpu_sys_pct) THEN NULL ELSE cpu_sys_pct END AS cpu_sys_pct,
    CASE WHEN isnan(cpu_usr_pct) THEN NULL ELSE cpu_usr_pct END AS cpu_usr_pct,
    CASE WHEN isnan(disk_util_pct) THEN NULL ELSE disk_util_pct END AS disk_util_pct,
    CASE WHEN isnan(iops_read) THEN NULL ELSE iops_read END AS iops_read,
    CASE WHEN isnan(iops_write) THEN NULL ELSE iops_write END AS iops_write,
    CASE WHEN isnan(lat_clat_avg_us) THEN NULL ELSE lat_clat_avg_us END AS lat_clat_avg_us
        FROM results WHERE run_uuid IS NOT NULL AND error IS NULL
          AND test_name IN ('mixed_libaio_seq_write_256m_r30_w70', 'solo_libaio_seek_1g'))
)
SELECT run_uuid,
  max(CASE WHEN test_name = 'mixed_libaio_seq_write_256m_r30_w70' THEN iops_read END) AS wh_iops_read,
  max(CASE WHEN test_name = 'mixed_libaio_seq_write_256m_r30_w70' THEN iops_write END) AS wh_iops_write,
  max(CASE WHEN test_name = 'mixed_libaio_seq_write_256m_r30_w70' THEN bw_read_mbs END) AS wh_bw_read_mbs,
  max(CASE WHEN test_name = 'mixed_libaio_seq_write_256m_r30_w70' THEN bw_write_mbs END) AS wh_bw_write_mbs,
  max(CASE WHEN test_name = 'mixed_libaio_seq_write_256m_r30_w70' THEN cpu_sys_pct END) AS wh_cpu_sys_pct,
  max(CASE WHEN test_name = 'mixed_libaio_seq_write_256m_r30_w70' THEN disk_util_pct END) AS wh_disk_util_pct,
  max(CASE WHEN test_name = 'solo_libaio_seek_1g' THEN iops_read END) AS rr_iops_read,
  max(CASE WHEN test_name = 'solo_libaio_seek_1g' THEN bw_read_mbs END) AS rr_bw_read_mbs,
  max(CASE WHEN test_name = 'solo_libaio_seek_1g' THEN cpu_sys_pct END) AS rr_cpu_sys_pct,
  max(CASE WHEN test_name = 'solo_libaio_seek_1g' THEN disk_util_pct END) AS rr_disk_util_pct,
  max(CASE WHEN test_name = 'solo_libaio_seek_1g' THEN cpu_usr_pct END) AS rr_cpu_usr_pct,
  max(CASE WHEN test_name = 'solo_libaio_seek_1g' THEN lat_clat_avg_us END) AS rr_lat_clat_avg_us
FROM last WHERE rn = 1 GROUP BY run_uuid
