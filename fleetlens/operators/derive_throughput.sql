-- Block sizes per workload and the IOPS and bandwidth they imply for every result.
WITH wl AS (
  SELECT test_name, CASE WHEN trim(upper(split_part(bs, ',', 1))) = '' THEN 0
  WHEN regexp_full_match(trim(upper(split_part(bs, ',', 1))), '([0-9]+(\.[0-9]+)?)\s*(B|K|KB|KIB|M|MB|MIB|G|GB|GIB|T|TB|TIB)?')
  THEN CAST(floor(CAST(regexp_extract(trim(upper(split_part(bs, ',', 1))), '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) *
    CASE regexp_extract(trim(upper(split_part(bs, ',', 1))), '([A-Z]*)$', 1)
      WHEN '' THEN 1 WHEN 'B' THEN 1 WHEN 'K' THEN 1024 WHEN 'KB' THEN 1024 WHEN 'KIB' THEN 1024
      WHEN 'M' THEN 1048576 WHEN 'MB' THEN 1048576 WHEN 'MIB' THEN 1048576
      WHEN 'G' THEN 1073741824 WHEN 'GB' THEN 1073741824 WHEN 'GIB' THEN 1073741824
      ELSE 1099511627776 END) AS BIGINT) END AS read_bs_bytes,
    CASE WHEN trim(upper(CASE WHEN contains(bs, ',') THEN split_part(bs, ',', 2) ELSE bs END)) = '' THEN 0
  WHEN regexp_full_match(trim(upper(CASE WHEN contains(bs, ',') THEN split_part(bs, ',', 2) ELSE bs END)), '([0-9]+(\.[0-9]+)?)\s*(B|K|KB|KIB|M|MB|MIB|G|GB|GIB|T|TB|TIB)?')
  THEN CAST(floor(CAST(regexp_extract(trim(upper(CASE WHEN contains(bs, ',') THEN split_part(bs, ',', 2) ELSE bs END)), '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) *
    CASE regexp_extract(trim(upper(CASE WHEN contains(bs, ',') THEN split_part(bs, ',', 2) ELSE bs END)), '([A-Z]*)$', 1)
      WHEN '' THEN 1 WHEN 'B' THEN 1 WHEN 'K' THEN 1024 WHEN 'KB' THEN 1024 WHEN 'KIB' THEN 1024
      WHEN 'M' THEN 1048576 WHEN 'MB' THEN 1048576 WHEN 'MIB' THEN 1048576
      WHEN 'G' THEN 1073741824 WHEN 'GB' THEN 1073741824 WHEN 'GIB' THEN 1073741824
      ELSE 1099511627776 END) AS BIGINT) END AS write_bs_bytes
  FROM workloads
), j AS (
  SELECT r.uuid, r.test_name, wl.read_bs_bytes AS rb, wl.write_bs_bytes AS wb,
    CASE WHEN isnan(r.bw_read_mbs) THEN NULL ELSE r.bw_read_mbs END AS bwr, CASE WHEN isnan(r.bw_write_mbs) THEN NULL ELSE r.bw_write_mbs END AS bww, CASE WHEN isnan(r.iops_read) THEN NULL ELSE r.iops_read END AS ior, CASE WHEN isnan(r.iops_write) THEN NULL ELSE r.iops_write END AS iow
  FROM results r JOIN wl ON r.test_name = wl.test_name
)
SELECT uuid, test_name, rb AS read_bs_bytes, wb AS write_bs_bytes,
  CASE WHEN bwr IS NULL OR rb IS NULL THEN NULL WHEN bwr <= 0 OR rb <= 0 THEN 0 ELSE CAST(floor(bwr * 1048576 / rb) AS BIGINT) END AS implied_iops_read,
  CASE WHEN bww IS NULL OR wb IS NULL THEN NULL WHEN bww <= 0 OR wb <= 0 THEN 0 ELSE CAST(floor(bww * 1048576 / wb) AS BIGINT) END AS implied_iops_write,
  CASE WHEN ior IS NULL OR rb IS NULL THEN NULL WHEN ior <= 0 OR rb <= 0 THEN 0.0 ELSE ior * rb / 1048576 END AS implied_bw_read_mbs,
  CASE WHEN iow IS NULL OR wb IS NULL THEN NULL WHEN iow <= 0 OR wb <= 0 THEN 0.0 ELSE iow * wb / 1048576 END AS implied_bw_write_mbs
FROM j
