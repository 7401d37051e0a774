-- Name and platform from each source cluster's latest identity documents.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_cluster ORDER BY captured_ts DESC, doc_id DESC) AS rn FROM clusters)
  WHERE rn = 1
), parsed AS (
  SELECT source_cluster, captured_ts, CASE WHEN json_valid(infrastructure_json) THEN infrastructure_json END AS i,
         CASE WHEN json_valid(version_json) THEN version_json END AS v
  FROM latest
)
SELECT source_cluster,
  coalesce(nullif(trim(json_extract_string(i, '$.status.infrastructureName')), ''),
           nullif(trim(json_extract_string(v, '$.spec.clusterID')), ''), 'unknown-cluster') AS cluster_name,
  coalesce(nullif(trim(json_extract_string(i, '$.spec.platformSpec.type')), ''), 'Unknown') AS platform,
  i IS NOT NULL AS parsed, captured_ts
FROM parsed
