-- Ready flag per distinct node snapshot: first Ready condition is 'True'.
SELECT cluster_name, snapshot_ts, name,
  coalesce(list_filter(conditions, lambda c: c.type = 'Ready')[1].status = 'True', false) AS ready
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name, snapshot_ts, name ORDER BY row_id) AS _rn FROM nodes WHERE TRUE) WHERE _rn = 1)
