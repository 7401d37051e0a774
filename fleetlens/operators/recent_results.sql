-- Newest ten rows per (cluster, test), failed rows included.
SELECT cluster_name, test_name, rank, uuid, timestamp, error FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY cluster_name, test_name ORDER BY timestamp DESC, uuid DESC) AS INTEGER) AS rank
  FROM results) WHERE rank <= 10
