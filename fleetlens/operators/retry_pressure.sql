-- Operations, retries and failures per load run and minute of finishing.
SELECT cluster_name, run_id, date_trunc('minute', finished_ts) AS minute,
  count(*) AS operations,
  count(*) FILTER (WHERE attempts > 1) AS retried,
  count(*) FILTER (WHERE NOT ok) AS failed,
  CAST(sum(greatest(attempts - 1, 0)) AS BIGINT) AS extra_attempts,
  count(*) FILTER (WHERE attempts > 1) * 100.0 / count(*) AS retried_pct,
  count(*) FILTER (WHERE NOT ok) * 100.0 / count(*) AS failed_pct
FROM operations
GROUP BY cluster_name, run_id, date_trunc('minute', finished_ts)
