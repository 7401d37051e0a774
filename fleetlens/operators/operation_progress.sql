-- Successes and errors per batch of ten namespaces with running totals.
WITH per_ns AS (
  SELECT run_id, namespace_idx, count(*) FILTER (WHERE ok) AS ok_n,
    CASE WHEN bool_or(operation = 'create namespace' AND NOT ok) THEN 1 ELSE count(*) FILTER (WHERE NOT ok) END AS bad_n
  FROM operations GROUP BY run_id, namespace_idx
), batches AS (
  SELECT run_id, CAST(floor(namespace_idx / 10) AS INTEGER) AS batch, sum(ok_n) AS successes, sum(bad_n) AS errors
  FROM per_ns GROUP BY ALL
)
SELECT run_id, batch, successes, errors,
  sum(successes) OVER (PARTITION BY run_id ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_successes,
  sum(errors) OVER (PARTITION BY run_id ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_errors
FROM batches
