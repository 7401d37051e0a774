-- Distinct cluster names in code-point order.
SELECT DISTINCT cluster_name FROM results ORDER BY cluster_name
