-- Tests with a good result on both clusters of every ordered pair.
WITH good AS (SELECT DISTINCT cluster_name, test_name FROM results WHERE error IS NULL)
SELECT a.cluster_name AS left_cluster, b.cluster_name AS right_cluster, a.test_name
FROM good a JOIN good b ON a.test_name = b.test_name AND a.cluster_name <> b.cluster_name
