-- Readiness of every deployment snapshot under the containers, lenient and conditions rules.
WITH dep AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name, snapshot_ts, namespace, name ORDER BY row_id) AS _rn FROM controllers WHERE kind = 'Deployment') WHERE _rn = 1),
pods1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name, snapshot_ts, namespace, name ORDER BY row_id) AS _rn FROM pods WHERE labels['app'] IS NOT NULL) WHERE _rn = 1),
facts AS (
  SELECT cluster_name, snapshot_ts, namespace, labels['app'] AS name, count(*) AS pods,
    count(*) FILTER (WHERE phase = 'Running' AND coalesce(len(container_statuses), 0) > 0
                     AND list_bool_and(list_transform(container_statuses, lambda c: coalesce(c.ready, false)))) AS strict_n,
    count(*) FILTER (WHERE phase = 'Running' AND (coalesce(len(container_statuses), 0) = 0
                     OR list_bool_and(list_transform(container_statuses, lambda c: coalesce(c.ready, false))))) AS lenient_n,
    count(*) FILTER (WHERE phase = 'Running'
                     AND coalesce(list_filter(conditions, lambda c: c.type = 'Ready')[1].status = 'True', false)) AS cond_n
  FROM pods1 GROUP BY ALL
), j AS (
  SELECT d.cluster_name, d.snapshot_ts, d.namespace, d.name, d.spec_replicas,
    coalesce(d.ready_replicas, 0) AS rd, coalesce(d.available_replicas, 0) AS av, coalesce(d.updated_replicas, 0) AS up,
    coalesce(d.replicas, 0) AS rp, coalesce(f.pods, 0) AS pods, coalesce(f.strict_n, 0) AS strict_n,
    coalesce(f.lenient_n, 0) AS lenient_n, coalesce(f.cond_n, 0) AS cond_n
  FROM dep d LEFT JOIN facts f ON f.cluster_name = d.cluster_name AND f.snapshot_ts = d.snapshot_ts
    AND f.namespace = d.namespace AND f.name = d.name
), rules AS (
  SELECT cluster_name, snapshot_ts, namespace, name, 'containers' AS rule, strict_n AS running_ready_pods,
    coalesce(spec_replicas, 1) > 0 AND rd = coalesce(spec_replicas, 1) AND av = coalesce(spec_replicas, 1) AS replicas_ok,
    strict_n = coalesce(spec_replicas, 1) AS pods_ok FROM j
  UNION ALL
  SELECT cluster_name, snapshot_ts, namespace, name, 'lenient', lenient_n,
    coalesce(spec_replicas, 0) > 0 AND rd = coalesce(spec_replicas, 0) AND av = coalesce(spec_replicas, 0),
    lenient_n = coalesce(spec_replicas, 0) FROM j
  UNION ALL
  SELECT cluster_name, snapshot_ts, namespace, name, 'conditions', cond_n,
    rd = coalesce(spec_replicas, 1) AND up = coalesce(spec_replicas, 1) AND rp = coalesce(spec_replicas, 1),
    pods > 0 AND cond_n = pods FROM j
)
SELECT *, replicas_ok AND pods_ok AS ready FROM rules
