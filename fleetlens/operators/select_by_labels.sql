-- Resources labelled stress-test=true.
SELECT row_id, cluster_name, snapshot_ts, kind, namespace, name FROM resources WHERE labels['stress-test'] = 'true'
