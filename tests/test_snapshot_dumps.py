"""Reading API-style object dumps into typed snapshot tables."""

import contextlib
import io
import json
import os

from fleetlens.sources.snapshots import load_snapshot_dumps, read_snapshot_dumps


def _write(root, kind, cluster, snapshot, doc):
    folder = f"{root}/kind={kind}/cluster={cluster}/snapshot={snapshot.replace(':', '%3A')}"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/dump.json", "w") as fh:
        json.dump(doc, fh, indent=2)


def test_list_and_single_documents(spark, scratch):
    # Made-up dumps for the test: a node list, one deployment as a single object, a namespace list.
    node = {"metadata": {"name": "cp-0", "labels": {"node-role.kubernetes.io/master": ""}},
            "status": {"capacity": {"cpu": "8", "memory": "16Gi"}, "nodeInfo": {"architecture": "arm64"},
                       "conditions": [{"type": "Ready", "status": "True"}]}}
    _write(scratch, "nodes", "c1", "2026-01-01T00:00:00Z", {"items": [node, {"metadata": {"name": "w-0"}}]})
    dep = {"metadata": {"name": "app", "namespace": "ns"},
           "spec": {"replicas": 2, "template": {"spec": {"volumes": [
               {"name": "a", "configMap": {"name": "cm"}}, {"name": "b", "secret": {"secretName": "s"}},
               {"name": "c", "emptyDir": {}}]}}},
           "status": {"replicas": 2, "readyReplicas": 1}}
    _write(scratch, "deployments", "c1", "2026-01-01T00:00:00Z", dep)
    _write(scratch, "namespaces", "c2", "2026-01-02T00:00:00+00:00",
           {"items": [{"metadata": {"name": "ns", "labels": {"stress-test": "true"}}, "status": {"phase": "Active"}}]})

    nodes = {r.name: r for r in read_snapshot_dumps(spark, scratch, "nodes").collect()}
    assert (nodes["cp-0"].cpu, nodes["cp-0"].memory, nodes["cp-0"].architecture) == ("8", "16Gi", "arm64")
    assert nodes["cp-0"].cluster_name == "c1" and nodes["cp-0"].snapshot_ts.year == 2026
    assert nodes["w-0"].labels is None and nodes["w-0"].conditions is None

    d = read_snapshot_dumps(spark, scratch, "controllers").collect()
    assert len(d) == 1 and (d[0].spec_replicas, d[0].ready_replicas, d[0].available_replicas) == (2, 1, None)
    assert [(v.kind, v.name) for v in d[0].volumes] == [("ConfigMap", "cm"), ("Secret", "s")]

    ns = read_snapshot_dumps(spark, scratch, "resources").collect()
    assert [(r.cluster_name, r.kind, r.name, r.phase, r.labels["stress-test"]) for r in ns] == [
        ("c2", "Namespace", "ns", "Active", "true")]


def test_packed_dumps_are_read_by_line_beside_single_files(spark, scratch):
    # Made-up dumps for the test: a list, a single object, a cut-off line and an error message, then a file of its own.
    origin = {"cluster": "a/b", "run": None, "snapshot": "2026-01-01T00:00:00.000001Z"}
    named = lambda name: {"metadata": {"name": name}}
    lines = [json.dumps(origin | {"document": d}) for d in ({"items": [named("n1"), named("n2")]}, named("n3"), {"message": "Unauthorized"})]
    os.makedirs(f"{scratch}/in/packed/kind=nodes")
    with open(f"{scratch}/in/packed/kind=nodes/some.json", "w") as fh:
        fh.write("\n".join([*lines, lines[0][:-9], ""]))
    _write(f"{scratch}/in", "nodes", "c1", "2026-01-01T00:00:00Z", named("n4"))
    loaded = load_snapshot_dumps(spark, f"{scratch}/in", f"{scratch}/out")
    rows = loaded["nodes"].collect()
    assert sorted((r.name, r.cluster_name, r.snapshot_ts.microsecond) for r in rows) == [("n1", "a/b", 1), ("n2", "a/b", 1), ("n3", "a/b", 1), ("n4", "c1", 0)]
    assert len({r.row_id for r in rows}) == 4
    assert sorted(r.reason for r in loaded["rejects"].collect()) == ["no objects", "not one JSON document"]


def test_a_dump_is_parsed_once_however_many_objects_it_holds(spark, scratch):
    # Made-up dumps for the test: one of two nodes, and an empty one.
    lines = [json.dumps({"cluster": "c", "run": None, "snapshot": "2026-01-01T00:00:00Z", "document": {"items": items}})
             for items in ([{"metadata": {"name": "n1"}}, {"metadata": {"name": "n2"}}], [])]
    os.makedirs(f"{scratch}/packed/kind=nodes")
    with open(f"{scratch}/packed/kind=nodes/some.json", "w") as fh:
        fh.write("\n".join(lines))
    nodes = read_snapshot_dumps(spark, scratch, "nodes")
    assert sorted(r.name for r in nodes.collect()) == ["n1", "n2"]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        nodes.explain()
    above, below = out.getvalue().split("Generate ", 1)
    assert below.count("from_json(") == 1 and "from_json(" not in above and "parseJson(" not in above
