"""Inventory, readiness and build-job rules on hand-built snapshots."""

import datetime as dt

from fleetlens.operators import health, inventory
from tests.rows import frame

TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
STRESS = {"stress-test": "true"}


def res(row_id, kind, name, namespace=None, labels=None, phase=None, ingress=None, egress=None, priority=None, ts=TS):
    return (row_id, "c", ts, "run", kind, namespace, name, labels, phase, ingress, egress, priority, None, None)


def pod(row_id, ns, name, phase="Running", labels=None, statuses=None, conditions=None, ts=TS):
    return (row_id, "c", ts, "run", ns, name, labels, phase, conditions, statuses)


def ctl(row_id, kind, ns, name, spec=None, ready=None, avail=None, updated=None, replicas=None, volumes=None):
    return (row_id, "c", TS, "run", kind, ns, name, None, spec, replicas, ready, avail, updated, volumes)


def test_selector_terms(spark):
    rows = [res("1", "ConfigMap", "a", "ns", {"stress-test": "true", "x": ""}), res("2", "ConfigMap", "b", "ns", {"x": "1"}),
            res("3", "ConfigMap", "c", "ns", None)]
    df = frame(spark, "resources", rows)
    assert {r.name for r in inventory.select_by_labels(df, " stress-test=true , x ").collect()} == {"a"}
    assert {r.name for r in inventory.select_by_labels(df, "x").collect()} == {"a", "b"}


def test_configmap_inventory_keeps_empty_namespaces(spark):
    rows = [res("n1", "Namespace", "ns1", labels=STRESS), res("n2", "Namespace", "ns2", labels=STRESS),
            res("n3", "Namespace", "other"),
            res("1", "ConfigMap", "s", "ns1", {"type": "small-configmap"}), res("2", "ConfigMap", "l", "ns1", {"type": "large-configmap"}),
            res("3", "ConfigMap", "u", "ns1"), res("4", "ConfigMap", "u", "ns1"), res("5", "ConfigMap", "z", "other")]
    out = {r.namespace: (r.total, r.small, r.large) for r in inventory.configmap_inventory(frame(spark, "resources", rows)).collect()}
    assert out == {"ns1": (3, 1, 1), "ns2": (0, 0, 0), None: (3, 1, 1)}


def test_pod_inventory_levels(spark):
    ready = [{"name": "a", "ready": True, "waiting": None, "terminated": None},
             {"name": "b", "ready": False, "waiting": None, "terminated": None}]
    resources = frame(spark, "resources", [res("n1", "Namespace", "ns1", labels=STRESS), res("n2", "Namespace", "ns2", labels=STRESS)])
    pods = frame(spark, "pods", [pod("p1", "ns1", "a", statuses=ready), pod("p2", "ns1", "a", statuses=ready),
                                 pod("p3", "ns1", "b", phase=None), pod("p4", "elsewhere", "c")])
    out = {(r.level, r.namespace, r.pod): (r.pods, r.ready_containers, r.phase)
           for r in inventory.pod_inventory(pods, resources).collect()}
    assert out == {("pod", "ns1", "a"): (1, 1, "Running"), ("pod", "ns1", "b"): (1, 0, None),
                   ("namespace", "ns1", None): (2, 1, None), ("namespace", "ns2", None): (0, 0, None),
                   ("total", None, None): (2, 1, None)}


def test_admin_policy_and_census(spark):
    rows = [res("n1", "Namespace", "ns1", labels=STRESS),
            res("a1", "AdminNetworkPolicy", "p1", labels=STRESS, ingress=["{}", "{}"], egress=None, priority=20),
            res("a2", "AdminNetworkPolicy", "p2", labels=STRESS, ingress=None, egress=["{}"], priority=10),
            res("b1", "BaselineAdminNetworkPolicy", "default"),
            res("i1", "Image", "img", labels=STRESS)]
    df = frame(spark, "resources", rows)
    total = [r for r in inventory.admin_policy_inventory(df).collect() if r.name is None][0]
    assert (total.policies, total.priority, total.ingress_rules, total.egress_rules, total.has_baseline) == (2, 10, 2, 1, True)
    img = {r.name: r for r in inventory.image_inventory(df).collect()}
    assert (img["img"].image_reference, img["img"].created, img[None].images) == ("N/A", "N/A", 1)
    census = {(r.kind, r.measure): r.value for r in inventory.resource_census(df, frame(spark, "pods", [])).collect()}
    assert census[("admin_policies", "has_baseline")] == 1 and census[("pods", "total")] == 0
    assert census[("images", "images")] == 1 and len(census) == 13


def test_node_readiness_and_control_plane(spark):
    cond = [{"type": "Ready", "status": "True"}, {"type": "Ready", "status": "False"}]
    rows = [("1", "c", TS, "m-master-0", {"node-role.kubernetes.io/master": ""}, "8", "1Ki", "amd64", cond),
            ("2", "c", TS, "b", {"node-role.kubernetes.io/master": ""}, "8", "1Ki", "amd64", [{"type": "Ready", "status": "true"}]),
            ("3", "c", TS, "w", {}, "8", "1Ki", "amd64", None)]
    nodes = frame(spark, "nodes", rows)
    assert {r.name: r.ready for r in health.node_readiness(nodes).collect()} == {"m-master-0": True, "b": False, "w": False}
    cp = {r.name: r.is_default for r in health.control_plane_nodes(nodes).collect()}
    assert cp == {"b": True, "m-master-0": False}
    assert {r.name for r in health.control_plane_nodes(nodes, by_name=True).collect()} == {"m-master-0"}


def test_readiness_rules_differ_on_empty_container_list(spark):
    dep = frame(spark, "controllers", [ctl("d", "Deployment", "ns", "app", spec=1, ready=1, avail=1, updated=1, replicas=1)])
    pods = frame(spark, "pods", [pod("p", "ns", "app-x", labels={"app": "app"}, statuses=[],
                                     conditions=[{"type": "Ready", "status": "True"}])])
    out = {r.rule: r.ready for r in health.deployment_readiness(dep, pods).collect()}
    assert out == {"containers": False, "lenient": True, "conditions": True}


def test_statefulset_counts_namespace_pods(spark):
    sts = frame(spark, "controllers", [ctl("s1", "StatefulSet", "ns", "a", spec=2), ctl("s2", "StatefulSet", "ns", "b", spec=None)])
    oom = {"app": "oom-simulator", "scenario": "stateful-oom"}
    pods = frame(spark, "pods", [pod("p1", "ns", "x", "Pending", oom), pod("p2", "ns", "y", "Failed", oom),
                                 pod("p3", "ns", "z", "Succeeded", oom)])
    out = {r.name: (r.pods_started, r.started) for r in health.statefulset_started(sts, pods).collect()}
    assert out == {"a": (2, True), "b": (2, False)}


def test_unhealthy_pods_and_failures(spark):
    dt_ = {"deployment-test": "true"}
    both = [{"name": "c1", "ready": False, "waiting": {"reason": "CrashLoopBackOff", "message": "m"},
             "terminated": {"reason": "Error", "exit_code": 137}},
            {"name": "c2", "ready": True, "waiting": None, "terminated": None}]
    pods = frame(spark, "pods", [pod("1", "ns", "a", "Pending", dt_, both), pod("2", "ns", "b", None, dt_, None),
                                 pod("3", "ns", "c", "Succeeded", dt_), pod("4", "ns", "d", "Failed", None)])
    assert {r.name for r in health.unhealthy_pods(pods).collect()} == {"a", "b"}
    states = {(r.container, r.state, r.reason, r.exit_code) for r in health.container_failures(pods).collect()}
    assert states == {("c1", "waiting", "CrashLoopBackOff", None), ("c1", "terminated", "Error", 137)}


def test_missing_mounts(spark):
    vols = [{"kind": "ConfigMap", "name": "have"}, {"kind": "Secret", "name": "gone"}, {"kind": "Secret", "name": "gone"},
            {"kind": "PersistentVolumeClaim", "name": "x"}]
    dep = frame(spark, "controllers", [ctl("d", "Deployment", "ns", "app", volumes=vols), ctl("e", "Deployment", "ns", "e")])
    resources = frame(spark, "resources", [res("r", "ConfigMap", "have", "ns")])
    out = [(r.deployment, r.kind, r.name) for r in health.missing_mounts(dep, resources).collect()]
    assert out == [("app", "Secret", "gone")]


def _poll(obs, ts, ns, name, s=None, f=None, a=None, labels=None):
    labels = labels if labels is not None else {"type": "build-job", "deployment-test": "true"}
    return (obs, "run", "c", ts, ns, name, labels, s, f, a)


def test_job_rollup_and_status(spark):
    t = TS
    polls = frame(spark, "job_polls", [
        _poll(1, t, "ns1", "j1", s=195, f=5), _poll(2, t, "ns1", "j1", s=195, f=5), _poll(3, t, "ns2", "j2"),
        _poll(4, t, "ns2", "j3", s=1, f=1, a=1), _poll(5, t, "ns3", "other", s=1, labels={"type": "other"})])
    roll = {r.namespace: (r.jobs, r.total_pods, r.success_rate) for r in health.job_rollup(polls).collect()}
    assert roll["ns1"] == (1, 200, 97.5) and roll["ns2"][0:2] == (2, 3) and "ns3" not in roll
    assert roll[None][0:2] == (3, 203)
    st = health.job_status(polls).collect()[0]
    assert (st.total_jobs, st.completed, st.failed, st.active, st.done) == (3, 2, 2, 1, False)
    alerts = {(r.kind, r.namespace): r.alert for r in health.success_rate_alerts(health.job_rollup(polls)).collect()}
    assert ("namespace", "ns1") in alerts and alerts[("overall", None)] is False


def test_job_completion_verdicts(spark):
    t = TS
    polls = frame(spark, "job_polls", [
        _poll(1, t, "ns", "j", a=0), _poll(2, t + dt.timedelta(seconds=10), "ns", "j", a=1),
        _poll(3, t + dt.timedelta(seconds=20), "ns", "j", a=0)])
    v = health.job_completion(health.poll_activity(health.build_jobs(polls))).collect()[0]
    assert (v.verdict, v.elapsed_s) == ("completed", 20.0)
    slow = frame(spark, "job_polls", [_poll(1, t, "ns", "j", a=1), _poll(2, t + dt.timedelta(seconds=3601), "ns", "j", a=0)])
    v = health.job_completion(health.poll_activity(health.build_jobs(slow))).collect()[0]
    assert (v.verdict, v.elapsed_s) == ("timed_out", 3600.0)


def _census_from_inventories(resources, pods):
    """The census spelled out as the union of the six inventories' snapshot rows (brute force)."""
    from pyspark.sql import functions as F

    def long(df, kind, measures, where):
        return df.where(where).select(
            "cluster_name", "snapshot_ts",
            F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(m).alias("measure"),
                                         F.col(c).cast("bigint").alias("value")) for m, c in measures])))

    total = F.col("namespace").isNull()
    parts = [
        long(inventory.pod_inventory(pods, resources), "pods", [("total", "pods")], F.col("level") == "total"),
        long(inventory.configmap_inventory(resources), "configmaps", [(m, m) for m in ("total", "small", "large")], total),
        long(inventory.secret_inventory(resources), "secrets", [(m, m) for m in ("total", "small", "large")], total),
        long(inventory.network_policy_inventory(resources), "network_policies",
             [(m, m) for m in ("policies", "ingress_rules", "egress_rules")], total),
        long(inventory.image_inventory(resources), "images", [("images", "images")], F.col("name").isNull()),
        long(inventory.admin_policy_inventory(resources).withColumn("hb", F.col("has_baseline").cast("int")),
             "admin_policies", [("policies", "policies"), ("has_baseline", "hb")], F.col("name").isNull()),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_census_equals_the_inventories(spark, data_dir):
    from fleetlens.sources.tables import read_table

    for folder in ("sf0.01", "odd"):
        res, pods = read_table(spark, f"{data_dir}/{folder}", "resources"), read_table(spark, f"{data_dir}/{folder}", "pods")
        census = inventory.resource_census(res, pods)
        brute = _census_from_inventories(res, pods)
        keys = ["cluster_name", "snapshot_ts", "kind", "measure"]
        joined = census.join(brute.withColumnRenamed("value", "expected"), keys, "left")
        assert joined.where("expected IS NOT NULL AND value <> expected").count() == 0
        assert joined.where("expected IS NULL AND value <> 0").count() == 0
        assert brute.join(census, keys, "left_anti").count() == 0


def test_job_durations_match_brute_force(spark, data_dir):
    import math

    from fleetlens.operators import health as H
    from fleetlens.sources.tables import read_table

    polls = read_table(spark, f"{data_dir}/odd", "job_polls")
    got = {(r.cluster_name, r.run_id, r.namespace): r for r in H.job_durations(polls).collect()}
    first, done = {}, {}
    for o in H.build_jobs(polls).collect():
        key = (o.cluster_name, o.run_id, o.namespace, o.name)
        first[key] = min(first.get(key, o.observed_ts), o.observed_ts)
        if o.active == 0 and o.succeeded + o.failed > 0:
            done[key] = min(done.get(key, o.observed_ts), o.observed_ts)
    groups = {}
    for key, t0 in first.items():
        d = (done[key] - t0).total_seconds() if key in done else None
        groups.setdefault(key[:3], []).append(d)
    assert set(got) == set(groups)
    for key, durations in groups.items():
        r, xs = got[key], sorted(x for x in durations if x is not None)
        assert (r.jobs, r.done_jobs) == (len(durations), len(xs))
        if not xs:
            assert r.p50_s is None and r.max_s is None
            continue
        # the smallest duration with at least the given share of durations at or below it
        for p, value in ((0.5, r.p50_s), (0.9, r.p90_s)):
            assert value == xs[max(math.ceil(p * len(xs)) - 1, 0)]
        assert math.isclose(r.mean_s, sum(xs) / len(xs)) and r.max_s == xs[-1]


def test_readiness_summary_matches_brute_force(spark, data_dir):
    import math

    from fleetlens.operators import health as H
    from fleetlens.sources.tables import read_table

    root = f"{data_dir}/odd"
    res, ctl, pods = (read_table(spark, root, t) for t in ("resources", "controllers", "pods"))
    verdicts = H.readiness_verdicts(H.readiness_observations(res, ctl, pods), H.run_snapshots(res, ctl, pods))
    got = {(r.cluster_name, r.run_id, r.kind): r for r in H.readiness_summary(verdicts).collect()}
    groups = {}
    for v in verdicts.collect():
        groups.setdefault((v.cluster_name, v.run_id, v.kind), []).append(v)
    assert set(got) == set(groups) and any(r.ready for r in got.values())
    for key, rows in groups.items():
        r = got[key]
        counts = [sum(1 for v in rows if v.verdict == k) for k in ("ready", "timed_out", "pending")]
        assert (r.objects, r.ready, r.timed_out, r.pending) == (len(rows), *counts)
        xs = sorted(v.seconds for v in rows if v.seconds is not None)
        if xs:
            assert r.p50_ready_s == xs[max(math.ceil(0.5 * len(xs)) - 1, 0)] and r.max_ready_s == xs[-1]
        else:
            assert r.p50_ready_s is None and r.max_ready_s is None
