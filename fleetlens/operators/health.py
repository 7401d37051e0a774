"""Cluster-health checks over snapshots: nodes, pods, controllers, mounts and build jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import pct
from fleetlens.functions.labels import matches
from fleetlens.operators.common import dedupe

SNAPSHOT = ["cluster_name", "snapshot_ts"]
CONTROL_PLANE_LABEL = "node-role.kubernetes.io/control-plane"
MASTER_LABEL = "node-role.kubernetes.io/master"
DEPLOYMENT_TEST_SELECTOR = "deployment-test=true"
BUILD_JOB_SELECTOR = "type=build-job,deployment-test=true"
OOM_POD_SELECTOR = "app=oom-simulator,scenario=stateful-oom"
READY_RULES = ("containers", "lenient", "conditions")


def latest_snapshot(objects: DataFrame) -> DataFrame:
    """The rows of each cluster's latest snapshot."""
    latest = objects.groupBy("cluster_name").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return objects.join(latest, SNAPSHOT, "left_semi")


def _ready_condition(conditions: str = "conditions") -> Column:
    """The status of the first condition of type Ready is exactly 'True'; none counts as false."""
    first = F.get(F.filter(conditions, lambda c: c["type"] == "Ready"), 0)
    return F.coalesce(first["status"] == "True", F.lit(False))


def node_readiness(nodes: DataFrame) -> DataFrame:
    """Ready flag of every distinct (cluster, snapshot, node)."""
    one = dedupe(nodes, [*SNAPSHOT, "name"], "row_id")
    return one.select(*SNAPSHOT, "name", _ready_condition().alias("ready"))


def control_plane_nodes(nodes: DataFrame, by_name: bool = False) -> DataFrame:
    """Control-plane nodes of each snapshot, the first by name flagged as the default benchmark target.

    Nodes with the control-plane role label count; only when a snapshot has
    none do nodes with the legacy master label.  ``by_name`` instead selects
    nodes with 'master' as one dash-separated part of their name.

    The per-snapshot facts (any control-plane node, first name of each kind)
    are one aggregate joined back, not a window, so a snapshot with very many
    nodes is combined on the map side and split by the skew-join rule.
    """
    one = dedupe(nodes.select(*SNAPSHOT, "name", "labels", "row_id"), [*SNAPSHOT, "name"], "row_id")
    if by_name:
        cp = F.array_contains(F.split("name", "-"), "master")
        master = F.lit(False)
    else:
        cp = F.coalesce(F.map_contains_key("labels", F.lit(CONTROL_PLANE_LABEL)), F.lit(False))
        master = F.coalesce(F.map_contains_key("labels", F.lit(MASTER_LABEL)), F.lit(False))
    flags = one.select(*SNAPSHOT, "name", cp.alias("_cp"), master.alias("_master")).where(
        F.col("_cp") | F.col("_master"))
    per_snapshot = flags.groupBy(*SNAPSHOT).agg(
        F.max("_cp").alias("_any_cp"),
        F.min(F.when(F.col("_cp"), F.col("name"))).alias("_first_cp"),
        F.min(F.when(F.col("_master"), F.col("name"))).alias("_first_master"))
    both = flags.join(per_snapshot, SNAPSHOT)
    use_cp = F.col("_any_cp")
    picked = both.where(F.when(use_cp, F.col("_cp")).otherwise(F.col("_master")))
    first = F.when(use_cp, F.col("_first_cp")).otherwise(F.col("_first_master"))
    return picked.select(*SNAPSHOT, "name", (F.col("name") == first).alias("is_default"))


def _distinct_pods(pods: DataFrame) -> DataFrame:
    return dedupe(pods, [*SNAPSHOT, "namespace", "name"], "row_id")


def unhealthy_pods(pods: DataFrame, selector: str = DEPLOYMENT_TEST_SELECTOR) -> DataFrame:
    """Selected pods whose phase is neither Running nor Succeeded (NULL phase included)."""
    sel = _distinct_pods(pods.where(matches(selector)))
    bad = sel.where(F.col("phase").isNull() | ~F.col("phase").isin("Running", "Succeeded"))
    return bad


def container_failures(pods: DataFrame, selector: str = DEPLOYMENT_TEST_SELECTOR) -> DataFrame:
    """One row per waiting or terminated container state of each unhealthy pod."""
    bad = unhealthy_pods(pods, selector).select(*SNAPSHOT, "namespace", F.col("name").alias("pod"),
                                                F.inline(F.coalesce("container_statuses", F.array())))
    states = F.array_compact(F.array(
        F.when(F.col("waiting").isNotNull(), F.struct(
            F.lit("waiting").alias("state"), F.col("waiting.reason").alias("reason"),
            F.col("waiting.message").alias("message"), F.lit(None).cast("int").alias("exit_code"))),
        F.when(F.col("terminated").isNotNull(), F.struct(
            F.lit("terminated").alias("state"), F.col("terminated.reason").alias("reason"),
            F.lit(None).cast("string").alias("message"), F.col("terminated.exit_code").alias("exit_code"))),
    ))
    return bad.select(*SNAPSHOT, "namespace", "pod", F.col("name").alias("container"), F.inline(states))


def unhealthy_pod_list(pods: DataFrame, selector: str = DEPLOYMENT_TEST_SELECTOR) -> DataFrame:
    """The unhealthy pods with only their identifying columns and phase."""
    return unhealthy_pods(pods, selector).select(*SNAPSHOT, "namespace", "name", "phase")


def _pod_facts(pods: DataFrame) -> DataFrame:
    """Per (snapshot, namespace, app label): pod counts used by the three readiness rules."""
    p = _distinct_pods(pods).where(F.col("labels").getItem("app").isNotNull())
    running = F.col("phase") == "Running"
    statuses = F.col("container_statuses")
    all_ready = F.forall(statuses, lambda c: F.coalesce(c["ready"], F.lit(False)))
    non_empty = F.coalesce(F.size(statuses), F.lit(0)) > 0
    # unlike a node, a pod counts as ready by any of its Ready conditions
    any_ready = F.coalesce(F.exists("conditions", lambda c: (c["type"] == "Ready") & (c["status"] == "True")), F.lit(False))
    return p.groupBy(*SNAPSHOT, "namespace", F.col("labels").getItem("app").alias("name")).agg(
        F.count(F.lit(1)).alias("_pods"),
        F.count_if(running & non_empty & all_ready).alias("_strict"),
        F.count_if(running & (~non_empty | all_ready)).alias("_lenient"),
        F.count_if(running & any_ready).alias("_cond"),
    )


def deployment_readiness(controllers: DataFrame, pods: DataFrame, rules=READY_RULES) -> DataFrame:
    """Readiness of every deployment snapshot under each rule, from replica counters and the pods labelled app=<name>.

    containers: spec (NULL is 1) > 0 and ready = available = spec, and exactly
    spec Running pods with a non-empty, all-ready container list.
    lenient: the same with NULL spec as 0 and an empty list counting as ready.
    conditions: ready = updated = replicas = spec, and at least one pod, all
    of them Running with condition Ready = 'True'.
    """
    keys = [*SNAPSHOT, "namespace", "name"]
    dep = dedupe(controllers.where(F.col("kind") == "Deployment"), keys, "row_id")
    j = dep.join(_pod_facts(pods), keys, "left")

    def n(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    ready, avail, upd, reps = n("ready_replicas"), n("available_replicas"), n("updated_replicas"), n("replicas")
    per_rule = []
    for rule in rules:
        if rule == "containers":
            spec = F.coalesce("spec_replicas", F.lit(1))
            count = n("_strict")
            replicas_ok = (spec > 0) & (ready == spec) & (avail == spec)
            pods_ok = count == spec
        elif rule == "lenient":
            spec = F.coalesce("spec_replicas", F.lit(0))
            count = n("_lenient")
            replicas_ok = (spec > 0) & (ready == spec) & (avail == spec)
            pods_ok = count == spec
        else:
            spec = F.coalesce("spec_replicas", F.lit(1))
            count = n("_cond")
            replicas_ok = (ready == spec) & (upd == spec) & (reps == spec)
            pods_ok = (n("_pods") > 0) & (count == n("_pods"))
        per_rule.append(F.struct(F.lit(rule).alias("rule"), count.cast("bigint").alias("running_ready_pods"),
                                 replicas_ok.alias("replicas_ok"), pods_ok.alias("pods_ok")))
    out = j.select(*keys, F.inline(F.array(*per_rule)))
    return out.withColumn("ready", F.col("replicas_ok") & F.col("pods_ok"))


def statefulset_started(controllers: DataFrame, pods: DataFrame) -> DataFrame:
    """Whether each StatefulSet snapshot has started: enough of the namespace's out-of-memory test pods are scheduled.

    The pods counted are the distinct pods of the snapshot and namespace with
    the test's labels in phase Pending, Running, Failed or Unknown, across
    the namespace, not per StatefulSet.
    """
    keys = [*SNAPSHOT, "namespace", "name"]
    sts = dedupe(controllers.where(F.col("kind") == "StatefulSet"), keys, "row_id")
    started_pods = _distinct_pods(pods.where(matches(OOM_POD_SELECTOR))).where(
        F.col("phase").isin("Pending", "Running", "Failed", "Unknown"))
    counts = started_pods.groupBy(*SNAPSHOT, "namespace").agg(F.count(F.lit(1)).alias("pods_started"))
    j = sts.join(counts, [*SNAPSHOT, "namespace"], "left").withColumn(
        "pods_started", F.coalesce("pods_started", F.lit(0)).cast("bigint"))
    started = F.coalesce((F.col("spec_replicas") > 0) & (F.col("pods_started") >= F.col("spec_replicas")), F.lit(False))
    return j.select(*keys, "spec_replicas", "pods_started", started.alias("started"))


def missing_mounts(controllers: DataFrame, resources: DataFrame) -> DataFrame:
    """ConfigMaps and Secrets mounted by deployments that do not exist in the namespace at that snapshot."""
    dep = controllers.where(F.col("kind") == "Deployment").select(
        *SNAPSHOT, "namespace", F.col("name").alias("deployment"), F.inline(F.coalesce("volumes", F.array())))
    mounts = dep.where(F.col("kind").isin("ConfigMap", "Secret")).distinct()
    have = resources.where(F.col("kind").isin("ConfigMap", "Secret")).select(
        *SNAPSHOT, "namespace", "kind", "name").distinct()
    return mounts.join(have, [*SNAPSHOT, "namespace", "kind", "name"], "left_anti").select(
        *SNAPSHOT, "namespace", "deployment", "kind", "name")


# ---------------------------------------------------------------- build jobs

POLL = ["cluster_name", "run_id", "observed_ts"]


def build_jobs(job_polls: DataFrame, selector: str = BUILD_JOB_SELECTOR) -> DataFrame:
    """Build-job observations, one per (poll, namespace, job), NULL counters as 0."""
    jobs = job_polls.where(matches(selector))
    one = dedupe(jobs, [*POLL, "namespace", "name"], "obs_id")
    return one.select(*POLL, "namespace", "name", "obs_id",
                      *[F.coalesce(c, F.lit(0)).alias(c) for c in ("succeeded", "failed", "active")])


def job_durations(job_polls: DataFrame, selector: str = BUILD_JOB_SELECTOR, accuracy: int = 10000) -> DataFrame:
    """Per build run and namespace: how long the build jobs took, to find slow namespaces.

    A job's duration runs from its first observation to the first poll that
    shows it done (no active pod, at least one succeeded or failed); a job
    never seen done has none and counts only in ``jobs``.  The median and
    90th percentile come from ``percentile_approx`` with ``accuracy``, a
    sketch of fixed size per group, so a namespace with very many jobs needs
    no more memory than a small one; each is a duration some job had, off
    by at most 1/accuracy of the namespace's jobs in rank.
    """
    jobs = build_jobs(job_polls, selector)
    done = (F.col("active") == 0) & ((F.col("succeeded") + F.col("failed")) > 0)
    per_job = jobs.groupBy("cluster_name", "run_id", "namespace", "name").agg(
        F.min("observed_ts").alias("_first"), F.min(F.when(done, F.col("observed_ts"))).alias("_done"))
    seconds = (F.unix_micros("_done") - F.unix_micros("_first")) / 1e6
    d = per_job.withColumn("duration_s", seconds)
    return d.groupBy("cluster_name", "run_id", "namespace").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count("duration_s").alias("done_jobs"),
        F.percentile_approx("duration_s", 0.5, accuracy).alias("p50_s"),
        F.percentile_approx("duration_s", 0.9, accuracy).alias("p90_s"),
        F.avg("duration_s").alias("mean_s"),
        F.max("duration_s").alias("max_s"),
    )


def job_rollup(job_polls: DataFrame, selector: str = BUILD_JOB_SELECTOR) -> DataFrame:
    """Per poll and namespace, plus one overall row per poll: jobs, pod counters and pooled success rate."""
    jobs = build_jobs(job_polls, selector)
    per_ns = jobs.groupBy(*POLL, "namespace").agg(
        F.count(F.lit(1)).alias("jobs"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("succeeded", "failed", "active")])
    overall = per_ns.groupBy(*POLL).agg(
        F.lit(None).cast("string").alias("namespace"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("jobs", "succeeded", "failed", "active")])
    rows = per_ns.unionByName(overall)
    total = F.col("succeeded") + F.col("failed") + F.col("active")
    return rows.withColumn("total_pods", total).withColumn("success_rate", pct(F.col("succeeded"), F.col("total_pods")))


def job_status(job_polls: DataFrame, selector: str = BUILD_JOB_SELECTOR) -> DataFrame:
    """Per poll: jobs with any succeeded, failed or active pod (overlapping), and whether none is active."""
    return job_status_of(build_jobs(job_polls, selector), POLL)


def job_status_of(jobs: DataFrame, keys: list) -> DataFrame:
    return jobs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_if(F.col("succeeded") > 0).alias("completed"),
        F.count_if(F.col("failed") > 0).alias("failed"),
        F.count_if(F.col("active") > 0).alias("active"),
    ).withColumn("done", F.col("active") == 0)


def success_rate_alerts(rollup: DataFrame, floor: float = 90.0) -> DataFrame:
    """Namespaces below a full success rate, and every poll's overall rate with an alert below ``floor``."""
    kind = F.when(F.col("namespace").isNull(), "overall").otherwise("namespace")
    rows = rollup.withColumn("kind", kind).where((F.col("kind") == "overall") | (F.col("success_rate") < 100))
    return rows.select(
        *POLL, "kind", "namespace", "success_rate",
        pct(F.col("failed"), F.col("total_pods")).alias("failed_pct"),
        (F.lit(100.0) - F.col("success_rate")).alias("not_succeeded_pct"),
        (F.col("success_rate") < floor).alias("alert"),
    )


# ------------------------------------------------------- progress and verdicts

def job_progress(jobs: DataFrame, window: str = "10 seconds") -> DataFrame:
    """Build-job counters per (cluster, run, tumbling window) from each job's last observation in the window.

    ``jobs`` are build-job observations (see ``build_jobs``); the last one of
    a job in a window is the greatest (observed_ts, obs_id).
    """
    keyed = jobs.withColumn("window_start", F.window("observed_ts", window)["start"])
    last = keyed.groupBy("cluster_name", "run_id", "window_start", "namespace", "name").agg(
        F.max_by(F.struct("succeeded", "failed", "active"), F.struct("observed_ts", "obs_id")).alias("_last"))
    return job_status_of(last.select("cluster_name", "run_id", "window_start", "namespace", "name", "_last.*"),
                         ["cluster_name", "run_id", "window_start"]).drop("done")


def poll_activity(jobs: DataFrame) -> DataFrame:
    """Per poll (cluster, run, observed_ts): how many job observations still have active pods."""
    return jobs.groupBy(*POLL).agg(F.count_if(F.col("active") > 0).alias("active_jobs"))


def job_completion(polls: DataFrame, timeout_s: int = 3600) -> DataFrame:
    """One verdict per build run from its per-poll activity.

    'completed' at the earliest poll after the first whose jobs are all idle,
    if it lies within ``timeout_s`` of the first poll; otherwise 'timed_out'
    at first poll + ``timeout_s``.  ``polls`` has one row per poll with
    ``active_jobs``.  The first poll of a run is an aggregate joined back, so
    a run with very many polls is never gathered into one task.
    """
    first = polls.groupBy("cluster_name", "run_id").agg(F.min("observed_ts").alias("first_poll_ts"))
    p = polls.join(first, ["cluster_name", "run_id"])
    deadline = F.col("first_poll_ts") + F.expr(f"INTERVAL {int(timeout_s)} SECONDS")
    idle = (F.col("active_jobs") == 0) & (F.col("observed_ts") > F.col("first_poll_ts")) & (F.col("observed_ts") <= deadline)
    runs = p.groupBy("cluster_name", "run_id", "first_poll_ts").agg(
        F.min(F.when(idle, F.col("observed_ts"))).alias("_done"))
    decided = F.coalesce("_done", F.col("first_poll_ts") + F.expr(f"INTERVAL {int(timeout_s)} SECONDS"))
    return runs.select(
        "cluster_name", "run_id",
        F.when(F.col("_done").isNotNull(), "completed").otherwise("timed_out").alias("verdict"),
        "first_poll_ts", decided.alias("decided_ts"),
    ).withColumn("elapsed_s", (F.unix_micros("decided_ts") - F.unix_micros("first_poll_ts")) / 1e6)


# Seconds an object may take to become ready, per kind.
READINESS_DEADLINES = {"Namespace": 60, "Deployment": 600, "StatefulSet": 120}


def readiness_observations(resources: DataFrame, controllers: DataFrame, pods: DataFrame) -> DataFrame:
    """(cluster, run, kind, namespace, name, snapshot_ts, ready) for namespaces, deployments and StatefulSets.

    Namespaces are ready when Active, deployments by the 'containers' rule,
    StatefulSets when started.
    """
    keys = [*SNAPSHOT, "namespace", "name"]
    ns = resources.where(F.col("kind") == "Namespace").select(
        "cluster_name", "run_id", F.lit("Namespace").alias("kind"), F.col("namespace"), "name", "snapshot_ts",
        F.coalesce(F.col("phase") == "Active", F.lit(False)).alias("ready"))
    runs = controllers.select(*keys, "kind", "run_id").distinct()
    dep = deployment_readiness(controllers, pods, rules=("containers",)).select(*keys, "ready").join(
        runs.where(F.col("kind") == "Deployment"), keys)
    sts = statefulset_started(controllers, pods).select(*keys, F.col("started").alias("ready")).join(
        runs.where(F.col("kind") == "StatefulSet"), keys)
    cols = ["cluster_name", "run_id", "kind", "namespace", "name", "snapshot_ts", "ready"]
    return ns.select(*cols).unionByName(dep.select(*cols)).unionByName(sts.select(*cols))


def readiness_verdicts(observations: DataFrame, snapshots: DataFrame, deadlines: dict = READINESS_DEADLINES) -> DataFrame:
    """Per object of a run: time to ready, or timed_out when the run has a snapshot past the deadline, else pending.

    ``snapshots`` lists (cluster_name, run_id, snapshot_ts) of the run.
    """
    obj = ["cluster_name", "run_id", "kind", "namespace", "name"]
    per = observations.groupBy(*obj).agg(
        F.min("snapshot_ts").alias("first_seen_ts"),
        F.min(F.when(F.col("ready"), F.col("snapshot_ts"))).alias("ready_ts"))
    last = snapshots.groupBy("cluster_name", "run_id").agg(F.max("snapshot_ts").alias("_last"))
    j = per.join(last, ["cluster_name", "run_id"], "left")
    limit = F.element_at(F.create_map(*[x for k, v in deadlines.items() for x in (F.lit(k), F.lit(v))]), F.col("kind"))
    secs = (F.unix_micros("ready_ts") - F.unix_micros("first_seen_ts")) / 1e6
    waited = (F.unix_micros("_last") - F.unix_micros("first_seen_ts")) / 1e6
    ready_in_time = F.col("ready_ts").isNotNull() & (secs <= limit)
    verdict = F.when(ready_in_time, "ready").when(waited > limit, "timed_out").otherwise("pending")
    return j.select(*obj, "first_seen_ts", "ready_ts", F.when(ready_in_time, secs).alias("seconds"),
                    verdict.alias("verdict"))


def run_snapshots(*frames: DataFrame) -> DataFrame:
    """Distinct (cluster_name, run_id, snapshot_ts) over snapshot tables of stress runs."""
    out = None
    for df in frames:
        one = df.select("cluster_name", "run_id", "snapshot_ts")
        out = one if out is None else out.unionByName(one)
    return out.distinct()


def readiness_summary(verdicts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per stress run and kind: objects, how many became ready, timed out or are pending, and times to ready.

    ``verdicts`` is ``readiness_verdicts`` output.  The median comes from
    ``percentile_approx`` with ``accuracy``, a fixed-size sketch per group,
    so a run with very many objects needs no more memory than a small one.
    """
    verdict = F.col("verdict")
    return verdicts.groupBy("cluster_name", "run_id", "kind").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(verdict == "ready").alias("ready"),
        F.count_if(verdict == "timed_out").alias("timed_out"),
        F.count_if(verdict == "pending").alias("pending"),
        F.percentile_approx("seconds", 0.5, accuracy).alias("p50_ready_s"),
        F.max("seconds").alias("max_ready_s"),
    )

