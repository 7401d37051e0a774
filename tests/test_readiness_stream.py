"""Readiness verdicts over hand-made snapshots that arrive in several batches."""

import datetime as dt

from fleetlens.schemas import schema_of
from fleetlens.streaming.jobs import stream_readiness

T0 = dt.datetime(2026, 1, 1, 12)
POLLS = (0, 30, 100, 700)  # seconds after T0
# Made up: seconds at which an object first appears and at which it is ready (None: never), with the expected verdict.
CASES = {
    "Namespace": {"soon": (0, 30, "ready", 30.0), "late": (0, 100, "timed_out", None), "never": (0, None, "timed_out", None), "new": (700, None, "pending", None)},
    "Deployment": {"soon": (30, 100, "ready", 70.0), "late": (0, 700, "timed_out", None), "never": (0, None, "timed_out", None), "new": (700, None, "pending", None)},
    "StatefulSet": {"soon": (0, 100, "ready", 100.0), "late": (0, 700, "timed_out", None), "never": (30, None, "timed_out", None), "new": (700, None, "pending", None)},
}


def _snapshot(second):
    """Rows of the three tables at one poll."""
    tables = {"resources": [], "controllers": [], "pods": []}
    at = dict(cluster_name="c", run_id="r", snapshot_ts=T0 + dt.timedelta(seconds=second))
    for kind, objects in CASES.items():
        for name, (seen, ready_at, *_) in objects.items():
            if second < seen:
                continue
            ready = ready_at is not None and second >= ready_at
            row = dict(at, row_id=f"{kind}-{name}-{second}", name=name, kind=kind)
            if kind == "Namespace":
                tables["resources"].append(dict(row, phase="Active" if ready else None))
                continue
            namespace = f"{kind}-{name}"
            n = 1 if ready else None
            tables["controllers"].append(dict(row, namespace=namespace, spec_replicas=1, ready_replicas=n, available_replicas=n))
            labels = {"app": name} if kind == "Deployment" else {"app": "oom-simulator", "scenario": "stateful-oom"}
            if ready:
                status = [("main", True, None, None)]
                tables["pods"].append(dict(at, row_id=f"p-{row['row_id']}", namespace=namespace, name="pod", labels=labels, phase="Running", container_statuses=status))
    return tables


def test_verdicts_of_every_kind(spark, scratch):
    for second in POLLS:
        for table, rows in _snapshot(second).items():
            schema = schema_of(table)
            values = [tuple(r.get(c) for c in schema.names) for r in rows]
            spark.createDataFrame(values, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/live/{table}.parquet")
    got = stream_readiness(spark, f"{scratch}/live", f"{scratch}/out", max_files=1).collect()
    found = {(r.kind, r.name): ((r.first_seen_ts - T0).total_seconds(), r.ready_ts and (r.ready_ts - T0).total_seconds(), r.verdict, r.seconds) for r in got}
    assert found == {(kind, name): case for kind, objects in CASES.items() for name, case in objects.items()}
    assert len(got) == len(found)
