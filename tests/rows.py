"""Builders of small, hand-made input rows for rule tests."""

from __future__ import annotations

import datetime as dt

from fleetlens.schemas import METRIC_COLUMNS, RESULTS_COLUMNS, schema_of

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def result(uuid, cluster="c1", test="t1", ts=T0, node="n1", error=None, run="r1", infra="AWS", created=None, **metrics):
    row = {c: None for c in RESULTS_COLUMNS}
    row.update(uuid=uuid, cluster_name=cluster, infrastructure_type=infra, node_name=node, test_name=test, timestamp=ts,
               error=error, run_uuid=run, created_at=created)
    for k, v in metrics.items():
        assert k in METRIC_COLUMNS or k == "runtime_ms", k
        row[k] = v
    return tuple(row[c] for c in RESULTS_COLUMNS)


def results_df(spark, rows):
    return spark.createDataFrame(rows, schema_of("results"))


def frame(spark, table, rows):
    return spark.createDataFrame(rows, schema_of(table))
