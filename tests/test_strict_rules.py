"""Rules that ordinary data seldom touches: JSON followed by other text, lost probe headers, repeated conditions, number-like names."""

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.columns import strict_json
from fleetlens.operators import health


@pytest.mark.parametrize(
    ("text", "whole"),
    [('{"a": 1}', True), (' {"a": 1}\n', True), ("[1]", True), ('{"a": 1}\ndone', False), ('{"a": 1} {"a": 2}', False),
     ('{"a": 1}, {"a": 2}', False), ("1],[1", False), ("", False), ('{"a": 1', False), (None, False)],
)
def test_only_one_whole_document_parses(spark, text, whole):
    row = spark.createDataFrame([(text,)], "t string").select(strict_json("t").isNotNull().alias("whole")).first()
    assert row["whole"] is whole


def test_any_ready_condition_of_a_pod_counts(spark):
    keys = "row_id long, cluster_name string, snapshot_ts timestamp, run_id string, namespace string, name string"
    at = spark.sql("select timestamp '2026-01-01' t").first()["t"]
    condition = "array<struct<type:string,status:string>>"
    pods = spark.createDataFrame(
        [(1, "c", at, "r", "n", "p", {"app": "d"}, "Running", [("Ready", "False"), ("Ready", "True")])],
        f"{keys}, labels map<string,string>, phase string, conditions {condition}",
    ).withColumn("container_statuses", F.expr("cast(null as array<struct<name:string,ready:boolean>>)"))
    counts = "spec_replicas int, replicas int, ready_replicas int, available_replicas int, updated_replicas int"
    controllers = spark.createDataFrame([(1, "c", at, "r", "n", "d", "Deployment", 1, 1, 1, 1, 1)], f"{keys}, kind string, {counts}")
    (row,) = health.deployment_readiness(controllers, pods, ["conditions"]).collect()
    assert row.ready
