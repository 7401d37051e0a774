"""Joins to the latest earlier row, snapshot changes, message wording, and the analysis of captures started twice."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetlens.operators import changes
from fleetlens.operators.common import as_of_join
from fleetlens.sources.tables import read_table
from tests.rows import T0


def test_latest_earlier_row_matches_a_search_of_all_rows(spark):
    rnd = random.Random(7)
    moment = lambda: T0 + dt.timedelta(hours=rnd.randint(0, 200))
    left = [(i, rnd.choice(["a", "b", "c", None]), rnd.choice([None, *[moment()] * 9]), "x") for i in range(300)]
    right = [(rnd.choice(["a", "b", None]), rnd.choice([None, *[moment()] * 9]), i, "y") for i in range(60)]
    found = as_of_join(
        spark.createDataFrame(left, "id int, k string, at timestamp_ntz, v string"),
        spark.createDataFrame(right, "k string, t timestamp_ntz, n int, v string"), ["k"], "at", "t", "r").collect()
    assert len(found) == len(left)
    for r in found:
        assert tuple(r)[:4] == left[r["id"]]
        fitting = [(t, n, v) for k, t, n, v in right if k == r["k"] and t and r["at"] and t <= r["at"]]
        assert (r["r"] and tuple(r["r"])) == max(fitting, default=None)


def test_changes_explain_every_snapshot(spark, data_dir):
    objects = changes.snapshot_objects(*(read_table(spark, f"{data_dir}/odd", t) for t in ("resources", "controllers", "pods")))
    counts = {}
    for r in objects.select("cluster_name", "snapshot_ts", "kind", "namespace", "name").distinct().groupBy("cluster_name", "snapshot_ts").count().collect():
        counts[r["cluster_name"], r["snapshot_ts"]] = r["count"]
    n = lambda change: F.count_if(F.col("change") == change)
    steps = changes.snapshot_changes(objects).groupBy("cluster_name", "snapshot_ts", "previous_ts").agg(n("created").alias("new"), n("deleted").alias("gone"))
    found = steps.collect()
    assert found and all(counts[r[0], r["previous_ts"]] + r["new"] - r["gone"] == counts[r[0], r["snapshot_ts"]] for r in found)
