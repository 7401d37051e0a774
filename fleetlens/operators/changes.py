"""What changed in a cluster from one snapshot to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_COLUMNS = ["cluster_name", "snapshot_ts", "kind", "namespace", "name", "phase", "row_id"]


def snapshot_objects(resources: DataFrame, controllers: DataFrame, pods: DataFrame) -> DataFrame:
    """The objects of three snapshot tables with their phases; controllers have none."""
    tables = [resources, controllers.withColumn("phase", F.lit(None).cast("string")), pods.withColumn("kind", F.lit("Pod"))]
    return reduce(DataFrame.unionByName, [t.select(*_COLUMNS) for t in tables])


def snapshot_changes(objects: DataFrame) -> DataFrame:
    """Objects created, deleted or in another phase since the cluster's previous snapshot.

    ``objects`` has one row per object and snapshot (see ``snapshot_objects``); of repeated
    rows the greatest row_id tells the phase.  An object counts once as part of its own snapshot and once as what the
    next snapshot is compared with, so one grouping by object finds every change and no two snapshots are
    joined.  Of each snapshot, objects before + created - deleted = objects after.
    """
    in_time = Window.partitionBy("cluster_name").orderBy("snapshot_ts")
    snapshots = objects.select("cluster_name", "snapshot_ts").distinct().select(
        "cluster_name", F.col("snapshot_ts").alias("own_ts"),
        F.lag("snapshot_ts").over(in_time).alias("previous_ts"), F.lead("snapshot_ts").over(in_time).alias("next_ts"))
    placed = objects.withColumnRenamed("snapshot_ts", "own_ts").join(snapshots, ["cluster_name", "own_ts"])
    sides = F.array(F.struct(F.col("own_ts").alias("snapshot_ts"), "previous_ts", F.lit(True).alias("after")),
                    F.struct(F.col("next_ts").alias("snapshot_ts"), F.col("own_ts").alias("previous_ts"), F.lit(False).alias("after")))
    seen = placed.select("cluster_name", "kind", "namespace", "name", F.struct("row_id", "phase").alias("state"), F.inline(sides))
    seen = seen.where("snapshot_ts is not null and previous_ts is not null")
    pairs = seen.groupBy("cluster_name", "snapshot_ts", "previous_ts", "kind", "namespace", "name").agg(
        F.max(F.when(~F.col("after"), F.col("state"))).alias("old"), F.max(F.when(F.col("after"), F.col("state"))).alias("new"))
    old, new = F.col("old.phase"), F.col("new.phase")
    change = F.when(F.col("old").isNull(), "created").when(F.col("new").isNull(), "deleted").when(~old.eqNullSafe(new), "phase")
    return pairs.select(
        "cluster_name", "snapshot_ts", "previous_ts", "kind", "namespace", "name", change.alias("change"),
        old.alias("old_phase"), new.alias("new_phase")).where("change is not null")
