"""Stress-test resource inventories of cluster snapshots.

A snapshot is (cluster_name, snapshot_ts).  Namespaces are selected by their
own labels; per-namespace rows keep selected namespaces without objects, with
zero counts, and one total row per snapshot (namespace NULL) sums them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.labels import matches
from fleetlens.operators.common import dedupe

SNAPSHOT = ["cluster_name", "snapshot_ts"]
NS_KEY = ["cluster_name", "snapshot_ts", "namespace"]
DEFAULT_SELECTOR = "stress-test=true"


def select_by_labels(objects: DataFrame, selector: str = DEFAULT_SELECTOR) -> DataFrame:
    """Objects whose labels satisfy every term of ``selector``."""
    return objects.where(matches(selector))


def selected_namespaces(resources: DataFrame, selector: str = DEFAULT_SELECTOR) -> DataFrame:
    """(cluster, snapshot, namespace) of Namespace objects whose labels match the selector."""
    ns = resources.where((F.col("kind") == "Namespace") & matches(selector))
    return ns.select(*SNAPSHOT, F.col("name").alias("namespace")).distinct()


def scope_to_namespaces(objects: DataFrame, resources: DataFrame, selector: str = DEFAULT_SELECTOR) -> DataFrame:
    """Namespaced objects whose namespace carries the selector in the same snapshot; their own labels do not matter."""
    return objects.where(F.col("namespace").isNotNull()).join(
        selected_namespaces(resources, selector), NS_KEY, "left_semi")


def _snapshots(*frames: DataFrame) -> DataFrame:
    out = None
    for df in frames:
        s = df.select(*SNAPSHOT)
        out = s if out is None else out.unionByName(s)
    return out.distinct()


def _rollup(per_ns: DataFrame, namespaces: DataFrame, snapshots: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per selected namespace (zeros when empty) plus one total row per snapshot."""
    ns_rows = namespaces.join(per_ns, NS_KEY, "left").select(
        *NS_KEY, *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures])
    sums = ns_rows.groupBy(*SNAPSHOT).agg(*[F.sum(m).alias(m) for m in measures])
    totals = snapshots.join(sums, SNAPSHOT, "left").select(
        *SNAPSHOT, F.lit(None).cast("string").alias("namespace"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures])
    return ns_rows.unionByName(totals)


def _typed_inventory(resources: DataFrame, kind: str, small: str, large: str, selector: str) -> DataFrame:
    objs = scope_to_namespaces(resources.where(F.col("kind") == kind), resources, selector)
    objs = dedupe(objs, [*NS_KEY, "name"], "row_id")
    type_label = F.col("labels").getItem("type")
    per_ns = objs.groupBy(*NS_KEY).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(type_label == small).alias("small"),
        F.count_if(type_label == large).alias("large"),
    )
    namespaces = selected_namespaces(resources, selector)
    return _rollup(per_ns, namespaces, _snapshots(resources), ["total", "small", "large"])


def configmap_inventory(resources: DataFrame, selector: str = DEFAULT_SELECTOR) -> DataFrame:
    """ConfigMaps per selected namespace and per snapshot: all, small and large by the ``type`` label."""
    return _typed_inventory(resources, "ConfigMap", "small-configmap", "large-configmap", selector)


def secret_inventory(resources: DataFrame, selector: str = DEFAULT_SELECTOR) -> DataFrame:
    """Secrets per selected namespace and per snapshot: all, small and large by the ``type`` label."""
    return _typed_inventory(resources, "Secret", "small-secret", "large-secret", selector)


def _rule_count(c: str) -> Column:
    return F.coalesce(F.size(c), F.lit(0))


def network_policy_inventory(resources: DataFrame, selector: str = DEFAULT_SELECTOR) -> DataFrame:
    """Labelled NetworkPolicies in labelled namespaces: count and ingress/egress rule sums."""
    pol = resources.where((F.col("kind") == "NetworkPolicy") & matches(selector))
    pol = dedupe(scope_to_namespaces(pol, resources, selector), [*NS_KEY, "name"], "row_id")
    per_ns = pol.groupBy(*NS_KEY).agg(
        F.count(F.lit(1)).alias("policies"),
        F.sum(_rule_count("ingress")).alias("ingress_rules"),
        F.sum(_rule_count("egress")).alias("egress_rules"),
    )
    return _rollup(per_ns, selected_namespaces(resources, selector), _snapshots(resources),
                   ["policies", "ingress_rules", "egress_rules"])


def pod_inventory(pods: DataFrame, resources: DataFrame, selector: str = DEFAULT_SELECTOR) -> DataFrame:
    """Pods of selected namespaces at three levels: pod, namespace and snapshot total.

    Pod rows carry phase and ready-container count (0 for a NULL list); the
    higher levels carry pod counts and summed ready containers.
    """
    scoped = dedupe(scope_to_namespaces(pods, resources, selector), [*NS_KEY, "name"], "row_id")
    ready = F.coalesce(F.size(F.filter("container_statuses", lambda c: F.coalesce(c["ready"], F.lit(False)))),
                       F.lit(0)).cast("bigint")
    pod_rows = scoped.select(
        *SNAPSHOT, F.lit("pod").alias("level"), "namespace", F.col("name").alias("pod"), "phase",
        ready.alias("ready_containers"), F.lit(1).cast("bigint").alias("pods"))
    per_ns = pod_rows.groupBy(*NS_KEY).agg(F.sum("ready_containers").alias("ready_containers"),
                                           F.count(F.lit(1)).alias("pods"))
    rolled = _rollup(per_ns, selected_namespaces(resources, selector), _snapshots(pods, resources),
                     ["ready_containers", "pods"])
    levels = rolled.select(
        *SNAPSHOT, F.when(F.col("namespace").isNull(), "total").otherwise("namespace").alias("level"), "namespace",
        F.lit(None).cast("string").alias("pod"), F.lit(None).cast("string").alias("phase"), "ready_containers", "pods")
    return pod_rows.unionByName(levels)


def image_inventory(resources: DataFrame, selector: str = DEFAULT_SELECTOR) -> DataFrame:
    """Labelled images per snapshot with reference and creation time ('N/A' when NULL), plus a count row per snapshot."""
    img = dedupe(resources.where((F.col("kind") == "Image") & matches(selector)), [*SNAPSHOT, "name"], "row_id")
    rows = img.select(
        *SNAPSHOT, "name", F.coalesce("image_reference", F.lit("N/A")).alias("image_reference"),
        F.coalesce("created", F.lit("N/A")).alias("created"), F.lit(1).cast("bigint").alias("images"))
    counts = rows.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("images"))
    totals = _snapshots(resources).join(counts, SNAPSHOT, "left").select(
        *SNAPSHOT, F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("image_reference"),
        F.lit(None).cast("string").alias("created"), F.coalesce("images", F.lit(0)).cast("bigint").alias("images"))
    return rows.unionByName(totals)


def admin_policy_inventory(resources: DataFrame, selector: str = DEFAULT_SELECTOR) -> DataFrame:
    """Labelled admin network policies with priority and rule counts, and a summary row per snapshot.

    The summary counts the policies, sums their rules, takes the lowest
    priority, and says whether any baseline admin policy exists in the
    snapshot, whatever its labels.
    """
    pol = dedupe(resources.where((F.col("kind") == "AdminNetworkPolicy") & matches(selector)), [*SNAPSHOT, "name"],
                 "row_id")
    rows = pol.select(
        *SNAPSHOT, "name", "priority", _rule_count("ingress").cast("bigint").alias("ingress_rules"),
        _rule_count("egress").cast("bigint").alias("egress_rules"), F.lit(1).cast("bigint").alias("policies"),
        F.lit(None).cast("boolean").alias("has_baseline"))
    sums = rows.groupBy(*SNAPSHOT).agg(
        F.min("priority").alias("priority"), F.sum("ingress_rules").alias("ingress_rules"),
        F.sum("egress_rules").alias("egress_rules"), F.count(F.lit(1)).alias("policies"))
    baseline = resources.where(F.col("kind") == "BaselineAdminNetworkPolicy").select(*SNAPSHOT).distinct().withColumn(
        "has_baseline", F.lit(True))
    totals = _snapshots(resources).join(sums, SNAPSHOT, "left").join(baseline, SNAPSHOT, "left").select(
        *SNAPSHOT, F.lit(None).cast("string").alias("name"), "priority",
        F.coalesce("ingress_rules", F.lit(0)).cast("bigint").alias("ingress_rules"),
        F.coalesce("egress_rules", F.lit(0)).cast("bigint").alias("egress_rules"),
        F.coalesce("policies", F.lit(0)).cast("bigint").alias("policies"),
        F.coalesce("has_baseline", F.lit(False)).alias("has_baseline"))
    return rows.unionByName(totals)


# (kind, measure) pairs of the census, in report order.
CENSUS_MEASURES = [
    ("pods", "total"),
    ("configmaps", "total"), ("configmaps", "small"), ("configmaps", "large"),
    ("secrets", "total"), ("secrets", "small"), ("secrets", "large"),
    ("network_policies", "policies"), ("network_policies", "ingress_rules"), ("network_policies", "egress_rules"),
    ("images", "images"),
    ("admin_policies", "policies"), ("admin_policies", "has_baseline"),
]


def census_totals(resources: DataFrame, pods: DataFrame, selector: str = DEFAULT_SELECTOR) -> DataFrame:
    """The snapshot totals of all six inventories as one wide row per snapshot, in a single pass.

    Each resource row is de-duplicated once (the same eligibility and keys as
    the individual inventories), joined to the selected namespaces, and
    every measure is one conditional aggregate; pods take a second pass.
    """
    kind, labelled = F.col("kind"), matches(selector)
    eligible = resources.where(
        kind.isin("ConfigMap", "Secret", "BaselineAdminNetworkPolicy")
        | (kind.isin("NetworkPolicy", "Image", "AdminNetworkPolicy") & labelled))
    one = dedupe(eligible, [*SNAPSHOT, "kind", "namespace", "name"], "row_id")
    ns = selected_namespaces(resources, selector).withColumn("_in_scope", F.lit(True))
    j = one.join(ns, NS_KEY, "left")
    scoped = F.coalesce(F.col("_in_scope"), F.lit(False))
    type_label = F.col("labels").getItem("type")

    def count(cond: Column) -> Column:
        return F.count_if(cond)

    def rules(col: str, cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, _rule_count(col))), F.lit(0))

    cm, sec, np_ = (kind == "ConfigMap") & scoped, (kind == "Secret") & scoped, (kind == "NetworkPolicy") & scoped
    per_snapshot = j.groupBy(*SNAPSHOT).agg(
        count(cm).alias("configmaps_total"),
        count(cm & (type_label == "small-configmap")).alias("configmaps_small"),
        count(cm & (type_label == "large-configmap")).alias("configmaps_large"),
        count(sec).alias("secrets_total"),
        count(sec & (type_label == "small-secret")).alias("secrets_small"),
        count(sec & (type_label == "large-secret")).alias("secrets_large"),
        count(np_).alias("network_policies_policies"),
        rules("ingress", np_).alias("network_policies_ingress_rules"),
        rules("egress", np_).alias("network_policies_egress_rules"),
        count(kind == "Image").alias("images_images"),
        count(kind == "AdminNetworkPolicy").alias("admin_policies_policies"),
        F.max((kind == "BaselineAdminNetworkPolicy").cast("int")).alias("admin_policies_has_baseline"),
    )
    scoped_pods = dedupe(scope_to_namespaces(pods, resources, selector), [*NS_KEY, "name"], "row_id")
    pod_totals = scoped_pods.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("pods_total"))
    return _snapshots(resources, pods).join(per_snapshot, SNAPSHOT, "left").join(pod_totals, SNAPSHOT, "left")


def resource_census(resources: DataFrame, pods: DataFrame, selector: str = DEFAULT_SELECTOR) -> DataFrame:
    """The snapshot totals of all six inventories as (kind, measure, value) rows, 0 where none."""
    wide = census_totals(resources, pods, selector)
    cells = F.array(*[
        F.struct(F.lit(k).alias("kind"), F.lit(m).alias("measure"),
                 F.coalesce(F.col(f"{k}_{m}"), F.lit(0)).cast("bigint").alias("value"))
        for k, m in CENSUS_MEASURES])
    return wide.select(*SNAPSHOT, F.inline(cells))


def object_list(tables: dict[str, DataFrame]) -> DataFrame:
    """Every object of the tables nodes, pods, controllers, resources and job_polls in one common layout.

    ``labels`` are 'key=value' texts in sorted order; ``ready_containers`` is given for pods only.
    """
    kinds = {"nodes": "Node", "pods": "Pod", "job_polls": "Job"}
    term = lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("")))
    lists = []
    for name in ("nodes", "pods", "controllers", "resources", "job_polls"):
        rows = tables[name]
        own = lambda c, kind="string": F.col(c) if c in rows.columns else F.lit(None).cast(kind)
        ready = F.coalesce(F.size(F.filter(own("container_statuses", "array<struct<ready:boolean>>"), lambda c: c["ready"])), F.lit(0))
        lists.append(rows.select(
            (F.lit(kinds[name]) if name in kinds else F.col("kind")).alias("kind"),
            F.col("obs_id" if name == "job_polls" else "row_id").cast("string").alias("uid"), "cluster_name",
            F.col("observed_ts" if name == "job_polls" else "snapshot_ts").alias("snapshot_ts"), own("namespace").alias("namespace"), "name",
            F.sort_array(F.transform(F.map_entries("labels"), term)).alias("labels"), own("phase").alias("phase"),
            own("spec_replicas", "int").alias("spec_replicas"), F.when(F.lit(name == "pods"), ready.cast("bigint")).alias("ready_containers")))
    return reduce(DataFrame.union, lists)
