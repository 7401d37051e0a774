"""Cluster-object dumps (``oc get <kind> -o json`` style) flattened into typed snapshot tables.

A dump file holds either a list document ``{"items": [...]}`` or a single
object.  Files are laid out as
``<root>/kind=<kind>/cluster=<cluster>/run=<run>/snapshot=<time>/*.json`` (the
layout Spark's partitioned writers produce), where ``<kind>`` is the lower-case
plural name, ``<time>`` is ISO text, and ``run=`` may be absent.  The path gives
cluster, run and snapshot time, so the objects need not repeat them.  Each file
is read whole by one task; large snapshots are best dumped per namespace.

Many dumps are better packed, as a file each puts millions of tiny files on the
shared store.  Files below ``<root>/packed/kind=<kind>/`` hold one dump per line:
``{"cluster": ..., "run": ..., "snapshot": <time>, "document": <list or object>}``.

The objects are exploded and typed with native expressions, so no Python runs per object.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from fleetlens.functions.columns import folder_value, iso_to_utc, let, strict_json
from fleetlens.schemas import schema_of
from fleetlens.session import stage

_META = "metadata STRUCT<uid: STRING, name: STRING, namespace: STRING, labels: MAP<STRING, STRING>, creationTimestamp: STRING>"
_CONDITIONS = "conditions ARRAY<STRUCT<type: STRING, status: STRING>>"


@dataclass(frozen=True)
class ObjectTable:
    """A snapshot table: the kinds it holds by folder name, the fields read, and its own columns from an object."""

    kinds: dict[str, str]
    fields: str
    columns: Callable[[Column], dict[str, Column]]


def _pod(o: Column) -> dict[str, Column]:
    def container(c: Column) -> Column:
        ended = c["state"]["terminated"]
        terminated = F.when(ended.isNotNull(), F.struct(ended["reason"].alias("reason"), ended["exitCode"].alias("exit_code")))
        return F.struct(c["name"].alias("name"), c["ready"].alias("ready"), c["state"]["waiting"].alias("waiting"), terminated.alias("terminated"))

    status = o["status"]
    return {"phase": status["phase"], "conditions": status["conditions"], "container_statuses": F.transform(status["containerStatuses"], container)}


def _node(o: Column) -> dict[str, Column]:
    status = o["status"]
    return {
        "cpu": status["capacity"]["cpu"],
        "memory": status["capacity"]["memory"],
        "architecture": status["nodeInfo"]["architecture"],
        "conditions": status["conditions"],
    }


def _controller(o: Column) -> dict[str, Column]:
    def mount(v: Column) -> Column:
        name = F.coalesce(v["configMap"]["name"], v["secret"]["secretName"])
        return F.struct(F.when(v["configMap"].isNotNull(), "ConfigMap").when(v["secret"].isNotNull(), "Secret").alias("kind"), name.alias("name"))

    status = o["status"]
    return {
        "spec_replicas": o["spec"]["replicas"],
        "replicas": status["replicas"],
        "ready_replicas": status["readyReplicas"],
        "available_replicas": status["availableReplicas"],
        "updated_replicas": status["updatedReplicas"],
        "volumes": F.filter(F.transform(o["spec"]["template"]["spec"]["volumes"], mount), lambda m: m["kind"].isNotNull()),
    }


def _resource(o: Column) -> dict[str, Column]:
    return {
        "phase": o["status"]["phase"],
        "ingress": o["spec"]["ingress"],
        "egress": o["spec"]["egress"],
        "priority": o["spec"]["priority"],
        "created": o["metadata"]["creationTimestamp"],
        "image_reference": o["dockerImageReference"],
    }


def _job(o: Column) -> dict[str, Column]:
    status = o["status"]
    return {c: status[c] for c in ("succeeded", "failed", "active")}


OBJECT_TABLES = {
    "pods": ObjectTable(
        {"pods": "Pod"},
        f"{_META}, status STRUCT<phase: STRING, {_CONDITIONS}, containerStatuses: ARRAY<STRUCT<name: STRING, "
        "ready: BOOLEAN, state: STRUCT<waiting: STRUCT<reason: STRING, message: STRING>, "
        "terminated: STRUCT<reason: STRING, exitCode: INT>>>>>",
        _pod,
    ),
    "nodes": ObjectTable(
        {"nodes": "Node"},
        f"{_META}, status STRUCT<capacity: MAP<STRING, STRING>, nodeInfo: STRUCT<architecture: STRING>, {_CONDITIONS}>",
        _node,
    ),
    "controllers": ObjectTable(
        {"deployments": "Deployment", "statefulsets": "StatefulSet"},
        f"{_META}, spec STRUCT<replicas: INT, template: STRUCT<spec: STRUCT<volumes: ARRAY<STRUCT<name: STRING, "
        "configMap: STRUCT<name: STRING>, secret: STRUCT<secretName: STRING>>>>>>, "
        "status STRUCT<replicas: INT, readyReplicas: INT, availableReplicas: INT, updatedReplicas: INT>",
        _controller,
    ),
    # policy rules are read as text: each stays the JSON of one rule
    "resources": ObjectTable(
        {
            "namespaces": "Namespace",
            "configmaps": "ConfigMap",
            "secrets": "Secret",
            "networkpolicies": "NetworkPolicy",
            "adminnetworkpolicies": "AdminNetworkPolicy",
            "baselineadminnetworkpolicies": "BaselineAdminNetworkPolicy",
            "images": "Image",
        },
        f"{_META}, spec STRUCT<ingress: ARRAY<STRING>, egress: ARRAY<STRING>, priority: INT>, "
        "status STRUCT<phase: STRING>, dockerImageReference STRING",
        _resource,
    ),
    "job_polls": ObjectTable({"jobs": "Job"}, f"{_META}, status STRUCT<succeeded: INT, failed: INT, active: INT>", _job),
}


def _folder(name: str) -> Column:
    return folder_value(F.col("file"), name)


def _dump_texts(spark: SparkSession, path: str, kinds: dict[str, str], packed: bool) -> DataFrame | None:
    """The text ``doc`` of every dump file of ``kinds`` below ``path``, or of every line if they are packed; None without such files."""
    try:
        reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
        text = reader.text(f"{path.rstrip('/')}/kind={{{','.join(kinds)}}}", wholetext=not packed)
    except AnalysisException:
        return None
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("doc"))


def _dumps(spark: SparkSession, path: str, kinds: dict[str, str], document: StructType) -> DataFrame | None:
    """Every dump of ``kinds``, parsed: its ``file``, ``place`` (what tells it from all others), cluster, run, snapshot and text."""
    files = _dump_texts(spark, path, kinds, packed=False)
    lines = _dump_texts(spark, f"{path.rstrip('/')}/packed", kinds, packed=True)
    if files is not None:
        files = files.select("file", F.col("file").alias("place"), *[_folder(name).alias(name) for name in ("cluster", "run", "snapshot")],
                             "doc", F.from_json("doc", document).alias("parsed"))
    if lines is not None:
        line = StructType([*StructType.fromDDL("cluster STRING, run STRING, snapshot STRING"), StructField("document", document)])
        lines = lines.where(F.trim("doc") != "").withColumn("line", F.from_json("doc", line)).select(
            "file", F.concat("file", F.lit("\n"), "doc").alias("place"), "line.cluster", "line.run", "line.snapshot",
            "doc", F.col("line.document").alias("parsed"))
    return files.union(lines) if files is not None and lines is not None else files if lines is None else lines


def _parsed_dumps(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The table's columns for every dumped object, with ``path`` and a ``reason`` for dumps that hold none."""
    about = OBJECT_TABLES[table]
    element = StructType.fromDDL(about.fields)
    dumps = _dumps(spark, path, about.kinds, StructType([StructField("items", ArrayType(element)), *element]))
    if dumps is None:  # no dumps of these kinds
        return spark.createDataFrame([], StructType([*schema_of(table), *StructType.fromDDL("path STRING, reason STRING")]))

    def objects_in(document: Column) -> Column:
        single = F.struct(*[document[f.name].alias(f.name) for f in element])
        return F.coalesce(document["items"], F.when(document["metadata"]["name"].isNotNull(), F.array(single)))

    # What holds for a whole dump is found before its objects get rows of their own, so each dump is parsed once. The outer
    # generator matters: for the plain one Spark adds a filter on the list, which parses every dump several times more.
    reason = F.when(strict_json("doc").isNull(), "not one JSON document").when(F.col("objects").isNull(), "no objects")
    kinds = F.create_map(*[F.lit(x) for pair in about.kinds.items() for x in pair])
    about_dump = {
        "_dump_key": F.substring(F.sha2("place", 256), 1, 16),
        "cluster_name": F.col("cluster"),
        "snapshot_ts": iso_to_utc("snapshot"),
        "run_id": F.col("run"),
        "kind": kinds[_folder("kind")],
        "path": F.col("file"),
        "reason": reason,
    }
    dumps = dumps.withColumn("objects", let(F.col("parsed"), objects_in)).select(*[c.alias(name) for name, c in about_dump.items()], "objects")
    found = F.posexplode_outer(F.when(F.col("reason").isNull(), F.col("objects")))
    objects = dumps.select(*about_dump, found.alias("_pos", "o")).where("reason is not null or _pos is not null")
    o = F.col("o")
    uid = o["metadata"]["uid"]
    own = about.columns(o) | {
        "row_id": F.coalesce(uid, F.concat_ws("-", "_dump_key", F.col("_pos").cast("string"))),
        "obs_id": F.coalesce(uid.try_cast("bigint"), F.xxhash64("_dump_key", "_pos")),
        "observed_ts": F.col("snapshot_ts"),
        "namespace": o["metadata"]["namespace"],
        "name": o["metadata"]["name"],
        "labels": o["metadata"]["labels"],
        # only dumps without objects have a reason; said this way, a filter on it stays behind the generator
        "reason": F.when(F.col("_pos").isNull(), F.col("reason")),
    }
    return objects.select(*[own[c].alias(c) if c in own else F.col(c) for c in [*schema_of(table).names, "path", "reason"]])


def read_snapshot_dumps(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The dumps below ``path`` as rows of one snapshot table (pods, nodes, controllers, resources or job_polls).

    An object's id is its uid, or its place in the dump if it has none.  Kinds without a dump folder give no rows, and neither do
    unreadable files; ``load_snapshot_dumps`` reports those.
    """
    return _parsed_dumps(spark, path, table).where("reason is null").select(*schema_of(table).names)


def load_snapshot_dumps(spark: SparkSession, path: str, out: str) -> dict[str, DataFrame]:
    """Load the dumps of all kinds below ``path`` into typed tables in the new folder ``out``; returns them by name.

    Besides the snapshot tables there is ``rejects`` (path, reason): one row for each file, or line of a packed file, that
    is not one JSON document or holds no object.  The objects of all other dumps are loaded.  Each file is read once.
    """
    rejects = []
    for table in OBJECT_TABLES:
        parsed = stage(_parsed_dumps(spark, path, table), "parsed-dumps")
        parsed.where("reason is null").select(*schema_of(table).names).write.parquet(f"{out}/{table}.parquet")
        rejects.append(parsed.where("reason is not null").select("path", "reason"))
    reduce(DataFrame.union, rejects).write.parquet(f"{out}/rejects.parquet")
    schemas = {t: schema_of(t) for t in OBJECT_TABLES} | {"rejects": StructType.fromDDL("path STRING, reason STRING")}
    return {name: spark.read.schema(schema).parquet(f"{out}/{name}.parquet") for name, schema in schemas.items()}


def read_all_snapshot_dumps(spark: SparkSession, path: str) -> DataFrame:
    """Every dumped object below ``path`` in one table: the columns of all snapshot tables, NULL where a kind has none."""
    tables = []
    for name, about in OBJECT_TABLES.items():
        if name != "job_polls":  # polls of jobs are no snapshot
            rows = read_snapshot_dumps(spark, path, name)
            tables.append(rows if "kind" in rows.columns else rows.withColumn("kind", F.lit(next(iter(about.kinds.values())))))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
