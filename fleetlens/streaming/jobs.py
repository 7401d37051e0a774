"""Streaming versions of the build-job watch, readiness watch and capture ingest.

Each job reads its table as a file stream, keeps a checkpoint folder, and
writes micro-batch output so that a stop and restart neither loses nor
repeats rows:

* the watches append each micro-batch, summarised by itself, to a table of
  parts; the final answer merges these with aggregates (minimum, maximum, one row
  per object) that give the same result however the rows were dealt over batches and
  if a replayed batch was written twice, so no observation is ever too late;
* the ingest appends every parsed capture in the same way.

``availableNow`` runs drain what is there and stop, which is how the jobs
are tested; the same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.functions.labels import matches
from fleetlens.operators import health
from fleetlens.plans import ingest
from fleetlens.schemas import schema_of
from fleetlens.sources.tables import read_table, table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table ``name`` of ``root`` as a file stream with its fixed schema.

    The path is given as a one-character glob so that a table stored as a
    single file, as well as a folder of files, can be streamed.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema_of(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def parts_writer(path: str, summarise: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """foreachBatch target appending a summary of each micro-batch to the table at ``path``."""

    def write(df: DataFrame, batch_id: int) -> None:
        summarise(df).write.mode("append").parquet(path)

    return write


def run_available(stream: DataFrame, mode: str, target: Callable, checkpoint: str) -> None:
    """Run a streaming query over everything available now, then stop."""
    q = (stream.writeStream.outputMode(mode).foreachBatch(target)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def read_parts(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Everything written by ``parts_writer`` (empty when nothing was)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# --------------------------------------------------------------- build jobs

def _stream_jobs(polls: DataFrame) -> DataFrame:
    jobs = polls.where(matches(health.BUILD_JOB_SELECTOR))
    return jobs.select("obs_id", *health.POLL, "namespace", "name",
                       *[F.coalesce(c, F.lit(0)).alias(c) for c in ("succeeded", "failed", "active")])


_PROGRESS_UPDATES = (
    "cluster_name STRING, run_id STRING, window_start TIMESTAMP, namespace STRING, name STRING, "
    "last STRUCT<observed_ts: TIMESTAMP, obs_id: BIGINT, succeeded: INT, failed: INT, active: INT>")


def window_progress(polls: DataFrame, window: str = "10 seconds") -> DataFrame:
    """Each job's last observation per tumbling window among some of the polls."""
    jobs = _stream_jobs(polls)
    keyed = jobs.groupBy("cluster_name", "run_id", F.window("observed_ts", window).alias("w"), "namespace", "name")
    last = keyed.agg(F.max(F.struct("observed_ts", "obs_id", "succeeded", "failed", "active")).alias("last"))
    return last.select("cluster_name", "run_id", F.col("w.start").alias("window_start"), "namespace", "name", "last")


def progress_from_updates(updates: DataFrame) -> DataFrame:
    """Window counters from the appended parts: the latest observation per job and window, then counts."""
    last = updates.groupBy("cluster_name", "run_id", "window_start", "namespace", "name").agg(
        F.max("last").alias("last"))
    flat = last.select("cluster_name", "run_id", "window_start", "namespace", "name", "last.succeeded",
                       "last.failed", "last.active")
    return health.job_status_of(flat, ["cluster_name", "run_id", "window_start"]).drop("done")


_POLL_UPDATES = (
    "cluster_name STRING, run_id STRING, observed_ts TIMESTAMP, active_jobs BIGINT")


def poll_activity(polls: DataFrame) -> DataFrame:
    """Per poll, the number of job observations with active pods among some of the polls.

    Only whether it is zero counts later, so neither copies of a row nor a poll
    split over batches change the verdict.
    """
    jobs = _stream_jobs(polls)
    return jobs.groupBy(*health.POLL).agg(F.count_if(F.col("active") > 0).alias("active_jobs"))


def completion_from_updates(updates: DataFrame, timeout_s: int = 3600) -> DataFrame:
    polls = updates.groupBy(*health.POLL).agg(F.max("active_jobs").alias("active_jobs"))
    return health.job_completion(polls, timeout_s)


def stream_job_progress(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> DataFrame:
    """Run the 10-second progress watch over the polls of ``root``; return the final counters."""
    updates = f"{out}/progress_updates"
    run_available(stream_table(spark, root, "job_polls", max_files), "append",
                  parts_writer(updates, window_progress), f"{out}/_checkpoint_progress")
    return progress_from_updates(read_parts(spark, updates, _PROGRESS_UPDATES))


def stream_job_completion(spark: SparkSession, root: str, out: str, timeout_s: int = 3600,
                          max_files: int | None = None) -> DataFrame:
    """Run the completion watch over the polls of ``root``; return one verdict per run."""
    updates = f"{out}/poll_updates"
    run_available(stream_table(spark, root, "job_polls", max_files), "append",
                  parts_writer(updates, poll_activity), f"{out}/_checkpoint_polls")
    return completion_from_updates(read_parts(spark, updates, _POLL_UPDATES), timeout_s)


def build_job_watch(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Both watches over the same stream: counters and verdicts written as tables of a new folder in ``out``, verdicts returned."""
    tables = f"{out}/tables-{uuid.uuid4().hex}"
    stream_job_progress(spark, root, out).write.parquet(f"{tables}/progress")
    stream_job_completion(spark, root, out).write.parquet(f"{tables}/verdicts")
    return spark.read.parquet(f"{tables}/verdicts")


# ---------------------------------------------------------------- readiness

# Per snapshot table, the columns that readiness depends on.
_OBJECT = ["row_id", "cluster_name", "run_id", "snapshot_ts", "namespace", "name"]
READINESS_COLUMNS = {
    "resources": [*_OBJECT, "kind", "phase"],
    "controllers": [*_OBJECT, "kind", "spec_replicas", "replicas", "ready_replicas", "available_replicas", "updated_replicas"],
    "pods": [*_OBJECT, "labels", "phase", "conditions", "container_statuses"],
}


def stream_readiness(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> DataFrame:
    """Stream the three snapshot tables into a landing area, then decide readiness per object.

    Readiness of a deployment needs the pods of the same snapshot, so the
    needed columns of each table land row by row and the verdicts are computed
    over what has landed.
    """
    landed = []
    for name, columns in READINESS_COLUMNS.items():
        path = f"{out}/landing/{name}"
        run_available(stream_table(spark, root, name, max_files).select(*columns), "append",
                      parts_writer(path, lambda rows: rows), f"{out}/_checkpoint_{name}")
        landed.append(read_parts(spark, path, StructType([schema_of(name)[c] for c in columns])))
    return health.readiness_verdicts(health.readiness_observations(*landed), health.run_snapshots(*landed))


# ------------------------------------------------------------------- ingest

def results_stream_ingest(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> DataFrame:
    """Ingest captures continuously; results and rejects are written as tables of a new folder in ``out``, results returned.

    Every parsed capture lands with its capture_id.  Which copy of a file and which capture of a measurement counts is
    decided over all that has landed, so it does not depend on how captures were dealt over batches.
    """
    captures, clusters = read_table(spark, root, "captures"), read_table(spark, root, "clusters")
    run_available(stream_table(spark, root, "captures", max_files), "append",
                  parts_writer(f"{out}/parsed", lambda rows: ingest.parse_captures(rows, clusters)), f"{out}/_checkpoint_ingest")
    landed = read_parts(spark, f"{out}/parsed", ingest.parse_captures(captures, clusters).schema)
    parsed = ingest.one_per_file(landed)
    tables = f"{out}/tables-{uuid.uuid4().hex}"
    ingest.rejected_rows(parsed).write.parquet(f"{tables}/rejects")
    ingest.accepted_rows(parsed).write.parquet(f"{tables}/results")
    return ingest.read_history(spark, f"{tables}/results")
